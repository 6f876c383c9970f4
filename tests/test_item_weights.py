"""Compare jointly fitted item weights with a dense per-item ridge regression."""

import numpy as np
import pandas as pd
import pytest

from cotaste.models.item_weights import fit_item_weights
from cotaste.plans.learned import learn_item_weights
from cotaste.scaling.budgets import TASK_ROWS_KEY, TASKS_PER_CORE_KEY
from tests.support import Dataset, rows, table
from tests.traffic import measure_stage_io


def assert_matches_regression_weights(result, pairs):
    interactions = pd.crosstab(pairs.user_id, pairs.item_id).clip(upper=1)
    gram, expected = (
        pd.DataFrame(
            interactions.values.T @ interactions.values,
            interactions.columns,
            interactions.columns,
        ),
        [],
    )
    for item in gram:
        sources = gram.index[(gram[item] > 0) & (gram.index != item)]
        weights = np.linalg.solve(
            gram.loc[sources, sources] + 10 * np.eye(len(sources)), gram[item][sources]
        )
        expected += [
            (source, item, gram[item][source], weight)
            for source, weight in zip(sources, weights)
        ]
    assert [row[:3] for row in result] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in result] == pytest.approx(
        [row[3] for row in sorted(expected)], abs=1e-4
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_weights_minimize_regularized_loss(request, spark, folder):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    assert_matches_regression_weights(
        rows(dataset.run(learn_item_weights)), dataset.ratings()
    )


def test_weights_match_when_item_sources_exceed_task_limit(cramped):
    pairs = [
        (user, item) for user in range(16) for item in (0, 1 + user % 8, 20 + user // 2)
    ] + [(30, 1), (31, 99)]
    result = rows(fit_item_weights(table(cramped, pairs, "user_id long, item_id long")))
    assert_matches_regression_weights(
        result, pd.DataFrame(pairs, columns=["user_id", "item_id"])
    )


def test_systems_that_fit_in_memory_skip_distributed_iterations(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 800)
    session.conf.set(TASKS_PER_CORE_KEY, 1)
    pairs = [(0, item) for item in range(40)]
    pairs += [
        (user, item)
        for user in range(1, 90)
        for item in (user % 40, (user * 7 + 1) % 40, 40 + user % 13)
    ]
    metrics = measure_stage_io(
        spark,
        lambda: rows(
            fit_item_weights(table(session, pairs, "user_id long, item_id long"))
        ),
    )
    assert_matches_regression_weights(
        metrics.result, pd.DataFrame(pairs, columns=["user_id", "item_id"])
    )
    assert sum(map(bool, metrics.written)) < 12
