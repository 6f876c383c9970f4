"""Check blocked alternating least squares (ALS) against its normal equations and bound its shuffle volume."""

import numpy as np
import pytest

from cotaste.models.factors import FactorTrainer
from cotaste.models.viewing import item_embeddings
from cotaste.scaling.budgets import TASK_ROWS_KEY, TASKS_PER_CORE_KEY
from tests.support import rows, table
from tests.traffic import session_with_task_row_limit, measure_stage_io

SCHEMA = "user_id long, item_id long, value double"


def test_als_shuffles_far_fewer_rows_than_observations(spark):
    observations = [
        (user, item, float((user * item) % 5))
        for user in range(300)
        for item in range(30)
    ]
    trainer = FactorTrainer(table(spark, observations, SCHEMA))
    metrics = measure_stage_io(spark, lambda: trainer.fit_values(3, 0.1, passes=2))
    assert sum(metrics.shuffled) < len(observations) / 3
    assert metrics.written.count(300) == 1


def test_factors_satisfy_normal_equations_when_user_exceeds_block_size(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 50)
    session.conf.set(TASKS_PER_CORE_KEY, 1)
    seen = np.zeros((40, 70))
    seen[0], seen[:, 0], seen[np.arange(40), np.arange(40) % 7] = 1, 1, 1
    trainer = FactorTrainer(
        table(session, [(*pair, 1.0) for pair in np.argwhere(seen).tolist()], SCHEMA)
    )
    first, second = (trainer.fit_presence(3, 2.0, 10.0, passes) for passes in (1, 2))
    prev_items, users, items = (
        np.array([w for _, w in rows(df)])
        for df in (first.items, second.users, second.items)
    )
    for solved, fixed, interactions in (
        (users, prev_items, seen),
        (items, users, seen.T),
    ):
        for factors, mask in zip(solved, interactions, strict=True):
            matrix = fixed.T @ (
                fixed * (1 + 10 * mask[:, None])
            ) + 2 * mask.sum() * np.eye(3)
            assert matrix @ factors == pytest.approx(11 * mask @ fixed, abs=1e-9)


def generate_niche_observations(num_users=2000):
    """Give each user one globally popular item and three of the eight items in one niche.

    Every tenth user also gets an item from the next niche.
    """
    rng, observations = np.random.default_rng(1), []
    for user in range(num_users):
        niche = user % 97
        cross_niche_items = [(user + 1) % 97 * 8] * (user % 10 == 0)
        items = [
            -1,
            *(8 * niche + rng.choice(8, 3, replace=False)).tolist(),
            *cross_niche_items,
        ]
        observations += [(user, item, rng.normal()) for item in items]
    return observations


def test_extra_iteration_does_not_shuffle_users_or_within_niche_contributions(spark):
    trainer = FactorTrainer(
        table(
            session_with_task_row_limit(spark, 6000),
            generate_niche_observations(),
            SCHEMA,
        )
    )
    one_pass, two_passes = (
        measure_stage_io(spark, lambda: trainer.fit_presence(16, 1.0, 40.0, passes))
        for passes in (1, 2)
    )
    assert two_passes.shuffled.count(2000) == 1
    assert sum(two_passes.shuffled) - sum(one_pass.shuffled) < 4000


def test_block_local_item_solve_produces_same_factors(spark):
    # The last user exceeds the block size and shares few items with other users.
    observations = generate_niche_observations() + [
        (-1, item, 1.0) for item in range(600, 3700)
    ]
    block_local, baseline = (
        FactorTrainer(table(session, observations, SCHEMA))
        for session in (session_with_task_row_limit(spark, 3000), spark)
    )
    assert (
        block_local.blocks.mostly_home
        and block_local.blocks.heavy
        and not baseline.blocks.mostly_home
    )

    def fit_factors(trainer):
        models = trainer.fit_values(3, 0.1, passes=2), trainer.fit_presence(
            3, 1.0, 20.0, passes=1
        )
        factor_dfs = (df for model in models for df in (model.users, model.items))
        return np.hstack(
            [value for df in factor_dfs for row in rows(df) for value in row]
        )

    assert fit_factors(block_local) == pytest.approx(fit_factors(baseline), abs=1e-9)


def test_embeddings_skip_writing_user_factors_and_shuffle_watches_by_user_once(spark):
    observations = generate_niche_observations(500)
    metrics = measure_stage_io(
        spark, lambda: rows(item_embeddings(table(spark, observations, SCHEMA)))
    )
    assert metrics.written.count(500) == 1
    assert metrics.shuffled.count(len(observations)) == 2
