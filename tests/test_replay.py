"""Tests for running totals and point-in-time scores, checked against rebuilding the matrix at each timestamp."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from cotaste.operators.replay import scores_on_arrival
from cotaste.scaling.budgets import TASK_ROWS_KEY
from cotaste.scaling.running import with_group_position, with_prior_total
from tests.support import rows, table
from tests.traffic import session_with_task_row_limit, measure_stage_io

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
EDGE_CASE_RATINGS = [
    (1, 7, 4.0, 1),
    (1, 8, 2.0, 1),
    (2, 7, 5.0, 2),
    (2, 7, 5.0, 2),
    (2, 7, 1.0, 2),
    (2, 7, 3.0, 3),
    (2, 8, 4.0, 4),
    (2, 7, 2.0, 4),
    (3, 8, 3.0, None),
    (3, 8, 3.0, 5),
    (3, 9, 1.0, None),
    (3, None, 2.0, 5),
    (3, 7, 4.0, 6),
    (None, 7, 5.0, 1),
]


def recompute_expected_row(ratings, user, item):
    first_received_at = min(row[3] for row in ratings if row[:2] == (user, item))
    prior_ratings = [row for row in ratings if row[3] < first_received_at]
    counts = Counter(
        other[1]
        for row in prior_ratings
        if row[1] == item
        for other in prior_ratings
        if other[0] == row[0]
    )
    user_ratings = [row for row in prior_ratings if row[0] == user]
    terms = [
        Decimal(f"{row[2] * counts[row[1]] / counts.total():.2f}")
        for row in user_ratings
        if counts[row[1]]
    ]
    return (
        user,
        item,
        first_received_at.timestamp(),
        len(user_ratings),
        counts.total(),
        float(sum(terms)) if terms else None,
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_scores_on_arrival_match_point_in_time_rebuild(request, session):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(25), rng.choice([0, 0, 0, *range(9)])) for _ in range(200)
    ] + [(3, 0), (3, 1)] * 50
    timestamps = [START + timedelta(microseconds=offset) for offset in range(90)]
    ratings = [
        (*pair, rng.choice([-1.0, 0.0, 0.025, 2.25, 4.5]), rng.choice(timestamps))
        for pair in pairs
    ]
    schema = "user_id long, item_id long, rating double, received_at timestamp"
    result = rows(
        scores_on_arrival(table(request.getfixturevalue(session), ratings, schema))
    )
    assert result == [
        recompute_expected_row(ratings, *pair) for pair in sorted(set(pairs))
    ]


@pytest.mark.parametrize("task_rows", [1000, 9])
def test_scores_on_arrival_handle_duplicates_timestamp_ties_and_nulls(spark, task_rows):
    ratings_df = table(
        session_with_task_row_limit(spark, task_rows),
        EDGE_CASE_RATINGS,
        "user_id long, item_id long, rating double, at long",
    )
    assert rows(
        scores_on_arrival(
            ratings_df.selectExpr("*", "timestamp_seconds(at) AS received_at")
        )
    ) == [
        (None, 7, 1, 0, 0, None),
        (1, 7, 1, 0, 0, None),
        (1, 8, 1, 0, 0, None),
        (2, 7, 2, 0, 2, None),
        (2, 8, 4, 4, 2, 7.0),
        (3, None, 5, 2, 0, None),
        (3, 7, 6, 4, 32, 0.56),
        (3, 8, 5, 2, 8, None),
        (3, 9, None, 2, 0, None),
    ]


def test_each_item_pair_per_user_is_written_and_shuffled_as_one_row(spark):
    columns = (
        "id DIV 40 AS user_id",
        "id % 40 AS item_id",
        "4D AS rating",
        "timestamp_seconds(id) AS received_at",
    )
    metrics = measure_stage_io(
        spark, lambda: rows(scores_on_arrival(spark.range(2000).selectExpr(*columns)))
    )
    item_pairs = 50 * (40 * 39 // 2)
    assert len(metrics.result) == 2000
    assert max(metrics.written) == item_pairs
    assert max(metrics.shuffled) < 1.5 * item_pairs
    assert sum(metrics.read) < 8 * item_pairs


def test_prior_total_over_single_input_sums_only_earlier_rows(cramped):
    rng = random.Random(3)
    events = [
        (rng.choice([0, 0, 0, 1]), rng.randrange(40), rng.randint(1, 9))
        for _ in range(400)
    ]
    expected = [
        (*row, sum(step for key, at, step in events if key == row[0] and at < row[1]))
        for row in events
    ]
    totals_df = with_prior_total(
        table(cramped, events, "key long, at long, step long"),
        None,
        "key",
        "total",
        "step > 3",
    )
    assert rows(totals_df) == sorted(row for row in expected if row[2] > 3)


def test_prior_total_for_hot_key_excludes_increments_at_same_timestamp(cramped):
    rng = random.Random(2)
    increments, queries = (
        [
            (
                rng.choice([0, 0, 0, 1, 1, 2, unmatched_key]),
                rng.randrange(-99, 99),
                rng.randint(-3, 9),
            )
            for _ in range(400)
        ]
        for unmatched_key in (3, 4)
    )
    queries += [(5, 0, 0)] * 70 + [(6, 0, 0)]
    input_dfs = table(cramped, queries, "key long, at long, tag long"), table(
        cramped, increments, "key long, at long, step long"
    )
    expected = [
        (
            *query,
            sum(
                step
                for key, at, step in increments
                if key == query[0] and at < query[1]
            ),
        )
        for query in queries
    ]
    assert rows(with_prior_total(*input_dfs, "key", "total")) == sorted(expected)


def test_prior_total_shuffles_hot_key_rows_once(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 1000)
    queries_df = session.range(5000).selectExpr(
        "0 AS key", "IF(id < 3500, id, 1200) AS at"
    )
    increments_df = queries_df.selectExpr("*", "1L AS step")
    metrics = measure_stage_io(
        spark, lambda: rows(with_prior_total(queries_df, increments_df, "key", "total"))
    )
    assert metrics.result == [
        (0, at, at + 1500 * (at > 1200)) for _, at in rows(queries_df)
    ]
    assert sum(metrics.shuffled) + sum(metrics.written) < 12_000


def test_group_positions_are_contiguous_in_small_and_skewed_groups(cramped):
    group_sizes = {0: 200, 1: 3, 2: 61}
    expected = [
        (value // 2, key, size - value)
        for key, size in group_sizes.items()
        for value in range(size)
    ]
    input_df = table(cramped, [row[:2] for row in expected], "v long, k long")
    assert rows(with_group_position(input_df, "k", "-v")) == sorted(expected)
