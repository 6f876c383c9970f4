"""Boundary-case tests for queries, using small synthetic inputs and hand-computed results."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotaste.operators.recommendations import diversify
from cotaste.plans import graphs, lists, related, reports, streams
from cotaste.plans.workspace import TRAINING_CUTOFF
from tests.support import rows, table

START = datetime(2024, 1, 8, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The co-occurrence row totals of items 1 to 5 are 7, 5, 3, 2 and 1.
# User 2 has not watched item 3, and user 9 has a watch but no ratings.
RATINGS = [
    (1, 1, 4.0),
    (1, 2, 2.0),
    (2, 1, 5.0),
    (2, 2, 5.0),
    (2, 3, 1.0),
    (3, 1, 2.0),
    (3, 4, 4.0),
    (4, 5, 3.0),
]
DATED_RATINGS = [(*rating, START) for rating in RATINGS]
WATCHES = [
    (user, item, START)
    for user, item, _ in [*RATINGS, (9, 1, None)]
    if (user, item) != (2, 3)
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, ratings=DATED_RATINGS, watches=WATCHES):
        ratings_table = pa.table(
            list(zip(*ratings)), ["user_id", "item_id", "rating", "rated_at"]
        )
        watches_table = pa.table(
            list(zip(*watches)), ["user_id", "item_id", "watched_at"]
        )
        for name, data in (
            ("ratings", ratings_table),
            ("web_ratings", ratings_table),
            ("watches", watches_table),
        ):
            pq.write_table(data, tmp_path / f"{name}.parquet")
        return rows(query(spark, str(tmp_path)))

    return run_query


def test_explanation_picks_largest_contribution_and_breaks_ties_by_item_id(run):
    assert run(lists.explain_recommendations) == [
        (1, 3, 2.0, 1, 1.33, 2),
        (1, 4, 2.0, 1, 2.0, 1),
        (2, 3, 3.67, 1, 1.67, 3),
        (2, 4, 2.5, 1, 2.5, 1),
        (3, 2, 0.8, 1, 0.8, 1),
        (3, 3, 0.67, 1, 0.67, 1),
    ]


def test_fallback_appends_popular_items_until_catalog_is_exhausted(run):
    personal = {
        1: [(3, 2.0), (4, 2.0)],
        2: [(3, 3.67), (4, 2.5)],
        3: [(2, 0.8), (3, 0.67)],
        4: [],
        9: [],
    }
    popular = {1: [5], 2: [5], 3: [5], 4: [1, 2, 3, 4], 9: [2, 3, 4, 5]}
    assert run(lists.recommend_with_fallback) == [
        (user, rank, item, score, "personal" if score else "popular")
        for user in personal
        for rank, (item, score) in enumerate(
            personal[user] + [(item, None) for item in popular[user]], 1
        )
    ]


def test_diversify_demotes_similar_items_and_breaks_ties_by_item_id(spark):
    scores = [(1, 10, 4.0), (1, 11, 3.0), (1, 12, 1.5), (1, 13, 2.0)]
    candidates_df = table(spark, scores, "user_id long, item_id long, score double")
    similarity_df = table(
        spark, [(10, 11, 0.5)], "item_a long, item_b long, jaccard double"
    )
    assert [row[2] for row in rows(diversify(candidates_df, similarity_df))] == [
        10,
        13,
        11,
        12,
    ]


def test_ranking_metrics_include_users_without_recommendations_and_ratings_at_cutoff(
    run,
):
    holdout = [
        (user, item, 3.0, TRAINING_CUTOFF)
        for user, item in [(1, 4), (1, 1), (3, 2), (3, 5), (4, 1), (8, 1)]
    ]
    expected = [
        (1, 3, 1 / 3, 1 / 6, 1 / 3),
        (5, 3, 2 / 15, 1 / 2, 2 / 3),
        (10, 3, 2 / 30, 1 / 2, 2 / 3),
    ]
    assert run(reports.ranking_metrics, DATED_RATINGS + holdout) == [
        pytest.approx(row) for row in expected
    ]


def test_oscillating_label_propagation_returns_second_iteration_labels(run):
    assert run(graphs.item_communities) == [
        (1, 1, 2),
        (2, 2, 2),
        (3, 1, 2),
        (4, 2, 2),
        (5, 5, 1),
    ]


def test_association_rule_support_and_confidence_thresholds_are_inclusive(run):
    baskets = [(2, 10)] * 5 + [(2,)] * 15 + [(3, 4)] * 4
    ratings = [
        (user, item, 3.0, START)
        for user, basket in enumerate(baskets)
        for item in basket
    ]
    assert run(related.association_rules, ratings) == [
        ("10", 2, 5, 1.0, 1.2),
        ("2", 10, 5, 0.25, 1.2),
    ]


def test_session_spans_exact_three_hour_gap_and_breaks_timestamp_ties_by_item_id(run):
    after_gap = START + 9 * HOUR + TICK
    watches = [
        (1, 1, START),
        (1, 2, START + 3 * HOUR),
        (1, 1, START + 6 * HOUR),
        (1, 3, after_gap),
        (1, 2, after_gap),
    ]
    watches += [(2, 2, START), (2, 1, START), (2, 1, START), (2, 3, None)]
    assert run(related.session_cooccurrence, watches=watches) == [
        (1, 2, 2, 2),
        (2, 3, 1, 1),
    ]
    assert run(related.next_watch_transitions, watches=watches) == [
        (1, 2, 3, 1.0),
        (2, 1, 1, 0.5),
        (2, 3, 1, 0.5),
    ]


def test_trending_window_includes_start_and_excludes_end(run):
    watches = [(1, 2, START), (1, 1, START - TICK), (1, 1, START - TICK)]
    items_per_window = [[1], *[[1, 2]] * 6, [2]]
    assert run(streams.stream_trending_items, watches=watches) == [
        ((START + days * DAY).timestamp(), rank, item, 1)
        for days, items in enumerate(items_per_window, -7)
        for rank, item in enumerate(items, 1)
    ]


def test_rating_joins_watch_within_preceding_day_inclusive(run):
    ratings = [(1, item, 4.0, START) for item in (1, 1, 2, 3, 4)]
    watches = [(1, 1, START - DAY), (1, 2, START - DAY - TICK)]
    watches += [(1, 3, START - HOUR), (1, 3, START), (1, 4, START + TICK)]
    assert run(streams.stream_rated_after_watch, ratings, watches) == [
        (1, 1, 4.0, START.timestamp(), (START - DAY).timestamp()),
        (1, 3, 4.0, START.timestamp(), START.timestamp()),
    ]


def test_detects_each_web_attack_type_without_flagging_legitimate_user(run):
    def make_ratings(user, items, rating=3.0, interval=HOUR):
        return [
            (user, item, rating, START + TICK + i * interval)
            for i, item in enumerate(items)
        ]

    ratings = (
        make_ratings(1, range(10))
        + make_ratings(2, range(20, 30), interval=TICK)
        + make_ratings(3, [7] * 10)
    )
    ratings += (
        make_ratings(4, range(40, 50), rating=5.0)
        + make_ratings(5, range(60, 70))
        + make_ratings(6, range(60, 71))
    )
    reasons = [
        (2, "burst"),
        (3, "flood"),
        (4, "unwatched_extremes"),
        (5, "cloned"),
        (6, "cloned"),
    ]
    assert [row[:2] for row in run(related.detect_web_attacks, ratings)] == reasons
