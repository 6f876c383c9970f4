"""Test sketches, sampling and similarity search against brute-force references."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from cotaste.operators import accounts, profiles, ratings, sketches
from cotaste.plans import files_sql, related, reports, steps
from cotaste.plans.common_sql import RATED, top_lists_cte, matrix_cte, scores_cte
from cotaste.plans.lists import recommend_without_attacks
from tests.support import assert_same_table, rows, runs, collect_sets_by_key, table


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


@runs(reports.approx_item_reach)
def test_item_reach_approximates_distinct_viewer_count(dataset, outcome):
    watches = dataset.watches()
    exact = (
        watches.groupby(["item_id", watches.watched_at.dt.strftime("%Y-%m")])
        .user_id.nunique()
        .to_dict()
    )
    exact |= {
        (item, "all"): len(users)
        for item, users in collect_sets_by_key(watches, "item_id", "user_id").items()
    }
    estimates = rows(outcome.result)
    assert [row[:2] for row in estimates] == sorted(exact)
    for item, period, viewers in estimates:
        assert viewers >= 1 and viewers == pytest.approx(
            exact[item, period], rel=0.05, abs=2
        )


def test_merges_sketches_of_overlapping_batches(spark):
    def sketch_batch(start):
        columns = [
            "id AS user_id",
            "1L AS item_id",
            "timestamp_seconds(id % 2 * 3E6) AS watched_at",
        ]
        return sketches.monthly_viewer_sketches(
            spark.range(start, start + 200_000).selectExpr(*columns)
        )

    reach = {
        period: viewers
        for _, period, viewers in rows(
            sketches.estimate_item_reach(sketch_batch(0).union(sketch_batch(100_000)))
        )
    }
    assert reach == pytest.approx(
        {"1970-01": 150_000, "1970-02": 150_000, "all": 300_000}, rel=0.05
    )


def test_reach_ignores_row_order_and_duplicates(spark):
    columns = [
        "id AS user_id",
        "bigint(log2(id)) AS item_id",
        "timestamp_seconds(0) AS watched_at",
    ]
    watches_df = spark.range(1, 100_000, numPartitions=1).selectExpr(*columns)
    baseline, with_duplicates = (
        rows(sketches.estimate_item_reach(sketches.monthly_viewer_sketches(batch_df)))
        for batch_df in (watches_df, watches_df.union(watches_df).repartition(5))
    )
    assert baseline == with_duplicates


@runs(reports.approx_score_quantiles)
def test_score_quantiles_are_within_rank_error(dataset, outcome):
    scores = dataset.sql(files_sql.TYPED_SCORE_LINES).to_pandas()
    sorted_scores = {
        item: sorted(values) for item, values in scores.groupby("item_id").score
    }
    result = rows(outcome.result)
    assert [row[:2] for row in result] == [
        (item, len(values)) for item, values in sorted_scores.items()
    ]
    for item, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = math.ceil((probability + 0.005) * count)
            assert quantile in sorted_scores[item][min_rank - 1 : max_rank]


@pytest.mark.parametrize("size", [40_000, 40_001])
def test_median_is_exact_for_high_cardinality_ratings(cramped, size):
    ratings_df = cramped.range(size).selectExpr(
        "id AS user_id", "1L AS item_id", "sqrt(id * 7919 % 50021) AS rating"
    )
    (result,) = ratings.rating_statistics(ratings_df, ratings_df).collect()
    assert result.median_rating == np.median(np.sqrt(np.arange(size) * 7919 % 50021))


@runs(related.approx_similar_items)
def test_similar_items_have_exact_scores_and_high_recall(dataset, outcome):
    watches = dataset.watches()
    viewers = collect_sets_by_key(watches, "item_id", "user_id")
    histories = collect_sets_by_key(watches, "user_id", "item_id").values()
    cooccurring_pairs = {
        pair for items in histories for pair in combinations(sorted(items), 2)
    }
    exact = {
        (a, b, similarity)
        for a, b in cooccurring_pairs
        if (similarity := jaccard_similarity(viewers[a], viewers[b])) >= 0.4
    }
    actual = rows(outcome.result)
    assert set(actual) <= exact
    assert len(actual) == len(set(actual)) >= math.floor(0.95 * len(exact))


@runs(related.cloned_profiles)
def test_near_duplicate_profiles_have_exact_scores_and_include_all_identical_pairs(
    dataset, outcome
):
    items_by_user = {
        user: items
        for user, items in collect_sets_by_key(
            dataset.ratings(), "user_id", "item_id"
        ).items()
        if len(items) >= 10
    }
    exact = {
        (a, b, common_count, similarity)
        for a, b in combinations(items_by_user, 2)
        if (common_count := len(items_by_user[a] & items_by_user[b])) >= 10
        and (similarity := jaccard_similarity(items_by_user[a], items_by_user[b]))
        >= 0.8
    }
    actual = rows(outcome.result)
    assert {pair for pair in exact if pair[3] == 1} <= set(actual) <= exact
    assert len(actual) == len(set(actual)) >= math.floor(0.95 * len(exact))


@runs(related.lookalike_users)
def test_similar_users_have_exact_scores_and_are_near_optimal(dataset, outcome):
    ratings_df = dataset.ratings()
    items_by_user = collect_sets_by_key(ratings_df, "user_id", "item_id")
    neighbors_by_user = defaultdict(list)
    result = outcome.result.select(["user_id", "rank", "neighbor_id", "jaccard"])
    for user, rank, neighbor, similarity in rows(result):
        assert (
            user != neighbor
            and similarity
            == jaccard_similarity(items_by_user[user], items_by_user[neighbor])
            > 0
        )
        neighbors_by_user[user].append((-similarity, neighbor))
        assert rank == len(neighbors_by_user[user]) <= 5
    assert all(
        neighbors == sorted(set(neighbors)) for neighbors in neighbors_by_user.values()
    )

    user_index = {user: index for index, user in enumerate(items_by_user)}
    users_by_item = collect_sets_by_key(ratings_df, "item_id", "user_id")
    rater_indices = {
        item: np.array([user_index[user] for user in users])
        for item, users in users_by_item.items()
    }
    profile_sizes = np.array([len(items) for items in items_by_user.values()])
    optimal_total = 0.0
    for user, items in items_by_user.items():
        common_counts = np.bincount(
            np.concatenate([rater_indices[item] for item in items]),
            minlength=len(items_by_user),
        )
        common_counts[user_index[user]] = 0
        optimal_total += np.sort(
            common_counts / (profile_sizes + len(items) - common_counts)
        )[-5:].sum()
    assert (
        -sum(
            neg_similarity
            for neighbors in neighbors_by_user.values()
            for neg_similarity, _ in neighbors
        )
        >= 0.85 * optimal_total
    )


@runs(steps.sample_profiles)
def test_samples_up_to_twenty_items_per_user(dataset, outcome):
    items_by_user = collect_sets_by_key(dataset.ratings(), "user_id", "item_id")
    sampled_items = defaultdict(list)
    for user, item, size, weight in rows(outcome.result):
        assert item in items_by_user[user] and item not in sampled_items[user]
        assert (size, weight) == (len(items_by_user[user]), size / min(size, 20))
        sampled_items[user].append(item)
    assert {user: len(sample) for user, sample in sampled_items.items()} == {
        u: min(len(items), 20) for u, items in items_by_user.items()
    }


def test_sampling_is_unbiased_and_ignores_row_order_and_duplicates(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "id DIV 100 AS user_id", "id % 100 AS item_id"
    )
    sample = rows(profiles.sample_profiles(pairs_df))
    assert (
        rows(
            profiles.sample_profiles(
                pairs_df.union(pairs_df.where("item_id < 30")).repartition(7)
            )
        )
        == sample
    )
    assert np.mean([(row[1] + 0.5) / 100 for row in sample]) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(sample))
    )


def test_flags_each_attack_type_but_not_legitimate_users(spark):
    noon = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)

    # All accounts are synthetic.
    def make_ratings(user, items, rating=3.5, start=noon, interval=timedelta(days=1)):
        return [
            (user, item, rating, start + index * interval)
            for index, item in enumerate(items)
        ]

    watched = [
        *make_ratings(1, range(100, 112)),
        *make_ratings(2, range(100, 113)),
        *make_ratings(3, [7] * 15),
        *make_ratings(4, range(400, 412), interval=timedelta(seconds=2)),
        *make_ratings(6, range(106, 120), rating=5.0),
        *make_ratings(
            7, range(700, 712), start=noon.replace(hour=0), interval=timedelta(0)
        ),
    ]
    unwatched = [
        *make_ratings(5, range(500, 512), rating=0.5),
        *make_ratings(8, range(800, 812)),
        (9, 7, 5.0, None),
    ]
    schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
    flagged_df = accounts.find_suspicious_accounts(
        table(spark, watched + unwatched, schema), table(spark, watched, schema)
    )
    assert rows(flagged_df.select("user_id", "reasons", "closest_user")) == [
        (1, "cloned", 2),
        (2, "cloned", 1),
        (3, "flood", None),
        (4, "burst", None),
        (5, "unwatched_extremes", None),
    ]


def test_flags_cloned_and_flooding_accounts_in_edge_case_dataset(datasets):
    reasons = dict(
        rows(
            datasets["odd"]
            .run(related.detect_rating_attacks)
            .select("user_id", "reasons")
        )
    )
    assert (
        all("cloned" in reasons[user] for user in range(900, 905))
        and "flood" in reasons[5]
    )
    assert datasets["empty"].run(related.detect_rating_attacks).count() == 0


@runs(recommend_without_attacks)
def test_flagged_accounts_are_excluded_from_matrix_but_get_recommendations(
    dataset, outcome
):
    expected_sql = f"""
        WITH {RATED},
        trusted AS (FROM rated ANTI JOIN '{outcome.out_dir}/suspicious_accounts/*.parquet' USING (user_id)),
        {matrix_cte("trusted")}, {scores_cte("rated")}, {top_lists_cte("scores", "watches")}
        FROM lists"""
    assert_same_table(outcome.result, dataset.sql(expected_sql))
