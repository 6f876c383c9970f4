"""User similarity and detection of suspicious accounts to exclude from the co-occurrence matrix."""

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, time_bucket
from cotaste.operators.ratings import MAX_RATING, MIN_RATING
from cotaste.operators.sets import (
    find_best_matches,
    approx_nearest_sets,
    pack_sets,
    find_similar_pairs,
)
from cotaste.scaling.budgets import task_count, task_rows
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import single_pass_join


def find_similar_users(ratings: DataFrame, count: int = 5) -> DataFrame:
    """Return each user's ``count`` approximate nearest neighbors, with their exact ``jaccard`` item similarity."""
    neighbors = approx_nearest_sets(pack_sets(ratings, "user_id", "item_id"), count)
    return neighbors.selectExpr("id AS user_id", "neighbor_id", "rank", "jaccard")


def find_near_duplicate_profiles(
    ratings: DataFrame, min_common: int = 10, min_jaccard: float = 0.8
) -> DataFrame:
    """Return the pairs user_a < user_b who rated nearly the same items, with ``common_items`` and ``jaccard``."""
    profiles = pack_sets(ratings, "user_id", "item_id", min_size=min_common)
    pairs = find_similar_pairs(profiles, min_jaccard).where(f"common >= {min_common}")
    return pairs.selectExpr(
        "id_a AS user_a", "id_b AS user_b", "common AS common_items", "jaccard"
    )


def find_suspicious_accounts(
    ratings: DataFrame,
    watches: DataFrame,
    min_evidence: int = 10,
    min_jaccard: float = 0.8,
) -> DataFrame:
    """Return accounts that look coordinated or automated, with their ``reasons`` and supporting statistics.

    Each reason requires at least ``min_evidence`` items or rows:

    - ``cloned``: another account rated nearly the same items (see ``closest_user``). The search is exact.
    - ``flood``: one item was rated repeatedly, which contributes quadratically to the matrix.
    - ``burst``: many items were rated within one clock minute. Timestamps truncated to midnight are ignored.
    - ``unwatched_extremes``: at least 90% of rated items were never watched, and at least 90% of ratings are
      within half a star of the minimum or maximum, which is typical of shilling attacks.
    """
    extreme_expr = (
        f"rating <= {MIN_RATING + 0.5}D OR rating >= {MAX_RATING - 0.5}D AS extreme"
    )
    minute_expr = f"IF(unix_micros(rated_at) % {MICROS_PER_DAY}L <> 0, {time_bucket('rated_at', MICROS_PER_MINUTE)}, NULL) AS minute"
    interactions = union_by_name(
        ratings.selectExpr(*USER_ITEM_KEYS, extreme_expr, minute_expr),
        watches.selectExpr(*USER_ITEM_KEYS, "true AS watched"),
    )
    # Repartition light accounts by user into bounded partitions, so they are aggregated without another shuffle.
    split = split_heavy_groups(interactions, "user_id", task_rows(ratings.sparkSession))
    activity_stats = _aggregate_activity_stats(
        split.light.repartition(
            task_count(ratings.sparkSession, split.light_rows), "user_id"
        )
    )
    if split.heavy is not None:
        activity_stats = union_by_name(
            activity_stats, _aggregate_activity_stats(split.heavy)
        )
    # Only the best match is needed, which avoids an all-pairs comparison within a group of cloned accounts.
    profiles = pack_sets(ratings, "user_id", "item_id", min_size=min_evidence)
    best_matches = find_best_matches(profiles, min_jaccard, min_evidence).toDF(
        "user_id", "closest_user", "closest_jaccard"
    )
    accounts = single_pass_join(activity_stats, best_matches, "user_id", "left")
    reason_conditions = {
        "cloned": "closest_user IS NOT NULL",
        "flood": f"most_repeats >= {min_evidence}",
        "burst": f"busiest_minute >= {min_evidence}",
        "unwatched_extremes": f"distinct_items >= {min_evidence} AND unwatched_share >= 0.9D AND extreme_share >= 0.9D",
    }
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in reason_conditions.items()
    )
    stat_columns = accounts.columns[1:]
    return accounts.selectExpr(
        "user_id", f"concat_ws(',', {reason_exprs}) AS reasons", *stat_columns
    ).where("reasons <> ''")


def _aggregate_activity_stats(interactions: DataFrame) -> DataFrame:
    """Aggregate ``interactions`` into per-rater statistics, computed both overall (null ``span``) and per minute."""
    with_span = interactions.selectExpr(
        "*", "explode(IF(minute IS NULL, array(minute), array(NULL, minute))) AS span"
    )
    pair_stats = aggregate_by(
        with_span,
        [*USER_ITEM_KEYS, "span"],
        times="count(extreme)",
        extremes="count_if(extreme)",
        watched="max(watched)",
    )
    stat_exprs = {
        "rating_count": "sum(times)",
        "distinct_items": "count(*)",
        "most_repeats": "max(times)",
        "busiest_minute": "count(span)",
        "unwatched_share": "1 - count(watched) / count(*)",
        "extreme_share": "try_divide(sum(extremes), sum(times))",
    }
    span_stats = aggregate_by(
        pair_stats.where("times > 0 OR span IS NOT NULL"),
        ["user_id", "span"],
        **stat_exprs,
    )
    overall_exprs = {
        name: f"max(IF(span IS NULL, {name}, NULL))" for name in stat_exprs
    }
    return aggregate_by(
        span_stats,
        "user_id",
        **overall_exprs | {"busiest_minute": "max(busiest_minute)"},
    )
