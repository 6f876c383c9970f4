"""Filtering, deduplication and aggregation of ratings and watches."""

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.numbers import is_finite
from cotaste.functions.times import MICROS_PER_DAY
from cotaste.scaling.budgets import task_rows
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import Staged, stage

MIN_RATING = 0.5
MAX_RATING = 5.0

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND rating IS NOT NULL AND {is_finite('rating')}"
IS_IN_RATING_RANGE = f"rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D"


def drop_null_ids(rows: DataFrame) -> DataFrame:
    """Drop ratings or watches with a null user_id or item_id."""
    return rows.where(HAS_IDS)


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with both ids and a finite rating. Duplicates are kept and the rating range is not checked."""
    return ratings.where(IS_VALID_RATING)


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct (user_id, item_id) pairs."""
    return aggregate_by(rows, USER_ITEM_KEYS)


def count_users_per_item(rows: DataFrame, output_column: str) -> DataFrame:
    """Count the distinct users of each item as ``output_column``."""
    return aggregate_by(distinct_pairs(rows), "item_id", **{output_column: "count(*)"})


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and item. A null ``rated_at`` sorts first; ties go to the higher rating."""
    latest = aggregate_by(
        ratings, USER_ITEM_KEYS, latest="max(struct(rated_at, rating))"
    )
    return latest.select(*USER_ITEM_KEYS, "latest.rating", "latest.rated_at")


def apply_time_decay(ratings: DataFrame, half_life_days: float = 90) -> DataFrame:
    """Decay timestamped ratings, halving each for every ``half_life_days`` it precedes the user's latest rating."""
    with_latest = with_group_values(
        ratings.select(*USER_ITEM_KEYS, "rating", "rated_at"),
        "user_id",
        latest="max(rated_at)",
    )
    age_days_expr = f"(unix_micros(latest) - unix_micros(rated_at)) / {MICROS_PER_DAY}D"
    return with_latest.selectExpr(
        *USER_ITEM_KEYS,
        f"pow(0.5D, {age_days_expr} / {half_life_days}D) * rating AS rating",
    )


def rating_statistics(ratings: DataFrame, watches: DataFrame) -> DataFrame:
    """Return rating_count, raters, viewers, and the exact mean and median rating for each rated or watched item."""
    histogram = stage(aggregate_by(ratings, ["item_id", "rating"], times="count(*)"))
    item_stats = aggregate_by(
        _with_median_values(histogram, ratings),
        "item_id",
        rating_count="sum(times)",
        mean_rating="sum(rating * times) / sum(times)",
        median_rating="percentile(median_value, 0.5D, times)",
    )
    interactions = union_by_name(
        ratings.selectExpr(*USER_ITEM_KEYS, "true AS rated"),
        watches.selectExpr(*USER_ITEM_KEYS, "true AS seen"),
    )
    pair_flags = aggregate_by(
        interactions, USER_ITEM_KEYS, rated="max(rated)", seen="max(seen)"
    )
    return aggregate_by(
        union_by_name(item_stats, pair_flags),
        "item_id",
        rating_count="coalesce(max(rating_count), 0)",
        raters="count(rated)",
        viewers="count(seen)",
        mean_rating="max(mean_rating)",
        median_rating="max(median_rating)",
    )


def _with_median_values(histogram: Staged, ratings: DataFrame) -> DataFrame:
    """Add a ``median_value`` column with the same median as ``rating`` but low cardinality per item.

    An exact median collects all of an item's distinct values, of which a star scale has only a few. If an
    item has more than fit in one task, approximate percentiles bound its median with a margin of twice the
    approximation error. Values are then clamped to those bounds, which does not change the median.
    """
    max_task_rows = task_rows(ratings.sparkSession)
    if histogram.rows > max_task_rows:
        high_cardinality_items = stage(
            aggregate_by(histogram.frame, "item_id", levels="count(*)"),
            keep=f"levels > {max_task_rows}",
        )
        if high_cardinality_items.rows:
            bounds_expr = "percentile_approx(rating, array(0.4998D, 0.5002D), 10000)"
            median_bounds = aggregate_by(
                lookup_join(ratings, high_cardinality_items, "item_id", "left_semi"),
                "item_id",
                bracket=bounds_expr,
            )
            clamped_expr = (
                "least(greatest(rating, bracket[0]), bracket[1]) AS median_value"
            )
            return lookup_join(histogram, median_bounds, "item_id", "left").selectExpr(
                "*", clamped_expr
            )
    return histogram.frame.selectExpr("*", "rating AS median_value")
