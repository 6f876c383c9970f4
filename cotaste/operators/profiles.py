"""Nested per-user views of ratings and watches.

These are outputs for downstream systems. Scoring does not depend on them, because an entire profile
has to fit in one row.
"""

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, aggregate_by
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.ranking import top_per_group
from cotaste.scaling.staging import stage


def collect_repeated_elements(
    counts: DataFrame,
    key: str,
    element_expr: str,
    output_column: str,
    **aggregates: str,
) -> DataFrame:
    """Collect a sorted array ``output_column`` per ``key``, repeating each row's ``element_expr`` ``times`` times.

    Duplicates are shuffled as counts and expanded only in the output row, so large numbers of identical rows
    are combined map-side instead of being shuffled to a single task.
    """
    collected = aggregate_by(
        counts,
        key,
        runs=f"sort_array(collect_list(struct({element_expr} AS element, times)))",
        **aggregates,
    )
    expanded_expr = (
        "flatten(transform(runs, run -> array_repeat(run.element, int(run.times))))"
    )
    return collected.selectExpr(key, f"{expanded_expr} AS {output_column}", *aggregates)


def rating_entries(ratings: DataFrame) -> DataFrame:
    """Convert each rating to a user_id and a profile ``entry`` struct (item_id, rating)."""
    return ratings.selectExpr("user_id", "struct(item_id, rating) AS entry")


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into ``entries``, sorted by item and then rating, with their ``entry_count``."""
    # Grouping keys normalize -0.0 to 0.0, but profile lines must preserve the sign.
    keyed = ratings.selectExpr(
        "*", "rating AS level", "IF(rating = 0, string(rating), NULL) AS zero"
    )
    counts = aggregate_by(
        keyed,
        [*USER_ITEM_KEYS, "level", "zero"],
        rating="max(rating)",
        times="count(*)",
    )
    return collect_repeated_elements(
        counts,
        "user_id",
        "struct(item_id, rating)",
        "entries",
        entry_count="sum(times)",
    )


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles into one (user_id, item_id, rating) row per entry."""
    return profiles.selectExpr("user_id", "inline(entries)")


def watch_lists(history: DataFrame) -> DataFrame:
    """Collect each user's ``item_ids`` in ascending order, including duplicates, and count their ``distinct_items``."""
    counts = aggregate_by(history, USER_ITEM_KEYS, times="count(*)")
    return collect_repeated_elements(
        counts, "user_id", "item_id", "item_ids", distinct_items="count(*)"
    )


def sample_profiles(ratings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample at most ``size`` items per user, with an inverse-probability ``weight``.

    Items are ranked by a hash of the user-item pair, so the sample is unaffected by row order and duplicates.
    """
    pairs = with_group_values(
        stage(distinct_pairs(ratings)), "user_id", profile_size="count(*)"
    )
    hashed = pairs.selectExpr("*", f"xxhash64({seed}L, user_id, item_id) AS draw")
    sampled = top_per_group(hashed, "user_id", "draw, item_id", size)
    return sampled.selectExpr(
        *USER_ITEM_KEYS,
        "profile_size",
        f"profile_size / least(profile_size, {size}) AS weight",
    )
