"""Item transitions and sessionization over watch events.

A shared account can hold a large share of all watches, so no step sorts a user's entire history.
Events are grouped into fixed time buckets, and only one or two rows per bucket are sorted across buckets.
"""

from pyspark.sql import DataFrame

from cotaste.frames import ITEM_PAIR_KEYS, USER_ITEM_KEYS, aggregate_by
from cotaste.functions.times import MICROS_PER_HOUR, time_bucket
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.pairs import member_pairs
from cotaste.scaling.staging import stage


def next_watch_transitions(watches: DataFrame) -> DataFrame:
    """Return the count and probability of direct transitions from ``item_id`` to a different ``next_item_id``.

    Each user's timestamped watches are deduplicated and ordered by time, then item.
    """
    distinct_watches = aggregate_by(
        watches.where("watched_at IS NOT NULL"), [*USER_ITEM_KEYS, "watched_at"]
    )
    hour_window = "OVER (PARTITION BY user_id, hour ORDER BY watched_at, item_id)"
    hourly = distinct_watches.selectExpr(
        "*", f"{time_bucket('watched_at', MICROS_PER_HOUR)} AS hour"
    ).selectExpr(
        "*",
        f"lead(item_id) {hour_window} AS following",
        f"lag(item_id) {hour_window} AS preceding",
    )
    # Move each hour's first and last watch to the null-hour partition, so lead() finds successors across hours.
    transitions = hourly.selectExpr(
        *USER_ITEM_KEYS,
        "watched_at",
        "following",
        "IF(following IS NULL OR preceding IS NULL, NULL, hour) AS hour",
    ).selectExpr(
        "item_id", f"coalesce(following, lead(item_id) {hour_window}) AS next_item_id"
    )
    counts = aggregate_by(
        transitions.where("item_id <> next_item_id"),
        ["item_id", "next_item_id"],
        transitions="count(*)",
    )
    return with_group_values(
        stage(counts), "item_id", departures="sum(transitions)"
    ).selectExpr(
        "item_id",
        "next_item_id",
        "transitions",
        "transitions / departures AS probability",
    )


def sessionize_watches(
    watches: DataFrame, max_gap: int = 3 * MICROS_PER_HOUR
) -> DataFrame:
    """Return (user_id, session, item_id) rows, starting a new session after a gap of over ``max_gap`` microseconds.

    Such a gap cannot fall within a time bucket of width ``max_gap``, so session boundaries depend only on
    each bucket's first and last timestamps. An item may appear more than once in a session.
    """
    bucketed = watches.where("watched_at IS NOT NULL").selectExpr(
        *USER_ITEM_KEYS,
        f"{time_bucket('watched_at', max_gap)} AS period",
        "unix_micros(watched_at) AS micros",
    )
    period_items = stage(
        aggregate_by(
            bucketed,
            ["user_id", "period", "item_id"],
            opened="min(micros)",
            closed="max(micros)",
        )
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY period)"
    sessions = (
        aggregate_by(
            period_items.frame,
            ["user_id", "period"],
            opened="min(opened)",
            closed="max(closed)",
        )
        .selectExpr(
            "user_id",
            "period",
            f"opened - lag(closed) {user_window} > {max_gap}L AS after_pause",
        )
        .selectExpr(
            "user_id", "period", f"count_if(after_pause) {user_window} AS session"
        )
    )
    return lookup_join(period_items, sessions, ["user_id", "period"]).select(
        "user_id", "session", "item_id"
    )


def session_cooccurrence(
    watches: DataFrame, max_gap: int = 3 * MICROS_PER_HOUR
) -> DataFrame:
    """For each pair item_a < item_b, count the ``sessions`` containing both and their distinct users (``user_count``)."""
    pairs = member_pairs(
        stage(sessionize_watches(watches, max_gap)).frame,
        ["user_id", "session"],
        "item_id",
    )
    per_user = aggregate_by(
        pairs.selectExpr("user_id", "a.item_id AS item_a", "b.item_id AS item_b"),
        ["user_id", *ITEM_PAIR_KEYS],
        sessions="count(*)",
    )
    return aggregate_by(
        per_user, ITEM_PAIR_KEYS, sessions="sum(sessions)", user_count="count(*)"
    )
