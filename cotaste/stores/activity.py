"""Stores that track viewing activity over time. Late data is always accepted, so there is no watermark."""

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.times import MICROS_PER_DAY, time_bucket
from cotaste.scaling.budgets import broadcast_bytes, task_count
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.ranking import top_per_group
from cotaste.scaling.staging import stage
from cotaste.stores.base import (
    Commit,
    MergeStrategy,
    Store,
    TableSpec,
    merge_by_latest,
    merge_by_sum,
)

_TIME_BUCKET_SIZE = 4 * MICROS_PER_DAY
# Approximate size in bytes of a stored event and of a broadcast group key.
_EVENT_BYTES = 16
_GROUP_BYTES = 40
_GROUP_KEYS = [*USER_ITEM_KEYS, "period"]
_RATING_KEYS = [*USER_ITEM_KEYS, "rating", "rated_at"]
_EVENT_COLUMNS = {
    **schemas.HISTORY,
    "period": "bigint",
    "happened_at": "timestamp",
    "rating": "double",
}


class TrendingStore(Store):
    """Ranks the most watched items in sliding windows of ``days`` days, one starting at every UTC midnight.

    Watch events are deduplicated by user, item and timestamp, then counted per day. Only the
    windows affected by a commit are re-ranked.
    """

    VIEWINGS = TableSpec(
        "viewings",
        {**schemas.HISTORY, "watched_at": "timestamp"},
        index="watched_at",
        partition_by=time_bucket("watched_at", MICROS_PER_DAY),
    )
    DAILY = TableSpec(
        "daily",
        {"day": "bigint", "item_id": "bigint", "viewings": "bigint"},
        merge_by_sum(["day", "item_id"], "viewings"),
        index="day",
        partition_by="day",
    )
    RANKINGS = TableSpec(
        "rankings",
        {
            "window_start": "timestamp",
            "rank": "int",
            "item_id": "bigint",
            "viewings": "bigint",
        },
        merge_by_latest(["window_start", "rank"], "item_id", "viewings"),
    )
    tables = (VIEWINGS, DAILY, RANKINGS)

    def __init__(self, spark: SparkSession, path: str, days: int = 7, length: int = 10):
        super().__init__(spark, path)
        self._days = days
        self._length = length

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        new_viewings = commit.write(
            self.VIEWINGS,
            self.unknown(self.VIEWINGS, df.where("watched_at IS NOT NULL")),
        )
        viewings_by_day = new_viewings.selectExpr(
            f"{time_bucket('watched_at', MICROS_PER_DAY)} AS day", "item_id"
        )
        daily_deltas = commit.write(
            self.DAILY,
            aggregate_by(viewings_by_day, ["day", "item_id"], viewings="count(*)"),
        )
        # Windows containing a changed day start up to ``max_offset`` days before it and end up to as many days after.
        max_offset = self._days - 1
        day_offsets = aggregate_by(daily_deltas, "day").selectExpr(
            "day", f"explode(sequence({-max_offset}, {max_offset})) AS shift"
        )
        nearby_days = stage(
            aggregate_by(
                day_offsets.selectExpr("day + shift AS day", "shift"),
                "day",
                touched="min(shift) <= 0",
            )
        )
        window_counts = union_by_name(
            self.read(self.DAILY, within=nearby_days.select("day")), daily_deltas
        ).selectExpr(
            f"explode(sequence(day - {max_offset}, day)) AS first_day",
            "item_id",
            "viewings",
        )
        affected_counts = lookup_join(
            window_counts,
            nearby_days.where("touched").select("day AS first_day"),
            "first_day",
        )
        window_totals = aggregate_by(
            affected_counts, ["first_day", "item_id"], viewings="sum(viewings)"
        )
        rankings = top_per_group(
            window_totals, "first_day", "viewings DESC, item_id", self._length
        )
        commit.write(
            self.RANKINGS,
            rankings.selectExpr(
                "*", f"timestamp_micros(first_day * {MICROS_PER_DAY}L) AS window_start"
            ),
        )


def union_rating_and_watch_events(ratings: DataFrame, watches: DataFrame) -> DataFrame:
    """Union timestamped ratings and watches (batch or streaming) into one input for ``ConfirmedRatingStore``.

    Watch events have a null ``rating``.
    """
    return union_by_name(
        ratings.selectExpr(*USER_ITEM_KEYS, "rated_at AS happened_at", "rating"),
        watches.selectExpr(*USER_ITEM_KEYS, "watched_at AS happened_at"),
    ).where("happened_at IS NOT NULL")


class ConfirmedRatingStore(Store):
    """Stores ratings made within 24 hours after a viewing of the item, each with the latest matching ``watched_at``.

    Ratings and watches may arrive in either order. Events are grouped by user, item and a multi-day time bucket
    (``period``); a watch is also copied to the next bucket if its 24-hour window extends into it. A commit recomputes
    only the groups it adds events to. Within a group, a running maximum matches each rating to its viewing, which
    avoids a many-to-many join of ratings and watches.
    """

    EVENTS = TableSpec(
        "events",
        _EVENT_COLUMNS,
        MergeStrategy(lambda df: aggregate_by(df, list(_EVENT_COLUMNS))),
        index="user_id",
        partition_by="period",
    )
    CONFIRMED = TableSpec(
        "confirmed",
        {**schemas.RATINGS, "rated_at": "timestamp", "watched_at": "timestamp"},
        MergeStrategy(
            lambda df: aggregate_by(df, _RATING_KEYS, watched_at="max(watched_at)")
        ),
    )
    tables = (EVENTS, CONFIRMED)

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        valid_until = f"timestamp_micros(unix_micros(happened_at) + IF(rating IS NULL, {MICROS_PER_DAY}L, 0))"
        first_period = time_bucket("happened_at", _TIME_BUCKET_SIZE)
        last_period = time_bucket(valid_until, _TIME_BUCKET_SIZE)
        bucketed_events = df.selectExpr(
            "*", f"explode(sequence({first_period}, {last_period})) AS period"
        )
        event_count = bucketed_events.count()
        events = commit.write(
            self.EVENTS,
            bucketed_events,
            self._partitions(self.EVENTS, event_count * _EVENT_BYTES),
            distinct=True,
        )
        events = events.selectExpr("*", "true AS fresh")
        if commit.version > 1 and event_count * _GROUP_BYTES <= broadcast_bytes(
            self.spark
        ):
            events = union_by_name(
                events,
                self.read(self.EVENTS, within=stage(aggregate_by(events, _GROUP_KEYS))),
            )
        elif commit.version > 1:
            # Too many group keys to broadcast: filtering on them would add a shuffle, so filter by period only.
            periods = stage(aggregate_by(events, "period"))
            existing_events = lookup_join(
                self.around(self.EVENTS, periods),
                periods,
                "period",
                "left_semi",
                rescan=True,
            )
            events = union_by_name(events, existing_events)
            event_count = event_count + existing_events.count()
        events = events.repartition(task_count(self.spark, event_count), *_GROUP_KEYS)
        # The default window frame includes ties, so a watch with the same timestamp as the rating matches.
        last_watch_expr = (
            "max(IF(rating IS NULL, happened_at, NULL))"
            " OVER (PARTITION BY user_id, item_id, period ORDER BY happened_at) AS watched_at"
        )
        is_affected_expr = "max(fresh) OVER (PARTITION BY user_id, item_id, period ORDER BY happened_at) AS touched"
        matches = events.selectExpr(
            *_GROUP_KEYS,
            "rating",
            "happened_at AS rated_at",
            last_watch_expr,
            is_affected_expr,
        ).where(
            f"touched AND rating IS NOT NULL AND unix_micros(rated_at) - unix_micros(watched_at) <= {MICROS_PER_DAY}L"
        )
        # A rating belongs to exactly one period, so its duplicates are already in the same partition.
        commit.write(
            self.CONFIRMED,
            aggregate_by(
                matches, [*_RATING_KEYS, "period"], watched_at="max(watched_at)"
            ),
        )
