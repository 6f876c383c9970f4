"""Stores for the ranked recommendation lists served to users."""

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.frames import USER_ITEM_KEYS, content_digest, union_by_name, aggregate_by
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.ranking import top_per_group
from cotaste.scaling.staging import stage
from cotaste.sources import layouts
from cotaste.stores.base import Commit, MergeStrategy, Store, TableSpec, merge_by_latest

_SLOT_KEYS = ["user_id", "rank"]
_SLOT_COLUMNS = {"user_id": "bigint", "rank": "int"}


class ServingStore(Store):
    """The item served in each (user, rank) slot. ``add`` takes a full snapshot of the lists and writes only the diff."""

    SLOTS = TableSpec(
        "slots",
        {**_SLOT_COLUMNS, "item_id": "bigint"},
        merge_by_latest(_SLOT_KEYS, "item_id"),
    )
    CHANGES = TableSpec(
        "changes", {**_SLOT_COLUMNS, "old_item_id": "bigint", "new_item_id": "bigint"}
    )
    tables = (SLOTS,)

    def _absorb(self, commit: Commit, rows: DataFrame) -> None:
        old_slots = self.read(self.SLOTS).selectExpr(
            *_SLOT_KEYS, "item_id AS old_item_id"
        )
        slots = old_slots.join(
            rows.selectExpr(*_SLOT_KEYS, "item_id AS new_item_id"), _SLOT_KEYS, "full"
        )
        changes = commit.write(
            self.CHANGES, slots.where("old_item_id IS DISTINCT FROM new_item_id")
        )
        commit.write(self.SLOTS, changes.withColumnRenamed("new_item_id", "item_id"))

    def changes(self, commit: Commit) -> DataFrame:
        """Return the slots that ``commit`` inserted, updated or deleted. A missing old or new item is null."""
        return self.written(self.CHANGES, commit)


class UnwatchedListStore(Store):
    """Each user's top unwatched items under fixed scores. ``add`` takes watched pairs and promotes the next-best items."""

    SCORES = TableSpec(
        "scores", {**schemas.HISTORY, "score": "double"}, index="user_id"
    )
    WATCHED = TableSpec(
        "watched", schemas.HISTORY, MergeStrategy(distinct_pairs), index="user_id"
    )
    LISTS = TableSpec(
        "lists",
        {**_SLOT_COLUMNS, "item_id": "bigint", "score": "double"},
        merge_by_latest(_SLOT_KEYS, "item_id", "score"),
        index="user_id",
    )
    tables = (SCORES, WATCHED, LISTS)
    layout = layouts.HISTORY

    def __init__(self, spark: SparkSession, path: str, length: int = 10):
        super().__init__(spark, path)
        self._length = length

    def start(self, scores: DataFrame) -> Commit:
        """Store the maximum score per user-item pair and the initial lists. Must be called before ``add``."""

        def write(commit: Commit) -> None:
            max_scores = commit.write(
                self.SCORES, aggregate_by(scores, USER_ITEM_KEYS, score="max(score)")
            )
            commit.write(self.LISTS, self._ranked(max_scores))

        return self.begin(
            f"scores-{content_digest(scores.select(*self.SCORES.columns))}", write
        )

    def _absorb(self, commit: Commit, rows: DataFrame) -> None:
        new_watched = commit.write(self.WATCHED, distinct_pairs(rows))
        current_lists = stage(
            self.read(self.LISTS, within=stage(aggregate_by(new_watched, "user_id")))
        ).frame
        affected_users = stage(
            aggregate_by(
                current_lists.join(new_watched, USER_ITEM_KEYS, "left_semi"), "user_id"
            )
        )
        if not affected_users.rows:
            return
        all_watched = union_by_name(
            self.read(self.WATCHED, within=affected_users), new_watched
        )
        new_lists = self._ranked(
            self.read(self.SCORES, within=affected_users).join(
                all_watched, USER_ITEM_KEYS, "left_anti"
            )
        )
        # Lists never grow, so the old slots are a superset of the new ones. Slots left without an item are deleted.
        slots = current_lists.select(*_SLOT_KEYS).join(
            affected_users.frame, "user_id", "left_semi"
        )
        commit.write(self.LISTS, slots.join(new_lists, _SLOT_KEYS, "left"))

    def _ranked(self, scores: DataFrame) -> DataFrame:
        return top_per_group(scores, "user_id", "score DESC, item_id", self._length)
