"""Stores for the recommender's inputs: ratings, profiles, watch history and titles."""

from pyspark.sql import DataFrame

from cotaste import schemas
from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.operators.profiles import collect_repeated_elements, explode_profiles
from cotaste.operators.ratings import current_ratings
from cotaste.operators.titles import latest_titles
from cotaste.sources import layouts
from cotaste.stores.base import (
    Commit,
    MergeStrategy,
    Store,
    TableSpec,
    merge_by_latest,
    merge_by_sum,
)


def _build_upsert_report(
    store: Store, table: TableSpec, keys: list[str], value_col: str, commit: Commit
) -> DataFrame:
    """Return the current table with each key's value before ``commit`` and the upsert ``action`` applied since."""
    previous_df = store.read(table, before=commit).withColumnRenamed(
        value_col, f"old_{value_col}"
    )
    action_expr = (
        f"CASE WHEN old_{value_col} IS NULL THEN 'inserted' WHEN {value_col} <> old_{value_col} THEN 'updated'"
        " ELSE 'unchanged' END AS action"
    )
    return (
        store.read(table).join(previous_df, keys, "left").selectExpr("*", action_expr)
    )


class RatingStore(Store):
    """Upserts one rating per user and item. The latest commit wins; within a commit, the highest ``seq`` wins."""

    RATINGS = TableSpec(
        "ratings", schemas.RATINGS, merge_by_latest(USER_ITEM_KEYS, "rating")
    )
    tables = (RATINGS,)
    layout = layouts.RATINGS

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        commit.write(
            self.RATINGS, aggregate_by(df, USER_ITEM_KEYS, rating="max_by(rating, seq)")
        )

    def report(self, commit: Commit) -> DataFrame:
        """Return every stored rating with its upsert ``action`` relative to the snapshot before ``commit``."""
        return _build_upsert_report(
            self, self.RATINGS, USER_ITEM_KEYS, "rating", commit
        ).drop("old_rating")


class CurrentRatingStore(Store):
    """Keeps the latest rating per user and item by ``rated_at``, tolerating out-of-order and duplicate rows."""

    RATINGS = TableSpec(
        "ratings",
        {**schemas.RATINGS, "rated_at": "timestamp"},
        MergeStrategy(current_ratings),
    )
    tables = (RATINGS,)

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        commit.write(self.RATINGS, current_ratings(df))


class RatingLog(Store):
    """Records every numbered rating line (seq, line), either parsed in ``LOADED`` or verbatim in ``REJECTED``."""

    LOADED = TableSpec("loaded", {"line_no": "bigint", **schemas.RATINGS})
    REJECTED = TableSpec("rejected", {**schemas.LINES, "reason": "string"})
    tables = (LOADED, REJECTED)

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        parsed_df = (
            layouts.RATINGS.parse(df).withColumnRenamed("seq", "line_no").persist()
        )
        try:
            commit.write(self.LOADED, parsed_df.where("reason IS NULL"))
            commit.write(self.REJECTED, parsed_df.where("reason IS NOT NULL"))
        finally:
            parsed_df.unpersist()

    def statuses(self) -> DataFrame:
        """Return each line's ``status``, 'loaded' or 'quarantined', with the parsed values of loaded lines."""
        return union_by_name(
            self.read(self.LOADED).selectExpr(
                "line_no", "'loaded' AS status", *schemas.RATINGS
            ),
            self.read(self.REJECTED).selectExpr("line_no", "'quarantined' AS status"),
        )


class ProfileStore(Store):
    """Stores append-only user profiles.

    Each entry is stored as a row with an occurrence count, so a new rating writes one row regardless of profile size.
    """

    ENTRIES = TableSpec(
        "entries",
        {**schemas.RATINGS, "times": "bigint"},
        merge_by_sum([*USER_ITEM_KEYS, "rating"], "times"),
    )
    tables = (ENTRIES,)
    layout = layouts.RATINGS

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        commit.write(
            self.ENTRIES,
            aggregate_by(df, [*USER_ITEM_KEYS, "rating"], times="count(*)"),
        )

    def add_archive(self, label: str, lines: DataFrame, strict: bool = False) -> Commit:
        """Like ``add_lines``, for lines that each contain a whole profile."""

        def write_profiles(commit: Commit) -> None:
            self._absorb(
                commit,
                explode_profiles(commit.intake(strict).load(lines, layouts.PROFILES)),
            )

        return self.commit(label, write_profiles)

    def profiles(self) -> DataFrame:
        """Return each user's sorted ``entries`` and ``entry_count``."""
        entry_counts = self.read(self.ENTRIES)
        return collect_repeated_elements(
            entry_counts,
            "user_id",
            "struct(item_id, rating)",
            "entries",
            entry_count="sum(times)",
        )

    def report(self, commit: Commit) -> DataFrame:
        """Return every profile with the number of entries ``added`` by ``commit``."""
        added_counts = aggregate_by(
            self.written(self.ENTRIES, commit), "user_id", added="sum(times)"
        )
        profiles = self.profiles().join(added_counts, "user_id", "left")
        return profiles.selectExpr("user_id", "entries", "coalesce(added, 0) AS added")


class HistoryStore(Store):
    """Stores the distinct watched (user_id, item_id) pairs."""

    WATCHED = TableSpec("watched", schemas.HISTORY, index="user_id")
    tables = (WATCHED,)
    layout = layouts.HISTORY

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        commit.write(self.WATCHED, self.unknown(self.WATCHED, df))

    def report(self, commit: Commit) -> DataFrame:
        """Return the pairs as of ``commit``, with ``is_new`` flagging those it inserted."""
        return union_by_name(
            self.read(self.WATCHED, before=commit).selectExpr("*", "false AS is_new"),
            self.written(self.WATCHED, commit).selectExpr("*", "true AS is_new"),
        )


class TitleStore(Store):
    """Upserts one title per item. The latest commit wins; within a commit, the highest ``seq`` wins."""

    TITLES = TableSpec(
        "titles",
        {"item_id": "bigint", "title": "string"},
        merge_by_latest(["item_id"], "title"),
    )
    tables = (TITLES,)
    layout = layouts.TITLES

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        commit.write(self.TITLES, latest_titles(df))

    def report(self, commit: Commit) -> DataFrame:
        """Return every title with its ``old_title`` before ``commit`` and the upsert ``action`` applied since."""
        return _build_upsert_report(self, self.TITLES, ["item_id"], "title", commit)
