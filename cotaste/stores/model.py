"""Stores for data derived from ratings: the co-occurrence matrix and the scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.frames import ITEM_PAIR_KEYS, USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.times import timestamp_literal
from cotaste.operators.matrix import cooccurrence, cooccurrence_delta, row_totals
from cotaste.operators.scoring import Scorer
from cotaste.scaling.budgets import task_count
from cotaste.scaling.staging import stage
from cotaste.sources import layouts
from cotaste.stores.base import Commit, MergeStrategy, Store, TableSpec, merge_by_sum


class MatrixStore(Store):
    """An incrementally maintained co-occurrence matrix and its row totals.

    The underlying rating counts are also stored, because a new rating pairs with all earlier ratings
    by the same user. An update processes only the affected users and writes only the changed cells.
    """

    RATED = TableSpec(
        "rated",
        {**schemas.HISTORY, "rated_at": "timestamp", "times": "bigint"},
        merge_by_sum([*USER_ITEM_KEYS, "rated_at"], "times"),
        index="user_id",
    )
    CELLS = TableSpec(
        "cells",
        {"item_a": "bigint", "item_b": "bigint", "cnt": "bigint"},
        merge_by_sum(ITEM_PAIR_KEYS, "cnt"),
    )
    TOTALS = TableSpec(
        "totals",
        {"item_id": "bigint", "total": "bigint"},
        merge_by_sum(["item_id"], "total"),
    )
    tables = (RATED, CELLS, TOTALS)
    layout = layouts.RATINGS

    def expire(self, label: str, before: datetime) -> Commit:
        """Delete ratings older than ``before`` and any cells that drop to zero. Ratings without a timestamp are kept."""

        def write(commit: Commit) -> None:
            expired = self.read(self.RATED).where(
                f"rated_at < {timestamp_literal(before)}"
            )
            rating_deltas = commit.write(
                self.RATED,
                expired.selectExpr(*USER_ITEM_KEYS, "rated_at", "-times AS times"),
            )
            self._write_cells(commit, self._change(rating_deltas))

        return self.commit(label, write)

    def report(self, commit: Commit) -> DataFrame:
        """Return every cell with the ``change`` that ``commit`` applied to it, or 0 if unchanged."""
        changes = self.written(self.CELLS, commit).withColumnRenamed("cnt", "change")
        cells = self.read(self.CELLS).join(changes, ITEM_PAIR_KEYS, "left")
        return cells.selectExpr(*ITEM_PAIR_KEYS, "cnt", "coalesce(change, 0) AS change")

    def _absorb(self, commit: Commit, rows: DataFrame) -> None:
        ratings = (
            rows
            if "rated_at" in rows.columns
            else rows.selectExpr("*", "timestamp(NULL) AS rated_at")
        )
        rating_deltas = commit.write(
            self.RATED,
            aggregate_by(ratings, [*USER_ITEM_KEYS, "rated_at"], times="count(*)"),
        )
        self._write_cells(
            commit,
            self._change(rating_deltas) if commit.version > 1 else cooccurrence(rows),
        )

    def _change(self, rating_deltas: DataFrame) -> DataFrame:
        """Compute the cell deltas from applying the signed counts in ``rating_deltas`` to the stored ratings."""
        stored_ratings = self.read(
            self.RATED, within=stage(aggregate_by(rating_deltas, "user_id"))
        )
        counts = aggregate_by(
            union_by_name(
                stored_ratings.selectExpr("*", "times AS stored"), rating_deltas
            ),
            USER_ITEM_KEYS,
            before="coalesce(sum(stored), 0)",
            after="sum(times)",
        )
        return cooccurrence_delta(stage(counts).frame)

    def _write_cells(self, commit: Commit, cells: DataFrame) -> None:
        commit.write(self.TOTALS, row_totals(commit.write(self.CELLS, cells)))


def _sum_scores(rows: DataFrame) -> DataFrame:
    """Sum hundredths per user-item pair. Pairs are unique within a run, so map-side aggregation would only spill."""
    repartitioned = rows.repartition(
        task_count(rows.sparkSession, rows.count()), "user_id"
    )
    return aggregate_by(repartitioned, USER_ITEM_KEYS, hundredths="sum(hundredths)")


class ScoreStore(Store):
    """Scores computed against a fixed matrix. They are sums of whole hundredths, so updates are additive."""

    SCORES = TableSpec(
        "scores",
        {**schemas.HISTORY, "hundredths": "double"},
        MergeStrategy(_sum_scores),
    )
    tables = (SCORES,)
    layout = layouts.RATINGS

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer):
        super().__init__(spark, path)
        self._scorer = scorer

    def _absorb(self, commit: Commit, rows: DataFrame) -> None:
        commit.write(self.SCORES, self._scorer.score_hundredths(rows))

    def scores(self) -> DataFrame:
        """Return the ``score`` of every user-item pair with at least one score term."""
        return self.read(self.SCORES).selectExpr(
            *USER_ITEM_KEYS, "hundredths / 100D AS score"
        )
