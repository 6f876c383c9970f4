"""Greedy maximum coverage: select a small set of items that together cover as many users as possible."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cotaste.frames import aggregate_by
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage, staging_scope


@staging_scope()
def covering_items(rows: DataFrame, picks: int = 30, shortlist: int = 256) -> DataFrame:
    """Greedily select up to ``picks`` items from ``rows`` (user_id, item_id), each covering the most uncovered users.

    Ties go to the smaller item id, duplicate rows count once, and selection stops early when every user is covered.
    Returns (rank, item_id, new_users, covered_users, coverage), where ``coverage`` is a fraction of all users.

    An item's uncovered user count never increases, so selecting from the top ``shortlist`` items is exact as long as
    the best of them outranks the best item outside the shortlist. All pairs are rescanned only when that no longer
    holds. The shortlist size does not affect the result.
    """
    uncovered, selected = stage(distinct_pairs(rows)), []
    total_users = uncovered.frame.select("user_id").distinct().count()
    while uncovered.rows and len(selected) < picks:
        selected += _greedy_picks_from_shortlist(
            uncovered.frame, picks - len(selected), shortlist
        )
        if len(selected) < picks:
            covered_pairs = uncovered.frame.where(
                F.col("item_id").isin([row.item_id for row in selected])
            )
            previous = uncovered
            uncovered = stage(
                lookup_join(
                    previous,
                    aggregate_by(covered_pairs, "user_id"),
                    "user_id",
                    "left_anti",
                )
            )
            previous.discard()
    cumulative_users = list(accumulate(row.users for row in selected))
    columns = {
        "rank": pa.array(range(1, len(selected) + 1), pa.int32()),
        "item_id": pa.array([row.item_id for row in selected], pa.int64()),
        "new_users": pa.array([row.users for row in selected], pa.int64()),
        "covered_users": pa.array(cumulative_users, pa.int64()),
        "coverage": pa.array(
            [user_count / total_users for user_count in cumulative_users], pa.float64()
        ),
    }
    return rows.sparkSession.createDataFrame(pa.table(columns))


def _greedy_picks_from_shortlist(
    pairs: DataFrame, max_picks: int, shortlist: int
) -> list[Row]:
    """Return the next greedy picks (item_id, users), at least one, that a shortlist from ``pairs`` determines exactly.

    Users with the same shortlisted items are grouped into a basket, so each pick scans one row per distinct basket.
    """
    top_items = _top_items_by_users(
        pairs.selectExpr("item_id", "1L AS users"), shortlist + 1
    )
    shortlisted_pairs = pairs.where(
        F.col("item_id").isin([row.item_id for row in top_items[:shortlist]])
    )
    baskets = aggregate_by(
        shortlisted_pairs, "user_id", items="sort_array(collect_list(item_id))"
    )
    baskets, selected = (
        stage(aggregate_by(baskets, "items", users="count(*)")).frame,
        top_items[:1],
    )
    while len(selected) < max_picks:
        selected_ids = F.lit([row.item_id for row in selected]).cast("array<bigint>")
        uncovered = baskets.where(~F.arrays_overlap("items", selected_ids))
        best = _top_items_by_users(
            uncovered.selectExpr("explode(items) AS item_id", "users"), 1
        )
        if not best or any(
            _standing(excluded_item) < _standing(best[0])
            for excluded_item in top_items[shortlist:]
        ):
            break
        selected += best
    return selected


def _top_items_by_users(rows: DataFrame, count: int) -> list[Row]:
    return (
        aggregate_by(rows, "item_id", users="sum(users)")
        .orderBy(F.desc("users"), "item_id")
        .take(count)
    )


def _standing(row: Row) -> tuple[int, int]:
    return -row.users, row.item_id
