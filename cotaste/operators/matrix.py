"""The sparse item co-occurrence matrix, stored as cells (item_a, item_b, cnt).

Each cell is the sum over users of (times they rated item_a) * (times they rated item_b). The matrix is symmetric
and includes its diagonal. Only the upper triangle is counted and shuffled; it is mirrored afterwards.
"""

from pyspark.sql import DataFrame

from cotaste.frames import ITEM_PAIR_KEYS, USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.operators.profiles import collect_repeated_elements
from cotaste.scaling.budgets import task_count
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import lookup_join, tiled_join
from cotaste.scaling.pairs import max_light_group_size, member_pairs
from cotaste.scaling.staging import Staged, frame_of, stage, ensure_staged


def count_item_pairs(df: DataFrame, basket_column: str = "user_id") -> DataFrame:
    """Return the upper triangle (item_a <= item_b) with each cell's ``cnt`` and ``common_users``.

    Items are paired within each value of ``basket_column``. ``common_users`` counts each basket once, so on
    the diagonal it is the number of distinct baskets containing the item.
    """
    pairs = member_pairs(
        df.select(basket_column, "item_id"),
        basket_column,
        "item_id",
        diagonal=True,
        times="count(*)",
    )
    weighted_pairs = pairs.selectExpr(
        "a.item_id AS item_a", "b.item_id AS item_b", "a.times * b.times AS cnt"
    )
    return aggregate_by(
        weighted_pairs, ITEM_PAIR_KEYS, cnt="sum(cnt)", common_users="count(*)"
    )


def symmetrize(triangle: DataFrame, *value_exprs: str) -> DataFrame:
    """Mirror an upper triangle into a full symmetric matrix, selecting the columns or expressions ``value_exprs``."""
    mirrored = triangle.selectExpr(
        "*", "explode(IF(item_a = item_b, array(false), array(false, true))) AS flipped"
    )
    return mirrored.selectExpr(
        "IF(flipped, item_b, item_a) AS item_a",
        "IF(flipped, item_a, item_b) AS item_b",
        *value_exprs,
    )


def cooccurrence(df: DataFrame, basket_column: str = "user_id") -> DataFrame:
    """Return the full co-occurrence matrix of ``df``. Duplicate rows are counted and rating values are ignored."""
    return symmetrize(count_item_pairs(df, basket_column), "cnt")


def count_profile_pairs(profiles: DataFrame) -> DataFrame:
    """Return the upper triangle for nested profiles (seq, entries), treating each row as one basket.

    Profiles are already grouped, so pairs are generated within each row. Only oversized ones are exploded and tiled.
    """
    max_entries = max_light_group_size(profiles)
    size_stats = aggregate_by(
        profiles, [], longest="max(size(entries))", pairs="sum(pow(size(entries), 2))"
    ).first()
    cells = (
        profiles.where(f"size(entries) <= {max_entries}")
        .selectExpr("entries.item_id AS items")
        .repartition(task_count(profiles.sparkSession, (size_stats.pairs or 0) / 2))
        .selectExpr("items", "explode(items) AS item_a")
        .selectExpr("item_a", "explode(items) AS item_b", "1L AS cnt")
        .where("item_a <= item_b")
    )
    if (size_stats.longest or 0) > max_entries:
        heavy_entries = profiles.where(f"size(entries) > {max_entries}").selectExpr(
            "seq", "explode(entries.item_id) AS item_id"
        )
        cells = union_by_name(cells, count_item_pairs(heavy_entries, "seq"))
    return aggregate_by(cells, ITEM_PAIR_KEYS, cnt="sum(cnt)")


def profile_cooccurrence(profiles: DataFrame) -> DataFrame:
    """Return the full co-occurrence matrix of nested profiles (seq, entries)."""
    return symmetrize(count_profile_pairs(profiles), "cnt")


def cooccurrence_delta(counts: DataFrame) -> DataFrame:
    """Return the delta to add to each cell when users' rating counts change from ``before`` to ``after``.

    ``counts`` (user_id, item_id, before, after) must list every item of the affected users. Only changed
    items are paired with the rest, using the identity 2 (a'b' - ab) = (a' - a)(b' + b) + (b' - b)(a' + a).
    """
    changed_items = counts.where("after <> before").selectExpr(
        "user_id", "item_id AS moved", "after - before AS step"
    )
    all_items = counts.selectExpr(
        "user_id", "item_id AS other", "after + before AS level"
    )
    delta_terms = tiled_join(changed_items, all_items, "user_id").selectExpr(
        "least(moved, other) AS item_a",
        "greatest(moved, other) AS item_b",
        "step * level AS part",
    )
    triangle = aggregate_by(
        delta_terms, ITEM_PAIR_KEYS, cnt="sum(part) DIV IF(item_a = item_b, 1, 2)"
    )
    return symmetrize(triangle.where("cnt <> 0"), "cnt")


def row_totals(cells: DataFrame) -> DataFrame:
    """Return the ``total`` of each item's matrix row. The matrix does not have to be symmetric."""
    return aggregate_by(
        cells.selectExpr("item_a AS item_id", "cnt"), "item_id", total="sum(cnt)"
    )


def item_totals(ratings: DataFrame) -> DataFrame:
    """Return each item's row ``total`` and ``diagonal`` cell in the matrix of ``ratings``, without generating pairs.

    Each rating pairs with all ratings by the same user, so it adds that user's profile size to its item's row total.
    """
    counts = stage(aggregate_by(ratings, USER_ITEM_KEYS, times="count(*)"))
    with_profile_size = with_group_values(counts, "user_id", profile_size="sum(times)")
    return aggregate_by(
        with_profile_size,
        "item_id",
        total="sum(times * profile_size)",
        diagonal="sum(times * times)",
    )


def with_totals(
    cells: DataFrame | Staged, totals: DataFrame | Staged | None = None
) -> DataFrame:
    """Join each cell with the row ``total`` of its candidate item, item_b.

    ``totals`` (item_id, total) defaults to the row sums of ``cells``. Cells whose total is missing or zero,
    as can happen in a pruned or externally built matrix, cannot be normalized and are dropped.
    """
    totals = ensure_staged(row_totals(frame_of(cells)) if totals is None else totals)
    divisors = totals.where("total <> 0").select("item_id AS item_b", "total")
    return lookup_join(cells, divisors, "item_b").select(
        *frame_of(cells).columns, "total"
    )


def normalize_cells(cells: DataFrame | Staged) -> DataFrame:
    """Add the candidate item's ``total`` and the unrounded ``weight`` (cnt / total) to each cell."""
    return with_totals(cells).selectExpr("*", "cnt / total AS weight")


def item_neighbors(cells: DataFrame) -> DataFrame:
    """Collect each matrix row into a sorted array of ``neighbors`` (item_id, cnt), with the row ``total``."""
    cell_counts = aggregate_by(
        cells.withColumnRenamed("item_a", "item_id"),
        ["item_id", "item_b", "cnt"],
        times="count(*)",
    )
    return collect_repeated_elements(
        cell_counts,
        "item_id",
        "struct(item_b AS item_id, cnt)",
        "neighbors",
        total="sum(cnt * times)",
    )
