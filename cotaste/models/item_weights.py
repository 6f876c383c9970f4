"""Item-to-item weights fitted by ridge regression, so that neighbours with the same raters are not double-counted.

Whether a user rated a target item is predicted from whether they rated its sources, the items that share a rater with
it. The normal equations of that regression use the sources' submatrix of the co-occurrence matrix.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.graph.solver import solve_linear_system
from cotaste.operators.matrix import symmetrize, count_item_pairs
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.budgets import broadcast_bytes, task_count
from cotaste.scaling.joins import fan_out, single_pass_join, lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import Staged, stage

_WEIGHT_KEYS = ["source_item", "item_id"]
_ITEMS_PER_BATCH = 16


def fit_item_weights(
    ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-4
) -> DataFrame:
    """Return (source_item, item_id, common_users, weight), with weights within ``tolerance`` of the ridge solution.

    Items whose equations fit in a task's memory are solved directly. They are batched with items that have similar
    neighbours, so a batch shares the rows it fetches and eliminates common sources once. The remaining items are
    solved together by distributed conjugate gradient.
    """
    pairs = stage(distinct_pairs(ratings))
    cooccurrences = stage(
        symmetrize(count_item_pairs(pairs.frame), "common_users").toDF(
            *_WEIGHT_KEYS, "common_users"
        )
    )
    matrix_rows = stage(_orient_cells_by_degree(cooccurrences))
    source_costs = lookup_join(
        cooccurrences,
        matrix_rows.select("source_item", "size(partners) AS cost"),
        "source_item",
    )
    # The dense matrix takes 8 bytes per pair of sources and is filled from fetched entries of 16 bytes each.
    fits_expr = f"greatest(8 * pow(count(*), 2), 16D * sum(cost)) <= {broadcast_bytes(ratings.sparkSession)}"
    minhash_expr = "min(xxhash64(source_item))"
    items = stage(
        aggregate_by(
            source_costs,
            "item_id",
            fits=fits_expr,
            sources="count(*)",
            cost="sum(cost)",
            anchor=minhash_expr,
        ),
        large="count_if(NOT fits)",
        work="coalesce(sum(IF(fits, cost, 0)), 0)",
    )
    off_diagonal = cooccurrences.where("source_item <> item_id")

    ordered_items = with_position(items.frame.where("fits"), "anchor", "item_id")
    batched = lookup_join(
        off_diagonal,
        ordered_items.selectExpr(
            "item_id", f"position DIV {_ITEMS_PER_BATCH} AS batch"
        ),
        "item_id",
    )
    batch_sources = aggregate_by(
        batched,
        ["batch", "source_item"],
        targets="collect_list(struct(item_id, common_users))",
    )
    num_tasks = task_count(
        ratings.sparkSession, items.measures["work"] / _ITEMS_PER_BATCH
    )
    batches = (
        single_pass_join(batch_sources, matrix_rows, "source_item")
        .repartition(num_tasks, "batch")
        .groupBy("batch")
    )
    direct_weights = batches.applyInArrow(
        _make_direct_solver(penalty),
        f"{cooccurrences.frame.schema.toDDL()}, weight double",
    )
    if not items.measures["large"]:
        return direct_weights
    unknowns = stage(
        lookup_join(
            off_diagonal,
            items.where("NOT fits").select("item_id", "sources"),
            "item_id",
        )
    )
    rater_counts = cooccurrences.where("source_item = item_id").select(
        "source_item", "common_users AS raters"
    )
    return union_by_name(
        direct_weights,
        _solve_iteratively(
            pairs,
            lookup_join(unknowns, rater_counts, "source_item"),
            penalty,
            tolerance,
        ),
    )


def _orient_cells_by_degree(cooccurrences: Staged) -> DataFrame:
    """Store each symmetric entry once, in the row of the item with the lower degree.

    This bounds the length of a row by the square root of the total number of entries.
    """
    degrees = stage(aggregate_by(cooccurrences.frame, "item_id", degree="count(*)"))
    source_degrees = degrees.select("item_id AS source_item", "degree AS own")
    with_degrees = lookup_join(
        lookup_join(cooccurrences, degrees, "item_id"), source_degrees, "source_item"
    )
    oriented = with_degrees.where(
        "own < degree OR own = degree AND source_item <= item_id"
    )
    rows = aggregate_by(
        oriented, "source_item", cells="collect_list(struct(item_id, common_users))"
    )
    return rows.selectExpr(
        "source_item", "cells.item_id AS partners", "cells.common_users AS counts"
    )


def _make_direct_solver(penalty: float) -> Callable[[pa.Table], pa.Table]:
    """Build a task that solves one batch, given each source's degree-oriented row and the ``targets`` that use it."""

    def explode_structs(lists: pa.ChunkedArray) -> list[np.ndarray]:
        lists = lists.combine_chunks()
        return [
            column.to_numpy()
            for column in (lists.value_parent_indices(), *lists.flatten().flatten())
        ]

    def group_targets(
        has_source: np.ndarray,
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Yield groups of targets that share most of their sources, with each group's shared and other sources."""
        remaining = np.argsort(-has_source.sum(axis=1), kind="stable").tolist()
        while remaining:
            group, intersection, union = (
                [],
                has_source[remaining[0]],
                has_source[remaining[0]],
            )
            for target in remaining:
                new_intersection = intersection & has_source[target]
                new_union = union | has_source[target]
                if 3 * np.count_nonzero(new_intersection) > 2 * np.count_nonzero(
                    new_union
                ):
                    group, intersection, union = (
                        [*group, target],
                        new_intersection,
                        new_union,
                    )
            remaining = [target for target in remaining if target not in group]
            yield group, np.flatnonzero(intersection), np.flatnonzero(
                union & ~intersection
            )

    def solve_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("source_item")
        sources = batch["source_item"].to_numpy()
        neighbour_lists = batch["partners"].combine_chunks()
        rows, neighbours = (
            neighbour_lists.value_parent_indices().to_numpy(),
            neighbour_lists.flatten().to_numpy(),
        )
        counts = batch["counts"].combine_chunks().flatten().to_numpy()
        source_idx, targets, common_users = explode_structs(batch["targets"])
        columns = np.searchsorted(sources, neighbours).clip(max=len(sources) - 1)
        rows, columns, counts = (
            values[sources[columns] == neighbours] for values in (rows, columns, counts)
        )
        target_idx = np.unique(targets, return_inverse=True)[1]
        rhs, weights = np.zeros((2, target_idx.max() + 1, len(sources)))
        rhs[target_idx, source_idx] = common_users
        for group, shared, other in group_targets(rhs > 0):
            # Entries for sources outside the group go to an extra last row and column, which are ignored.
            num_shared = len(shared)
            size = len(shared) + len(other)
            positions = np.full(len(sources), size)
            positions[shared], positions[other] = np.arange(num_shared), np.arange(
                num_shared, size
            )
            gram = np.zeros((size + 1, size + 1))
            row_idx = positions[rows]
            col_idx = positions[columns]
            gram[row_idx, col_idx] = gram[col_idx, row_idx] = counts
            gram.flat[:: size + 2] += penalty
            cross_block = gram[:num_shared, num_shared:-1]
            solution = np.linalg.solve(
                gram[:num_shared, :num_shared],
                np.hstack([cross_block, rhs[group][:, shared].T]),
            )
            schur = (
                np.hstack([gram[num_shared:-1, num_shared:-1], rhs[group][:, other].T])
                - cross_block.T @ solution
            )
            for column, target in enumerate(group, len(other)):
                active = np.flatnonzero(rhs[target, other])
                other_weights = np.linalg.solve(
                    schur[active][:, active], schur[active, column]
                )
                weights[target, other[active]], weights[target, shared] = (
                    other_weights,
                    solution[:, column] - solution[:, active] @ other_weights,
                )
        pair_weights = weights[target_idx, source_idx]
        return pa.table(
            {
                "source_item": sources[source_idx],
                "item_id": targets,
                "common_users": common_users,
                "weight": pair_weights,
            }
        )

    return solve_batch


def _solve_iteratively(
    pairs: Staged, unknowns: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the weights of ``unknowns`` by conjugate gradient.

    Matrix-vector products are computed from the user-item pairs, so no item's submatrix is ever materialized.
    """
    terms = fan_out(
        pairs.frame.withColumnRenamed("item_id", "source_item"),
        unknowns.select(*_WEIGHT_KEYS),
        "source_item",
    )
    terms = stage(terms).frame
    # Only users who rated two or more of an item's sources contribute off-diagonal terms.
    multi_source_users = aggregate_by(
        terms, ["user_id", "item_id"], held="count(*)"
    ).where("held > 1")
    terms = stage(terms.join(multi_source_users, ["user_id", "item_id"], "left_semi"))

    def apply_off_diagonal(values: Staged) -> DataFrame:
        term_values = single_pass_join(terms.frame, values, _WEIGHT_KEYS)
        totals = aggregate_by(term_values, ["user_id", "item_id"], total="sum(value)")
        return term_values.join(totals, ["user_id", "item_id"]).selectExpr(
            *_WEIGHT_KEYS, "value - total AS flow"
        )

    # Every eigenvalue is at least the penalty, so bounding the residuals also bounds the error in the weights.
    tolerance_expr = f"{penalty * tolerance}D / sqrt(sources) AS slack"
    system = unknowns.selectExpr(
        *_WEIGHT_KEYS,
        f"raters + {penalty}D AS diagonal",
        "double(common_users) AS target",
        tolerance_expr,
    )
    solution = solve_linear_system(
        system, apply_off_diagonal, max_passes=1000, keys=_WEIGHT_KEYS
    ).frame
    return unknowns.join(solution, _WEIGHT_KEYS).selectExpr(
        *_WEIGHT_KEYS, "common_users", "x AS weight"
    )
