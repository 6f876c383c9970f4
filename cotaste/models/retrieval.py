"""Exact top-k retrieval of each user's unseen items under a factor model, without scoring every pair.

A score cannot exceed the product of the two vectors' norms. Items are therefore scanned in descending
norm order, and a user's search stops once their k-th score exceeds the upper bound for the remaining items.
Popular items have the largest norms, so most searches stop within the first few hundred items.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.numbers import l2_norm
from cotaste.models.factors import Factors
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import Staged, stage

_INITIAL_SCAN_SIZE = 4096
_SCAN_GROWTH_FACTOR = 8
# Top-k lists are sorted by loss, the negated score. Empty slots have an infinite loss.
_EMPTY_SLOTS_EXPR = "array_repeat(struct(double('inf') AS loss, 0L AS item_id), {})"
_SEARCH_STATE_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "factors": pa.list_(pa.float64()),
        "best": pa.list_(pa.struct({"loss": pa.float64(), "item_id": pa.int64()})),
        "finished": pa.bool_(),
    }
)


def retrieve_top_unseen_items(
    model: Factors, seen: DataFrame, count: int = 10, tile_bytes: int = 32 << 20
) -> DataFrame:
    """Return (user_id, rank, item_id, score) for each user's top ``count`` items that are not in ``seen``.

    Ties are broken by the smaller item id.

    Each pass scans eight times as many items as the previous one, and only unfinished users continue to the next.
    Scoring runs in tiles holding about ``tile_bytes`` each of users and items. Tile size does not affect the results.
    """
    item_norms = model.items.selectExpr(
        "item_id", "factors", f"-{l2_norm('factors')} AS shortness"
    )
    items = stage(with_position(item_norms, "shortness", "item_id"))
    tile_rows = max(1, tile_bytes // max(1, items.widest))
    active_users = model.users.selectExpr(
        "user_id", "factors", f"{_EMPTY_SLOTS_EXPR.format(count)} AS best"
    )
    num_active, finished_dfs = model.users.count(), []
    num_scanned = 0
    while num_active and num_scanned < items.rows:
        end = min(items.rows, _SCAN_GROWTH_FACTOR * num_scanned + _INITIAL_SCAN_SIZE)
        candidates = items.where(
            f"position > {num_scanned} AND position <= {end}", rows=end - num_scanned
        ).select(
            "item_id", "factors AS vector", f"position - {num_scanned + 1} AS place"
        )
        updated = _update_top_k(
            active_users, num_active, candidates, seen, count, tile_rows
        )
        state = stage(updated, unfinished="count_if(NOT finished)")
        finished_dfs.append(state.frame.where("finished"))
        active_users = state.frame.where("NOT finished")
        num_active = state.measures["unfinished"]
        num_scanned = end
    return (
        union_by_name(active_users, *finished_dfs)
        .selectExpr("user_id", "posexplode(best) AS (place, entry)")
        .where("entry.loss < double('inf')")
        .selectExpr(
            "user_id", "place + 1 AS rank", "entry.item_id", "-entry.loss AS score"
        )
    )


def _update_top_k(
    users: DataFrame,
    num_users: int,
    candidates: Staged,
    seen: DataFrame,
    count: int,
    tile_rows: int,
) -> DataFrame:
    """Update each user's top-k list with ``candidates``, in tiles of one block of users by one page of items."""
    num_pages = math.ceil(candidates.rows / tile_rows)
    num_blocks = max(
        users.sparkSession.sparkContext.defaultParallelism // num_pages,
        math.ceil(num_users / tile_rows),
    )
    paged = candidates.select(
        "item_id",
        "vector",
        f"place DIV {tile_rows} AS page",
        f"place % {tile_rows} AS at",
    )
    seen_candidates = lookup_join(
        seen.select(*USER_ITEM_KEYS),
        paged.select("item_id", "page", "at"),
        "item_id",
        rescan=True,
    )
    user_tiles = (
        users.selectExpr(
            "user_id",
            "factors",
            "best",
            f"explode(sequence(0L, {num_pages - 1})) AS page",
        )
        .join(
            aggregate_by(seen_candidates, ["user_id", "page"], seen="collect_set(at)"),
            ["user_id", "page"],
            "left",
        )
        .selectExpr("*", f"pmod(xxhash64(user_id), {num_blocks}) AS block")
    )
    item_tiles = paged.frame.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    # Repartition explicitly: AQE would coalesce the tiles based on their small input size, ignoring their compute cost.
    user_tiles, item_tiles = (
        side.selectExpr("*", f"page * {num_blocks} + block AS tile")
        .repartition(num_pages * num_blocks, "tile")
        .groupBy("tile")
        for side in (user_tiles, item_tiles)
    )
    top_k = user_tiles.cogroup(item_tiles).applyInArrow(
        _make_tile_search_task(count), from_arrow_schema(_SEARCH_STATE_SCHEMA)
    )
    if num_pages > 1:
        merged_expr = "array_distinct(sort_array(flatten(collect_list(best))))"
        top_k_expr = f"slice(concat({merged_expr}, {_EMPTY_SLOTS_EXPR.format(count)}), 1, {count})"
        top_k = aggregate_by(
            top_k,
            "user_id",
            factors="first(factors)",
            best=top_k_expr,
            finished="bool_or(finished)",
        )
    return top_k.selectExpr(
        "user_id", "IF(finished, NULL, factors) AS factors", "best", "finished"
    )


def _make_tile_search_task(
    count: int, user_batch_size: int = 8192, chunk_size: int = 128
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a task that updates users' top-k lists from one page of items. Executors need only NumPy and Arrow."""

    def to_matrix(values: pa.Array, num_rows: int) -> np.ndarray:
        return values.to_numpy().reshape(num_rows, -1).copy()

    def search_batch(
        batch: pa.RecordBatch, item_ids: np.ndarray, item_vectors: np.ndarray
    ) -> pa.Table:
        user_vectors = to_matrix(batch["factors"].flatten(), len(batch))
        losses, items = (
            to_matrix(field, len(batch)) for field in batch["best"].flatten().flatten()
        )
        user_norms = np.linalg.norm(user_vectors, axis=1)
        seen_user_idx = batch["seen"].value_parent_indices().to_numpy()
        seen_item_idx = batch["seen"].flatten().to_numpy()
        is_active = np.ones(len(user_vectors), dtype=bool)
        for start in range(0, len(item_ids), chunk_size):
            rows = np.flatnonzero(is_active)
            chunk = item_vectors[start : start + chunk_size]
            if not rows.size:
                break
            chunk_losses = -np.einsum("uk,ik->ui", user_vectors[rows], chunk)
            seen_mask = (
                is_active[seen_user_idx]
                & (seen_item_idx >= start)
                & (seen_item_idx < start + chunk_size)
            )
            chunk_losses[
                np.searchsorted(rows, seen_user_idx[seen_mask]),
                seen_item_idx[seen_mask] - start,
            ] = np.inf
            needs_update = chunk_losses.min(axis=1) <= losses[rows, -1]
            update_rows = rows[needs_update]
            chunk_losses = chunk_losses[needs_update]
            all_losses = np.hstack([losses[update_rows], chunk_losses])
            all_items = np.hstack(
                [
                    items[update_rows],
                    np.broadcast_to(
                        item_ids[start : start + chunk_size], chunk_losses.shape
                    ),
                ]
            )
            top_idx = np.lexsort((all_items, all_losses), axis=1)[:, :count]
            losses[update_rows] = np.take_along_axis(all_losses, top_idx, axis=1)
            items[update_rows] = np.take_along_axis(all_items, top_idx, axis=1)
            # Continue while a later item could tie the k-th score, allowing for rounding, as it may have a smaller id.
            is_active[rows] = -losses[rows, -1] <= user_norms[rows] * np.linalg.norm(
                chunk[-1]
            ) * (1 + 1e-12)
        entries = pa.StructArray.from_arrays(
            [losses.ravel(), items.ravel()], ["loss", "item_id"]
        )
        top_k = pa.ListArray.from_arrays(
            np.arange(0, losses.size + 1, count, dtype=np.int32), entries
        )
        return pa.table(
            [batch["user_id"], batch["factors"], top_k, ~is_active],
            schema=_SEARCH_STATE_SCHEMA,
        )

    def search_tile(users: pa.Table, page: pa.Table) -> pa.Table:
        if not len(users):
            return _SEARCH_STATE_SCHEMA.empty_table()
        page = page.sort_by("at")
        item_ids = page["item_id"].to_numpy()
        item_vectors = to_matrix(page["vector"].combine_chunks().flatten(), len(page))
        return pa.concat_tables(
            search_batch(batch, item_ids, item_vectors)
            for batch in users.to_batches(user_batch_size)
        )

    return search_tile
