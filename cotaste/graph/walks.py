"""Random walks on the co-occurrence matrix, with transition probability cnt / total(i) from item i to item j."""

from itertools import chain, repeat

from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.graph.solver import solve_linear_system
from cotaste.operators.matrix import row_totals
from cotaste.scaling.budgets import task_count
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import Lookup, lookup_join
from cotaste.scaling.pairs import max_light_group_size
from cotaste.scaling.staging import Staged, stage

_PAIR_KEYS = ["item_id", "related_id"]

# Points in the transition matrix's spectrum (between 0 and 1) that the first push iterations cancel, in order.
_CANCELLED_EIGENVALUES = (1.0, 0.5, 0.8, 0.2)
# Approximate number of edges per tile, as a multiple of the maximum size of an unsplit matrix row.
_ROWS_PER_TILE = 16


def pagerank(
    matrix: DataFrame, damping: float = 0.85, relative_error: float = 1e-3
) -> DataFrame:
    """Compute each item's ``pagerank`` in a symmetric matrix, accurate to within ``relative_error``.

    Substituting rank = total * x makes the linear system symmetric, so it can be solved by conjugate gradients
    in about a quarter of the iterations of power iteration. A residual below ``relative_error`` times the
    restart term bounds every item's relative error by ``relative_error``.
    """
    edges = stage(matrix)
    restart = 1 - damping
    system = row_totals(edges.frame).selectExpr(
        "item_id",
        "double(total) AS diagonal",
        f"{restart!r}D AS target",
        f"{restart * relative_error!r}D AS slack",
    )
    with Lookup(
        edges.select("item_a AS item_id", "item_b", "cnt"), "item_id"
    ) as edge_lookup:
        flow = f"{damping!r}D * cnt * value AS flow"
        ranks = solve_linear_system(
            system, lambda x: edge_lookup.join(x).selectExpr("item_b AS item_id", flow)
        )
    return ranks.frame.selectExpr("item_id", f"diagonal * x / {ranks.rows} AS pagerank")


def personalized_pagerank(
    matrix: DataFrame,
    stop_prob: float = 0.5,
    min_probability: float = 0.005,
    max_error: float = 0.0015,
) -> DataFrame:
    """Estimate the ``probability`` that a random walk from ``item_id`` ends at ``related_id``.

    The walk terminates with probability ``stop_prob`` before each step. Every pair with a true probability of at
    least ``min_probability`` is returned, and every estimate is within ``max_error`` of the true value.

    All pairs are estimated together by reverse push, which propagates residual mass backwards along the edges.
    Unpushed mass adds an error of at most (1 - stop_prob) times the largest residual, which gives the stopping
    criterion. Only residuals above a threshold are pushed, and an item's residuals sum to at most about 1, so its
    list stays short regardless of its degree. Residuals are recomputed from the settled mass, so the majority,
    which are below the threshold, are never stored or shuffled.
    """
    damping = 1 - stop_prob
    tolerance = max_error / damping
    tiles = _build_edge_tiles(stage(matrix), damping)
    step_sizes = chain(
        (1 / (1 - damping * eigenvalue) for eigenvalue in _CANCELLED_EIGENVALUES),
        repeat(1.0),
    )
    sources = tiles.frame.selectExpr("via AS item_id").distinct()
    # Each item's list holds its settled masses, plus an extra 1 at the item itself, where its walks start.
    avg_length = "coalesce(avg(size(ends)), 1)"
    state = stage(
        sources.selectExpr("item_id", "array(item_id) AS ends", "array(1D) AS masses"),
        length=avg_length,
    )
    with Lookup(tiles, "via") as tile_lookup:
        while True:
            delta = f"float(IF(abs(residual) > {tolerance / 2!r}D, {next(step_sizes)!r}D * residual, 0))"
            residuals = _compute_residuals(state, tile_lookup, tiles)
            mass_lists = [
                aggregate_by(
                    df.selectExpr("*", f"settled + {delta} AS mass").where(
                        f"mass <> 0 OR {delta} <> 0"
                    ),
                    keys,
                    entries="collect_list(struct(related_id, mass))",
                    worst="max(abs(residual))",
                )
                for keys, df in residuals
            ]
            next_state_df = union_by_name(*mass_lists).selectExpr(
                "item_id",
                "entries.related_id AS ends",
                "entries.mass AS masses",
                "worst",
            )
            next_state = stage(
                next_state_df, length=avg_length, worst="coalesce(max(worst), 0)"
            )
            if next_state.measures["worst"] <= tolerance:
                next_state.discard()
                break
            state.discard()
            state = next_state
    final_df = union_by_name(*(df for _, df in residuals))
    estimates = final_df.selectExpr(
        *_PAIR_KEYS, f"{stop_prob!r}D * (settled + residual) AS probability"
    )
    return estimates.where(
        f"item_id <> related_id AND probability >= {min_probability - max_error!r}D"
    )


def _build_edge_tiles(matrix: Staged, damping: float) -> Staged:
    """Group edges by ``tile`` and destination (``via``) into arrays of source ``items`` and weights (``shares``).

    Items with similar neighbours share a tile, so each neighbour's list is fetched once per tile. High-degree items
    are split across tiles and have ``whole`` set to false. Every item also gets a self-loop, possibly with weight 0.
    """
    max_degree = max_light_group_size(matrix.frame)
    edges = matrix.select("item_a AS item_id", "item_b AS via", "cnt")
    nodes = edges.frame.selectExpr("explode(array(item_id, via)) AS item_id").distinct()
    edges = union_by_name(
        edges.frame, stage(nodes).frame.selectExpr("item_id", "item_id AS via")
    )
    item_stats = aggregate_by(
        edges,
        "item_id",
        total="sum(cnt)",
        degree="count(*)",
        anchor="min(xxhash64(via))",
    )
    item_stats = with_group_values(
        stage(item_stats), "anchor", edges="sum(degree)"
    ).selectExpr(
        "item_id",
        "total",
        f"ceil(degree / {max_degree}) AS parts",
        f"hash(anchor, pmod(xxhash64(item_id), ceil(edges / {_ROWS_PER_TILE * max_degree}))) AS tile",
    )
    tiled_edges = lookup_join(edges, item_stats, "item_id", rescan=True).selectExpr(
        "IF(parts = 1, tile, hash(item_id, pmod(xxhash64(via), parts))) AS tile",
        "parts = 1 AS whole",
        "via",
        f"struct(cnt IS NOT NULL AS onward, item_id, coalesce({damping!r}D * cnt / total, 0) AS share) AS edge",
    )
    tiles = aggregate_by(
        tiled_edges, ["tile", "whole", "via"], edges="sort_array(collect_list(edge))"
    ).selectExpr(
        "tile",
        "whole",
        "via",
        "NOT edges[0].onward AS own",
        "edges.item_id AS items",
        "edges.share AS shares",
    )
    return stage(
        tiles, edges="coalesce(sum(size(items)), 0)", divided="count_if(NOT whole)"
    )


def _compute_residuals(
    state: Staged, tile_lookup: Lookup, tiles: Staged
) -> list[tuple[list[str], DataFrame]]:
    """Compute each pair's ``settled`` mass in ``state`` and its ``residual``, the increase from one more iteration.

    Returns (grouping keys, DataFrame) tuples. The first covers unsplit items, which are aggregated within their tile.
    A second covers items split across tiles, if there are any.
    """
    joined = tile_lookup.join(state.select("item_id AS via", "ends", "masses"))
    num_tasks = task_count(
        joined.sparkSession, tiles.measures["edges"] * state.measures["length"]
    )
    residuals = []
    keys_by_predicate = {"whole": ["tile", "item_id"]}
    if tiles.measures["divided"]:
        keys_by_predicate["NOT whole"] = ["item_id"]
    for predicate, keys in keys_by_predicate.items():
        terms = (
            joined.where(predicate)
            .repartition(num_tasks, "tile")
            .sortWithinPartitions("tile")
            .selectExpr("*", "posexplode(items) AS (edge, item_id)")
            .selectExpr(
                *keys,
                "own AND edge = 0 AS own",
                "shares[edge] AS share",
                "masses",
                "posexplode(ends)",
            )
            .selectExpr(
                *keys, "col AS related_id", "own", "share", "masses[pos] AS mass"
            )
        )
        sums = aggregate_by(
            terms,
            [*keys, "related_id"],
            settled="sum(IF(own, mass, 0))",
            reach="sum(share * mass)",
        )
        residuals.append(
            (
                keys,
                sums.selectExpr(
                    "*", "reach - (settled - int(item_id = related_id)) AS residual"
                ),
            )
        )
    return residuals
