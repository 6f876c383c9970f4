"""K-core filtering, which keeps the users and items with enough ratings for collaborative filtering."""

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.scaling.budgets import partition_count
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import Staged, stage, staging_scope

_NODE_KEYS = ["is_user", "id"]
# Restage the user-item pairs once this fraction of them has been pruned.
_RESTAGE_THRESHOLD = 0.25


def compute_k_core(
    ratings: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the largest set of pairs in which every user has ``min_items`` items and every item ``min_users`` users.

    Users and items below their minimum degree are pruned iteratively until none remain. Each iteration reads only the
    partitions containing edges of newly pruned nodes, and rewrites only the nodes that have lost a neighbour. Once
    enough pairs have been pruned, the remaining pairs are restaged so that later iterations scan less data.
    """
    pairs = stage(aggregate_by(ratings, USER_ITEM_KEYS, rating_count="count(*)"))
    converged = False
    while not converged:
        with staging_scope() as scope:
            pruned, converged = _peel_nodes(
                pairs, f"IF(is_user, {min_items}, {min_users})"
            )
            remaining = lookup_join(
                pairs,
                pruned.where("NOT is_user").select("id AS item_id"),
                "item_id",
                "left_anti",
            )
            remaining = lookup_join(
                remaining,
                pruned.where("is_user").select("id AS user_id"),
                "user_id",
                "left_anti",
            )
            previous, pairs = pairs, scope.keep(
                stage(remaining.select(*USER_ITEM_KEYS, "rating_count"))
            )
        previous.discard()
    return pairs.frame


def _peel_nodes(pairs: Staged, min_degree: str) -> tuple[Staged, bool]:
    """Prune nodes below ``min_degree`` until restaging is worthwhile. Return the nodes and a convergence flag."""
    adjacency = pairs.frame.selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, id, partner)"
    )
    num_partitions = partition_count(adjacency.sparkSession, 2 * pairs.bytes)
    partition_expr = f"int(pmod(xxhash64(id), {num_partitions}))"
    metrics = {
        "falling": "count_if(falls)",
        "their_pairs": "sum(IF(falls, degree, 0))",
        "their_parts": f"collect_set(IF(falls, {partition_expr}, NULL))",
    }
    degrees = aggregate_by(adjacency, _NODE_KEYS, degree="count(*)").selectExpr(
        "*", "0L AS lost", f"degree < {min_degree} AS falls"
    )
    degrees = stage(degrees, **metrics)
    affected = degrees.where("falls", rows=degrees.measures["falling"])
    if not affected.rows:
        return affected, True

    # Store the neighbour's degree on each edge so that iterations do not need to join the full node table.
    edges = lookup_join(adjacency, degrees, _NODE_KEYS, rescan=True).selectExpr(
        "NOT is_user", "partner", "id", "degree"
    )
    edges = edges.toDF(*_NODE_KEYS, "partner", "degree").selectExpr(
        "*", f"{partition_expr} AS part"
    )
    edges = stage(
        edges.hint("rebalance", "part") if num_partitions > 1 else edges,
        partition_by="part",
    )
    pruned_pair_count = rows_rewritten = 0
    while (
        frontier_size := affected.measures["falling"]
    ) and rows_rewritten < edges.rows:
        pruned_pair_count += affected.measures["their_pairs"]
        if pruned_pair_count > _RESTAGE_THRESHOLD * pairs.rows:
            break
        candidate_edges = edges.where(
            f"part IN ({', '.join(map(str, affected.measures['their_parts']))})"
        )
        decrements = lookup_join(
            candidate_edges,
            affected.where("falls", rows=frontier_size),
            _NODE_KEYS,
            "left_semi",
        ).selectExpr("NOT is_user AS is_user", "partner AS id", "degree", "1L AS lost")
        updated_counts = aggregate_by(
            union_by_name(
                affected.frame.selectExpr("*", "lost AS lost_before"), decrements
            ),
            [*_NODE_KEYS, "degree"],
            lost="sum(lost)",
            falls=f"degree - sum(lost) < {min_degree} AND degree - coalesce(max(lost_before), 0) >= {min_degree}",
        )
        previous = affected
        affected = stage(updated_counts, **metrics)
        previous.discard()
        rows_rewritten += affected.rows
    return (
        affected.where(f"degree - lost < {min_degree}"),
        not affected.measures["falling"],
    )
