"""Connected components of general graphs and of the item graph."""

from itertools import count

from pyspark.sql import DataFrame

from cotaste.frames import USER_ITEM_KEYS, aggregate_by
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import Staged, stage


def find_item_components(ratings: DataFrame) -> DataFrame:
    """Return each rated item's ``component_id`` (the smallest item id in its component) and ``component_size``.

    Each user's items are linked to a single hub item, which yields the same components as generating all pairs.
    """
    star_edges = with_group_values(
        ratings.select(*USER_ITEM_KEYS), "user_id", hub="min(item_id)"
    )
    return connected_components(
        star_edges.selectExpr("hub AS a", "item_id AS b")
    ).withColumnRenamed("node", "item_id")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges_df`` (a, b) with its ``component_id`` (smallest node) and ``component_size``.

    Uses graph contraction: in each iteration, every node merges into the lowest-ordered of itself and its neighbours.
    Iterations alternate between id order, which collapses a star around its smallest node in one step, and hash order,
    which shrinks any graph by a constant factor on average, so even long chains converge in few iterations.
    """
    canonical_edges = edges_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    edges, mappings = stage(canonical_edges), []
    for iteration in count():
        mappings.append(
            _find_merge_targets(
                edges.frame, f"xxhash64({iteration}, {{}})" if iteration % 2 else "{}"
            )
        )
        edges, previous = _contract_edges(edges, mappings[-1]), edges
        previous.discard()
        if not edges.rows:
            break

    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        resolved = lookup_join(
            mapping, roots.select("node AS target", "target AS root"), "target", "left"
        )
        roots, previous = (
            stage(resolved.selectExpr("node", "coalesce(root, target) AS target")),
            roots,
        )
        previous.discard()
        mapping.discard()
    components = aggregate_by(
        roots.frame, "target", component_id="min(node)", component_size="count(*)"
    )
    return lookup_join(roots, components, "target").select(
        "node", "component_id", "component_size"
    )


def _find_merge_targets(edges: DataFrame, order: str) -> Staged:
    """Map each ``node`` with an edge to its merge ``target``, the minimum by ``order`` of itself and its neighbours."""
    min_endpoint = f"IF({order.format('a')} < {order.format('b')}, a, b) AS lower"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    return stage(
        aggregate_by(
            endpoints, "node", target=f"min_by(lower, {order.format('lower')})"
        )
    )


def _contract_edges(edges: Staged, mapping: Staged) -> Staged:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = lookup_join(
            edges,
            mapping.select(f"node AS {endpoint}", f"target AS {endpoint}_target"),
            endpoint,
        )
    contracted = edges.selectExpr(
        "least(a_target, b_target) AS a", "greatest(a_target, b_target) AS b"
    )
    return stage(contracted.where("a < b").distinct())
