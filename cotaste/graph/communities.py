"""Community detection on the item co-occurrence graph using label propagation."""

from pyspark.sql import DataFrame

from cotaste.frames import aggregate_by
from cotaste.operators.matrix import symmetrize, count_item_pairs
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import Lookup
from cotaste.scaling.staging import stage

_LABEL_CHECKSUM_EXPR = (
    "struct(bit_xor(xxhash64(1, item_id, label)), bit_xor(xxhash64(2, item_id, label)))"
)


def detect_item_communities(ratings: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each rated item's ``community_id`` and ``community_size`` using synchronous label propagation.

    Labels are initialized to the item id. In each of ``num_iterations`` iterations, every item adopts the neighbour
    label with the highest total weight (number of common raters), breaking ties by the smallest label. If the label
    assignment repeats, the remaining full cycles are skipped because they cannot change the result.
    """
    # Self-loops have zero weight, so they only determine the label of items with no neighbours.
    weight = "IF(item_a = item_b, 0, common_users) AS weight"
    edges = stage(symmetrize(count_item_pairs(ratings), weight)).select(
        "item_a AS voter", "item_b AS item_id", "weight"
    )
    labels = edges.where("voter = item_id").select("item_id", "item_id AS label")
    iteration_by_digest: dict[tuple, int] = {}
    iteration = 0
    with Lookup(edges, "voter") as edge_lookup:
        while iteration < num_iterations:
            if iteration:
                messages = edge_lookup.join(labels.select("item_id AS voter", "label"))
            else:
                messages = edges.frame.withColumnRenamed("voter", "label")
            votes = aggregate_by(messages, ["item_id", "label"], weight="sum(weight)")
            previous = labels
            labels = stage(
                aggregate_by(
                    votes, "item_id", label="min(struct(-weight, label)).label"
                ),
                digest=_LABEL_CHECKSUM_EXPR,
            )
            if iteration:
                previous.discard()
            iteration += 1
            first_seen = iteration_by_digest.setdefault(
                tuple(labels.measures["digest"]), iteration
            )
            if first_seen < iteration:
                num_iterations = iteration + (num_iterations - iteration) % (
                    iteration - first_seen
                )
    communities = with_group_values(labels, "label", community_size="count(*)")
    return communities.selectExpr("item_id", "label AS community_id", "community_size")
