"""User segmentation by k-means, with each user represented as a unit vector of the items they rated.

Centroids are stored as a table with one row per item and one column per segment. Every item gets a dimension
regardless of catalogue size, and no catalogue-sized data is collected or broadcast without a size check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import aggregate_by
from cotaste.operators.ratings import distinct_pairs
from cotaste.scaling.joins import Lookup, lookup_join
from cotaste.scaling.staging import Staged, stage
from cotaste.sources.tables import write_table

# Weights are fixed-point integers so that their sums are exact and users with identical items get identical distances.
_FIXED_POINT_SCALE = 2**28
_MAX_RESTARTS = 8


def segment_users(
    ratings: DataFrame, model_path: str, num_segments: int = 8, passes: int = 3
) -> DataFrame:
    """Fit the segments, save their centroids, and return each user's ``distinct_items`` and ``segment``.

    The first centroid is initialized at the origin and each of the others at one of the most-rated items. An empty
    segment is reseeded with the user vector farthest from its assigned centroid.
    """
    pairs = stage(distinct_pairs(ratings))
    pairs_by_item = Lookup(pairs, "item_id")
    popular_items = aggregate_by(pairs.frame, "item_id", raters="count(*)").orderBy(
        F.desc("raters"), "item_id"
    )
    seeds = dict(
        enumerate((row.item_id for row in popular_items.take(num_segments - 1)), 1)
    )
    weight_exprs = (
        f"IF(item_id = {seeds.get(k, 'NULL')}, {_FIXED_POINT_SCALE // 4}L, 0L) AS weight_{k}"
        for k in range(num_segments)
    )
    centroids = _stage_centroids(
        popular_items.limit(num_segments - 1).selectExpr("item_id", *weight_exprs)
    )
    for iteration in range(passes + _MAX_RESTARTS + 1):
        count_exprs = ", ".join(f"count_if(segment = {k})" for k in range(num_segments))
        users = stage(
            _assign_nearest_centroid(pairs_by_item, centroids),
            sizes=f"array({count_exprs})",
        )
        assignments, sizes = _reseed_empty_segments(users)
        if iteration == passes + _MAX_RESTARTS or (
            iteration >= passes and sizes == users.measures["sizes"]
        ):
            break
        format_mean = f"bigint(sum(IF(segment = {{}}, bigint({_FIXED_POINT_SCALE} / sqrt(distinct_items)), 0)) DIV {{}})".format
        mean_exprs = {
            f"weight_{k}": format_mean(k, max(1, size)) for k, size in enumerate(sizes)
        }
        previous = centroids
        centroids = _stage_centroids(
            aggregate_by(
                lookup_join(pairs, assignments, "user_id"), "item_id", **mean_exprs
            )
        )
        previous.discard()
        users.discard()
    write_table(centroids.frame, model_path)
    return users.frame.select("user_id", "distinct_items", "segment")


def assign_segments(ratings: DataFrame, model_path: str) -> DataFrame:
    """Assign users, including ones not seen in training, to the segments of a saved model."""
    centroids = _stage_centroids(ratings.sparkSession.read.parquet(model_path))
    return _assign_nearest_centroid(
        Lookup(distinct_pairs(ratings), "item_id"), centroids
    ).select("user_id", "distinct_items", "segment")


def _stage_centroids(centroids: DataFrame) -> Staged:
    squared_norms = ", ".join(
        f"coalesce(sum(pow({column} / {_FIXED_POINT_SCALE}, 2)), 0)"
        for column in centroids.columns[1:]
    )
    return stage(centroids, squared_lengths=f"array({squared_norms})")


def _assign_nearest_centroid(pairs: Lookup, centroids: Staged) -> DataFrame:
    """Return each user's nearest ``segment``, the squared ``distance`` to it, and ``taste``, a hash of their items."""
    distance_exprs = (
        f"{1 + round(squared_norm, 12)}D - 2 / {_FIXED_POINT_SCALE}D * coalesce(sum(weight_{k}), 0) / sqrt(count(*))"
        for k, squared_norm in enumerate(centroids.measures["squared_lengths"])
    )
    users = aggregate_by(
        pairs.join(centroids, "left"),
        "user_id",
        distinct_items="count(*)",
        taste="bit_xor(xxhash64(item_id))",
        distances=f"array({', '.join(distance_exprs)})",
    )
    return users.selectExpr(
        "* EXCEPT (distances)",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def _reseed_empty_segments(users: Staged) -> tuple[Staged, list[int]]:
    """Reseed empty segments with the users farthest from their centroids, one distinct item set per segment.

    Returns the updated assignments and segment sizes.
    """
    sizes = list(users.measures["sizes"])
    empty_segments = [k for k, size in enumerate(sizes) if not size]
    segment_expr = "segment"
    if empty_segments:
        item_sets = aggregate_by(
            users.frame.where("distance > 1e-6"),
            ["distance", "taste", "segment"],
            users="count(*)",
        )
        for target, row in zip(
            empty_segments,
            item_sets.orderBy(F.desc("distance"), "taste").take(len(empty_segments)),
        ):
            segment_expr = f"IF(taste = {row.taste}L, {target}, {segment_expr})"
            sizes[target], sizes[row.segment] = (
                row.users,
                sizes[row.segment] - row.users,
            )
    return (
        users.select("user_id", "distinct_items", f"{segment_expr} AS segment"),
        sizes,
    )
