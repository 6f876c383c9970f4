"""Partitioning of users into bounded-size blocks, so that users who share items tend to be co-located.

Block assignment never affects results, only the amount of data shuffled between blocks.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.scaling.budgets import task_count, task_rows
from cotaste.scaling.groups import split_heavy_groups, with_group_values
from cotaste.scaling.joins import single_pass_join, lookup_join
from cotaste.scaling.staging import Staged, stage

# With this many observations of an item in a block, they are pre-aggregated into one sum, so more cost nothing extra.
_PREAGGREGATE_MIN_USES = 8
# Clusters are hash-partitioned into blocks, which stay balanced only if each block can hold several clusters.
_CLUSTERS_PER_BLOCK = 8


class UserBlocks:
    """Observations (user_id, item_id, value), one per pair, split by user into ``count`` blocks across ``tasks`` tasks.

    ``items`` has each item's ``observations`` count. ``heavy`` has the rows of users too large for a block, if any.
    ``routes`` maps each item ``id`` to the ``blocks`` that contain it and to its ``home`` block, one of those with the
    most observations. ``mostly_home`` is true if the input is large and the observations in home blocks outnumber
    the (item, block) routes.
    """

    def __init__(self, rows: Staged):
        spark = rows.frame.sparkSession
        max_block_rows = task_rows(spark)
        self.tasks = task_count(spark, rows.rows)
        self.count = max(self.tasks, math.ceil(rows.rows / max_block_rows))
        item_counts = aggregate_by(rows.frame, "item_id", observations="count(*)")
        self.items = stage(item_counts, most="coalesce(max(observations), 1)")
        user_groups = split_heavy_groups(rows.frame, "user_id", max_block_rows)
        self.heavy = None if user_groups.heavy is None else stage(user_groups.heavy)

        is_large = rows.rows > max_block_rows
        profiles = self._profiles(user_groups.light, few=math.isqrt(max_block_rows))
        if is_large:
            profiles = _with_cluster_anchors(
                stage(profiles).frame, max_block_rows / _CLUSTERS_PER_BLOCK
            )
        block_expr = f"int(pmod(xxhash64(anchor), {self.count})) AS block"
        assigned_df = stage(
            profiles.selectExpr(block_expr, "user_id", "item_id", "value")
        ).frame
        self._users = assigned_df.repartitionById(
            self.tasks, "block"
        ).sortWithinPartitions("block")
        self._readers, self._lock = 0, Lock()

        item_blocks = assigned_df.selectExpr("block", "explode(item_id) AS id")
        item_blocks = aggregate_by(
            item_blocks,
            ["id", "block"],
            uses=f"least(count(*), {_PREAGGREGATE_MIN_USES})",
        )
        home_block_expr = "max_by(block, struct(uses, xxhash64(id, block)))"
        routes = aggregate_by(
            item_blocks,
            "id",
            blocks="collect_list(block)",
            home=home_block_expr,
            at_home="max(uses)",
        )
        self.routes = stage(
            routes, surplus="coalesce(sum(at_home - size(blocks)), 0)"
        ).select("id", "blocks", "home")
        self.mostly_home = is_large and self.routes.measures["surplus"] > 0

    @contextmanager
    def dealt(self) -> Iterator[DataFrame]:
        """Yield rows (block, user_id, item_id, value) partitioned by block; item_id and value are parallel arrays.

        The rows are shuffled once and stay cached until the last ``with`` block that uses them exits.
        """
        try:
            with self._lock:
                self._readers += 1
                if self._readers == 1:
                    # Spark only uses the partitioning of a cached DataFrame once the cache is materialized.
                    self._users.persist().count()
            yield self._users.select("*")
        finally:
            with self._lock:
                self._readers -= 1
                if not self._readers:
                    self._users.unpersist()

    def with_user_sums(self, **terms: str) -> DataFrame:
        """Return each observation's ``item_id`` with per-user sums of ``terms``, SQL expressions over ``item_id``."""
        sum_exprs = (
            f"aggregate(items, 0D, (total, item_id) -> total + {sql}) AS {name}"
            for name, sql in terms.items()
        )
        profiles = self._users.selectExpr("item_id AS items").selectExpr(
            "items", *sum_exprs
        )
        light_df = profiles.selectExpr("explode(items) AS item_id", *terms)
        if self.heavy is None:
            return light_df
        heavy_sums = aggregate_by(
            self.heavy.frame,
            "user_id",
            **{name: f"sum({sql})" for name, sql in terms.items()},
        )
        return union_by_name(
            light_df,
            lookup_join(self.heavy, heavy_sums, "user_id").select("item_id", *terms),
        )

    def _profiles(self, rows: DataFrame, few: int) -> DataFrame:
        """Return one row per user with their ``rare`` items and the most popular one as partition key (``anchor``).

        An item is rare if it has at most ``few`` observations. Users with no rare items, or with more than ``few``
        items, use their own id as the anchor.
        """
        profiles = aggregate_by(
            lookup_join(rows, self.items, "item_id", rescan=True).repartition(
                self.tasks, "user_id"
            ),
            "user_id",
            entries="sort_array(collect_list(struct(item_id, value)))",
            rare=f"IF(count(*) <= {few}, collect_list(IF(observations <= {few}, (observations, item_id), NULL)), NULL)",
        )
        anchor_expr = "coalesce(array_max(rare).item_id, user_id) AS anchor"
        return profiles.selectExpr(
            "user_id",
            "entries.item_id",
            "entries.value",
            anchor_expr,
            "rare.item_id AS rare",
        )


def _with_cluster_anchors(profiles: DataFrame, max_cluster_size: float) -> DataFrame:
    """Assign a common anchor to each cluster of users who share rare items, up to ``max_cluster_size`` observations.

    This is one step of label propagation. Each item is labelled with the most frequent anchor among its users,
    preferring one other than itself. Each anchor is then replaced by the most frequent label among its users' items.
    """
    rare_items = profiles.selectExpr(
        "anchor", "size(item_id) AS size", "explode(rare) AS item"
    )
    rare_items = rare_items.selectExpr(
        "item", "anchor", "IF(item = anchor, size, 0) AS size"
    ).repartition("item")
    label_expr = "max_by(anchor, struct(item <> anchor, links, xxhash64(anchor))) OVER (PARTITION BY item) AS label"
    edges = aggregate_by(
        rare_items, ["item", "anchor"], links="count(*)", size="sum(size)"
    ).selectExpr("*", label_expr)
    votes = aggregate_by(
        edges.repartition("anchor"),
        ["anchor", "label"],
        votes="sum(links)",
        size="sum(size)",
    )
    anchor_labels = stage(
        aggregate_by(
            votes,
            "anchor",
            label="max_by(label, struct(votes, xxhash64(label)))",
            size="sum(size)",
        )
    )
    reassignments = with_group_values(
        anchor_labels, "label", together="sum(size)"
    ).where(f"label <> anchor AND together <= {max_cluster_size}")
    joined_df = single_pass_join(
        profiles, reassignments.select("anchor", "label"), "anchor", "left"
    )
    return joined_df.selectExpr(
        "user_id", "item_id", "value", "coalesce(label, anchor) AS anchor"
    )
