"""Build a prefix trie over conversation turns and compute the savings from sharing prefixes.

Each node is keyed by a hash of its full prefix, so shared nodes are found in a single aggregation without shuffling
any text. Subtree totals are rolled up in bands of fixed height.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.tables import MESSAGES_SCHEMA
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.running import with_group_position
from cotaste.scaling.staging import Staged, stage, staging_scope
from cotaste.schemas import enforce_schema

# A prefix is identified by two running sums over its turns, each using 60 bits of the hash of a turn and its depth.
_HASH_LANES = {"high": 1, "low": 16}
_TOTAL_COLUMNS = ("n_leaves", "saved")
_IDS_PER_ROW = 256


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie, and ``ends`` (node, conv_id), the terminal node of each conversation.

    Each node has its hash ``node``, its ``parent`` hash and its ``depth``. ``conv_id`` is the smallest id among the
    conversations passing through it, and ``parent_conv_id`` is the same for its parent. Message number ``depth`` of
    that conversation is the node's last turn, described by ``role`` and ``size``. ``n_convs`` counts the node's
    conversations and ``n_children`` its children. Over its subtree, including the node itself, ``n_leaves`` counts the
    leaves and ``saved`` sums ``size * (n_convs - 1)``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    size: str = "length(text)",
    band: int = 8,
) -> PrefixTrie:
    """Build the trie of ``messages`` (conv_id, turn, role, text), with one node per distinct prefix of turns.

    The root is the empty prefix. ``conversations`` (conv_id) can list additional conversations that have no messages.
    ``size`` is a SQL expression for the cost of a turn. Prefixes are compared by 120-bit hashes.

    A node is exploded only to its ancestors within ``band`` levels. The band roots form a tree that is ``band`` times
    shallower and is rolled up recursively; its final totals are then propagated to the bands above. Each node thus
    produces at most ``band`` rows, and the number of rounds is logarithmic in the depth. ``band`` does not affect the
    result.

    A null role or text is treated as empty, and long texts are not truncated. Null turns sort first, and messages with
    the same turn are ordered by role and then by hash; a duplicate row counts as an extra turn. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored. With no conversations the trie is empty and has no root.
    """
    if band < 2:
        raise ValueError("band must be at least 2")
    with staging_scope() as scope:
        turns = _hash_turns(messages, size)
        conversation_dfs = (
            []
            if conversations is None
            else [enforce_schema(conversations, {"conv_id": "bigint"}, "conversations")]
        )
        paths = stage(
            _build_prefix_paths(turns, conversation_dfs),
            deepest="coalesce(max(depth), 0)",
        )
        attribute_aggs = {
            name: f"max({name})" for name in ("parent", "depth", "role", "size")
        }
        nodes = stage(
            aggregate_by(
                paths.frame,
                "node",
                **attribute_aggs,
                conv_id="min(conv_id)",
                n_convs="count(*)",
            )
        )
        child_counts = aggregate_by(
            nodes.frame.selectExpr("parent AS node"), "node", n_children="count(*)"
        )
        nodes_with_counts = nodes.frame.join(child_counts, "node", "left").fillna(
            0, "n_children"
        )
        node_metrics = stage(
            nodes_with_counts.selectExpr(
                "*",
                "bigint(n_children = 0) AS n_leaves",
                "(n_convs - 1) * size AS saved",
            )
        )
        subtree_totals = _aggregate_subtrees(
            paths.frame,
            node_metrics.frame.select("node", *_TOTAL_COLUMNS),
            paths.measures["deepest"],
            band,
        )
        parents = node_metrics.where("n_children > 0").select(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        enriched_nodes = (
            lookup_join(node_metrics, parents, "parent", "left")
            .drop(*_TOTAL_COLUMNS)
            .join(subtree_totals, "node")
        )
        enriched_nodes = enriched_nodes.select(
            "node",
            "parent",
            "depth",
            "conv_id",
            "parent_conv_id",
            "role",
            "size",
            "n_convs",
            "n_children",
            *_TOTAL_COLUMNS,
        )
        terminal_nodes = aggregate_by(
            paths.frame, "conv_id", node="max_by(node, depth)"
        ).select("node", "conv_id")
        return PrefixTrie(
            *(scope.keep(stage(df)).frame for df in (enriched_nodes, terminal_nodes))
        )


def compute_terminal_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` in ``ends``, compute the SHA-256 ``digest`` of its sorted, comma-separated conversation ids.

    For skewed nodes, the ids are sorted and concatenated in chunks across tasks, then hashed incrementally in order.
    """
    joined_ids_expr = (
        "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
    )
    split = split_heavy_groups(ends, "node", _IDS_PER_ROW)
    digests = aggregate_by(split.light, "node", digest=f"sha2({joined_ids_expr}, 256)")
    if split.heavy is None:
        return digests
    numbered_df = with_position(split.heavy, "node", "conv_id").selectExpr(
        "*", f"position DIV {_IDS_PER_ROW} AS piece"
    )
    chunks = aggregate_by(numbered_df, ["node", "piece"], ids=joined_ids_expr)
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return union_by_name(
        digests, sorted_chunks.mapInArrow(_stream_digests, "node binary, digest string")
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for node, chunks in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
    ):
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        yield pa.record_batch({"node": [node], "digest": [hasher.hexdigest()]})


def _hash_turns(messages: DataFrame, size_expr: str) -> Staged:
    valid_df = (
        enforce_schema(messages, MESSAGES_SCHEMA, "messages")
        .where("conv_id IS NOT NULL")
        .fillna("", ["role", "text"])
    )
    digest_expr = (
        "unhex(sha2(octet_length(role) || ':' || role || text, 256)) AS digest"
    )
    return stage(
        valid_df.selectExpr(
            "conv_id", "turn", "role", digest_expr, f"bigint({size_expr}) AS size"
        )
    )


def _build_prefix_paths(turns: Staged, conversation_dfs: list[DataFrame]) -> DataFrame:
    """Return the ``node`` and its ``parent`` for each conversation at each ``depth`` from 0 to its length."""
    numbered_df = with_group_position(
        turns, "conv_id", "turn", "role", "digest"
    ).selectExpr(
        "conv_id",
        "position AS depth",
        "role",
        "size",
        "sha2(concat(digest, binary(string(position))), 256) AS hash",
    )
    lane_exprs = (
        f"CAST(conv(substring(hash, {start}, 15), 16, 10) AS decimal(19)) AS {lane}"
        for lane, start in _HASH_LANES.items()
    )
    running_sums = _with_running_sums(
        stage(
            numbered_df.selectExpr("* EXCEPT (hash)", *lane_exprs),
            deepest="coalesce(max(depth), 0)",
        )
    )
    node_id_expr = "unhex(md5(concat_ws(' ', {})))".format
    non_root_df = running_sums.selectExpr(
        *("conv_id", "depth", "role", "size"),
        f"{node_id_expr(', '.join(f'{lane}_sum' for lane in _HASH_LANES))} AS node",
        f"{node_id_expr(', '.join(f'{lane}_sum - {lane}' for lane in _HASH_LANES))} AS parent",
    )
    conv_ids = aggregate_by(
        union_by_name(turns.frame, *conversation_dfs), "conv_id"
    ).dropna()
    return union_by_name(
        non_root_df,
        conv_ids.selectExpr(
            "*", "0L AS depth", "0L AS size", f"{node_id_expr('0, 0')} AS node"
        ),
    )


def _with_running_sums(turns: Staged, chunk_size: int = 1024) -> DataFrame:
    """Add a running ``<lane>_sum`` per hash lane. Long conversations are summed in chunks of ``chunk_size`` turns."""
    keys = ["conv_id", "stretch"]
    running_sum_expr = (
        "sum({}) OVER (PARTITION BY {} ORDER BY {} ROWS UNBOUNDED PRECEDING)".format
    )
    chunked = turns.select("*", f"depth DIV {chunk_size} AS stretch")
    if turns.measures["deepest"] < chunk_size:
        with_offsets = chunked.frame.selectExpr(
            "*", *(f"0 AS {lane}_start" for lane in _HASH_LANES)
        )
    else:
        chunk_sums = aggregate_by(
            chunked.frame,
            keys,
            **{lane: f"sum({lane})" for lane in _HASH_LANES},
            last="max(depth)",
        )
        offset_exprs = (
            f"{running_sum_expr(lane, 'conv_id', 'stretch')} AS {lane}_start"
            for lane in _HASH_LANES
        )
        chunk_offsets = chunk_sums.where(f"(last + 1) % {chunk_size} = 0").selectExpr(
            "conv_id", "stretch + 1 AS following", *offset_exprs
        )
        with_offsets = lookup_join(
            chunked,
            chunk_offsets.withColumnRenamed("following", "stretch"),
            keys,
            "left",
        )
    sum_exprs = (
        f"nvl({lane}_start, 0) + {running_sum_expr(lane, ', '.join(keys), 'depth')} AS {lane}_sum"
        for lane in _HASH_LANES
    )
    return with_offsets.selectExpr("*", *sum_exprs)


def _aggregate_subtrees(
    paths: DataFrame, node_metrics: DataFrame, max_depth: int, band: int
) -> DataFrame:
    """Sum ``node_metrics`` over the subtree of each node in ``paths`` (conv_id, depth, node, parent).

    The ``above`` column lists a node's ancestors, from the nearest band root above it down to its parent.
    """
    sum_aggs = {name: f"sum({name})" for name in _TOTAL_COLUMNS}
    band_window = f"PARTITION BY conv_id, (depth + {band - 1}) DIV {band} ORDER BY depth ROWS UNBOUNDED PRECEDING"
    ancestors_expr = f"collect_list(parent) OVER ({band_window}) AS above"
    with_ancestors = stage(
        paths.selectExpr("conv_id", "depth", "node", ancestors_expr)
    ).frame
    nodes = with_ancestors.drop("conv_id").distinct()
    is_band_root = f"depth % {band} = 0"
    explode_expr = (
        f"explode(IF({is_band_root}, array(node), array_append(above, node))) AS node"
    )
    band_totals = aggregate_by(
        nodes.join(node_metrics, "node").selectExpr(explode_expr, *_TOTAL_COLUMNS),
        "node",
        **sum_aggs,
    )
    if max_depth < band:
        return band_totals
    band_totals = stage(band_totals).frame
    band_roots = with_ancestors.where(is_band_root).selectExpr(
        "conv_id", f"depth DIV {band} AS depth", "node", "get(above, 0) AS parent"
    )
    root_totals = _aggregate_subtrees(band_roots, band_totals, max_depth // band, band)
    propagated_totals = (
        nodes.where(is_band_root)
        .join(root_totals, "node")
        .selectExpr("explode(above) AS node", *_TOTAL_COLUMNS)
    )
    return aggregate_by(
        union_by_name(band_totals, propagated_totals), "node", **sum_aggs
    )
