"""Merkle manifest of a corpus, with a corpus root, a root per source and a short inclusion proof per document.

All digests are lowercase hex SHA-256, and a parent's digest is the hash of its children's concatenated digests. Text
is hashed map-side, so only digests are shuffled. Each source is distributed across all tasks regardless of its size.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.midstates import fold_claims
from cotaste.llm.tables import DOCUMENTS_SCHEMA
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import single_pass_join, lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import StagingScope, Staged, stage, staging_scope
from cotaste.schemas import enforce_schema
from cotaste.sources.filesystem import validate_output_paths

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLE_NAMES = ("leaves", "parents", "sources")
# ID of the top-level tree, whose leaves are the per-source roots.
_TOP_TREE_ID = -1
_NODE_KEYS = ["tree", "place"]
_CLAIMS_PER_ROW = 256
# Null-safe join key, so that rows with a null doc_id also match.
_ID_EXPR = "coalesce(string(doc_id), '') AS id"


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if the corpus is empty) and the tables that store its trees.

    ``sources`` (tree, source, n_leaves, subroot) maps each source to a tree ID. ``leaves`` (doc_id, tree, place,
    digest) and ``parents`` (level, tree, place, children, digest) hold the nodes. ``place`` is a node's zero-based
    index within its tree and level.
    """

    root: str | None
    fan_out: int
    leaves: DataFrame
    parents: DataFrame
    sources: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so a partial write cannot be loaded."""
        spark = self.leaves.sparkSession
        validate_output_paths(spark, path)
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        summary = F.lit(self.root).cast("string").alias("root"), F.lit(
            self.fan_out
        ).alias("fan_out")
        spark.range(1).select(*summary).write.parquet(f"{path}/root")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        summary = spark.read.parquet(f"{path}/root").first()
        return cls(
            summary.root,
            summary.fan_out,
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLE_NAMES),
        )


def build_manifest(docs: DataFrame, fan_out: int = 16) -> Manifest:
    """Build the manifest of ``docs`` (doc_id, text, lang, source, n_chars).

    Each leaf hashes a row's ``HASHED_FIELDS``, encoded as ``<byte length>:<value>``, or ``-`` for null. Empty and null
    text therefore hash differently, and long text is never truncated. Leaves are sorted by ``doc_id`` within a source.
    Every ``fan_out`` consecutive nodes (possibly fewer at the end of a level) get a parent until one node remains. The
    per-source roots, sorted bytewise by source name, are combined in the same way.

    Null sources and IDs sort first. Duplicate rows become separate leaves, and rows with the same ID are sorted by
    digest. Extra columns are ignored. Empty input produces a manifest with no root.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    return _build_merkle_trees(_hash_documents(docs), fan_out)


def update_manifest(
    manifest: Manifest, changed: DataFrame, removed: DataFrame | None = None
) -> Manifest:
    """Apply upserts and deletes to ``manifest``, reading only the text of the ``changed`` rows.

    The result matches running ``build_manifest`` on the updated corpus. All leaves whose ID appears in ``changed`` or
    ``removed`` (doc_id) are dropped, then every row of ``changed`` is inserted, including duplicates. An ID in both
    inputs is therefore replaced, and removing an unknown ID is a no-op. Null IDs are treated like any other ID. Extra
    columns are ignored. Empty input leaves the root unchanged.
    """
    hashed = stage(_hash_documents(changed))
    removed_dfs = (
        []
        if removed is None
        else [enforce_schema(removed, {"doc_id": "bigint"}, "removed")]
    )
    affected_ids = (
        union_by_name(hashed.frame, *removed_dfs).selectExpr(_ID_EXPR).distinct()
    )
    unchanged = lookup_join(
        manifest.leaves.selectExpr("*", _ID_EXPR),
        affected_ids,
        "id",
        "left_anti",
        rescan=True,
    )
    with_source = single_pass_join(
        unchanged, manifest.sources.select("tree", "source"), "tree"
    )
    updated = _build_merkle_trees(
        union_by_name(hashed.frame, with_source.select(hashed.frame.columns)),
        manifest.fan_out,
    )
    hashed.discard()
    return updated


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose leaves differ, with a ``change`` of ``added``, ``removed`` or ``changed`` (both).

    No text is read, and sources with the same root in both manifests are pruned before the shuffle. A document that
    moved to another source is ``changed``, and an extra duplicate of a row is ``added``. Null IDs are treated like any
    other ID.
    """

    def get_unmatched_leaves(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        trees = manifest.sources.join(
            other.sources.select("subroot"), "subroot", "left_anti"
        ).select("tree")
        return lookup_join(
            manifest.leaves, trees, "tree", "left_semi", rescan=True
        ).selectExpr("*", f"{sign} AS sign")

    deltas = aggregate_by(
        union_by_name(
            get_unmatched_leaves(old, new, -1), get_unmatched_leaves(new, old, 1)
        ),
        ["doc_id", "digest"],
        gain="sum(sign)",
    )
    change_expr = "CASE WHEN min(gain) > 0 THEN 'added' WHEN max(gain) < 0 THEN 'removed' ELSE 'changed' END"
    return aggregate_by(deltas.where("gain <> 0"), "doc_id", change=change_expr)


def verify_documents(
    docs: DataFrame, manifest: Manifest, proofs: bool = False
) -> DataFrame:
    """Check each row of ``docs`` against the document recorded in ``manifest`` under its ``doc_id``.

    Each output row has the manifest's ``leaf``, ``subroot`` and ``root``, the ``folded_root`` recomputed from the row's
    own digest and the manifest's sibling digests, and ``verified``, which is true if the two roots match. If ``proofs``
    is set, ``proof`` holds the concatenated sibling digests, ordered bottom-up and left to right.

    A row whose ID is not in the manifest gets only ``doc_id``, ``root`` and a false ``verified``. Null IDs are treated
    like any other ID. If several leaves share an ID, a row matches the first with the same digest, falling back to the
    first leaf. Duplicate rows each get a result. Extra columns are ignored. Empty input produces empty output.
    """
    located = _locate_leaves(_hash_documents(docs), manifest.leaves)
    fan_out = manifest.fan_out
    matched = located.where("tree IS NOT NULL").select(
        "tree",
        f"place DIV {fan_out} AS place",
        f"int(place % {fan_out}) AS slot",
        "doc_id",
        "digest",
        "leaf",
        "serial",
    )
    # Salt the grouping key so the collected arrays stay bounded however many rows map to the same leaves.
    with_counts = with_group_values(matched, _NODE_KEYS, crowd="count(*)")
    salted = with_counts.selectExpr(
        "*", f"pmod(xxhash64(serial), ceil(crowd / {_CLAIMS_PER_ROW})) AS bundle"
    )
    claim_groups = aggregate_by(
        salted,
        [*_NODE_KEYS, "bundle"],
        claims="collect_list(struct(doc_id, leaf, slot, digest))",
    )
    recomputed = _with_merkle_paths(claim_groups, manifest).mapInArrow(
        partial(fold_claims, proofs=proofs),
        "doc_id long, leaf string, slot int, digest string, subroot string, folded_root string, proof string",
    )
    results = union_by_name(
        recomputed, located.frame.where("tree IS NULL").select("doc_id")
    )
    return results.withColumn("root", F.lit(manifest.root).cast("string")).selectExpr(
        *(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            *(["proof"] if proofs else []),
            "folded_root",
        ),
        "coalesce(folded_root = root, false) AS verified",
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` with fewer rows in ``docs`` (``n_found``) than leaves in ``manifest`` (``n_listed``).

    This complements ``verify_documents``, which only checks rows that are present. Only IDs are read, so a modified row
    counts as found. Null IDs are treated like any other ID, and duplicate rows are counted individually. Extra columns
    are ignored. If ``docs`` is empty, every ID in the manifest is missing; if the manifest is empty, none is.
    """
    found_ids = enforce_schema(docs, {"doc_id": "bigint"}, "docs").selectExpr(
        "doc_id", "false AS listed"
    )
    all_ids = union_by_name(
        manifest.leaves.selectExpr("doc_id", "true AS listed"), found_ids
    )
    counts = aggregate_by(
        all_ids, "doc_id", n_listed="count_if(listed)", n_found="count_if(NOT listed)"
    )
    return counts.where("n_found < n_listed")


def _encode_field(name: str) -> str:
    return f"coalesce(octet_length(string({name})) || ':' || {name}, '-')"


def _hash_documents(docs: DataFrame) -> DataFrame:
    digest_expr = (
        f"sha2(concat({', '.join(map(_encode_field, HASHED_FIELDS))}), 256) AS digest"
    )
    return enforce_schema(docs, DOCUMENTS_SCHEMA, "docs").selectExpr(
        "doc_id", "source", digest_expr
    )


def _build_merkle_trees(hashed: DataFrame, fan_out: int) -> Manifest:
    """Build a manifest from the leaf digests in ``hashed`` (doc_id, source, digest)."""
    with staging_scope() as scope:
        ranked = with_position(stage(hashed).frame, "source", "doc_id", "digest")
        ranked = ranked.selectExpr("*", f"{_encode_field('source')} AS name")
        source_ranges = stage(
            aggregate_by(
                ranked, ["name", "source"], start="min(position)", width="count(*)"
            )
        ).frame
        trees = with_position(source_ranges, "source").selectExpr(
            *source_ranges.columns, "position - 1 AS tree"
        )
        trees = stage(trees, widest="coalesce(max(width), 0)")
        leaves = lookup_join(ranked.drop("source"), trees, "name", rescan=True)
        leaves = scope.keep(
            stage(
                leaves.selectExpr(
                    "doc_id", "tree", "position - start AS place", "digest", "width"
                )
            )
        )
        source_parents, subroots = _levels(
            leaves.frame, trees.measures["widest"], fan_out, scope
        )
        sources = trees.frame.join(subroots, "tree")
        sources = scope.keep(
            stage(
                sources.selectExpr(
                    "tree", "source", "width AS n_leaves", "root AS subroot"
                )
            )
        ).frame
        top_leaf_exprs = (
            f"{_TOP_TREE_ID}L AS tree",
            "tree AS place",
            "subroot AS digest",
            f"{trees.rows}L AS width",
        )
        top_parents, roots = _levels(
            sources.selectExpr(*top_leaf_exprs), trees.rows, fan_out, scope
        )
    root = roots.agg(F.max("root")).first()[0]
    return Manifest(
        root,
        fan_out,
        leaves.frame.drop("width"),
        union_by_name(source_parents, top_parents),
        sources,
    )


def _levels(
    leaves: DataFrame, max_width: int, fan_out: int, scope: StagingScope
) -> tuple[DataFrame, DataFrame]:
    """Return the parent nodes above ``leaves`` (tree, place, digest, width) and each tree's ``root``.

    The staged parent levels outlive ``scope``.
    """
    levels = [leaves]
    while max_width > 1 or len(levels) == 1:
        child_nodes = levels[-1].where("width > 1")
        keyed_by_parent = child_nodes.selectExpr(
            "tree",
            f"place DIV {fan_out} AS place",
            "struct(place, digest) AS child",
            "width",
        )
        children_expr = "array_join(sort_array(collect_list(child)).digest, '')"
        parents = aggregate_by(
            keyed_by_parent,
            _NODE_KEYS,
            children=children_expr,
            width=f"(max(width) - 1) DIV {fan_out} + 1",
        )
        level = stage(
            parents.selectExpr(
                f"{len(levels)} AS level", "*", "sha2(children, 256) AS digest"
            )
        )
        levels.append(scope.keep(level).frame)
        max_width = -(-max_width // fan_out)
    return union_by_name(*levels[1:]).drop("width"), union_by_name(*levels).where(
        "width = 1"
    ).selectExpr("tree", "digest AS root")


def _locate_leaves(hashed: DataFrame, leaves: DataFrame) -> Staged:
    """Add the matching leaf's ``tree``, ``place`` and ``leaf`` digest, plus a unique ``serial``, to ``hashed``."""
    keyed_leaves = leaves.selectExpr(
        _ID_EXPR, "digest", "struct(tree, place, digest AS leaf) AS node"
    )
    with staging_scope() as scope:
        first_leaves = stage(
            aggregate_by(keyed_leaves, "id", node="min(node)", leaves="count(*)"),
            shared="count_if(leaves > 1)",
        )
        # This table grows with the corpus, so never broadcast it. AQE splits the partitions of skewed IDs.
        joined = hashed.selectExpr("doc_id", "digest", _ID_EXPR).join(
            first_leaves.frame.hint("merge"), "id", "left"
        )
        if first_leaves.measures["shared"]:
            duplicate_id_leaves = single_pass_join(
                keyed_leaves, first_leaves.frame.where("leaves > 1").select("id"), "id"
            )
            joined = single_pass_join(
                joined,
                aggregate_by(duplicate_id_leaves, "digest", equal="min(node)"),
                "digest",
                "left",
            )
            joined = joined.withColumn("node", F.coalesce("equal", "node"))
        located = joined.selectExpr(
            "doc_id", "digest", "node.*", "monotonically_increasing_id() AS serial"
        )
        return scope.keep(stage(located))


def _with_merkle_paths(claim_groups: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each group's ``claims`` with its ``subroot`` and its parent's ``children`` and ``path`` to the root."""
    fan_out = manifest.fan_out
    top_paths = _build_leaf_parent_paths(
        manifest.parents.where(f"tree = {_TOP_TREE_ID}"), fan_out
    ).drop("tree")
    top_paths = _extend_paths(
        manifest.sources.selectExpr("tree", "subroot", "tree AS place"),
        top_paths,
        fan_out,
    )
    with_source_paths = claim_groups.join(
        _build_leaf_parent_paths(
            manifest.parents.where(f"tree <> {_TOP_TREE_ID}"), fan_out
        ),
        _NODE_KEYS,
        "left",
    )
    with_full_paths = single_pass_join(
        with_source_paths,
        top_paths.selectExpr("tree", "subroot", "path AS crown"),
        "tree",
    )
    return with_full_paths.selectExpr(
        "claims",
        "subroot",
        "children",
        "concat(coalesce(path, array()), crown) AS path",
    )


def _build_leaf_parent_paths(parents: DataFrame, fan_out: int) -> DataFrame:
    """Return the level 1 parents, each with its ``path`` to the root of its tree, built top-down."""
    height = parents.agg(F.max("level")).first()[0] or 1
    levels = [
        parents.where(f"level = {level}").select(*_NODE_KEYS, "children")
        for level in range(height, 0, -1)
    ]
    paths = levels[0].selectExpr(
        "*", "CAST(array() AS array<struct<children string, slot int>>) AS path"
    )
    for nodes in levels[1:]:
        paths = _extend_paths(nodes, paths, fan_out)
    return paths


def _extend_paths(nodes: DataFrame, parent_paths: DataFrame, fan_out: int) -> DataFrame:
    """Add a ``path`` to each node: its parent in ``parent_paths``, if any, followed by that parent's path."""
    parents = parent_paths.withColumnsRenamed({"place": "parent", "children": "run"})
    join_keys = [name for name in ("tree", "parent") if name in parents.columns]
    joined = nodes.selectExpr("*", f"place DIV {fan_out} AS parent").join(
        parents, join_keys, "left"
    )
    step_expr = f"struct(run AS children, int(place % {fan_out}) AS slot)"
    return joined.selectExpr(
        *nodes.columns, f"coalesce(concat(array({step_expr}), path), array()) AS path"
    )
