"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, ``A @ A.T`` holds all pairwise intersection sizes. Bounds derived
from the set sizes mean that only small blocks of this product need to be computed. At similarity threshold t, at most
``slack = n - ceil(t * n)`` of a set's n shingles can be missing from a matching set. So under any global shingle
order, the i-th shingle that two matching sets share is among the first ``slack + i`` of both. The join has three steps:

1. Prefiltering: a short sketch of each set, taken in hash order, rules out documents that cannot have a match.
2. Prefix filtering: with shingles ordered rarest first, matching sets share one of their first ``slack + 1``
   shingles, which assigns them to the same block.
3. Verification: each block is split into tiles of bounded size, and each tile's product is computed in one task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.graph.components import connected_components
from cotaste.llm.batches import (
    sizes_to_offsets,
    extend_hashes,
    to_list_array,
    split_words,
    hash_strings,
    iter_text_batches,
)
from cotaste.llm.overlaps import find_tile_links
from cotaste.llm.tables import TEXTS_SCHEMA, stash_columns, restore_columns
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.ranking import top_per_group
from cotaste.scaling.staging import Staged, stage
from cotaste.schemas import enforce_schema

# A sketch holds 2 * slack shingles plus this margin, so that the prefilter is also reliable for short texts.
_SKETCH_MARGIN = 16
_SHINGLES_PER_CHUNK = 500_000
# Up to this many chunks, an all-pairs comparison costs no more than a ring pass followed by a second pass.
_SMALL_BLOCK_MAX_CHUNKS = 4


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    chunk_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text), returning ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows`` for each.

    Each document is represented by its set of shingles of ``words`` consecutive words, after ASCII lowercasing. A
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent. ``n_links`` is the number of linked documents, including exact duplicates, and ``component_id`` is the
    smallest ID in the connected component. There are no false negatives; shingles are compared by 64-bit hash.
    ``chunk_sets`` is the number of sets along each side of a tile and does not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted and sets that are already connected need not be compared. The
    components are the same, but the cost of a large cluster of near-duplicates is no longer quadratic in its size.

    Null or blank texts have an empty set and no links. Long texts are not truncated. Rows with the same ``doc_id``
    are treated as one document: ``n_rows`` counts them, and the text with the largest hash is used. Rows with a null
    ID are dropped, other columns are ignored, and empty input returns an empty DataFrame.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent from 1 to 100")
    texts = (
        enforce_schema(docs, TEXTS_SCHEMA, "docs")
        .where("doc_id IS NOT NULL")
        .selectExpr("*", "xxhash64(text) AS edition")
    )
    documents = _prefilter_candidates(texts, words, percent)
    duplicate_groups = aggregate_by(
        documents.frame.where("may_link"),
        "fingerprint",
        representative="min(doc_id)",
        copies="count(*)",
    )
    duplicate_groups = stage(duplicate_groups)
    members = lookup_join(documents, duplicate_groups, "fingerprint", "left")
    sets = _build_shingle_sets(
        texts,
        members.where("doc_id = representative").select("doc_id", "edition", "copies"),
        words,
    )
    links = _find_similarity_links(sets, percent, chunk_sets, count_links)
    sets.discard()

    degrees = aggregate_by(
        links.withColumnRenamed("doc_id", "node"), "node", links="sum(links)"
    )
    components = (
        _find_components(links)
        .join(degrees, "node")
        .selectExpr("node AS representative", "component_id", "links")
    )
    members = members.selectExpr(
        "* EXCEPT (representative)",
        "coalesce(representative, doc_id) AS representative",
    )
    return lookup_join(
        members, components, "representative", "left", rescan=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, representative) AS component_id",
        *(
            ["coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"]
            if count_links
            else []
        ),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` cluster.

    Null and blank texts are not clustered and are kept, as are rows with a null ID. Long texts are compared in full.
    Duplicate rows, and rows with the same ID, are reduced to one. All columns are preserved, and empty input returns
    an empty DataFrame.
    """
    clusters = cluster_near_duplicates(docs, words, percent, count_links=False)
    keep_flags = clusters.selectExpr(
        "doc_id", "doc_id = component_id AS stays", "n_rows"
    )
    affected = stage(
        keep_flags,
        keep="NOT stays OR n_rows > 1",
        repeated="count_if(stays AND n_rows > 1)",
    )
    rows = stash_columns(
        docs,
        "bigint(doc_id) AS doc_id",
        "struct(xxhash64(text), xxhash64(string(struct(*)))) AS edition",
    )
    deduplicated = lookup_join(
        rows, affected.select("doc_id"), "doc_id", "left_anti", rescan=True
    )
    if affected.measures["repeated"]:
        same_id_rows = lookup_join(
            rows,
            affected.where("stays").select("doc_id"),
            "doc_id",
            "left_semi",
            rescan=True,
        )
        deduplicated = union_by_name(
            deduplicated, top_per_group(same_id_rows, "doc_id", "edition DESC", 1)
        )
    return restore_columns(deduplicated, docs.columns)


def _prefilter_candidates(texts: DataFrame, words: int, percent: int) -> Staged:
    """Return one row per document with its shingle set's size and ``fingerprint``, and a ``may_link`` candidate flag."""
    schema = "doc_id long, edition long, n_shingles long, fingerprint binary, sketch array<long>"
    sketches = stage(
        texts.mapInArrow(
            partial(_compute_sketches, words=words, percent=percent), schema
        )
    )
    postings = sketches.frame.selectExpr("doc_id", "explode(sketch) AS shingle")
    singletons = aggregate_by(
        postings, "shingle", holders="count(*)", doc_id="min(doc_id)"
    ).where("holders = 1")
    documents = aggregate_by(
        sketches.frame,
        "doc_id",
        chosen="max(struct(edition, n_shingles, fingerprint))",
        n_rows="count(*)",
    ).select("doc_id", "chosen.*", "n_rows")

    slack_expr = f"(({{}}) * {100 - percent} DIV 100)".format
    min_match_size = f"n_shingles - {slack_expr('n_shingles')}"
    n_shared = f"least(n_shingles, 2 * {slack_expr('n_shingles')} + {_SKETCH_MARGIN}) - coalesce(alone, 0)"
    min_shared = (
        f"least({min_match_size}, {slack_expr(min_match_size)} + {_SKETCH_MARGIN})"
    )
    flagged = documents.join(
        aggregate_by(singletons, "doc_id", alone="count(*)"), "doc_id", "left"
    ).selectExpr(
        *documents.columns,
        f"n_shingles > 0 AND (n_rows > 1 OR {n_shared} >= {min_shared}) AS may_link",
    )
    flagged = stage(flagged)
    sketches.discard()
    return flagged


def _build_shingle_sets(texts: DataFrame, wanted: DataFrame, words: int) -> Staged:
    """Rescan ``texts`` to build the full shingle sets (doc_id, copies, shingles) of the ``wanted`` documents."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, strings in iter_text_batches(batches):
            sets = shingle_hashes(strings, words)
            shingles = to_list_array(
                sizes_to_offsets([len(hashes) for hashes in sets]), np.concatenate(sets)
            )
            yield rows.select(["doc_id", "copies"]).append_column("shingles", shingles)

    selected = lookup_join(texts, wanted, ["doc_id", "edition"], rescan=True).distinct()
    return stage(
        selected.mapInArrow(
            add_shingles, "doc_id long, copies long, shingles array<long>"
        )
    )


def _find_similarity_links(
    sets: Staged, percent: int, chunk_sets: int, count_links: bool
) -> DataFrame:
    """Return a row (doc_id, root, links) for each set and each tile in which that set has links.

    If ``count_links`` is true, each pair is counted in exactly one tile. Otherwise, the chunks of a large block are
    first compared only with their neighbours in a ring, and a second pass compares only the pairs that could still
    merge two components.
    """
    memberships = stage(_assign_blocks(sets, percent))
    members = memberships.frame.selectExpr("*", "posexplode(blocks) AS (place, block)")
    n_chunks = f"ceil(greatest(count(*) / {chunk_sets}, sum(n_shingles) / {_SHINGLES_PER_CHUNK}))"
    blocks = aggregate_by(
        members,
        "block",
        chunks=n_chunks,
        settled="min(blocks[0]) = max(blocks[0]) AND min(place) > 0",
    )
    use_ring = "false" if count_links else f"chunks > {_SMALL_BLOCK_MAX_CHUNKS}"
    blocks = stage(
        blocks, keep="NOT settled", ringed=f"count_if(NOT settled AND {use_ring})"
    )
    chunked = lookup_join(members, blocks, "block", rescan=True).selectExpr(
        "*", "pmod(xxhash64(doc_id), chunks) AS chunk"
    )
    ring_neighbours = "array(pmod(chunk - 1, chunks), chunk, pmod(chunk + 1, chunks))"
    links = _compared(
        sets,
        chunked,
        f"IF({use_ring}, {ring_neighbours}, sequence(0, chunks - 1))",
        percent,
    )
    if not blocks.measures["ringed"]:
        return links

    components = _find_components(links).withColumnRenamed("node", "doc_id")
    labelled = lookup_join(
        chunked.where(use_ring), components, "doc_id", "left", rescan=True
    )
    labelled = stage(
        labelled.selectExpr(
            "* EXCEPT (component_id)", "coalesce(component_id, doc_id) AS component"
        )
    )
    sizes = aggregate_by(labelled.frame, ["block", "component"], sets="count(*)")
    tagged = lookup_join(
        labelled,
        aggregate_by(
            sizes, "block", largest="max_by(component, struct(sets, component))"
        ),
        "block",
    )
    # Move sets outside a block's largest component to new chunks. Only tiles involving those chunks still need comparing.
    rechunked = lookup_join(
        tagged,
        aggregate_by(tagged.where("component <> largest"), "block", more=n_chunks),
        "block",
    ).selectExpr(
        "* EXCEPT (chunk)",
        "IF(component = largest, chunk, chunks + pmod(xxhash64(doc_id), more)) AS chunk",
    )
    return union_by_name(
        links,
        _compared(
            sets,
            rechunked,
            "sequence(IF(chunk < chunks, chunks, 0), chunks + more - 1)",
            percent,
        ),
    )


def _compared(
    sets: Staged, placed: DataFrame, partners: str, percent: int
) -> DataFrame:
    """Find links in the tiles that pair each ``placed`` set's ``chunk`` with the chunks in the ``partners`` expression."""
    placement_expr = f"struct(block, slice(blocks, 1, place) AS earlier, chunk, {partners} AS partners)"
    tiles = (
        sets.frame.join(
            aggregate_by(
                placed, "doc_id", placements=f"collect_list({placement_expr})"
            ),
            "doc_id",
        )
        .selectExpr(*sets.frame.columns, "inline(placements)")
        .selectExpr("* EXCEPT (partners)", "explode(partners) AS other")
        .selectExpr(
            "* EXCEPT (other)",
            "least(chunk, other) AS low",
            "greatest(chunk, other) AS high",
        )
        .groupBy("block", "low", "high")
    )
    return stage(
        tiles.applyInArrow(
            lambda tile: find_tile_links(tile, percent),
            "doc_id long, root long, links long",
        )
    ).frame


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("root AS a", "doc_id AS b"))


def _assign_blocks(sets: Staged, percent: int) -> DataFrame:
    """Return the sorted ``blocks`` of each set. Sets that share a prefix shingle form a block keyed by their smallest ID.

    Near-duplicates share most of their prefix shingles, so they co-occur in one or two blocks instead of one per shingle.
    """
    postings = sets.frame.selectExpr(
        "doc_id", "size(shingles) AS n_shingles", "shingles"
    ).selectExpr("doc_id", "n_shingles", "explode(shingles) AS shingle")
    frequencies = stage(
        aggregate_by(postings, "shingle", holders="count(*)"), keep="holders > 1"
    )
    # The frequency table grows with the corpus, so it is never broadcast. Adaptive query execution handles skewed shingles.
    shared = postings.join(frequencies.frame, "shingle")
    # Shingles unique to one set sort first but were filtered out, so find the prefix by ranking from the most frequent end.
    frequency_rank = "row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle DESC) AS commonness"
    in_prefix = f"100L * commonness >= {percent}L * n_shingles"
    prefixes = stage(
        shared.selectExpr(*postings.columns, frequency_rank)
        .where(in_prefix)
        .drop("commonness")
    )
    frequencies.discard()
    shingle_blocks = aggregate_by(
        prefixes.frame, "shingle", block="min(doc_id)", holders="count(*)"
    ).where("holders > 1")
    assignments = lookup_join(prefixes, shingle_blocks.drop("holders"), "shingle")
    return aggregate_by(
        assignments, ["doc_id", "n_shingles"], blocks="sort_array(collect_set(block))"
    )


def shingle_hashes(texts: pa.StringArray, words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as a sorted array of 64-bit hashes."""
    tokens, offsets = split_words(pc.ascii_lower(texts))
    encoded = tokens.dictionary_encode()
    ngram_hashes = [hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]]
    for length in range(1, words):
        ngram_hashes.append(
            extend_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
        )
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        length = max(1, min(words, end - start))
        sorted_hashes = np.sort(
            ngram_hashes[length - 1][start : end - length + 1].view(np.int64)
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_batches(batches):
        sets = shingle_hashes(texts, words)
        sketches = [
            hashes[: 2 * (len(hashes) * (100 - percent) // 100) + _SKETCH_MARGIN]
            for hashes in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "edition": rows["edition"],
                "n_shingles": [len(hashes) for hashes in sets],
                "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                "sketch": to_list_array(
                    sizes_to_offsets([len(sketch) for sketch in sketches]),
                    np.concatenate(sketches),
                ),
            }
        )
