"""Top-k vector search within one tile: rank the rows in the buckets probed by a batch of queries."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.batches import sizes_to_offsets, to_list_array, concat_ranges, spans
from cotaste.llm.multiprobe import HashTables

PROBE_BATCH_SIZE = 1 << 20
# Upper bound on the error per rounding in a float32 inner product of vectors with norm at most 1.
_FLOAT32_EPSILON = 2.0**-23


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert ``vectors`` to a float64 matrix with ``dimension`` columns, zero-padding or truncating as needed."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def top_k_in_tile(
    entries: pa.Table,
    probes: pa.Table,
    k: int,
    dimension: int,
    hash_tables: HashTables | None = None,
) -> pa.Table:
    """Return the top ``k`` ``entries`` (vec_id, vector, bucket) for each query in ``probes`` (query_id, vector).

    ``found`` lists the results as (loss, vec_id), where loss is the negated inner product so that the best sort
    first. ``n_scored`` is the number of candidates. Without ``hash_tables``, every entry is a candidate.

    Candidates are first scored in float32, which halves memory traffic. Those within the rounding error bound of the
    top ``k`` are then reranked in float64, so the result matches a full double-precision search.
    """
    ids, vectors, buckets = _drop_excess_duplicates(entries, k + 1, dimension)
    query_ids = probes["query_id"].to_numpy()
    queries = as_matrix(probes["vector"], dimension)
    vectors_f32 = _scale_to_float32(vectors, None)
    queries_f32 = _scale_to_float32(queries, 1)
    tolerance = 2 * _FLOAT32_EPSILON * (dimension + 2)
    sorted_ids = np.sort(ids)
    cutoffs = (
        k
        + sorted_ids.searchsorted(query_ids, "right")
        - sorted_ids.searchsorted(query_ids)
    )
    candidates_per_query = (
        _iter_unique_candidates(hash_tables, vectors, buckets, queries)
        if hash_tables
        else repeat(np.arange(len(vectors)))
    )
    top_ids = [ids[:0]]
    top_losses = [np.empty(0)]
    n_scored = []
    for query_id, query, query_f32, cutoff, candidates in zip(
        query_ids, queries, queries_f32, cutoffs, candidates_per_query
    ):
        n_scored.append(len(candidates))
        if len(candidates) > cutoff:
            approx_scores = (
                vectors_f32.take(candidates, axis=0) if hash_tables else vectors_f32
            ) @ query_f32
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -cutoff)[-cutoff] - tolerance
            ]
        shortlist = candidates[ids[candidates] != query_id]
        losses = -(vectors[shortlist] * query).cumsum(axis=1)[:, -1]
        top_indices = np.lexsort((ids[shortlist], losses))[:k]
        top_ids.append(ids[shortlist[top_indices]])
        top_losses.append(losses[top_indices])
    pairs = pa.StructArray.from_arrays(
        [np.concatenate(top_losses), np.concatenate(top_ids)], ["loss", "vec_id"]
    )
    neighbours = to_list_array(
        np.cumsum([len(result_ids) for result_ids in top_ids]), pairs
    )
    return pa.table(
        {
            "query_id": query_ids,
            "found": neighbours,
            "n_scored": pa.array(n_scored, pa.int64()),
        }
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale ``vectors`` to norm at most 1, globally or per vector along ``axis``, and cast them to float32."""
    max_abs = np.abs(vectors).max(axis, keepdims=True, initial=np.finfo(float).tiny)
    return (vectors / max_abs / np.sqrt(vectors.shape[1])).astype(np.float32)


def _iter_unique_candidates(
    hash_tables: HashTables,
    vectors: np.ndarray,
    buckets: np.ndarray,
    queries: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield, per query, the indices of the ``vectors`` in its probed buckets that no earlier hash table retrieves.

    This deduplicates candidates across tables before scoring, even though the tables are processed by different
    tasks. ``buckets`` must be sorted.
    """
    if not len(vectors):
        yield from repeat(np.empty(0, np.int64), len(queries))
        return
    buckets_by_table = hash_tables.buckets(vectors)
    is_earlier_table = (
        np.arange(len(hash_tables))
        < (buckets_by_table == buckets[:, None]).argmax(axis=1)[:, None]
    )
    unique_buckets = np.unique(
        np.concatenate([buckets, buckets_by_table[is_earlier_table]])
    )
    bucket_indices = np.searchsorted(unique_buckets, buckets)
    earlier_indices = (
        np.where(
            is_earlier_table,
            np.searchsorted(unique_buckets, buckets_by_table),
            len(unique_buckets),
        )
        .T[:-1]
        .copy()
    )
    offsets = sizes_to_offsets(
        np.bincount(bucket_indices, minlength=len(unique_buckets))
    )
    for span in spans(
        np.full(len(queries), len(hash_tables) * len(hash_tables.probes)),
        PROBE_BATCH_SIZE,
    ):
        probed_buckets = hash_tables.probed_buckets(queries[span]).reshape(
            span.stop - span.start, -1
        )
        probed_indices = np.searchsorted(unique_buckets, probed_buckets).clip(
            max=len(unique_buckets) - 1
        )
        for indices, is_present in zip(
            probed_indices, unique_buckets[probed_indices] == probed_buckets
        ):
            visited = indices[is_present]
            is_visited = np.zeros(len(unique_buckets) + 1, bool)
            is_visited[visited] = True
            candidates = concat_ranges(
                offsets[visited], offsets[visited + 1] - offsets[visited]
            )
            yield candidates.compress(
                ~is_visited.take(earlier_indices.take(candidates, axis=1)).any(axis=0)
            )


def _drop_excess_duplicates(
    entries: pa.Table, max_duplicates: int, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and buckets, sorted by bucket.

    Among identical vectors in a bucket, only the ``max_duplicates`` smallest ids are kept, as the rest cannot reach
    the top k.
    """
    ids = entries["vec_id"].to_numpy()
    buckets = entries["bucket"].to_numpy()
    vectors = as_matrix(entries["vector"], dimension)
    vector_codes = np.unique(
        np.ascontiguousarray(vectors).view(f"V{8 * dimension}").ravel(),
        return_inverse=True,
    )[1]
    keys, order = np.unique(
        np.column_stack([buckets, vector_codes, ids]), axis=0, return_index=True
    )
    is_excess = np.zeros(len(order), bool)
    is_excess[max_duplicates:] = (
        keys[max_duplicates:, :2] == keys[:-max_duplicates, :2]
    ).all(axis=1)
    order = order[~is_excess]
    return ids[order], vectors[order], buckets[order]
