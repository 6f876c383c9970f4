"""Find similar pairs of sets within one tile by multiplying their incidence matrices."""

import numpy as np
import pyarrow as pa

from cotaste.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    spans,
)

# A column that contributes to more than this fraction of the output cells is cheaper to multiply densely.
_DENSITY_THRESHOLD = 1 / 200
_DENSE_COLUMNS_PER_BATCH = 2048
_SPARSE_CELLS_PER_BATCH = 1 << 20


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every ``left`` and ``right`` set, as the product of their incidence matrices."""
    height, width = len(left), len(right)
    left_elements, left_rows, left_starts, left_sizes = _to_csc(left)
    right_elements, right_rows, right_starts, right_sizes = _to_csc(right)
    _, left_shared, right_shared = np.intersect1d(
        left_elements, right_elements, assume_unique=True, return_indices=True
    )
    pair_counts = left_sizes[left_shared] * right_sizes[right_shared]
    is_dense = pair_counts > _DENSITY_THRESHOLD * height * width
    counts = np.zeros((height, width), np.int64)

    dense_cols = np.flatnonzero(is_dense)
    for start in range(0, len(dense_cols), _DENSE_COLUMNS_PER_BATCH):
        left_cols, right_cols = (
            shared[dense_cols[start : start + _DENSE_COLUMNS_PER_BATCH]]
            for shared in (left_shared, right_shared)
        )
        left_block = _build_dense_block(
            left_rows, left_starts[left_cols], left_sizes[left_cols], height
        )
        right_block = _build_dense_block(
            right_rows, right_starts[right_cols], right_sizes[right_cols], width
        )
        counts += (left_block.T @ right_block).astype(np.int64)

    sparse_cols = np.flatnonzero(~is_dense)
    for span in spans(pair_counts[sparse_cols], _SPARSE_CELLS_PER_BATCH):
        left_cols = left_shared[sparse_cols[span]]
        right_cols = right_shared[sparse_cols[span]]
        matched_cols = np.repeat(right_cols, left_sizes[left_cols])
        rows = np.repeat(
            left_rows[concat_ranges(left_starts[left_cols], left_sizes[left_cols])],
            right_sizes[matched_cols],
        )
        columns = right_rows[
            concat_ranges(right_starts[matched_cols], right_sizes[matched_cols])
        ]
        counts += np.bincount(rows * width + columns, minlength=height * width).reshape(
            height, width
        )
    return counts


def _to_csc(
    sets: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the incidence matrix in CSC format: distinct elements, row indices, column starts and column sizes."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    distinct, starts, sizes = np.unique(
        elements[order], return_index=True, return_counts=True
    )
    return (
        distinct,
        offsets_to_parent_indices(sizes_to_offsets(sets.value_lengths().to_numpy()))[
            order
        ],
        starts,
        sizes,
    )


def _build_dense_block(
    rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, num_sets: int
) -> np.ndarray:
    block = np.zeros((len(starts), num_sets), np.float32)
    block[
        offsets_to_parent_indices(sizes_to_offsets(sizes)),
        rows[concat_ranges(starts, sizes)],
    ] = 1
    return block


def find_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """For each set with a match in ``tile``, count its ``links`` to documents and find its component's smallest id.

    Sets in chunk ``low`` are compared with sets in chunk ``high``, and match if their Jaccard similarity is at least
    ``percent``. Pairs that share one of their ``earlier`` blocks were already compared there and are skipped. Pairs
    are aggregated locally, so the output has at most one row per set.
    """
    tile = tile.sort_by("doc_id")
    ids, copies, chunks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "chunk")
    )
    shingles = tile["shingles"].combine_chunks()
    earlier_blocks = tile["earlier"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)

    is_candidate = 100 * np.minimum.outer(
        sizes[left], sizes[right]
    ) >= percent * np.maximum.outer(sizes[left], sizes[right])
    is_candidate &= (
        count_overlaps(earlier_blocks.take(left), earlier_blocks.take(right)) == 0
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[row_mask][:, col_mask]

    overlaps = count_overlaps(shingles.take(left), shingles.take(right))
    row_idx, col_idx = np.nonzero(
        is_candidate
        & (
            (100 + percent) * overlaps
            >= percent * np.add.outer(sizes[left], sizes[right])
        )
    )
    src, dst = left[row_idx], right[col_idx]
    links = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    return pa.table(
        {
            "doc_id": ids,
            "root": ids[_label_components(len(ids), src, dst)],
            "links": links,
        }
    ).filter(links > 0)


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the undirected edges (src, dst)."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
