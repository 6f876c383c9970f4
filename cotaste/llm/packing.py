"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import aggregate_by
from cotaste.llm.batches import (
    sizes_to_offsets,
    iter_equal_runs,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_batches,
)
from cotaste.llm.tables import TEXTS_SCHEMA
from cotaste.llm.tokenizer import Tokenizer
from cotaste.schemas import enforce_schema

# Target text size per task, large enough to amortize the cost of loading the tokenizer.
_BYTES_PER_TASK = 96 << 20


class BestFitPacker:
    """Online best-fit bin packer with at most ``max_open_bins`` open bins.

    Bit f of the ``_spaces`` bitmask is set when some open bin has f units of free space.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._opened = 0
        self.open = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new one if none fits. Return the bin id and item offset."""
        if fit_mask := self._spaces >> size << size:
            bin_id, free_space = self._take_fullest(fit_mask)
        else:
            if self.open == self._limit and size < self._capacity:
                self._take_fullest(self._spaces)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > size:
            self._bins_with[free_space - size].append(bin_id)
            self._spaces |= 1 << (free_space - size)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        free_space = (space_mask & -space_mask).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 4096,
    open_bins: int = 1024,
    shard_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of at most ``length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a sequence are split,
    into full-length pieces and a remainder. Returns one row per piece, with ``doc_id``, ``piece`` (zero-based),
    ``start`` (in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (in the
    sequence).

    Documents are partitioned by a seeded hash into shards of about ``shard_bytes``. Each shard is sorted by descending
    text size, with ties broken by the hash, and streamed through its own packer, which keeps up to ``open_bins``
    sequences open and closes the fullest first. The result is therefore independent of input partitioning and of the
    cluster.

    A null or empty text is encoded as the single token ``end_id``. Duplicate rows are packed separately, and null ids
    are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    if min(length, open_bins, shard_bytes) < 1:
        raise ValueError("length, open_bins and shard_bytes must be positive")
    texts_df = enforce_schema(docs, TEXTS_SCHEMA, "docs").selectExpr(
        "*", "coalesce(octet_length(text), 0) + 1 AS size"
    )
    total_bytes = texts_df.selectExpr("coalesce(sum(size), 1)").first()[0]
    num_shards = math.ceil(total_bytes / shard_bytes)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards, num_cores * math.ceil(total_bytes / _BYTES_PER_TASK / num_cores)
    )
    sharded_df = texts_df.selectExpr(
        "*",
        f"xxhash64({seed}, doc_id, text) AS draw",
        f"pmod(draw, {num_shards}) AS shard",
    )
    sorted_df = sharded_df.repartitionById(
        num_tasks, F.expr(f"int(shard % {num_tasks})")
    ).sortWithinPartitions("shard", F.desc("size"), "draw")
    return sorted_df.select("shard", "doc_id", "text").mapInArrow(
        partial(
            _pack_batches,
            tokenizer=Tokenizer(tokenizer_path),
            end_id=end_id,
            length=length,
            open_bins=open_bins,
        ),
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with its ``ids``, ``doc_ids`` and ``lengths``.

    Pieces are ordered by offset, which is unique within a sequence. A row holds only one sequence's tokens, regardless
    of document length. A null ``doc_id`` is preserved in its array, and a duplicate row is treated as a separate piece.
    Other columns are ignored, and empty input returns an empty result.
    """
    sequences = aggregate_by(
        pieces,
        "sequence_id",
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (before, next) -> concat(before, next)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    end_id: int,
    length: int,
    open_bins: int,
) -> Iterator[pa.RecordBatch]:
    shard = packer = None
    shard_batches = (
        batch[run]
        for batch in batches
        for run in iter_equal_runs(batch["shard"].to_numpy())
    )
    for rows, texts in iter_text_batches(shard_batches, 5 << 20):
        if rows["shard"][0].as_py() != shard:
            shard, packer = rows["shard"][0].as_py(), BestFitPacker(length, open_bins)
        token_ids, doc_offsets = tokenizer.encode_texts(texts)
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_sizes = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_sizes // length)
        doc_idx = offsets_to_parent_indices(sizes_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(length, doc_sizes[doc_idx] - piece_idx * length)
        bin_ids, offsets = np.array(
            [packer.place(size) for size in piece_lengths.tolist()]
        ).T
        buffers = [
            None,
            pa.py_buffer((4 * sizes_to_offsets(piece_lengths)).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * length,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
                "sequence_id": (shard << 32) + bin_ids,
                "offset": offsets,
            }
        )
