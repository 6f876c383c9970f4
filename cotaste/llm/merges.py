"""Vectorized byte-pair encoding (BPE) of batches of short words, for vocabularies with an end-of-word suffix."""

import numpy as np
import pandas as pd
import pyarrow as pa

from cotaste.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    to_utf8_buffer,
)


class WordBPE:
    """Byte-level BPE encoder with an end-of-word suffix, built from the ``model`` section of a ``tokenizers`` file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.uint32
        )
        self._inner, self._final = (
            np.array(
                [vocabulary[symbol + suffix] for symbol in _bytes_to_unicode()],
                np.uint32,
            )
            for suffix in ("", model["end_of_word_suffix"])
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode non-empty ``words`` as token IDs, merging the lowest-rank pair first and the leftmost on ties.

        Words with the same number of symbols are processed as one matrix. Each iteration applies one merge per word
        and carries the shortened words over to the next, narrower matrix.
        """
        data, offsets = to_utf8_buffer(words)
        symbols = self._inner[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        max_length = lengths.max(initial=0)
        no_merge_rank = np.iinfo(np.uint32).max
        word_indices, ids, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_length), np.uint32
        )
        final_lengths = lengths.copy()
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            new_ids = symbols[offsets[new_indices, None] + columns]
            word_indices, ids = np.concatenate(
                [word_indices, new_indices]
            ), np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )
            ranks[:, -1] = no_merge_rank
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]

            done = best_ranks == no_merge_rank
            (
                symbols[offsets[word_indices[done], None] + columns],
                final_lengths[word_indices[done]],
            ) = (ids[done], width)
            keep_mask = ~done[:, None] & (columns != merge_pos[:, None] + 1)
            word_indices, merge_pos, best_ranks = (
                word_indices[~done],
                merge_pos[~done],
                best_ranks[~done],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(word_indices), width - 1)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(word_indices))
            merged_ids = self._merged[best_ranks]
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._ranks(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks(
                merged_ids, ids[rows, np.minimum(merge_pos + 1, width - 2)]
            )
        return to_list_array(
            sizes_to_offsets(final_lengths),
            symbols[concat_ranges(offsets[:-1], final_lengths)],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Pairs with no merge rule get -1, which wraps to the uint32 maximum."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.uint32).reshape(left.shape)
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]
