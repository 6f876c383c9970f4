"""Character n-gram models with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.batches import (
    sizes_to_offsets,
    extend_hashes,
    concat_ranges,
    to_utf8_buffer,
)

DISCOUNT = 0.75
NUM_CODE_POINTS = 0x110000
BYTES_PER_CODE_POINT = 4

# Map ASCII digits to "0" and ASCII whitespace to a space.
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"000000000     ")


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    ``distinct`` holds the unique n-grams as rows of code points, ``running`` holds the index into ``distinct`` of each
    occurrence, and ``bounds`` holds each text's offsets into ``running``.
    """

    distinct: np.ndarray
    running: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, order: int) -> "NGrams":
        """Extract one n-gram ending at each character of the lowercased ``texts``, plus one for a trailing space."""
        padded = pc.binary_join_element_wise(
            " " * (order - 1), pc.utf8_lower(texts), " ", ""
        )
        normalized = to_utf8_buffer(padded)[0].tobytes().translate(_NORMALIZATION_TABLE)
        code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        lengths = pc.utf8_length(padded).to_numpy()
        starts = concat_ranges(sizes_to_offsets(lengths)[:-1], lengths - order + 1)
        encoded = pa.array(_hash_rows(windows)[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[ngram_ids] = starts
        return cls(
            windows[distinct_starts], ngram_ids, sizes_to_offsets(lengths - order + 1)
        )

    def as_bytes(self) -> pa.BinaryArray:
        """Return the distinct n-grams as binary values with ``BYTES_PER_CODE_POINT`` bytes per character."""
        (count, order), buffer = self.distinct.shape, pa.py_buffer(
            np.ascontiguousarray(self.distinct)
        )
        return pa.Array.from_buffers(
            pa.binary(BYTES_PER_CODE_POINT * order), count, [None, buffer]
        ).cast(pa.binary())


@dataclass(frozen=True)
class _SortedHashIndex:
    """A mapping from hashes to numeric values, looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, hashes).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


class KneserNey:
    """An interpolated Kneser-Ney model built from ``ngrams`` (rows of code points) and their occurrence ``counts``.

    For each order, the model stores the discounted probability of every n-gram given its context and the backoff
    weight of every context. Lower orders use continuation counts (the number of distinct preceding characters)
    instead of occurrence counts.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._levels: list[tuple[_SortedHashIndex, _SortedHashIndex]] = []
        while ngrams.size:
            keys, first_indices, ngram_ids = np.unique(
                _hash_rows(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(ngram_ids, counts)
            contexts, context_ids = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs = _SortedHashIndex(
                keys, ((counts - DISCOUNT) / totals[context_ids]).astype(np.float32)
            )
            backoff_weights = _SortedHashIndex(
                contexts,
                (DISCOUNT * np.bincount(context_ids) / totals).astype(np.float32),
            )
            self._levels.insert(0, (discounted_probs, backoff_weights))
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given the preceding characters."""
        probs = np.full(len(ngrams), 1 / NUM_CODE_POINTS)
        for order, (discounted_probs, backoff_weights) in enumerate(self._levels, 1):
            contexts = _hash_rows(ngrams[:, -order:-1])
            probs = (
                discounted_probs.get(extend_hashes(contexts, ngrams[:, -1]), 0)
                + backoff_weights.get(contexts, 1) * probs
            )
        return probs

    def cross_entropies(self, ngrams: NGrams) -> np.ndarray:
        """Return the cross-entropy of each text in bits per character."""
        bits = -np.log2(self.probabilities(ngrams.distinct))
        return np.add.reduceat(bits.take(ngrams.running), ngrams.bounds[:-1]) / np.diff(
            ngrams.bounds
        )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = extend_hashes(hashes, column)
    return hashes
