"""Arrow and NumPy helpers shared by the text operators inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio, an odd constant with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spans(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of ``costs`` that each sum to at most ``budget``, not counting their first element."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // budget)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(costs)])
        if start < end
    )


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``values``."""
    split_points = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
        if start < end
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices with about ``target_bytes`` of text, each with its ``text`` column (nulls become empty)."""
    for batch in batches:
        for span in spans(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            chunk = batch[span]
            yield chunk, chunk["text"].fill_null("").cast(pa.string())


def to_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, followed by the total length."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 ``data`` and its ``offsets``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words and each text's offsets into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``sizes``, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element in the segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit sequence ``hashes`` updated with one more element each, taken from ``values``."""
    mixed = (hashes * _HASH_MULTIPLIER + values + np.uint64(1)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))
