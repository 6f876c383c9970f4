"""Tokenizing by pre-tokens: the stretches of text that a tokenizer encodes independently of each other.

A corpus has far fewer distinct pre-tokens than running ones, so encoding each only once saves most of the work.
"""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from cotaste.llm.batches import (
    strings_from_buffer,
    to_list_array,
    split_words,
    to_utf8_buffer,
)
from cotaste.llm.merges import WordBPE

# No pre-token can hold this string, so it can keep the pre-tokens of one call apart.
_SEPARATOR = "\x00a 0\x01"
_PRE_TOKENS_PER_CALL = 200
# What may follow an apostrophe in a pre-token of byte-level BPE.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _DIGIT, _OTHER, _SPACE = range(4)

# The normalizer and the split pattern of byte-pair encoding with word ends, as tokenizer files state them.
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_LETTER_RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A plain word has Latin, Greek or Cyrillic letters that NFC leaves alone and that lower-case one to one, then signs.
_TRAILING_PUNCTUATION = '.,;:!?")#$%&*'
_PLAIN_WORD_PATTERN = (
    f"^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]{{1,32}}[{_TRAILING_PUNCTUATION}]*$"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of the tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """A file of the ``tokenizers`` library: byte-level BPE, or one that drops the white space between words.

    Only the process that makes this object reads the file. Tasks receive its content and load it on first use.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(self._definition)
        splitter = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        self._special = sorted(
            (token["content"].encode() for token in added), key=len, reverse=True
        )
        self._byte_level = (
            settings["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
        )
        plain_added = not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        if not plain_added or not (self._byte_level or self._drops_white_space()):
            raise ValueError(
                f"{path}: the tokenizer must be plain byte-level BPE or drop white space between words"
            )
        self._merges = WordBPE(settings["model"]) if _is_word_bpe(settings) else None

    def _drops_white_space(self) -> bool:
        library = tokenizers.Tokenizer.from_str(self._definition)
        probe = " a  b\t1\n.\v,\f2\rc "
        apart = [
            piece
            for word in probe.split()
            for piece in library.encode(word, add_special_tokens=False).ids
        ]
        return library.encode(probe, add_special_tokens=False).ids == apart

    def split(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The pre-tokens of all ``texts``, and the bounds of each text's share of them."""
        if not self._byte_level:
            return split_words(texts)
        data, bounds = to_utf8_buffer(texts)
        starts = np.flatnonzero(self._byte_level_starts(data, bounds))
        return strings_from_buffer(data, starts), np.searchsorted(starts, bounds)

    def encode(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        """The ids of each pre-token.

        The library spends most of its time per word on bookkeeping. So where the tokenizer allows it, plain words
        are merged all at once, and the library encodes only their closing signs and all other pre-tokens.
        """
        if self._merges is None:
            return self._encode_by_library(pre_tokens)
        is_plain = pc.match_substring_regex(pre_tokens, _PLAIN_WORD_PATTERN).to_numpy(
            False
        )
        data, bounds = to_utf8_buffer(pre_tokens)
        letters = (
            pc.binary_length(
                pc.ascii_rtrim(pre_tokens, _TRAILING_PUNCTUATION)
            ).to_numpy()
            * is_plain
        )
        halves = strings_from_buffer(
            data,
            np.append(
                np.column_stack([bounds[:-1], bounds[:-1] + letters]), bounds[-1]
            ),
        )
        words = pc.utf8_lower(
            halves.take(2 * np.flatnonzero(is_plain))
        ).dictionary_encode()
        rests = halves.take(np.arange(1, len(halves), 2)).dictionary_encode()
        known = pa.concat_arrays(
            [
                self._merges.encode(words.dictionary),
                self._encode_by_library(rests.dictionary),
            ]
        )
        places = np.column_stack(
            [
                np.full(len(pre_tokens), -1),
                len(words.dictionary) + rests.indices.to_numpy(),
            ]
        )
        places[is_plain, 0] = words.indices.to_numpy()
        both = known.take(pa.array(places.ravel(), mask=places.ravel() < 0))
        return to_list_array(both.offsets.to_numpy()[::2], both.values)

    def encode_texts(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, and the bounds of each text's share of them."""
        pre_tokens, bounds = self.split(texts)
        coded = pre_tokens.dictionary_encode()
        running = self.encode(coded.dictionary).take(coded.indices)
        return running.values.to_numpy(), running.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _encode_by_library(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        library = self._library
        parts = [np.empty(0, np.uint32)]
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            joined = (
                _SEPARATOR.join(
                    pre_tokens[start : start + _PRE_TOKENS_PER_CALL].to_numpy(False)
                )
                + _SEPARATOR
            )
            parts.append(
                np.array(
                    library.encode_batch_fast([joined], add_special_tokens=False)[
                        0
                    ].ids,
                    np.uint32,
                )
            )
        ids = np.concatenate(parts)
        is_end = ids == library.token_to_id(_SEPARATOR)
        return to_list_array(
            np.concatenate([[0], np.flatnonzero(is_end) - np.arange(len(pre_tokens))]),
            ids[~is_end],
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = tokenizers.Tokenizer.from_str(self._definition)
        library.no_truncation()
        library.no_padding()
        library.add_special_tokens([_SEPARATOR])
        return library

    def _byte_level_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether a pre-token starts at each byte, and at the end.

        Pre-tokens are runs of letters, digits, other signs or white space. The last white space before a run
        stands alone, or joins that run if it is a plain space. Contractions and special strings stand alone.
        """
        fixed = np.zeros(len(data) + 1, bool)
        fixed[bounds] = True
        special = self._special_spans(data, bounds)
        for start, end in special:
            fixed[[start, end]] = True

        kinds = _classify_characters(data)
        starts = fixed.copy()
        starts[1:-1] |= kinds[1:] != kinds[:-1]
        gaps = np.flatnonzero(
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~fixed[1:-1]
        )
        starts[gaps[data[gaps] == ord(" ")] + 1] = False
        while (continued := data[gaps] >> 6 == 0b10).any():
            gaps -= continued
        starts[gaps] = True

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        for contraction in _CONTRACTIONS:
            found = apostrophes
            for step, letter in enumerate(contraction, 1):
                found = found[~fixed[found + step]]
                found = found[data[found + step] == letter]
            starts[found + 1] = False
            starts[found + 1 + len(contraction)] = True
        for start, end in special:
            starts[start + 1 : end] = False
        return starts

    def _special_spans(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        content = data.tobytes()
        if not any(string in content for string in self._special):
            return []
        pattern = re.compile(b"|".join(map(re.escape, self._special)))
        return [
            match.span()
            for start, end in pairwise(bounds)
            for match in pattern.finditer(content, start, end)
        ]


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """For each UTF-8 byte, the kind of its character. The library is asked, so its Unicode version applies."""
    splitter = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)

    def kind_of(point: int) -> int:
        for kind, example in ((_LETTER, "a"), (_DIGIT, "0"), (_OTHER, "!")):
            if len(splitter.pre_tokenize_str(example + chr(point))) == 1:
                return kind
        return _SPACE

    kinds = np.fromiter(map(kind_of, range(128)), np.uint8)[data & 127]
    wide = np.flatnonzero(data > 127)
    points = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), "<u4")
    distinct, index = np.unique(points, return_inverse=True)
    widths = 2 + (points > 0x7FF) + (points > 0xFFFF)
    kinds[wide] = np.repeat(
        np.fromiter(map(kind_of, distinct), np.uint8)[index], widths
    )
    return kinds


def _is_word_bpe(settings: dict) -> bool:
    """Whether this is plain byte-pair encoding of lower-cased runs of letters, digits and signs, with word ends."""
    model = settings["model"]
    splitters = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = [
        (step["type"], step.get("pattern"), step.get("add_prefix_space"))
        for step in splitters
    ]
    return (
        settings["normalizer"] == _LOWERCASE_NORMALIZER
        and steps
        == [("Split", {"Regex": _LETTER_RUN_PATTERN}, None), ("ByteLevel", None, False)]
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all("<" in token["content"] for token in settings["added_tokens"])
    )
