"""Tokenize a batch of texts into clauses, classify their words and find the clauses that match a grammar."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.batches import (
    sizes_to_offsets,
    strings_from_buffer,
    to_list_array,
    offsets_to_parent_indices,
    split_words,
    to_utf8_buffer,
)
from cotaste.llm.transducers import HARM, INSULT, OTHER, Transducer

# A lexicon entry is either a whole word or a stem (a prefix shared by its inflections) followed by STEM_MARKER.
STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = "*"

_CLAUSE_TERMINATORS = ".!?;\n"
_SEPARATORS = "".join(sorted(set(string.punctuation) - set(_CLAUSE_TERMINATORS + "'")))
_PUNCTUATION_TABLE = bytes.maketrans(
    (_CLAUSE_TERMINATORS + _SEPARATORS).encode(),
    b"." * len(_CLAUSE_TERMINATORS) + b" " * len(_SEPARATORS),
)
_STRIP_CHARS = "'‘“”„«»¿¡…–—"
_CLAUSE_TYPE = pa.struct({"text": pa.string(), "weight": pa.float64()})


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded as ``codes`` into a ``vocabulary``.

    ``owners`` and ``clauses`` hold each word's text index and clause ID.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    owners: np.ndarray
    clauses: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize ``texts`` into lowercase words without punctuation. Clauses end at ``.!?;`` or a newline."""
        data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
        normalized = strings_from_buffer(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION_TABLE), np.uint8),
            offsets,
        )
        tokens, offsets = split_words(pc.replace_substring(normalized, ".", " . "))
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = offsets_to_parent_indices(offsets)
        is_end = pc.equal(encoded.dictionary, ".").to_numpy(False)[codes]
        vocabulary = pc.utf8_trim(
            pc.replace_substring(pc.utf8_lower(encoded.dictionary), "’", "'"),
            _STRIP_CHARS,
        )
        return cls(
            vocabulary,
            codes[~is_end],
            text_indices[~is_end],
            (np.cumsum(is_end) + text_indices)[~is_end],
        )


@dataclass(frozen=True)
class ClauseMatcher:
    """A ``grammar`` and its lexicons: ``insults`` maps entries to weights, ``cues`` maps context words to classes."""

    grammar: Transducer
    insults: dict[str, float]
    cues: dict[str, int]

    def match(self, texts: pa.StringArray) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``n_words``, matched ``clauses`` with their weights, and total weight as ``evidence``."""
        words = Words.of(texts)
        symbols, word_weights = self._classify(words.vocabulary)
        candidates = np.unique(
            words.clauses[np.isin(symbols, (INSULT, HARM))[words.codes]]
        )
        text_indices, clauses = [], []
        for start, end in zip(
            *np.searchsorted(words.clauses, [candidates, candidates + 1])
        ):
            codes = words.codes[start:end]
            if weight := sum(
                word_weights[codes[position]] * match_weight
                for position, match_weight in self.grammar.matches(
                    symbols[codes].tolist()
                )
            ):
                text_indices.append(words.owners[start])
                clauses.append(
                    {
                        "text": " ".join(words.vocabulary.take(codes).to_pylist()),
                        "weight": weight,
                    }
                )
        text_indices = np.array(text_indices, np.int64)
        return {
            "n_words": np.bincount(words.owners, minlength=len(texts)),
            "evidence": np.bincount(
                text_indices, [clause["weight"] for clause in clauses], len(texts)
            ).astype(float),
            "clauses": to_list_array(
                sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
                pa.array(clauses, _CLAUSE_TYPE),
            ),
        }

    def _classify(self, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and the weight of a match ending in it, using the longest matching lexicon entry."""
        weights = _lookup_values(vocabulary, self.insults, 0.0)
        for length in reversed(STEM_LENGTHS):
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), STEM_MARKER, ""
            )
            weights = np.where(
                weights > 0, weights, _lookup_values(stems, self.insults, 0.0)
            )
        cue_classes = _lookup_values(vocabulary, self.cues, OTHER)
        is_insult = (cue_classes == OTHER) & (weights > 0)
        return np.where(is_insult, INSULT, cue_classes), np.where(
            is_insult, weights, 1.0
        )


def _lookup_values(
    words: pa.StringArray, lexicon: dict[str, float], default: float
) -> np.ndarray:
    indices = pc.index_in(words, pa.array(list(lexicon), pa.string())).fill_null(
        len(lexicon)
    )
    return np.array([*lexicon.values(), default])[indices.to_numpy()]
