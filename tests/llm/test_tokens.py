"""Tests for token counting and packing, using the tokenizers library on whole texts as the reference."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from cotaste.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from cotaste.llm.token_counts import count_tokens
from cotaste.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows, table

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2028\u3000'’.,!<7²٣éΣİ字🙂\u0301",
    *"s t re ve m ll d S word".split(),
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|endof",
    "text|>",
    "\x00a 0\x01",
    "  ",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"]), max_size=14
).map("".join)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return Tokenizer(resolve_tokenizer_path(name))


def get_reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000, "cc"),
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(400)),
    ]
    return [
        *enumerate(texts),
        (9, texts[9]),
        (9, texts[9]),
        (9, "another text"),
        (None, texts[10]),
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_pre_token_encoding_matches_reference_ids(name, texts):
    ids, offsets = encoder(name).encode_texts(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        get_reference_token_ids(name, text) for text in texts
    ]


def test_words_with_low_code_points_match_reference_ids():
    words = [
        word
        for char in map(chr, range(0x21, 0x500))
        for word in (char * 5, f"The{char}ing", f"a{char}?!")
    ]
    encoded = encoder(PACKING_TOKENIZER).encode(pa.array(words))
    assert encoded.to_pylist() == [
        get_reference_token_ids(PACKING_TOKENIZER, word) for word in words
    ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    unsupported = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    unsupported.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(use_regex=False)
    unsupported.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(str(tmp_path / "other.json"))


@pytest.mark.parametrize("common_bytes", [0, 2000, 1 << 20])
def test_token_counts_match_reference_regardless_of_shuffle_volume(
    spark, docs, common_bytes
):
    docs_df = add_conflicting_columns(
        table(spark, docs, TEXT_SCHEMA), "n_tokens", "edition", "rare"
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in docs
    ]
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER), common_bytes
    )
    assert Counter(rows(counts_df)) == Counter(expected)


def test_packs_every_token_once_into_nearly_full_sequences(spark, docs):
    docs_df = add_conflicting_columns(
        table(spark, docs, TEXT_SCHEMA), "shard", "size", "length"
    )
    options = {
        "tokenizer_path": resolve_tokenizer_path(PACKING_TOKENIZER),
        "end_id": 1,
        "length": 256,
        "shard_bytes": 200_000,
    }
    packed_df = pack_documents(docs_df, **options)
    packed_rows = rows(packed_df)
    tokenized_docs = [
        (
            doc_id,
            np.array([*get_reference_token_ids(PACKING_TOKENIZER, text), 1], "<u4"),
        )
        for doc_id, text in docs
    ]
    chunks = [
        (doc_id, start, ids[start : start + 256])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 256)
    ]
    expected = Counter(
        (doc_id, start // 256, start, len(ids), ids.tobytes())
        for doc_id, start, ids in chunks
    )
    assert Counter(row[:5] for row in packed_rows) == expected

    sequences = defaultdict(bytes)
    for *_, ids, sequence_id, offset in sorted(packed_rows, key=lambda row: row[5:]):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) <= 4 * 256
    assert len(sequences) <= 1.02 * sum(row[3] for row in packed_rows) / 256
    assert {row[0]: row[1] for row in rows(assemble_sequences(packed_df))} == sequences
    assert rows(pack_documents(docs_df.repartition(5), **options)) == packed_rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_packer_uses_best_fit_bin_and_closes_fullest_first(sizes, max_open_bins):
    packer, free_capacities = BestFitPacker(12, max_open_bins), []
    for size in sizes:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=12
        )
        if best_fit < 12:
            free_capacities.remove(best_fit)
        elif len(free_capacities) == max_open_bins and size < 12:
            free_capacities.remove(min(free_capacities))
        free_capacities += [best_fit - size] * (best_fit > size)
        assert (
            packer.place(size)[1] == 12 - best_fit
            and packer.open == len(free_capacities) <= max_open_bins
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], TEXT_SCHEMA)
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert (
        rows(count_tokens(empty_df, path))
        == rows(pack_documents(empty_df, path, 1))
        == []
    )
    assert rows(assemble_sequences(pack_documents(empty_df, path, 1))) == []
