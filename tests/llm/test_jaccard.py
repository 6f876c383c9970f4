"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm import jaccard
from cotaste.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    shingle_hashes,
)
from cotaste.llm.overlaps import count_overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows, table


def extract_shingles(text, length):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
        if words
    }


def cluster_by_brute_force(docs, length, percent):
    shingles = {doc_id: extract_shingles(text, length) for doc_id, text in docs}
    neighbors = {doc_id: set() for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component = {}
    for root_id in sorted(shingles):
        queue = [root_id]
        for doc_id in queue:
            if doc_id not in component:
                component[doc_id] = root_id
                queue.extend(neighbors[doc_id])
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], len(neighbors[doc_id]), 1)
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def docs():
    """Exact duplicates, edits near the threshold, a chain of overlapping windows, a shared passage and short texts."""
    rng = random.Random(1)
    base, long_doc, passage, chain_words = (
        generate_text(rng, size).split() for size in (120, 30_000, 70, 200)
    )
    edited = [
        [word if rng.random() > 0.012 else f"edit{rng.randrange(9)}" for word in base]
        for _ in range(60)
    ]
    chain = [chain_words[start : start + 80] for start in range(0, 120, 3)]
    shared_prefix = [
        passage + generate_text(rng, size).split() for size in range(1, 40)
    ]
    short_docs = [rng.choices("abAB", k=rng.randint(1, 7)) for _ in range(60)]
    texts = [
        " ".join(words)
        for words in [
            *[base] * 30,
            *edited,
            *chain,
            *shared_prefix,
            *short_docs,
            long_doc,
            long_doc[500:],
        ]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n".join(base).upper()]
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("session", "length", "percent", "chunk"),
    [("spark", 3, 90, 512), ("cramped", 5, 80, 7)],
)
def test_components_and_link_counts_match_brute_force(
    request, docs, session, length, percent, chunk
):
    input_df = add_conflicting_columns(
        table(request.getfixturevalue(session), docs, TEXT_SCHEMA),
        "edition",
        "n_shingles",
        "copies",
    )
    assert rows(
        cluster_near_duplicates(input_df, length, percent, chunk)
    ) == cluster_by_brute_force(docs, length, percent)


@pytest.mark.parametrize("chunk", [1, 5])
def test_skipping_already_connected_sets_preserves_components(spark, docs, chunk):
    clusters = cluster_near_duplicates(
        table(spark, docs, TEXT_SCHEMA), chunk_sets=chunk, count_links=False
    )
    assert rows(clusters) == [
        (*row[:3], 1) for row in cluster_by_brute_force(docs, 5, 80)
    ]


def test_near_duplicate_cluster_needs_few_tile_comparisons_per_set(spark, monkeypatch):
    tile_counts = []
    original_compare = jaccard._compared

    def compare_spy(sets, assignments, partners, percent):
        tile_counts.append(
            assignments.selectExpr(f"coalesce(sum(size({partners})), 0)").first()[0]
        )
        return original_compare(sets, assignments, partners, percent)

    monkeypatch.setattr(jaccard, "_compared", compare_spy)
    base = generate_text(random.Random(2), 100)
    near_duplicates = table(
        spark, [(i, f"{base} edit{i}") for i in range(1000)], TEXT_SCHEMA
    )
    assert {
        row[2]
        for row in rows(
            cluster_near_duplicates(near_duplicates, chunk_sets=20, count_links=False)
        )
    } == {0}
    assert sum(tile_counts) == 3 * 1000


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:90])), (3, " ".join(words[11:]))]
    assert [
        row[2]
        for row in rows(cluster_near_duplicates(table(spark, docs, TEXT_SCHEMA), 1, 90))
    ] == [1, 1, 3]


def test_deduplication_handles_null_and_duplicate_ids(spark):
    docs = [
        (7, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (6, "c"),
        (6, "c"),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(table(spark, docs, TEXT_SCHEMA), "stays", "n_rows")
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "stays",
        "n_rows",
        "original",
        "odd.name",
    ]
    assert [row[:2] for row in rows(deduplicated)] == [
        (None, "a b"),
        (3, "A  b"),
        (4, None),
        (5, ""),
        (6, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_near_duplicates(table(spark, [], TEXT_SCHEMA))) == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé \n\t", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingle_overlaps_match_exact_overlaps(texts, length):
    hashed = pa.array(shingle_hashes(pa.array(texts), length), pa.list_(pa.int64()))
    exact = [extract_shingles(text, length) for text in texts]
    assert count_overlaps(hashed, hashed).tolist() == [
        [len(a & b) for b in exact] for a in exact
    ]


def test_count_overlaps_handles_sparse_and_dense_columns():
    rng = random.Random(2)
    sets = [{*rng.sample(range(5), 3), *rng.sample(range(900), 20)} for _ in range(120)]
    left, right = sets[:70], sets[70:]
    counts = count_overlaps(
        *(pa.array([sorted(values) for values in side]) for side in (left, right))
    )
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]
