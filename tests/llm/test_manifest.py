"""Tests for the manifest against a reference Merkle tree, using synthetic documents and updates."""

import hashlib
import random
from collections import Counter

import pytest

from cotaste.llm import midstates
from cotaste.llm.manifest import (
    Manifest,
    build_manifest,
    compare_manifests,
    find_missing_documents,
    update_manifest,
    verify_documents,
)
from cotaste.llm.queries import source_roots
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain_trees import compute_leaf_hash, sha256, build_verification_rows
from tests.support import rows, table


def generate_documents():
    rng = random.Random(1)
    sources = (
        ["hot"] * 257
        + ["full"] * 16
        + ["over"] * 17
        + [None, None, "", "é", "￿", "🙂", *"ABCDEFGHIJ"]
    )
    doc_ids = rng.sample(range(-500, 500), len(sources))
    docs = [
        (doc_id, generate_text(rng, 8), "aa", source, 8)
        for doc_id, source in zip(doc_ids, sources)
    ]
    docs += [
        (600 + i, text, None, "odd", None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "-", generate_text(rng, 50_000)])
    ]
    return [*docs, (None,) * 5, docs[0], (docs[1][0], "another text", "aa", "odd", 1)]


@pytest.mark.parametrize(("session", "fan_out"), [("spark", 16), ("cramped", 7)])
def test_proofs_and_recomputed_roots_match_reference_tree(
    request, session, fan_out, tmp_path
):
    spark = request.getfixturevalue(session)
    docs = generate_documents()
    modified_docs = [(doc[0], f"{doc[1]}!", *doc[2:]) for doc in docs[::5]] + [
        (*docs[7][:3], "moved", 8)
    ]
    docs_to_verify = [
        *docs,
        *modified_docs,
        *[docs[3]] * 600,
        (9999, "unlisted", "aa", "hot", 8),
    ]
    docs_df = add_conflicting_columns(
        table(spark, docs, DOCUMENT_SCHEMA), "digest", "position", "tree", "leaf"
    )
    build_manifest(docs_df, fan_out).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    to_verify_df = add_conflicting_columns(
        table(spark, docs_to_verify, DOCUMENT_SCHEMA), "digest", "root", "verified"
    )
    actual = rows(verify_documents(to_verify_df, manifest, proofs=True))
    assert Counter(actual) == Counter(
        build_verification_rows(docs, docs_to_verify, fan_out)
    )
    assert sum(not row[-1] for row in actual) == len(modified_docs) + 1
    with pytest.raises(FileExistsError):
        manifest.save(str(tmp_path / "manifest"))


def test_single_document_root_is_leaf_hash_and_empty_manifest_has_no_root(spark):
    doc = (1, "text", None, None, 4)
    single_df = table(spark, [doc], DOCUMENT_SCHEMA)
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    leaf = compute_leaf_hash(doc)
    assert leaf == sha256("1:1--1:44:text")
    assert rows(verify_documents(single_df, build_manifest(single_df))) == [
        (1, leaf, leaf, leaf, leaf, True)
    ]
    empty_manifest = build_manifest(empty_df)
    assert (
        empty_manifest.root is None
        and rows(verify_documents(empty_df, empty_manifest)) == []
    )
    assert rows(verify_documents(single_df, empty_manifest)) == [
        (1, None, None, None, None, False)
    ]


def test_reports_documents_missing_from_copy(spark):
    docs = [(doc_id, "text", None, "web", 4) for doc_id in (1, 2, 3, 3, 3, None)]
    full_df = table(spark, docs, DOCUMENT_SCHEMA)
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    copy_df = table(
        spark,
        [(1, "changed", None, "web", 7), docs[2], (4, None, None, None, None)],
        DOCUMENT_SCHEMA,
    )
    manifest = build_manifest(full_df)
    missing_df = find_missing_documents(
        add_conflicting_columns(copy_df, "listed", "n_found"), manifest
    )
    assert set(rows(missing_df)) == {(2, 1, 0), (3, 3, 1), (None, 1, 0)}
    assert set(rows(find_missing_documents(empty_df, manifest))) == {
        (1, 1, 0),
        (2, 1, 0),
        (3, 3, 0),
        (None, 1, 0),
    }
    assert (
        rows(find_missing_documents(full_df, manifest))
        == rows(find_missing_documents(full_df, build_manifest(empty_df)))
        == []
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_incremental_update_matches_full_rebuild_and_diff_lists_changes(
    request, session
):
    spark = request.getfixturevalue(session)
    docs = generate_documents()
    moved_doc = (*docs[7][:3], "moved", 8)
    new_doc = (2000, "", None, None, 0)
    upserts = [
        (None, "found", None, None, 5),
        (docs[1][0], "merged", "aa", "hot", 6),
        moved_doc,
        new_doc,
        new_doc,
        docs[9],
    ]
    deletes = [(docs[0][0],), (docs[7][0],), (docs[300][0],), (9999,)]
    updated_docs = [
        doc for doc in docs if doc[0] not in {row[0] for row in upserts + deletes}
    ] + upserts
    old_manifest = build_manifest(table(spark, docs, DOCUMENT_SCHEMA))
    upserts_df = add_conflicting_columns(
        table(spark, upserts, DOCUMENT_SCHEMA), "id", "digest", "tree"
    )
    new_manifest = update_manifest(
        old_manifest,
        upserts_df,
        add_conflicting_columns(table(spark, deletes, "doc_id bigint"), "id", "source"),
    )
    assert (
        new_manifest.root
        == build_verification_rows(updated_docs, updated_docs[:1])[0][3]
        != old_manifest.root
    )
    expected = dict.fromkeys([None, docs[1][0], docs[7][0]], "changed") | {
        2000: "added"
    }
    assert dict(
        rows(compare_manifests(old_manifest, new_manifest))
    ) == expected | dict.fromkeys([docs[0][0], docs[300][0]], "removed")


def test_update_handles_empty_manifest_and_empty_changes(spark):
    doc = (1, "text", None, None, 4)
    single_df = table(spark, [doc], DOCUMENT_SCHEMA)
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    initial = update_manifest(build_manifest(empty_df), single_df)
    emptied = update_manifest(initial, empty_df, removed=single_df)
    assert (initial.root, update_manifest(initial, empty_df).root, emptied.root) == (
        compute_leaf_hash(doc),
        compute_leaf_hash(doc),
        None,
    )
    assert (
        rows(compare_manifests(initial, initial)),
        rows(compare_manifests(initial, emptied)),
    ) == ([], [(1, "removed")])


def test_source_roots_query_returns_root_per_source(spark, sample_dir):
    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    doc_counts = Counter(
        (doc[3], *row[2:4])
        for doc, row in zip(docs, build_verification_rows(docs, docs))
    )
    assert set(rows(source_roots(spark, sample_dir))) == {
        (source, n, *roots) for (source, *roots), n in doc_counts.items()
    }


def test_replacing_child_hashes_only_replacement_and_right_siblings(monkeypatch):
    hashed_chunks = []

    class HashSpy:
        def __init__(self, state=None):
            self.state = state or hashlib.new("sha256")
            self.hexdigest = self.state.hexdigest

        def copy(self):
            return HashSpy(self.state.copy())

        def update(self, data):
            hashed_chunks.append(data)
            self.state.update(data)

    children = [sha256(str(i)) for i in range(16)]
    replacement = sha256("other")
    expected = sha256(*children[:13], replacement, *children[14:])
    monkeypatch.setattr(hashlib, "sha256", HashSpy)
    parent = midstates.ParentNode("".join(children).encode())
    hashed_chunks.clear()
    assert parent.with_child(13, replacement.encode()).decode() == expected
    assert b"".join(hashed_chunks).decode() == "".join([replacement, *children[14:]])
