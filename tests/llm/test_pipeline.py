"""Tests for each pipeline stage and for the predefined queries on the sample tables. Junk documents are synthetic."""

import random
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from cotaste.llm import queries
from cotaste.scaling.overlap import run_concurrently
from cotaste.scaling.staging import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows, table

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
JUNK = range(200, 230)
FOREIGN = 300
COPY = 301
NEAR_COPY = 302


def generate_documents():
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), k=150)
    docs = [
        (
            doc_id,
            generate_text(rng, 150, lang),
            lang,
            rng.choice(["x", "y", None]),
            None,
        )
        for doc_id, lang in enumerate(langs)
    ]
    docs += [
        (150, generate_text(rng, 5000, "bb"), None, "x", 0),
        (None, generate_text(rng, 90), "aa", "y", 0),
        docs[7],
    ]
    texts = {
        doc_id: generate_text(rng, 80).replace(" ", " # ") for doc_id in JUNK
    } | dict(enumerate(EDGE_CASE_TEXTS, 250))
    texts[FOREIGN] = generate_text(rng, 100).translate(
        str.maketrans("kalomitrunesp", "каломитрунесп")
    )
    texts |= {COPY: docs[1][1], NEAR_COPY: docs[2][1] + " ka"}
    return docs + [(doc_id, text, None, "x", 0) for doc_id, text in texts.items()]


def write_tables(spark, data_dir, docs, labels):
    table(spark, docs, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    docs = generate_documents()
    data_dir = write_tables(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id not in JUNK), 0) for doc_id in [*range(100), *JUNK[:20]]],
    )
    docs_df, ids_by_stage = table(spark, docs, DOCUMENT_SCHEMA), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(
            transform(
                spark,
                add_conflicting_columns(docs_df, "kept", "rejected", "copies", "size"),
                data_dir,
            )
        ).frame
        assert docs_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ] and set(rows(docs_df)) <= set(docs)
        ids_by_stage.append(Counter(row[0] for row in rows(docs_df)))
    clean_ids = Counter([*range(151), None])
    assert ids_by_stage[0] == clean_ids + Counter([7, FOREIGN, COPY, NEAR_COPY])
    assert ids_by_stage[1] == clean_ids + Counter([7, COPY, NEAR_COPY])
    assert ids_by_stage[2] == clean_ids
    assert (
        ids_by_stage[3].keys() < clean_ids.keys()
        and 1 < max(ids_by_stage[3].values()) <= 3
    )
    packed = rows(corpus_pipeline.run(spark, data_dir))
    assert (
        Counter(doc_id for doc_id, chunk_index, *_ in packed if chunk_index == 0)
        == ids_by_stage[3]
    )
    assert (
        rows(
            corpus_pipeline.STAGES[-1][1](
                spark,
                add_conflicting_columns(docs_df, "size", "shard", "ids"),
                data_dir,
            )
        )
        == packed
    )


def test_all_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [], [])
    edge_cases_df = table(
        spark,
        [(None,) * 5, (1, "", "", "", 0), *[(2, "word", "aa", "x", 4)] * 2],
        DOCUMENT_SCHEMA,
    )
    counts = run_concurrently(
        spark,
        lambda entry: entry[1](spark, edge_cases_df, data_dir).count(),
        corpus_pipeline.STAGES,
    )
    assert counts == [0, 2, 3, 2, 4]
    assert rows(corpus_pipeline.run(spark, data_dir)) == []


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    query_fns = [
        queries.document_languages,
        queries.document_toxicity,
        queries.document_quality,
    ]
    result_pdfs = run_concurrently(
        spark, lambda query: query(spark, medium_dir).toArrow().to_pandas(), query_fns
    )
    labels_pdf = pd.read_parquet(f"{medium_dir}/documents.parquet")[["doc_id", "lang"]]
    labels_pdf = labels_pdf.merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet"), how="left"
    )
    assert all(sorted(pdf.doc_id) == sorted(labels_pdf.doc_id) for pdf in result_pdfs)
    return {query: pdf.merge(labels_pdf) for query, pdf in zip(query_fns, result_pdfs)}


def test_identifies_language_of_held_out_documents(results):
    held_out = results[queries.document_languages].query("held_out")
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert held_out.query("quality == 1").rejected.mean() <= 0.02


def test_classifies_toxicity_of_held_out_documents(results):
    held_out = results[queries.document_toxicity].query("held_out").dropna()
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert (
        held_out.toxic.sum() >= 10
        and positive_rates[1] >= 0.8
        and positive_rates[0] <= 0.05
    )


def test_quality_rules_agree_with_labels(results):
    labelled = results[queries.document_quality].query(
        "not base_failed and quality >= 0"
    )
    assert (
        len(labelled) > 200
        and (labelled.kept == (labelled.quality == 1)).mean() >= 0.98
    )
