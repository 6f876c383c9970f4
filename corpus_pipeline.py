"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and processes the
full output of the previous stage. All stages except the last return the columns of ``documents`` and drop any others.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cotaste.llm.jaccard import drop_near_duplicates
from cotaste.llm.language import identify_languages, train_language_models
from cotaste.llm.mixing import mix_sources
from cotaste.llm.packing import pack_documents
from cotaste.llm.quality import apply_quality_rules, learn_quality_rules
from cotaste.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_labels,
)
from cotaste.llm.tables import DOCUMENTS_SCHEMA
from cotaste.llm.tokenizer import resolve_tokenizer_path
from cotaste.scaling.staging import stage, staging_scope
from cotaste.schemas import enforce_schema
from cotaste.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base checks or the quality rules learned from ``labels``.

    Null and empty texts are dropped, and long texts are evaluated without truncation. Duplicate rows get the same
    result, and nulls in other columns have no effect.
    """
    docs = enforce_schema(docs, DOCUMENTS_SCHEMA, "docs")
    rules = learn_quality_rules(docs, read_labels(spark, sf_dir, "quality"))
    return apply_quality_rules(docs, rules).where("kept").select(*DOCUMENTS_SCHEMA)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the languages in the ``lang`` column.

    A document with a null or incorrect ``lang`` is kept if its text matches a known language. Long texts are scored
    without truncation, and duplicate rows get the same result.
    """
    docs = enforce_schema(docs, DOCUMENTS_SCHEMA, "docs")
    return (
        identify_languages(docs, train_language_models(docs))
        .where("NOT rejected")
        .select(*DOCUMENTS_SCHEMA)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the one with the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Long texts are compared without
    truncation, and duplicate rows collapse to one. Texts without words and rows with a null id are kept.
    """
    return drop_near_duplicates(
        enforce_schema(docs, DOCUMENTS_SCHEMA, "docs"), words=5, percent=80
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source weights, using each document at most three times.

    A null source is treated as its own source, duplicate rows count as separate documents, and texts without words
    are dropped. Long texts contribute their full word count and are never truncated.
    """
    return mix_sources(enforce_schema(docs, DOCUMENTS_SCHEMA, "docs"), SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the resulting chunks into sequences.

    Null texts are treated as empty, and long texts span as many sequences as needed.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, transform in STAGES:
        with staging_scope() as scope:
            result = scope.keep(stage(transform(spark, docs, sf_dir)))
        if previous:
            previous.discard()
        docs, previous = result.frame, result
    return docs
