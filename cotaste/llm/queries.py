"""Queries that run each operator on its input table. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.llm.jaccard import cluster_near_duplicates
from cotaste.llm.language import identify_languages, train_language_models
from cotaste.llm.main_text import extract_main_text
from cotaste.llm.manifest import build_manifest
from cotaste.llm.mixing import plan_mix
from cotaste.llm.neighbours import nearest_neighbours
from cotaste.llm.packing import pack_documents
from cotaste.llm.prefix_trie import build_prefix_trie
from cotaste.llm.quality import COUNT_COLUMNS, apply_quality_rules, learn_quality_rules
from cotaste.llm.quotations import build_conversations, link_quotations
from cotaste.llm.secret_scan import (
    GENERIC_RULES,
    REPORT_RULES,
    find_secrets,
    redact_secrets,
)
from cotaste.llm.token_counts import count_tokens
from cotaste.llm.tokenizer import resolve_tokenizer_path
from cotaste.llm.toxicity import score_toxicity, train_toxicity_model
from cotaste.sources.tables import read_table

# Hold out 25% of the documents from training so they can be used to evaluate the models.
HELD_OUT_FILTER = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read (doc_id, label) from the ``labels`` table, using the column named by ``kind`` as the label."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{kind} AS label"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have at least 90% Jaccard similarity, and count each one's links."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, percent=90
    ).drop("n_rows")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level tokens and flag documents with more than 1,024."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.selectExpr("*", "n_tokens > 1024 AS over_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix whose source weights cycle through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def chat_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render threads as conversations in reply order, with quoted text removed."""
    return build_conversations(
        link_quotations(read_table(spark, data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    models = train_language_models(docs.where(f"NOT {HELD_OUT_FILTER}"))
    predictions = identify_languages(docs.select("doc_id", "text"), models)
    return predictions.selectExpr(
        "doc_id",
        f"{HELD_OUT_FILTER} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), count=20, costs=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").where(f"NOT {HELD_OUT_FILTER}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT_FILTER} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
        "size(clauses) AS n_clauses",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base checks and the rules learned from the quality labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of secrets in each document, with counts and a digest of the generic-rule matches."""
    generic_kinds = tuple(rule.kind for rule in GENERIC_RULES)
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return find_secrets(
        read_table(spark, data_dir, "documents"), REPORT_RULES
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in generic_kinds
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN {generic_kinds})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each document, replacing every secret with the name of its kind."""
    return redact_secrets(read_table(spark, data_dir, "documents"))


def source_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of each source's documents and of the whole corpus."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"))
    return manifest.sources.drop("tree").withColumn(
        "root", F.lit(manifest.root).cast("string")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct conversation prefixes and the number of characters that prefix sharing would save."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes
