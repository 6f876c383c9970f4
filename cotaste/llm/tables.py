"""Corpus table schemas, and helpers for adding columns to an arbitrary DataFrame without name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENTS_SCHEMA = {
    **TEXTS_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "label": "bigint"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
MESSAGES_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}

# Regex for a word, as an SQL literal. In Java, \S matches anything except U+0009 to U+000D and the space.
WORD_PATTERN = r"r'\S+'"


def stash_columns(df: DataFrame, *exprs: str) -> DataFrame:
    """Append ``exprs`` and rename the original columns by position (``_0``, ``_1``, ...) to avoid name collisions."""
    extended_df = df.selectExpr("*", *exprs)
    return extended_df.toDF(
        *(f"_{i}" for i in range(len(df.columns))),
        *extended_df.columns[len(df.columns) :],
    )


def restore_columns(
    df: DataFrame, original_names: list[str], *added_cols: str
) -> DataFrame:
    """Restore the stashed columns' ``original_names`` and append ``added_cols``, replacing any with the same name."""
    restored_cols = (
        F.col(f"_{i}").alias(name)
        for i, name in enumerate(original_names)
        if name.lower() not in added_cols
    )
    return df.select(*restored_cols, *added_cols)


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_df = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.where("label = highest").select("doc_id", "label")
