"""Synthetic texts, reference implementations and helpers for the text operator tests."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

SYLLABLES = {
    "aa": "ka lo mi ta ru ne si po".split(),
    "bb": "sch ein ung ber tz ach keit pf".split(),
    "cc": "eau oi qué ment èr aux ill on".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "a\u00a0b \u2003c\x1fd",
    "🙂 ÄÖ äö İ",
    "it's <|endoftext|>  x\n\n y ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate ``words`` random words in the synthetic language ``lang``, with punctuation and line breaks."""
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        for word in tokens
    ).strip()


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns to ``df`` whose ``names`` collide with columns that an operator uses."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "original", "odd.name")}
    )


def write_parquet_table(
    spark: SparkSession, path: Path, values: list[tuple], schema: str
) -> str:
    """Write ``values`` to a single Parquet file and return its parent directory."""
    pq.write_table(table(spark, values, schema).toArrow(), path)
    return str(path.parent)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
