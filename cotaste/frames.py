"""Helpers for common DataFrame operations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | list[str]

USER_ITEM_KEYS = ["user_id", "item_id"]
ITEM_PAIR_KEYS = ["item_a", "item_b"]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def aggregate_by(rows: DataFrame, keys: Keys, /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates, or return the distinct keys if none are given."""
    if not aggregates:
        return rows.select(*to_key_list(keys)).distinct()
    return rows.groupBy(*to_key_list(keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def content_digest(rows: DataFrame) -> str:
    """Compute a digest of ``rows``, including duplicates, that is independent of row order and file layout."""
    totals = rows.selectExpr(
        "count(*)", "coalesce(sum(CAST(xxhash64(*) AS decimal(38, 0))), 0)"
    ).first()
    return f"{totals[0]}-{int(totals[1]) % 2**64:016x}"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
