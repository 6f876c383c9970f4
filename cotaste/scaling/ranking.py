"""Per-group ranks and global row numbers, without a single-partition sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.frames import Keys, to_key_list, aggregate_by
from cotaste.scaling.staging import stage


def top_per_group(df: DataFrame, group_keys: Keys, order: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of each group by the SQL ``order``, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle (for limits up to 1,000), so a hot
    group sends only ``limit`` rows per task to the final ranking.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(to_key_list(group_keys))} ORDER BY {order}) AS rank"
    return df.selectExpr("*", rank_expr).where(f"rank <= {limit}")


def with_position(df: DataFrame, *order: str | Column) -> DataFrame:
    """Add a 1-based global ``position`` in the given order, using a range-partitioned sort."""
    sorted_df = df.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    return with_position_from_runs(stage(sorted_df).frame, ["_range"], "_serial").drop(
        "_range", "_serial"
    )


def with_position_from_runs(
    df: DataFrame, run_keys: list[str], serial_col: str
) -> DataFrame:
    """Add a 1-based global ``position`` to materialized rows that form runs of consecutive ``serial_col`` values.

    A run is the output of one task or one file split; runs are ordered by the ``run_keys`` columns.
    Only the run lengths are moved to a single partition and broadcast, one row per task that wrote them.
    """
    lengths_df = aggregate_by(
        df, run_keys, first=f"min({serial_col})", length="count(*)"
    )
    offsets_df = lengths_df.selectExpr(
        *run_keys,
        f"sum(length) OVER (ORDER BY {', '.join(run_keys)}) - length + 1 - first AS _shift",
    )
    return df.join(F.broadcast(offsets_df), run_keys).selectExpr(
        *df.columns, f"{serial_col} + _shift AS position"
    )
