"""Read and write typed Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet (Zstandard-compressed by default) and read it back. Fails if ``path`` already exists."""
    df.write.options(**{"compression": "zstd", **(options or {})}).parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
