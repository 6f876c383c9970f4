"""Replay a stored table as a stream, so that backfills and incremental updates share one code path."""

import math

from pyspark.sql import DataFrame

from cotaste.frames import content_digest, union_by_name, aggregate_by
from cotaste.scaling.staging import stage, staging_scope
from cotaste.sources.filesystem import Location


class ChangedInputError(ValueError):
    """Raised when rows that were already replayed have been updated or deleted in the source table."""


def replay_as_stream(table: DataFrame, landing_dir: str, batches: int = 3) -> DataFrame:
    """Return the rows of ``table`` as a file stream of approximately ``batches`` micro-batches.

    A file source cannot split a file across batches, so the rows are first copied to ``landing_dir`` in
    files of at most one batch each. Later calls append only the missing rows, so an interrupted replay
    resumes and newly arrived rows are delivered once. Raises ``ChangedInputError`` if a copied row has
    since been updated or deleted in the table, because the stream cannot retract it.
    """
    spark = table.sparkSession
    reader = spark.read.schema(table.schema)
    with staging_scope():
        new_rows = (
            _find_uncopied_rows(table, reader.parquet(landing_dir), landing_dir)
            if Location(spark, landing_dir).exists()
            else table
        )
        if count := new_rows.count():
            new_rows.write.mode("append").option(
                "maxRecordsPerFile", math.ceil(count / batches)
            ).parquet(landing_dir)
    Location(spark, landing_dir).create_folder()
    files_per_batch = max(
        1, math.ceil(len(reader.parquet(landing_dir).inputFiles()) / batches)
    )
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _find_uncopied_rows(
    table: DataFrame, copied: DataFrame, landing_dir: str
) -> DataFrame:
    """Return the multiset difference of ``table`` and ``copied``, skipping the shuffle if the table is unchanged."""
    if content_digest(table) == content_digest(copied):
        return table.limit(0)
    signed_rows = union_by_name(
        table.selectExpr("*", "1 AS _times"), copied.selectExpr("*", "-1 AS _times")
    )
    diff = stage(
        aggregate_by(signed_rows, table.columns, _times="sum(_times)"),
        keep="_times > 0",
        lost="sum(greatest(-_times, 0))",
    )
    if diff.measures["lost"]:
        raise ChangedInputError(
            f"{diff.measures['lost']} rows that were replayed from {landing_dir} have left the table"
        )
    return diff.frame.selectExpr(
        *table.columns, "explode(sequence(1, _times)) AS _copy"
    ).drop("_copy")
