"""Validation of input files before a run."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cotaste.frames import union_by_name
from cotaste.sources.filesystem import validate_output_paths
from cotaste.sources.layouts import Layout
from cotaste.sources.tables import write_table


@dataclass(frozen=True)
class ValidationResult:
    """The ``malformed`` lines (feed, seq, line, reason) and per-feed ``counts`` (feed, well_formed, malformed)."""

    malformed: DataFrame
    counts: DataFrame


def validate_feeds(feeds: Mapping[Layout, DataFrame], output: str) -> ValidationResult:
    """Validate each feed's lines (seq, line) against its layout, in a single pass over all feeds.

    Writes the tables ``<output>/quarantine`` and ``<output>/counts``.
    """
    parsed_df = union_by_name(
        *(
            layout.parse(lines_df).selectExpr(
                f"'{layout.feed}' AS feed", "seq", "line", "reason"
            )
            for layout, lines_df in feeds.items()
        )
    )
    spark = parsed_df.sparkSession
    validate_output_paths(spark, output)
    observation = Observation()
    feed_metrics = (
        F.expr(
            f"struct('{layout.feed}' AS feed, count_if(feed = '{layout.feed}' AND reason IS NULL) AS well_formed,"
            f" count_if(feed = '{layout.feed}' AND reason IS NOT NULL) AS malformed) AS {layout.feed}"
        )
        for layout in feeds
    )
    malformed_df = write_table(
        parsed_df.observe(observation, *feed_metrics).where("reason IS NOT NULL"),
        f"{output}/quarantine",
    )
    counts_df = spark.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in observation.get.values()])
    )
    return ValidationResult(malformed_df, write_table(counts_df, f"{output}/counts"))
