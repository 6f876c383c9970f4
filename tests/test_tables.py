"""Tests for writing Parquet tables."""

import pyarrow.parquet as pq

from cotaste.sources.tables import write_table


def test_compression_defaults_to_zstd_and_can_be_overridden(spark, tmp_path):
    for codec, options in (("ZSTD", None), ("SNAPPY", {"compression": "snappy"})):
        assert (
            write_table(
                spark.range(0, 9, numPartitions=1), f"{tmp_path}/{codec}", options
            ).count()
            == 9
        )
        (part_file,) = tmp_path.glob(f"{codec}/part-*")
        assert pq.read_metadata(part_file).row_group(0).column(0).compression == codec
