"""Packing of narrow rows into arrays before a shuffle, where per-row overhead would otherwise exceed the payload."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


def pack_runs(df: DataFrame, key: str, longest: int = 128) -> DataFrame:
    """Pack up to ``longest`` rows with the same ``key`` in an Arrow batch into one row, with an array per other column.

    There is no shuffle, so a key may have any number of runs. Runs are sorted to improve compression.
    """
    fields = [
        (
            field
            if field.name == key
            else StructField(field.name, ArrayType(field.dataType))
        )
        for field in df.schema
    ]
    sort_keys = [(column, "ascending") for column in (key, *df.drop(key).columns)]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by(sort_keys) for unsorted in batches):
            key_codes = batch[key].dictionary_encode("encode").indices.to_numpy()
            row_indices = np.arange(len(batch))
            group_starts = np.maximum.accumulate(
                np.where(np.diff(key_codes, prepend=-1), row_indices, 0)
            )
            run_starts = np.flatnonzero((row_indices - group_starts) % longest == 0)
            offsets = np.append(run_starts, len(batch)).astype(np.int32)
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in batch.schema.names
            }
            yield pa.record_batch({**list_arrays, key: batch[key].take(run_starts)})

    return df.mapInArrow(pack_batches, StructType(fields))


def unpack_runs(packed_df: DataFrame, key: str) -> DataFrame:
    """Explode the output of ``pack_runs`` back into individual rows."""
    array_cols = ", ".join(column for column in packed_df.columns if column != key)
    return packed_df.selectExpr(key, f"inline(arrays_zip({array_cols}))").select(
        *packed_df.columns
    )
