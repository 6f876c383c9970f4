"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Staging a DataFrame computes it once, truncates its lineage in a way that survives executor loss, and
collects size metrics in the same pass, so later steps choose their plan from actual sizes rather than estimates.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cotaste.scaling.budgets import broadcast_bytes
from cotaste.sources.filesystem import Location
from cotaste.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_run_dirs: dict[tuple[str, str | None], str] = {}
_current_scope: ContextVar[list["Staged"] | None] = ContextVar(
    "staging_scope", default=None
)


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which is deleted when the application exits."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    cache_key = (sc.applicationId, configured_dir)
    if cache_key not in _run_dirs:
        base_dir = configured_dir or sc.getCheckpointDir() or _local_temp_dir(sc.master)
        run_dir = f"{base_dir.rstrip('/')}/cotaste-{uuid.uuid4().hex}"
        Location(spark, run_dir).create_temporary_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(f"{run_dir}/checkpoints")
        _run_dirs[cache_key] = run_dir
    return _run_dirs[cache_key]


def _local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return "file:" + os.path.abspath(tempfile.gettempdir())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the run directory."""
    return f"{get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count, total and maximum row size in bytes, and any custom metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    widest: int
    measures: dict[str, Any]
    _path: str | None

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= broadcast_bytes(self.frame.sparkSession)

    def select(self, *columns: str) -> "Staged":
        """Return a projected view, whose columns may be renamed or recomputed. The sizes remain upper bounds."""
        return replace(self, frame=self.frame.selectExpr(*columns))

    def where(self, condition: str, rows: int | None = None) -> "Staged":
        """Return a filtered view. The sizes remain upper bounds; pass a known maximum row count as ``rows`` to tighten them."""
        rows = self.rows if rows is None else min(rows, self.rows)
        return replace(
            self,
            frame=self.frame.where(condition),
            rows=rows,
            bytes=min(self.bytes, rows * self.widest),
        )

    def discard(self) -> None:
        """Delete the staged files early. The DataFrame and its views must not be read afterwards."""
        if self._path is not None:
            Location(self.frame.sparkSession, self._path).remove()


def stage(
    frame: DataFrame,
    keep: str = "true",
    partition_by: str | None = None,
    **measures: str,
) -> Staged:
    """Materialize the rows of ``frame`` that match the ``keep`` predicate, partitioned by ``partition_by`` if given.

    ``measures`` are aggregate expressions over all rows, before filtering. They are computed in the same pass.
    """
    spark = frame.sparkSession
    size_expr = f"IF({keep}, {row_bytes_expr(frame)}, NULL)"
    metric_exprs = {
        "_rows": f"count_if({keep})",
        "_bytes": f"sum({size_expr})",
        "_widest": f"max({size_expr})",
        **measures,
    }
    observation = Observation()
    observed_df = frame.observe(
        observation,
        *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
    )
    path = new_scratch_path(spark, "staged")
    stored_df = write_table(
        observed_df.where(keep), path, _NO_SUCCESS_MARKER, partition_by
    )
    metrics = observation.get
    return adopt(
        Staged(
            stored_df,
            metrics.pop("_rows"),
            metrics.pop("_bytes") or 0,
            metrics.pop("_widest") or 0,
            metrics,
            path,
        )
    )


def measure_stored(stored_df: DataFrame) -> Staged:
    """Measure an already materialized DataFrame and wrap it as ``Staged``. No copy is written, so ``discard`` is a no-op."""
    sizes_df = stored_df.selectExpr(f"{row_bytes_expr(stored_df)} AS size")
    num_rows, total_bytes, max_row_bytes = sizes_df.selectExpr(
        "count(*)", "sum(size)", "max(size)"
    ).first()
    return Staged(stored_df, num_rows, total_bytes or 0, max_row_bytes or 0, {}, None)


def adopt(table: Staged) -> Staged:
    """Register ``table`` for cleanup by the current ``staging_scope``, if any, e.g. after an inner scope has kept it."""
    if (scope := _current_scope.get()) is not None:
        scope.append(table)
    return table


class StagingScope(list[Staged]):
    """The tables staged within a ``staging_scope``."""

    def keep(self, table: Staged) -> Staged:
        """Exclude ``table`` from cleanup so that it outlives the scope."""
        self[:] = [other for other in self if other is not table]
        return table


@contextmanager
def staging_scope() -> Iterator[StagingScope]:
    """Discard the tables staged inside the ``with`` block or decorated function when it exits."""
    scope = StagingScope()
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope:
            table.discard()


def ensure_staged(table: DataFrame | Staged) -> Staged:
    """Stage ``table``, or return it unchanged if it is already staged."""
    return table if isinstance(table, Staged) else stage(table)


def frame_of(table: DataFrame | Staged) -> DataFrame:
    """Return ``table`` as a DataFrame, whether or not it is staged."""
    return table.frame if isinstance(table, Staged) else table


def row_bytes_expr(frame: DataFrame) -> str:
    """Return a SQL expression for the uncompressed size in bytes of a row of ``frame``."""
    return " + ".join(
        [
            "16L",
            *(
                _value_bytes_expr(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    """Return a SQL expression for the size in bytes of ``value`` within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_bytes_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_expr("element", data_type.elementType)
        if "element" in element_bytes:
            return f"24L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_bytes}), 0L)"
        return f"24L + coalesce(array_size({value}), 0) * ({element_bytes})"
    return "8L"
