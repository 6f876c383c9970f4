"""Access to a query's input tables and output paths."""

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.operators.ratings import drop_null_ids, usable_ratings
from cotaste.scaling.overlap import run_concurrently
from cotaste.scaling.staging import new_scratch_path
from cotaste.sources.layouts import Layout
from cotaste.sources.tables import read_table, write_table
from cotaste.sources.textfiles import MalformedLineHandler, export_lines, read_lines

# By default, backtests and learned models train on events before this timestamp.
TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


class Workspace:
    """Reads input tables from ``data_dir`` and writes outputs to ``out_dir``.

    ``out_dir`` defaults to a scratch directory that exists for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir

    def table(self, name: str, columns: dict[str, str]) -> DataFrame:
        """Read the given columns of an input table, validating their presence and types."""
        return schemas.enforce_schema(
            read_table(self._spark, self._data_dir, name), columns, name
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """Ratings with non-null user and item IDs and a finite value."""
        return usable_ratings(self.table("ratings", schemas.RATINGS))

    @cached_property
    def timed_ratings(self) -> DataFrame:
        """Same as ``ratings``, plus the nullable ``rated_at`` column."""
        return usable_ratings(self.table("ratings", schemas.TIMED_RATINGS))

    @cached_property
    def watches(self) -> DataFrame:
        """Watch events with non-null user and item IDs."""
        return drop_null_ids(self.table("watches", schemas.HISTORY))

    @cached_property
    def timed_watches(self) -> DataFrame:
        """Same as ``watches``, plus the nullable ``watched_at`` column."""
        return drop_null_ids(self.table("watches", schemas.TIMED_WATCHES))

    @cached_property
    def titles(self) -> DataFrame:
        return self.table("titles", schemas.TITLES)

    def lines(self, layout: Layout) -> DataFrame:
        """Read the table of raw lines for ``layout`` as (seq, line)."""
        return self.table(layout.feed, schemas.LINES).withColumnRenamed(
            "line_no", "seq"
        )

    def typed(self, layout: Layout) -> DataFrame:
        """Parse the raw lines for ``layout`` into typed rows, keeping ``seq`` and dropping malformed lines."""
        return layout.well_formed(self.lines(layout))

    def text_folder(self, layout: Layout) -> str:
        """Export the raw lines for ``layout`` as text input for a file job, and return the directory path."""
        return export_lines(
            self.lines(layout),
            new_scratch_path(self._spark, layout.feed),
            ordered=layout.needs_seq,
        )

    def text_folders(self, *layouts: Layout) -> list[str]:
        return run_concurrently(self._spark, self.text_folder, layouts)

    def load_text(self, layout: Layout) -> DataFrame:
        """Load typed rows from ``text_folder``, writing malformed lines to the ``quarantine`` output."""
        lines = read_lines(self._spark, self.text_folder(layout))
        return (
            MalformedLineHandler(self.output("quarantine"))
            .load(lines, layout)
            .select(*layout.columns)
        )

    def output(self, name: str) -> str:
        """Return the path of the output ``name``."""
        self._out_dir = self._out_dir or new_scratch_path(self._spark, "output")
        return f"{self._out_dir}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the output table ``name`` and return that table."""
        return write_table(df, self.output(name))
