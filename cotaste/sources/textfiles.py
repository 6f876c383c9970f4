"""Read text files and directories, quarantining malformed lines, and write sorted text output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.scaling.budgets import shuffle_partitions, task_count, task_rows
from cotaste.scaling.joins import single_pass_join
from cotaste.scaling.overlap import run_concurrently
from cotaste.scaling.ranking import with_position_from_runs
from cotaste.scaling.runs import pack_runs, unpack_runs
from cotaste.scaling.staging import Staged, frame_of, stage
from cotaste.sources.layouts import Layout, OutputFormat
from cotaste.sources.marks import BYTE_ORDER_MARK, find_files_with_bom

QUARANTINE_COLUMNS = {
    "feed": "string",
    "place": "string",
    "line": "string",
    "reason": "string",
    "rejected_at": "timestamp",
}

# Part file numbers are padded to five digits; beyond that, file names no longer sort in partition order.
_MAX_PART_FILES = 100_000
# Spark formats the scheme prefix of file URIs inconsistently, so strip it before comparing them.
_STRIP_SCHEME_TEMPLATE = r"regexp_replace({}, r'^\w+:/+', '')"
# Hash files into few enough buckets that any subset fits in a filter, which Spark uses for file pruning.
_FILE_BUCKET_EXPR = f"pmod(xxhash64({_STRIP_SCHEME_TEMPLATE}), 16384)"
# Concurrent appends to the same directory would delete each other's temporary files.
_QUARANTINE_LOCK = Lock()

RowExpander = Callable[[DataFrame], DataFrame]


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match its layout."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as (seq, line) rows.

    ``seq`` is unique and orders lines by file name, then by position in the file. Only a line feed
    ends a line; carriage returns are kept, and the layout treats them as padding. A leading byte order
    mark (BOM) is preserved in the file's first line and, like a BOM anywhere else, makes that line malformed.
    Preserving it takes a second pass over only those files and the few that share their hash buckets.
    """
    text_df = spark.read.text(path, lineSep="\n")
    bom_files = find_files_with_bom(text_df, path)
    if bom_files is None:
        return _select_sequenced_lines(text_df)
    bom_buckets = bom_files.selectExpr(
        f"array_join(collect_set(string({_FILE_BUCKET_EXPR.format('uri')})), ', ')"
    ).first()[0]
    in_bom_bucket = F.expr(
        f"{_FILE_BUCKET_EXPR.format('_metadata.file_path')} IN ({bom_buckets})"
    )
    return union_by_name(
        _select_sequenced_lines(text_df.where(~in_bom_bucket)),
        _restore_byte_order_marks(
            _select_sequenced_lines(text_df.where(in_bom_bucket)), bom_files
        ),
    )


def _select_sequenced_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS split,"
        " monotonically_increasing_id() AS serial) AS seq",
        "value AS line",
    )


def _restore_byte_order_marks(lines: DataFrame, bom_files: DataFrame) -> DataFrame:
    """Restore the BOM that Spark's reader stripped from the first line of each file in ``bom_files``.

    ``lines`` is materialized first because its serial numbers depend on how a scan assigns files to tasks.
    """
    staged_lines = stage(lines).frame.selectExpr("*", "seq.serial")
    file_expr = f"{_STRIP_SCHEME_TEMPLATE.format('uri')} AS file"
    first_split_lines = staged_lines.where("seq.split = 0").selectExpr(
        "seq.file AS uri", "serial"
    )
    first_lines = aggregate_by(first_split_lines, "uri", serial="min(serial)")
    bom_lines = single_pass_join(
        first_lines.selectExpr(file_expr, "serial"),
        bom_files.selectExpr(file_expr),
        "file",
    )
    flagged_lines = single_pass_join(
        staged_lines, bom_lines.selectExpr("serial", "true AS opens"), "serial", "left"
    )
    return flagged_lines.selectExpr(
        "seq", f"IF(opens, '{BYTE_ORDER_MARK}' || line, line) AS line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but ``seq`` is the 1-based line number across all files."""
    lines = stage(read_lines(spark, path).select("seq.*", "line")).frame
    return with_position_from_runs(lines, ["file", "split"], "serial").selectExpr(
        "position AS seq", "line"
    )


@dataclass(frozen=True)
class MalformedLineHandler:
    """Parses lines, appending malformed ones to the ``quarantine`` table. In ``strict`` mode they also fail the run."""

    quarantine: str
    strict: bool = False

    def load_files(
        self, spark: SparkSession, paths: Mapping[Layout, str]
    ) -> list[DataFrame]:
        """Load each layout's file or directory concurrently and return the typed DataFrames."""
        return run_concurrently(
            spark,
            lambda layout: self.load(read_lines(spark, paths[layout]), layout),
            paths,
        )

    def load(
        self, lines: DataFrame, layout: Layout, keep_seq: bool = False
    ) -> DataFrame:
        """Return the well-formed ``lines`` as typed rows, staged so that they are parsed only once."""
        keep_seq = keep_seq or layout.needs_seq
        parsed = stage(
            layout.parse(lines).selectExpr(
                *layout.columns,
                "seq" if keep_seq else "IF(reason IS NULL, NULL, seq) AS seq",
                "IF(reason IS NULL, NULL, line) AS line",
                "reason",
            ),
            malformed="count(reason)",
        )
        if parsed.measures["malformed"]:
            self._reject(
                parsed.frame.where("reason IS NOT NULL"),
                parsed.measures["malformed"],
                layout,
            )
        return parsed.frame.where("reason IS NULL").select(
            *layout.columns, *(["seq"] if keep_seq else [])
        )

    def _reject(
        self, malformed_df: DataFrame, malformed_count: int, layout: Layout
    ) -> None:
        quarantine_exprs = [
            f"'{layout.feed}' AS feed",
            "string(seq) AS place",
            "line",
            "reason",
            "now() AS rejected_at",
        ]
        with _QUARANTINE_LOCK:
            malformed_df.selectExpr(*quarantine_exprs).write.mode("append").parquet(
                self.quarantine
            )
        if self.strict:
            first_row = malformed_df.orderBy("seq").first()
            location = _describe_line_location(malformed_df.sparkSession, first_row)
            raise MalformedLineError(
                f"{layout.feed}: {malformed_count} malformed; the first is {first_row.line!r} in {location} ({first_row.reason})"
            )


def _describe_line_location(spark: SparkSession, row: Row) -> str:
    """Format the row's line number and file. Numbering takes extra passes, so it is done only here, for one file."""
    if not isinstance(row.seq, Row):
        return f"line {row.seq}"
    matching_lines = read_numbered_lines(spark, unquote(row.seq.file)).where(
        F.col("line") == row.line
    )
    return f"line {matching_lines.selectExpr('min(seq)').first()[0]} of {row.seq.file}"


def write_sorted_text(
    data: DataFrame | Staged,
    output_format: OutputFormat,
    path: str,
    expand_rows: RowExpander | None = None,
) -> None:
    """Write ``data`` to a new text directory, globally sorted in the output format's order across its part files.

    The sort samples its input before shuffling, so stage ``data`` first if it is expensive to compute.
    ``expand_rows`` adds columns by broadcast after the shuffle, which keeps them out of the shuffled data.
    Staged input too large for one wave of tasks is sorted in tasks of bounded size.
    """
    df = frame_of(data)
    spark = df.sparkSession
    if (
        isinstance(data, Staged)
        and data.rows > task_rows(spark) * spark.sparkContext.defaultParallelism
    ):
        sorted_df = _sort_into_partitions(
            df,
            output_format,
            expand_rows,
            min(task_count(spark, data.rows), _MAX_PART_FILES),
        )
    else:
        sorted_df = _range_sort(df, output_format.order, expand_rows)
    sorted_df.selectExpr(output_format.line).write.text(path)


def export_lines(lines: DataFrame, path: str, ordered: bool = True) -> str:
    """Write ``lines`` (seq, line) to a new text directory that reads back unchanged, and return its path.

    Pass ``ordered=False`` to skip the sort when line order does not matter.
    """
    (_range_sort(lines, ("seq",)) if ordered else lines).select("line").write.text(path)
    return path


def _sort_into_partitions(
    df: DataFrame,
    output_format: OutputFormat,
    expand_rows: RowExpander | None,
    num_partitions: int,
) -> DataFrame:
    """Sort into ``num_partitions``, shuffling rows as packed per-user runs unless a user exceeds the task row limit."""
    max_task_rows = task_rows(df.sparkSession)
    if (
        output_format.user_order is None
        or not aggregate_by(df, "user_id", size="count(*)")
        .where(f"size > {max_task_rows}")
        .isEmpty()
    ):
        return _range_sort(df, output_format.order, expand_rows, num_partitions)
    partitioned_df = unpack_runs(
        pack_runs(df, "user_id").repartitionByRange(
            num_partitions, F.expr(output_format.user_order)
        ),
        "user_id",
    )
    sort_keys = _build_sort_keys(*output_format.order)
    return (
        (expand_rows(partitioned_df) if expand_rows else partitioned_df)
        .withColumns(sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _build_sort_keys(*order: str) -> dict[str, Column]:
    return {f"_key{i}": F.expr(key) for i, key in enumerate(order)}


def _range_sort(
    df: DataFrame,
    order: tuple[str, ...],
    expand_rows: RowExpander | None = None,
    num_partitions: int = 0,
) -> DataFrame:
    # Break ties by source partition ID so that a skewed sort key can span several range partitions.
    sort_keys = _build_sort_keys(*order, "spark_partition_id()")
    if not num_partitions and shuffle_partitions(df.sparkSession) > _MAX_PART_FILES:
        num_partitions = _MAX_PART_FILES
    partitioned_df = df.withColumns(sort_keys).repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_keys
    )
    return (
        expand_rows(partitioned_df) if expand_rows else partitioned_df
    ).sortWithinPartitions(*sort_keys)
