"""Detect text files that start with a byte order mark (BOM), which Spark's line reader silently strips."""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from os.path import splitext
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.scaling.budgets import task_count
from cotaste.scaling.staging import Staged, stage
from cotaste.sources.filesystem import Location

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Opening this many files concurrently on the driver is faster than launching a Spark job.
_MAX_CONCURRENT_OPENS = 32
# Approximate cost of opening a remote file, expressed in rows processed.
_ROWS_PER_FILE_OPEN = 2000
# Arrow's names for Hadoop's URI schemes and compression codecs, and the codecs that only Hadoop supports.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
_HADOOP_CODECS = (".deflate", ".snappy", ".lz4", ".lzo")
_SUFFIX_EXPR = "'.' || lower(substring_index(uri, '.', -1))"
_IS_COMPRESSED = f"{_SUFFIX_EXPR} IN {(*_CODECS, *_HADOOP_CODECS)}"
# These options bypass the line reader. Each byte decodes to one character, which is never the separator or quote.
_RAW_CSV_OPTIONS = {
    "multiLine": True,
    "encoding": "ISO-8859-1",
    "lineSep": "\n",
    "sep": "\u0100",
    "quote": "\u0101",
}


def find_files_with_bom(text_df: DataFrame, path: str) -> DataFrame | None:
    """Return the ``uri`` of each file in ``text_df``, a text scan of ``path``, that starts with a BOM, or None.

    Executors read the first three bytes of each file, decompressing it according to its extension. Files that need
    Hadoop's own connectors, credentials or codecs fall back to an extra scan that detects the bytes dropped by the
    line reader. The driver opens files only when there are too few to justify a job: at most 64 for any input size.
    """
    spark = text_df.sparkSession
    bom_dfs = []
    unchecked_uris = text_df.inputFiles()
    if len(unchecked_uris) > _MAX_CONCURRENT_OPENS:
        candidates = _stage_bom_candidates(_detect_bom_by_header(spark, unchecked_uris))
        if candidates.measures["plain"] > _MAX_CONCURRENT_OPENS:
            candidates = _stage_bom_candidates(
                union_by_name(
                    candidates.frame.where(_IS_COMPRESSED), _detect_bom_by_size(text_df)
                )
            )
        if candidates.measures["packed"] > _MAX_CONCURRENT_OPENS:
            suffix_filter = F.expr(_SUFFIX_EXPR).isin(
                json.loads(candidates.measures["formats"])
            )
            candidates = _stage_bom_candidates(
                union_by_name(
                    candidates.frame.where(~suffix_filter),
                    _detect_bom_by_count(text_df, path, suffix_filter),
                )
            )
        if candidates.measures["marked"]:
            bom_dfs.append(candidates.frame.where("marked").select("uri"))
        has_unreadable_files = candidates.rows > candidates.measures["marked"]
        unchecked_uris = (
            candidates.frame.where("marked IS NULL").toArrow()["uri"].to_pylist()
            if has_unreadable_files
            else []
        )
    with ThreadPoolExecutor(_MAX_CONCURRENT_OPENS) as pool:
        bom_flags = pool.map(
            lambda uri: Location(spark, unquote(uri)).starts_with(
                BYTE_ORDER_MARK.encode()
            ),
            unchecked_uris,
        )
        if bom_uris := list(compress(unchecked_uris, bom_flags)):
            bom_dfs.append(_uris_to_df(spark, bom_uris))
    return union_by_name(*bom_dfs) if bom_dfs else None


def _stage_bom_candidates(detections_df: DataFrame) -> Staged:
    """Stage the files that have a BOM (``marked``) or could not be read.

    Unreadable files are counted as ``plain`` (uncompressed) or ``packed`` (compressed, with extensions in ``formats``).
    """
    is_unreadable_compressed = f"marked IS NULL AND {_IS_COMPRESSED}"
    return stage(
        detections_df,
        keep="marked IS NOT FALSE",
        marked="count_if(marked)",
        plain=f"count_if(marked IS NULL AND NOT {_IS_COMPRESSED})",
        packed=f"count_if({is_unreadable_compressed})",
        formats=f"to_json(collect_set(IF({is_unreadable_compressed}, {_SUFFIX_EXPR}, NULL)))",
    )


def _detect_bom_by_size(text_df: DataFrame) -> DataFrame:
    """Return each uncompressed file's ``uri``, with ``marked`` true if its size exceeds the total bytes of its lines.

    Every line is counted with a line feed. If the last line has none, the three-byte BOM leaves a two-byte difference.
    """
    lines = text_df.selectExpr(
        "_metadata.file_path AS uri", "_metadata.file_size AS size", "value"
    )
    return aggregate_by(
        lines.where(f"NOT {_IS_COMPRESSED}"),
        "uri",
        marked="max(size) > sum(octet_length(value) + 1L)",
    )


def _detect_bom_by_count(
    text_df: DataFrame, path: str, file_filter: Column
) -> DataFrame:
    """Return the files matching ``file_filter`` that contain a BOM, with ``marked`` true if the line reader drops one.

    A compressed file's size cannot be compared with its line lengths, so this compares BOM counts with a raw read.
    """

    def count_boms(scan_df: DataFrame, bom: str, sign: int) -> DataFrame:
        lines = scan_df.selectExpr("_metadata.file_path AS uri", "value").where(
            file_filter & F.col("value").contains(bom)
        )
        return lines.selectExpr(
            "uri", f"{sign} * regexp_count(value, '{bom}') AS marks"
        )

    raw_df = text_df.sparkSession.read.csv(path, "value string", **_RAW_CSV_OPTIONS)
    raw_counts = stage(
        aggregate_by(
            count_boms(raw_df, BYTE_ORDER_MARK.encode().decode("latin-1"), 1),
            "uri",
            marks="sum(marks)",
        )
    )
    signed_counts = (
        union_by_name(raw_counts.frame, count_boms(text_df, BYTE_ORDER_MARK, -1))
        if raw_counts.rows
        else raw_counts.frame
    )
    return aggregate_by(signed_counts, "uri", marked="sum(marks) > 0")


def _detect_bom_by_header(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return each ``uri``, with ``marked`` true if the file starts with a BOM and null if its task could not read it."""
    bom_bytes = BYTE_ORDER_MARK.encode()

    def starts_with_bom(
        uri: str, filesystem_cache: dict[str, tuple[FileSystem, str]]
    ) -> bool | None:
        uri_parts = urlsplit(uri)
        scheme = _SCHEME_ALIASES.get(uri_parts.scheme, uri_parts.scheme)
        suffix = splitext(uri_parts.path)[1].lower()
        if suffix in _HADOOP_CODECS:
            return None
        try:
            if (root_uri := f"{scheme}://{uri_parts.netloc}/") not in filesystem_cache:
                filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
            filesystem, base_path = filesystem_cache[root_uri]
            with filesystem.open_input_stream(
                base_path.rstrip("/") + unquote(uri_parts.path), _CODECS.get(suffix)
            ) as stream:
                return stream.read(len(bom_bytes)) == bom_bytes
        except (OSError, pa.ArrowException):
            return None

    def add_bom_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache = {}
        for batch in batches:
            bom_flags = [
                starts_with_bom(uri, filesystem_cache)
                for uri in batch["uri"].to_pylist()
            ]
            yield batch.append_column("marked", pa.array(bom_flags, pa.bool_()))

    num_tasks = task_count(spark, len(uris) * _ROWS_PER_FILE_OPEN)
    return (
        _uris_to_df(spark, uris)
        .repartition(num_tasks, "uri")
        .mapInArrow(add_bom_flags, "uri string, marked boolean")
    )


def _uris_to_df(spark: SparkSession, uris: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
