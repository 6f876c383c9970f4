"""Erasure of inactive users from stored datasets, with an audit receipt of the deleted rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cotaste.frames import aggregate_by
from cotaste.functions.text import extract_field, parse_integer, strip
from cotaste.scaling.joins import Lookup
from cotaste.scaling.staging import new_scratch_path, stage
from cotaste.sources.filesystem import Location
from cotaste.sources.layouts import TAB
from cotaste.sources.textfiles import export_lines, read_lines
from cotaste.stores.base import Commit, Store, TableSpec

_LINE_USER_ID_EXPR = parse_integer(extract_field(strip("line"), TAB, 1))
_COPY_MARKERS_DIR = "_copies"
_MARKER_SUFFIX = ".path"


class LeftoverCopyError(RuntimeError):
    """Raised when working copies that still contain erased rows remain from an interrupted run."""

    def __init__(self, paths: list[str]):
        super().__init__(
            f"the erasure is unfinished until these copies of a stopped run are gone: {', '.join(paths)}"
        )
        self.paths = paths


class ErasureJob(Store):
    """Store for one erasure, holding the active users, the filtered datasets and the receipt.

    Each dataset is committed atomically with its receipt rows, so calls are idempotent and repeating them resumes an
    interrupted run. Erased rows are never written under the store's directory.
    """

    ACTIVE = TableSpec("active", {"user_id": "bigint"})
    RECEIPT = TableSpec(
        "receipt", {"user_id": "bigint", "dataset": "string", "erased_rows": "bigint"}
    )
    tables = (ACTIVE, RECEIPT)

    def __init__(
        self, spark: SparkSession, path: str, active_users: DataFrame, label: str
    ):
        """Start or resume the erasure identified by ``label``, retaining the data of ``active_users``."""
        super().__init__(spark, path)
        self.begin(
            label,
            lambda commit: commit.write(
                self.ACTIVE, active_users.select("user_id").dropna().distinct()
            ),
        )

    def erase(
        self,
        dataset: str,
        open_source: Callable[[], AbstractContextManager[str]],
        text: bool = False,
    ) -> str:
        """Rewrite a dataset without the rows of inactive users and return the output directory.

        The input is a Parquet table with a ``user_id`` column or, if ``text`` is set, lines that start with a user id.
        Rows without a user id are retained, and line order is preserved. ``open_source`` returns a context manager
        that yields the input path and is responsible for deleting the original files. It is not called if the dataset
        is already committed.
        """

        def write(commit: Commit) -> None:
            with open_source() as path:
                df = (
                    read_lines(self.spark, path)
                    if text
                    else self.spark.read.parquet(path)
                )
                keyed_df = df.selectExpr(
                    "*", f"{_LINE_USER_ID_EXPR if text else 'user_id'} AS _owner"
                )
                owner_lookup = Lookup(
                    keyed_df.where("_owner IS NOT NULL"), "_owner", rescan=True
                )
                active_users = stage(self.read(self.ACTIVE).toDF("_owner"))
                retained_df = (
                    owner_lookup.join(active_users, "left_semi")
                    .unionByName(keyed_df.where("_owner IS NULL"))
                    .drop("_owner")
                )
                if text:
                    export_lines(retained_df, commit.path("kept"))
                else:
                    retained_df.write.parquet(commit.path("kept"))
                erased_df = owner_lookup.join(active_users, "left_anti").selectExpr(
                    "_owner AS user_id", f"'{dataset}' AS dataset"
                )
                commit.write(
                    self.RECEIPT,
                    aggregate_by(
                        erased_df, ["user_id", "dataset"], erased_rows="count(*)"
                    ),
                )

        return self.commit(dataset, write).path("kept")

    @contextmanager
    def working_copy(self, write: Callable[[str], object]) -> Iterator[str]:
        """Yield the path of a temporary, unfiltered copy created by ``write``, and delete it on exit.

        The path is recorded in a marker file before any data is written, so the copy can be found even if the
        application is killed.
        """
        path = new_scratch_path(self.spark, "unerased")
        Location(
            self.spark,
            f"{self.path}/{_COPY_MARKERS_DIR}/{uuid.uuid4().hex}{_MARKER_SUFFIX}",
        ).publish(path)
        try:
            write(path)
            yield path
        finally:
            Location(self.spark, path).remove()

    def leftover_copies(self) -> list[str]:
        """List the remaining working copies from all runs. Those of interrupted runs must be deleted manually."""
        marker_dir = f"{self.path}/{_COPY_MARKERS_DIR}"
        markers = (
            name
            for name in Location(self.spark, marker_dir).names()
            if name.endswith(_MARKER_SUFFIX)
        )
        paths = (
            Location(self.spark, f"{marker_dir}/{name}").published_text()
            for name in markers
        )
        return sorted(path for path in paths if Location(self.spark, path).exists())

    def receipt(self) -> DataFrame:
        """Return erased row counts per user and dataset. Raises ``LeftoverCopyError`` if any working copy remains."""
        if leftovers := self.leftover_copies():
            raise LeftoverCopyError(leftovers)
        return self.read(self.RECEIPT)
