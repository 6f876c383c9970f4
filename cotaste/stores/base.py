"""A directory of Parquet tables that are updated together in atomic, labelled commits.

A commit writes only its changes, to its own directory, and then publishes a single commit marker. Readers
merge the runs listed in the latest marker. As a result, a failure at any point leaves the last committed state
readable, a committed label is never applied twice, and no data is moved, overwritten or deleted.

The cost of an update is proportional to its size. Large runs are partitioned by key and sorted, so an update
reads only the affected partitions, and size-tiered compaction merges only runs of similar size.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.scaling.budgets import MAX_PARTITIONS, partition_count, shuffle_partitions
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import Staged, stage, staging_scope
from cotaste.sources.filesystem import Location
from cotaste.sources.layouts import Layout
from cotaste.sources.tables import write_table
from cotaste.sources.textfiles import QUARANTINE_COLUMNS, MalformedLineHandler
from cotaste.stores.log import CommitLog, CommitEntry, Run

# Up to this many keys are also pushed down to the scan so that it can skip row groups and pages.
_MAX_PUSHDOWN_KEYS = 1000


@dataclass(frozen=True)
class MergeStrategy:
    """Defines how rows from multiple commits, distinguished by ``version``, are merged.

    ``reduce`` combines them into one row per key. ``alive`` is a predicate that filters out deleted rows.
    """

    reduce: Callable[[DataFrame], DataFrame]
    alive: str = "true"


@dataclass(frozen=True)
class TableSpec:
    """A store table. Large runs are sorted by ``index`` and partitioned by ``partition_by``, or by the index's hash."""

    name: str
    columns: dict[str, str]
    merge: MergeStrategy = MergeStrategy(lambda df: df)
    index: str | None = None
    partition_by: str | None = None

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its stored type."""
        return [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self.columns.items()
        ]

    def partition(self, num_partitions: int) -> str:
        """Return a SQL expression that assigns each row to one of ``num_partitions`` partitions."""
        return f"int(pmod({self.partition_by or f'xxhash64({self.index})'}, {num_partitions}))"


def merge_by_sum(
    keys: list[str], value_col: str, keep_zero: bool = False
) -> MergeStrategy:
    """Merge by summing ``value_col`` per key. A key whose sum is zero is deleted unless ``keep_zero`` is set."""
    return MergeStrategy(
        lambda df: aggregate_by(df, keys, **{value_col: f"sum({value_col})"}),
        f"{keep_zero} OR {value_col} <> 0",
    )


def merge_by_latest(keys: list[str], *value_cols: str) -> MergeStrategy:
    """Merge by keeping the latest ``value_cols`` per key. A null in the first one is a tombstone that deletes the key."""
    latest_exprs = {column: f"max_by({column}, version)" for column in value_cols}
    return MergeStrategy(
        lambda df: aggregate_by(df, keys, **latest_exprs),
        f"{value_cols[0]} IS NOT NULL",
    )


QUARANTINE = TableSpec("quarantine", QUARANTINE_COLUMNS)


@dataclass(frozen=True)
class Commit:
    """A single atomic change to a store, with its table data written under ``folder``."""

    version: int
    folder: str
    label: str
    partitions: dict[str, int] = field(default_factory=dict, compare=False)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self,
        table: TableSpec,
        df: DataFrame,
        num_partitions: int = 1,
        distinct: bool = False,
    ) -> DataFrame:
        """Write this commit's rows for ``table`` and return them. ``df`` must already have one row per key.

        With ``distinct``, identical rows are deduplicated here, reusing the shuffle that partitions them.
        """
        df = df.selectExpr(*table.casts)
        partition_col = None
        if num_partitions > 1:
            self.partitions[table.name], partition_col = num_partitions, "part"
            df = df.selectExpr("*", f"{table.partition(num_partitions)} AS part")
            num_tasks = max(num_partitions, shuffle_partitions(df.sparkSession))
            df = df.repartitionByRange(num_tasks, "part", table.index)
        df = (df.distinct() if distinct else df).selectExpr(
            "*", f"{self.version}L AS version"
        )
        if partition_col:
            df = df.sortWithinPartitions("part", table.index)
        return write_table(
            df, self.path(table.name), partition_by=partition_col
        ).select(*table.columns)

    def intake(self, strict: bool = False) -> MalformedLineHandler:
        """Return a handler that quarantines malformed lines as part of this commit."""
        return MalformedLineHandler(self.path(QUARANTINE.name), strict)


class Store:
    """A set of versioned tables under one directory. Subclasses declare ``tables`` and ingest rows in ``_absorb``."""

    tables: tuple[TableSpec, ...] = ()
    layout: Layout
    compact_after = 16

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = CommitLog(spark, self.path)

    def add(self, label: str, df: DataFrame) -> Commit:
        """Merge ``df`` into the store, unless ``label`` has already been committed."""
        return self.commit(label, lambda commit: self._absorb(commit, df))

    def add_lines(self, label: str, lines: DataFrame, strict: bool = False) -> Commit:
        """Like ``add``, for a batch of (seq, line) rows in the store's ``layout``. Malformed lines are quarantined."""
        return self.commit(
            label,
            lambda commit: self._absorb(
                commit, commit.intake(strict).load(lines, self.layout, keep_seq=True)
            ),
        )

    def _absorb(self, commit: Commit, df: DataFrame) -> None:
        """Write the changes from ``df`` to ``commit``. Reads made here still see the pre-commit snapshot."""
        raise NotImplementedError

    def commit(self, label: str, write_fn: Callable[[Commit], object]) -> Commit:
        """Return the commit for ``label``. If there is none, run ``write_fn`` on a new commit and then publish it."""
        # Read the version first: a concurrent writer that commits this label after the lookup then conflicts on it.
        base_entry = self._log.latest()
        if existing_commit := self.find(label):
            return existing_commit
        commit = self._append(base_entry, label, write_fn, base_entry.runs)
        self._compact()
        return commit

    def begin(self, label: str, write_fn: Callable[[Commit], object]) -> Commit:
        """Like ``commit``, for the initial commit. Fails if the store was initialized from other input."""
        if self._log.latest().version and not self.find(label):
            raise FileExistsError(f"{self.path} was begun from other input")
        return self.commit(label, write_fn)

    def find(self, label: str) -> Commit | None:
        """Return the completed commit for ``label``, or None."""
        return (entry := self._log.find(label)) and self._commit_of(entry)

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first. Unlike an update, this reads the entire commit log."""
        return [self._commit_of(entry) for entry in self._history()]

    def read(
        self,
        table: TableSpec,
        within: Staged | None = None,
        before: Commit | None = None,
    ) -> DataFrame:
        """Read the latest snapshot of ``table``, or the snapshot just ``before`` a commit.

        ``within`` holds distinct values of some key columns, including those that partition the table. Only the
        matching partitions are read and only the matching rows are merged, so a small update avoids a full scan.
        """
        snapshot = self._log.at(before.version - 1) if before else self._log.latest()
        runs = snapshot.runs.get(table.name, [])
        df = self._scan(table, runs, within)
        if within is not None:
            df = lookup_join(df, within, within.frame.columns, "left_semi", rescan=True)
        if len(runs) > 1:
            df = table.merge.reduce(df)
        return df.where(table.merge.alive).select(*table.columns)

    def around(self, table: TableSpec, within: Staged) -> DataFrame:
        """Read the partitions of ``table`` that match ``within``, without filtering or merging their rows."""
        return self._scan(
            table, self._log.latest().runs.get(table.name, []), within
        ).select(*table.columns)

    def written(self, table: TableSpec, commit: Commit) -> DataFrame:
        """Return the rows that ``commit`` wrote to ``table``."""
        paths = [
            path
            for path in [commit.path(table.name)]
            if Location(self.spark, path).exists()
        ]
        return self._parquet(table.columns, *paths)

    def unknown(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` not yet in ``table``, which must be keyed on all columns and have no nulls."""
        df = df.selectExpr(*table.casts).distinct()
        if not self._log.latest().version:
            return df
        incoming = stage(df)
        return incoming.frame.join(
            self.read(table, within=incoming), list(table.columns), "left_anti"
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed lines from all batches."""
        return self.read(QUARANTINE)

    def superseded_folders(self) -> list[str]:
        """Return the table directories replaced by compaction, for use by a retention policy."""
        paths_by_version = [
            {
                f"{self.path}/{run.folder}/{name}"
                for name, runs in entry.runs.items()
                for run in runs
            }
            for entry in self._history()
        ]
        return (
            sorted(set().union(*paths_by_version) - paths_by_version[-1])
            if paths_by_version
            else []
        )

    def _history(self) -> list[CommitEntry]:
        return [
            self._log.at(version)
            for version in range(1, self._log.latest().version + 1)
        ]

    def _commit_of(self, entry: CommitEntry) -> Commit:
        return Commit(entry.version, f"{self.path}/{entry.folder}", entry.label)

    def _append(
        self,
        base_entry: CommitEntry,
        label: str,
        write_fn: Callable[[Commit], object],
        retained_runs: dict[str, list[Run]],
    ) -> Commit:
        """Commit the version after ``base_entry``, consisting of ``retained_runs`` and the runs ``write_fn`` adds."""
        folder = f"{base_entry.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        commit = Commit(base_entry.version + 1, f"{self.path}/{folder}", label)
        with staging_scope():
            write_fn(commit)
        runs = dict(retained_runs)
        for name in (table.name for table in (*self.tables, QUARANTINE)):
            if (table_dir := Location(self.spark, commit.path(name))).exists():
                runs[name] = [
                    *runs.get(name, []),
                    Run(folder, table_dir.size(), commit.partitions.get(name, 1)),
                ]
        if not self._log.append(CommitEntry(commit.version, folder, label, runs)):
            raise RuntimeError(
                f"another writer changed {self.path} while {label!r} was being written"
            )
        return commit

    def _compact(self) -> None:
        """Compact the newest runs of each table that has too many runs or a large unpartitioned run."""
        base_entry = self._log.latest()
        runs = {
            table.name: base_entry.runs.get(table.name, [])
            for table in (*self.tables, QUARANTINE)
        }
        start_indexes = {
            table.name: self._first_to_rewrite(table, runs[table.name])
            for table in (*self.tables, QUARANTINE)
        }

        def write_compacted_runs(commit: Commit) -> None:
            for table in (*self.tables, QUARANTINE):
                if runs_to_merge := runs[table.name][start_indexes[table.name] :]:
                    # Keep tombstones while an older run may still contain the key.
                    row_filter = (
                        "true" if start_indexes[table.name] else table.merge.alive
                    )
                    num_partitions = self._partitions(
                        table, sum(run.bytes for run in runs_to_merge)
                    )
                    commit.write(
                        table,
                        table.merge.reduce(self._scan(table, runs_to_merge)).where(
                            row_filter
                        ),
                        num_partitions,
                    )

        retained_runs = {
            name: runs[name][:start] for name, start in start_indexes.items()
        }
        if retained_runs != runs:
            self._append(
                base_entry,
                f"compaction-{base_entry.version}",
                write_compacted_runs,
                base_entry.runs | retained_runs,
            )

    def _first_to_rewrite(self, table: TableSpec, runs: list[Run]) -> int:
        """Return the index of the first run to compact.

        A run is merged only with newer runs of comparable total size, so each row is rewritten O(log n) times.
        """
        unpartitioned_indexes = (
            i
            for i, run in enumerate(runs)
            if run.partitions == 1 < self._partitions(table, run.bytes)
        )
        start = next(unpartitioned_indexes, len(runs))
        if len(runs) <= self.compact_after:
            return start
        size_ratios = [
            run.bytes / max(1, sum(newer_run.bytes for newer_run in runs[i + 1 :]))
            for i, run in enumerate(runs[:-1])
        ]
        return min(
            start,
            next(
                i
                for i, ratio in enumerate(size_ratios)
                if ratio <= max(1, min(size_ratios))
            ),
        )

    def _partitions(self, table: TableSpec, size_bytes: int) -> int:
        return (
            2 ** math.ceil(math.log2(partition_count(self.spark, size_bytes)))
            if table.index
            else 1
        )

    def _scan(
        self, table: TableSpec, runs: list[Run], within: Staged | None = None
    ) -> DataFrame:
        """Read ``runs`` with their ``version`` column, pruning partitioned runs to the partitions matching ``within``."""
        columns = {**table.columns, "version": "bigint"}
        paths = {run: f"{self.path}/{run.folder}/{table.name}" for run in runs}
        partitioned_dfs = {
            run: self._parquet({**columns, "part": "int"}, paths[run])
            for run in runs
            if run.partitions > 1
        }
        if partitioned_dfs and within is not None:
            can_push_down = (
                within.rows <= _MAX_PUSHDOWN_KEYS
                and table.index in within.frame.columns
            )
            pushdown_keys_expr = (
                f"collect_set({table.index})" if can_push_down else "NULL"
            )
            pruning_values = within.frame.selectExpr(
                f"collect_set({table.partition(MAX_PARTITIONS)})", pushdown_keys_expr
            ).toArrow()
            partition_ids, keys = (column[0].as_py() for column in pruning_values)
            key_filter = F.lit(True) if keys is None else F.col(table.index).isin(keys)
            for run, df in partitioned_dfs.items():
                partitioned_dfs[run] = df.where(
                    F.col("part").isin(
                        list({n % run.partitions for n in partition_ids})
                    )
                    & key_filter
                )
        unpartitioned_df = self._parquet(
            columns, *(paths[run] for run in runs if run not in partitioned_dfs)
        )
        return union_by_name(
            unpartitioned_df, *(df.drop("part") for df in partitioned_dfs.values())
        )

    def _parquet(self, columns: dict[str, str], *paths: str) -> DataFrame:
        return self.spark.read.schema(
            ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        ).parquet(*paths)
