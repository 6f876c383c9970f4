"""A store's commit log: numbered marker files, each listing all directories in the snapshot at that version.

A marker is named by its version alone and is published without overwriting, so exactly one of two concurrent writers
commits. Looking up the latest commit, or a commit by label, reads only a few small files even for a long history.
"""

import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from cotaste.sources.filesystem import Location


@dataclass(frozen=True)
class Run:
    """The data one commit wrote to a table: the commit's ``folder``, size in ``bytes`` and number of ``partitions``."""

    folder: str
    bytes: int
    partitions: int = 1


@dataclass(frozen=True)
class CommitEntry:
    """The contents of a commit marker: the version, folder and label, and every table's runs, oldest first."""

    version: int
    folder: str
    label: str
    runs: dict[str, list[Run]]


class CommitLog:
    """Reads and publishes the commit markers under a store's directory. Version 0 represents the empty store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._latest = CommitEntry(0, "", "", {})

    def latest(self) -> CommitEntry:
        """Return the latest commit, using exponential search from the last known version."""
        version, step = self._latest.version, 1
        while self._marker(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._marker(version + step).exists():
                version += step
        self._latest = self.at(version)
        return self._latest

    def at(self, version: int) -> CommitEntry:
        if version == self._latest.version:
            return self._latest
        if version == 0:
            return CommitEntry(0, "", "", {})
        fields = json.loads(self._marker(version).published_text())
        return CommitEntry(
            **fields
            | {
                "runs": {
                    name: [Run(**run) for run in runs]
                    for name, runs in fields["runs"].items()
                }
            }
        )

    def find(self, label: str) -> CommitEntry | None:
        """Return the commit for ``label``, or None.

        The label index records attempted versions. Another writer may have won any of them, so each is verified.
        """
        attempted_versions = map(int, Location(self._spark, self._notes(label)).names())
        entries = (
            self.at(version)
            for version in attempted_versions
            if self._marker(version).exists()
        )
        return next((entry for entry in entries if entry.label == label), None)

    def append(self, entry: CommitEntry) -> bool:
        """Publish ``entry``, unless another writer has taken its version."""
        Location(
            self._spark, f"{self._notes(entry.label)}/{entry.version}"
        ).create_folder()
        return self._marker(entry.version).publish(json.dumps(asdict(entry)))

    def _marker(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/_commits/{version:010d}")

    def _notes(self, label: str) -> str:
        return f"{self._path}/_labels/{hashlib.sha256(label.encode()).hexdigest()[:32]}"
