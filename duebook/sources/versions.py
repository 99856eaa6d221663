"""Versioned output folders with atomic writes.

Each write goes to a new ``version=N`` subfolder and is committed by creating an empty marker file there.
An interrupted run leaves the previous version current, readers never see a partial write, and nothing
is ever deleted or overwritten. Each folder supports only one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """Metadata for a committed write.

    Attributes:
        number: The sequence number of the write within the folder.
        path: The location of the data files.
        is_full: Whether this is a full snapshot that supersedes all earlier versions, rather than a delta.
        label: An idempotency key, such as a delivery or batch ID, that lets a rerun detect a completed write.
    """

    number: int
    path: str
    is_full: bool
    label: str


class VersionedFolder:
    """Manages the versions under a path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        if any(character in self.path for character in "*?[]{}\\"):
            raise ValueError(
                f"Spark would read the output folder {self.path} as a pattern"
            )
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._known: list[Version] = []

    def committed(self) -> list[Version]:
        """Return committed versions, oldest first. The listing is cached; later calls only probe for newer versions."""
        folders = (
            [f"version={number}" for number in self._later_numbers()]
            if self._known
            else ["version=*"]
        )
        markers = (
            marker
            for folder in folders
            for marker in self.matching(f"{folder}/{_COMMIT_MARKER}.*")
        )
        self._known = sorted(
            {*self._known, *map(self._version, markers)},
            key=lambda version: version.number,
        )
        return self._known

    def _later_numbers(self) -> Iterator[int]:
        candidate_numbers = count(self._known[-1].number + 1)
        return takewhile(
            lambda number: self.matching(f"version={number}"), candidate_numbers
        )

    def _version(self, marker_path: str) -> Version:
        *_, folder, marker_name = marker_path.split("/")
        _, commit_type, label = marker_name.split(".", 2)
        return Version(
            _parse_version_number(folder),
            f"{self.path}/{folder}",
            commit_type == "full",
            unquote(label),
        )

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"No run has finished in {self.path}")
        return versions[-1].path

    @contextmanager
    def new_version(self, is_full: bool = True, label: str = "run") -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an exception."""
        if self._known:
            latest_number = max(self._later_numbers(), default=self._known[-1].number)
        else:
            latest_number = max(
                map(_parse_version_number, self.matching("version=*")), default=0
            )
        path = f"{self.path}/version={latest_number + 1}"
        yield path
        marker_path = f"{path}/{_COMMIT_MARKER}.{'full' if is_full else 'partial'}.{quote(label, safe='')}"
        self._files.create(self._hadoop_path(marker_path), False).close()

    def make_folder(self, path: str) -> None:
        """Create a folder inside an in-progress version if it does not already exist."""
        self._files.mkdirs(self._hadoop_path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]


def _parse_version_number(version_folder: str) -> int:
    return int(version_folder.rpartition("=")[2])
