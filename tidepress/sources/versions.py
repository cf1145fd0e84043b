"""Versioned output folders that can be overwritten safely, even with data read from them.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure in between
loses data. Here every write goes to a new subfolder and is committed by adding a marker file.
Nothing is renamed or deleted, which also suits object stores. Concurrent writers to the same
folder are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidepress.sources.filesystem import StoragePath

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_RE = re.compile(
    r"v(?P<number>\d+)-from(?P<first>\d+)-(?P<label>\w+)-[0-9a-f]{8}"
)


@dataclass(frozen=True, order=True)
class Version:
    """A single write, which supersedes all earlier versions numbered `first` or higher."""

    number: int
    first: int
    label: str
    path: str


class VersionedFolder:
    """A folder that stores each write as a numbered version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def live(self) -> Iterator[Version]:
        """Yield the committed versions that have not been superseded, newest first."""
        upper_bound = float("inf")
        for version in sorted(self._attempts(), reverse=True):
            if version.number < upper_bound and self._marker(version.path).exists():
                yield version
                upper_bound = version.first

    def newest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.live(), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        latest = self.newest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return latest.path

    def commit(
        self, write: Callable[[str], object], label: str = "full", from_version: int = 1
    ) -> str:
        """Call `write` on a new subfolder, mark it as committed and return its path.

        The new version supersedes those from `from_version` onward (by default, all of them).
        """
        latest = self.newest()
        next_version = latest.number + 1 if latest else 1
        name = (
            f"v{next_version:06d}-from{from_version:06d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        if not _VERSION_NAME_RE.fullmatch(name):
            raise ValueError(
                f"A label is made of letters, digits and underscores, not {label!r}"
            )
        path = f"{self.path}/{name}"
        write(path)
        self._marker(path).create_file()
        return path

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer use and that the owner may expire."""
        live_versions = list(self.live())
        latest_number = live_versions[0].number if live_versions else 0
        return sorted(
            v.path
            for v in self._attempts()
            if v.number <= latest_number and v not in live_versions
        )

    def _attempts(self) -> Iterator[Version]:
        for name in StoragePath(self.spark, self.path).names():
            if match := _VERSION_NAME_RE.fullmatch(name):
                number = int(match["number"])
                from_version = int(match["first"])
                yield Version(
                    number, from_version, match["label"], f"{self.path}/{name}"
                )

    def _marker(self, path: str) -> StoragePath:
        return StoragePath(self.spark, f"{path}/{_COMMIT_MARKER}")
