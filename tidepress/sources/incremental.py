"""Incremental Parquet tables whose append and upsert cost scales with the new rows only."""

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepress.session import create_local_df
from tidepress.sources.versions import VersionedFolder

Transform = Callable[[DataFrame], DataFrame]

_PARTS_PER_COMPACTION = 8


class IncrementalTable:
    """A table stored as a sequence of incrementally committed parts.

    Without `merge` it is an append-only union of its parts. With `merge`, which reduces rows to one
    per key, it is a merge-on-read upsert table. The result of `merge` must not depend on how rows
    are batched, as when keeping the top-ranked row or summing counts. Every eighth part compacts
    the previous seven, every 64th the previous 63 and so on, which keeps both the part count and
    write amplification logarithmic. An append-only table is compacted only on streaming writes,
    and each new batch is initially written to its own part.

    Rows are stored sorted by `sort_by`, so that filters on those columns skip most of a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.folder = VersionedFolder(spark, path)
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._sort_by = sort_by

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return the current rows. `key_filter` selects a subset of keys before the merge."""
        part_paths = [part.path for part in self.folder.live()]
        df = (
            key_filter(self._scan(part_paths))
            if key_filter and part_paths
            else self._scan(part_paths)
        )
        return self._merge(df) if self._merge and len(part_paths) > 1 else df

    def add(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Add rows atomically and return the committed part that contains them.

        Replaying the latest `batch_id`, as a restarted stream may do, is a no-op.
        """
        label = "part" if batch_id is None else f"batch{batch_id:012d}"
        latest = self.folder.newest()
        if batch_id is not None and latest and latest.label.startswith("batch"):
            if label == latest.label:
                return self._scan([latest.path])
            if label < latest.label:
                raise ValueError(
                    f"{self.folder.path} is ahead of the stream's saved progress"
                )

        next_version = latest.number + 1 if latest else 1
        from_version = (
            next_version - _count_covered_parts(next_version) + 1
            if self._merge or batch_id is not None
            else next_version
        )
        df = df.select(*StructType.fromDDL(self._schema).names)
        if parts_to_compact := list(
            takewhile(lambda part: part.number >= from_version, self.folder.live())
        ):
            existing_df = self._scan([part.path for part in parts_to_compact])
            if not self._merge:
                self._store(existing_df, latest.label, from_version)
                return self._store(df, label, next_version + 1)
            df = df.union(existing_df)
        return self._store(df, label, from_version)

    def _store(self, df: DataFrame, label: str, from_version: int) -> DataFrame:
        """Commit and return a part that supersedes the parts from `from_version` onward."""
        if self._merge:
            df = self._merge(df)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        return self._scan([self.folder.commit(df.write.parquet, label, from_version)])

    def _scan(self, part_paths: Sequence[str]) -> DataFrame:
        if not part_paths:
            return create_local_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*part_paths)


def _count_covered_parts(part_number: int) -> int:
    """Return how many parts this part covers after compaction, including itself."""
    span = 1
    while part_number % (span * _PARTS_PER_COMPACTION) == 0:
        span *= _PARTS_PER_COMPACTION
    return span
