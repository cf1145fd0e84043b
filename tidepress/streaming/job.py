"""Shared base for streaming jobs: checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepress.sources.incremental import IncrementalTable, Transform


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one folder.

    A job restarted with the same folder resumes from the checkpoint. Spark replays at most the
    last micro-batch, and table writes are idempotent per batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the job with a Spark trigger, such as `processingTime="1 minute"`."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/_progress"
        )
        return writer.trigger(**trigger_options).foreachBatch(self.process).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return `result()`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        merge: Transform | None = None,
        sort_by: Sequence[str] = (),
    ) -> IncrementalTable:
        return IncrementalTable(
            self.spark, f"{self.folder}/{name}", schema, merge, sort_by
        )


def merge_by_sum(*measure_cols: str) -> Transform:
    """Return a merge function that sums the measures, grouped by all other columns.

    Groups whose measures all sum to zero are dropped.
    """

    def merge(df: DataFrame) -> DataFrame:
        key_cols = [name for name in df.columns if name not in measure_cols]
        totals_df = df.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in measure_cols))

    return merge
