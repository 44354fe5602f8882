"""Base class for streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightmart.sources.patched import PatchedTable
from flightmart.sources.tables import create_empty_df
from flightmart.sources.versioned import VersionedTable

# The UTC date of a message's timestamp. Used to lay out message tables by day and hidden from readers.
SENT_DAY_COLUMN = "sent_day"


class StreamingTable(ABC):
    """A table updated from a stream. Its data and the streaming checkpoint are both stored under ``folder``."""

    # Optional date column that limits each micro-batch to the affected days of the table.
    day_column: str | None = None

    # Primary key columns, including the day column. Only needed if rows are updated after being written.
    key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        table_args = (spark, f"{folder}/table", self.day_column)
        self.table = (
            PatchedTable(*table_args, self.key)
            if self.key
            else VersionedTable(*table_args)
        )

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, even when replayed after a partial write."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read().drop(SENT_DAY_COLUMN)

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at the interval ``every`` (e.g. "5 minutes"), or else ``availableNow``."""
        writer = stream_df.writeStream.foreachBatch(self.update).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.follow(stream_df).awaitTermination()
        if not self.table.exists():
            # No data has arrived yet. Create the table from an empty batch whose ID precedes the first real batch.
            self.update(create_empty_df(self.spark, stream_df.schema), batch_id=-1)
        return self.read()
