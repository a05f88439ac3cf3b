"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import new_scratch_path
from lotledger.sources.ledger import Ledger


class StreamJob(ABC):
    """Streams the files of one ledger table, storing the job's tables and checkpoint under ``location``.

    A job restarted with the same location resumes from its checkpoint. No job uses a watermark, because
    payments can be entered months late and must not be dropped.
    """

    follows: str

    def __init__(
        self,
        ledger: Ledger,
        location: str | None = None,
        rules: ReportRules = DEFAULT_RULES,
    ):
        self.spark = ledger.spark
        self.ledger = ledger
        self.rules = rules
        self.location = location or new_scratch_path(ledger.spark, type(self).__name__)

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(self, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.sink(self.ledger.stream(self.follows, files_per_batch))
        writer = writer.option("checkpointLocation", f"{self.location}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files, then stop and return the result."""
        self.start(files_per_batch, availableNow=True).awaitTermination()
        return self.read()


class ForeachBatchJob(StreamJob):
    """A job that stores state in its own tables, so each micro-batch runs as a batch plan with skew handling."""

    @abstractmethod
    def add(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. After a restart, Spark may replay the last one with the same batch ID."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.add)
