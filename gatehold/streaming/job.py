"""Base class for streaming jobs with a working directory, a checkpoint and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatehold.operators.lineage import checkpoint
from gatehold.sources.tables import stream_table


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables under ``path`` and resumes from there on restart.

    After a restart, Spark replays the last micro-batch with the same batch ID. Jobs tag writes with that ID
    and read table state from before that batch, so a replay neither loses nor duplicates data.
    """

    input_table = "flights"
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def open_input(self, data_dir: str) -> DataFrame:
        """Open the job's input stream from ``data_dir``."""
        return stream_table(self.spark, data_dir, self.input_table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write the results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute') or, if unset, stopping once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._on_batch)
            .start()
        )

    def follow(self, data_dir: str, interval: str | None = None) -> DataFrame:
        """Run on the tables in ``data_dir`` until the query terminates, then return the result."""
        self.start(self.open_input(data_dir), interval).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful aggregation only commits its state when evaluated, so materialise the batch even
        # when a replay has nothing left to write.
        self.process(
            checkpoint(batch_df) if self.output_mode == "update" else batch_df, batch_id
        )
