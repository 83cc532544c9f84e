"""Streaming ingestion of monthly downloads: archives into the flight table, and CSV files into daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatehold.functions.dates import flight_month, flight_year
from gatehold.functions.measures import delay_totals
from gatehold.plans.ingest.archive_load import ArchiveStore
from gatehold.plans.profile.calendar_day import DAY_KEY, PROFILE_COLUMNS
from gatehold.plans.profile.incremental import IncrementalProfile
from gatehold.session import scratch_path
from gatehold.sources.archives import read_archives
from gatehold.sources.flight_csv import align_by_header, parse_flights
from gatehold.streaming.job import StreamJob


class ArchiveIngest(StreamJob):
    """Ingest archives, deduplicated by content. Unreadable archives are quarantined without failing the stream."""

    input_table = "flight_archives"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = ArchiveStore(spark, path)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.ingest(batch_df)

    def watch(self, download_dir: str, interval: str) -> StreamingQuery:
        """Poll ``download_dir`` every ``interval``, checking its ZIP files against the ingestion ledger.

        A file source reads each path only once, so it would lose an archive first seen while partially written.
        The rate stream acts only as a timer, and all state is kept in the ledger.
        """
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_stream.writeStream.option(
            "checkpointLocation", scratch_path(self.spark, "archive-watch")
        )
        writer = writer.foreachBatch(
            lambda _, batch_id: self.process(
                read_archives(self.spark, download_dir), batch_id
            )
        )
        return writer.trigger(processingTime=interval).start()

    def result(self) -> DataFrame:
        """Return monthly totals of flights, delayed flights and delay minutes from the stored table."""
        return (
            self.store.flights.read()
            .groupBy(flight_year(), flight_month())
            .agg(*delay_totals())
        )


class DailyTotals(StreamJob):
    """Maintain daily delay totals per airport from a stream of CSV lines in the standard layout."""

    input_table = "flight_lines"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._state = IncrementalProfile(spark, f"{path}/daily_totals")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._state.add_load(parse_flights(batch_df, PROFILE_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self._state.totals().selectExpr(
            *DAY_KEY, "n_flights", "n_delayed", "delay_minutes"
        )


class DailyTotalsFromFiles(DailyTotals):
    """``DailyTotals`` for ``stream_lines`` input. A file missing a required field fails the stream until fixed."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(align_by_header(batch_df, PROFILE_COLUMNS), batch_id)
