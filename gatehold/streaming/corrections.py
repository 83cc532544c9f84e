"""Streaming jobs for the corrections feed, which contains out-of-order and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.operators.filters import filter_complete_rows, filter_incomplete_rows
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.ranges import range_join
from gatehold.plans.upkeep.corrections import latest_corrections
from gatehold.schema import FLIGHT_KEY, record_schema
from gatehold.sources.batches import AppendTable, MergeTable
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS
from gatehold.sources.tables import SCHEMAS, stream_table
from gatehold.streaming.job import StreamJob

MATCH_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000
_MATCH_KEY = [*FLIGHT_KEY, "new_record"]


class LatestCorrections(StreamJob):
    """Maintain the latest correction per flight. Withdrawals remain as tombstones to block older corrections."""

    input_table = "flight_corrections"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._latest = MergeTable(
            spark,
            f"{path}/latest",
            SCHEMAS["flight_corrections"],
            MONTH_PARTITION_EXPRS,
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", SCHEMAS["flight_corrections"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append_unseen(
            filter_incomplete_rows(batch_df, FLIGHT_KEY), "correction_id", batch_id
        )
        self._latest.merge(
            latest_corrections(batch_df),
            batch_id,
            lambda stored, new: latest_corrections(stored.unionByName(new)),
        )

    def result(self) -> DataFrame:
        value_columns = [
            "correction_id",
            "issued_at",
            "withdrawn",
            "dep_delay_minutes",
            "arr_delay_minutes",
        ]
        return self._latest.read().selectExpr(*FLIGHT_KEY, *value_columns)


class CorrectionMatch(StreamJob):
    """Join each record to the corrections issued for its flight within ``days`` after it was loaded.

    Either side may arrive first, with any lag. A match is appended by the micro-batch containing the later side.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = MATCH_DAYS):
        super().__init__(spark, path)
        self._span = days * _MICROS_PER_DAY
        key_schema = record_schema(FLIGHT_KEY)
        records_schema = (
            f"{key_schema}, record_id bigint, loaded_at timestamp, reported_delay int"
        )
        corrections_schema = f"{key_schema}, correction_id bigint, issued_at timestamp, withdrawn boolean, corrected_delay int"
        pairs_schema = "record_id bigint, correction_id bigint, withdrawn boolean, reported_delay int, corrected_delay int"
        self._records = AppendTable(
            spark, f"{path}/records", records_schema, MONTH_PARTITION_EXPRS
        )
        self._corrections = AppendTable(
            spark, f"{path}/corrections", corrections_schema, MONTH_PARTITION_EXPRS
        )
        self._pairs = AppendTable(spark, f"{path}/pairs", pairs_schema)

    def open_input(self, data_dir: str) -> DataFrame:
        """Union records and corrections into one stream so a single checkpoint tracks both."""
        records = stream_table(self.spark, data_dir, "flights").selectExpr(
            *FLIGHT_KEY, "record_id", "loaded_at", "dep_delay_minutes AS reported_delay"
        )
        corrections = stream_table(
            self.spark, data_dir, "flight_corrections"
        ).selectExpr(
            *FLIGHT_KEY,
            "correction_id",
            "issued_at",
            "withdrawn",
            "dep_delay_minutes AS corrected_delay",
        )
        return filter_complete_rows(
            records.unionByName(corrections, allowMissingColumns=True), FLIGHT_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records = self._records.append_unseen(
            batch_df.filter("record_id IS NOT NULL"), "record_id", batch_id
        )
        new_corrections = self._corrections.append_unseen(
            batch_df.filter("record_id IS NULL"), "correction_id", batch_id
        )
        stored_records = self._records.read(batch_id, new_corrections.partitions)
        stored_corrections = self._corrections.read(batch_id, new_records.partitions)
        # Join new records to all corrections, and previously stored records to new corrections only.
        ranges = self._ranges(new_records.rows, True).union(
            self._ranges(stored_records, False)
        )
        points = self._points(new_corrections.rows, [True, False]).union(
            self._points(stored_corrections, [True])
        )
        # Most flights have no corrections, so semi-join first to avoid sorting them.
        candidate_ranges = ranges.join(
            broadcast_if_small(points.select(*_MATCH_KEY).distinct()),
            _MATCH_KEY,
            "left_semi",
        )
        self._pairs.append(
            range_join(candidate_ranges, points, _MATCH_KEY).select(
                "range.*", "point.*"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _ranges(self, records: DataFrame, is_new: bool) -> DataFrame:
        lower_bound = "unix_micros(loaded_at)"
        payload = "struct(record_id, reported_delay) AS range"
        bounds = f"{lower_bound} AS low", f"{lower_bound} + {self._span} AS high"
        return records.selectExpr(
            *FLIGHT_KEY, f"{is_new} AS new_record", *bounds, payload
        )

    def _points(
        self, corrections: DataFrame, new_record_flags: list[bool]
    ) -> DataFrame:
        return corrections.select(
            *FLIGHT_KEY,
            F.explode(F.lit(new_record_flags)).alias("new_record"),
            F.unix_micros("issued_at").alias("at"),
            F.struct("correction_id", "withdrawn", "corrected_delay").alias("point"),
        )
