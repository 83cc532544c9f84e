"""Merge flight corrections into the stored table and build their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.operators.filters import (
    filter_complete_rows,
    filter_incomplete_rows,
    project,
)
from gatehold.operators.joins import mark_possible_matches
from gatehold.operators.ranking import first_per_group
from gatehold.operators.sequences import (
    lead_struct,
    position,
    previous,
    scan,
    split_hot_groups,
)
from gatehold.plans.upkeep.records import SMALL_SPLIT_CONF, get_latest_records
from gatehold.schema import FIELD_NAMES, FLIGHT_KEY, record_schema
from gatehold.session import session_settings
from gatehold.sources.batches import AppendTable, MergeTable
from gatehold.sources.sinks import (
    MONTH_PARTITION_EXPRS,
    rebalance_by_partition,
    with_partition_columns,
)
from gatehold.sources.tables import SCHEMAS

CORRECTABLE_COLUMNS = ("dest_id", "dep_delay_minutes", "dep_del15", "arr_delay_minutes")

_CORRECTION_METADATA_COLUMNS = ("correction_id", "issued_at", "withdrawn")
_BASE_BATCH = 0
# A merge compacts files below this size so that small files do not accumulate in a month partition.
_SMALL_FILE_BYTES = 128 * 1024


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction for each flight, breaking ties by highest id."""
    newest_first = [F.desc("issued_at"), F.desc("correction_id")]
    return first_per_group(
        filter_complete_rows(corrections, FLIGHT_KEY), FLIGHT_KEY, newest_first
    )


class CorrectedFlights:
    """A stored table with one row per flight, into which corrections are merged.

    Each row tracks the latest correction applied to it, and withdrawn flights are soft-deleted, so merges
    are idempotent and corrections may arrive out of order. A merge is atomic and rewrites only the
    affected month partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        record_ddl = record_schema()
        metadata_ddl = "in_base boolean, correction_id bigint, issued_at timestamp, withdrawn boolean"
        self._table = MergeTable(
            spark,
            f"{path}/flights",
            f"{record_ddl}, {metadata_ddl}",
            MONTH_PARTITION_EXPRS,
        )
        self.keyless_records = AppendTable(
            spark, f"{path}/keyless_records", f"record_id bigint, {record_ddl}"
        )
        self.keyless_corrections = AppendTable(
            spark, f"{path}/keyless_corrections", SCHEMAS["flight_corrections"]
        )

    def create(self, flights: DataFrame) -> None:
        """Write each flight's latest record as the base batch, unless that batch is already committed."""
        self.keyless_records.append(
            filter_incomplete_rows(flights, FLIGHT_KEY), _BASE_BATCH
        )
        if _BASE_BATCH in self._table.batches():
            return
        with session_settings(flights.sparkSession, SMALL_SPLIT_CONF):
            base = get_latest_records(flights).selectExpr(
                *FIELD_NAMES, "true AS in_base"
            )
            self._table.merge(base, _BASE_BATCH, _with_stored_columns, arranged=True)

    def merge(self, corrections: DataFrame) -> None:
        """Upsert and soft-delete flights, quarantining corrections with an incomplete flight key."""
        missing_key = filter_incomplete_rows(corrections, FLIGHT_KEY)
        self.keyless_corrections.append_unseen(
            missing_key, "correction_id", self.keyless_corrections.next_batch()
        )
        batch_id = max(self._table.next_batch(), _BASE_BATCH + 1)
        with session_settings(corrections.sparkSession, SMALL_SPLIT_CONF):
            self._table.merge(
                latest_corrections(corrections),
                batch_id,
                _merge_monthly_corrections,
                arranged=True,
            )

    def read(self) -> DataFrame:
        """Return the current flights, each with its ``outcome``: 'kept', 'updated' or 'inserted'."""
        outcome = "CASE WHEN correction_id IS NULL THEN 'kept' WHEN in_base THEN 'updated' ELSE 'inserted' END"
        return (
            self._table.read()
            .filter("withdrawn IS NOT TRUE")
            .selectExpr(*FIELD_NAMES, f"{outcome} AS outcome")
        )


def _with_stored_columns(empty: DataFrame, base: DataFrame) -> DataFrame:
    return empty.unionByName(base, allowMissingColumns=True)


def _merge_monthly_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the stored months, shuffling only possible matches and rows from small files."""
    with_size_flag = stored.withColumn(
        "in_small_file", F.col("_metadata.file_size") < _SMALL_FILE_BYTES
    )
    flagged = mark_possible_matches(
        with_size_flag, corrections, FLIGHT_KEY, "may_change"
    )
    needs_shuffle = F.col("may_change") | F.col("in_small_file")
    corrected = _apply_corrections(
        flagged.filter(needs_shuffle).select(stored.columns), corrections
    )
    rebalanced = rebalance_by_partition(
        with_partition_columns(corrected.select(stored.columns), MONTH_PARTITION_EXPRS),
        list(MONTH_PARTITION_EXPRS),
    )
    return (
        flagged.filter(~needs_shuffle)
        .select(stored.columns)
        .union(rebalanced.select(stored.columns))
    )


def _apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    update_columns = (*_CORRECTION_METADATA_COLUMNS, *CORRECTABLE_COLUMNS)
    incoming = corrections.select(*FLIGHT_KEY, F.struct(*update_columns).alias("new"))
    is_newer = (
        "correction_id IS NULL OR new.issued_at > issued_at"
        " OR (new.issued_at = issued_at AND new.correction_id > correction_id)"
    )
    return (
        stored.join(incoming, list(FLIGHT_KEY), "full")
        .withColumn("applies", F.expr(f"new IS NOT NULL AND ({is_newer})"))
        .withColumns(
            {
                name: F.expr(f"if(applies, new.{name}, {name})")
                for name in update_columns
            }
        )
    )


def correction_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one numbered flight version per distinct correction, valid until the next."""
    order_by = ["issued_at", "correction_id"]
    valid_corrections = project(
        filter_complete_rows(corrections, FLIGHT_KEY),
        [*FLIGHT_KEY, *_CORRECTION_METADATA_COLUMNS, "dep_delay_minutes"],
    )
    versions = scan(
        split_hot_groups(valid_corrections, FLIGHT_KEY, order_by),
        FLIGHT_KEY,
        order_by,
        version_no=position(),
        earlier=previous("withdrawn", "dep_delay_minutes"),
        later=lead_struct("issued_at"),
    )
    return versions.selectExpr(
        "correction_id",
        *FLIGHT_KEY,
        "int(version_no) AS version_no",
        "issued_at AS valid_from",
        "later.issued_at AS valid_to",
        "withdrawn",
        "dep_delay_minutes",
        "CASE WHEN NOT (withdrawn OR earlier.withdrawn)"
        " THEN bigint(dep_delay_minutes) - earlier.dep_delay_minutes END AS delay_change",
    )
