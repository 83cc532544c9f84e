"""Exactly-once ingestion of monthly ZIP archives into the flight table, deduplicated by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint
from gatehold.plans.profile.calendar_day import PROFILE_SCHEMA, calendar_day_profile
from gatehold.schema import parsed_schema
from gatehold.sources.archives import unpack
from gatehold.sources.batches import AppendTable
from gatehold.sources.flight_csv import parse_flights_by_month, parse_flights
from gatehold.sources.headers import normalise_line
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS

_FLIGHT_SCHEMA = (
    f"{parsed_schema()}, archive_id bigint, record_id bigint, loaded_at timestamp"
)
_LINE_SCHEMA = "archive_id bigint, member string, line_no bigint, line_text string"
_UNPACKED_SCHEMA = (
    f"kind string, {_LINE_SCHEMA}, record_id bigint, loaded_at timestamp, flight_date date, dep_delay_minutes double,"
    " file_name string, digest string, n_csv_files bigint, damage string, zip_bytes binary"
)
_CORRUPT_ARCHIVE_SCHEMA = (
    "archive_id bigint, digest string, damage string, zip_bytes binary"
)
_SKIPPED_ARCHIVE_SCHEMA = "archive_id bigint, file_name string, status string"
_LEDGER_SCHEMA = (
    "archive_id bigint, file_name string, digest string, status string, n_csv_files bigint,"
    " n_accepted bigint, n_rejected bigint, first_date date, last_date date, delay_minutes double"
)


class ArchiveStore:
    """A flight table loaded from archives, with quarantine tables and a ledger of each archive's load status.

    Each batch commits the unpacked data first, then derives the other tables from it, writing the ledger last.
    An interrupted batch resumes from its unpacked lines, and archives in the ledger are never reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.flights = AppendTable(
            spark, f"{path}/flights", _FLIGHT_SCHEMA, MONTH_PARTITION_EXPRS
        )
        self.rejected_lines = AppendTable(spark, f"{path}/rejected_lines", _LINE_SCHEMA)
        self.unreadable_archives = AppendTable(
            spark, f"{path}/unreadable_archives", _CORRUPT_ARCHIVE_SCHEMA
        )
        self.ledger = AppendTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self._unpacked = AppendTable(spark, f"{path}/unpacked", _UNPACKED_SCHEMA)

    def ingest(self, archives: DataFrame) -> None:
        """Resume any interrupted batches, then load the archives that are not yet in the ledger."""
        for pending_batch_id in sorted(
            self._unpacked.batches().keys() - self.ledger.batches().keys()
        ):
            self._publish(pending_batch_id)
        batch_id = self.ledger.next_batch()
        if batch_id:
            processed_ids = self.ledger.read().select("archive_id")
            new_archives = broadcast_if_small(
                archives.select("archive_id", "fetched_at").join(
                    processed_ids, "archive_id", "left_anti"
                )
            )
            n_new, min_fetched_at = new_archives.selectExpr(
                "count(*)", "unix_micros(min(fetched_at))"
            ).first()
            if not n_new:
                return
            # The timestamp predicate is pushed down to the scan, which skips older downloads.
            recent_archives = archives.filter(
                f"fetched_at >= timestamp_micros({min_fetched_at:d})"
            )
            archives = recent_archives.join(
                new_archives.select("archive_id"), "archive_id", "left_semi"
            )
        self._unpacked.append(self._unpack(archives, batch_id), batch_id)
        self._publish(batch_id)

    def skipped(self) -> DataFrame:
        """Return the archives that were skipped because they were corrupt, had no CSV files or were duplicates."""
        return (
            self.ledger.read()
            .filter("status != 'loaded'")
            .select("archive_id", "file_name", "status")
        )

    def _known_contents(self, batch_id: int) -> DataFrame:
        return (
            self.ledger.read(before=batch_id)
            .filter("status != 'duplicate'")
            .select("digest", "status")
            .distinct()
        )

    def _unpack(self, archives: DataFrame, batch_id: int) -> DataFrame:
        """Return one 'arrival' row per archive, plus the ``unpack`` output for each new digest.

        Deduplication runs on a table of digests to avoid shuffling the archive bytes.
        """
        # Joining on length prevents a download that grew after hashing from being unpacked under a stale digest.
        archives = archives.withColumn("n_bytes", F.length("zip_bytes"))
        digest = F.sha2("zip_bytes", 256).alias("digest")
        manifest = checkpoint(
            archives.select("archive_id", "file_name", "n_bytes", digest)
        )
        deduplicated = manifest.groupBy("digest", "n_bytes").agg(
            *named(archive_id="min(archive_id)")
        )
        to_unpack = broadcast_if_small(
            deduplicated.join(self._known_contents(batch_id), "digest", "left_anti")
        )
        unpacked = _with_date_and_delay(
            unpack(archives.join(to_unpack, ["archive_id", "n_bytes"]))
        )
        batch_rows = unpacked.unionByName(
            manifest.selectExpr("*", "'arrival' AS kind"), allowMissingColumns=True
        )
        return batch_rows.withColumn("loaded_at", F.current_timestamp())

    def _publish(self, batch_id: int) -> None:
        unpacked = self._unpacked.read_batch(batch_id)
        corrupt_archives = unpacked.filter("damage IS NOT NULL")
        corrupt_ids = broadcast_if_small(corrupt_archives.select("archive_id"))
        lines = unpacked.filter("line_text != ''").join(
            corrupt_ids, "archive_id", "left_anti"
        )
        accepted = parse_flights_by_month(
            lines.filter("flight_date IS NOT NULL"),
            keep=["archive_id", "record_id", "loaded_at"],
        )
        self.flights.append(accepted, batch_id, arranged=True)
        self.rejected_lines.append(lines.filter("flight_date IS NULL"), batch_id)
        self.unreadable_archives.append(corrupt_archives, batch_id)
        self.ledger.append(
            _build_ledger_entries(unpacked, lines, self._known_contents(batch_id)),
            batch_id,
        )


def _with_date_and_delay(unpacked: DataFrame) -> DataFrame:
    """Parse each line's date and delay. Lines with a valid date are normalised; the rest keep their raw text."""
    lines = unpacked.withColumns(
        {"written": F.col("line_text"), "line_text": normalise_line()}
    ).drop("places")
    lines = parse_flights(
        lines, ["flight_date", "dep_delay_minutes"], keep=lines.columns
    )
    return lines.withColumn(
        "line_text", F.expr("if(flight_date IS NULL, written, line_text)")
    ).drop("written")


def _build_ledger_entries(
    unpacked: DataFrame, lines: DataFrame, known_digests: DataFrame
) -> DataFrame:
    new_digests = unpacked.filter("kind = 'content'").selectExpr(
        "digest",
        "CASE WHEN damage IS NOT NULL THEN 'unreadable' WHEN n_csv_files = 0 THEN 'no_csv' ELSE 'loaded' END"
        " AS status",
        "archive_id AS opened_id",
        "n_csv_files",
    )
    archive_stats = lines.groupBy("archive_id").agg(
        *named(
            n_accepted="count(flight_date)",
            n_rejected="count_if(flight_date IS NULL)",
            first_date="min(flight_date)",
            last_date="max(flight_date)",
            delay_minutes="sum(CASE WHEN flight_date IS NOT NULL THEN dep_delay_minutes END)",
        )
    )
    return (
        unpacked.filter("kind = 'arrival'")
        .select("archive_id", "file_name", "digest")
        .join(
            new_digests.unionByName(known_digests, allowMissingColumns=True), "digest"
        )
        .join(archive_stats, "archive_id", "left")
        .selectExpr(
            "archive_id",
            "file_name",
            "digest",
            "if(status = 'loaded' AND NOT archive_id <=> opened_id, 'duplicate', status) AS status",
            "if(archive_id <=> opened_id, n_csv_files, 0) AS n_csv_files",
            *archive_stats.columns[1:],
        )
        .fillna(0, ["n_csv_files", "n_accepted", "n_rejected"])
    )


def ingest_archives(archives: DataFrame, path: str) -> DataFrame:
    """Load archives into the store at ``path`` and return the ledger. The load is idempotent."""
    store = ArchiveStore(archives.sparkSession, path)
    store.ingest(archives)
    return store.ledger.read()


def archives_to_profile(archives: DataFrame, path: str) -> DataFrame:
    """Load archives, then write the stored flights' profile and the skipped archives alongside the store.

    Both outputs are written under the latest batch id, so the job can be interrupted and restarted at any
    point without repeating completed steps.
    """
    spark = archives.sparkSession
    store = ArchiveStore(spark, path)
    store.ingest(archives)
    batch_id = max(store.ledger.batches())
    AppendTable(spark, f"{path}/skipped_archives", _SKIPPED_ARCHIVE_SCHEMA).append(
        store.skipped(), batch_id
    )
    profiles = AppendTable(spark, f"{path}/profiles", PROFILE_SCHEMA)
    profiles.append(calendar_day_profile(store.flights.read()), batch_id)
    return profiles.read_batch(batch_id)
