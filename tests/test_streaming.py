"""Test that streaming jobs match batch results despite out-of-order input and mid-run restarts."""

import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatehold.sources.tables import read_table, stream_table
from gatehold.streaming import sql
from gatehold.streaming.corrections import CorrectionMatch, LatestCorrections
from gatehold.streaming.departures import DelayBursts, DepartureWindows, OutlierAlerts
from gatehold.streaming.forecasts import ForecastRefresh
from gatehold.streaming.loads import ArchiveIngest, DailyTotals
from gatehold.streaming.queries import stream_archive_ingest
from tests import made_up
from tests.compare import assert_matches_sql, assert_dataframes_equal
from tests.made_up import HUB, make_correction, to_csv_text, flight, zip_bytes
from tests.stops import stop_at


def append_file(input_dir: Path, table: str, rows: pa.Table) -> None:
    """Append one Parquet file to a table in the input directory."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def _run_with_restarts(
    spark,
    job_class,
    source_dir: str,
    input_dir: Path,
    tables: list[str],
    last_table: str,
):
    """Run three randomized batches, failing the first just after its last commit and the second just before."""

    def restart(batch_index: int | None = None):
        for table in tables if batch_index is not None else []:
            rows = pq.read_table(f"{source_dir}/{table}.parquet")
            shuffled_indices = random.Random(table).sample(
                range(rows.num_rows), rows.num_rows
            )
            append_file(input_dir, table, rows.take(shuffled_indices[batch_index::3]))
        return job_class(spark, f"{input_dir}/job").follow(str(input_dir))

    with stop_at(last_table, committed=True):
        restart(0)
    with stop_at(last_table, committed=False):
        restart(1)
    restart(2)
    return restart()


@pytest.mark.parametrize(
    ("job", "tables", "last_table", "expected"),
    [
        (DailyTotals, ["flight_lines"], "daily_totals", sql.STREAM_CSV_DAILY_TOTALS),
        (ForecastRefresh, ["flights"], "forecasts", sql.STREAM_FORECAST_REFRESH),
        (
            LatestCorrections,
            ["flight_corrections"],
            "latest",
            sql.STREAM_LATEST_CORRECTIONS,
        ),
        (
            CorrectionMatch,
            ["flights", "flight_corrections"],
            "pairs",
            sql.STREAM_CORRECTION_MATCH,
        ),
        (DepartureWindows, ["flights"], "windows", sql.STREAM_DEPARTURE_WINDOWS),
        (DelayBursts, ["flights"], "runs", sql.STREAM_DELAY_BURSTS),
    ],
    ids=lambda value: value.__name__ if isinstance(value, type) else "",
)
def test_matches_sql_with_out_of_order_batches_and_restarts(
    spark, awkward_dir, tmp_path, job, tables, last_table, expected
):
    result = _run_with_restarts(spark, job, awkward_dir, tmp_path, tables, last_table)
    assert_matches_sql(result, expected, awkward_dir)


def test_outlier_alerts_require_stored_fences_and_are_emitted_once(
    spark, awkward_dir, tmp_path
):
    job = OutlierAlerts(spark, f"{tmp_path}/job")
    with pytest.raises(RuntimeError, match="fences"):
        job.start(stream_table(spark, awkward_dir, "flights"))
    job.store_fences(read_table(spark, awkward_dir, "flights"))
    alerts = _run_with_restarts(
        spark, OutlierAlerts, awkward_dir, tmp_path, ["flights"], "alerts"
    )
    assert_matches_sql(alerts, sql.STREAM_OUTLIER_ALERTS, awkward_dir)


def test_archive_ingest_deduplicates_by_content(spark, awkward_dir, tmp_path):
    totals = _run_with_restarts(
        spark, ArchiveIngest, awkward_dir, tmp_path, ["flight_archives"], "ledger"
    )
    assert_dataframes_equal(totals, stream_archive_ingest(spark, awkward_dir))


def test_late_record_merges_two_bursts_across_year_boundary(spark, tmp_path):
    times = [
        ("2018-12-31", 2200),
        ("2018-12-31", 2300),
        ("2019-01-01", 100),
        ("2019-01-01", 130),
        ("2018-12-31", 2400),
    ]
    rows = made_up.make_records(
        flight(date, 20, crs_dep_time=hhmm) for date, hhmm in times
    )
    job = DelayBursts(spark, f"{tmp_path}/job")
    append_file(tmp_path, "flights", made_up.make_arrow_table("flights", rows[:4]))
    assert job.follow(str(tmp_path)).count() == 2
    append_file(tmp_path, "flights", made_up.make_arrow_table("flights", rows[3:]))
    assert job.follow(str(tmp_path)).collect() == [
        (HUB, "2018-12-31 22:00", "2019-01-01 01:30", 5, 100)
    ]


def test_null_key_correction_is_quarantined_once_without_stopping_stream(
    spark, tmp_path
):
    job = LatestCorrections(spark, f"{tmp_path}/job")
    null_key_row = make_correction(9, 0, carrier=None)
    append_file(
        tmp_path,
        "flight_corrections",
        made_up.make_arrow_table(
            "flight_corrections", [null_key_row, make_correction(1, 1)]
        ),
    )
    query = job.start(job.open_input(str(tmp_path)), "200 milliseconds")
    try:
        query.processAllAvailable()
        append_file(
            tmp_path,
            "flight_corrections",
            made_up.make_arrow_table(
                "flight_corrections", [null_key_row, make_correction(2, 2)]
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.correction_id for row in job.result().collect()] == [2]
    assert [row.correction_id for row in job.quarantine.read().collect()] == [9]


def test_watch_retries_partially_written_archive(spark, tmp_path):
    archive_bytes = zip_bytes({"m.csv": to_csv_text([flight(delay=7)])})
    job = ArchiveIngest(spark, f"{tmp_path}/job")
    (tmp_path / "a_2018_3.zip").write_bytes(archive_bytes[:200])
    query = job.watch(f"{tmp_path}/*.zip", "200 milliseconds")

    def await_status(status: str) -> None:
        deadline = time.monotonic() + 120
        while job.store.ledger.read().filter(f"status = '{status}'").isEmpty():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    try:
        await_status("unreadable")
        with (tmp_path / "a_2018_3.zip").open("ab") as archive_file:
            archive_file.write(archive_bytes[200:])
        await_status("loaded")
    finally:
        query.stop()
    assert job.result().collect() == [(2018, 3, 1, 1, 7)]


def test_new_record_rewrites_only_month_partitions_of_affected_windows(spark, tmp_path):
    rows = made_up.make_records(
        flight(f"2018-{month:02d}-01", crs_dep_time=30) for month in (2, 5, 8, 11, 5)
    )
    job = DepartureWindows(spark, f"{tmp_path}/job")
    for batch in (rows[:4], rows[4:]):
        append_file(tmp_path, "flights", made_up.make_arrow_table("flights", batch))
        job.follow(str(tmp_path))
    assert sorted(
        path.name for path in tmp_path.glob("job/windows/batch=*01-*/*/month=*")
    ) == ["month=4", "month=5"]


def test_correction_match_avoids_quadratic_join_on_skewed_key(spark, tmp_path):
    # Every correction but the last is issued just before the first record is loaded.
    batch_df = spark.range(-100_000, 100_000).selectExpr(
        "DATE '2018-03-10' AS flight_date",
        "'Q1' AS carrier",
        "1L AS flight_number",
        "1L AS origin_id",
        "if(id >= 0, id, NULL) AS record_id",
        "if(id < 0, -id, NULL) AS correction_id",
        "timestamp_seconds(1550000000 + id) AS loaded_at",
        "timestamp_seconds(1550000001 + id) AS issued_at",
        "false AS withdrawn",
        "1 AS reported_delay",
        "2 AS corrected_delay",
    )
    job = CorrectionMatch(spark, str(tmp_path))
    start_time = time.monotonic()
    job.process(batch_df, 0)
    assert job.result().collect() == [(0, 1, False, 1, 2)]
    assert time.monotonic() - start_time < 90
