"""Tests for archive and CSV ingestion. Malformed inputs are synthetic."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from gatehold.plans.ingest import archive_load, queries
from gatehold.plans.ingest.archive_load import ArchiveStore
from gatehold.plans.ingest.csv_load import DamagedInputError, load_lines
from gatehold.plans.ingest.extract_load import load_extracts
from gatehold.plans.profile.sql import CALENDAR_DAY_PROFILE
from gatehold.schema import FIELD_NAMES
from gatehold.session import session_settings
from gatehold.sources import batches
from gatehold.sources.flight_csv import read_numbered_lines
from gatehold.sources.headers import MissingFieldsError
from gatehold.sources.tables import read_table
from gatehold.streaming.queries import stream_archive_ingest
from tests import made_up, plain_archives
from tests.compare import assert_tables_equal
from tests.execution import get_shuffled_columns
from tests.made_up import HEADER, to_csv_line, to_csv_text, flight, write_csv, zip_bytes
from tests.stops import stop_at


def test_ingest_reports_status_and_totals_for_every_archive(spark, data_dir):
    expected = []
    for archive_id, archive in plain_archives.read_all_archives(data_dir).items():
        dates = [record["flight_date"] for record in archive.accepted]
        delays = [
            r["dep_delay_minutes"]
            for r in archive.accepted
            if r["dep_delay_minutes"] is not None
        ]
        counts = (archive.n_csv_files, len(dates), len(archive.rejected))
        date_range = (min(dates, default=None), max(dates, default=None))
        expected.append(
            (
                archive_id,
                archive.status,
                *counts,
                *date_range,
                sum(delays) if delays else None,
            )
        )
    assert (
        sorted(queries.ingest_monthly_archives(spark, data_dir).collect()) == expected
    )
    assert {row[1] for row in expected} == {
        "loaded",
        "duplicate",
        "no_csv",
        "unreadable",
    }


def test_table_and_quarantine_match_archive_contents(spark, awkward_dir, tmp_path):
    archives = plain_archives.read_all_archives(awkward_dir)
    store = ArchiveStore(spark, str(tmp_path))
    store.ingest(read_table(spark, awkward_dir, "flight_archives"))

    accepted = [
        (*record.values(), i)
        for i, archive in archives.items()
        for record in archive.accepted
    ]
    assert Counter(
        map(tuple, store.flights.read().drop("record_id", "loaded_at").collect())
    ) == Counter(accepted)
    assert store.flights.read().select("record_id").distinct().count() == len(accepted)
    rejected = [
        (i, line) for i, archive in archives.items() for line in archive.rejected
    ]
    assert sorted(
        store.rejected_lines.read().select("archive_id", "line_text").collect()
    ) == sorted(rejected)
    source_rows = read_table(spark, awkward_dir, "flight_archives").collect()
    unreadable = {
        bytes(row.zip_bytes)
        for row in source_rows
        if archives[row.archive_id].status == "unreadable"
    }
    assert {
        bytes(row.zip_bytes) for row in store.unreadable_archives.read().collect()
    } == unreadable
    assert list(tmp_path.glob("flights/*/year=2016/month=2/part-*"))


def _query_accepted_records(data_dir: str, sql: str) -> pa.Table:
    accepted = [
        record
        for archive in plain_archives.read_all_archives(data_dir).values()
        for record in archive.accepted
    ]
    return (
        duckdb.connect()
        .register("flights", pa.Table.from_pylist(accepted))
        .sql(sql)
        .to_arrow_table()
    )


def test_profile_from_archives(spark, data_dir):
    expected = _query_accepted_records(data_dir, CALENDAR_DAY_PROFILE)
    assert_tables_equal(
        queries.archives_to_profile(spark, data_dir).toArrow(), expected
    )


def test_monthly_totals_from_streamed_archives(spark, data_dir):
    totals_sql = """
        SELECT year(flight_date)::INT AS flight_year, month(flight_date)::INT AS flight_month,
               count(*) AS n_flights, count(*) FILTER (dep_delay_minutes > 0) AS n_delayed,
               sum(greatest(dep_delay_minutes, 0)) AS delay_minutes
        FROM flights GROUP BY 1, 2"""
    assert_tables_equal(
        stream_archive_ingest(spark, data_dir).toArrow(),
        _query_accepted_records(data_dir, totals_sql),
    )


def _make_archive(delay: int) -> bytes:
    return zip_bytes({"m.csv": to_csv_text([flight(delay=delay), "no date here"])})


@pytest.mark.parametrize(
    ("table", "committed"), [("flights", False), ("flights", True), ("ledger", False)]
)
def test_interrupted_load_resumes_without_unpacking_again(
    spark, tmp_path, monkeypatch, table, committed
):
    archives_df = made_up.table(
        spark,
        "flight_archives",
        made_up.archives([_make_archive(1), b"cut", _make_archive(2)]),
    )
    with stop_at(table, committed):
        archive_load.archives_to_profile(archives_df, str(tmp_path))

    monkeypatch.setattr(
        archive_load, "unpack", lambda _: pytest.fail("an archive was unpacked again")
    )
    profile_df = archive_load.archives_to_profile(archives_df, str(tmp_path))
    assert profile_df.select("n_flights", "delay_minutes").collect() == [(2, 3.0)]
    assert ArchiveStore(spark, str(tmp_path)).rejected_lines.read().count() == 2
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_archives").select(
        "archive_id", "status"
    )
    assert skipped_df.collect() == [(2, "unreadable")]


def test_each_archive_member_is_parsed_with_its_own_header(spark, tmp_path):
    extract_header = '\ufeffDepDelayMinutes,"Note, if any",OriginCityName,FlightDate'
    members = {
        "extract.csv": to_csv_text(
            ['12.00,"a, b","Town, ST",20180401', "", "5.00,,,soon"],
            "\r\n",
            extract_header,
        ),
        "undated.csv": to_csv_text(["3.00,2018-04-01"], header="DepDelayMinutes,Day"),
        "full.csv": to_csv_text([flight(delay=7, origin_city="Other, ST")]),
    }
    store = ArchiveStore(spark, str(tmp_path))
    store.ingest(
        made_up.table(spark, "flight_archives", made_up.archives([zip_bytes(members)]))
    )
    loaded_df = store.flights.read().selectExpr(
        "dep_delay_minutes", "origin_city", "month(flight_date)"
    )
    assert sorted(loaded_df.collect()) == [(7, "Other, ST", 3), (12, "Town, ST", 4)]
    rejected_df = store.rejected_lines.read().select("member", "line_no", "line_text")
    assert sorted(rejected_df.collect()) == [
        ("extract.csv", 4, "5.00,,,soon"),
        ("undated.csv", 2, "3.00,2018-04-01"),
    ]
    assert store.ledger.read().select(
        "n_accepted", "n_rejected", "delay_minutes"
    ).collect() == [(2, 2, 19.0)]


def test_archives_are_deduplicated_by_content_across_loads(spark, tmp_path):
    store = ArchiveStore(spark, str(tmp_path))
    for contents in (
        [_make_archive(1), b"cut"],
        [_make_archive(1), b"cut", _make_archive(1), b"cut", _make_archive(2)],
    ):
        store.ingest(
            made_up.table(spark, "flight_archives", made_up.archives(contents))
        )
    statuses = [
        row.status for row in store.ledger.read().orderBy("archive_id").collect()
    ]
    assert statuses == ["loaded", "unreadable", "duplicate", "unreadable", "loaded"]
    assert sorted(store.flights.read().select("dep_delay_minutes").collect()) == [
        (1,),
        (2,),
    ]


def test_ingest_shuffles_lines_once_and_never_shuffles_zip_bytes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shuffled_columns = []
    original_write_table = batches.write_table

    def write_table_spy(df, *args, **kwargs):
        shuffled_columns.extend(get_shuffled_columns(df))
        original_write_table(df, *args, **kwargs)

    monkeypatch.setattr(batches, "write_table", write_table_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ArchiveStore(spark, str(tmp_path)).ingest(
            read_table(spark, awkward_dir, "flight_archives")
        )
    assert (
        shuffled_columns.count("zip_bytes"),
        shuffled_columns.count("line_text"),
    ) == (0, 1)


def test_load_extracts_maps_columns_by_header_and_reports_missing_fields(
    spark, tmp_path
):
    partial_header = (
        "ArrDelayMinutes,FlightDate,OriginAirportID,DestAirportID,DepTime,DepDel15"
    )
    write_csv(tmp_path / "in", "a.csv", [flight(delay=7, tail_number="N1")])
    write_csv(
        tmp_path / "in",
        "b.csv",
        ["-2,20180401,1,2,-5,0,3", ",,1,2,5,0,4"],
        header=f"{partial_header},DepDelayMinutes",
    )
    write_csv(tmp_path / "in", "c.csv", ["9,20180401,1,2,5,0"], header=partial_header)
    paths = [f"{tmp_path}/{name}" for name in ("in", "table", "listings")]
    assert [row[1:] for row in sorted(load_extracts(spark, *paths).collect())] == [
        (109, 32, "loaded", 1, 1, 7, 7),
        (7, 6, "loaded", 2, 1, 7, -2),
        (6, None, "refused", 0, 0, 0, 0),
    ]
    with pytest.raises(MissingFieldsError, match="c.csv lacks DepDelayMinutes"):
        load_extracts(spark, *paths, strict=True)

    loaded_df = spark.read.parquet(f"{tmp_path}/table").select(
        "dep_delay_minutes", "tail_number", "month"
    )
    assert sorted(loaded_df.collect()) == [(3, None, 4), (4, None, None), (7, "N1", 3)]
    assert [
        row.lacks
        for row in spark.read.parquet(f"{tmp_path}/listings/refused").collect()
    ] == [["DepDelayMinutes"]]
    date_fields_df = spark.read.parquet(f"{tmp_path}/listings/fields").filter(
        "name = 'FlightDate'"
    )
    assert [row.position for row in sorted(date_fields_df.collect())] == [5, 1, 1]


def test_load_extracts_scans_records_once(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / "in", name, [to_csv_line(flight())] * 10_000)
    input_bytes = sum(file.stat().st_size for file in (tmp_path / "in").iterdir())
    bytes_before = get_bytes_read()
    summary_df = load_extracts(
        spark, *(f"{tmp_path}/{name}" for name in ("in", "table", "listings"))
    )
    assert [row.n_records for row in summary_df.collect()] == [10_000, 10_000]
    assert input_bytes <= get_bytes_read() - bytes_before < 1.3 * input_bytes


@pytest.mark.parametrize(
    ("setting", "value"), [("maxPartitionNum", "1"), ("maxPartitionBytes", "500")]
)
def test_load_extracts_uses_first_non_blank_line_as_header(
    spark, tmp_path, setting, value
):
    header = "FlightDate,OriginAirportID,DestAirportID,DepTime,DepDelayMinutes,DepDel15,ArrDelayMinutes"
    record = "20180401,1,2,5,3,0,4"
    file_contents = {
        "a_blank_lines_first": f"\ufeff\r\n\r\n{header}\r\n{record}\r\n,,,,,,\r\n",
        "b_repeats": f"{header}\n{record}\n" * 50,
        "c_header_only": header,
        "d_header_too_late": f"{record}\n{header}\n{record}\n",
        "e_blank": "\n\n",
        "f_empty": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    with session_settings(spark, {f"spark.sql.files.{setting}": value}):
        summary_rows = load_extracts(
            spark, *(f"{tmp_path}/{name}" for name in ("in", "table", "listings"))
        ).collect()
    assert [row[1:] for row in sorted(summary_rows)] == [
        (7, 4, "loaded", 2, 1, 3, 4),
        (7, 4, "loaded", 50, 50, 150, 200),
        (7, 4, "loaded", 0, 0, 0, 0),
        (0, None, "refused", 0, 0, 0, 0),
    ]


def _load(spark, tmp_path, rows, header=HEADER, **options):
    lines_df = read_numbered_lines(
        spark,
        write_csv(tmp_path / "in", "m_2018_3.csv", rows, header=header) + "/*.csv",
    )
    return load_lines(
        lines_df, f"{tmp_path}/table", f"{tmp_path}/quarantine", **options
    )


def test_valid_lines_are_parsed_and_malformed_lines_are_quarantined(spark, tmp_path):
    bad_value_line = to_csv_line(flight(dep_delay_minutes="N/A"))
    _load(
        spark,
        tmp_path,
        [flight(delay=7, div5_tail_number="N5"), "", bad_value_line, "2018,1"],
    )

    loaded_df = spark.read.parquet(f"{tmp_path}/table")
    assert loaded_df.columns == [*FIELD_NAMES, "year", "month"]
    assert loaded_df.select(
        "dep_delay_minutes", "div5_tail_number", "year", "month"
    ).collect() == [(7, "N5", 2018, 3)]
    quarantined_rows = sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert [row[1:] for row in quarantined_rows] == [
        (4, bad_value_line, "bad_value"),
        (5, "2018,1", "bad_shape"),
    ]
    assert quarantined_rows[0].file_path.endswith("in/m_2018_3.csv")


def test_strict_mode_reports_unparseable_field_and_writes_nothing(spark, tmp_path):
    with pytest.raises(DamagedInputError, match="unreadable distance in line 3"):
        _load(spark, tmp_path, [flight(), flight(distance="far")], strict=True)
    assert not (tmp_path / "table").exists()


def test_header_mismatch_fails_load_unless_trust_layout_is_set(spark, tmp_path):
    bad_header = HEADER.replace("FlightDate", "Day")
    with pytest.raises(DamagedInputError, match="header"):
        _load(spark, tmp_path, [flight()], bad_header)
    assert (
        _load(spark, tmp_path, [flight()], bad_header, trust_layout=True).first().status
        == "ok"
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").first().status == "bad_header"
