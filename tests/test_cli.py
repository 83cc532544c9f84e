"""End-to-end tests of the jobs through the CLI. All input, valid or corrupt, is synthetic."""

import os
from pathlib import Path

import pytest

from gatehold.cli import main
from gatehold.plans.ingest.archive_load import ArchiveStore
from gatehold.plans.profile.sql import CALENDAR_DAY_PROFILE
from gatehold.plans.upkeep.corrections import CorrectedFlights
from gatehold.schema import FIELDS
from gatehold.sources.tables import read_table
from gatehold.streaming.departures import DelayBursts
from gatehold.streaming.loads import DailyTotals
from gatehold.streaming.sql import STREAM_DELAY_BURSTS
from tests import made_up
from tests.compare import assert_matches_sql
from tests.examples import FORECAST_EXAMPLE, PROFILE_EXAMPLE
from tests.made_up import (
    HUB,
    make_correction,
    to_csv_text,
    flight,
    read_part_lines,
    write_csv,
    zip_bytes,
)

pytestmark = pytest.mark.usefixtures("spark")

_PROFILE_FIELDS = (
    "arr_delay_minutes dep_del15 dep_delay_minutes flight_date origin_id dest_id"
)


def run(*args) -> None:
    main([str(arg) for arg in args])


def read_single_part(directory: Path) -> list[str]:
    assert len(list(directory.glob("part-*"))) == 1
    return read_part_lines(directory)


@pytest.mark.parametrize(
    "arguments", [[], ["profile"], ["forecast-day", "in", "../x", "out"]]
)
def test_prints_usage_for_missing_or_invalid_arguments(capsys, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: gatehold" in capsys.readouterr().err


def test_profile_sorts_lexicographically_and_overwrites_previous_report(tmp_path):
    run(
        "profile",
        write_csv(tmp_path / "old", "m_2018_1.csv", [flight(origin_id=1)]),
        tmp_path / "out",
    )
    run(
        "profile",
        write_csv(tmp_path / "in", "m_2018_3.csv", PROFILE_EXAMPLE),
        tmp_path / "out",
    )
    assert read_part_lines(tmp_path / "out" / "profile") == [
        "((11292,02-29),List(5.00, 1.00, 1.00, 5.00, 5.00, 1.00, 100.00))",
        "((11292,03-10),List(90.00, 5.00, 3.00, 23.33, 25.00, 3.00, 60.00))",
        "((9999,03-10),List(0.00, 1.00, 0.00, 0.00, 0.00, 1.00, 0.00))",
    ]


def test_input_without_csv_files_fails_and_preserves_previous_report(tmp_path, capsys):
    run(
        "profile",
        write_csv(tmp_path / "in", "m_2018_1.csv", [flight()]),
        tmp_path / "out",
    )
    with pytest.raises(SystemExit, match="1"):
        run("profile", tmp_path / "out", tmp_path / "out")
    assert "gatehold: no *.csv file" in capsys.readouterr().err
    assert len(read_part_lines(tmp_path / "out" / "profile")) == 1


def _make_projection_args(fields: str, rows: list[dict]) -> dict:
    """Return the write_csv keyword arguments that write only the given fields, in the given order."""
    headers = {field.name: field.header for field in FIELDS}
    lines = [
        ",".join("" if row[name] is None else str(row[name]) for name in fields.split())
        for row in rows
    ]
    return {"rows": lines, "header": ",".join(map(headers.get, fields.split()))}


def test_column_subset_gives_same_profile_and_missing_column_preserves_previous_report(
    tmp_path, capsys
):
    run(
        "profile",
        write_csv(tmp_path / "full", "m.csv", PROFILE_EXAMPLE),
        tmp_path / "expected",
    )
    write_csv(
        tmp_path / "in",
        "a.csv",
        **_make_projection_args(_PROFILE_FIELDS, PROFILE_EXAMPLE[:4]),
    )
    write_csv(
        tmp_path / "in",
        "b.csv",
        **_make_projection_args(f"carrier {_PROFILE_FIELDS}", PROFILE_EXAMPLE[4:]),
    )
    run("profile", tmp_path / "in", tmp_path / "out")
    write_csv(
        tmp_path / "in",
        "c.csv",
        **_make_projection_args(_PROFILE_FIELDS.removesuffix("dest_id"), [flight()]),
    )
    with pytest.raises(SystemExit, match="1"):
        run("profile", tmp_path / "in", tmp_path / "out")
    assert "c.csv lacks DestAirportID" in capsys.readouterr().err
    assert (
        read_part_lines(tmp_path / "out" / "profile")
        == read_part_lines(tmp_path / "expected" / "profile")
        != []
    )


def test_route_boxplot(tmp_path):
    rows = [
        flight("2017-05-01", d, origin_id=7, dest_id=8)
        for d in (0, 0, 0, 0, 0, 0, 0, 30, 120)
    ]
    write_csv(
        tmp_path / "in",
        "m_2017_5.csv",
        [*rows, flight("2017-05-02", 0, origin_id=7, dest_id=8)],
    )
    write_csv(tmp_path / "in", "m_2018_5.csv", rows)
    run(
        "route-boxplot",
        tmp_path / "in",
        tmp_path / "out",
        "--origin",
        7,
        "--dest",
        8,
        "--year",
        2017,
    )
    assert read_single_part(tmp_path / "out" / "all") == [
        "(2017-05-01,(0.0,120.0,0.0,0.0,0.0,16.666666666666668,9,0.0,30.0 120.0))",
        "(2017-05-02,(0.0,0.0,0.0,0.0,0.0,0.0,1,0.0,))",
    ]
    assert read_single_part(tmp_path / "out" / "delayed") == [
        "(2017-05-01,(30.0,120.0,120.0,30.0,120.0,75.0,2,255.0,))",
        "(2017-05-02,(0,0,0,0,0,0,0,0,))",
    ]


def test_destination_boxplot(tmp_path):
    write_csv(
        tmp_path / "in",
        "m_2018_3.csv",
        [flight(delay=4, dest_id=dest) for dest in (1, 2, 2)],
    )
    (tmp_path / "names.csv").write_text('Code,Name\n1,Alpha\n"2","Beta, BB"\n')
    paths = (tmp_path / name for name in ("in", "names.csv", "out"))
    run("destination-boxplot", *paths, "--date", "2018-03-10", "--count", 1)
    assert read_single_part(tmp_path / "out" / "all") == [
        "(Beta, BB,(4.0,4.0,4.0,4.0,4.0,4.0,2,4.0,))"
    ]


def test_forecast_report_combines_single_day_runs(tmp_path):
    write_csv(tmp_path / "in", "m.csv", [*FORECAST_EXAMPLE, flight("2016-02-29", 0)])
    for day in ("03-10", "02-29"):
        run("forecast-day", tmp_path / "in", day, tmp_path / "out")
    march = [
        read_single_part(tmp_path / "out" / "03-10" / name)
        for name in ("withZerosStats", "withoutZerosStats")
    ]
    assert [day for day, _ in march] == ["03-10", "03-10"]
    assert [float(prediction) for _, prediction in march] == pytest.approx(
        [16.454767726, 21.887290653]
    )

    run("forecast-report", tmp_path / "out", tmp_path, "--day-runs-of", HUB)
    assert read_single_part(tmp_path / "report") == [
        "02-29,11292,0.0,",
        f"03-10,11292,{march[0][1]},{march[1][1]}",
    ]


def test_new_run_overwrites_forecasts_and_report(tmp_path):
    rows = [
        *FORECAST_EXAMPLE,
        flight("2016-02-29", 0),
        flight("2016-07-04", 0),
        flight(delay=9, origin_id=5),
    ]
    write_csv(tmp_path / "in", "m.csv", rows)
    for days in ("07-04", "03-10 12-25\n02-29 3-10 03-10"):
        (tmp_path / "days").write_text(days)
        run(
            "forecast-days",
            tmp_path / "in",
            tmp_path / "out",
            tmp_path / "days",
            "--origin",
            HUB,
        )
        run("forecast-report", tmp_path / "out", tmp_path)

    assert sorted(path.name for path in tmp_path.glob("out/*/month_day=*")) == [
        "month_day=02-29",
        "month_day=03-10",
    ]
    leap_day, march = (
        line.split(",") for line in read_single_part(tmp_path / "report")
    )
    assert leap_day == ["02-29", "11292", "0.0", ""]
    assert [march[0], *map(float, march[1:])] == pytest.approx(
        ["03-10", HUB, 16.454767726, 21.887290653]
    )


def test_forecast_airport_by_name_and_date_range(tmp_path, capsys):
    write_csv(
        tmp_path / "in",
        "m.csv",
        [*FORECAST_EXAMPLE, flight("2016-03-12", 1), flight(delay=9, origin_id=5)],
    )
    (tmp_path / "names.csv").write_text(
        f'Code,Name\n5,Hubville Strip\n{HUB},"Hubville, AA: Big Field"\n'
    )
    paths = [tmp_path / "in", tmp_path / "names.csv"]
    run("forecast-airport", *paths, tmp_path / "out", "hubville", "12-01", "03-11")
    lines = [
        line.rsplit(",", 1) for line in read_part_lines(tmp_path / "out" / "report")
    ]
    assert [prefix for prefix, _ in lines] == [
        f"1,03-10,all,{HUB},4",
        f"1,03-10,delayed,{HUB},3",
    ]
    assert [float(prediction) for _, prediction in lines] == pytest.approx(
        [16.454767726, 21.887290653]
    )
    with pytest.raises(SystemExit, match="1"):
        run("forecast-airport", *paths, tmp_path / "none", "nowhere", "12-01", "03-11")
    assert "no airport named 'nowhere'" in capsys.readouterr().err


def test_trip_advice_filters_by_airport_carrier_and_date_range(tmp_path, capsys):
    flights = [
        flight("2018-07-03", 30, nas_delay=30),
        flight("2018-07-04", 2, crs_dep_time=645),
        flight("2018-07-04", 0, carrier="Q2"),
        flight("2018-07-04", 0, origin_id=5),
        flight("2018-07-06", 0),
    ]
    lookup = [{"airport_id": HUB, "airport_name": "Hubville, AA: Big Field"}]
    data_dir = made_up.write_tables(
        tmp_path, flights=made_up.make_records(flights), airport_lookup=lookup
    )
    run(
        "trip-advice",
        data_dir,
        "07-01",
        "07-05",
        "--airport",
        "big field",
        "--carrier",
        "Q1",
    )
    assert capsys.readouterr().out.splitlines() == [
        f"airport_id: {HUB}",
        "n_flights: 2",
        "delay_probability: 1.0",
        "main_cause: nas",
        "best_day: 07-04",
        "best_hour: 6",
    ]


def test_load_by_header(spark, tmp_path, capsys):
    write_csv(
        tmp_path / "in", "short.csv", **_make_projection_args("flight_date", [flight()])
    )
    run(
        "load-by-header",
        write_csv(tmp_path / "in", "m.csv", [flight()]),
        tmp_path / "table",
        tmp_path / "listings",
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1
    assert "refused" in capsys.readouterr().out


def test_load_csv(spark, tmp_path, capsys):
    run(
        "load-csv",
        write_csv(tmp_path / "in", "m.csv", [flight(), "cut"]),
        tmp_path / "table",
        tmp_path / "bad",
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1
    assert "bad_shape" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["ingest", "ingest-and-profile", "watch-archives"])
def test_archive_ingestion_is_idempotent(spark, tmp_path, command):
    (tmp_path / "in").mkdir()
    for name in ("a_2018_3.zip", "b_2018_3.zip"):
        (tmp_path / "in" / name).write_bytes(
            zip_bytes({"m.csv": to_csv_text([flight()])})
        )
    (tmp_path / "in" / "empty_2018_4.zip").touch()
    for _ in range(2):
        run(command, tmp_path / "in", tmp_path / "store")
    store = ArchiveStore(spark, f"{tmp_path}/store")
    assert store.flights.read().count() == 1
    assert sorted(row.status for row in store.ledger.read().collect()) == [
        "duplicate",
        "loaded",
        "unreadable",
    ]


def test_partial_archive_completed_in_place_is_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    complete_zip = zip_bytes({"m.csv": to_csv_text([flight()])})
    for content in (complete_zip[:200], complete_zip, complete_zip):
        (tmp_path / "in" / "a_2018_3.zip").write_bytes(content)
        run("watch-archives", tmp_path / "in", tmp_path / "store")
    store = ArchiveStore(spark, f"{tmp_path}/store")
    assert store.flights.read().count() == 1
    assert sorted(row.status for row in store.ledger.read().collect()) == [
        "duplicate",
        "loaded",
        "unreadable",
    ]


def test_exports_are_partitioned_by_month_with_stable_record_ids_and_load_timestamps(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    exports = []
    for month in (4, 3):
        text = to_csv_text([flight(f"2018-0{month}-01")] * 2)
        (tmp_path / "in" / f"a_2018_{month}.zip").write_bytes(
            zip_bytes({"a.csv": text, "b.csv": text})
        )
        run("ingest", tmp_path / "in", tmp_path / "store")
        run("export-records", tmp_path / "store", tmp_path / str(month))
        exports.append(
            set(read_table(spark, f"{tmp_path}/{month}", "flights").collect())
        )
    assert exports[0] < exports[1] and len({row.record_id for row in exports[1]}) == 8
    assert {(row.year, row.month) for row in exports[1]} == {(2018, 3), (2018, 4)}


def test_watch_csv_ingests_new_files_regardless_of_layout_or_mtime(spark, tmp_path):
    files = {
        1_700_000_000: {"rows": [flight(delay=10)]},
        1_000_000_000: _make_projection_args(_PROFILE_FIELDS, [flight(delay=5)]),
    }
    for mtime, csv_kwargs in files.items():
        write_csv(tmp_path / "in", f"m{mtime}.csv", **csv_kwargs)
        os.utime(tmp_path / "in" / f"m{mtime}.csv", (mtime, mtime))
        run("watch-csv", tmp_path / "in", tmp_path / "store")
    assert DailyTotals(spark, f"{tmp_path}/store").result().select(
        "n_flights", "delay_minutes"
    ).collect() == [(2, 15)]


def test_ingest_export_and_named_query_end_to_end(spark, tmp_path):
    (tmp_path / "in").mkdir()
    legs = [
        flight(delay=30, tail_number="N1"),
        flight(delay=20, tail_number="N1", origin_id=13930, crs_dep_time=1500),
    ]
    (tmp_path / "in" / "a_2018_3.zip").write_bytes(
        zip_bytes({"m.csv": to_csv_text(legs)})
    )
    run("ingest", tmp_path / "in", tmp_path / "store")
    run("export-records", tmp_path / "store", tmp_path / "data")
    run("query", "aircraft_turnarounds", tmp_path / "data", tmp_path / "out")
    assert [row[2:] for row in spark.read.parquet(f"{tmp_path}/out").collect()] == [
        (13930, 30, 20, 20)
    ]


def test_maintenance_commands(spark, tmp_path):
    flights = made_up.make_records(
        [flight(delay=1), flight(delay=2), flight(carrier=None)]
    )
    data_dir = made_up.write_tables(
        tmp_path, flights=flights, flight_corrections=[make_correction(1, 1, 9)]
    )
    run("audit", data_dir, tmp_path / "failing")
    run("dedupe", data_dir, tmp_path / "deduped", tmp_path / "keyless")
    for _ in range(2):
        run("republish", data_dir, tmp_path / "months")
        run("merge-corrections", data_dir, tmp_path / "merged")
    expected_counts = {"failing": 1, "deduped": 1, "keyless": 1, "months": 3}
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert CorrectedFlights(spark, f"{tmp_path}/merged").read().select(
        "dep_delay_minutes"
    ).collect() == [(9,)]


def test_add_load(spark, awkward_dir, tmp_path):
    run("add-load", awkward_dir, tmp_path / "state", 1, "--save", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), CALENDAR_DAY_PROFILE, awkward_dir
    )


def test_watch_tables(spark, awkward_dir, tmp_path):
    run("watch-tables", "bursts", awkward_dir, tmp_path)
    assert_matches_sql(
        DelayBursts(spark, str(tmp_path)).result(), STREAM_DELAY_BURSTS, awkward_dir
    )
