"""Test readers, writers, batch tables and the shared checkpoint directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from gatehold.schema import FIELD_NAMES, FIELDS, FieldKind
from gatehold.session import (
    CHECKPOINT_DIR_KEY,
    scratch_path,
    session_settings,
    ensure_checkpoint_dir,
)
from gatehold.sources import batches
from gatehold.sources.batches import AppendTable, MergeTable
from gatehold.sources.flight_csv import read_flights, read_numbered_lines
from gatehold.sources.headers import MissingFieldsError
from gatehold.sources.lookups import read_airports, read_days
from gatehold.sources.sinks import write_table, write_text
from tests.made_up import HEADER, to_csv_line, day, flight, read_part_lines, write_csv
from tests.stops import stop_at


def test_csv_round_trip_preserves_all_109_fields(spark, tmp_path):
    factories = {
        FieldKind.TEXT: 'Town, "{}"'.format,
        FieldKind.DATE: lambda _: day("2016-02-29"),
        FieldKind.NUMBER: lambda i: -i / 4,
    }
    expected = {
        name: factories.get(kind, int)(i) for i, (_, name, kind) in enumerate(FIELDS)
    }
    flights = read_flights(
        spark, write_csv(tmp_path, "m_2016_2.csv", [expected, "", {}], line_end="\r\n")
    )
    assert len(FIELD_NAMES) == 109
    assert [row.asDict() for row in flights.collect()] == [
        expected,
        dict.fromkeys(FIELD_NAMES),
    ]


def test_resolves_columns_from_each_file_header_across_splits(spark, tmp_path):
    write_csv(tmp_path, "standard.csv", [flight(delay=1, origin_city="A")])
    header = '\ufeffDepDelayMinutes,Unknown,"OriginCityName",FlightDate'
    write_csv(
        tmp_path,
        "extract.csv",
        ['2,x,"B, ""b""",2018-03-10'] * 500 + [header, '3,x,"cut, sh'],
        header=header,
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        flights = read_flights(
            spark, str(tmp_path), ["flight_date", "origin_city", "dep_delay_minutes"]
        ).collect()
    date = day("2018-03-10")
    assert Counter(flights) == {
        (date, "A", 1): 1,
        (date, 'B, "b"', 2): 500,
        (None, None, 3): 1,
    }


def test_raises_when_header_is_not_first_line(spark, tmp_path):
    write_csv(tmp_path, "m.csv", [HEADER, flight()], header=to_csv_line(flight()))
    with pytest.raises(MissingFieldsError, match="m.csv lacks FlightDate"):
        read_flights(spark, str(tmp_path))


def test_year_filter_selects_files_by_name(spark, tmp_path):
    write_csv(tmp_path / "a_2018_b", "m_2017_12.csv", [flight(delay=1)])
    write_csv(
        tmp_path / "deep" / "er", "m_(1987_present)_2018_1.csv", [flight(delay=2)]
    )
    write_csv(tmp_path, "m_2018_1.txt", [flight(delay=3)])
    flights = read_flights(spark, str(tmp_path), ["dep_delay_minutes"], year=2018)
    assert len(flights.inputFiles()) == 1
    assert flights.collect() == [(2.0,)]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = read_numbered_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.collect()
    assert len(rows) == 6000 and all(row.line_no == int(row.line_text) for row in rows)


def test_airport_lookup_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "names.csv").write_text(
        'Any,Names,Here\n"7","Town, ST: ""Big"" Field",x\nseven,Elsewhere\n8,\n'
    )
    airports = read_airports(spark, str(tmp_path / "names.csv")).collect()
    assert airports == [(7, 'Town, ST: "Big" Field'), (None, "Elsewhere"), (8, None)]


def test_read_days_returns_distinct_tokens(spark, tmp_path):
    (tmp_path / "list").write_text("03-10 11-20\r\n\n\t03-10\n")
    assert sorted(read_days(spark, str(tmp_path / "list")).collect()) == [
        ("03-10",),
        ("11-20",),
    ]


def test_report_overwrite_requires_replace_and_preserves_sibling_files(spark, tmp_path):
    output_dir = write_csv(tmp_path, "m_2018_1.csv", [flight()])
    write_text(
        spark.range(20).selectExpr("'old' AS line"), "line", output_dir, "report"
    )
    new_report = spark.range(1).selectExpr("'new' AS line")
    with pytest.raises(FileExistsError, match="earlier output"):
        write_text(new_report, "line", output_dir, "report")
    write_text(new_report, "line", output_dir, "report", replace=True)
    assert read_part_lines(tmp_path / "report") == ["new"]
    assert (tmp_path / "m_2018_1.csv").exists()


def test_writers_only_overwrite_previous_output_of_same_format(spark, tmp_path):
    df = spark.range(1).selectExpr("'x' AS line")
    write_csv(tmp_path / "in", "m_2018_1.csv", [flight()])
    write_table(df, str(tmp_path / "table"))
    paths_before = sorted(tmp_path.rglob("*"))
    for name in ("in", "in/m_2018_1.csv", "table"):
        with pytest.raises(FileExistsError):
            write_text(df, "line", str(tmp_path), name, replace=True)
    with pytest.raises(Exception, match="already exists"):
        write_table(df, str(tmp_path / "table"))
    assert sorted(tmp_path.rglob("*")) == paths_before


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id int, value string")


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    table = MergeTable(
        spark,
        f"{tmp_path}/with [odd] name/t",
        "id int, value string",
        {"tens": "int(id DIV 10)"},
    )
    table.upsert(_rows(spark, (1, "a"), (2, "a"), (11, "a")), ["id"], 0)
    with stop_at("t", committed=False):
        table.upsert(_rows(spark, (1, "lost"), (11, "lost")), ["id"], 1)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "a"), (11, "a")]

    for value in ("b", "replayed"):
        table.upsert(_rows(spark, (2, value), (21, value)), ["id"], 2)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (11, "a"), (21, "b")]
    assert sorted(table.read(before=2).collect()) == [(1, "a"), (2, "a"), (11, "a")]
    assert sorted(
        path.name for path in Path(table.path, table.batches()[2]).glob("tens=*")
    ) == ["tens=0", "tens=2"]
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(_rows(spark, (1, "too late")), ["id"], 1)


def test_append_table_deduplicates_by_id(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id int, value string", {"tens": "int(id DIV 10)"}
    )
    table.append_unseen(_rows(spark, (1, "a"), (1, "a"), (11, "b")), "id", 0)
    for _ in range(2):
        assert table.append_unseen(
            _rows(spark, (1, "a"), (2, "c")), "id", 1
        ).rows.collect() == [(2, "c")]
    assert sorted(table.read().collect()) == [(1, "a"), (2, "c"), (11, "b")]
    assert table.read(partitions=["tens=1"]).collect() == [(11, "b")]


def test_append_does_not_relist_previous_batch_directories(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(
        spark, str(tmp_path), "id int, value string", {"tens": "id DIV 10"}
    )
    for batch_id in range(3):
        table.append_unseen(_rows(spark, (batch_id, "a")), "id", batch_id)
    previous_dirs = {
        f"{tmp_path}/{batch_dir}" for batch_dir in table.batches().values()
    }
    listed_dirs, original_find = [], batches.find
    monkeypatch.setattr(
        batches,
        "find",
        lambda *args: listed_dirs.append(args[1]) or original_find(*args),
    )
    assert table.append_unseen(
        _rows(spark, (0, "a"), (3, "a")), "id", 3
    ).rows.collect() == [(3, "a")]
    assert listed_dirs and previous_dirs.isdisjoint(listed_dirs)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(scratch_path(spark, "x")) for _ in range(2))
    assert first != second and first.parent == second.parent == Path(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(cluster_session)
