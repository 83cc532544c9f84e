"""Test data builders. All flights, names and corrupt records here are synthetic."""

import datetime as dt
import io
import random
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gatehold.schema import CAUSES, DIVERSION_NUMBERS, FIELDS, FLIGHT_KEY, FieldKind
from gatehold.sources.tables import SCHEMAS

HUB, SPOKE = 11292, 13930
HEADER = "".join(f'"{field.header}",' for field in FIELDS)
LOADED_AT = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a row are null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(c, _ARROW_TYPES[sql_type]) for c, sql_type in columns])
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def flight(date: str = "2018-03-10", delay: int | None = 0, **values) -> dict:
    """Build a flight row, by default from the hub and with equal departure and arrival delays."""
    return {
        "flight_date": day(date),
        "carrier": "Q1",
        "flight_number": 1,
        "origin_id": HUB,
        "dest_id": SPOKE,
        "crs_dep_time": 1200,
        "dep_time": 1200,
        "dep_delay_minutes": delay,
        "dep_del15": None if delay is None else int(delay >= 15),
        "arr_delay_minutes": delay,
        **values,
    }


def make_records(rows: Iterable[dict]) -> list[dict]:
    """Add a default record_id and loaded_at to rows that lack them."""
    return [
        {"record_id": i, "loaded_at": LOADED_AT, **row} for i, row in enumerate(rows, 1)
    ]


def flights(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "flights", make_records(rows))


def make_correction(
    correction_id: int, days_after_load: float, delay: int | None = 0, **values
) -> dict:
    """Build a correction record for the default flight."""
    issued_at = LOADED_AT + dt.timedelta(days=days_after_load)
    return {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "withdrawn": False,
        **flight(delay=delay, **values),
    }


def to_csv_line(row: dict) -> str:
    """Serialize a row as a line of a monthly CSV file. Strings in non-text fields are written verbatim."""

    def format_cell(value, kind: FieldKind) -> str:
        if value is None:
            return ""
        if kind is FieldKind.TEXT:
            return '"' + value.replace('"', '""') + '"'
        return (
            f"{value:.2f}"
            if kind is FieldKind.NUMBER and not isinstance(value, str)
            else str(value)
        )

    return "".join(format_cell(row.get(name), kind) + "," for _, name, kind in FIELDS)


def to_csv_text(
    rows: Iterable[dict | str], line_end: str = "\n", header: str = HEADER
) -> str:
    lines = (row if isinstance(row, str) else to_csv_line(row) for row in rows)
    return "".join(line + line_end for line in (header, *lines))


def write_csv(directory: Path, name: str, rows: Iterable[dict | str], **options) -> str:
    """Write a monthly CSV file and return its directory."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(to_csv_text(rows, **options).encode())
    return str(directory)


def zip_bytes(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in {**members, "note.html": "<p>A note</p>"}.items():
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def archives(contents: Iterable[bytes], first_id: int = 1) -> list[dict]:
    return [
        {
            "archive_id": i,
            "file_name": "month_2018_3.zip",
            "fetched_at": LOADED_AT,
            "zip_bytes": content,
        }
        for i, content in enumerate(contents, first_id)
    ]


def read_part_lines(directory: Path | str) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


_AIRPORTS = [HUB] * 4 + [SPOKE] * 2 + [987, 9871, 100417]
_DATES = "2015-03-10 2016-02-29 2016-03-10 2017-03-10 2017-12-31 2018-01-01 2018-03-10 2018-11-20 2018-11-20"
_DATES += " 2018-11-21 2019-03-10 2019-11-20 2020-03-10"
_CLOCK_TIMES = [
    0,
    5,
    30,
    100,
    600,
    630,
    700,
    900,
    901,
    1200,
    2330,
    2359,
    2400,
    2401,
    1275,
    -5,
]
_DELAYS = [-7, 0, 0, 0, 1, 14, 15, 15, 30, 60, 61, 180, 1500, 30_000]


def _generate_edge_case_flight(rng: random.Random) -> dict:
    pick = rng.choice
    date = (
        day(pick(_DATES.split()))
        if rng.random() < 0.6
        else day("2018-06-15") + dt.timedelta(rng.randrange(45))
    )
    row = {
        "flight_date": date,
        "flight_year": pick([date.year] * 9 + [1999]),
        "day_of_week": pick([date.isoweekday()] * 9 + [0]),
        "carrier": pick(["Q1", "Q1", "Q1", "q1", "X1(1)", "", "É1"]),
        "flight_number": rng.randrange(25),
        "tail_number": pick(["N1", "N1", "N2", "n1", " N1", ""]),
        "origin_state": pick(["AA", "BB", " "]),
        "cancellation_code": pick(["A", "B", "C", "D", "a", ""]),
        "cancelled": pick([0] * 8 + [1, 2]),
        "diverted": pick([0] * 5 + [1]),
        "div_reached_dest": pick([0, 1]),
    }
    for side in ("origin", "dest"):
        row |= {
            f"{side}_id": pick(_AIRPORTS),
            f"{side}_market_id": pick([1, 2]),
            f"{side}_code": pick("ABCDEFGHIJ"),
        }
    for side in ("dep", "arr"):
        row |= {
            f"crs_{side}_time": pick(_CLOCK_TIMES),
            f"{side}_time": pick(_CLOCK_TIMES),
            f"{side}_del15": pick([0, 1]),
        }
        row |= {
            f"{side}_delay": pick([*_DELAYS, -45, 2**31 - 1]),
            f"{side}_delay_minutes": pick(_DELAYS),
        }
    for name in (
        "taxi_out",
        "taxi_in",
        "air_time",
        "crs_elapsed_time",
        "actual_elapsed_time",
        "div_arr_delay",
    ):
        row[name] = pick([0, 10, 10, 30])
    for cause in CAUSES:
        row[f"{cause}_delay"] = pick([0, 0, 0, 15, -1, 2**31 - 1])
    for n in DIVERSION_NUMBERS:
        row |= {
            f"div{n}_airport_id": pick([None, None, 987, HUB]),
            f"div{n}_total_gtime": pick([5, 40]),
        }
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _generate_edge_case_line(rng: random.Random) -> str:
    row = _generate_edge_case_flight(rng) | {
        "origin_city": rng.choice(["Town, ST", 'The "Big" One, ST', "Zénø\\", " ", ""])
    }
    if row["flight_date"] and rng.random() < 0.3:
        row["flight_date"] = row["flight_date"].strftime("%Y%m%d")
    if rng.random() < 0.2:
        row |= rng.choice(
            [
                {"flight_date": text}
                for text in ("2018-02-30", "2018-3-10", "20181320", "2018-03-10 ", '""')
            ]
            + [
                {"origin_id": text}
                for text in (
                    "011292",
                    "11292.00",
                    "-11292",
                    " 11292",
                    "9" * 20,
                    "١١٢٩٢",
                )
            ]
            + [
                {"dep_delay_minutes": text}
                for text in ("1e3", "NaN", '"1,204.00"', "+5", '"7"', "12.5")
            ]
            + [{"dep_time": text} for text in ('"0005"', "12:30", "3000000000")]
        )
    line = to_csv_line(row)
    truncated = to_csv_line(row | {"origin_city": None}).rsplit(
        ",", rng.randrange(2, 108)
    )[0]
    return rng.choice(
        [line] * 20
        + [line[:-1], line + '""', line + "x", line + ",,", truncated, "", " ", HEADER]
    )


def _generate_edge_case_archives(rng: random.Random) -> list[dict]:
    def generate_csv(line_end: str = "\n") -> str:
        return to_csv_text([_generate_edge_case_line(rng) for _ in range(60)], line_end)

    valid = zip_bytes({"a.csv": generate_csv()})
    no_csv = zip_bytes({"a.CSV": generate_csv(), "a.csv.txt": generate_csv()})
    uncompressed = zip_bytes({"a.csv": generate_csv()}, zipfile.ZIP_STORED)
    return archives(
        [
            *[valid, no_csv, b""] * 2,
            zip_bytes(
                {
                    "a.csv": generate_csv("\r\n"),
                    "more/b.csv": generate_csv().rstrip("\n"),
                }
            ),
            zip_bytes({"header.csv": to_csv_text([]), "nothing.csv": ""}),
            valid[: len(valid) // 2],
            valid[:200] + bytes(20) + valid[220:],
            uncompressed.replace(b"A note", b"A nope"),
            b"<html>Service unavailable</html>",
        ]
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality rows for every table, so that repeated keys, ties and boundary cases are common."""
    rng = random.Random(seed)
    pick = rng.choice
    timestamps = [
        LOADED_AT + dt.timedelta(days=days, microseconds=us)
        for days in (-400, 0, 30)
        for us in (-1, 0, 1)
    ]
    flight_rows = make_records(
        {**_generate_edge_case_flight(rng), "loaded_at": pick(timestamps)}
        for _ in range(2500)
    )
    corrections = [
        {
            **_generate_edge_case_flight(rng),
            **{
                name: value
                for name, value in pick(flight_rows[:150]).items()
                if name in FLIGHT_KEY and i % 5
            },
            "correction_id": i,
            "issued_at": pick(timestamps),
            "withdrawn": rng.random() < 0.2,
        }
        for i in range(600)
    ]
    files = [
        "a/m_2018_11.csv",
        "b/m_2018_11.csv",
        "a/m_2016_2.csv",
        "x_2018_y/m_2020_3.csv",
        "a/m_2018_03.csv",
    ]
    days = [
        "03-10",
        "11-20",
        "02-29",
        "12-31",
        "01-01",
        "06-20",
        "02-30",
        "3-10",
        "03-10 ",
        "",
        None,
    ]
    separators = [" ", "\t\r\n", "\x0b\x0c", ",", "\xa0"]
    names = [
        "Élan, AA: Élan Field",
        "Elan, AA: 100%_(any)",
        "Town, BB: Town Field",
        " Town ",
        "T",
        None,
    ]
    places = [
        "élan",
        " ÉLAN FIELD ",
        "town, bb: town field",
        "town, bb: town fields",
        "%",
        "_(",
        "t",
        " ",
        "\ttown",
    ]
    return {
        "flights": flight_rows + flight_rows[:60] + [flight_rows[0]] * 300,
        "flight_corrections": corrections + corrections[:40],
        "flight_lines": [
            {
                "file_path": path,
                "line_no": n,
                "line_text": HEADER if n == 1 else _generate_edge_case_line(rng),
            }
            for path in files
            for n in range(1, 250)
        ]
        + [{"file_path": "a/m_2021_1.csv", "line_no": 1, "line_text": HEADER}],
        "flight_archives": _generate_edge_case_archives(rng),
        "forecast_runs": [
            {
                "run_id": i,
                "origin_id": pick([*_AIRPORTS, 5, None]),
                "days_text": pick(separators).join(rng.choices(days[:-1], k=i % 6))
                or None,
            }
            for i in range(40)
        ],
        "trip_requests": [
            {
                "request_id": i,
                "origin_id": pick([HUB, 987, 5, None]),
                "carrier": pick(["Q1", "", "ZZ", None, None]),
                "start_day": pick(days),
                "end_day": pick(days),
                "place_text": pick([*places, None, "town" * 500]),
            }
            for i in range(400)
        ],
        "airport_lookup": [
            {
                "airport_id": pick([HUB, SPOKE, 987, 5, 6, None]),
                "airport_name": pick(names),
            }
            for _ in range(16)
        ],
        "airport_versions": [
            {
                "airport_seq_id": i,
                "airport_id": pick(_AIRPORTS[3:]),
                "valid_from": day(
                    pick(["2016-01-01", "2018-03-10", "2018-03-10", "2018-11-21"])
                ),
                "latitude": pick([51.0, 51.2, 51.9, 95.0, None]),
                "longitude": pick([179.8, -179.9, -179.0, 200.0]),
                "utc_offset_minutes": pick([-420, 0, 720, None]),
            }
            for i in range(30)
        ],
    }
