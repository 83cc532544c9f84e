"""Load CSV extracts with varying column sets and order, mapping columns by each file's header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.operators.filters import all_known
from gatehold.schema import parsed_schema
from gatehold.session import session_settings
from gatehold.sources.files import glob_escape
from gatehold.sources.flight_csv import (
    scan_lines,
    parse_flights_by_month,
    parse_flights,
)
from gatehold.sources.headers import peek_layouts, require_fields, normalise_records
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS, write_table

# All fields read by the profile, box plots and forecasts.
REQUIRED_FIELDS = (
    "flight_date",
    "origin_id",
    "dest_id",
    "dep_time",
    "dep_delay_minutes",
    "dep_del15",
    "arr_delay_minutes",
)

# Keep partitions small: the writer sorts each task's parsed rows, which are about 20x the size of the shuffled text.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def load_extracts(
    spark: SparkSession,
    input_dir: str,
    table: str,
    report_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load a directory of CSV files into a typed table partitioned by year and month, and return a per-file summary.

    Fields missing from a file are null. A file missing any of the ``REQUIRED_FIELDS`` is rejected entirely,
    or with ``strict`` fails the load before any write. ``report_dir/fields`` lists every header name with
    its zero-based position, and ``report_dir/refused`` lists the rejected files with their missing fields.

    Extracts come from typed tables, so negative ids and clock times are loaded unchanged for the audit to flag.
    """
    lines = scan_lines(spark, input_dir)
    layouts = peek_layouts(lines, REQUIRED_FIELDS)
    records = normalise_records(lines, require_fields(layouts) if strict else layouts)
    dated_records = parse_flights(records, ["flight_date"], keep=records.columns)
    with session_settings(spark, _SMALL_PARTITION_CONF):
        write_table(
            parse_flights_by_month(dated_records, keep=["file_path"], signed=True),
            table,
            list(MONTH_PARTITION_EXPRS),
            arranged=True,
        )
    fields = layouts.select(
        "file_path", F.posexplode("names").alias("position", "name")
    ).filter("name != ''")
    write_table(fields, f"{report_dir}/fields")
    write_table(
        layouts.filter("size(lacks) > 0").select("file_path", "lacks"),
        f"{report_dir}/refused",
    )

    totals = {
        "n_records": "count(*)",
        "n_complete": f"count_if({all_known(REQUIRED_FIELDS)})",
        "dep_minutes": "sum(dep_delay_minutes)",
        "arr_minutes": "sum(arr_delay_minutes)",
    }
    loaded = spark.read.schema(
        f"file_path string, {parsed_schema(REQUIRED_FIELDS)}"
    ).parquet(glob_escape(table))
    files = layouts.selectExpr(
        "file_path",
        "size(array_remove(names, '')) AS n_fields",
        "int(nullif(array_position(names, 'DepDelayMinutes'), 0) - 1) AS delay_position",
        "if(size(lacks) > 0, 'refused', 'loaded') AS status",
    )
    return files.join(
        loaded.groupBy("file_path").agg(*named(**totals)), "file_path", "left"
    ).fillna(0, list(totals))
