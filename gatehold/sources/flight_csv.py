"""Read monthly CSV files as raw lines (``file_path``, ``line_text``) and parse them into typed flights.

Separating reading from parsing lets files, streams, extracted archives and the ``flight_lines`` table share
one parser, and preserves the raw text for quarantine. The parser is positional and expects the standard
layout, so the file readers first reorder each line's fields based on its file's header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.functions.parsing import split_fields, parse_value_sql
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import stage
from gatehold.schema import FIELD_KINDS, FIELD_NAMES
from gatehold.sources.headers import get_file_layouts, require_fields, normalise_records
from gatehold.sources.sinks import (
    MONTH_PARTITION_EXPRS,
    rebalance_by_partition,
    with_partition_columns,
)
from gatehold.sources.tables import STREAM_OPTIONS

_LINE_COLUMNS = (
    "_metadata.file_path AS file_path",
    "_metadata.file_block_start AS split",
    "value AS line_text",
)


def _file_options(year: int | None = None) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.csv" if year is None else f"*_{year:d}_*.csv",
    }


def scan_lines(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read raw CSV lines from a directory or glob, along with their file path and split offset."""
    return (
        spark.read.options(**_file_options(year)).text(path).selectExpr(*_LINE_COLUMNS)
    )


def _scan_nonempty_lines(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    lines = scan_lines(spark, path, year)
    # Fail fast to avoid overwriting a valid report with an empty one.
    if lines.isEmpty():
        raise FileNotFoundError(
            f"no {_file_options(year)['pathGlobFilter']} file with any line under {path}"
        )
    return lines


def align_by_header(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Convert scanned lines to records in the standard layout. Raise if a file is missing a required column."""
    return normalise_records(
        lines, require_fields(get_file_layouts(lines, required_columns))
    )


def read_lines(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    year: int | None = None,
) -> DataFrame:
    """Read a CSV directory or glob and apply ``align_by_header``. If ``year`` is set, open only that year's files."""
    return align_by_header(_scan_nonempty_lines(spark, path, year), required_columns)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw lines from new CSV files, with the same columns as ``scan_lines``."""
    reader = spark.readStream.options(**_file_options(), **STREAM_OPTIONS)
    return reader.text(path).selectExpr(*_LINE_COLUMNS)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines with a 1-based ``line_no`` within each file.

    Large files are still read in parallel, with each split's offset derived from cumulative line counts. The
    lines are staged first because a second scan could produce different splits if the cluster is resized.
    """
    lines = stage(
        _scan_nonempty_lines(spark, path).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_path", "split")
        .agg(*named(n_lines="count(*)", last_id="max(row_id)"))
        .select("file_path", "split", (last_line_no - F.col("last_id")).alias("shift"))
    )
    lines_with_offsets = lines.join(broadcast_if_small(offsets), ["file_path", "split"])
    return lines_with_offsets.selectExpr(
        "file_path", "row_id + shift AS line_no", "line_text"
    )


def filter_lines_by_year(lines: DataFrame, year: int) -> DataFrame:
    """Keep lines whose file name contains ``_<year>_``, ignoring matches in directory names."""
    year_literal = f"'_{year:d}_'"
    return lines.filter(
        f"contains(file_path, {year_literal}) AND contains(substring_index(file_path, '/', -1), {year_literal})"
    )


def prefilter_lines_by_airports(lines: DataFrame, *airport_ids: int) -> DataFrame:
    """Keep lines that contain every airport ID as a substring, to avoid parsing lines that cannot match."""
    return lines.filter(
        " AND ".join(
            f"contains(line_text, '{airport_id:d}')" for airport_id in airport_ids
        )
    )


def with_field_texts(
    lines: DataFrame, columns: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Add a ``raw`` struct with the unquoted text of every field up to the rightmost one in ``columns``."""
    n_fields = max(map(FIELD_NAMES.index, columns)) + 1
    # The generator blocks predicate pushdown through the projection, which would re-parse the line per field.
    return lines.withColumn(
        "raw", F.explode(F.array(split_fields("line_text", FIELD_NAMES[:n_fields])))
    )


def typed_fields_sql(columns: Sequence[str], signed: bool = False) -> list[str]:
    """Build SQL expressions that parse each column from the ``raw`` struct."""
    return [
        f"{parse_value_sql(f'raw.{name}', FIELD_KINDS[name], signed)} AS {name}"
        for name in columns
    ]


def parse_flights(
    lines: DataFrame,
    columns: Sequence[str] = FIELD_NAMES,
    keep: Sequence[str] = (),
    signed: bool = False,
) -> DataFrame:
    """Parse lines into typed columns, preceded by the pass-through columns in ``keep``.

    Empty, missing and malformed fields become null, so header rows have no date and are excluded from analyses.
    """
    field_exprs = typed_fields_sql(columns, signed)
    if len(columns) < len(FIELD_NAMES):
        # All selected columns will be used, so wrap them in a generator to stop filters from parsing them twice.
        field_exprs = [f"inline(array(struct({', '.join(field_exprs)})))"]
    return with_field_texts(lines, columns).selectExpr(*keep, *field_exprs)


def parse_flights_by_month(
    lines: DataFrame, keep: Sequence[str] = (), signed: bool = False
) -> DataFrame:
    """Rebalance lines by year and month for writing, then parse all fields. Requires a known ``flight_date``.

    The shuffle runs before parsing because the raw text is less than half the size of the parsed rows.
    """
    partition_by = list(MONTH_PARTITION_EXPRS)
    rebalanced = rebalance_by_partition(
        with_partition_columns(lines, MONTH_PARTITION_EXPRS).select(
            *keep, *partition_by, "line_text"
        ),
        partition_by,
    )
    return parse_flights(rebalanced, keep=[*keep, *partition_by], signed=signed)


def read_flights(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Read typed flights from a directory or glob of CSV files with headers, optionally only one year's files.

    Every file must contain ``columns``. If none are given, all 109 are read and missing ones are null.
    """
    return parse_flights(
        read_lines(spark, path, columns or (), year), columns or FIELD_NAMES
    )
