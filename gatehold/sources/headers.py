"""Resolve CSV fields by name using each file's header.

Lines from files with a non-standard layout are rewritten to the standard one, so a single positional parser
can handle every file. Files already in the standard layout pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.functions.parsing import split_raw_fields
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint
from gatehold.schema import FIELDS
from gatehold.session import session_settings

_HEADERS = {field.name: field.header for field in FIELDS}
_DATE_HEADER = _HEADERS["flight_date"]

# Give each file its own task: the open cost fills a whole partition, and partitions are never coalesced.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class MissingFieldsError(ValueError):
    """Raised when a file's header is missing a required field."""


def get_file_layouts(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the ordered header ``names`` and missing required or date columns (``lacks``) per ``file_path``.

    ``lines`` must come directly from a file scan, with ``split`` holding the start offset of each line's split.
    """
    # Keep the text of header candidates only, so each file's data lines aggregate into a single row.
    is_header_candidate = f"""contains(line_text, '{_DATE_HEADER}') OR line_text NOT RLIKE '(^|,)"?[0-9]'"""
    headers = (
        lines.selectExpr("*", "monotonically_increasing_id() AS place")
        .filter("split = 0 AND line_text != ''")
        .groupBy("file_path", *named(text=f"if({is_header_candidate}, line_text, '')"))
        .agg(*named(place="min(place)"))
        .groupBy("file_path")
        .agg(*named(header="min_by(text, place)"))
    )
    header_names = F.transform(
        split_raw_fields(F.col("header")), lambda name: F.btrim(name, F.lit('\ufeff "'))
    )
    required_headers = F.lit(
        [_HEADERS[name] for name in ("flight_date", *required_columns)]
    )
    layouts = headers.select("file_path", header_names.alias("names"))
    return checkpoint(
        layouts.withColumn("lacks", F.array_except(required_headers, "names"))
    )


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without reading the rest."""
    spark = df.sparkSession
    # Spark plans limit() as a LocalLimit under a GlobalLimit, and has no API for a LocalLimit alone.
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def peek_layouts(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Run ``get_file_layouts`` on a file scan, reading each file only up to its header.

    Not suitable for streaming micro-batches, whose files are already assigned to tasks.
    """
    with session_settings(lines.sparkSession, _TASK_PER_FILE_CONF):
        return get_file_layouts(
            _first_row_per_partition(lines.filter("line_text != ''")), required_columns
        )


def require_fields(layouts: DataFrame) -> DataFrame:
    """Return ``layouts`` unchanged, or raise ``MissingFieldsError`` for the first file missing a required field."""
    if invalid_file := layouts.filter("size(lacks) > 0").orderBy("file_path").first():
        raise MissingFieldsError(
            f"the header of {invalid_file.file_path} lacks {', '.join(invalid_file.lacks)}"
        )
    return layouts


def normalise_line() -> Column:
    """Reorder ``line_text`` to the standard layout using ``places``, each field's source index (-1 if missing).

    A null ``places`` means the line is already in the standard layout.
    """
    wrapped_fields = F.array(split_raw_fields(F.col("line_text")))
    reordered = F.transform(
        wrapped_fields,
        lambda fields: F.array_join(
            F.transform("places", lambda i: F.get(fields, i)), ",", ""
        ),
    )[0]
    return F.when(F.col("places").isNull(), F.col("line_text")).otherwise(reordered)


def normalise_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return records (``file_path``, ``line_text``) in the standard layout, skipping files missing required fields."""
    records = lines.filter(
        f"line_text != '' AND NOT contains(line_text, '{_DATE_HEADER}')"
    ).drop("split")
    standard_headers = F.lit(list(_HEADERS.values()))
    nonstandard = layouts.filter(F.slice("names", 1, len(FIELDS)) != standard_headers)
    if nonstandard.isEmpty():
        return records
    field_indices = F.transform(
        standard_headers, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    nonstandard = broadcast_if_small(
        nonstandard.select("file_path", "lacks", field_indices.alias("places"))
    )
    line = normalise_line().alias("line_text")
    return (
        records.join(nonstandard, "file_path", "left")
        .filter("lacks IS NULL OR size(lacks) = 0")
        .select("file_path", line)
    )
