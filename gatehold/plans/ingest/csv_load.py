"""Load CSV files with headers, writing valid lines to a typed table and quarantining malformed ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.parsing import field_count, parse_value_sql
from gatehold.operators.lineage import stage
from gatehold.schema import FIELD_KINDS, FIELD_NAMES, FIELDS, FieldKind
from gatehold.sources.flight_csv import (
    parse_flights_by_month,
    typed_fields_sql,
    with_field_texts,
)
from gatehold.sources.sinks import MONTH_PARTITION_EXPRS, write_table

# Fields that downstream analyses depend on. A line is valid only if each of these is parseable or empty.
VALIDATED_FIELDS = (
    "flight_date",
    "carrier",
    "origin_id",
    "origin_city",
    "dest_id",
    "dep_time",
    "dep_delay_minutes",
    "dep_del15",
    "arr_delay_minutes",
)

_HEADER_PATTERN = (
    r"^\uFEFF?"
    + ",".join(f'(?:{field.header}|"{field.header}")' for field in FIELDS)
    + r'(?:,|,"")?\z'
)
_LINE_COLUMNS = ("file_path", "line_no", "line_text")


class DamagedInputError(ValueError):
    """Raised for malformed input that the load is not configured to tolerate."""


def _has_all_fields() -> Column:
    # Most lines have a trailing comma, which adds one empty field beyond the schema.
    has_trailing_empty = F.expr(
        """endswith(line_text, ',') OR endswith(line_text, ',""')"""
    )
    return F.col("n_fields").between(
        len(FIELDS), len(FIELDS) + has_trailing_empty.cast("int")
    )


def _is_unparseable_sql(name: str) -> str:
    return f"raw.{name} IS NOT NULL AND {parse_value_sql(f'raw.{name}', FIELD_KINDS[name])} IS NULL"


def _non_text_fields(names: tuple[str, ...]) -> list[str]:
    return [name for name in names if FIELD_KINDS[name] is not FieldKind.TEXT]


def _records(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line_text != ''")


def find_invalid_headers(lines: DataFrame) -> DataFrame:
    """Return the header lines that do not list the 109 expected field names in order."""
    return lines.filter("line_no = 1").filter(
        ~F.col("line_text").rlike(_HEADER_PATTERN)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each record's ``status`` ('ok', 'bad_value' or 'bad_shape') and its parsed ``VALIDATED_FIELDS``."""
    any_unparseable = F.expr(
        " OR ".join(
            f"raw.{n} IS NOT NULL AND {n} IS NULL"
            for n in _non_text_fields(VALIDATED_FIELDS)
        )
    )
    status = (
        F.when(~_has_all_fields(), "bad_shape")
        .when(any_unparseable, "bad_value")
        .otherwise("ok")
    )
    return (
        with_field_texts(_records(lines), VALIDATED_FIELDS)
        .selectExpr("*", *typed_fields_sql(VALIDATED_FIELDS))
        .withColumn("n_fields", field_count("line_text"))
        .withColumn("status", status)
        .selectExpr(*_LINE_COLUMNS, "status", *VALIDATED_FIELDS)
    )


def find_unparseable_values(lines: DataFrame) -> DataFrame:
    """Return the records with an unparseable value in any of the 109 fields, with the first such ``field``."""
    cases = " ".join(
        f"WHEN {_is_unparseable_sql(name)} THEN '{name}'"
        for name in _non_text_fields(FIELD_NAMES)
    )
    return (
        with_field_texts(_records(lines))
        .selectExpr(*_LINE_COLUMNS, f"CASE {cases} END AS field")
        .dropna(subset="field")
    )


def load_lines(
    lines: DataFrame,
    table: str,
    quarantine_path: str,
    strict: bool = False,
    trust_layout: bool = False,
) -> DataFrame:
    """Load numbered CSV lines into a table partitioned by year and month, and return each record's status.

    An invalid header fails the load, since the columns may be misaligned; with ``trust_layout`` the header is
    quarantined instead. ``strict`` also fails on any unparseable value. Both checks run before any write.
    """
    invalid_headers = find_invalid_headers(lines)
    if not trust_layout and (header := invalid_headers.first()):
        raise DamagedInputError(
            f"the header of {header.file_path} is not the expected {len(FIELDS)} fields"
        )
    if strict and (record := find_unparseable_values(lines).first()):
        raise DamagedInputError(
            f"unreadable {record.field} in line {record.line_no} of {record.file_path}"
        )

    validated = stage(validate_lines(lines))
    write_table(
        parse_flights_by_month(validated.filter("status = 'ok'")),
        table,
        list(MONTH_PARTITION_EXPRS),
        arranged=True,
    )
    invalid_lines = validated.filter("status != 'ok'").select(*_LINE_COLUMNS, "status")
    write_table(
        invalid_lines.union(invalid_headers.selectExpr(*_LINE_COLUMNS, "'bad_header'")),
        quarantine_path,
    )
    return validated.drop("line_text")
