"""Strict parsers for CSV text. Spark's casts alone would also accept ``1e3``, `` 12`` or ``2018-3``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehold.schema import FieldKind

_DIGITS = r"^[0-9]+\z"
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DASHED_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^(?!0000)[0-9]{8}\z"

# Matches from a field's opening quote to its closing quote, or to the end of a truncated line.
_QUOTED_TEXT = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"?'
_FIELD = f"(?:{_QUOTED_TEXT})?+[^,]*+"
_PARSER_FIELD_LIMIT = 20_480
_FEW_FIELDS = 16


def parse_value_sql(text: str, kind: FieldKind, signed: bool = False) -> str:
    """Build a SQL expression that casts a raw field to its type, or returns null if it is malformed.

    Ids and clock times must contain only digits; ``signed`` also allows a leading minus sign.
    Returns SQL rather than a Column so that all 109 fields can be sent to the JVM in one call.
    """
    if kind is FieldKind.TEXT:
        return text
    if kind is FieldKind.DATE:
        iso_date_sql = (
            f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), right({text}, 2))"
        )
        return (
            f"try_cast(CASE WHEN {text} RLIKE r'{_DASHED_DATE}' THEN {text}"
            f" WHEN {text} RLIKE r'{_COMPACT_DATE}' THEN {iso_date_sql} END AS date)"
        )
    pattern = _DECIMAL if kind is FieldKind.NUMBER else _INTEGER if signed else _DIGITS
    # Fast path: digit-only values match every pattern and are several times faster to check without a regex.
    is_valid_sql = (
        f"trim(LEADING '0123456789' FROM {text}) = '' OR {text} RLIKE r'{pattern}'"
    )
    return f"CASE WHEN {text} IS NOT NULL AND ({is_valid_sql}) THEN try_cast({text} AS {kind.value}) END"


def field_count(line: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    unquoted = F.regexp_replace(line, _QUOTED_TEXT, "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes. A field with an unterminated quote is dropped."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1)


def split_fields(line: str, field_names: Sequence[str]) -> Column:
    """Parse a CSV line's leading fields into a struct of unquoted strings; empty and missing fields are null."""
    # A single line over Spark's CSV column limit would fail the job, so drop the extra fields first.
    truncated_line = F.regexp_extract(
        line, f"^(?:{_FIELD},?+){{0,{len(field_names)}}}", 0
    )
    parser_input = F.when(
        F.octet_length(line) < _PARSER_FIELD_LIMIT, F.col(line)
    ).otherwise(truncated_line)
    if 1 < len(field_names) <= _FEW_FIELDS:
        # The parser scans the whole line. Truncating on commas is safe as long as the prefix has no quotes.
        prefix = F.substring_index(line, ",", len(field_names))
        parser_input = F.when(prefix.contains('"'), parser_input).otherwise(prefix)
    return F.from_csv(
        parser_input,
        ", ".join(f"{name} string" for name in field_names),
        {"escape": '"'},
    )
