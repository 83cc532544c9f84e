"""Number formatting for text reports, and whitespace tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(number: str) -> Column:
    """Format a number to two decimal places, rounding half up.

    The epsilon keeps the output deterministic for a mean on a rounding boundary, which would otherwise
    depend on Spark's floating-point summation order.
    """
    return F.expr(f"string(cast(double({number}) + 1e-9 AS decimal(38, 2)))")


def format_outliers(values: str) -> Column:
    """Format an array of delays as ``30.0 120.0``; an empty array yields an empty string."""
    return F.expr(
        f"array_join(transform({values}, v -> format_string('%.1f', v)), ' ')"
    )


def tokens(text: str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")
