"""Shared aggregate expressions for departure delays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def delay_totals() -> list[Column]:
    """Return the aggregates ``n_flights``, ``n_delayed`` (delay > 0) and ``delay_minutes`` (sum of those delays)."""
    return named(
        n_flights="count(*)",
        n_delayed="count_if(dep_delay_minutes > 0)",
        delay_minutes="sum(greatest(dep_delay_minutes, 0))",
    )


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column under its original name, for merging partial aggregates."""
    return named(**{name: f"sum({name})" for name in column_names})


def percent(numerator: str, denominator: str) -> Column:
    """Compute a percentage from two counts. Dividing last gives equal ratios identical doubles, so their ranks tie."""
    return F.expr(f"100D * {numerator} / {denominator}")
