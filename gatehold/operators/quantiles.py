"""Exact quantiles and box plots from value counts.

A group is first reduced to one row per distinct value, so a hub with billions of flights is a few thousand
rows by the time anything is sorted. The quantile ``p`` of ``n`` values is the one at zero-based position
``floor(n * p)`` and is never interpolated: 1, 2, 3, 4 has the quartiles 2, 3 and 4.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.schema import VARIANTS

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
WHISKER = 1.5
BOX_MEASURES = (
    "min_delay",
    "max_delay",
    "median",
    "q1",
    "q3",
    "avg_delay",
    "n_flights",
    "upper_fence",
)

# Flights left out of a variant stay with a count of 0, so that a group without delays keeps its row.
_VARIANT_COUNTS = {"all": "n", "delayed": "if(value > 0, n, 0)"}


def value_counts(
    rows: DataFrame, keys: Sequence[Column | str], value: str = "dep_delay_minutes"
) -> DataFrame:
    """Count rows (``n``) per group and ``value``."""
    return rows.groupBy(*keys, *named(value=value)).agg(*named(n="count(*)"))


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Place value counts in ascending order: ``n_upto`` of the group's ``n_total`` values are no larger."""
    ascending = Window.partitionBy(*keys).orderBy("value")
    n = F.sum("n")
    return counts.withColumns(
        {
            "n_upto": n.over(
                ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "n_total": n.over(
                ascending.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def order_statistic(p: Fraction) -> Column:
    """Aggregate a group of ``sorted_delays`` into its quantile ``p``, for ``0 <= p < 1``."""
    return F.expr(
        f"min(CASE WHEN n_upto > n_total * {p.numerator} DIV {p.denominator} THEN value END)"
    )


def values_above(bound: str) -> Column:
    """Aggregate value counts into the ascending array of values strictly above a bound, repeats kept."""
    runs = (
        f"sort_array(collect_list(CASE WHEN value > {bound} THEN struct(value, n) END))"
    )
    return F.expr(
        f"flatten(transform({runs}, run -> array_repeat(run.value, int(run.n))))"
    )


def upper_fence(whisker: float = WHISKER) -> Column:
    """Tukey's threshold for high outliers, from the columns ``q1`` and ``q3``."""
    return F.expr(f"q3 + {whisker}D * (double(q3) - q1)")


def basic_stats() -> list[Column]:
    """Aggregate value counts into their minimum, maximum, mean and number."""
    return named(
        min_delay="min(CASE WHEN n > 0 THEN value END)",
        max_delay="max(CASE WHEN n > 0 THEN value END)",
        avg_delay="try_divide(sum(value * n), sum(n))",
        n_flights="sum(n)",
    )


def quartiles(
    counts: DataFrame, keys: Sequence[str], whisker: float = WHISKER
) -> DataFrame:
    """One row per group of value counts, with ``q1``, ``median``, ``q3`` and ``upper_fence``."""
    return (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*(order_statistic(p).alias(name) for name, p in QUARTILES.items()))
        .withColumn("upper_fence", upper_fence(whisker))
    )


def with_quartiles(
    counts: DataFrame, keys: Sequence[str], whisker: float = WHISKER
) -> DataFrame:
    """Add its group's ``q1``, ``median``, ``q3`` and ``upper_fence`` to every row of value counts."""
    group = Window.partitionBy(*keys)
    return (
        with_cumulative_counts(counts, keys)
        .withColumns(
            {name: order_statistic(p).over(group) for name, p in QUARTILES.items()}
        )
        .withColumn("upper_fence", upper_fence(whisker))
    )


def box_summary(
    counts: DataFrame,
    keys: Sequence[str],
    variants: Sequence[str] = VARIANTS,
    whisker: float = WHISKER,
) -> DataFrame:
    """One box plot per group of value counts and variant, with ``n_outliers`` and the ``outliers`` themselves.

    The ``delayed`` variant covers positive values only; a group that has none gets a row of zeros. There is
    no lower fence. Dropping ``outliers`` from the result also drops the work of listing them.
    """
    per_variant = ", ".join(
        f"'{variant}', {_VARIANT_COUNTS[variant]}" for variant in variants
    )
    weighted = counts.selectExpr(
        *keys,
        "double(value) AS value",
        f"stack({len(variants)}, {per_variant}) AS (variant, n)",
    )
    group = [*keys, "variant"]
    return (
        with_quartiles(weighted, group, whisker)
        .groupBy(*group)
        .agg(
            *basic_stats(),
            *named(**{name: f"max({name})" for name in (*QUARTILES, "upper_fence")}),
            *named(n_outliers="sum(if(value > upper_fence, n, 0))"),
            values_above("upper_fence").alias("outliers"),
        )
        .selectExpr(
            *group,
            *(f"coalesce({name}, 0) AS {name}" for name in BOX_MEASURES),
            "n_outliers",
            "outliers",
        )
    )
