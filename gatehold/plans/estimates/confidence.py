"""Confidence intervals for the profile's mean delay, using the Bayesian bootstrap (Rubin, 1981).

Each resample reweights dates rather than flights, because the profile's mean is a mean of daily means and
same-day flights are correlated through weather. Cost therefore scales with airports and dates, not flight volume.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.dates import month_day
from gatehold.functions.measures import named, sum_columns
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint, spread
from gatehold.plans.profile.calendar_day import daily_totals

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of evenly spaced quantiles of daily means per pool, and minimum dates for an airport-level pool.
_SAMPLE_POOL_SIZE = 100
_MIN_AIRPORT_DATES = 30


def _with_sample_pools(profile: DataFrame, daily_means: DataFrame) -> DataFrame:
    """Add each airport's ``pool`` of daily means, using the national pool if they are too few or nearly constant."""
    pool_agg = F.percentile(
        "mean", [(i + 0.5) / _SAMPLE_POOL_SIZE for i in range(_SAMPLE_POOL_SIZE)]
    ).alias("pool")
    # Round to whole minutes so the exact percentile's state is bounded by distinct delays, regardless of airport count.
    national_pool = F.lit(
        daily_means.selectExpr("rint(mean) AS mean").agg(pool_agg).first().pool
    ).cast("array<double>")
    airport_pools = daily_means.groupBy("origin_id").agg(
        pool_agg, *named(n_dates="count(*)")
    )
    has_variation = f"element_at(pool, {_SAMPLE_POOL_SIZE // 10}) < element_at(pool, -{_SAMPLE_POOL_SIZE // 10})"
    airport_pools = airport_pools.filter(
        f"n_dates >= {_MIN_AIRPORT_DATES} AND {has_variation}"
    ).drop("n_dates")
    return profile.join(
        broadcast_if_small(airport_pools), "origin_id", "left"
    ).withColumn("pool", F.coalesce("pool", national_pool))


def _compute_bootstrap_bounds(
    means: pa.Array, pools: pa.Array, level: float, n_resamples: int, seed: int
) -> np.ndarray:
    """Compute each row's lower and upper bounds. A row's n-th date gets the same weights in every batch."""
    lengths = means.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    values = np.zeros(mask.shape)
    values[mask] = means.flatten().to_numpy()
    prior_samples = (
        pools.flatten()
        .to_numpy()
        .reshape(-1, _SAMPLE_POOL_SIZE)[
            :, np.arange(n_resamples) * _SAMPLE_POOL_SIZE // n_resamples
        ]
    )
    prior_weights, *weights = np.random.default_rng(seed).standard_exponential(
        (lengths.max() + 1, n_resamples)
    )
    bootstrap_means = (values @ weights + prior_samples * prior_weights) / (
        mask @ weights + prior_weights
    )
    return np.quantile(bootstrap_means, [(1 - level) / 2, (1 + level) / 2], axis=1)


def delay_mean_confidence(
    flights: DataFrame, level: float = 0.95, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute the profile's ``avg_delay`` with ``ci_low`` and ``ci_high`` bounds per airport and calendar day.

    Resampling a single date, or a few with equal means, would give a zero-width interval. Each resample therefore
    includes a pseudo-observation drawn from observed daily means, whose relative weight shrinks as the number of
    dates grows. With one or two dates the interval is conservative. The bounds are null if the national daily
    means are also constant. The result is independent of partitioning.
    """

    @F.arrow_udf("low double, high double")
    def compute_bounds(means: pa.Array, pools: pa.Array) -> pa.Array:
        low, high = _compute_bootstrap_bounds(means, pools, level, n_resamples, seed)
        return pa.StructArray.from_arrays([low, high], ["low", "high"])

    daily_means = checkpoint(
        daily_totals(flights).withColumn("mean", F.expr("delay_minutes / n_flights"))
    )
    measures = named(
        n_days="count(*)", avg_delay="avg(mean)", means="sort_array(collect_list(mean))"
    )
    profile = _with_sample_pools(
        daily_means.groupBy("origin_id", month_day()).agg(
            *sum_columns("n_flights"), *measures
        ),
        daily_means,
    )
    has_nonzero_width = "bounds.high - bounds.low > 1e-9"
    return (
        spread(profile, ["origin_id", "month_day"])
        .withColumn("bounds", compute_bounds("means", "pool"))
        .selectExpr(
            "* EXCEPT (means, pool, bounds)",
            f"if({has_nonzero_width}, least(bounds.low, avg_delay), NULL) AS ci_low",
            f"if({has_nonzero_width}, greatest(bounds.high, avg_delay), NULL) AS ci_high",
        )
    )
