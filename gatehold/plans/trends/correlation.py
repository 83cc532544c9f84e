"""Correlation of daily delay between airports.

A self-join of the daily table would produce a row for every date and airport pair. Instead, the
correlation matrix is split into tiles: airports are hash-partitioned into blocks, and one task computes
one pair of blocks from their time series. Only the result has a row per pair.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gatehold.functions.measures import named
from gatehold.operators.lineage import checkpoint_with_metrics
from gatehold.plans.trends.daily import daily_departures

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COMMON_DAYS = 30
AIRPORTS_PER_BLOCK = 64

_PAIR_COLUMNS = {
    "airport_a": "bigint",
    "airport_b": "bigint",
    "n_days": "bigint",
    "correlation": "double",
}


def airport_delay_correlation(
    flights: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    airports_per_block: int = AIRPORTS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation of daily mean delays for each airport pair over their common dates.

    The correlation is null if either series is constant on those dates.
    """
    series, metrics = checkpoint_with_metrics(
        daily_departures(flights)
        .groupBy("origin_id")
        .agg(
            *named(
                days="sort_array(collect_list(struct(unix_date(flight_date) AS day, avg_delay)))"
            )
        )
        .where(f"size(days) >= {min_days:d}")
        .selectExpr("origin_id", "days.day AS days", "days.avg_delay AS delays"),
        n_airports="count(*)",
    )
    n_blocks = metrics["n_airports"] // airports_per_block + 1
    tile_keys = ["row_block", "column_block"]
    return (
        series.selectExpr(
            "*",
            f"pmod(hash(origin_id), {n_blocks}) AS block",
            f"explode(sequence(0, {n_blocks - 1})) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS row_block",
            "greatest(block, partner) AS column_block",
        )
        .repartition(n_blocks * n_blocks, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(
            lambda airports: _correlate_tile(airports, min_days),
            ", ".join(map(" ".join, _PAIR_COLUMNS.items())),
        )
    )


def _correlate_tile(airports: pd.DataFrame, min_days: int) -> pd.DataFrame:
    ids = airports["origin_id"].to_numpy()
    all_days = np.unique(np.concatenate(airports["days"].to_list()))
    delays = np.full((len(ids), len(all_days)), np.nan)
    for row, days, values in zip(delays, airports["days"], airports["delays"]):
        row[np.searchsorted(all_days, days)] = values

    in_row_block = (airports["block"] == airports["row_block"]).to_numpy()
    in_column_block = (airports["block"] == airports["column_block"]).to_numpy()
    pairs = []
    for i in np.flatnonzero(in_row_block):
        # Diagonal tiles have every airport on both axes, so compare IDs to emit each pair only once.
        other_indices = np.flatnonzero(
            in_column_block & (~in_row_block | (ids > ids[i]))
        )
        observed_mask = ~np.isnan(delays[i])
        other_delays = delays[np.ix_(other_indices, observed_mask)]
        n_days = np.count_nonzero(~np.isnan(other_delays), axis=1)
        has_min_days = n_days >= max(min_days, 1)
        other_ids = ids[other_indices[has_min_days]]
        correlations = _pearson(delays[i, observed_mask], other_delays[has_min_days])
        pairs.extend(
            zip(
                np.minimum(other_ids, ids[i]),
                np.maximum(other_ids, ids[i]),
                n_days[has_min_days],
                correlations,
            )
        )
    return pd.DataFrame(pairs, columns=list(_PAIR_COLUMNS))


def _pearson(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate a series with each row of ``others``, over the positions where that row is not NaN."""
    x, y = (
        _mean_centre_rows(values)
        for values in (np.where(np.isnan(others), np.nan, series), others)
    )
    with np.errstate(invalid="ignore"):
        return np.clip(
            (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
            -1,
            1,
        )


def _mean_centre_rows(rows: np.ndarray) -> np.ndarray:
    # Subtract the minimum first so constant rows become exactly zero; the mean alone can leave rounding error.
    rows = rows - np.nanmin(rows, axis=1, keepdims=True)
    return np.nan_to_num(rows - np.nanmean(rows, axis=1, keepdims=True))
