"""Count possible and missed same-airline connections without a self-join on flights.

Each flight produces a departure event at its origin and an arrival event at its destination, each with a
``planned`` and an ``actual`` minute. Arrival times include the minimum layover. An arrival connects to the
departures planned within ``span`` minutes from its planned time, and misses those whose actual time is before
its own. Connections are counted with a sliding window sum. Misses are counted by splitting the span into
aligned time buckets (tiles) and taking a running sum, ordered by actual time, within each tile.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.clock import hhmm_to_minutes, is_valid_hhmm
from gatehold.functions.measures import named, percent
from gatehold.operators.filters import filter_complete_rows, deduplicate_records
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint, checkpoint_with_metrics
from gatehold.operators.sizing import task_count, task_rows
from gatehold.schema import ROUTE
from gatehold.session import session_settings

MIN_LAYOVER = 30
MAX_LAYOVER = 180

# Tile widths in minutes, each a multiple of the next.
_TILE_WIDTHS = (25, 5, 1)

# Connections never span dates or carriers, so it is safe to partition by this key.
_AIRLINE_DAY_KEY = ("flight_date", "carrier")
_REQUIRED_COLUMNS = (
    *_AIRLINE_DAY_KEY,
    *ROUTE,
    "dep_delay",
    "arr_delay",
    "crs_dep_time",
    "crs_arr_time",
)

# Each event belongs to two groups (banks): one with far_end null for the overall count, and one per far_end
# to subtract connections that return to the inbound flight's origin.
_BANK_KEY = (*_AIRLINE_DAY_KEY, "airport_id", "far_end")
_EVENT_COLUMNS = (*_BANK_KEY, "departs", "planned", "actual")
_EVENTS_PER_FLIGHT = 4
_TILE_KEY = ("bank_hash", *_BANK_KEY, "start", "width")


def _build_events(records: DataFrame, min_layover: int) -> DataFrame:
    """Unpivot each record into departure and same-day arrival events, emitting each for both of its banks."""
    events_expr = """stack(2,
        true, origin_id, dest_id, leaves, leaves + dep_delay,
        false, dest_id, origin_id, ready, ready + arr_delay) AS (departs, airport_id, far_end, planned, actual)"""
    return (
        records.withColumn("leaves", hhmm_to_minutes("crs_dep_time"))
        .withColumn("ready", hhmm_to_minutes("crs_arr_time") + min_layover)
        .selectExpr("*", events_expr)
        .filter("departs OR crs_arr_time >= crs_dep_time")
        .withColumn("far_end", F.expr("explode(array(NULL, far_end))"))
        .select(*_EVENT_COLUMNS)
    )


def _with_connection_candidates(events: DataFrame, span: int) -> DataFrame:
    """Add each arrival's onward flight count and flag events that could be part of a missed connection."""
    # Lead with a hash to speed up the sort: comparisons are fastest on the first column, and the hash has
    # much higher cardinality than the date.
    events = events.withColumn("bank_hash", F.xxhash64(*_BANK_KEY))
    planned_window = Window.partitionBy("bank_hash", *_BANK_KEY).orderBy("planned")
    onward_window = planned_window.rangeBetween(0, span - 1)
    return events.withColumns(
        {
            "n_onward": F.expr("sum(if(departs, n, 0))").over(onward_window),
            "earliest_departure": F.expr("min(if(departs, actual, NULL))").over(
                onward_window
            ),
            "latest_arrival": F.expr("max(if(departs, NULL, actual))").over(
                planned_window
            ),
        }
    ).withColumn(
        "at_risk",
        F.expr("if(departs, actual < latest_arrival, earliest_departure < actual)"),
    )


def _split_into_tiles(start: int, end: int) -> Iterator[dict[str, int]]:
    while start < end:
        width = next(
            width
            for width in _TILE_WIDTHS
            if start % width == 0 and start + width <= end
        )
        yield {"start": start, "width": width}
        start += width


def _event_tiles(span: int) -> Column:
    """Return the tiles containing a departure or covering an arrival's span; starts are relative to the widest tile."""
    period = _TILE_WIDTHS[0]
    dep_tiles = [
        [{"start": m - m % width, "width": width} for width in _TILE_WIDTHS]
        for m in range(period)
    ]
    arr_tiles = [list(_split_into_tiles(m, m + span)) for m in range(period)]
    lookup = F.from_json(
        F.lit(json.dumps([arr_tiles, dep_tiles])),
        "array<array<array<struct<start int, width int>>>>",
    )
    return lookup[F.col("departs").cast("int")][F.expr(f"int(planned % {period})")]


def _explode_into_tiles(events: DataFrame, span: int) -> DataFrame:
    """Explode at-risk events into one row per tile, keeping a single row for other arrivals with onward flights."""
    return (
        _with_connection_candidates(events, span)
        .filter("if(departs, at_risk, n_onward > 0)")
        .select(
            "*",
            F.posexplode_outer(F.when(F.col("at_risk"), _event_tiles(span))).alias(
                "tile_no", "tile"
            ),
        )
        .selectExpr(
            "*",
            f"planned - planned % {_TILE_WIDTHS[0]} + tile.start AS start",
            "tile.width",
        )
    )


def _compute_partial_counts(tiled_events: DataFrame) -> DataFrame:
    """Compute each arrival tile's contribution to the connection counts for its airport and airline."""
    # Arrivals sort first on ties, so a departure in the same minute does not count as missed.
    window = (
        Window.partitionBy(*_TILE_KEY)
        .orderBy("actual", "departs")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sign = "if(far_end IS NULL, 1, -1)"
    return (
        tiled_events.withColumn("n_gone", F.expr("sum(if(departs, n, 0))").over(window))
        .filter("NOT departs")
        .selectExpr(
            "airport_id",
            "carrier",
            f"{sign} * n * if(tile_no > 0, 0, n_onward) AS n_connections",
            f"{sign} * n * n_gone AS n_missed",
        )
    )


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    sums = named(n_connections="sum(n_connections)", n_missed="sum(n_missed)")
    return partial_counts.groupBy("airport_id", "carrier").agg(*sums)


def _count_unskewed_days(
    flights: DataFrame, day_sizes: DataFrame, min_layover: int, span: int
) -> DataFrame:
    """Compute partial counts for airline-days that fit in one task.

    Every step groups within an airline-day, so events are never shuffled.
    """
    n_tasks = task_count(day_sizes, "n_flights")
    records = deduplicate_records(
        flights.repartition(n_tasks, *_AIRLINE_DAY_KEY), _REQUIRED_COLUMNS
    )
    events = _build_events(
        records.repartition(_EVENTS_PER_FLIGHT * n_tasks, *_AIRLINE_DAY_KEY),
        min_layover,
    )
    return _compute_partial_counts(
        _explode_into_tiles(events.withColumn("n", F.lit(1)), span)
    )


def _count_skewed_days(
    flights: DataFrame, day_sizes: DataFrame, min_layover: int, span: int
) -> DataFrame:
    """Compute totals for airline-days too large for one task, partitioning by bank and then by tile."""
    # Pre-aggregating identical events bounds a bank's size by its distinct times rather than its flight count.
    events = (
        _build_events(deduplicate_records(flights, _REQUIRED_COLUMNS), min_layover)
        .groupBy(*_EVENT_COLUMNS)
        .agg(*named(n="count(*)"))
    )
    # Size the shuffles through config rather than repartition() to preserve map-side aggregation.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            _EVENTS_PER_FLIGHT * task_count(day_sizes, "n_flights")
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(flights.sparkSession, shuffle_conf):
        return checkpoint(
            _sum_partial_counts(
                _compute_partial_counts(
                    _explode_into_tiles(events, span).repartition(*_TILE_KEY)
                )
            )
        )


def missed_connections(
    flights: DataFrame, min_layover: int = MIN_LAYOVER, max_layover: int = MAX_LAYOVER
) -> DataFrame:
    """Count possible and missed same-day connections per airport and airline.

    A connection is missed when its actual layover is below ``min_layover``. Flights are first counted per
    airline-day so that the number of tasks, rather than their size, grows with the input.
    """
    day_key = list(_AIRLINE_DAY_KEY)
    span = max_layover - min_layover + 1
    valid_flights = filter_complete_rows(flights, _REQUIRED_COLUMNS).filter(
        is_valid_hhmm("crs_dep_time") & is_valid_hhmm("crs_arr_time")
    )
    fits_in_task = (
        f"{_EVENTS_PER_FLIGHT} * n_flights <= {task_rows(flights.sparkSession):d}"
    )
    day_sizes = (
        filter_complete_rows(flights, day_key)
        .groupBy(*day_key)
        .agg(*named(n_flights="count(*)"))
    )
    day_sizes, metrics = checkpoint_with_metrics(
        day_sizes, n_crowded=f"count_if(NOT {fits_in_task})"
    )
    if metrics["n_crowded"]:
        skewed_days = broadcast_if_small(day_sizes.filter(f"NOT {fits_in_task}"))
        counts = _count_unskewed_days(
            valid_flights.join(skewed_days, day_key, "left_anti"),
            day_sizes.filter(fits_in_task),
            min_layover,
            span,
        )
        counts = counts.unionByName(
            _count_skewed_days(
                valid_flights.join(skewed_days, day_key, "left_semi"),
                skewed_days,
                min_layover,
                span,
            )
        )
    else:
        counts = _count_unskewed_days(valid_flights, day_sizes, min_layover, span)
    return (
        _sum_partial_counts(counts)
        .filter("n_connections > 0")
        .withColumn("pct_missed", percent("n_missed", "n_connections"))
    )
