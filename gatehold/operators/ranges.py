"""A range join whose cost scales with input plus output size, regardless of key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.operators.lineage import checkpoint
from gatehold.operators.sequences import running_count, scan, split_hot_groups

# Tie-break order for events at the same position, which makes both range bounds inclusive.
_OPENS, _POINT, _CLOSES = range(3)


def range_join(ranges: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ranges to points on equal, non-null keys where ``at`` is between ``low`` and ``high``, inclusive.

    The ``range`` and ``point`` columns must uniquely identify ranges and points; the result has those two
    columns. One sorted sweep numbers each key's points and finds the numbers that each range covers. An
    equi-join on key and number then avoids both hot keys and false-positive candidates.
    """
    endpoints_expr = f"stack(2, low, {_OPENS}, high, {_CLOSES}) AS (at, event)"
    bounds = ranges.filter("low <= high").selectExpr(*keys, "range", endpoints_expr)
    events = bounds.unionByName(
        points.selectExpr(*keys, "point", "at", f"{_POINT} AS event"),
        allowMissingColumns=True,
    )
    order_by = ["at", "event", "range", "point"]
    partitioned_events = split_hot_groups(checkpoint(events), keys, order_by)
    numbered_events = scan(
        partitioned_events,
        keys,
        order_by,
        number=running_count(F.col("event") == _POINT),
    )
    exploded_ranges = (
        numbered_events.filter(f"event != {_POINT}")
        .groupBy(*keys, "range")
        .agg(*named(before="min(number)", last="max(number)"))
        .filter("before < last")
        .selectExpr(*keys, "range", "explode(sequence(before + 1, last)) AS number")
    )
    numbered_points = numbered_events.filter(f"event = {_POINT}").select(
        *keys, "number", "point"
    )
    return exploded_ranges.join(numbered_points, [*keys, "number"]).select(
        "range", "point"
    )
