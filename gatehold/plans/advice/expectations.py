"""Per-airport statistics on delay causes, delay durations and cancellations."""

from pyspark.sql import DataFrame

from gatehold.functions.dates import flight_month
from gatehold.functions.measures import named, percent
from gatehold.operators.filters import filter_complete_rows
from gatehold.schema import CAUSES

# Delay bands and cancellation codes, as defined in the data dictionary.
BAND_MINUTES = 15
BANDS = range(-2, 13)
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}


def delay_causes(flights: DataFrame) -> DataFrame:
    """Sum arrival delay minutes by origin airport and cause. A flight may count under several causes."""
    cause_aggs = (
        f"struct('{cause}' AS cause, coalesce(sum({cause}_delay), 0) AS delay_minutes,"
        f" count_if({cause}_delay > 0) AS n_flights)"
        for cause in CAUSES
    )
    total_minutes = " + ".join(f"causes[{i}].delay_minutes" for i in range(len(CAUSES)))
    return (
        filter_complete_rows(flights, ["origin_id"])
        .groupBy("origin_id")
        .agg(*named(causes=f"array({', '.join(cause_aggs)})"))
        .selectExpr("origin_id", "inline(causes)", f"{total_minutes} AS all_minutes")
        .selectExpr(
            "* EXCEPT (all_minutes)", "try_divide(delay_minutes, all_minutes) AS share"
        )
    )


def delay_length_bands(flights: DataFrame) -> DataFrame:
    """Count departures per airport and 15-minute delay band, with the probability of that band or a higher one."""
    band = (
        f"least(greatest(floor(dep_delay / {BAND_MINUTES}), {BANDS[0]}), {BANDS[-1]})"
    )
    exceedance_counts = ", ".join(f"sum(if(band >= {b}, n, 0))" for b in BANDS)
    return (
        filter_complete_rows(flights, ["origin_id", "dep_delay"])
        .groupBy("origin_id", *named(band=band))
        .agg(*named(n="count(*)"))
        .groupBy("origin_id")
        .agg(*named(n_total="sum(n)", at_least=f"array({exceedance_counts})"))
        .selectExpr("*", "posexplode(at_least) AS (i, n_at_least)")
        .selectExpr("*", "n_at_least - coalesce(get(at_least, i + 1), 0) AS n_flights")
        .selectExpr(
            "origin_id",
            f"i + {BANDS[0]} AS band",
            "n_flights",
            "n_flights / n_total AS share",
            "n_at_least / n_total AS share_at_least",
        )
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Count cancellations by reason for each airport and calendar month."""
    reason_aggs = {
        f"n_{reason}": f"count_if(cancelled = 1 AND cancellation_code = '{code}')"
        for code, reason in CANCELLATION_REASONS.items()
    }
    return (
        filter_complete_rows(flights, ["origin_id", "flight_date"])
        .groupBy("origin_id", flight_month())
        .agg(
            *named(
                n_flights="count(*)",
                n_cancelled="count_if(cancelled = 1)",
                **reason_aggs,
            )
        )
        .selectExpr("*", f"n_cancelled - ({' + '.join(reason_aggs)}) AS n_unknown")
        .withColumn("pct_cancelled", percent("n_cancelled", "n_flights"))
    )
