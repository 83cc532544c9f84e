"""Validate flight records against the data dictionary rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.clock import is_valid_hhmm
from gatehold.operators.ranking import first_per_group
from gatehold.schema import CAUSES, FLIGHT_KEY, LATE_MINUTES
from gatehold.sources.sinks import store


def _any_of(*conditions: str) -> Column:
    return F.expr(" OR ".join(conditions))


def build_audit_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Comparisons with null do not count as violations."""
    prefixes = ("dep", "arr")
    return {
        "missing_key": _any_of(
            *(f"{name} IS NULL" for name in (*FLIGHT_KEY, "dest_id"))
        ),
        "calendar": _any_of(
            "flight_year != year(flight_date)",
            "flight_quarter != quarter(flight_date)",
            "flight_month != month(flight_date)",
            "day_of_month != day(flight_date)",
            "day_of_week != weekday(flight_date) + 1",
        ),
        "clock": ~(
            is_valid_hhmm("crs_dep_time")
            & is_valid_hhmm("dep_time")
            & is_valid_hhmm("crs_arr_time")
            & is_valid_hhmm("arr_time")
        ),
        "delay_minutes": _any_of(
            *(
                f"{prefix}_delay_minutes != if({prefix}_delay < 0, 0, {prefix}_delay)"
                for prefix in prefixes
            )
        ),
        "delay_flag": _any_of(
            *(
                f"{prefix}_del15 != int({prefix}_delay >= {LATE_MINUTES})"
                for prefix in prefixes
            )
        ),
        "elapsed": _any_of("actual_elapsed_time != 0L + taxi_out + air_time + taxi_in"),
        "causes": _any_of(
            "arr_delay != 0L + " + " + ".join(f"{cause}_delay" for cause in CAUSES)
        ),
        "diverted": _any_of("diverted = 1 AND arr_delay IS NOT NULL"),
    }


def find_invalid_records(flights: DataFrame) -> DataFrame:
    """Return invalid records, deduplicated by ``record_id``, with all columns plus a ``broken_rules`` array."""
    violations = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in build_audit_rules().items()),
    )
    invalid_records = flights.withColumn("broken_rules", violations).filter(
        "broken_rules != ''"
    )
    deduplicated = first_per_group(invalid_records, ["record_id"], ["loaded_at"])
    return deduplicated.withColumn("broken_rules", F.split("broken_rules", ","))


def audit_records(flights: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid records and return one (``record_id``, ``rule_name``) row per violation."""
    quarantined = store(find_invalid_records(flights), quarantine_path)
    return quarantined.selectExpr("record_id", "explode(broken_rules) AS rule_name")
