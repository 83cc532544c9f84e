"""DuckDB SQL fragments shared by the ``sql`` modules."""

FLIGHT_KEY = "flight_date, carrier, flight_number, origin_id"
DISTINCT_RECORDS = "(SELECT DISTINCT ON (record_id) * FROM flights)"
TOTAL_DELAY_MINUTES = "sum(greatest(dep_delay_minutes, 0))::BIGINT"
DEP_HOUR = "(crs_dep_time // 100 % 24)::INT"
SCHEDULED_DEP_TIMESTAMP = (
    "flight_date::TIMESTAMP + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100)"
)


def known(columns: str) -> str:
    """Build a predicate that checks that all the comma-separated columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", "))


def clock(hhmm: str = "crs_dep_time") -> str:
    """Build a predicate that checks that a column holds a valid HHMM time."""
    return f"({hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60)"


KNOWN_DEPARTURE = known("origin_id, flight_date, dep_delay_minutes")
