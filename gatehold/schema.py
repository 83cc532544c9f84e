"""The 109-field schema of airline on-time records, and the column groups shared across analyses."""

from collections.abc import Iterable
from enum import Enum
from typing import NamedTuple


class FieldKind(Enum):
    """A field's CSV format. The enum value is the Spark type it is parsed into."""

    TEXT = "string"
    DATE = "date"
    ID = "bigint"
    DIGITS = "int"
    NUMBER = "double"


class Field(NamedTuple):
    header: str
    name: str
    kind: FieldKind


def _diversion_fields(n: int) -> tuple[Field, ...]:
    return (
        Field(f"Div{n}Airport", f"div{n}_code", FieldKind.TEXT),
        Field(f"Div{n}AirportID", f"div{n}_airport_id", FieldKind.ID),
        Field(f"Div{n}AirportSeqID", f"div{n}_seq_id", FieldKind.ID),
        Field(f"Div{n}WheelsOn", f"div{n}_wheels_on", FieldKind.DIGITS),
        Field(f"Div{n}TotalGTime", f"div{n}_total_gtime", FieldKind.NUMBER),
        Field(f"Div{n}LongestGTime", f"div{n}_longest_gtime", FieldKind.NUMBER),
        Field(f"Div{n}WheelsOff", f"div{n}_wheels_off", FieldKind.DIGITS),
        Field(f"Div{n}TailNum", f"div{n}_tail_number", FieldKind.TEXT),
    )


DIVERSION_NUMBERS = range(1, 6)

# The header names of the monthly CSV files, in file order, mapped to their DataFrame column names.
FIELDS = (
    Field("Year", "flight_year", FieldKind.DIGITS),
    Field("Quarter", "flight_quarter", FieldKind.DIGITS),
    Field("Month", "flight_month", FieldKind.DIGITS),
    Field("DayofMonth", "day_of_month", FieldKind.DIGITS),
    Field("DayOfWeek", "day_of_week", FieldKind.DIGITS),
    Field("FlightDate", "flight_date", FieldKind.DATE),
    Field("Reporting_Airline", "carrier", FieldKind.TEXT),
    Field("DOT_ID_Reporting_Airline", "carrier_dot_id", FieldKind.ID),
    Field("IATA_CODE_Reporting_Airline", "carrier_iata", FieldKind.TEXT),
    Field("Tail_Number", "tail_number", FieldKind.TEXT),
    Field("Flight_Number_Reporting_Airline", "flight_number", FieldKind.ID),
    Field("OriginAirportID", "origin_id", FieldKind.ID),
    Field("OriginAirportSeqID", "origin_seq_id", FieldKind.ID),
    Field("OriginCityMarketID", "origin_market_id", FieldKind.ID),
    Field("Origin", "origin_code", FieldKind.TEXT),
    Field("OriginCityName", "origin_city", FieldKind.TEXT),
    Field("OriginState", "origin_state", FieldKind.TEXT),
    Field("OriginStateFips", "origin_state_fips", FieldKind.TEXT),
    Field("OriginStateName", "origin_state_name", FieldKind.TEXT),
    Field("OriginWac", "origin_wac", FieldKind.DIGITS),
    Field("DestAirportID", "dest_id", FieldKind.ID),
    Field("DestAirportSeqID", "dest_seq_id", FieldKind.ID),
    Field("DestCityMarketID", "dest_market_id", FieldKind.ID),
    Field("Dest", "dest_code", FieldKind.TEXT),
    Field("DestCityName", "dest_city", FieldKind.TEXT),
    Field("DestState", "dest_state", FieldKind.TEXT),
    Field("DestStateFips", "dest_state_fips", FieldKind.TEXT),
    Field("DestStateName", "dest_state_name", FieldKind.TEXT),
    Field("DestWac", "dest_wac", FieldKind.DIGITS),
    Field("CRSDepTime", "crs_dep_time", FieldKind.DIGITS),
    Field("DepTime", "dep_time", FieldKind.DIGITS),
    Field("DepDelay", "dep_delay", FieldKind.NUMBER),
    Field("DepDelayMinutes", "dep_delay_minutes", FieldKind.NUMBER),
    Field("DepDel15", "dep_del15", FieldKind.NUMBER),
    Field("DepartureDelayGroups", "dep_delay_group", FieldKind.NUMBER),
    Field("DepTimeBlk", "dep_time_block", FieldKind.TEXT),
    Field("TaxiOut", "taxi_out", FieldKind.NUMBER),
    Field("WheelsOff", "wheels_off", FieldKind.DIGITS),
    Field("WheelsOn", "wheels_on", FieldKind.DIGITS),
    Field("TaxiIn", "taxi_in", FieldKind.NUMBER),
    Field("CRSArrTime", "crs_arr_time", FieldKind.DIGITS),
    Field("ArrTime", "arr_time", FieldKind.DIGITS),
    Field("ArrDelay", "arr_delay", FieldKind.NUMBER),
    Field("ArrDelayMinutes", "arr_delay_minutes", FieldKind.NUMBER),
    Field("ArrDel15", "arr_del15", FieldKind.NUMBER),
    Field("ArrivalDelayGroups", "arr_delay_group", FieldKind.NUMBER),
    Field("ArrTimeBlk", "arr_time_block", FieldKind.TEXT),
    Field("Cancelled", "cancelled", FieldKind.NUMBER),
    Field("CancellationCode", "cancellation_code", FieldKind.TEXT),
    Field("Diverted", "diverted", FieldKind.NUMBER),
    Field("CRSElapsedTime", "crs_elapsed_time", FieldKind.NUMBER),
    Field("ActualElapsedTime", "actual_elapsed_time", FieldKind.NUMBER),
    Field("AirTime", "air_time", FieldKind.NUMBER),
    Field("Flights", "flight_count", FieldKind.NUMBER),
    Field("Distance", "distance", FieldKind.NUMBER),
    Field("DistanceGroup", "distance_group", FieldKind.NUMBER),
    Field("CarrierDelay", "carrier_delay", FieldKind.NUMBER),
    Field("WeatherDelay", "weather_delay", FieldKind.NUMBER),
    Field("NASDelay", "nas_delay", FieldKind.NUMBER),
    Field("SecurityDelay", "security_delay", FieldKind.NUMBER),
    Field("LateAircraftDelay", "late_aircraft_delay", FieldKind.NUMBER),
    Field("FirstDepTime", "first_dep_time", FieldKind.DIGITS),
    Field("TotalAddGTime", "total_add_gtime", FieldKind.NUMBER),
    Field("LongestAddGTime", "longest_add_gtime", FieldKind.NUMBER),
    Field("DivAirportLandings", "div_landings", FieldKind.NUMBER),
    Field("DivReachedDest", "div_reached_dest", FieldKind.NUMBER),
    Field("DivActualElapsedTime", "div_elapsed_time", FieldKind.NUMBER),
    Field("DivArrDelay", "div_arr_delay", FieldKind.NUMBER),
    Field("DivDistance", "div_distance", FieldKind.NUMBER),
    *(field for n in DIVERSION_NUMBERS for field in _diversion_fields(n)),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
FIELD_KINDS = {field.name: field.kind for field in FIELDS}

FLIGHT_KEY = ("flight_date", "carrier", "flight_number", "origin_id")
ROUTE = ("origin_id", "dest_id")

# Arrival delay causes. The minutes attributed to each are stored in the ``<cause>_delay`` column.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

# Box plots and forecasts come in two variants: all flights, and delayed departures only.
VARIANTS = ("all", "delayed")

# A flight is "delayed" if its delay is at least one minute, and "late" if it is at least this many.
LATE_MINUTES = 15


def parsed_schema(names: Iterable[str] = FIELD_NAMES) -> str:
    """Return the DDL schema of the given fields as parsed from CSV."""
    return ", ".join(f"{name} {FIELD_KINDS[name].value}" for name in names)


def record_schema(names: Iterable[str] = FIELD_NAMES) -> str:
    """Return the DDL schema of the given fields in the ``flights`` table, where all numeric fields are integers."""
    types = {
        name: "int" if kind is FieldKind.NUMBER else kind.value
        for name, kind in FIELD_KINDS.items()
    }
    return ", ".join(f"{name} {types[name]}" for name in names)
