"""Deduplicate flight records, and publish or overwrite month partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.dates import flight_month, flight_year, utc_date
from gatehold.functions.measures import named
from gatehold.operators.filters import filter_complete_rows, filter_incomplete_rows
from gatehold.operators.joins import broadcast_if_small, mark_possible_matches
from gatehold.operators.lineage import checkpoint
from gatehold.operators.ranking import first_per_group
from gatehold.operators.sizing import find_hot_groups, task_count, task_rows
from gatehold.schema import FIELDS, FLIGHT_KEY, FieldKind
from gatehold.session import session_settings
from gatehold.sources.sinks import (
    MONTH_PARTITION_EXPRS,
    overwrite_partitions,
    with_partition_columns,
    write_table,
)

LATE_AFTER_DAYS = 60
# Keep input splits small: a task buffers its input while shuffling or writing, and a full record takes
# about 30 times its on-disk size in memory.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


def export_records(loaded_flights: DataFrame, table_path: str) -> None:
    """Export flights loaded from archives as a ``flights`` table partitioned by year and month.

    Numeric fields are rounded to integers. Each record keeps the ``record_id`` and ``loaded_at`` assigned
    at ingestion, so it is identical across exports.
    """
    field_exprs = (
        f"try_cast(rint({name}) AS int) AS {name}" if kind is FieldKind.NUMBER else name
        for _, name, kind in FIELDS
    )
    publish_months(
        loaded_flights.selectExpr("record_id", *field_exprs, "loaded_at"), table_path
    )


def _with_row_offsets(daily_counts: DataFrame) -> DataFrame:
    """Add columns for the sum of ``_n_rows`` before each ``_day`` and over all days.

    The input has one row per calendar day, so the unpartitioned window stays small.
    """
    day_window = Window.orderBy("_day")
    offset = F.sum("_n_rows").over(day_window) - F.col("_n_rows")
    total = F.sum("_n_rows").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return broadcast_if_small(
        daily_counts.withColumns({"_n_before": offset, "_n_total": total})
    )


def _filter_skewed_dates(
    df: DataFrame, daily_counts: DataFrame, max_rows: int
) -> DataFrame:
    """Keep rows from dates with more than ``max_rows`` rows. The scan is skipped if there are no such dates."""
    skewed_days = (
        daily_counts.filter(f"_n_rows > {max_rows:d}").select("_day").collect()
    )
    return df.filter(
        F.col("flight_date").isin(
            [F.date_from_unix_date(F.lit(day)) for (day,) in skewed_days]
        )
    )


def _partition_by_date_range(
    df: DataFrame, daily_counts: DataFrame, n_tasks: int
) -> DataFrame:
    """Range-partition rows evenly by date, with the partition id in ``_task``. A flight's rows are co-located.

    ``repartitionByRange`` would scan every column of every row a second time to sample its bounds.
    """
    position_expr = f"_n_before + pmod(xxhash64({', '.join(FLIGHT_KEY)}), _n_rows)"
    return (
        df.join(daily_counts, F.unix_date("flight_date") == F.col("_day"), "left")
        .select(
            *df.columns,
            *named(_task=f"int(({position_expr}) * {n_tasks:d} DIV _n_total)"),
        )
        .repartitionById(n_tasks, "_task")
    )


def get_latest_records(flights: DataFrame) -> DataFrame:
    """Return each flight's most recently loaded record with all columns, breaking ties by highest id.

    Full records are shuffled once, into date ranges small enough to sort in memory. Each task then holds
    only a few months, so the result can be written by month without another shuffle.
    """
    keys = list(FLIGHT_KEY)
    newest_first = [F.desc("loaded_at"), F.desc("record_id")]
    df = filter_complete_rows(flights, keys)
    max_rows = task_rows(flights.sparkSession)
    day = F.unix_date("flight_date").alias("_day")
    daily_counts = _with_row_offsets(df.groupBy(day).agg(*named(_n_rows="count(*)")))
    n_tasks = task_count(daily_counts, "_n_rows")
    hot_keys = find_hot_groups(
        _filter_skewed_dates(df, daily_counts, max_rows), keys, max_rows
    )
    if not hot_keys.isEmpty():
        # Hot keys have too many rows for one task, so reduce them map-side first.
        hot_latest = first_per_group(
            df.join(hot_keys, keys, "left_semi"), keys, newest_first
        )
        df = (
            df.join(hot_keys, keys, "left_anti")
            .unionByName(hot_latest)
            .select(flights.columns)
        )
        adjusted_counts = daily_counts.select("_day", "_n_rows").union(
            hot_keys.select(day, 1 - F.col("count"))
        )
        daily_counts = _with_row_offsets(
            adjusted_counts.groupBy("_day").agg(*named(_n_rows="sum(_n_rows)"))
        )
    return first_per_group(
        _partition_by_date_range(df, daily_counts, n_tasks),
        [*keys, "_task"],
        newest_first,
    ).drop("_task")


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Return duplicated flights with their counts, the retained record, and whether their delays differ."""
    latest_expr = "max(struct(loaded_at, record_id, dep_delay_minutes))"
    df = filter_complete_rows(flights, FLIGHT_KEY).select(
        *FLIGHT_KEY, "record_id", "loaded_at", "dep_delay_minutes"
    )
    # Counting keys alone is cheap, and lets most single-row flights skip the two shuffles below.
    duplicate_keys = checkpoint(df.groupBy(*FLIGHT_KEY).count().filter("count > 1"))
    return (
        mark_possible_matches(df, duplicate_keys, FLIGHT_KEY, "may_repeat")
        .filter("may_repeat")
        .groupBy(*FLIGHT_KEY, "record_id", "loaded_at", "dep_delay_minutes")
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(
            *named(
                n_rows="sum(count)",
                n_records="count(*)",
                kept_record_id=f"{latest_expr}.record_id",
                dep_delay_minutes=f"{latest_expr}.dep_delay_minutes",
                delays_differ="min(struct(dep_delay_minutes)) != max(struct(dep_delay_minutes))",
            )
        )
        .filter("n_rows > 1")
    )


def dedupe_records(
    flights: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write one record per flight by month, quarantine rows with incomplete keys, and return duplicated flights."""
    with session_settings(flights.sparkSession, SMALL_SPLIT_CONF):
        publish_months(get_latest_records(flights), table_path, arranged=True)
    write_table(filter_incomplete_rows(flights, FLIGHT_KEY), quarantine_path)
    return find_duplicate_flights(flights)


def is_late_load(days: int = LATE_AFTER_DAYS) -> Column:
    """Return whether a record was loaded more than ``days`` days after its month ended."""
    return F.datediff(utc_date("loaded_at"), F.last_day("flight_date")) > days


def _with_month_partitions(flights: DataFrame) -> DataFrame:
    return with_partition_columns(
        filter_complete_rows(flights, ["flight_date"]), MONTH_PARTITION_EXPRS
    )


def publish_months(flights: DataFrame, table_path: str, arranged: bool = False) -> None:
    """Write flights with a non-null date as a new table, partitioned by year and month.

    Set ``arranged`` if the input is already clustered by date.
    """
    write_table(
        _with_month_partitions(flights),
        table_path,
        list(MONTH_PARTITION_EXPRS),
        arranged,
    )


def republish_months(flights: DataFrame, table_path: str) -> None:
    """Fully overwrite the month partitions present in ``flights``, leaving other partitions unchanged."""
    overwrite_partitions(
        _with_month_partitions(flights), table_path, list(MONTH_PARTITION_EXPRS)
    )


def month_inventory(flights: DataFrame) -> DataFrame:
    """Return the row count, late-arriving row count and total delay minutes per month."""
    return flights.groupBy(flight_year(), flight_month()).agg(
        *named(n_rows="count(*)"),
        F.count_if(is_late_load()).alias("n_late"),
        *named(delay_minutes="sum(greatest(dep_delay_minutes, 0))"),
    )
