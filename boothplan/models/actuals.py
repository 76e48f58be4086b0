"""Normalize and deduplicate manually entered results to one row per facility, day and value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, trunc, zeroifnull

from boothplan.functions.dates import year_month
from boothplan.operators.joins import join_distinct, hint_shuffle_hash
from boothplan.operators.small import broadcast_if_small
from boothplan.session import estimate_task_count
from boothplan.sources.schemas import FACILITY_COLUMNS, FACILITY_SCHEMA, RESULT_COLUMNS

RESULT_KEYS = ("facility_code", "calendar_date", "actual")
CALENDAR_COLUMNS = (
    "calendar_date",
    "year_month",
    "week_number_monthly",
    "week_number_yearly",
    "weekday_name",
    "weekday_holiday_with_holiday",
    "date_type",
    "date_flag",
)
DAILY_SCHEMA = f"""{FACILITY_SCHEMA}, calendar_date date, year_month string,
    week_number_monthly bigint, week_number_yearly bigint, weekday_name string, weekday_holiday_with_holiday string,
    date_type string, date_flag string, actual bigint"""
UNDATED = "undated"


def event_month() -> Column:
    """Return the partition month of a daily result, or ``UNDATED`` if its date is null."""
    return coalesce(year_month("calendar_date"), lit(UNDATED)).alias("event_month")


def event_hash() -> Column:
    """Return a shuffle key that is always equal for duplicate rows, and usually equal across the days of an event.

    Shuffling by this key co-locates similar rows, which compress much better than scattered ones. Including the month
    and a bucketed value limits each key to a few thousand distinct rows.
    """
    event_columns = (
        name for name in RESULT_COLUMNS if name not in ("event_date", "actual_value")
    )
    return F.hash(
        *event_columns,
        trunc("event_date", "month"),
        shiftright(zeroifnull("actual_value"), 8),
    )


def _build_name_mapping(mappings: DataFrame) -> DataFrame:
    """Map each original name to its ``mapped_name``, or to itself if that is null."""
    return mappings.selectExpr(
        "original_name AS facility_name",
        "coalesce(mapped_name, original_name) AS mapped_name",
    )


def canonical_actuals(actuals: DataFrame, mappings: DataFrame) -> DataFrame:
    """Deduplicate rows, then apply the name mapping once. Each row appears once per matching mapping row."""
    mapped = join_distinct(
        actuals.select(*RESULT_COLUMNS),
        _build_name_mapping(mappings),
        "facility_name",
        "left",
        event_hash(),
    )
    return mapped.withColumn(
        "facility_name", coalesce("mapped_name", "facility_name")
    ).select(*RESULT_COLUMNS)


def spellings(facilities: DataFrame, mappings: DataFrame) -> DataFrame:
    """The distinct pairs of a ``facility_name`` as typed in results and a ``facility_code`` that it reaches.

    A name with mappings reaches what they name, any other name reaches its namesakes in the master. Settling
    this on the lookup tables leaves the much larger results with one join, and no copies to remove after it.
    """
    facility_codes = facilities.select("facility_name", "facility_code")
    name_mapping = _build_name_mapping(mappings).distinct()
    mapped = name_mapping.join(
        hint_shuffle_hash(
            facility_codes.withColumnRenamed("facility_name", "mapped_name")
        ),
        "mapped_name",
    )
    return mapped.drop("mapped_name").unionByName(
        facility_codes.join(
            hint_shuffle_hash(name_mapping), "facility_name", "left_anti"
        )
    )


def daily_results(
    actuals: DataFrame,
    facility_lookup: DataFrame,
    calendar: DataFrame,
    row_count: int | None = None,
) -> DataFrame:
    """The distinct ``facility_code``, ``calendar_date`` and ``actual``, with the date's ``date_flag``.

    Floors that repeat a day's result collapse, and different results on one day stay apart. Results that
    reach no facility are dropped; a date outside the calendar becomes null. The rows come partitioned by facility,
    as the join with the master and the tallies per period need them.

    Most results are distinct, so a task holds nearly all that it gets. Given their ``row_count``, the tasks grow in
    number with it. Without one, as in a stream, Spark sizes them by bytes, of which a compressed result has very few.
    """
    calendar_lookup = broadcast_if_small(calendar)
    num_partitions = (
        None
        if row_count is None
        else estimate_task_count(actuals.sparkSession, row_count)
    )
    raw_results = actuals.selectExpr(
        "facility_name", "event_date", "actual_value AS actual"
    )
    if num_partitions:
        # Partitioning by week spreads out hot names while keeping an event's days together, so they compress well.
        with_week = raw_results.withColumn("week", trunc("event_date", "week"))
        raw_results = with_week.repartition(num_partitions, "facility_name", "week")
    # Deduplicate before the join, so even a hot name contributes only its distinct dates and values.
    resolved_results = (
        raw_results.distinct()
        .join(hint_shuffle_hash(facility_lookup), "facility_name")
        .join(
            calendar_lookup.selectExpr("calendar_date AS event_date", "calendar_date"),
            "event_date",
            "left",
        )
        .select(*RESULT_KEYS)
    )
    by_facility = (
        resolved_results.repartition(num_partitions, "facility_code")
        if num_partitions
        else resolved_results.repartition("facility_code")
    )
    return by_facility.distinct().join(
        calendar_lookup.select("calendar_date", "date_flag"), "calendar_date", "left"
    )


def enrich_results(
    results: DataFrame, facilities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add facility master and calendar attributes to the output of :func:`daily_results`."""
    return (
        results.select(*RESULT_KEYS)
        .join(hint_shuffle_hash(facilities), "facility_code", "left")
        .join(
            broadcast_if_small(calendar).select(*CALENDAR_COLUMNS),
            "calendar_date",
            "left",
        )
        .select(*FACILITY_COLUMNS, *CALENDAR_COLUMNS, "actual")
    )
