"""Candidate events for a month, and a greedy draft schedule that selects the highest targets first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.ranking import nth_smallest, with_row_number
from boothplan.operators.small import (
    broadcast_if_small,
    create_small_dataframe,
    checkpoint_lookup,
)
from boothplan.plans.conditions import parse_facility_rules
from boothplan.scratch import materialize

MAX_DAYS = 31
EVENT_COLUMNS = (
    "regional_office",
    "facility_code",
    "calendar_date",
    "target_value",
    "cpa",
)


def candidates(
    targets: DataFrame, facility_limits: DataFrame, office_limits: DataFrame
) -> DataFrame:
    """Return one month's events with a positive target, each with its ``facility_limit`` and office ``daily_limit``.

    ``office_limits`` has one row per office. A facility without a limit is unlimited, but an office without one
    runs no events.
    """
    daily_limits = office_limits.selectExpr(
        "regional_office", "daily_event_limit AS daily_limit"
    )
    return (
        targets.join(
            hint_shuffle_hash(parse_facility_rules(facility_limits)),
            "facility_code",
            "left",
        )
        .join(broadcast_if_small(daily_limits), "regional_office")
        .selectExpr(
            *EVENT_COLUMNS,
            f"int(least(monthly_limit, {MAX_DAYS})) AS facility_limit",
            "daily_limit",
        )
        .filter("target_value > 0 AND facility_limit > 0 AND daily_limit > 0")
    )


def get_open_candidates(open_days: DataFrame, slots: DataFrame) -> DataFrame:
    """Return candidate events from one period's ``slots`` for the days when both office and facility are open."""
    join_keys = ["facility_code", "calendar_date"]
    slot_metrics = slots.selectExpr(
        *join_keys, "standard_target_seasonal AS target_value", "bigint(cpa) AS cpa"
    )
    eligible_slots = slot_metrics.filter("target_value > 0 AND cpa >= 0").hint("merge")
    available_days = open_days.filter("office_open AND facility_open")
    return available_days.join(eligible_slots, join_keys).select(
        "plan_month", *EVENT_COLUMNS, "monthly_limit"
    )


def _select_top_events_per_facility(
    facilities: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Select each facility's top ``facility_limit`` events among those ranked ahead of their date's cutoff."""
    eligible_events_sql = "filter(events, event -> coalesce(event.place < cutoffs[event.calendar_date], true))"
    return facilities.join(cutoffs, "regional_office", "left").selectExpr(
        "* EXCEPT (events, cutoffs)",
        f"inline(slice({eligible_events_sql}, 1, facility_limit))",
    )


def build_greedy_schedule(events: DataFrame) -> DataFrame:
    """Select each office's :func:`candidates` by descending target within the limits; ``pick_no`` is the selection order.

    Ties are broken by lower cost, earlier date, then smaller facility code. Instead of a sequential scan, this uses
    deferred acceptance (Gale and Shapley, 1962): each facility proposes its top events and each date rejects those
    over its limit, until there are no rejections. Both sides use the same ranking, so the unique stable matching
    equals the greedy result. A full date only ever replaces events with better-ranked ones, so the only state kept
    between iterations is the rank of each date's best rejected event.
    """
    sort_order = [desc("target_value"), "cpa", "calendar_date", "facility_code"]
    ranked_events = with_row_number(
        materialize(events, "candidates"), ["regional_office"], sort_order, "place"
    )
    sorted_events = sort_array(
        collect_list(struct("place", "calendar_date", "target_value", "cpa"))
    )
    by_facility = ranked_events.groupBy(
        "regional_office", "facility_code", "facility_limit", "daily_limit"
    )
    facilities = materialize(
        by_facility.agg(sorted_events.alias("events")), "facility-events"
    )

    office_day_keys = ["regional_office", "calendar_date"]
    cutoffs = create_small_dataframe(
        events.sparkSession,
        [],
        "regional_office string, cutoffs map<date, bigint>, moved boolean",
    )
    while True:
        proposals = _select_top_events_per_facility(facilities, cutoffs.drop("moved"))
        first_rejections = nth_smallest(
            proposals, office_day_keys, "place", col("daily_limit") + 1
        )
        previous_cutoffs = cutoffs.selectExpr(
            "regional_office",
            "explode(cutoffs) AS (calendar_date, place)",
            "false AS moved",
        )
        cutoffs = checkpoint_lookup(
            first_rejections.withColumn("moved", lit(True))
            .unionByName(previous_cutoffs)
            .repartition("regional_office")
            .groupBy(*office_day_keys)
            .agg(F.min("place").alias("place"), F.max("moved").alias("moved"))
            .groupBy("regional_office")
            .agg(
                map_from_entries(collect_list(struct("calendar_date", "place"))).alias(
                    "cutoffs"
                ),
                F.max("moved").alias("moved"),
            ),
            "cutoffs",
        )
        if cutoffs.filter("moved").isEmpty():
            selected_events = with_row_number(
                proposals, ["regional_office"], ["place"], "pick_no"
            )
            return selected_events.select(*EVENT_COLUMNS, "pick_no")
