"""Export workbooks for every office and month for which planners entered conditions, using only a stored build."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    format_string,
    isnotnull,
    last_day,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from boothplan.concurrency import run_concurrently
from boothplan.errors import MissingInputError
from boothplan.functions.numbers import WIDE_INTEGER, divide_half_even
from boothplan.jobs import stored_fact
from boothplan.jobs.stored_build import StoredBuild
from boothplan.models.staging import PERIODS_TABLE, read_staged
from boothplan.operators.small import broadcast_if_small
from boothplan.plans import inputs
from boothplan.plans.conditions import OFFICE_MONTH_KEYS
from boothplan.plans.export import (
    clear_workbooks,
    read_exported_rows,
    report,
    write_workbooks,
)
from boothplan.plans.month_plan import resolve_period_key, read_conditions
from boothplan.plans.priority import rank_facilities
from boothplan.scratch import materialize
from boothplan.sources.store import Store

REQUIRED_RAW_TABLES = (
    "date_master",
    PERIODS_TABLE,
    "facility_limits",
    "office_limits",
    "office_conditions",
)
OVERVIEW_TABLE = "plan_overview"
ERRORS_TABLE = "entries_with_errors"
SKIPPED_TABLE = "entries_without_data"

_KEYS = list(OFFICE_MONTH_KEYS)


class EnteredPlans:
    """Planning tables that cover all entries at once, with their ``plan_month`` and ``regional_office``.

    Entries are joined to the fact table on exact key values, so a misspelt month or office has no data. The period
    defaults to the maximum period key.
    """

    def __init__(self, build: StoredBuild, period_key: str | None = None):
        required_tables = dict.fromkeys(REQUIRED_RAW_TABLES, build.raw) | {
            stored_fact.TABLE: build.fact.store
        }
        if missing := [
            table
            for table, store in required_tables.items()
            if not store.is_complete(table)
        ]:
            raise MissingInputError(
                f"The build in {build.store.root} lacks {', '.join(missing)}. Refresh it first."
            )
        self._build = build
        self._period_key = resolve_period_key(
            read_staged(build.raw, PERIODS_TABLE), period_key
        )
        self.conditions = broadcast_if_small(read_conditions(build.raw))

    @cached_property
    def slots(self) -> DataFrame:
        """The plannable fact rows that match an entry. Only the selected period's partitions are read."""
        slots = inputs.filter_plannable(
            self._build.fact.read().filter(
                col("benchmark_period_key") == self._period_key
            )
        )
        matched_slots = slots.join(self.conditions, _KEYS, "left_semi")
        return materialize(
            matched_slots.select(*inputs.PLAN_SLOT_COLUMNS), "entered-slots"
        )

    @cached_property
    def profile(self) -> DataFrame:
        """Each facility's cost, limits and mean targets."""
        limits = self._build.raw.read("facility_limits")
        return materialize(
            inputs.build_facility_profile(inputs.mean_targets(self.slots), limits),
            "profile",
        )

    @cached_property
    def dates(self) -> DataFrame:
        """All dates with their labels, and a ``plan_month`` derived from the calendar's year and month columns."""
        month = format_string("%04d-%02d", "year_no", "month_no").alias("plan_month")
        return self._build.raw.read("date_master").select(month, *inputs.DATE_COLUMNS)

    @cached_property
    def overview(self) -> DataFrame:
        """One row per entry, valid or not, with its tables' row counts and totals and whether it is exported."""
        mean_cpa = divide_half_even(F.sum(col("cpa").cast(WIDE_INTEGER)), count("*"))
        costs = self.profile.groupBy(_KEYS).agg(
            count("*").alias("facility_rows"), mean_cpa.alias("mean_cpa")
        )
        totals = count("*").alias("target_rows"), F.sum(
            "standard_target_seasonal"
        ).alias("target_total")
        is_exported = (
            isnotnull("facility_rows")
            & isnotnull("target_rows")
            & isnotnull("date_rows")
        )
        first_day = concat("plan_month", lit("-01")).try_cast("date")
        date_range = concat_ws(
            "~",
            *(date_format(day, "y/M/d") for day in (first_day, last_day(first_day))),
        )
        return (
            read_conditions(self._build.raw)
            .join(costs, _KEYS, "left")
            .join(self.slots.groupBy(_KEYS).agg(*totals), _KEYS, "left")
            .join(
                self.dates.groupBy("plan_month").agg(count("*").alias("date_rows")),
                "plan_month",
                "left",
            )
            .select(
                *OFFICE_MONTH_KEYS,
                when(is_exported, date_range).alias("proposal_period"),
                *(
                    "daily_event_limit",
                    "operating_days",
                    "target_pi",
                    "condition_cost",
                    "target_cpa",
                    "errors",
                ),
                zeroifnull("facility_rows").alias("facility_rows"),
                "mean_cpa",
                zeroifnull("target_rows").alias("target_rows"),
                "target_total",
                is_exported.alias("is_exported"),
            )
        )

    def export(self, target: Store) -> DataFrame:
        """Write both workbooks for every entry that has facilities, targets and dates, and return the overview.

        An entry's existing workbooks are overwritten, or cleared if it now has no data; those of other offices and
        months are unchanged. The overview and the entries with errors or without data are stored as separate tables.
        """
        overview = target.replace(OVERVIEW_TABLE, self.overview)
        exported = overview.filter("is_exported")
        skipped = overview.filter("NOT is_exported")
        exported_keys = broadcast_if_small(exported.select(_KEYS))
        profile, slots = (
            df.join(exported_keys, _KEYS, "left_semi")
            for df in (self.profile, self.slots)
        )
        export_month = regexp_replace(
            "plan_month", r"\A([0-9]{4})-([0-9]{2})\z|(?s).+", "$1$2"
        ).alias("export_month")

        def clear_stale_workbooks() -> None:
            existing = (
                read_exported_rows(target)
                .select("export_month", "regional_office", "office")
                .distinct()
            )
            skipped_keys = broadcast_if_small(
                skipped.select(export_month, "regional_office")
            )
            clear_workbooks(
                existing.join(skipped_keys, skipped_keys.columns, "left_semi"), target
            )

        priority, *_ = run_concurrently(
            target.spark,
            lambda: rank_facilities(profile),
            clear_stale_workbooks,
            lambda: report(
                overview.filter("errors != ''"),
                "%d entries have errors",
                target,
                ERRORS_TABLE,
            ),
            lambda: report(
                skipped, "Skipped %d entries for lack of data", target, SKIPPED_TABLE
            ),
        )
        tables = {
            "priority": priority.select("*", export_month),
            "constraints": exported.select("*", export_month),
            "facilities": profile.select(*self.profile.columns, export_month),
            "daily_targets": inputs.daily_targets(
                slots.select("*", export_month), "export_month"
            ),
            "dates": self.dates.join(exported_keys, "plan_month").select(
                "regional_office", *inputs.DATE_COLUMNS, export_month
            ),
        }
        write_workbooks(tables, target)
        return overview
