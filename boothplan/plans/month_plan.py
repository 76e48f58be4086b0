"""Planning tables for a single month, built from the fact table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boothplan.errors import InvalidInputError, MissingInputError
from boothplan.functions.dates import year_month
from boothplan.models.chain import ModelChain
from boothplan.operators.small import collect_small
from boothplan.plans import inputs, schedule
from boothplan.plans.conditions import validate_conditions
from boothplan.plans.settings import PlanSettings
from boothplan.scratch import materialize
from boothplan.sources.master_sheets import read_master
from boothplan.sources.specs import FACILITY_LIMITS
from boothplan.sources.store import Store


def read_facility_limits(source: Store) -> DataFrame:
    """Read facility limits from the loaded table if available, falling back to the uploaded master sheets."""
    if source.is_complete(FACILITY_LIMITS.table):
        return source.read(FACILITY_LIMITS.table)
    return read_master(source.read("master_sheets"), FACILITY_LIMITS)


def resolve_period_key(periods: DataFrame, period_key: str | None) -> str | None:
    """Validate and return ``period_key``, defaulting to the maximum key in ``periods``."""
    key_col = col("benchmark_period_key")
    if period_key and periods.filter(key_col == period_key).isEmpty():
        raise InvalidInputError(f"There is no benchmark period '{period_key}'.")
    return period_key or periods.agg(F.max(key_col)).first()[0]


def get_model_for_period(
    chain: ModelChain, model_name: str, period_key: str | None
) -> DataFrame:
    """Return a model's rows for one period (default: the maximum key), computing only it and the annual period."""
    key_col = col("benchmark_period_key")
    period_key = resolve_period_key(chain.periods, period_key)
    required_periods = chain.periods.filter(
        key_col.isin(period_key, chain.annual_holidays.period_key)
    )
    return getattr(chain.with_periods(required_periods), model_name).filter(
        key_col == period_key
    )


def read_conditions(source: Store) -> DataFrame:
    """Read and validate the conditions for all offices and months."""
    if not source.exists("office_conditions"):
        raise MissingInputError(f"{source.root} has no table office_conditions.")
    return validate_conditions(
        source.read("office_conditions"), source.read("office_limits")
    )


class MonthPlan:
    """A month's planning tables for the selected offices, each built lazily on first access.

    Pass ``stored_slots`` to read from a stored fact table. Otherwise the required part of the fact table is
    computed from the raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: PlanSettings,
        stored_slots: DataFrame | None = None,
    ):
        self.settings = settings
        calendar = Store(spark, source).read("date_master")
        self._days = calendar.filter(year_month("calendar_date") == str(settings.month))
        index_months = {
            day.month_no for day in collect_small(self._days, "days in the plan month")
        }
        overrides = {} if stored_slots is None else {"slots": stored_slots}
        self.chain = ModelChain(spark, source, index_months=index_months, **overrides)

    @cached_property
    def facility_limits(self) -> DataFrame:
        """Each facility's monthly event limit and operating days."""
        return read_facility_limits(self.chain.source)

    @cached_property
    def slots(self) -> DataFrame:
        """The plannable fact table rows for the month."""
        slots = inputs.filter_plannable(
            get_model_for_period(self.chain, "slots", self.settings.period_key),
            self.settings.office,
        )
        return inputs.filter_by_month(slots, self.settings.month).select(
            *inputs.PLAN_SLOT_COLUMNS
        )

    def materialized(self) -> "MonthPlan":
        """Materialize the month's slots to avoid recomputing them. Call this first if several tables will be read."""
        self.slots = materialize(self.slots, "month-slots")
        return self

    @cached_property
    def daily_targets(self) -> DataFrame:
        """The target for each facility and date."""
        return inputs.daily_targets(self.slots)

    @cached_property
    def profile(self) -> DataFrame:
        """Each facility's cost, limits and mean targets."""
        return inputs.build_facility_profile(
            inputs.mean_targets(self.slots), self.facility_limits
        )

    @cached_property
    def office_terms(self) -> DataFrame:
        """Each office's daily limit, operating days, goal and budget, using entered values if the settings allow."""
        terms = inputs.deduplicate_office_limits(self.chain.office_limits)
        if not (self.settings.entered_goals or self.settings.entered_limits):
            return terms.selectExpr(
                "*", "bigint(NULL) AS target_pi", "bigint(NULL) AS condition_cost"
            )
        conditions = inputs.filter_by_month(
            read_conditions(self.chain.source), self.settings.month
        )
        if self.settings.entered_limits:
            terms = terms.join(conditions, "regional_office", "left_anti").unionByName(
                conditions.select(terms.columns)
            )
        goals = conditions.select("regional_office", "target_pi", "condition_cost")
        return terms.join(
            goals if self.settings.entered_goals else goals.limit(0),
            "regional_office",
            "full",
        )

    @cached_property
    def constraints(self) -> DataFrame:
        """Each office's limits, goal and budget."""
        return inputs.build_office_constraints(
            self.profile, self.daily_targets, self.office_terms, self.settings
        )

    @cached_property
    def dates(self) -> DataFrame:
        """The month's dates with their labels."""
        return inputs.month_dates(self.chain.calendar, self.settings.month)

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate events for scheduling."""
        return schedule.candidates(
            self.daily_targets, self.facility_limits, self.office_terms
        )
