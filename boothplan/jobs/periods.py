"""The editable benchmark periods table, with at most one row per start and end month."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from boothplan.errors import InvalidInputError
from boothplan.functions.dates import (
    count_months_inclusive,
    period_key,
    format_period_name,
)
from boothplan.models.staging import PERIODS_TABLE
from boothplan.operators.ranking import with_row_number
from boothplan.operators.small import collect_small, create_small_dataframe
from boothplan.sources.schemas import PERIOD_COLUMNS
from boothplan.sources.store import Store
from boothplan.sources.versions import VersionedTable

log = logging.getLogger(__name__)

KEY = "benchmark_period_key"
TABLE_COLUMNS = (*PERIOD_COLUMNS, "period_month_count")

# Inclusive date ranges of the default periods: the autumn quarter, autumn and winter, and the fiscal year.
DEFAULT_DATE_RANGES = (
    (date(2025, 10, 1), date(2025, 12, 31)),
    (date(2025, 10, 1), date(2026, 2, 28)),
    (date(2025, 4, 1), date(2026, 3, 31)),
)

REQUEST_SCHEMA = "request_no int, start_date date, end_date date"
EDIT_SCHEMA = (
    f"edit_no int, {KEY} string, is_deletion boolean, start_date date, end_date date"
)


@dataclass(frozen=True)
class EditResult:
    """The outcome of a batch of edits. If there are any errors, no edits were applied."""

    errors: tuple[str, ...] = ()
    updated: int = 0
    deleted: int = 0


def _period_from_dates() -> Column:
    date_cols = ("start_date", "end_date")
    values = (
        period_key(*date_cols),
        format_period_name(*date_cols),
        *map(col, date_cols),
        count_months_inclusive(*date_cols),
    )
    return struct(
        *(value.alias(name) for name, value in zip(TABLE_COLUMNS, values, strict=True))
    )


def _date_validation_error() -> Column:
    """Return the validation error for ``start_date`` and ``end_date``, or null if they are valid."""
    is_incomplete = isnull("start_date") | isnull("end_date")
    is_reversed = col("start_date") > col("end_date")
    return when(is_incomplete, "a date is missing").when(
        is_reversed, "the start is after the end"
    )


def create_default_periods(spark: SparkSession) -> DataFrame:
    """Create the default periods for a new installation."""
    date_ranges = create_small_dataframe(
        spark, DEFAULT_DATE_RANGES, "start_date date, end_date date"
    )
    return date_ranges.select(_period_from_dates().alias("period")).select("period.*")


def validate_requests(periods: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with its ``period`` and its rejection reason in ``refusal``, null if it is accepted.

    If several valid requests have the same period key, only the first by ``request_no`` is accepted.
    """
    candidates = requests.select(
        "request_no",
        _period_from_dates().alias("period"),
        _date_validation_error().alias("fault"),
    )
    first_valid_no = F.min(when(isnull("fault"), col("request_no"))).over(
        Window.partitionBy(KEY)
    )
    is_duplicate = isnotnull("is_stored") | (col("request_no") > first_valid_no)
    rejection_reason = coalesce(
        "fault", when(is_duplicate, "the period exists already")
    )
    return (
        candidates.withColumn(KEY, col(f"period.{KEY}"))
        .join(periods.select(KEY, lit(True).alias("is_stored")), KEY, "left")
        .select("request_no", "period", rejection_reason.alias("refusal"))
    )


def validate_edits(periods: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each stored or edited key with its ``action``, its ``error`` and the resulting ``period``.

    A deletion takes precedence over other edits to the same key and needs no dates. Otherwise the latest edit
    applies.
    """
    edits_by_key = edits.groupBy(KEY).agg(
        bool_or("is_deletion").alias("is_deletion"),
        max_by(struct("start_date", "end_date"), "edit_no").alias("dates"),
    )
    joined = periods.join(
        edits_by_key.select(
            KEY, "is_deletion", "dates.*", lit(True).alias("is_edited")
        ),
        KEY,
        "full",
    )
    is_date_edit = isnotnull("is_edited") & ~coalesce("is_deletion", lit(False))
    error = when(isnull("period_start_date"), "there is no such period").when(
        is_date_edit, _date_validation_error()
    )
    action = (
        when(isnotnull("error"), "refuse")
        .when(col("is_deletion"), "delete")
        .when(
            expr("start_date != period_start_date OR end_date != period_end_date"),
            "update",
        )
        .otherwise("keep")
    )
    period = when(action == "update", _period_from_dates()).when(
        action == "keep", struct(*TABLE_COLUMNS)
    )
    return joined.withColumn("error", error).select(
        KEY, action.alias("action"), "error", period.alias("period")
    )


def add_sort_orders(periods: DataFrame) -> DataFrame:
    """Add row numbers for listing periods (by date) and for selecting one for a plan (by key, descending)."""
    sort_orders = {
        "list_position": ["period_start_date", "period_end_date", KEY],
        "choice_position": [desc(KEY)],
    }
    for name, order_by in sort_orders.items():
        periods = with_row_number(periods, [], order_by, name)
    return periods.select(
        *TABLE_COLUMNS, *(col(name).cast("int") for name in sort_orders)
    ).orderBy("list_position")


def format_edit_errors(validated: DataFrame) -> DataFrame:
    """Return a message for each ``error`` from :func:`validate_edits` and each duplicate key the edits would create."""
    duplicate_keys = (
        validated.filter(isnotnull("period"))
        .groupBy(f"period.{KEY}")
        .count()
        .filter("count > 1")
    )
    duplicate_errors = duplicate_keys.select(
        KEY, concat("count", lit(" periods would have this key")).alias("error")
    )
    errors = (
        validated.filter(isnotnull("error"))
        .select(KEY, "error")
        .unionByName(duplicate_errors)
    )
    return errors.select(concat_ws(": ", KEY, "error").alias("error"))


class PeriodTable:
    """A store's benchmark periods table. Every change is validated and then written as a single new version."""

    def __init__(self, store: Store):
        self._table = VersionedTable(store, PERIODS_TABLE)

    def create_if_missing(self, periods: DataFrame) -> None:
        """Create the table if it does not exist, using the given periods, which must not contain nulls."""
        if self._table.version() is not None:
            return
        if not periods.filter(
            " OR ".join(f"{name} IS NULL" for name in TABLE_COLUMNS)
        ).isEmpty():
            raise InvalidInputError("Benchmark periods must not contain nulls.")
        self._table.write(periods.select(*TABLE_COLUMNS))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read()

    def add(self, requests: DataFrame) -> dict[int, str]:
        """Insert the valid requests (see :data:`REQUEST_SCHEMA`) and return rejection reasons by request number."""
        periods = self.read()
        validated = validate_requests(periods, requests)
        outcomes = dict(
            sorted(
                collect_small(
                    validated.select("request_no", "refusal"), "period requests"
                )
            )
        )
        rejections = {
            request_no: reason for request_no, reason in outcomes.items() if reason
        }
        for request_no, reason in rejections.items():
            log.warning("Refused request %d: %s", request_no, reason)
        if len(rejections) < len(outcomes):
            self._table.write(
                periods.unionByName(
                    validated.filter(isnull("refusal")).select("period.*")
                )
            )
        return rejections

    def edit(self, edits: DataFrame) -> EditResult:
        """Apply a batch of edits (see :data:`EDIT_SCHEMA`) atomically. A period's key is recomputed from its new dates."""
        validated = validate_edits(self.read(), edits)
        if errors := sorted(
            row.error
            for row in collect_small(
                format_edit_errors(validated), "errors in the edits"
            )
        ):
            log.warning("Changed no period: %s", "; ".join(errors))
            return EditResult(errors=tuple(errors))
        updated, deleted = validated.selectExpr(
            "count_if(action = 'update')", "count_if(action = 'delete')"
        ).first()
        if updated or deleted:
            self._table.write(validated.filter(isnotnull("period")).select("period.*"))
        log.info("Updated %d and deleted %d periods", updated, deleted)
        return EditResult(updated=updated, deleted=deleted)
