"""The command line. Each command works on folders of tables, and exits with 1 if it finds or meets a fault."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from boothplan.catalog import all_queries
from boothplan.errors import BoothplanError, InvalidInputError
from boothplan.jobs.build import (
    MODELS,
    TRAFFIC_MODELS,
    build_models,
    compute_control_totals,
)
from boothplan.jobs.monthly_cycle import run_monthly_cycle
from boothplan.jobs.periods import (
    EDIT_SCHEMA,
    REQUEST_SCHEMA,
    PeriodTable,
    create_default_periods,
    add_sort_orders,
)
from boothplan.jobs.propagation import MASTERS
from boothplan.jobs.queries import (
    propagate_masters,
    propagate_name_mappings,
    propagate_uploads,
)
from boothplan.jobs.stored_build import StoredBuild
from boothplan.jobs.stored_fact import StoredFact
from boothplan.models.chain import ModelChain
from boothplan.models.staging import PERIODS_TABLE
from boothplan.operators.small import create_small_dataframe
from boothplan.plans.entered_plans import EnteredPlans
from boothplan.plans.export import OFFICE_SHEET_WIDTH, export_workbooks, split_by_office
from boothplan.plans.month_plan import MonthPlan
from boothplan.plans.queries import plan_schedule_optimal, refresh_to_plan
from boothplan.plans.settings import DEFAULT_SETTINGS, PlanMonth, PlanSettings
from boothplan.quality.builds import (
    BUILD_PAIRS,
    compare_builds,
    compare_folders,
    run_model_tests,
)
from boothplan.quality.declared_tests import MODEL_TESTS
from boothplan.quality.fact_editions import FactEditions
from boothplan.quality.ledger import DigestLedger
from boothplan.quality.migration import verify_copy
from boothplan.quality.queries import reconcile_masters, source_tests
from boothplan.quality.reconcile import choose
from boothplan.session import build_session
from boothplan.sources.month_tables import (
    combine_month_tables,
    load_month_file,
    load_month_tables,
)
from boothplan.sources.queries import merge_month_uploads
from boothplan.sources.refresh import (
    MASTER_LOADS,
    OPTIONAL_MASTER_LOADS,
    refresh_sources,
)
from boothplan.sources.specs import DATASETS, TRAFFIC_DAILY
from boothplan.sources.store import Store
from boothplan.sources.text_sheets import load_text_sheet, summarize_day_cells
from boothplan.streaming.chain import IncrementalChain
from boothplan.streaming.change_feed import ChangeFeedChain, append_changes
from boothplan.streaming.master_upserts import MasterUpsertStream
from boothplan.streaming.month_uploads import MonthUploadStream
from boothplan.streaming.results import DailyResultStream, TargetStream
from boothplan.streaming.runner import StreamSettings

log = logging.getLogger(__name__)

STREAMS = {
    "chain": IncrementalChain,
    "change-feed": ChangeFeedChain,
    "month-uploads": MonthUploadStream,
    "master-upserts": MasterUpsertStream,
    "daily-results": DailyResultStream,
    "targets": TargetStream,
}
MAX_DISPLAY_ROWS = 60

Arguments = argparse.Namespace


def _show(frame: DataFrame) -> None:
    frame.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidInputError(
            f"'{text}' is not a date such as 2026-01-31."
        ) from error


def _build_plan_settings(args: Arguments) -> PlanSettings:
    month = args.month or DEFAULT_SETTINGS.month
    entered = {
        "entered_goals": args.entered_conditions,
        "entered_limits": args.entered_conditions,
    }
    return PlanSettings(
        month, args.period, args.office, args.budget, args.goal, **entered
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Reload the results, and on request the masters, from the uploaded sheets."""
    masters = MASTER_LOADS + (OPTIONAL_MASTER_LOADS if args.optional_masters else ())
    refresh_sources(
        Store(spark, args.source),
        Store(spark, args.target),
        args.update_masters,
        masters,
    )


def refresh_build(spark: SparkSession, args: Arguments) -> None:
    """Load the uploaded results, and on request the masters, into a build, and rebuild it up to the fact."""
    StoredBuild(Store(spark, args.target)).refresh(
        Store(spark, args.source), args.update_masters
    )


def refresh_plans(spark: SparkSession, args: Arguments) -> None:
    """Refresh a build, and write the workbooks of every entered office and month to its folder plans."""
    _show(
        refresh_to_plan(
            spark, args.source, args.target, args.period, args.update_masters
        )
    )


def propagate(spark: SparkSession, args: Arguments) -> None:
    """Apply the month uploads that a build has not seen, rewriting only what they change. Also ends a stopped run."""
    _show(
        propagate_uploads(spark, args.source, args.target).orderBy(
            "upload_no", ascending=False
        )
    )


def propagate_mappings(spark: SparkSession, args: Arguments) -> None:
    """Apply the uploaded name mappings to a build, reworking only the names that they change."""
    _show(propagate_name_mappings(spark, args.source, args.target))


def update_masters(spark: SparkSession, args: Arguments) -> None:
    """Apply the uploaded masters to a build, reworking only the facilities, deciles and costs that they change."""
    _show(propagate_masters(spark, args.source, args.target, args.master or MASTERS))


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Replace a raw table by a sheet that was saved as CSV. For sensor counts, show which days arrived."""
    spec = DATASETS[args.dataset]
    loaded = load_text_sheet(args.path, spec, Store(spark, args.target))
    if spec is TRAFFIC_DAILY:
        _show(summarize_day_cells(loaded.rows, spec))


def load_month(spark: SparkSession, args: Arguments) -> None:
    """Replace one month by a result sheet that was saved as CSV, and rebuild the long results table."""
    load_month_file(args.path, args.sheet_name, Store(spark, args.target))
    combine_month_tables(Store(spark, args.target), args.drop_other_months)


def load_results(spark: SparkSession, args: Arguments) -> None:
    """Replace the months of all uploaded result sheets, and rebuild the long results table or merge into it."""
    if args.merge:
        merge_month_uploads(spark, args.source, args.target)
    else:
        load_month_tables(
            Store(spark, args.source).read("result_sheets"), Store(spark, args.target)
        )
        combine_month_tables(Store(spark, args.target), args.drop_other_months)


def build(spark: SparkSession, args: Arguments) -> None:
    """Build and store all models, up to the fact table."""
    models = TRAFFIC_MODELS if args.traffic_only else MODELS
    stored = build_models(
        Store(spark, args.source), Store(spark, args.target), models, args.resume
    )
    _show(compute_control_totals(stored, models))


def cycle(spark: SparkSession, args: Arguments) -> None:
    """Merge the uploaded months, rebuild the targets and store the list of those that changed."""
    target = Store(spark, args.target)
    _show(
        target.replace(
            "changed_targets", run_monthly_cycle(Store(spark, args.source), target)
        )
    )


def periods(spark: SparkSession, args: Arguments) -> bool:
    """List the benchmark periods of the source, after any deletions, changes and additions."""
    edits = [(key, True, None, None) for key in args.delete]
    edits += [
        (key, False, _parse_date(start), _parse_date(end))
        for key, start, end in args.set
    ]
    requests = [
        (number, _parse_date(start), _parse_date(end))
        for number, (start, end) in enumerate(args.add, 1)
    ]
    source = Store(spark, args.source)
    table = PeriodTable(source)
    table.create_if_missing(
        source.read(PERIODS_TABLE)
        if source.exists(PERIODS_TABLE)
        else create_default_periods(spark)
    )
    errors = table.edit(
        create_small_dataframe(
            spark, ((n, *edit) for n, edit in enumerate(edits, 1)), EDIT_SCHEMA
        )
    ).errors
    refusals = table.add(create_small_dataframe(spark, requests, REQUEST_SCHEMA))
    if args.fact:
        StoredFact(Store(spark, args.fact)).follow_periods(
            ModelChain(spark, args.source)
        )
    _show(add_sort_orders(table.read()))
    return bool(errors or refusals)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the planning workbooks of a month."""
    stored_slots = StoredFact(Store(spark, args.fact)).read() if args.fact else None
    plan = MonthPlan(
        spark, args.source, _build_plan_settings(args), stored_slots
    ).materialized()
    _show(export_workbooks(plan, Store(spark, args.target)))


def export_entered(spark: SparkSession, args: Arguments) -> None:
    """Write the workbooks of every office and month for which a stored build holds entered conditions."""
    _show(
        EnteredPlans(StoredBuild(Store(spark, args.build)), args.period).export(
            Store(spark, args.target)
        )
    )


def schedule(spark: SparkSession, args: Arguments) -> None:
    """Choose the events for the entered goals and budgets, and store them as chosen_schedule with their outcomes."""
    plan_schedule_optimal(
        spark, args.source, args.target, args.period, args.month, args.office
    )
    _show(Store(spark, args.target).read("schedule_outcomes"))


def split(spark: SparkSession, args: Arguments) -> None:
    """Split a planning sheet into one folder per office that the office limits list."""
    source = Store(spark, args.source)
    split_by_office(
        source.read(args.table),
        source.read("office_limits"),
        Store(spark, args.target),
        args.columns,
    )


def test(spark: SparkSession, args: Arguments) -> bool:
    """Run the declared tests on the source tables, or on the later layers of a build of them."""
    if args.build:
        stored = StoredBuild(Store(spark, args.build), Store(spark, args.source))
        report = run_model_tests(stored, choose(MODEL_TESTS, args.only))
    else:
        report = source_tests(spark, args.source)
    failed = report.filter("NOT passed")
    _show(failed)
    return not failed.isEmpty()


def reconcile(spark: SparkSession, args: Arguments) -> bool:
    """Reconcile the source's masters with their uploaded editions, or all layers of two builds."""
    if args.other_build:
        left, right = (
            StoredBuild(Store(spark, root)) for root in (args.source, args.other_build)
        )
        report = compare_builds(
            left, right, choose(BUILD_PAIRS, args.only), args.preview
        ).drop("compared_columns")
    else:
        report = reconcile_masters(spark, args.source, args.only, args.preview)
    _show(report)
    return not report.filter("NOT is_equal").isEmpty()


def reconcile_folders(spark: SparkSession, args: Arguments) -> bool:
    """Show the partitions in which a copy differs from a build. A ledger of digests spares later runs most reading."""
    left, right = (StoredBuild(Store(spark, root)) for root in (args.build, args.copy))
    different = compare_folders(
        left, right, DigestLedger(Store(spark, args.ledger))
    ).filter("NOT is_equal")
    _show(different.orderBy("table_name", "folder"))
    return not different.isEmpty()


def verify(spark: SparkSession, args: Arguments) -> bool:
    """Verify a migrated copy of the source's tables by logical type, and show the columns that differ."""
    report = verify_copy(
        Store(spark, args.source), Store(spark, args.copy), args.table, args.exclude
    )
    different = report.filter("NOT is_equal")
    _show(different)
    return not different.isEmpty()


def edition(spark: SparkSession, args: Arguments) -> None:
    """Keep the stored fact as an edition, or show how far its figures have moved since an earlier one, or both."""
    editions = FactEditions(Store(spark, args.target))
    if args.fact:
        editions.keep(args.label, StoredFact(Store(spark, args.fact)).read())
    if args.since:
        _show(editions.figure_differences(args.since, args.label))
        _show(editions.changed_slots(args.since, args.label))


def publish_changes(spark: SparkSession, args: Arguments) -> None:
    """Add to the target's change feed what the source's results have gained and lost since an earlier version."""
    new = Store(spark, args.source).read("facility_actuals")
    old = (
        Store(spark, args.since).read("facility_actuals")
        if args.since
        else new.limit(0)
    )
    append_changes(old, new, Store(spark, args.target))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a stream."""
    settings = StreamSettings(args.keep_running, args.lag_seconds, args.files_per_batch)
    STREAMS[args.name](Store(spark, args.source), Store(spark, args.target)).run(
        settings
    )
    if args.keep_running:
        spark.streams.awaitAnyTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run any query by its name. Show its first rows, or store all of them in a target."""
    function = all_queries()[args.name]
    options = {
        "settings": _build_plan_settings(args),
        "period_key": args.period,
        "month": args.month,
        "office": args.office,
    }
    accepted = options.keys() & inspect.signature(function).parameters
    result = function(spark, args.source, **{name: options[name] for name in accepted})
    if args.target:
        Store(spark, args.target).replace(args.name, result)
    else:
        _show(result)


def _add_period_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--period", help="benchmark period key; by default the greatest"
    )


def _add_scope_options(parser: argparse.ArgumentParser) -> None:
    _add_period_option(parser)
    parser.add_argument("--month", type=PlanMonth.parse, metavar="YYYY-MM")
    parser.add_argument("--office", help="plan this office only")


def _add_plan_options(parser: argparse.ArgumentParser) -> None:
    _add_scope_options(parser)
    parser.add_argument(
        "--budget",
        type=int,
        default=DEFAULT_SETTINGS.condition_cost,
        help="yen per office",
    )
    parser.add_argument("--goal", type=int, help="contracts per office")
    parser.add_argument(
        "--entered-conditions",
        action="store_true",
        help="apply the table office_conditions",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boothplan", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return added

    options = command(refresh, "source", "target")
    options.add_argument("--update-masters", action="store_true")
    options.add_argument(
        "--optional-masters",
        action="store_true",
        help="include the facility statistics",
    )

    command(refresh_build, "source", "target").add_argument(
        "--update-masters", action="store_true"
    )

    options = command(refresh_plans, "source", "target")
    options.add_argument("--update-masters", action="store_true")
    _add_period_option(options)

    command(propagate, "source", "target")
    command(propagate_mappings, "source", "target")

    options = command(update_masters, "source", "target")
    options.add_argument(
        "--master",
        action="append",
        choices=MASTERS,
        help="by default all that have sheets",
    )

    options = command(load_csv, "target")
    options.add_argument("dataset", choices=DATASETS)
    options.add_argument("path")

    dropping = {
        "action": "store_true",
        "help": "drop stored results that have no month table",
    }
    options = command(load_month, "target")
    options.add_argument("sheet_name", help="such as 2026.05")
    options.add_argument("path")
    options.add_argument("--drop-other-months", **dropping)

    options = command(load_results, "source", "target").add_mutually_exclusive_group()
    options.add_argument(
        "--merge",
        action="store_true",
        help="keep the stored results of all other months",
    )
    options.add_argument("--drop-other-months", **dropping)

    options = command(build, "source", "target")
    options.add_argument(
        "--resume", action="store_true", help="keep the tables that are up to date"
    )
    options.add_argument(
        "--traffic-only",
        action="store_true",
        help="replace just the seasonal index and the deciles",
    )

    command(cycle, "source", "target")

    options = command(periods, "source")
    repeatable = {"action": "append", "default": []}
    options.add_argument("--add", nargs=2, metavar=("START", "END"), **repeatable)
    options.add_argument(
        "--set", nargs=3, metavar=("KEY", "START", "END"), **repeatable
    )
    options.add_argument("--delete", metavar="KEY", **repeatable)
    options.add_argument(
        "--fact",
        metavar="FOLDER",
        help="bring the fact table in this folder up to date",
    )

    options = command(export, "source", "target")
    options.add_argument(
        "--fact", metavar="FOLDER", help="read the fact table in this folder"
    )
    _add_plan_options(options)

    _add_period_option(command(export_entered, "build", "target"))

    _add_scope_options(command(schedule, "source", "target"))

    options = command(split, "source", "target")
    options.add_argument(
        "table", help="a table of the source with a column regional_office"
    )
    options.add_argument(
        "--columns",
        type=int,
        default=OFFICE_SHEET_WIDTH,
        help="how many to keep, from the left",
    )

    options = command(test, "source")
    options.add_argument(
        "--build",
        metavar="FOLDER",
        help="test the staging and intermediate layers of this build",
    )
    options.add_argument("--only", metavar="MODEL_OR_LAYER")

    options = command(reconcile, "source")
    options.add_argument(
        "--other-build",
        metavar="FOLDER",
        help="compare the build in --source with this one",
    )
    options.add_argument("--only", metavar="TABLE_OR_LAYER")
    options.add_argument(
        "--preview",
        action="store_true",
        help="log five differing rows per table and side",
    )

    command(reconcile_folders, "build", "copy", "ledger")

    options = command(verify, "source", "copy")
    options.add_argument(
        "--table", help="by default all tables of the source", **repeatable
    )
    options.add_argument("--exclude", metavar="COLUMN", **repeatable)

    options = command(edition, "target")
    options.add_argument("label", help="the edition's name, such as 2026_05")
    options.add_argument(
        "--fact",
        metavar="FOLDER",
        help="keep the fact table in this folder under that name",
    )
    options.add_argument(
        "--since", metavar="LABEL", help="compare it with this edition"
    )

    options = command(publish_changes, "source", "target")
    options.add_argument(
        "--since", metavar="FOLDER", help="holds the version that the feed has reached"
    )

    options = command(stream, "source", "target")
    options.add_argument("name", choices=STREAMS)
    options.add_argument("--keep-running", action="store_true")
    options.add_argument(
        "--lag-seconds", type=float, default=StreamSettings.lag_seconds
    )
    options.add_argument("--files-per-batch", type=int)

    options = command(query, "source")
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument("--target", metavar="FOLDER")
    _add_plan_options(options)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("boothplan").setLevel(logging.INFO)
    try:
        found_fault = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (BoothplanError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 1 if found_fault else 0
