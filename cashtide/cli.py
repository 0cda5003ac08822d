"""Command-line interface. Run with ``python -m cashtide COMMAND ...`` or through spark-submit."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide import options
from cashtide.jobs.backfill import backfill_plans
from cashtide.jobs.corridor import backtest_corridor, forecast_corridor
from cashtide.jobs.extract import extract_cashouts, read_cashouts
from cashtide.jobs.forecast import backtest_segments, forecast_segments, score_models
from cashtide.jobs.funding_report import format_report, publish_funding_report
from cashtide.jobs.ledger_archive import archive_and_extract
from cashtide.jobs.model_store import fit_wallets, refresh_models
from cashtide.jobs.payout_ingest import ingest_payout_files
from cashtide.jobs.routing_trial import preview_routing_changes
from cashtide.jobs.series_merge import merge_load, filter_by_posting_date
from cashtide.jobs.sheet_draft import draft_sheet
from cashtide.jobs.sheet_publish import publish_sheets
from cashtide.jobs.sheet_sync import (
    archive_exports,
    control_totals,
    merge_sheets,
    reload_sheets,
)
from cashtide.operators.backtest import compute_pooled_metrics
from cashtide.operators.holiday_rules import build_rule_calendar
from cashtide.operators.ledger import cashouts
from cashtide.operators.series import SEGMENT_KEYS, segment_series
from cashtide.operators.sheets import ANY_DELIMITER, current_exports
from cashtide.plans.catalog import named_queries
from cashtide.session import build_session
from cashtide.sources import schemas
from cashtide.sources.exports import ExportFolder
from cashtide.sources.landing import Landing
from cashtide.sources.ledger import LEDGER_MONTH, read_ledger
from cashtide.sources.sheet_files import read_sheet_exports
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import CATALOG_PREFIX, conform_to_schema, read_source
from cashtide.sources.workspace import new_scratch_path, get_working_folder_sizes
from cashtide.streaming import exports as export_streams
from cashtide.streaming import ledger as ledger_streams
from cashtide.streaming.alerts import watch_high_scenarios

_LEDGER_OPTIONS = (
    "--ledger",
    "--ledger-partitions",
    "--warehouse-table",
    "--warehouse-properties",
)
_PERIOD_OPTIONS = ("--start", "--run-date")
_ROUTING_OPTIONS = ("--config-dir", "--conditions")
_CONFIG_OPTIONS = (*_ROUTING_OPTIONS, "--holiday-rules")
_LEDGER_JOB_OPTIONS = (*_LEDGER_OPTIONS, *_PERIOD_OPTIONS, *_CONFIG_OPTIONS, "--output")
_REGRESSOR_OPTIONS = ("--regressors", "--flags")
_FIT_OPTIONS = ("--prior-scale", "--holiday-mode", *_REGRESSOR_OPTIONS)
_MODEL_OPTIONS = (*_FIT_OPTIONS, "--band-width")
_CSV_OPTIONS = ("--csv-folder", "--single-lines", "--encoding")
_CALENDAR_OPTIONS = ("--config-dir", "--holiday-rules")
_CORRIDOR_OPTIONS = ("--providers", "--country", "--holiday-country")
_CORRIDOR_JOB_OPTIONS = (
    *_CSV_OPTIONS,
    *_CORRIDOR_OPTIONS,
    *_CALENDAR_OPTIONS,
    "--prior-scale",
    *_REGRESSOR_OPTIONS,
)
_LOAD_OPTIONS = ("--load-no", "--posted-since", "--posted-until")
_LANDING_OPTIONS = ("--landing", "--files-per-batch", "--interval")
_FOLD_OPTIONS = ("--first-cutoff", "--last-cutoff", "--step-days", "--horizon-days")
_SHEET_OPTIONS = ("--exports", "--initial-rows", "--output")


def funding_report(spark: SparkSession, args: Namespace) -> None:
    """Write and print the daily funding report."""
    report = publish_funding_report(*_build_ledger_job_args(spark, args), args.format)
    format_report(report.read()).show(args.rows, truncate=False)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Write each segment's model and its forecast at several prediction interval widths."""
    result = forecast_segments(*_build_ledger_job_args(spark, args), args.widths)
    result.forecast.read().orderBy("segment", "ds", "width").show(
        args.rows, truncate=False
    )


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Write daily backtest scores and print pooled error metrics for each segment."""
    config = options.config(spark, args)
    model = options.model(spark, args)
    cashouts_df = read_cashouts(
        spark, options.ledger(args), options.period(args), config.router
    )
    series = segment_series(cashouts_df, config.router)
    scored = backtest_segments(series, args.output, config, options.folds(args), model)
    compute_pooled_metrics(scored.read(), SEGMENT_KEYS).orderBy("segment").show(
        args.rows
    )


def wallet_fit(spark: SparkSession, args: Namespace) -> None:
    """Write each wallet's fitted models and their fit status."""
    print(fit_wallets(*_build_ledger_job_args(spark, args)).status.notes())


def score(spark: SparkSession, args: Namespace) -> None:
    """Write forecasts from saved models at several prediction interval widths, without refitting."""
    settings = (
        options.config(spark, args).calendar,
        options.model(spark, args),
        args.widths,
    )
    print(*score_models(_read_models(spark, args), args.output, *settings).folders())


def try_routing(spark: SparkSession, args: Namespace) -> None:
    """Print the amounts that would be rerouted from each current segment to the proposed ones."""
    settings = args.proposed, options.period(args), options.config(spark, args).router
    impact = preview_routing_changes(spark, options.ledger(args), *settings)
    impact.orderBy("present_segment", "proposed_segment").show(
        args.rows, truncate=False
    )


def calendar(spark: SparkSession, args: Namespace) -> None:
    """Build a holiday calendar from a rules table and write it as a plain Parquet folder."""
    rules = options.table(spark, args.rules, schemas.HOLIDAY_RULES)
    calendar_df = build_rule_calendar(rules, *args.years, args.scopes)
    export = ExportFolder(spark, args.output).replace(
        calendar_df, "parquet", [], {"years": args.years}
    )
    export.read().orderBy("country", "ds", "holiday").show(args.rows, truncate=False)


def ledger_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the ledger by month, extract the period from it, and print the control totals."""
    result = archive_and_extract(
        spark, options.ledger(args), args.output, options.period(args)
    )
    result.control_totals.orderBy(LEDGER_MONTH).show(args.rows)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing plans for past run dates."""
    config = options.config(spark, args)
    model = options.model(spark, args)
    backfilled_dates = backfill_plans(
        spark,
        options.ledger(args),
        args.output,
        args.run_dates,
        config,
        args.start,
        model,
    )
    print(f"wrote {len(backfilled_dates)} plans:", *backfilled_dates)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the cash-out history from the ledger."""
    table = extract_cashouts(
        spark, options.ledger(args), args.output, options.period(args)
    )
    print(*table.folders())


def merge_series(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of newly posted rows into the stored segment series."""
    router = options.config(spark, args).router
    required_columns = list(dict.fromkeys([*router.ledger_columns, "dat_posted"]))
    ledger = read_ledger(
        spark,
        options.ledger(args),
        options.period(args),
        required_columns,
        open_ended=True,
    )
    incremental_df = filter_by_posting_date(
        cashouts(ledger, args.start), args.posted_since, args.posted_until
    )
    table = StoredTable(spark, args.output)
    is_new = merge_load(table, args.load_no, incremental_df, router)
    print(f"load {args.load_no}", "merged" if is_new else "was already applied")


def corridor_forecast(spark: SparkSession, args: Namespace) -> None:
    """Write and print one corridor's raw and operating forecast."""
    result = forecast_corridor(
        spark,
        args.csv_folder,
        args.output,
        options.corridor(args),
        args.run_date,
        options.config(spark, args).calendar,
        options.model(spark, args),
        not args.single_lines,
        args.encoding,
    )
    for table in (result.raw, result.operating):
        table.read().orderBy("ds").show(args.rows)


def corridor_backtest(spark: SparkSession, args: Namespace) -> None:
    """Print one corridor's pooled backtest error metrics."""
    folders = args.csv_folder, args.store_in or new_scratch_path(spark, "corridor")
    config = options.config(spark, args)
    model = options.model(spark, args)
    settings = options.corridor(args), options.folds(args), config.calendar, model
    read_options = not args.single_lines, args.encoding
    backtest_corridor(spark, *folders, *settings, *read_options).metrics.show()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV payout exports into a typed table and quarantine invalid records."""
    fields = StructType.fromDDL(args.extra_columns) if args.extra_columns else []
    extra_columns = {field.name: field.dataType.simpleString() for field in fields}
    payouts, quarantine = ingest_payout_files(
        spark,
        args.csv_folder,
        args.output,
        extra_columns,
        not args.single_lines,
        args.encoding,
    )
    print(
        f"loaded {payouts.read().count()} records and set aside {quarantine.notes()['rejected']}"
    )


def sheet_reload(spark: SparkSession, args: Namespace) -> None:
    """Refresh the funding table from each sheet's latest valid export."""
    initial_df = options.table(spark, args.initial_rows, schemas.FUNDING_ROWS)
    result = reload_sheets(
        options.load_sheets_from_args(spark, args),
        args.output,
        initial_df,
        keep=args.keep,
    )
    _show_errors_first(result.report.read(), args.rows)


def sheet_publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh a catalog table from each sheet's latest valid export, and reconcile its rows."""
    result = publish_sheets(
        options.load_sheets_from_args(spark, args),
        args.table,
        args.keep,
        args.table_folder,
    )
    errors = result.report.select("sheet_id", "error", "bad_row_no")
    _show_errors_first(
        result.reconciliation.join(errors, "sheet_id", "left"), args.rows
    )


def sheet_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge sheet exports into the funding table by date."""
    exports = read_sheet_exports(spark, args.exports)
    initial_df = options.table(spark, args.initial_rows, schemas.FUNDING_ROWS)
    print(*merge_sheets(exports, args.output, initial_df).folders())


def sheet_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the rows of every valid sheet export, and print their control totals."""
    archive = archive_exports(read_sheet_exports(spark, args.exports), args.output)
    control_totals(archive).orderBy("sheet_id", "export_id").show(args.rows)


def sheet_draft(spark: SparkSession, args: Namespace) -> None:
    """Write the plan as a funding sheet for the next two weeks."""
    exports = current_exports(read_sheet_exports(spark, args.exports), ANY_DELIMITER)
    _, source, *settings = _build_ledger_job_args(spark, args)
    print(draft_sheet(spark, source, exports, *settings, args.sheet_id).path)


def model_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refit the saved wallet models that have expired or drifted, and write the active models."""
    saved_models = conform_to_schema(
        _read_models(spark, args), schemas.SAVED_MODELS, args.models
    )
    config = options.config(spark, args)
    settings = (
        options.period(args),
        config.router,
        config.calendar,
        options.model(spark, args),
    )
    active_models = refresh_models(
        spark, options.ledger(args), saved_models, args.output, *settings
    )
    active_models.read().groupBy("action", "reason").count().orderBy(
        "action", "reason"
    ).show()
    print(*active_models.folders())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job on a landing folder."""

    def build_landing_zone(table: str = "wallet_transactions") -> Landing:
        return Landing(spark, args.landing, table, args.files_per_batch)

    config = options.config(spark, args)
    sink_kwargs = {"output": args.output, "interval": args.interval}
    ledger_kwargs = {**sink_kwargs, "start": args.start}
    match args.stream:
        case "segment-series":
            job = ledger_streams.track_segment_series(
                build_landing_zone(), config.router, **ledger_kwargs
            )
        case "trailing-outflow":
            job = ledger_streams.track_trailing_outflow(
                build_landing_zone(), config.router, **ledger_kwargs
            )
        case "unique-cashouts":
            job = ledger_streams.append_unique_cashouts(
                build_landing_zone(), config.router, **ledger_kwargs
            )
        case "alerts":
            if not args.forecast_dir:
                raise SystemExit("alerts need --forecast-dir")
            job = watch_high_scenarios(
                build_landing_zone(), config.router, args.forecast_dir, **ledger_kwargs
            )
        case "plan":
            settings = {
                "period": options.period(args),
                "model": options.model(spark, args),
            }
            job = ledger_streams.refresh_funding_plan(
                build_landing_zone(), config, **settings, **sink_kwargs
            )
        case "provider-totals":
            job = export_streams.track_provider_totals(
                build_landing_zone("payout_csv_lines"), **sink_kwargs
            )
        case _:
            job = export_streams.track_sheets(
                build_landing_zone("sheet_exports"), **sink_kwargs
            )
    print(job.wait().path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables and print its first rows."""
    query_fn = named_queries()[args.query]
    available_kwargs = {
        "period": options.period(args),
        "model": options.model(spark, args),
        "folds": options.folds(args),
        "corridor": options.corridor(args),
        "output": args.store_in,
    }
    query_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query_fn).parameters
        if name in available_kwargs
    }
    query_fn(spark, args.data_dir, **query_kwargs).show(args.rows, truncate=False)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table or report written by a job."""
    report = ExportFolder(spark, args.folder)
    dataset = report if report.exists() else StoredTable(spark, args.folder)
    dataset.read().show(args.rows, truncate=False)


def stale(spark: SparkSession, args: Namespace) -> None:
    """List the stale folders that a stored table no longer needs."""
    for folder in StoredTable(spark, args.folder).stale_folders():
        print(folder)


COMMANDS = {
    funding_report: (*_LEDGER_JOB_OPTIONS, *_MODEL_OPTIONS, "--format", "--rows"),
    forecast: (*_LEDGER_JOB_OPTIONS, *_FIT_OPTIONS, "--widths", "--rows"),
    backtest: (*_LEDGER_JOB_OPTIONS, *_MODEL_OPTIONS, *_FOLD_OPTIONS, "--rows"),
    wallet_fit: (*_LEDGER_JOB_OPTIONS, *_FIT_OPTIONS),
    score: (
        "--models",
        *_CALENDAR_OPTIONS,
        "--run-date",
        "--regressors",
        "--widths",
        "--output",
    ),
    try_routing: (
        *_LEDGER_OPTIONS,
        *_PERIOD_OPTIONS,
        *_ROUTING_OPTIONS,
        "--proposed",
        "--rows",
    ),
    calendar: ("rules", "--years", "--scopes", "--output", "--rows"),
    ledger_archive: (*_LEDGER_OPTIONS, *_PERIOD_OPTIONS, "--output", "--rows"),
    backfill: (
        *_LEDGER_OPTIONS,
        "--start",
        "--run-dates",
        *_CONFIG_OPTIONS,
        *_MODEL_OPTIONS,
        "--output",
    ),
    extract: (*_LEDGER_OPTIONS, *_PERIOD_OPTIONS, "--output"),
    merge_series: (
        *_LEDGER_OPTIONS,
        "--start",
        *_LOAD_OPTIONS,
        *_ROUTING_OPTIONS,
        "--output",
    ),
    corridor_forecast: (
        *_CORRIDOR_JOB_OPTIONS,
        "--band-width",
        "--run-date",
        "--output",
        "--rows",
    ),
    corridor_backtest: (*_CORRIDOR_JOB_OPTIONS, *_FOLD_OPTIONS, "--store-in"),
    ingest: (*_CSV_OPTIONS, "--extra-columns", "--output"),
    sheet_reload: (*_SHEET_OPTIONS, "--large-files", "--keep", "--rows"),
    sheet_publish: (
        "--exports",
        "--large-files",
        "--keep",
        "--table",
        "--table-folder",
        "--rows",
    ),
    sheet_merge: _SHEET_OPTIONS,
    sheet_archive: ("--exports", "--output", "--rows"),
    sheet_draft: (*_LEDGER_JOB_OPTIONS, *_FIT_OPTIONS, "--exports", "--sheet-id"),
    model_refresh: (*_LEDGER_JOB_OPTIONS, "--prior-scale", "--models"),
    stream: (
        "stream",
        *_LANDING_OPTIONS,
        *_PERIOD_OPTIONS,
        *_CONFIG_OPTIONS,
        "--forecast-dir",
        *_MODEL_OPTIONS,
        "--output",
    ),
    query: (
        "query",
        "--data-dir",
        *_PERIOD_OPTIONS,
        *_CORRIDOR_OPTIONS,
        *_MODEL_OPTIONS,
        *_FOLD_OPTIONS,
        "--store-in",
        "--rows",
    ),
    show: ("folder", "--rows"),
    stale: ("folder",),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand also gets defaults for options it does not expose."""
    parser = ArgumentParser(
        prog="cashtide", description="Payout forecasting and cash planning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    defaults = {
        option.removeprefix("--").replace("-", "_"): spec.get("default")
        for option, spec in options.OPTIONS.items()
    }
    defaults["run_date"] = datetime.now(timezone.utc).date()
    for action, command_options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in (*command_options, "--list-working"):
            subparser.add_argument(option, **options.OPTIONS[option])
        subparser.set_defaults(action=action, **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cashtide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.action(spark, args)
    if args.list_working:
        for folder, size in get_working_folder_sizes(spark).items():
            print(size, folder)


def _build_ledger_job_args(spark: SparkSession, args: Namespace) -> tuple:
    """Return the common leading job arguments: session, source, output, period, config and model."""
    settings = (
        options.period(args),
        options.config(spark, args),
        options.model(spark, args),
    )
    return spark, options.ledger(args), args.output, *settings


def _read_models(spark: SparkSession, args: Namespace) -> DataFrame:
    table = StoredTable(spark, args.models)
    is_stored_table = not args.models.startswith(CATALOG_PREFIX) and table.exists()
    return table.read() if is_stored_table else read_source(spark, args.models)


def _show_errors_first(report: DataFrame, num_rows: int) -> None:
    report.orderBy(report.error.isNull(), "sheet_id").show(num_rows)
