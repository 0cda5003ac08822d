"""Command-line options and helpers that build settings and sources from parsed arguments."""

import json
from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cashtide.configuration import Configuration
from cashtide.jobs.sheet_sync import PINNED_ROW_CONDITION
from cashtide.operators.holiday_rules import NATIONWIDE
from cashtide.operators.series import WALLET_KEYS
from cashtide.operators.sheet_loads import SheetLoad, load_exports, load_large_files
from cashtide.plans.catalog import named_queries
from cashtide.presets import Corridor
from cashtide.settings import (
    BAND_WIDTHS,
    HOLIDAY_MODES,
    BacktestFolds,
    ModelSettings,
    Period,
    Regressors,
)
from cashtide.sources import schemas
from cashtide.sources.ledger import LedgerSource, PartitionedLedger, WarehouseTable
from cashtide.sources.sheet_files import FILES_PREFIX, read_sheet_exports
from cashtide.sources.tables import conform_to_schema, read_source

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_JSON_ARG_KWARGS = {
    "type": lambda path: json.loads(Path(path).read_text()),
    "metavar": "FILE.json",
}

STREAMS = (
    "segment-series",
    "trailing-outflow",
    "unique-cashouts",
    "alerts",
    "plan",
    "provider-totals",
    "sheets",
)

OPTIONS = {
    "--ledger": {
        "required": True,
        "help": "a Parquet path, an archive, table:NAME or a jdbc: URL",
    },
    "--ledger-partitions": {
        "nargs": "+",
        "help": "such as year=%%Y month=%%m, to skip partitions",
    },
    "--warehouse-table": {"help": "the ledger's table behind a jdbc: URL"},
    "--warehouse-properties": {**_JSON_ARG_KWARGS, "help": "JDBC properties"},
    "--csv-folder": {"required": True, "help": "a folder of CSV payout exports"},
    "--single-lines": {"action": "store_true", "help": "no quoted field spans lines"},
    "--encoding": {
        "default": "utf-8",
        "help": "or one with a byte per character, like cp1252",
    },
    "--extra-columns": {
        "help": "further columns to load, such as 'id bigint, memo string'"
    },
    "--exports": {
        "required": True,
        "help": "a Parquet path, table:NAME or files:FOLDER",
    },
    "--large-files": {"action": "store_true", "help": "read each sheet file in splits"},
    "--keep": {
        "default": PINNED_ROW_CONDITION,
        "help": "SQL for the old rows that survive a refresh",
    },
    "--table": {"required": True, "help": "the name of the catalog table to publish"},
    "--table-folder": {"help": "where its versions go; default: its database's folder"},
    "--initial-rows": {"help": "the rows that a new funding table starts with"},
    "--sheet-id": {
        "type": int,
        "default": 0,
        "help": "the sheet that a draft is named for",
    },
    "--models": {
        "required": True,
        "help": "a Parquet path or table:NAME, or a job's output",
    },
    "--data-dir": {"required": True, "help": "a folder of input tables"},
    "--config-dir": {
        "help": "a folder with registry, rules and calendar; default: built in"
    },
    "--conditions": {
        **_JSON_ARG_KWARGS,
        "help": "SQL conditions by segment, in place of the rules",
    },
    "--proposed": {
        **_JSON_ARG_KWARGS,
        "required": True,
        "help": "SQL conditions by segment",
    },
    "--holiday-rules": {
        "help": "a table of rules, whose countries get calendars built from it"
    },
    "--years": {
        "type": int,
        "nargs": 2,
        "required": True,
        "metavar": ("FIRST", "LAST"),
    },
    "--scopes": {"nargs": "+", "default": NATIONWIDE, "help": "such as public bank"},
    "--forecast-dir": {
        "help": "a folder with forecast_runs and forecast_points, for alerts"
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--store-in": {
        "help": "the folder for what is stored on the way; default: a scratch one"
    },
    "--start": {
        **_DATE_ARG_KWARGS,
        "default": Period.start,
        "help": "the first day of history",
    },
    "--run-date": {**_DATE_ARG_KWARGS, "help": "default: today in UTC"},
    "--run-dates": {**_DATE_ARG_KWARGS, "nargs": "+", "required": True},
    "--prior-scale": {"type": float, "default": ModelSettings.prior_scale},
    "--holiday-mode": {"choices": HOLIDAY_MODES, "default": ModelSettings.holiday_mode},
    "--regressors": {
        "help": "a table with ds, optionally id_wallet or segment, and the values"
    },
    "--flags": {
        "nargs": "+",
        "default": (),
        "help": "the regressors not to standardise",
    },
    "--band-width": {
        "type": float,
        "default": ModelSettings.band_width,
        "help": "in percent",
    },
    "--widths": {
        "type": float,
        "nargs": "+",
        "default": BAND_WIDTHS,
        "help": "of the bands",
    },
    "--providers": {"nargs": "+", "default": Corridor.providers},
    "--country": {"default": Corridor.country},
    "--holiday-country": {
        "help": "a code of the calendar; default: the destination's own"
    },
    "--first-cutoff": {**_DATE_ARG_KWARGS, "default": BacktestFolds.first_cutoff},
    "--last-cutoff": {**_DATE_ARG_KWARGS, "default": BacktestFolds.last_cutoff},
    "--step-days": {"type": int, "default": BacktestFolds.step_days},
    "--horizon-days": {"type": int, "default": BacktestFolds.horizon_days},
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--load-no": {"type": int, "required": True, "help": "a load is applied only once"},
    "--posted-since": _DATE_ARG_KWARGS,
    "--posted-until": {**_DATE_ARG_KWARGS, "help": "not included"},
    "--landing": {"required": True, "help": "the folder where Parquet files arrive"},
    "--files-per-batch": {"type": int},
    "--interval": {
        "help": "such as '1 minute'; default: work off what has landed and end"
    },
    "--rows": {"type": int, "default": 300, "help": "how many rows to print"},
    "--list-working": {
        "action": "store_true",
        "help": "end by listing the working tables left",
    },
    "stream": {"choices": STREAMS},
    "query": {"choices": sorted(named_queries()), "metavar": "NAME"},
    "rules": {"help": "the holiday rules: a Parquet path or table:NAME"},
    "folder": {"help": "the folder of a stored table"},
}


def period(args: Namespace) -> Period:
    return Period(args.start, args.run_date)


def model(spark: SparkSession, args: Namespace) -> ModelSettings:
    regressors = None
    if args.regressors:
        regressor_df = read_source(spark, args.regressors)
        join_keys = [name for name in WALLET_KEYS if name in regressor_df.columns]
        value_cols = [
            name for name in regressor_df.columns if name not in ("ds", *join_keys)
        ]
        regressors = Regressors(regressor_df, value_cols, args.flags, join_keys)
    return ModelSettings(
        args.prior_scale,
        args.holiday_mode,
        regressors=regressors,
        band_width=args.band_width,
    )


def folds(args: Namespace) -> BacktestFolds:
    return BacktestFolds(
        args.first_cutoff, args.last_cutoff, args.step_days, args.horizon_days
    )


def corridor(args: Namespace) -> Corridor:
    return Corridor(tuple(args.providers), args.country, args.holiday_country)


def config(spark: SparkSession, args: Namespace) -> Configuration:
    if args.config_dir:
        configuration = Configuration.from_folder(spark, args.config_dir)
    else:
        configuration = Configuration.built_in(spark, args.run_date.year)
    if args.conditions:
        configuration = configuration.with_conditions(args.conditions)
    if args.holiday_rules:
        rules = table(spark, args.holiday_rules, schemas.HOLIDAY_RULES)
        configuration = configuration.with_holiday_rules(rules, args.run_date.year)
    return configuration


def ledger(args: Namespace) -> LedgerSource:
    if args.ledger.startswith("jdbc:"):
        if not args.warehouse_table:
            raise SystemExit("a jdbc: ledger needs --warehouse-table")
        properties = args.warehouse_properties or {}
        return WarehouseTable(args.ledger, args.warehouse_table, properties=properties)
    if args.ledger_partitions:
        partition_formats = dict(spec.split("=", 1) for spec in args.ledger_partitions)
        return PartitionedLedger(args.ledger, partition_formats)
    return args.ledger


def load_sheets_from_args(spark: SparkSession, args: Namespace) -> SheetLoad:
    if not args.large_files:
        return load_exports(read_sheet_exports(spark, args.exports))
    if not args.exports.startswith(FILES_PREFIX):
        raise SystemExit(f"--large-files needs --exports {FILES_PREFIX}FOLDER")
    return load_large_files(spark, args.exports.removeprefix(FILES_PREFIX))


def table(spark: SparkSession, source: str | None, schema: str) -> DataFrame | None:
    return (
        conform_to_schema(read_source(spark, source), schema, source)
        if source
        else None
    )
