"""Tests for batch job output on disk, including after interruptions and reruns."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower

from cashtide.configuration import Configuration
from cashtide.jobs.backfill import backfill_plans, get_plan_table, read_plans
from cashtide.jobs.corridor import backtest_corridor, forecast_corridor
from cashtide.jobs.funding_report import publish_funding_report
from cashtide.jobs.report_archive import publish_reports
from cashtide.jobs.sheet_sync import merge_sheets, reload_sheets
from cashtide.operators.payouts import parse_lines, rejected
from cashtide.plans import corridors, demand, ledger, ledger_sql, sheets, sheets_sql
from cashtide.plans.inputs import Inputs
from cashtide.presets import Corridor
from cashtide.settings import BacktestFolds, Period
from cashtide.sources import schemas
from cashtide.sources.stored import StoredTable
from tests.support import plain_inputs
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.plain_model import ReferenceModel, backtest
from tests.support.rows import (
    RUN_DATE,
    make_cashout,
    day,
    date_range,
    make_sheet_export,
    make_df,
    table,
    write_rows,
)
from tests.support.stops import stopped_at_write


@pytest.fixture(scope="module")
def config(spark):
    return Configuration.built_in(spark, 2026)


def write_constant_ledger(path: Path, amount: int) -> str:
    """Write a ledger with a constant daily amount: 60 days for zamp and 3 days for bvnk."""
    days = date_range(day("2025-12-04"), 60)
    rows = [make_cashout(0, ds, amount) for ds in days]
    rows += [make_cashout(0, ds, amount, cod_provider="BVNK") for ds in days[:3]]
    return write_rows(path, "wallet_transactions", rows)


def read_csv_rows(directory: str) -> list[list[str]]:
    files = sorted(Path(directory.removeprefix("file:")).rglob("*.csv"))
    return [row for file in files for row in csv.reader(file.read_text().splitlines())]


def test_report_has_labelled_sections_and_logs_skipped_segments(
    spark, config, tmp_path, caplog
):
    source = write_constant_ledger(tmp_path / "ledger.parquet", 100)
    report = publish_funding_report(
        spark, source, tmp_path, Period(), config, file_format="csv"
    )
    report_dir = report.path
    assert "run_date=2026-02-02" in report_dir
    assert [path.name for path in Path(report_dir).glob("tab=*")] == ["tab=005-zamp"]
    header, *rows = read_csv_rows(report_dir)
    assert header[3:] == ["Fecha", "Dia", "Nota", "Prediccion", "Escenario Alto"]
    assert rows[4][2:] == [
        "ZAMP",
        "2026-02-06",
        "4",
        "incluye sab + dom",
        "300.0",
        "300.0",
    ]
    assert (len(rows), report.notes()["processed"], len(report.notes()["skipped"])) == (
        14,
        1,
        14,
    )
    assert "skipped bvnk: too_short (3 days)" in caplog.text


def test_report_rerun_overwrites_only_its_run_date(spark, config, tmp_path):
    def publish(run_date, amount):
        source = write_constant_ledger(tmp_path / f"{amount}.parquet", amount)
        return publish_funding_report(
            spark, source, tmp_path, Period(run_date=run_date), config
        )

    previous_report = publish(day("2026-02-01"), 10)
    current_report = publish(RUN_DATE, 20)
    publish(RUN_DATE, 30)
    agg_exprs = (count("*"), F.min("Prediccion"))
    assert collect_sorted_tuples(previous_report.read().agg(*agg_exprs)) == [(14, 10)]
    assert collect_sorted_tuples(current_report.read().agg(*agg_exprs)) == [(14, 30)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_direct_read_returns_one_report_after_interruption_and_rerun(
    spark, config, tmp_path, file_format
):
    output = str(tmp_path / "reports")

    def publish(amount):
        source = write_constant_ledger(tmp_path / f"{amount}.parquet", amount)
        publish_funding_report(
            spark, source, output, Period(), config, file_format=file_format
        )

    def read_summary(path):
        df = spark.read.load(path, file_format, header=True, inferSchema=True)
        return collect_sorted_tuples(df.agg(count("*"), F.min("Prediccion")))

    publish(20)
    with stopped_at_write(1):
        publish(10)
    assert read_summary(output) == [(14, 20)]
    publish(30)
    assert (
        read_summary(output)
        == read_summary(f"{output}/run_date={RUN_DATE}")
        == [(14, 30)]
    )


def test_similar_segment_names_get_distinct_partitions(spark, config, tmp_path):
    names = [
        "peru-usd",
        "peru_usd",
        "peru/usd",
        "Peru-USD",
        "perú",
        "",
        "x" * 300,
        "x" * 301,
    ]
    registry = [
        {"segment": name, "report_order": 1, "display_name": "Peru"} for name in names
    ]
    rules = [{"rule_id": n, "segment": name} for n, name in enumerate(names)]
    tables = table(spark, "segment_registry", registry), table(
        spark, "segment_rules", rules
    )
    source = write_constant_ledger(tmp_path / "ledger.parquet", 100)
    custom_config = Configuration(*tables, config.calendar)
    report_df = publish_funding_report(
        spark, source, tmp_path, Period(), custom_config
    ).read()
    sections = collect_sorted_tuples(
        report_df.select("segment", lower("tab")).distinct()
    )
    assert [name for name, _ in sections] == sorted(names)
    assert len({partition for _, partition in sections}) == len(names)


def test_resumed_backfill_writes_only_missing_plans(spark, config, tmp_path):
    source = write_constant_ledger(tmp_path / "ledger.parquet", 100)
    output = str(tmp_path / "plans")
    run_dates = date_range(day("2025-12-29"), 3, 7)
    with stopped_at_write(2):
        backfill_plans(spark, source, output, run_dates, config)
    assert [get_plan_table(spark, output, ds).exists() for ds in run_dates] == [
        True,
        False,
        False,
    ]
    assert backfill_plans(spark, source, output, run_dates, config) == run_dates[1:]
    assert backfill_plans(spark, source, output, run_dates, config) == []
    counts_df = (
        read_plans(spark, output, run_dates)
        .groupBy("run_date", "observed_days")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (run_dates[1], 32, 14),
        (run_dates[2], 39, 14),
    ]


@pytest.mark.parametrize("finished", [False, True])
def test_resumed_merge_applies_each_load_exactly_once(
    spark, odd_dir, tmp_path, finished
):
    with stopped_at_write(2, finished):
        ledger.daily_series_merge(spark, odd_dir, output=str(tmp_path))
    assert StoredTable(spark, tmp_path).notes() == {
        "loads": [1, 2] if finished else [1]
    }
    merged_df = ledger.daily_series_merge(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(merged_df, run_sql(odd_dir, ledger_sql.DAILY_SERIES_MERGE))


def test_ingest_is_idempotent_and_quarantines_rejected_lines(spark, odd_dir, tmp_path):
    first_run_rows = records(corridors.payout_csv_ingest(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        corridors.payout_csv_ingest(spark, odd_dir, str(tmp_path)), first_run_rows
    )
    quarantine_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert quarantine_df.count() == sum(
        row["status"] == "rejected" for row in first_run_rows
    )
    assert quarantine_df.exceptAll(Inputs(spark, odd_dir).payout_lines).isEmpty()


def test_wide_export_writes_csv_sorted_by_date(spark, tiny_dir, tmp_path):
    for _ in range(2):
        wide_df = demand.segment_outflow_wide(spark, tiny_dir, output=str(tmp_path))
    header, *rows = read_csv_rows(str(tmp_path))
    assert header == wide_df.columns
    days = [str(ds) for (ds,) in collect_sorted_tuples(wide_df.select("ds").distinct())]
    assert [row[0] for row in rows] == days
    assert spark.read.csv(str(tmp_path), header=True).count() == len(days)


def test_republishing_overwrites_only_matching_run_dates(spark, config, tmp_path):
    day1, day2, day3 = date_range(RUN_DATE, 3)
    points_df = make_df(
        spark,
        schemas.FORECAST_POINTS,
        [(run_id, day3, run_id, 0, 9) for run_id in range(1, 6)],
    )

    def publish(*runs):
        runs = make_df(spark, schemas.FORECAST_RUNS, runs)
        archive_df = publish_reports(
            runs, points_df, config.registry, str(tmp_path)
        ).read()
        return collect_sorted_tuples(
            archive_df.select("run_date", "segment", "prediccion")
        )

    publish((1, 1, "zamp", day1), (2, 1, "zamp", day2), (3, 1, "zamp", day3))
    actual = publish((4, 1, "wise", day2), (99, 1, "zamp", day3))
    assert actual == [(day1, "zamp", 1), (day2, "wise", 4)]


def test_archived_report_is_stored_in_registry_order(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    (archive_dir,) = publish_reports(
        inputs.runs, inputs.points, inputs.registry, str(tmp_path)
    ).folders()
    files = sorted(Path(archive_dir, f"run_date={RUN_DATE}").glob("*.parquet"))
    columns = [pq.read_table(file)["report_order"].drop_null() for file in files]
    order = [value for column in columns for value in column.to_pylist()]
    assert order == sorted(order) and len(set(order)) > 1


def test_corridor_jobs_read_csv_directory(spark, odd_dir, tmp_path):
    files_sql = """
        SELECT file_id, string_agg(line_text || chr(13) || chr(10), '' ORDER BY line_no) AS text
        FROM payout_csv_lines GROUP BY file_id"""
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for file in run_sql(odd_dir, files_sql):
        (csv_dir / f"{file['file_id']}.csv").write_bytes(file["text"].encode())
    calendar_df = Inputs(spark, odd_dir).calendar
    holidays = plain_inputs.load_country_holidays(odd_dir)["CO"]
    model = ReferenceModel(plain_inputs.load_colombia_series(odd_dir), holidays)

    forecast = forecast_corridor(
        spark, str(csv_dir), tmp_path, Corridor(), RUN_DATE, calendar_df
    )
    expected_plan = [
        {**row, "dia_num": row["dia_num"] + 1} for row in model.plan(RUN_DATE)
    ]
    for row in expected_plan:
        del row["observed_days"]
    expected_raw = [{"ds": ds, **model.floored(ds)} for ds in model.horizon()]
    assert_same_rows(forecast.operating.read(), expected_plan, 0.01)
    assert_same_rows(forecast.raw.read(), expected_raw, 0.01)

    errors = [row["error_abs"] for row in backtest(model.series, holidays)]
    backtest_result = backtest_corridor(
        spark, str(csv_dir), tmp_path / "b", Corridor(), BacktestFolds(), calendar_df
    )
    rejected_df = rejected(parse_lines(Inputs(spark, odd_dir).payout_lines)).drop(
        "file_id"
    )
    for quarantine in (forecast.quarantine, backtest_result.quarantine):
        assert_same_rows(quarantine.read().select("line_no", "line_text"), rejected_df)
    metrics = backtest_result.metrics.first()
    assert (metrics.days_evaluated, metrics.folds) == (len(errors), 7)
    assert metrics.mae == round(sum(errors) / len(errors))
    empty_corridor = Corridor(country="NOWHERE")
    backtest_result = backtest_corridor(
        spark,
        str(csv_dir),
        tmp_path / "b",
        empty_corridor,
        BacktestFolds(),
        calendar_df,
    )
    assert collect_sorted_tuples(backtest_result.metrics) == [(None, None, None, 0, 0)]


def test_corridor_supports_any_holiday_country_in_calendar(spark, tmp_path):
    days = date_range(day("2025-11-04"), 90)
    holidays = [*days[5::17], day("2026-02-10")]
    lines = [
        f"{ds} 10:00:00,{20 if ds in holidays else 70},ACME,CHILE,SENT_TO_BANK"
        for ds in days
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(schemas.PAYOUT_HEADER), *lines])
    )
    calendar_df = make_df(
        spark, schemas.HOLIDAY_CALENDAR, [("CL", ds, "Feast") for ds in holidays]
    )
    corridor = Corridor(("ACME",), "CHILE", holiday_country="CL")
    forecast = forecast_corridor(
        spark, str(tmp_path / "a.csv"), tmp_path, corridor, RUN_DATE, calendar_df
    )
    predictions = dict(
        collect_sorted_tuples(forecast.raw.read().select("ds", F.round("yhat")))
    )
    assert predictions.pop(holidays[-1]) == 20 and set(predictions.values()) == {70}


def mask_generated_ids(funding_df) -> list[dict]:
    rows = records(funding_df)
    new_ids = [row["id"] for row in rows if row["export_id"] is not None]
    reserved_ids = {0, None} | {row["id"] for row in rows if row["export_id"] is None}
    assert len(set(new_ids) - reserved_ids) == len(new_ids)
    return [row if row["export_id"] is None else {**row, "id": None} for row in rows]


def test_reload_replaces_unpinned_rows_and_is_idempotent(spark, data_dir, tmp_path):
    expected = run_sql(data_dir, sheets_sql.RELOADED_TABLE_WITHOUT_NEW_IDS)
    for _ in range(2):
        funding_df = sheets.sheet_table_reload(spark, data_dir, str(tmp_path))
        assert_same_rows(mask_generated_ids(funding_df), expected)


def test_interrupted_or_invalid_reload_preserves_existing_rows(spark, tmp_path):
    def reload(*exports):
        return reload_sheets(table(spark, "sheet_exports", exports), str(tmp_path))

    funding, report = reload(
        make_sheet_export(1, 1, "Total\n1"), make_sheet_export(2, 2, "Total\n2")
    )
    new_exports = make_sheet_export(3, 1, "Total\n3\n3"), make_sheet_export(
        4, 2, "Total\n4\n4,4"
    )
    with stopped_at_write(1):
        reload(*new_exports)
    assert collect_sorted_tuples(funding.read().select("sheet_id", "total")) == [
        (1, 1),
        (2, 2),
    ]
    reload(*new_exports)
    assert collect_sorted_tuples(funding.read().select("sheet_id", "total")) == [
        (1, 3),
        (1, 3),
        (2, 2),
    ]
    assert funding.read().select("id").distinct().count() == 3
    assert collect_sorted_tuples(report.read()) == [
        (1, 3, 2, 3, None, None),
        (2, None, None, 4, "too_many_fields", 2),
    ]


def test_incremental_sheet_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)

    def merge_batch(batch: int):
        exports_df = inputs.exports.filter(f"export_id % 2 = {batch}")
        return merge_sheets(
            exports_df, str(tmp_path), inputs.table("funding_rows")
        ).read()

    merge_batch(1)
    with stopped_at_write(1):
        merge_batch(0)
    merge_batch(0)
    merged_df = merge_batch(1).select("sheet_id", "export_id", *schemas.SHEET_COLUMNS)
    assert_same_rows(merged_df, run_sql(odd_dir, sheets_sql.SHEET_TABLE_UPSERT))


def test_reload_accepts_exports_with_different_delimiters(spark, tmp_path):
    exports = [
        make_sheet_export(n, n, f'Wise{sep}Total\n"1,000"{sep}{n}')
        for n, sep in enumerate(",\t|;")
    ]
    exports.append(make_sheet_export(9, 3, "Wise;Total\n1,2"))
    funding, report = reload_sheets(
        table(spark, "sheet_exports", exports), str(tmp_path)
    )
    assert collect_sorted_tuples(funding.read().select("total", "wise")) == [
        (n, 1000) for n in range(4)
    ]
    assert collect_sorted_tuples(report.read().filter("error IS NOT NULL")) == [
        (3, 3, 1, 9, "too_few_fields", 1)
    ]
