"""End-to-end tests for each CLI command, from arguments to printed output."""

import json

import pytest

from cashtide.cli import main
from cashtide.options import STREAMS
from cashtide.sources.schemas import PAYOUT_HEADER
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import read_table
from tests.support.rows import day, date_range, make_df

RUN_DATE_ARG = " --run-date 2026-02-02"


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    ledger = f"{tiny_dir}/wallet_transactions.parquet"
    paths = {"data": tiny_dir, "ledger": ledger, "tmp": tmp_path}

    def run_command(command: str) -> str:
        main([arg.format(**paths) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_funding_report(run):
    command = "funding-report --ledger {ledger} --output {tmp} --holiday-mode union --format csv"
    output = run(command + RUN_DATE_ARG)
    assert "NULL" not in output
    assert "Escenario Alto" in output and output.count("incluye sab + dom") > 20
    assert "Bamboo-Cobre" in run("show {tmp}/run_date=2026-02-02")


def test_ledger_jobs(run):
    first, second = (
        run("extract --ledger {ledger} --output {tmp}/copy" + RUN_DATE_ARG)
        for _ in range(2)
    )
    assert "write=00000002" in second and run("stale {tmp}/copy") == first
    backfill = "backfill --ledger {ledger} --config-dir {data} --output {tmp}"
    assert "wrote 1 plans: 2026-01-05" in run(backfill + " --run-dates 2026-01-05")
    merge = "merge-series --ledger {ledger} --output {tmp}/s --load-no 1 --posted-since 2026-01-01"
    assert "merged" in run(merge)
    assert "already applied" in run(merge)


def test_routing_preview_and_report_apply_conditions_to_archived_ledger(run, tmp_path):
    (tmp_path / "new.json").write_text(json.dumps({"large": "amount_trx >= 200"}))
    assert "undated" in run(
        "ledger-archive --ledger {ledger} --output {tmp}/old" + RUN_DATE_ARG
    )
    preview = run(
        "try-routing --ledger {tmp}/old --proposed {tmp}/new.json" + RUN_DATE_ARG
    )
    assert "|zamp|large|" in preview.replace(" ", "")
    command = "funding-report --ledger {tmp}/old --conditions {tmp}/new.json --output {tmp}/out"
    assert run(command + RUN_DATE_ARG).count("|large") == 14


def test_custom_regressors_and_calendars(spark, run, tmp_path):
    rows = [(ds, ds.day) for ds in date_range(day("2025-01-01"), 500)]
    make_df(spark, "ds date, nth int", rows).write.parquet(str(tmp_path / "x"))
    custom_args = (
        " --regressors {tmp}/x --holiday-rules {data}/holiday_rules.parquet"
        + RUN_DATE_ARG
    )
    assert "{nth -> " in run(
        "forecast --ledger {ledger} --widths 90 --output {tmp}/f" + custom_args
    )
    assert "write=00000001" in run(
        "score --models {tmp}/f/models --output {tmp}/s" + custom_args
    )
    assert "zamp" in run("backtest --ledger {ledger} --output {tmp}/b" + custom_args)
    assert "'failed': 0" in run(
        "wallet-fit --ledger {ledger} --output {tmp}/w" + custom_args
    )
    assert "|UY" in run(
        "calendar {data}/holiday_rules.parquet --years 2026 2026 --output {tmp}/c"
    )


def test_csv_jobs(run, tmp_path):
    lines = [
        f"{ds} 10:00:00,70,ACME,PERU,SENT_TO_BANK"
        for ds in date_range(day("2025-11-04"), 90)
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text(
        "\n".join([",".join(PAYOUT_HEADER), *lines, "cut,off"])
    )
    corridor_args = (
        "--csv-folder {tmp}/csv --providers ACME --country PERU --holiday-country US"
    )
    assert "90 records and set aside 1" in run(
        "ingest --csv-folder {tmp}/csv --output {tmp}/typed"
    )
    assert "|2026-02-06|      5|" in run(
        "corridor-forecast --output {tmp}/out " + corridor_args + RUN_DATE_ARG
    )
    fold_args = " --first-cutoff 2025-12-18 --step-days 7 --horizon-days 5"
    assert "|0.0|0.0|0.0|15|3|" in run(
        "corridor-backtest " + corridor_args + fold_args
    ).replace(" ", "")


def test_sheet_jobs(run, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/3-8.csv").write_text("\n\nDate/Platform,Wise\n2026-02-02,7.25\n")
    output = run("sheet-reload --exports files:{tmp}/files --output {tmp}")
    assert "|3|8|1|8|" in output.replace(" ", "")
    assert "7.25" in run("show {tmp}/funding")
    output = run(
        "sheet-publish --exports files:{tmp}/files --large-files --table published"
    )
    assert "|3|8|0|0|0|1|1|1|" in output.replace(" ", "")
    source_args = "--exports {data}/sheet_exports.parquet --initial-rows {data}/funding_rows.parquet"
    assert "write=00000001" in run("sheet-merge --output {tmp}/merged " + source_args)


def test_sheet_draft_can_be_archived_as_export(run):
    source_args = (
        "--ledger {ledger} --config-dir {data} --exports {data}/sheet_exports.parquet"
    )
    assert "4-20260202.csv" in run(
        "sheet-draft --output {tmp}/in --sheet-id 4 " + source_args + RUN_DATE_ARG
    )
    output = run("sheet-archive --exports files:{tmp}/in --output {tmp}/out")
    assert "|20260202|4|comma|14|14|" in output.replace(" ", "")


def test_model_refresh(run):
    source_args = (
        "--ledger {ledger} --config-dir {data} --models {data}/saved_models.parquet"
    )
    assert "expired" in run(
        "model-refresh --output {tmp} " + source_args + RUN_DATE_ARG
    )


@pytest.mark.parametrize("name", STREAMS)
def test_streams(spark, run, tiny_dir, tmp_path, name):
    source_tables = {"provider-totals": "payout_csv_lines", "sheets": "sheet_exports"}
    source_df = read_table(
        spark, tiny_dir, source_tables.get(name, "wallet_transactions")
    )
    source_df.write.parquet(str(tmp_path / "in"))
    path_args = "--landing {tmp}/in --output {tmp}/out --forecast-dir {data}"
    table_path = run(f"stream {name} {path_args}" + RUN_DATE_ARG)
    assert not StoredTable(spark, table_path.strip()).read().isEmpty()


def test_query(run):
    assert "no_data" in run("query segment_run_status --data-dir {data}" + RUN_DATE_ARG)


def test_jdbc_source_requires_warehouse_table(run):
    with pytest.raises(SystemExit, match="--warehouse-table"):
        run("extract --ledger jdbc:x://host.invalid --output {tmp}")
