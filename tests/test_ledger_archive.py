"""Tests for the monthly ledger archive and partition pruning by period."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr

from cashtide.configuration import Configuration
from cashtide.functions.dates import utc_day
from cashtide.jobs.extract import extract_cashouts
from cashtide.jobs.funding_report import publish_funding_report
from cashtide.jobs.ledger_archive import archive_ledger
from cashtide.settings import Period
from cashtide.sources.ledger import PartitionedLedger, read_ledger
from cashtide.sources.stored import StoredTable
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.plans import get_physical_plan
from tests.support.rows import day, make_df
from tests.support.stops import stopped_at_write

PERIOD = Period(day("2025-11-15"), day("2026-02-01"))


def get_ledger_path(data_dir: str) -> str:
    return f"{data_dir}/wallet_transactions.parquet"


def corrupt_files_except(directory: Path, preserved_partitions: list[str]) -> None:
    """Corrupt data files outside the given partitions so that any job reading them fails."""
    for file in directory.rglob("*.parquet"):
        if not any(f"{partition}/" in str(file) for partition in preserved_partitions):
            file.write_bytes(b"unreadable")


def test_archive_matches_ledger_after_interruption_and_rerun(spark, tiny_dir, tmp_path):
    archive_ledger(spark, get_ledger_path(tiny_dir), tmp_path)
    with stopped_at_write(1):
        archive_ledger(spark, get_ledger_path(tiny_dir), tmp_path)
    archive = archive_ledger(spark, get_ledger_path(tiny_dir), tmp_path)
    expected = run_sql(tiny_dir, "FROM wallet_transactions")
    assert_same_rows(archive.read().drop("ledger_month"), expected)
    assert archive.notes()["n_rows"] == len(expected)


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("amt_transaction IS NOT NULL"),
        lambda df: df.withColumn("amt_transaction", F.abs("amt_transaction")),
    ],
    ids=["rows lost", "amounts changed"],
)
def test_rejects_archive_that_fails_reconciliation(
    spark, odd_dir, tmp_path, monkeypatch, damage
):
    original_load = StoredTable._load
    monkeypatch.setattr(
        StoredTable, "_load", lambda *args: damage(original_load(*args))
    )
    with pytest.raises(RuntimeError, match="the archive has .*, but the ledger has"):
        archive_ledger(spark, get_ledger_path(odd_dir), tmp_path)
    assert not StoredTable(spark, tmp_path).exists()


def test_jobs_read_only_archive_partitions_in_period(spark, tiny_dir, tmp_path):
    archive_path = archive_ledger(
        spark, get_ledger_path(tiny_dir), str(tmp_path / "archive")
    ).path
    corrupt_files_except(Path(archive_path), ["2025-11", "2025-12", "2026-01"])
    config = Configuration.built_in(spark, 2026)
    output = str(tmp_path / "out")
    for job, extra_args in ((extract_cashouts, []), (publish_funding_report, [config])):
        expected = records(
            job(spark, get_ledger_path(tiny_dir), output, PERIOD, *extra_args).read()
        )
        assert expected
        assert_same_rows(
            job(spark, archive_path, output, PERIOD, *extra_args).read(), expected
        )
    assert len(read_ledger(spark, archive_path, PERIOD).inputFiles()) == 3
    assert read_ledger(
        spark, archive_path, Period(day("2001-01-01"), day("2002-01-01"))
    ).isEmpty()


@pytest.mark.parametrize(
    ("columns", "patterns", "spared"),
    [
        (
            {"ledger_month": "date_format(d, 'yyyy-MM')"},
            None,
            ["2025-11", "2025-12", "2026-01"],
        ),
        (
            {"m": "trunc(d, 'month')"},
            {"m": "%Y-%m-01"},
            ["25-11-01", "25-12-01", "26-01-01"],
        ),
        (
            {"y": "year(d)", "m": "month(d)"},
            {"y": "%Y", "m": "%m"},
            ["5/m=11", "5/m=12", "6/m=1"],
        ),
    ],
)
def test_period_prunes_partitions_for_path_and_table_sources(
    spark, odd_dir, tmp_path, columns, patterns, spared
):
    ledger_dir = str(tmp_path / "ledger")
    table_name = f"ledger_by_{'_'.join(columns)}"
    df = spark.read.parquet(get_ledger_path(odd_dir)).withColumn(
        "d", utc_day("dat_transaction")
    )
    df = df.withColumns({column: expr(sql) for column, sql in columns.items()})
    df.write.partitionBy(*columns).saveAsTable(table_name, path=ledger_dir)
    sources = [ledger_dir, f"table:{table_name}"]
    sources = (
        [PartitionedLedger(source, patterns) for source in sources]
        if patterns
        else sources
    )
    open_ended_df = read_ledger(spark, sources[0], PERIOD, open_ended=True)
    assert open_ended_df.count() == df.filter("d >= '2025-11-01'").count()

    expected = collect_sorted_tuples(
        extract_cashouts(spark, get_ledger_path(odd_dir), tmp_path, PERIOD).read()
    )
    for source in sources:
        assert "PartitionFilters: []" not in get_physical_plan(
            read_ledger(spark, source, PERIOD)
        )
        assert (
            collect_sorted_tuples(
                extract_cashouts(spark, source, tmp_path, PERIOD).read()
            )
            == expected
        )
        # Corrupt only after the path read, which may infer its schema from any file.
        # The table read gets its schema from the catalog.
        corrupt_files_except(Path(ledger_dir), spared)


@pytest.mark.parametrize(
    ("formats", "patterns", "is_pruned"),
    [
        ({"m": "M", "y": "yyyy"}, {"m": "%m", "y": "%Y"}, True),
        ({"day": "d.M.yyyy"}, {"day": "%d.%m.%Y"}, True),
        ({"packed": "yyyyMMdd"}, {"packed": "%Y%m%d"}, True),
        ({"other": "yyyyM"}, {"other": "%Y-%m"}, False),
    ],
)
def test_pruning_preserves_in_period_rows_across_partition_formats(
    spark, formats, patterns, is_pruned
):
    in_period = [
        "2025-02-03",
        "2025-02-28",
        "2025-09-09",
        "2025-10-01",
        "2025-12-31",
        "2026-01-31",
    ]
    out_of_period = ["2024-12-05", "2025-01-31", "2026-02-01", "2026-10-01"]
    table_name = f"ledger_spelt_{'_'.join(formats)}"
    dates_df = make_df(
        spark,
        "dat_transaction date",
        [(day(text),) for text in in_period + out_of_period],
    )
    partition_cols = {
        column: date_format("dat_transaction", fmt) for column, fmt in formats.items()
    }
    dates_df.withColumns(partition_cols).write.partitionBy(*formats).saveAsTable(
        table_name
    )

    source = PartitionedLedger(f"table:{table_name}", patterns)
    period = Period(day("2025-02-03"), day("2026-02-01"))
    result_df = read_ledger(spark, source, period, ["dat_transaction"])
    expected = in_period if is_pruned else sorted(in_period + out_of_period)
    assert collect_sorted_tuples(result_df.select(utc_day("dat_transaction"))) == [
        (day(text),) for text in expected
    ]


@pytest.mark.parametrize("pattern", ["%b-%Y", "%m", "%Y-%d", "month"])
def test_rejects_unsupported_partition_date_pattern(pattern):
    with pytest.raises(ValueError, match="partitions must go by %Y"):
        PartitionedLedger("anywhere", {"month": pattern})
