"""Tests for catalog table refreshes, post-write validation, and split-based sheet loading."""

import os
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit

from cashtide.jobs.sheet_publish import publish_sheets
from cashtide.jobs.sheet_sync import reload_sheets
from cashtide.operators.sheet_loads import load_exports, load_large_files
from cashtide.sources import csv_records
from cashtide.sources.catalog_table import CatalogTable
from cashtide.sources.sheet_files import read_sheet_exports
from cashtide.sources.stored import StoredTable
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.rows import make_sheet_export, table

OLD_ROWS = [(1, 1.0, "pinned"), (1, 2.0, None), (1, 3.0, "stale"), (2, 4.0, "stale")]
NEW_ROWS = [(1, 1.0, "pinned"), (1, 10.0, None), (1, 10.0, None), (2, 4.0, "stale")]


@pytest.fixture
def name(spark) -> str:
    """Create a catalog table with a custom column using plain Spark and return its name."""
    table_name = f"default.funding_{uuid4().hex}"
    rows = [
        {"id": row_id, "sheet_id": sheet_id, "total": total, "date_label": note}
        for row_id, (sheet_id, total, note) in enumerate(OLD_ROWS, start=1)
    ]
    funding_df = table(spark, "funding_rows", rows).withColumn(
        "note", col("date_label")
    )
    funding_df.write.saveAsTable(table_name)
    return table_name


@pytest.fixture
def exports(spark):
    rows = [
        make_sheet_export(1, 1, "Total\n10\n10"),
        make_sheet_export(2, 2, "Total\n1,1"),
    ]
    return table(spark, "sheet_exports", rows)


def query_in_new_session(spark, table_name: str) -> list[tuple]:
    return collect_sorted_tuples(
        spark.newSession().sql(f"SELECT sheet_id, total, note FROM {table_name}")
    )


def test_publish_is_visible_in_catalog_and_idempotent(spark, name, exports):
    first_run = publish_sheets(exports, name, keep="note = 'pinned'")
    second_run = publish_sheets(exports, name, keep=lit(True))
    assert query_in_new_session(spark, name) == NEW_ROWS
    assert spark.table(name).columns[-3:] == ["note", "export_id", "row_no"]
    assert collect_sorted_tuples(first_run.reconciliation) == [
        (1, 1, 3, 1, 2, 2, 3, 0),
        (2, None, 1, 1, 0, 0, 1, 0),
    ]
    assert collect_sorted_tuples(second_run.reconciliation) == collect_sorted_tuples(
        first_run.reconciliation
    )
    assert collect_sorted_tuples(second_run.report.select("sheet_id", "error")) == [
        (1, None),
        (2, "too_many_fields"),
    ]


def test_publish_handles_uppercase_columns_and_different_types(spark, name, exports):
    int_columns = {
        "sheet_id": col("sheet_id").cast("int"),
        "export_id": lit(None).cast("int"),
    }
    cast_df = spark.table(name).withColumns(int_columns)
    uppercase_table = f"{name}_capitals"
    cast_df.toDF(*map(str.upper, cast_df.columns)).write.saveAsTable(uppercase_table)
    original_dtypes = spark.table(uppercase_table).dtypes
    for _ in range(2):
        publish_sheets(exports, uppercase_table, keep="note = 'pinned' OR total = 10")
        assert query_in_new_session(spark, uppercase_table) == NEW_ROWS
    assert spark.table(uppercase_table).dtypes == [*original_dtypes, ("row_no", "int")]


@pytest.mark.parametrize("step", ["ADD COLUMNS", "SET LOCATION"])
def test_interrupted_publish_preserves_existing_rows(
    spark, name, exports, monkeypatch, step
):
    original_alter = CatalogTable._alter

    def alter_or_fail(target: CatalogTable, clause: str, **kwargs: str) -> None:
        if clause.startswith(step):
            raise RuntimeError("made-up stop")
        original_alter(target, clause, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(CatalogTable, "_alter", alter_or_fail)
        publish_sheets(exports, name, "id = 1")
    assert query_in_new_session(spark, name) == OLD_ROWS
    publish_sheets(exports, name, "id = 1")
    assert query_in_new_session(spark, name) == NEW_ROWS


@pytest.mark.parametrize(
    "spoil",
    [lambda df: df.filter("row_no = 1"), lambda df: df.withColumn("sheet_id", lit(2))],
    ids=["a row lost", "the wrong sheet"],
)
def test_publish_aborts_if_written_rows_differ_from_validated(
    spark, name, exports, tmp_path, spoil
):
    sheet_load = load_exports(exports)
    sheet_load = sheet_load._replace(rows=spoil(sheet_load.rows))
    for job, target in ((publish_sheets, name), (reload_sheets, str(tmp_path))):
        with pytest.raises(RuntimeError, match="validated .*'rows': 2.*, but wrote"):
            job(sheet_load, target)
    assert query_in_new_session(spark, name) == OLD_ROWS
    assert not StoredTable(spark, tmp_path / "funding").exists()


def test_publish_rejects_partitioned_tables_and_views(spark, name, exports):
    spark.table(name).write.partitionBy("sheet_id").saveAsTable(f"{name}_parts")
    spark.sql(f"CREATE VIEW {name}_view AS SELECT * FROM {name}")
    for target in (f"{name}_parts", f"{name}_view"):
        with pytest.raises(
            ValueError, match="is not a Parquet table without partitions"
        ):
            publish_sheets(exports, target)
        assert query_in_new_session(spark, target) == OLD_ROWS


def test_split_load_matches_whole_file_load(
    spark, odd_dir, tmp_path, set_conf, monkeypatch
):
    large_export = make_sheet_export(
        999, 999, "Date/Platform;Total\r\n" + '"two\r\nlines";1\r\n' * 20_000
    )
    for export in [
        *run_sql(odd_dir, "FROM sheet_exports WHERE csv_text IS NOT NULL"),
        large_export,
    ]:
        csv_path = tmp_path / "{sheet_id}-{export_id}.csv".format(**export)
        csv_path.write_bytes(export["csv_text"].encode())
        os.utime(csv_path, (0, export["fetched_at"].timestamp()))
    whole_file_load = load_exports(read_sheet_exports(spark, f"files:{tmp_path}"))

    set_conf("spark.sql.files.maxPartitionBytes", 50_000)
    set_conf("spark.sql.files.openCostInBytes", 10)
    monkeypatch.setattr(csv_records, "CHUNK_BITS", 3)
    split_load = load_large_files(spark, str(tmp_path))
    assert (
        split_load.validated == whole_file_load.validated
        and split_load.validated["rows"] > 20_000
    )
    assert_same_rows(split_load.report, whole_file_load.report)
    assert_same_rows(split_load.rows, whole_file_load.rows)
