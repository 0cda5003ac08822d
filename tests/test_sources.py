import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, get, lit

from cashtide.jobs.extract import extract_cashouts
from cashtide.operators.ledger import cashouts
from cashtide.plans.ledger import segment_daily_series
from cashtide.plans.streams import stream_segment_daily_series
from cashtide.plans.streams_sql import STREAM_SEGMENT_DAILY_SERIES
from cashtide.settings import Period
from cashtide.sources.landing import replay_table
from cashtide.sources.ledger import WarehouseTable, read_ledger
from cashtide.sources.sheet_files import read_sheet_exports
from cashtide.sources.tables import read_table
from cashtide.sources.workspace import (
    new_scratch_path,
    get_shared_folder,
    stage,
    get_working_folder_sizes,
)
from tests.support.compare import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.plans import get_pushed_filters
from tests.support.rows import make_cashout, day, table, parse_utc, write_rows


def test_extract_matches_for_path_and_catalog_sources(spark, tmp_path):
    ledger_rows = [make_cashout(1, "2025-05-05", 7), make_cashout(2, "2026-02-02", 9)]
    table(spark, "wallet_transactions", ledger_rows).createOrReplaceTempView("ledger")
    ledger_path = write_rows(
        tmp_path / "ledger.parquet", "wallet_transactions", ledger_rows
    )
    for source in (ledger_path, "table:ledger"):
        extract_df = extract_cashouts(
            spark, source, str(tmp_path / "out"), Period()
        ).read()
        assert collect_sorted_tuples(
            extract_df.select("id_transaction", "amount_trx")
        ) == [(1, 7)]


def test_read_ledger_reports_missing_required_column(spark, tmp_path):
    ledger_df = table(spark, "wallet_transactions", [make_cashout(1, "2025-05-05", 7)])
    ledger_df.drop("des_pay_flow", "id_wallet").write.parquet(str(tmp_path / "ledger"))
    with pytest.raises(ValueError, match="lacks the needed columns: des_pay_flow$"):
        read_ledger(spark, str(tmp_path / "ledger"), Period())


def test_query_reports_missing_routing_column(spark, tmp_path):
    ledger_df = table(spark, "wallet_transactions", [make_cashout(1, "2025-05-05", 7)])
    ledger_df.drop("des_pay_flow").write.parquet(
        str(tmp_path / "wallet_transactions.parquet")
    )
    with pytest.raises(ValueError, match="lacks the needed columns: des_pay_flow$"):
        segment_daily_series(spark, str(tmp_path))


@pytest.fixture(params=["folder", "catalog"])
def stored_cashouts(spark, tmp_path, request):
    """Return a factory that writes a ledger and reads back its cash-outs.

    Transaction ``i`` has ``values[i]`` in the given column.
    """

    def write_and_read_cashouts(column: str, data_type: str, values: list):
        rows = [make_cashout(i, "2025-05-05", 7) for i in range(len(values))]
        value_expr = get(lit(values), col("id_transaction").cast("int")).cast(data_type)
        path = str(tmp_path / "ledger")
        table(spark, "wallet_transactions", rows).withColumn(
            column, value_expr
        ).write.parquet(path)
        spark.read.parquet(path).createOrReplaceTempView("ledger")
        source = path if request.param == "folder" else "table:ledger"
        return cashouts(
            read_ledger(spark, source, Period(), ()), Period.start, Period.run_date
        )

    return write_and_read_cashouts


@pytest.mark.parametrize(
    ("data_type", "flags"),
    [
        ("boolean", [True, False, None]),
        ("int", [1, 0, 2]),
        ("string", ["1", "true", "01"]),
    ],
)
def test_cashout_filter_is_consistent_across_flag_types(
    stored_cashouts, data_type, flags
):
    cashouts_df = stored_cashouts("is_cashout", data_type, flags)
    assert collect_sorted_tuples(cashouts_df.select("id_transaction")) == [(0,)]
    assert "(is_cashout," in get_pushed_filters(cashouts_df) or data_type == "int"


@pytest.mark.parametrize("data_type", ["timestamp_ntz", "string"])
def test_naive_timestamps_are_utc_regardless_of_session_timezone(
    stored_cashouts, data_type
):
    # The third timestamp falls in the session time zone's spring-forward DST gap.
    in_range = ["2025-01-01", "2026-02-01 23:59:59.999999", "2025-09-07 00:30:00"]
    out_of_range = ["2024-12-31 23:59:59", "2026-02-02 00:00:00"]
    cashouts_df = stored_cashouts("dat_transaction", data_type, in_range + out_of_range)
    assert collect_sorted_tuples(
        cashouts_df.select("id_transaction", "dat_transaction", "ds")
    ) == [
        (i, parse_utc(timestamp), day(timestamp[:10]))
        for i, timestamp in enumerate(in_range)
    ]
    for predicate in ("GreaterThanOrEqual(dat_transaction", "LessThan(dat_transaction"):
        assert predicate in get_pushed_filters(cashouts_df) or data_type == "string"


def test_string_timestamps_respect_explicit_timezone(stored_cashouts):
    timestamps = [
        "2025-05-05T10:00:00Z",
        "2025-05-05 05:00:00-05:00",
        "2025-05-05 10:00:00 UTC",
    ]
    actual_df = stored_cashouts("dat_transaction", "string", timestamps).select(
        "dat_transaction"
    )
    assert collect_sorted_tuples(actual_df) == [(parse_utc("2025-05-05 10:00"),)] * 3


def test_warehouse_table_partitions_by_time_range_and_hides_credentials():
    # The JDBC URL and password are dummy test values.
    source = WarehouseTable(
        "jdbc:x://host.invalid", "ledger", 4, {"password": "made-up"}
    )
    options = source.reader_options(Period())
    assert (options["partitionColumn"], options["numPartitions"]) == (
        "dat_transaction",
        "4",
    )
    assert options["lowerBound"] == "2025-01-01 00:00:00"
    assert options["upperBound"] == "2026-02-02 00:00:00"
    assert options["password"] == "made-up" and "made-up" not in str(source)


def test_sheet_and_export_ids_are_parsed_from_filename(spark, tmp_path):
    (tmp_path / "7-12.csv").write_bytes("a\r\nb\r\né".encode())
    os.utime(tmp_path / "7-12.csv", (0, parse_utc("2026-01-05").timestamp()))
    actual = collect_sorted_tuples(read_sheet_exports(spark, f"files:{tmp_path}"))
    assert actual == [(12, 7, parse_utc("2026-01-05"), 200, "a\r\nb\r\né")]
    (tmp_path / "final.csv").write_text("a")
    with pytest.raises(Exception, match="final.csv is not named"):
        read_sheet_exports(spark, f"files:{tmp_path}").collect()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_all_rows_in_multiple_micro_batches(
    spark, tiny_dir, tmp_path, files
):
    runs_df = read_table(spark, tiny_dir, "forecast_runs")
    runs_df.repartition(files).write.parquet(str(tmp_path / "forecast_runs.parquet"))
    batches = []
    stream_df = replay_table(
        spark, str(tmp_path), "forecast_runs", str(tmp_path / "out")
    ).stream()
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(records(batch_df))
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 3
    assert_same_rows(sum(batches, []), runs_df)
    assert (tmp_path / "out").exists() == (files == 1)


@pytest.mark.parametrize("files", [1, 3])
def test_stream_casts_source_types_regardless_of_file_count(
    spark, tiny_dir, tmp_path, files
):
    cast_columns = {
        "is_cashout": col("is_cashout") == "1",
        "amt_transaction": col("amt_transaction").cast("decimal(30,4)"),
    }
    ledger_df = read_table(spark, tiny_dir, "wallet_transactions").withColumns(
        cast_columns
    )
    ledger_df.repartition(files).write.parquet(
        str(tmp_path / "wallet_transactions.parquet")
    )
    read_table(spark, tiny_dir, "segment_rules").write.parquet(
        f"{tmp_path}/segment_rules.parquet"
    )
    expected = run_sql(tiny_dir, STREAM_SEGMENT_DAILY_SERIES)
    assert_same_rows(stream_segment_daily_series(spark, str(tmp_path)), expected)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "scratch")


def test_staged_tables_are_listed_with_their_sizes(spark):
    stage(spark.range(9), "listed")
    assert any(
        "/listed-" in path and size
        for path, size in get_working_folder_sizes(spark).items()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
