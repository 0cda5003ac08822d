import re
from hashlib import md5
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from cashtide.llm import queries_sql
from cashtide.llm.line_runs import LineFrequencyIndex, drop_repeated_lines
from cashtide.llm.queries import repeated_line_removal
from tests.llm.support import documents, with_extra_columns, reference_line_dedup
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.plans import get_physical_plan, recorded_plans
from tests.support.stops import stopped_at_write


def test_line_dedup_matches_reference_sql_without_python_tasks(spark, sample_dir):
    with recorded_plans(spark) as new_session:
        session, plans = new_session()
        actual_df = repeated_line_removal(session, sample_dir)
    assert_same_rows(actual_df, run_sql(sample_dir, queries_sql.REPEATED_LINE_REMOVAL))
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*plans, get_physical_plan(actual_df)])
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "\n".join(f"own {n}\nmenu" for n in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " MENU\r\n\nÉ\n"),
        (None, "\tMenu\v\né\n \n"),
        (5, long_text),
    ]
    rows += [
        (4, "menu\nagain"),
        (4, "menu\nagain"),
        (4, "é\nsolo\nsolo\nsolo\n\u00a0menu\nagain"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "document gone lines n_lines batch"
    )
    cleaned_df = drop_repeated_lines(docs_df, min_documents=3, batches=2)
    expected = [
        {
            "doc_id": doc_id,
            "text": "\n".join(kept_lines),
            "lines": "extra",
            "n_kept": len(kept_lines),
        }
        for (doc_id, _), kept_lines in zip(
            rows, reference_line_dedup([text for _, text in rows], 3)
        )
    ]
    actual_df = cleaned_df.selectExpr(
        "doc_id", "text", "lines", "n_lines - n_dropped AS n_kept"
    )
    assert_same_rows(actual_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, []), batches=1).collect() == []


def test_counts_accumulate_across_compactions_failures_and_retries(spark, tmp_path):
    rng = Random(1)
    texts = [
        "\n".join(f"line {int(rng.expovariate(0.03))}" for _ in range(6))
        for _ in range(100)
    ]
    batches = [
        documents(spark, enumerate(texts[start : start + 20], start))
        for start in range(0, 100, 20)
    ]
    index = LineFrequencyIndex(spark, str(tmp_path), min_documents=5)
    levels = []
    for batch_id, batch_df in enumerate(batches):
        if batch_id == 2:
            with stopped_at_write(1):
                index.add(batch_df, batch_id)
        index.add(batch_df, batch_id)
        index.add(batch_df, batch_id)
        levels.append(sorted(index.levels().values()))
    assert levels == [[0], [0, 0], [1], [0, 1], [0, 0, 1]]
    cleaned_df = index.clean(documents(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert collect_sorted_tuples(cleaned_df) == list(
        enumerate(map("\n".join, reference_line_dedup(texts, 5)))
    )

    for file in (
        file for name in index.levels() for file in Path(tmp_path, name).glob("part-*")
    ):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]
    with pytest.raises(ValueError, match="counts up to 5"):
        LineFrequencyIndex(spark, str(tmp_path), min_documents=6).levels()


def test_batch_join_does_not_shuffle_bucketed_runs(spark, tmp_path):
    index = LineFrequencyIndex(spark, str(tmp_path), min_documents=2)
    index.add(documents(spark, [(1, "settled\nonce"), (2, "settled")]), 0)
    counts_df = index.unsettled_counts(
        index.hash_lines(documents(spark, [(3, "settled\nonce\nnew")]))
    )
    above_join, _, batch_side = get_physical_plan(counts_df).partition("LeftAnti")
    run_side = batch_side.partition("LocalTableScan")[2]
    assert "SortMergeJoin" in above_join and "Bucketed: true" in run_side
    assert "Exchange" not in run_side and counts_df.count() == 2


@pytest.mark.parametrize("threshold", [1, 4])
def test_finds_repeated_lines_for_any_split_of_counts_across_runs(
    spark, tmp_path, threshold
):
    index = LineFrequencyIndex(spark, str(tmp_path), threshold)
    assert index.repeated_lines().isEmpty()
    count_splits = list(product(range(threshold + 1), repeat=2))
    for batch_id in range(2):
        lines = (
            [str(counts) for counts in count_splits if counts[batch_id] > n]
            for n in range(threshold)
        )
        index.add(documents(spark, enumerate(map("\n".join, lines))), batch_id)

    repeated_df = index.repeated_lines()
    plan = get_physical_plan(repeated_df)
    expected = [
        md5(str(counts).encode()).digest()
        for counts in count_splits
        if sum(counts) >= threshold
    ]
    assert sorted(bytes(row.line_hash) for row in repeated_df.collect()) == sorted(
        expected
    )
    assert plan.count("Exchange") == 1 and "GreaterThan(documents" in plan
