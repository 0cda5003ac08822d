"""Tests for the corpus pipeline, validating each stage on the output of the previous one."""

import pytest

import corpus_pipeline
from cashtide.llm.queries import read_corpus_table
from cashtide.sources.workspace import stage
from tests.llm import support
from tests.llm.support import documents, generate_text, with_extra_columns
from tests.support.compare import records, run_sql, collect_sorted_tuples
from tests.support.rows import make_df


def test_each_stage_matches_reference_on_sample_data(spark, tiny_dir):
    docs_df = read_corpus_table(spark, tiny_dir, "documents")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, tiny_dir), name)
        stage_outputs.append({row["doc_id"]: row for row in records(docs_df)})
    filtered, line_deduped, near_deduped, decontaminated, encoded = stage_outputs

    for label in run_sql(tiny_dir, "FROM labels"):
        assert (label["doc_id"] in filtered) == label["quality"]

    expected_lines = support.reference_line_dedup(
        [row["text"] for row in filtered.values()], 10
    )
    texts = dict(zip(filtered, map("\n".join, expected_lines)))
    assert line_deduped == {
        n: filtered[n] | {"text": texts[n], "n_chars": len(texts[n])} for n in filtered
    }

    roots = support.reference_connected_components(
        {n: support.reference_fingerprint(texts[n]) for n in texts}
    )
    assert near_deduped == {n: line_deduped[n] for n in roots.values()}

    items = run_sql(tiny_dir, "FROM benchmark")
    passages = [max(item["text"].split("\n"), key=len) for item in items]
    assert decontaminated == {
        n: near_deduped[n]
        for n in near_deduped
        if not any(p in texts[n] for p in passages)
    }

    expected_ids = {
        n: support.rank_encoding().encode_ordinary(texts[n]) for n in decontaminated
    }
    assert {n: row["token_ids"] for n, row in encoded.items()} == expected_ids
    assert (
        line_deduped != filtered
        and len(filtered) > len(near_deduped) > len(decontaminated) > 0
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, generate_text(1, 50)),
    (5, generate_text(3, 100_000)),
    (6, generate_text(4, 30)),
]
EDGE_CASE_ROWS += [(4, generate_text(2, 50))] * 2


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (EDGE_CASE_ROWS, [None, 4, 5])], ids=["no", "odd"]
)
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, rows, kept):
    tables = {
        "documents": with_extra_columns(
            documents(spark, rows), "keep n_lines rank token_ids"
        ),
        "labels": make_df(spark, "doc_id bigint, quality int", []),
        "benchmark": make_df(spark, "item_id bigint, text string", rows[4:5]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_tuples(encoded_df.select("doc_id")) == [(n,) for n in kept]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 4, 4, 5, 6]),
        ("line_dedup", [None, 1, 2, 4, 4, 5, 6]),
        ("simhash_near_dedup", [None, 1, 4, 5, 6]),
        ("benchmark_decontamination", [None, 1, 2, 4, 4, 5]),
        ("byte_level_bpe", [None, 1, 2, 4, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    make_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", EDGE_CASE_ROWS[4:5])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "keep row n_lines rank stays token_ids"
    )
    actual_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)), name
    )
    assert collect_sorted_tuples(actual_df.select("doc_id")) == [(n,) for n in kept]
    assert (
        actual_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        or name == "byte_level_bpe"
    )
