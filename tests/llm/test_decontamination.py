"""Tests for greedy string tiling and benchmark leak detection. All benchmark items are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm.decontamination import (
    TilingSettings,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from cashtide.llm.queries import benchmark_contamination
from cashtide.llm.tiling import find_greedy_tiles
from tests.llm.support import documents, generate_text, with_extra_columns
from tests.support.compare import records, run_sql, collect_sorted_tuples
from tests.support.rows import make_df

BENCHMARK = "item_id bigint, text string"


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i, t in ((i, t) for i in range(len(item)) for t in range(len(text))):
            n = 0
            while (
                i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
            ):
                n += 1
            longest_match = (i, t, n) if n > longest_match[2] else longest_match
        i, t, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], text[t : t + n] = ["marked item"] * n, ["marked text"] * n


@settings(deadline=None, max_examples=400)
@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_running_karp_rabin_tiling_matches_brute_force(item, text, min_match):
    actual = find_greedy_tiles(
        np.array(item, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == reference_greedy_tiling(item, text, min_match)


@pytest.mark.parametrize(
    "tiling", [TilingSettings(), TilingSettings(3, 0.7, max_bitmap_bytes=8)]
)
def test_find_leaks_matches_all_pairs_tiling(spark, tiling):
    rng = Random(1)
    prompt = generate_text(99, 9).split()
    items = [prompt + generate_text(n, rng.randint(5, 25)).split() for n in range(12)]
    items += [generate_text(50 + n, n).split() for n in range(1, 5)]
    texts = []
    for n in range(60):
        item = rng.choice(items)
        words = prompt * rng.randint(0, 1)
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(len(item))
            words += item[start : start + rng.randint(2, 12)]
            words += generate_text(n, rng.randint(0, 2)).split()
        texts.append(words)
    expected = []
    for (n, text), (m, item) in (
        (a, b) for a in enumerate(texts) for b in enumerate(items)
    ):
        tiles = reference_greedy_tiling(item, text, min(tiling.min_match, len(item)))
        if (
            coverage := sum(tile[2] for tile in tiles) / len(item)
        ) >= tiling.min_coverage:
            expected.append((n, m, coverage, tiles))

    benchmark_df = make_df(spark, BENCHMARK, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df, tiling
    )
    actual = collect_sorted_tuples(
        leaks_df.select("document.id", "item_id", "coverage", "tiles")
    )
    assert len(expected) > 10
    assert [
        (*row[:3], [tuple(tile.values()) for tile in row[3]]) for row in actual
    ] == expected


def test_detects_reordered_and_reformatted_passages_in_edge_case_rows(spark):
    first = "which café lies north of the river"
    second = "and when did it first open there"
    items = [
        (7, f"{first} {second}?"),
        (7, f"{first} {second}?"),
        (3, f"{first} {second}"),
    ]
    items += [
        (4, None),
        (5, ""),
        (6, "Who wrote Moby Dick?"),
        (None, "北京是中国的首都"),
    ]
    reformatted = (
        f"“{second.upper()}”,\n{generate_text(0, 9)} — {first.replace('é', 'e\u0301')}…"
    )
    rows = [
        (1, reformatted),
        (1, reformatted),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, "wrote Moby Dick"),
    ]
    rows += [(6, "Quiz: who wrote “Moby Dick”, and when?")]
    rows += [
        (None, f"{generate_text(1, 900_000)} {first} {second}"),
        (5, "我说：北京是中国的首都。"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "document item_id coverage seeds"
    )
    benchmark_df = with_extra_columns(
        make_df(spark, BENCHMARK, items), "item words doc_id"
    )
    uncontaminated = (False, 0, None, 0, 0)
    assert collect_sorted_tuples(build_contamination_report(docs_df, benchmark_df)) == [
        (None, True, 2, 3, 1, 1),
        (1, *uncontaminated),
        *[(1, True, 2, 3, 1, 2)] * 2,
        *[(n, *uncontaminated) for n in (2, 3, 4)],
        (5, True, 1, None, 1, 1),
        (6, True, 1, 6, 1, 1),
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_tuples(decontaminated_df.select("doc_id", "document")) == [
        (n, "extra") for n in (1, 2, 3, 4)
    ]


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, generate_text(0, 20))]
    assert (
        drop_contaminated(documents(spark, rows), make_df(spark, BENCHMARK, [])).count()
        == 1
    )
    assert (
        build_contamination_report(
            documents(spark, []), make_df(spark, BENCHMARK, rows)
        ).collect()
        == []
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(row["text"]) for row in run_sql(sample_dir, "FROM benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in run_sql(sample_dir, "FROM documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report = records(benchmark_contamination(spark, sample_dir))
    assert any(expected.values())
    assert {row["doc_id"]: row["contaminated"] for row in report} == expected
