"""Test merging exports by date for small and large sheets. All exports are synthetic."""

import re

import pytest

from cashtide.jobs.sheet_sync import merge_sheets
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import recorded_plans
from tests.support.rows import make_sheet_export, table, write_rows

HEADER = "Date/Platform,Total"

# Partitioning keys of the shuffles downstream of a scan, in reverse execution order.
SHEET_LEVEL_KEYS = ["sheet_id"]
SPLIT_SHEET_KEYS = ["sheet_id, date_label", "sheet_id, export_id"]


def make_small_sheets() -> list[dict]:
    """Build two exports per sheet (100-199); the second omits a day, updates one and adds one."""
    csv_texts = [f"{HEADER}\nmon,1\ntue,1", f"{HEADER}\ntue,2\nwed,2"]
    return [
        make_sheet_export(n, 100 + n % 100, csv_texts[n // 100]) for n in range(200)
    ]


def make_large_sheet(sheet_id: int | None) -> list[dict]:
    return [
        make_sheet_export(n, sheet_id, f"{HEADER}\nmon,{n}") for n in range(1000, 1100)
    ]


@pytest.mark.parametrize(
    ("exports", "shuffles"),
    [
        (make_small_sheets(), [SHEET_LEVEL_KEYS]),
        (make_large_sheet(1), [SPLIT_SHEET_KEYS]),
        (
            make_small_sheets() + make_large_sheet(1),
            [SHEET_LEVEL_KEYS, SPLIT_SHEET_KEYS],
        ),
    ],
)
def test_only_large_sheets_are_split_and_shuffled_at_record_level(
    spark, tmp_path, exports, shuffles
):
    path = write_rows(tmp_path / "exports.parquet", "sheet_exports", exports)
    with recorded_plans(spark) as new_session:
        session, plans = new_session()
        merge_sheets(session.read.parquet(path), str(tmp_path / "funding"))
    (merge_plan,) = (
        re.sub(r"#\d+L?", "", plan) for plan in plans if "csv_text" in plan
    )
    branches = re.findall(r"(?s)(.*?)(FileScan|LocalTableScan)", merge_plan)
    file_scan_branches = [branch for branch, leaf in branches if leaf == "FileScan"]
    assert [
        re.findall(r"hashpartitioning\((.*?), \d+\)", branch)
        for branch in file_scan_branches
    ] == shuffles


@pytest.mark.parametrize(("large", "odd"), [(1, None), (None, 1)])
def test_small_and_large_sheets_merge_consistently_with_nulls_and_duplicates(
    spark, tmp_path, large, odd
):
    duplicate_export = make_sheet_export(500, odd, f"{HEADER}\nfri,3\n,4\nfri,")
    failed_exports = [
        make_sheet_export(501, odd, None),
        make_sheet_export(502, None, None),
        make_sheet_export(503, 2, None),
    ]
    exports = [
        *make_small_sheets(),
        *make_large_sheet(large),
        duplicate_export,
        duplicate_export,
        *failed_exports,
    ]
    initial_keys = [(100, "mon"), (100, "sun"), (100, "sun"), (100, None), (2, "mon")]
    initial_rows = [
        {"sheet_id": sheet_id, "date_label": label, "total": 9.0}
        for sheet_id, label in initial_keys
    ]
    merged = merge_sheets(
        table(spark, "sheet_exports", exports),
        str(tmp_path),
        table(spark, "funding_rows", initial_rows),
    )
    expected = [(large, "mon", 1099, 1099.0), (odd, "fri", 500, None)]
    expected += [(sheet_id, label, None, 9.0) for sheet_id, label in initial_keys[1:]]
    for n in range(100, 200):
        expected += [(n, "mon", n - 100, 1.0), (n, "tue", n, 2.0), (n, "wed", n, 2.0)]
    actual = collect_sorted_tuples(
        merged.read().select("sheet_id", "date_label", "export_id", "total")
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
