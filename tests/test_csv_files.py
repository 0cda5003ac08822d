"""Tests for reading CSV files across input splits. All payouts and malformed text are synthetic."""

import csv
import gzip
import io
import re
from itertools import product
from random import Random

import pytest

from cashtide.jobs.corridor import forecast_corridor
from cashtide.jobs.payout_ingest import ingest_payout_files
from cashtide.operators.payouts import parse_lines, parse_valid_payouts
from cashtide.presets import Corridor
from cashtide.sources import csv_records
from cashtide.sources.csv_records import CsvFolder
from cashtide.sources.payout_files import read_payout_files
from cashtide.sources.schemas import PAYOUT_HEADER
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import get_physical_plan, recorded_plans, find_column_scans
from tests.support.rows import RUN_DATE, cents, day, date_range, table, parse_utc
from tests.support.stops import stopped_at_write

HEADER = ",".join(PAYOUT_HEADER)
FIELD = r'(?:"(?:[^"]|"")*+"|[^",\n]*)'
RECORD = re.compile(rf"({FIELD}(?:,{FIELD})*\r?|.*)(?:\n|\Z)")

# A plain line, then lines that open a quoted field, close one, can do either, and can do neither.
LINE_VARIANTS = ["a,b", 'a,"b', 'a",b', '"', 'a,"b",c']


def reference_records(text: str, skip_lines: int = 0) -> list[tuple]:
    """Split text into records sequentially, falling back to a single line on invalid quoting."""
    records, last_line = [], skip_lines
    for match in RECORD.finditer("".join(text.split("\n", skip_lines)[skip_lines:])):
        if match[0]:
            first_line = last_line + 1
            last_line = last_line + 1 + match[1].count("\n")
            records.append((first_line, last_line, match[1].removesuffix("\r")))
    return records


def assert_matches_reference_parser(
    spark, folder, contents: dict[str, str], skip_lines: int = 0
):
    for name, text in contents.items():
        maybe_compress = gzip.compress if name.endswith(".gz") else bytes
        (folder / name).write_bytes(maybe_compress(text.encode()))
    actual = collect_sorted_tuples(
        CsvFolder(spark, str(folder), skip_lines=skip_lines).records()
    )
    assert [(path.rpartition("/")[2], *rest) for path, *rest in actual] == [
        (name, *record)
        for name in sorted(contents)
        for record in reference_records(contents[name].removeprefix("﻿"), skip_lines)
    ]


@pytest.fixture
def small_splits(set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1500)
    set_conf("spark.sql.files.openCostInBytes", 10)


@pytest.mark.parametrize(
    ("chunk_bits", "skip_lines"), [(20, 0), (0, 2), (2, 0), (1, 2)]
)
def test_short_line_sequences_match_reference_for_any_chunk_size(
    spark, tmp_path, monkeypatch, chunk_bits, skip_lines
):
    monkeypatch.setattr(csv_records, "CHUNK_BITS", chunk_bits)
    contents = {
        f"{n}.csv": "\n".join(lines)
        for n, lines in enumerate(product(LINE_VARIANTS, repeat=3))
    }
    contents |= {
        f"more-{name}": f'{text}\n"\nb\n"\n' for name, text in contents.items()
    }
    contents["long.csv.gz"] = "\n".join(
        map("\n".join, product(LINE_VARIANTS, repeat=5))
    )
    contents["noise.csv"] = "".join(Random(1).choices('aa,,""\r\n\n', k=20_000))
    assert_matches_reference_parser(spark, tmp_path, contents, skip_lines)


@pytest.mark.parametrize("broadcast_bytes", [csv_records.BROADCAST_BYTES, 0])
def test_multiline_records_are_reassembled_across_splits(
    spark, tmp_path, small_splits, set_conf, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(csv_records, "BROADCAST_BYTES", broadcast_bytes)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng, buffer = Random(2), io.StringIO()
    rows = [
        ["".join(rng.choices('é,"\r\n', k=rng.randrange(6))), n] for n in range(600)
    ]
    csv.writer(buffer).writerows(
        [*rows, ["looks,like,a,record\n" * 400, "over five splits"]]
    )
    contents = {
        "memos.csv": buffer.getvalue(),
        "plain.csv": "a,b\n" * 900,
        "empty.csv": "",
    }
    assert len(reference_records(contents["memos.csv"])) == 601
    assert_matches_reference_parser(spark, tmp_path, contents)


def test_line_numbers_are_continuous_across_splits(spark, tmp_path, small_splits):
    contents = {}
    for name, count in {"a.csv": 2000, "b.csv": 3, "c.csv": 0, "d.csv": 400}.items():
        lines = [
            HEADER,
            *("" if n % 9 == 0 else f"línea {n}" for n in range(count)),
            "",
        ]
        contents[name] = "﻿" + ("\r\n" if name == "a.csv" else "\n").join(lines)
    assert_matches_reference_parser(spark, tmp_path, contents)


def test_single_line_records_preserve_partitions_without_shuffle(
    spark, tmp_path, small_splits, set_conf
):
    (tmp_path / "a.csv").write_text(HEADER + '\n"a, b",c\nstray,"quote' * 1000)
    csv_folder = CsvFolder(spark, str(tmp_path))
    # Simulate a cluster change: any other session would now compute different input splits.
    set_conf("spark.sql.files.maxPartitionBytes", 10**6)
    records_df = read_payout_files(csv_folder)
    assert (
        len(
            collect_sorted_tuples(
                records_df.selectExpr("spark_partition_id()").distinct()
            )
        )
        == 15
    )
    plan = get_physical_plan(records_df)
    assert plan.count("FileScan text") == 1 and "hashpartitioning" not in plan


def test_file_modified_between_passes_raises_with_filename(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ab\ncd\n")
    csv_folder = CsvFolder(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("a\nb\nc\n")
    with pytest.raises(Exception, match="a.csv changed while it was being read"):
        csv_folder.records().collect()


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    quoted_header = ", ".join(
        f'"{name}"' for name in ["note", *reversed(PAYOUT_HEADER)]
    )
    payout = "2025-01-01 10:00:00,1.5,P,C,T"
    standard_csv = f"{HEADER}\n{payout}\ntoo,short\n"
    (tmp_path / "more 100%").mkdir()
    (tmp_path / "a.csv").write_text(
        f'{quoted_header}\n"a, b",T,C,P,1.5,2025-01-01 10:00:00\n'
    )
    (tmp_path / "more 100%/b [1] #+.csv").write_text(standard_csv)
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(standard_csv.encode()))
    (tmp_path / "tall.csv").write_text(f'"a note\n(free text)",{HEADER}\nnone,{payout}')
    (tmp_path / "empty.csv").touch()
    payouts_df = parse_valid_payouts(read_payout_files(CsvFolder(spark, str(tmp_path))))
    expected = (parse_utc("2025-01-01 10:00"), cents(1.5), "P", "C", "T")
    assert collect_sorted_tuples(payouts_df.select(*PAYOUT_HEADER)) == [expected] * 4

    (tmp_path / "d.csv").write_text(standard_csv.replace("amount_trx", "amount"))
    with pytest.raises(ValueError, match="d.csv lacks the needed columns: amount_trx$"):
        read_payout_files(CsvFolder(spark, str(tmp_path)))


@pytest.mark.parametrize("chunk_bits", [20, 0])
def test_empty_lines_before_header_are_skipped(
    spark, tmp_path, monkeypatch, chunk_bits
):
    monkeypatch.setattr(csv_records, "CHUNK_BITS", chunk_bits)
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "late.csv").write_bytes(f"\n\r\n{HEADER}\nNA,1,P,C,T\n".encode())
    (folder / "tall.csv").write_bytes(
        f'\n"a\nnote",{HEADER}\n"b\nc",NA,2,P,C,T'.encode()
    )
    (folder / "blank.csv").write_bytes(b"\r\n\n")
    payouts, quarantine = ingest_payout_files(spark, str(folder), str(tmp_path))
    assert collect_sorted_tuples(payouts.read().select("line_no", "amount_trx")) == [
        (4, 1),
        (4, 2),
    ]
    assert payouts.notes() == {"lines": 11, "headers": 3, "empty": 5}
    assert quarantine.notes()["rejected"] == 0


@pytest.mark.parametrize("line_end", ["\r", "\r\r\n"])
def test_bare_carriage_returns_raise_with_filename(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(
        line_end.join([f"{HEADER},memo", "NA,1,P,C,T,a"]).encode()
    )
    with pytest.raises(ValueError, match="a.csv has a bare CR as its line end"):
        read_payout_files(CsvFolder(spark, str(tmp_path)))


def test_uses_configured_encoding_and_rejects_undecodable_codes(spark, tmp_path):
    lines = [f"{HEADER},memo", "NA,1,P,PERÚ,T,plain", 'NA,2,P,PERU,T,"5 €\nal año"']
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode("cp1252"))

    def read_rows(encoding: str, **extra_columns: str) -> list[tuple]:
        records_df = read_payout_files(
            CsvFolder(spark, str(tmp_path), encoding=encoding), list(extra_columns)
        )
        parsed_df = parse_lines(records_df, extra_columns)
        return collect_sorted_tuples(
            parsed_df.select(
                "line_no", "reason", "des_dest_ent_country", *extra_columns
            )
        )

    assert read_rows("cp1252", memo="string") == [
        (2, None, "PERÚ", "plain"),
        (3, None, "PERU", "5 €\nal año"),
    ]
    assert read_rows("utf-8") == [(2, "bad_encoding", None), (3, None, "PERU")]
    for encoding in ("utf-16", "shift_jis", "cp037"):
        with pytest.raises(
            ValueError, match="neither UTF-8 nor a one-byte extension of ASCII"
        ):
            read_rows(encoding)


def test_quarantine_replaces_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\nNA,1,P,PERÚ,T".encode("cp1252"))
    quarantine = ingest_payout_files(
        spark, f"{tmp_path}/a.csv", str(tmp_path)
    ).quarantine
    assert quarantine.read().toArrow()["line_text"].to_pylist() == [
        "NA,1,P,PER\ufffd,T"
    ]


def test_rerun_after_interrupted_write_accounts_for_every_line(spark, tmp_path):
    payout = "2025-01-01 10:00:00,7,P,C,T"
    memos = [
        '" two\r\n\n""lines"" "',
        '"stray',
        "NA",
        '"a\nb",x',
        'a"b"',
        "\n",
        '"cut off\nhere',
    ]
    (tmp_path / "a.csv").write_bytes(
        f"\n{payout},".join([f"{HEADER},memo", *memos]).encode()
    )

    def ingest():
        return ingest_payout_files(
            spark, f"{tmp_path}/a.csv", str(tmp_path), {"memo": "string"}
        )

    with stopped_at_write(2):
        ingest()
    payouts, quarantine = ingest()
    assert collect_sorted_tuples(
        payouts.read().select("line_no", "last_line", "amount_trx", "memo")
    ) == [
        (2, 4, 7, ' two\r\n\n"lines" '),
        (6, 6, 7, "NA"),
        (10, 10, 7, None),
    ]
    assert collect_sorted_tuples(quarantine.read().drop("file_id")) == [
        (5, 5, "unclosed_quote", f'{payout},"stray'),
        (7, 8, "too_many_fields", f'{payout},"a\nb",x'),
        (9, 9, "bad_quotes", f'{payout},a"b"'),
        (12, 12, "unclosed_quote", f'{payout},"cut off'),
        (13, 13, "too_few_fields", "here"),
    ]
    assert payouts.notes() == {"lines": 13, "headers": 1, "empty": 1}
    with pytest.raises(ValueError, match="an extra column cannot be named reason"):
        parse_lines(quarantine.read(), {"Reason": "string"})


def test_payouts_are_written_once_and_only_rejected_records_are_read_back(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        f'{HEADER},memo\nNA,1,P,C,T,"two\nlines"\ntoo,short'
    )
    with recorded_plans(spark) as new_session:
        session, plans = new_session()
        result = ingest_payout_files(
            session, f"{tmp_path}/a.csv", str(tmp_path), {"memo": "string"}
        )
    (rejected_scan,) = find_column_scans("rejected_text", plans)
    assert re.search(r"PartitionFilters: \[[^]]*NOT _is_wanted", rejected_scan)
    assert collect_sorted_tuples(result.payouts.read().select("line_no", "memo")) == [
        (2, "two\nlines")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(*result.payouts.folders()).select("line_no")
    ) == [(2,)]
    assert collect_sorted_tuples(
        result.quarantine.read().select("line_no", "line_text")
    ) == [(4, "too,short")]


@pytest.mark.parametrize(
    ("lines", "loaded", "set_aside"),
    [([], [], []), (["too,short"] * 2, [], [2, 3]), ([",,,,"] * 2, [2, 3], [])],
)
def test_rerun_overwrites_both_tables_even_with_no_rows(
    spark, tmp_path, lines, loaded, set_aside
):
    for records in (["NA,1,P,C,T", "too,short"], lines):
        (tmp_path / "a.csv").write_text("\n".join([HEADER, *records]))
        payouts, quarantine = ingest_payout_files(
            spark, f"{tmp_path}/a.csv", str(tmp_path)
        )
    assert payouts.read().columns == ["file_id", "line_no", "last_line", *PAYOUT_HEADER]
    nulls = [None] * len(PAYOUT_HEADER)
    assert collect_sorted_tuples(payouts.read().drop("file_id")) == [
        (n, n, *nulls) for n in loaded
    ]
    assert collect_sorted_tuples(quarantine.read().select("line_no")) == [
        (n,) for n in set_aside
    ]
    assert quarantine.notes()["rejected"] == len(set_aside)
    assert not set(payouts.folders()) & set(payouts.stale_folders())


def test_line_count_mismatch_leaves_tables_unchanged(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nNA,1,P,C,T\ntoo,short\nNA,2,P,C,T")
    payouts, quarantine = ingest_payout_files(spark, f"{tmp_path}/a.csv", str(tmp_path))
    folders_before = (payouts.folders(), quarantine.folders())
    original_records = CsvFolder.records
    monkeypatch.setattr(
        CsvFolder,
        "records",
        lambda *args, **kwargs: original_records(*args, **kwargs).filter("line_no < 4"),
    )
    with pytest.raises(RuntimeError, match="read 3 of the 4 lines"):
        ingest_payout_files(spark, f"{tmp_path}/a.csv", str(tmp_path))
    assert (payouts.folders(), quarantine.folders()) == folders_before


def test_corridor_counts_multiline_payouts_and_quarantines_malformed_records(
    spark, tmp_path, caplog
):
    days = date_range(day("2026-01-20"), 13)
    lines = [
        f"{ds} 10:00:00,{amount},COBRE,COLOMBIA,SENT_TO_BANK,{memo}"
        for ds in days
        for amount, memo in ((100, '"two\nlines"'), (5, "one"))
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([f"{HEADER},memo", *lines, 'PERU,"cut off'])
    )
    forecast_args = Corridor(), RUN_DATE, table(spark, "holiday_calendar", [])
    result = forecast_corridor(spark, str(tmp_path / "a.csv"), tmp_path, *forecast_args)
    observed_df = result.daily_fit.read().select("ds", "y", "n_rows").dropna()
    assert collect_sorted_tuples(observed_df) == [(ds, 105, 2) for ds in days]
    assert collect_sorted_tuples(
        result.quarantine.read().select("line_no", "reason")
    ) == [(41, "unclosed_quote")]
    assert re.search(r"set aside 1 unreadable records .*/a\.csv, line 41", caplog.text)
