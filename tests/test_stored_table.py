import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from cashtide.sources import stored
from cashtide.sources.files import Location
from cashtide.sources.manifests import Manifests
from cashtide.sources.stored import StoredTable
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import make_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key int, value string", pairs)


def test_table_exists_only_after_committed_write(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, ["key"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(rows()).read().dtypes == [("key", "int"), ("value", "string")]
    assert table.exists() and table.read().isEmpty()


def test_draft_is_visible_only_after_commit(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path).replace(rows((0, "old")))
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    draft = table.draft(rows((1, "a"), (2, "b"), (None, "c")), col("key") == 1)
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
    assert collect_sorted_tuples(draft.others.select("value")) == [("b",), ("c",)]
    assert (
        collect_sorted_tuples(table.read()) == [(0, "old")]
        and table.stale_folders() == []
    )
    table.adopt(draft, ["key", "value"], {"note": 1}).append(rows((3, "d")))
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (3, "d"),
    ] and table.notes() == {"note": 1}
    assert len(table.stale_folders()) == 2
    with pytest.raises(ValueError, match="has a layout of its own"):
        StoredTable(spark, tmp_path, ["key"]).draft(rows(), lit(True))


def test_replace_supports_self_overwrite_and_preserves_unrelated_files(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = StoredTable(spark, tmp_path).replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("key", col("key") + 1), notes={"by": "test"})
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, "a")], [(2, "a")])
    assert StoredTable(spark, tmp_path).notes() == {"by": "test"}
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path).replace(rows((1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(99).selectExpr(
                "if(id = 98, raise_error('made-up failure'), id)"
            )
        )
    assert collect_sorted_tuples(table.append(rows((2, "b"))).read()) == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, tmp_path, rows, monkeypatch, partition_by
):
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 3)
    table = StoredTable(spark, tmp_path, partition_by)
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), ["key"])
    table.upsert(rows((1, "f"), (None, "g")), ["key"])
    table.upsert(rows(), ["key"], replaced=rows((2, None)))
    assert collect_sorted_tuples(table.read()) == [(None, "g"), (1, "f"), (3, "d")]
    table.upsert(rows((3, "h"), (3, "h")), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        (None, "g"),
        (1, "f"),
        (3, "h"),
        (3, "h"),
    ]
    assert len(table.folders()) == 2


def test_compaction_bounds_folder_count_and_preserves_appends_and_deletes(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    append_table = StoredTable(spark, tmp_path / "log")
    upsert_table = StoredTable(spark, tmp_path / "latest")
    for n in range(1, 8):
        append_table.append(rows((n, "a")))
        upsert_table.upsert(rows((n, "a")), ["key"], replaced=rows((n - 1, None)))
        assert (
            len(append_table.folders()) == len(upsert_table.folders()) == n.bit_count()
        )
        assert collect_sorted_tuples(upsert_table.read()) == [(n, "a")]
    assert collect_sorted_tuples(append_table.read()) == [(n, "a") for n in range(1, 8)]


def test_only_replaced_and_orphaned_folders_are_stale(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path / "table")
    assert table.stale_folders() == []
    replaced_dirs = table.replace(rows((1, "a"))).folders()
    table.replace(rows((2, "b"))).append(rows((3, "c")))
    writes_dir = tmp_path / "table/_writes"
    orphaned_dir, in_progress_dir = (
        writes_dir / f"write=0000000{n}-ffffffff" for n in (3, 4)
    )
    orphaned_dir.mkdir()
    in_progress_dir.mkdir()
    assert table.stale_folders() == [*replaced_dirs, str(orphaned_dir)]


def test_table_keys_cannot_change_between_writes(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path).upsert(rows((1, "a")), ["key"])
    with pytest.raises(ValueError, match="has the keys"):
        table.append(rows((2, "b")))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "note"))
    location.create_text("é")
    with pytest.raises(FileExistsError):
        location.create_text("other")
    assert location.read_text() == "é"


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path, rows):
    StoredTable(spark, tmp_path).replace(rows((1, "a"))).replace(rows((1, "b")))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


@pytest.mark.parametrize("versions", [0, 1, 2, 3, 64, 1000])
def test_latest_manifest_lookup_is_logarithmic(spark, tmp_path, monkeypatch, versions):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, versions + 1):
        (tmp_path / f"_manifests/{version:08d}.json").write_text(
            f'{{"version": {version}}}'
        )
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "names")
    assert Manifests(spark, tmp_path).newest() == (
        {"version": versions} if versions else None
    )
    assert len(exists_calls) <= 2 * versions.bit_length() + 1
