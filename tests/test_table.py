import os
import time
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from retail_mart import schemas, scratch
from retail_mart.operators.frames import create_local_df
from retail_mart.schemas import BIGINT, BOOLEAN, DATE, TEXT
from retail_mart.sources import changes
from retail_mart.sources.files import Folder
from retail_mart.sources.table import DELETED_COLUMN, TableNotFoundError, Table
from retail_mart.sources.views import register_views
from tests.support import assert_same_rows, get_physical_plan

KEY_VALUE_SCHEMA = schemas.columns(key=TEXT, value=BIGINT)
DAY_SCHEMA = schemas.columns(day=DATE)
JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))
ZERO_DURATION = timedelta(0)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a [strange] {name}"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, KEY_VALUE_SCHEMA)


def test_read_missing_table_raises_unless_schema_is_given(table):
    assert not table.exists()
    assert table.read(KEY_VALUE_SCHEMA).isEmpty()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_create_if_absent_keeps_existing_rows(table, pairs):
    table.create_if_absent(KEY_VALUE_SCHEMA)
    assert table.read().schema == KEY_VALUE_SCHEMA
    table.append(pairs(("a", 1)))
    table.create_if_absent(KEY_VALUE_SCHEMA)
    assert_same_rows(table.read(), [("a", 1)])


def test_replace_overwrites_rows_and_metadata_with_snapshot_isolation(table, pairs):
    table.replace(pairs(("a", 1)), origin="first")
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert table.version().notes == {}


def test_failed_write_or_audit_keeps_existing_rows(spark, table, pairs):
    def failing_audit(staged_df):
        raise ValueError(staged_df.count())

    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="planted"):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99, "planted").isNull())
        )
    with pytest.raises(ValueError, match="2"):
        table.replace(pairs(("b", 2), ("c", 3)), failing_audit)
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_replaces_all_rows_for_key_and_applies_deletes(spark, table, pairs):
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)))
    table.upsert(pairs(("a", 10), ("d", 11)), ["key"], batch=1)
    change_schema = schemas.columns(key=TEXT, value=BIGINT, **{DELETED_COLUMN: BOOLEAN})
    table.upsert(
        create_local_df(spark, [("b", 0, True), ("d", 12, False)], change_schema),
        ["key"],
    )

    expected = [("a", 10), ("c", 4), ("c", 4), ("d", 12), (None, 5)]
    assert_same_rows(table.read(), expected)
    compacted = table.compact()
    assert (compacted.changes, compacted.notes) == ({}, {"batch": 1})
    assert_same_rows(table.read(), expected)


def test_read_after_small_upsert_avoids_shuffle(table, pairs, as_if_large):
    table.replace(pairs(("a", 1), ("b", 2), (None, 3)))
    table.upsert(pairs(("a", 4), (None, 5)), ["key"])
    assert "hashpartitioning" not in get_physical_plan(table.read())
    assert_same_rows(table.read(), [("a", 4), ("b", 2), (None, 5)])


def test_upsert_allows_multiple_rows_per_key(table, pairs):
    table.upsert(pairs(("a", 1), ("b", 2), ("b", 3)), ["key"])
    table.upsert(pairs(("a", 4), ("a", 4), ("a", 5)), ["key"])
    assert_same_rows(table.read(), [("a", 4), ("a", 4), ("a", 5), ("b", 2), ("b", 3)])


def test_compaction_merges_appended_folders_and_is_idempotent(table, pairs):
    for batch_id in range(3):
        table.append(pairs(("a", batch_id)), batch=batch_id)
    compacted = table.compact()
    assert (len(compacted.folders), compacted.notes) == (1, {"batch": 2})
    assert table.compact() == compacted
    assert (
        len(table.superseded_versions(ZERO_DURATION))
        == len(table.unused_folders(ZERO_DURATION))
        == 3
    )
    assert_same_rows(table.read(), [("a", 0), ("a", 1), ("a", 2)])


def test_upserts_are_compacted_without_rewriting_base_folders(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(changes, "FOLD_AT_ONCE", 2)
    table.replace(pairs(("kept", 0), ("counter", 0)))
    base_folders = table.version().folders
    for i in range(1, 5):
        table.upsert(pairs(("counter", i), (f"k{i}", 0)), ["key"])
    assert table.version().folders == base_folders
    assert len(table.version().changes) == 3
    inserted_rows = [(f"k{i}", 0) for i in range(1, 5)]
    assert_same_rows(table.read(), [("kept", 0), ("counter", 4), *inserted_rows])


def test_upserts_into_empty_table_have_bounded_write_amplification(
    spark, table, monkeypatch
):
    table.create_if_absent(spark.range(0).schema)
    seen_changes = table.version().changes
    monkeypatch.setattr(
        Folder, "last_name", lambda *_: pytest.fail("The versions were listed.")
    )
    for batch_id in range(1, 41):
        table.upsert(spark.range(100 * batch_id - 100, 100 * batch_id, 1, 1), ["id"])
        current_changes = table.version().changes
        rewritten_count = (
            sum(
                row_count
                for name, row_count in current_changes.items()
                if name not in seen_changes
            )
            - 100
        )
        assert rewritten_count <= 100 * batch_id * 0.6 and len(current_changes) < 16
        seen_changes |= current_changes
    assert sum(seen_changes.values()) < 2.5 * 4000
    assert_same_rows(table.read(), spark.range(4000))


def test_large_change_folder_skips_compaction_and_supports_bucket_pruning(
    spark, table, monkeypatch
):
    monkeypatch.setattr(changes, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(changes, "FOLD_AT_ONCE", 2)
    table.upsert(spark.range(1000).withColumn("value", lit(0)), ["id"])
    (large_folder,) = table.version().changes
    for value in range(1, 5):
        table.upsert(spark.range(1).withColumn("value", lit(value)), ["id"])

    def count_scanned_buckets(df) -> int:
        return len(
            {Path(file).parent for file in df.inputFiles() if large_folder in file}
        )

    matched_df = table.read(matching=spark.range(2))
    assert_same_rows(matched_df, [(0, 4), (1, 0)])
    assert (count_scanned_buckets(matched_df), count_scanned_buckets(table.read())) == (
        2,
        16,
    )
    assert table.read().count() == 1000


@pytest.mark.parametrize(
    "expected_rows, writes, buckets", [(300, 1, 4), (700, 1, 8), (100, 2, 4)]
)
def test_upsert_buckets_in_one_write_unless_row_count_is_underestimated(
    spark, table, monkeypatch, expected_rows, writes, buckets
):
    monkeypatch.setattr(changes, "ROWS_PER_BUCKET", 100)
    table.upsert(spark.range(0, 300, 1, 2), ["id"], expected_rows=expected_rows)
    assert len(table.folder.names("data/*")) == writes
    assert len({Path(file).parent for file in table.read().inputFiles()}) == buckets
    assert_same_rows(table.read(matching=spark.range(3)), [(0,), (1,), (2,)])
    assert_same_rows(table.read(), spark.range(300))


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    table, pairs, configure
):
    table.replace(pairs(("a", 1)))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    table.replace(pairs(("a", 1)))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"snappy"}


def test_replace_months_overwrites_only_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), monthly_by="day")
    table.replace(
        create_local_df(spark, [(date(2022, 1, 9),), (FEBRUARY,), (MARCH,)], DAY_SCHEMA)
    )
    initial_version = table.version()
    table.replace_months(
        create_local_df(spark, [(date(2022, 3, 2),)], DAY_SCHEMA), {FEBRUARY, MARCH}
    )

    assert_same_rows(table.read(), [(date(2022, 1, 9),), (date(2022, 3, 2),)])
    assert_same_rows(table.read(months={JANUARY}), [(date(2022, 1, 9),)])
    assert table.months_changed_since(initial_version.number) == {FEBRUARY, MARCH}
    assert table.unused_folders(ZERO_DURATION) == table.paths(
        initial_version.folders[1:]
    )


def test_unused_folders_excludes_current_folders(table, pairs):
    table.replace(pairs(("a", 1)))
    superseded_paths = table.paths(table.version().folders)
    table.replace(pairs(("b", 2)))
    table.upsert(pairs(("c", 3)), ["key"])
    assert table.unused_folders(ZERO_DURATION) == superseded_paths


def test_unused_folders_excludes_in_progress_writes_and_recently_replaced_data(
    table, pairs, tmp_path
):
    table.replace(pairs(("a", 1)))
    expired_paths = table.paths(table.version().folders)
    table.replace(pairs(("b", 2)))
    in_progress_file = (
        Path(table.new_folder().removeprefix("file:")) / "_temporary" / "task" / "part"
    )
    in_progress_file.parent.mkdir(parents=True)
    in_progress_file.touch()
    for path in tmp_path.rglob("*"):
        os.utime(path, (0, time.time() - 7200))

    in_progress_file.touch()
    table.replace(pairs(("c", 3)))
    assert table.unused_folders(timedelta(hours=1)) == expired_paths
    assert table.superseded_versions(timedelta(hours=1)) == table.paths(
        ["version-0000000001.json"]
    )


def test_create_text_raises_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "primeiro é")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "primeiro é"


def test_register_views_exposes_stored_attached_and_empty_tables(
    spark, warehouse, pairs, messy_dir
):
    warehouse.attach_raw(messy_dir, ["raw_sellers"])
    warehouse.table("agg_empty").create_if_absent(KEY_VALUE_SCHEMA)
    warehouse.table("live_pairs").upsert(pairs(("a", 1)), ["key"])

    assert register_views(warehouse) == [
        "reporting.agg_empty",
        "live.live_pairs",
        "raw.sellers",
    ]
    assert spark.table("reporting.agg_empty").dtypes == pairs().dtypes
    assert spark.table("reporting.agg_empty").isEmpty()
    assert_same_rows(spark.table("live.live_pairs"), [("a", 1)])
    assert_same_rows(spark.table("raw.sellers"), warehouse.read("raw_sellers"))
    assert warehouse.table("live_pairs").version().number == 1


def session_stub(master: str, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folder_uses_configured_checkpoint_dir_on_cluster():
    session = session_stub("yarn", **{scratch.CHECKPOINT_DIR_CONF: "hdfs:///shared/"})
    assert scratch.new_folder(session, "inbox").startswith("hdfs:///shared/inbox-")
    assert session.sparkContext.chosen == ["hdfs:///shared/"]


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.ensure_checkpoint_dir(session_stub("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.ensure_checkpoint_dir(session_stub("yarn"))
