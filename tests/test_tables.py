"""Tests for stored tables and feeds: atomic writes, idempotent retries and read isolation."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import create_df, collect_sorted_rows
from tillstream.sources.feeds import Feeds
from tillstream.sources.folders import Folder
from tillstream.sources.manifests import Manifests
from tillstream.sources.tables import (
    DELETED,
    StoredTable,
    TableSpec,
    await_merges,
    batch_version,
)

NAMES = TableSpec("names", "id bigint, name string", key=("id",))
VISITS = TableSpec("visits", "dt date, id bigint", key=("dt", "id"), partition_by="dt")


def names(spark, *rows):
    return create_df(spark, NAMES.columns, rows)


def test_upsert_keeps_last_write_per_key_and_applies_deletes(spark, tmp_path):
    table = NAMES.at(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == []
    snapshot_df = table.upsert(names(spark, (1, "a"), (2, "b"), (3, "c"))).read()
    table.upsert(
        names(spark, (1, None), (3, "d")), deletes=names(spark, (2, None), (3, None))
    )

    assert collect_sorted_rows(table.read()) == [(1, None), (3, "d")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_stale_update_does_not_override_newer_delete_after_compaction(spark, tmp_path):
    table = TableSpec(
        "mirror", "id bigint, seq bigint", key=("id",), newest_by=("seq",)
    ).at(spark, tmp_path)
    for change in ((1, 5, False), (1, 9, True), (1, 7, False)):
        table.apply(
            create_df(spark, f"id bigint, seq bigint, {DELETED} boolean", [change])
        ).compact()
    assert collect_sorted_rows(table.read()) == []


def test_retried_batch_reads_same_snapshot_and_adds_no_duplicates(spark, tmp_path):
    log_spec = TableSpec("log", NAMES.columns)
    StoredTable(log_spec, spark, tmp_path, batch_version(0)).append(
        names(spark, (1, "a"))
    )
    for _ in range(2):
        batch_table = StoredTable(log_spec, spark, tmp_path, batch_version(1))
        assert collect_sorted_rows(batch_table.read()) == [(1, "a")]
        batch_table.append(names(spark, (2, "b")))
    assert collect_sorted_rows(log_spec.at(spark, tmp_path).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = NAMES.at(spark, tmp_path).replace(names(spark, (1, "a")))
    failing_df = spark.range(8).withColumn(
        "name", F.when(F.col("id") == 7, F.raise_error("planned")).otherwise("b")
    )
    with pytest.raises(Exception, match="planned"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert collect_sorted_rows(table.replace(names(spark, (2, "b"))).read()) == [
        (2, "b")
    ]


def test_background_compaction_merges_parts_without_blocking_writes(spark, tmp_path):
    def write_batch(batch_id: int) -> None:
        StoredTable(NAMES, spark, tmp_path, batch_version(batch_id)).upsert(
            names(spark, (batch_id % 5, str(batch_id)))
        )

    table = NAMES.at(spark, tmp_path)
    for batch_id in range(16):
        write_batch(batch_id)
    await_merges()
    assert (len(table.paths()), table.superseded()) == (16, [])
    write_batch(16)

    assert len(table.paths()) == 3
    assert len(table.superseded()) == 15
    assert not any(
        folder in file
        for file in table.read().inputFiles()
        for folder in table.superseded()
    )
    assert collect_sorted_rows(table.read()) == [
        (0, "15"),
        (1, "16"),
        (2, "12"),
        (3, "13"),
        (4, "14"),
    ]


def test_lookups_and_writes_do_not_list_table_history(spark, tmp_path, monkeypatch):
    for name in "abcde":
        NAMES.at(spark, tmp_path / "first").replace(names(spark, (1, name)))
    table = NAMES.at(
        spark,
        shutil.copytree(tmp_path / "first", tmp_path / "as-another-process-sees-it"),
    )
    monkeypatch.delattr(Folder, "names")
    assert collect_sorted_rows(
        table.upsert(names(spark, (2, "f"))).lookup(names(spark, (1, None)))
    ) == [(1, "e")]


def test_uncommitted_parts_are_never_read(spark, tmp_path, monkeypatch):
    table = NAMES.at(spark, tmp_path).upsert(names(spark, (1, "a")))
    with monkeypatch.context() as patch:
        patch.setattr(Manifests, "commit", lambda *args: None)
        table.replace(names(spark, (1, "lost"))).upsert(names(spark, (1, "lost too")))
    assert collect_sorted_rows(
        table.upsert(names(spark, (2, "b"))).compact().read()
    ) == [(1, "a"), (2, "b")]


def test_lookup_matches_null_keys_and_prunes_partitions(spark, tmp_path):
    first_date = date(1970, 1, 1)
    middle_date = date(2000, 1, 1)
    last_date = date(2024, 3, 1)
    lookup_keys = [(first_date, 1), (last_date, None), (None, 1)]
    table = VISITS.at(spark, tmp_path).upsert(
        create_df(
            spark, VISITS.columns, [*lookup_keys, (middle_date, 1), (last_date, 2)]
        )
    )
    (unrelated_file,) = tmp_path.rglob(f"dt={middle_date}/*.parquet")
    unrelated_file.write_bytes(b"deliberately unreadable")
    assert (
        collect_sorted_rows(table.lookup(create_df(spark, VISITS.columns, lookup_keys)))
        == lookup_keys
    )


def test_key_must_include_partition_column():
    with pytest.raises(ValueError, match="must include dt"):
        TableSpec("visits", VISITS.columns, key=("id",), partition_by="dt")


def test_publish_is_idempotent_per_revision_and_cleans_up_staging_files(
    spark, tmp_path
):
    feeds = Feeds(spark, tmp_path)
    messages = [("T_A", "1"), ("T_B", "2"), ("T_../B", "3")]
    for revision in (1, 1, 2):
        feeds.publish(create_df(spark, "topic string, body string", messages), revision)

    assert collect_sorted_rows(feeds.read("T_A").select("revision", "body")) == [
        (1, "1"),
        (2, "1"),
    ]
    assert collect_sorted_rows(
        feeds.read_topics("T_").select("topic", "body")
    ) == sorted(messages * 2)
    assert list(Path(tmp_path, "_drafts").iterdir()) == []


def test_missing_feed_raises_before_stream_starts(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_info"):
        Feeds(spark, tmp_path).stream("order_info")
