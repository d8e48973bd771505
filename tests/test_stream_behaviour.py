"""Tests for the behaviour of individual streaming jobs across micro-batches and restarts."""

import json
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import awkward_feeds
from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.feed_files import at, make_message, write_feeds
from tillstream.model.dimensions import DIMENSIONS
from tillstream.model.logs import DAILY_ACTIVE, NEW_DEVICES
from tillstream.model.sales import ORDER_WIDE, TRADEMARK_REPORT
from tillstream.sources.folders import Folder
from tillstream.sources.tables import StoredTable
from tillstream.streaming.boards.order_totals import (
    BUYER_STATE,
    buyer_state_stream,
    start_buyer_state,
)
from tillstream.streaming.changes.routing import (
    start_array_fanout,
    start_object_routing,
)
from tillstream.streaming.dimensions.sync import DIMENSION_SYNCS
from tillstream.streaming.logs.daily_active import start_daily_active, start_new_devices
from tillstream.streaming.logs.sessions import SESSIONS, start_device_sessions
from tillstream.streaming.readers import (
    POSITIONS,
    get_reader_table_spec,
    start_reader,
    start_replay,
)

FEED = "cdc_object_feed"

sync_spus = DIMENSION_SYNCS["spu_info"]


def append_raw_messages(job, *seqs: int) -> None:
    """Append raw messages to the feed, sharded by the last digit of their seq."""
    write_feeds(
        job.input, **{FEED: [make_message(seq, shard=seq % 10) for seq in seqs]}
    )


def collect_seqs(messages_df) -> list[int]:
    return [seq for (seq,) in collect_sorted_rows(messages_df.select("seq"))]


def test_follow_mode_processes_new_messages_while_running(job):
    def wait_for_spu_name(name: str) -> None:
        deadline = time.monotonic() + 120
        while collect_sorted_rows(
            job.table(DIMENSIONS["spu_info"]).read().select("spu_name")
        ) != [(name,)]:
            assert time.monotonic() < deadline and query.isActive
            time.sleep(0.5)

    write_feeds(job.input, spu_info=[make_message(1, id=1, spu_name="old")])
    query = sync_spus(replace(job, follow=True))
    try:
        wait_for_spu_name("old")
        write_feeds(job.input, spu_info=[make_message(2, id=1, spu_name="new")])
        wait_for_spu_name("new")
    finally:
        query.stop()


def test_rejects_existing_output_with_new_checkpoint_location(job, tmp_path):
    job.run(sync_spus)
    with pytest.raises(ValueError, match="another state location"):
        replace(job, state=f"{tmp_path}/other").run(sync_spus)


def test_stateful_batch_recomputes_correctly_after_cache_loss(
    job, awkward, monkeypatch
):
    """Simulate executor loss by forcing the stateful step to be recomputed within the same micro-batch."""
    original_adopt = Folder.adopt
    feeds = awkward_feeds()

    def adopt_and_clear_cache(*args) -> None:
        original_adopt(*args)
        job.spark.catalog.clearCache()

    monkeypatch.setattr(Folder, "adopt", adopt_and_clear_cache)
    for batch_index in range(2):
        write_feeds(job.input, order_info=feeds["order_info"][batch_index::2])
        job.run(start_buyer_state)
    assert_matches_definition(
        job.table(BUYER_STATE).read().drop("first_seq", "last_seq"),
        awkward,
        buyer_state_stream,
    )


def test_two_stages_can_publish_to_the_same_topic(job):
    change_template = '{"table": "spu_info", "type": "insert", "data": %s}'
    object_feed, array_feed = (
        [make_message(1, body=change_template % data)]
        for data in ('{"id": 1}', '[{"id": "2"}]')
    )
    write_feeds(job.input, cdc_object_feed=object_feed, cdc_array_feed=array_feed)
    job.run(start_object_routing, start_array_fanout)
    assert collect_sorted_rows(job.topics.read("ODS_SPU_INFO").select("key")) == [
        ("1",),
        ("2",),
    ]


def test_late_event_merges_two_sessions_even_at_extreme_timestamps(job):
    half_hour_ms = 30 * 60 * 1000
    base_timestamps = (-(2**63), -1, 1_709_337_000_000, 2**63 - 1 - 60 * 60 * 1000)
    for offsets in ((0, 2 * half_hour_ms), (half_hour_ms,)):
        bodies = [
            json.dumps({"common": {"mid": "d"}, "ts": ts + offset})
            for ts in base_timestamps
            for offset in offsets
        ]
        write_feeds(
            job.input,
            app_log=[
                make_message(len(offsets) * 10 + n, body=body)
                for n, body in enumerate(bodies)
            ],
        )
        job.run(start_device_sessions)
    sessions_df = (
        job.table(SESSIONS).read().select("first_ts", "last_ts", "event_count")
    )
    assert collect_sorted_rows(sessions_df) == [
        (ts, ts + 2 * half_hour_ms, 3) for ts in base_timestamps
    ]


def test_start_logs_with_extreme_timestamps_are_deduplicated_per_day(job):
    days = (-800_000, -141_430, -1, 3_000_000)
    for batch_index in range(2):
        start_logs = [
            make_message(batch_index * 10 + n, common={"mid": "d"}, ts=day * 86_400_000)
            for n, day in enumerate(days)
        ]
        write_feeds(job.input, start_log=start_logs)
        job.run(start_daily_active)
    daily_active_df = job.table(DAILY_ACTIVE).read().selectExpr("seq", "unix_date(dt)")
    assert collect_sorted_rows(daily_active_df) == list(enumerate(days))


def test_batch_spanning_many_days_still_prunes_session_partitions(job):
    def ingest_days(*days: int) -> None:
        bodies = {
            day: json.dumps({"common": {"mid": "d"}, "ts": day * 86_400_000})
            for day in days
        }
        write_feeds(
            job.input,
            app_log=[make_message(day, body=body) for day, body in bodies.items()],
        )
        job.run(start_device_sessions)

    ingest_days(0)
    (unrelated_file,) = Path(job.output).rglob("last_dt=1970-01-01/*.parquet")
    unrelated_file.write_bytes(b"deliberately unreadable")
    ingest_days(*range(1000, 1140, 2))
    assert job.table(SESSIONS).read().where("last_dt > date'1970-01-01'").count() == 70


def test_late_start_log_backdates_device_first_seen_date(job):
    for seq, start_hours in enumerate(
        ({"a": 53, "b": 53}, {"a": 52, "b": 5, "c": 80}, {"a": 100, "b": 5})
    ):
        start_logs = [
            make_message(seq, common={"mid": mid}, ts=hour * 3_600_000)
            for mid, hour in start_hours.items()
        ]
        write_feeds(job.input, start_log=start_logs)
        job.run(start_new_devices)
    assert collect_sorted_rows(
        job.table(NEW_DEVICES).read().selectExpr("mid", "unix_date(dt)")
    ) == [("a", 2), ("b", 0), ("c", 3)]


def test_job_does_not_modify_session_config(job):
    session = job.spark.newSession()
    original_conf = session.conf.getAll
    change = (
        '{"table": "spu_info", "type": "delete", "type": "insert", "data": {"id": 1}}'
    )
    write_feeds(job.input, cdc_object_feed=[make_message(1, body=change)])
    assert (
        replace(job, spark=session)
        .run(start_object_routing)
        .topics.read("ODS_SPU_INFO")
        .count()
        == 1
    )
    assert session.conf.getAll == original_conf


def test_replay_starts_after_given_positions_then_resumes_from_saved_positions(
    job, tmp_path
):
    append_raw_messages(job, 10, 11, 12, 20, 21)
    job.run(partial(start_replay, feed=FEED, positions={0: 10, 2: 12}))
    assert collect_seqs(job.topics.read(FEED)) == [11, 20, 21]
    assert collect_sorted_rows(job.table(POSITIONS).read()) == [
        (0, 10, 1, 20, 20),
        (1, None, 2, 11, 21),
        (2, 12, 0, None, 12),
    ]

    append_raw_messages(job, 30)
    job.run(partial(start_replay, feed=FEED, positions={0: 99}))
    append_raw_messages(job, 41)
    replace(job, state=f"{tmp_path}/after-a-restore").run(
        partial(start_replay, feed=FEED, positions={})
    )
    assert collect_seqs(job.topics.read(FEED)) == [11, 20, 21, 30, 41]


def test_replay_crash_before_saving_positions_produces_no_duplicates(job, monkeypatch):
    replay = partial(start_replay, feed=FEED, positions={})
    original_replace = StoredTable.replace

    def fail_on_positions_write(table: StoredTable, rows):
        if table.spec is POSITIONS:
            raise OSError("planned crash")
        return original_replace(table, rows)

    append_raw_messages(job, 10, 20)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(StoredTable, "replace", fail_on_positions_write)
        job.run(replay)
    job.run(replay)
    assert collect_seqs(job.topics.read(FEED)) == [10, 20]
    assert collect_sorted_rows(job.table(POSITIONS).read()) == [(0, None, 2, 10, 20)]


def test_readers_have_independent_start_positions_and_progress(job):
    def run_reader(name: str, start: str) -> list[int]:
        job.run(partial(start_reader, feed=FEED, name=name, start=start))
        return collect_seqs(job.table(get_reader_table_spec(FEED, name)).read())

    append_raw_messages(job, 10)
    assert run_reader("monitor", "latest") == []
    append_raw_messages(job, 20)
    assert run_reader("archiver", "earliest") == [10, 20]
    append_raw_messages(job, 30)
    assert run_reader("monitor", "latest") == [20, 30]
    assert run_reader("archiver", "latest") == [10, 20, 30]


@pytest.mark.parametrize(
    ("name", "start"),
    [("../elsewhere", "latest"), ("", "latest"), ("monitor", "newest")],
)
def test_rejects_invalid_reader_name_or_start_position(job, name, start):
    with pytest.raises(ValueError):
        start_reader(job, FEED, name, start)
