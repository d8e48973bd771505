"""Check that large micro-batches limit shuffle and write overhead and produce the same rows as small ones."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.feed_files import make_message, write_feeds
from tillstream.sources.tables import MIN_FILE_ROWS, TableSpec
from tillstream.streaming import first_copies

VISITS = TableSpec("visits", "dt date, id bigint", key=("dt", "id"), partition_by="dt")


def test_large_batch_shuffles_only_potential_duplicates(
    job, strained_spark, monkeypatch
):
    output_batches = []
    shuffle_counts = []
    original_fn = first_copies._judged_rows

    def record_shuffle_count(df, key, order):
        shuffle_counts.append(df.dropna(subset=order).count())
        return original_fn(df, key, order)

    def capture_batch(batch, deduplicated):
        output_batches.append(
            sorted(
                map(
                    tuple,
                    deduplicated.rows.select(
                        "id", "seq", first_copies.REPLACES
                    ).collect(),
                )
            )
        )

    def start_stage(job):
        return first_copies.start_deduplication(
            job, "lines", job.source.stream("order_detail"), ["id"], capture_batch
        )

    monkeypatch.setattr(first_copies, "_judged_rows", record_shuffle_count)
    for ids, duplicates in (
        (range(100, 200), {900: 100}),
        (range(200, 300), {901: 101, 1: 102, 2: 200}),
    ):
        ids_by_seq = {line_id: line_id for line_id in ids} | duplicates
        write_feeds(
            job.input,
            order_detail=[
                make_message(seq, id=line_id) for seq, line_id in ids_by_seq.items()
            ],
        )
        replace(job, spark=strained_spark).run(start_stage)

    assert output_batches[0] == [
        (line_id, line_id, False) for line_id in range(100, 200)
    ]
    assert output_batches[1] == [
        (102, 1, True),
        (200, 2, False),
        *[(line_id, line_id, False) for line_id in range(201, 300)],
    ]
    assert len(shuffle_counts) == 2 and max(shuffle_counts) < 10


@pytest.mark.parametrize(
    ("rows_per_task_and_day", "files"), [(MIN_FILE_ROWS, 6), (10, 2)]
)
def test_cached_rows_are_repartitioned_only_to_avoid_small_files(
    spark, tmp_path, rows_per_task_and_day, files
):
    ids_df = spark.range(6 * rows_per_task_and_day, numPartitions=3)
    visits_df = ids_df.withColumn(
        "dt", F.date_from_unix_date((F.col("id") % 2).cast("int"))
    )
    stored_df = VISITS.at(spark, tmp_path).upsert(visits_df, cached=True).read()
    assert sorted(stored_df.select(*visits_df.columns).collect()) == visits_df.collect()
    assert len(stored_df.inputFiles()) == files
