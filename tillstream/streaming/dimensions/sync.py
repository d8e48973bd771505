"""Upsert the six dimension feeds into their tables.

Each message is a full row image, so the latest one overwrites the stored row, including nulls. Rows are never deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.model.dimensions import DIMENSIONS, build_dimension_rows
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job


def start_dimension_sync(job: Job, feed: str) -> StreamingQuery:
    """Start syncing a dimension feed to its table. Name lookups for SKUs are refreshed in every micro-batch."""

    def upsert_batch(batch: MicroBatch, changes: DataFrame) -> None:
        batch.table(DIMENSIONS[feed]).upsert(
            build_dimension_rows(feed, changes, batch.source, batch.narrow)
        )

    return job.start(DIMENSIONS[feed].name, job.source.stream(feed), upsert_batch)


DIMENSION_SYNCS = {
    feed: partial(start_dimension_sync, feed=feed) for feed in DIMENSIONS
}


def dim_province_sync(spark: SparkSession, location: str) -> DataFrame:
    """Stream all province changes and return the province table."""
    return _run_dimension_sync(spark, location, "base_province")


def dim_trademark_sync(spark: SparkSession, location: str) -> DataFrame:
    """Stream all trademark changes and return the trademark table."""
    return _run_dimension_sync(spark, location, "base_trademark")


def dim_category_sync(spark: SparkSession, location: str) -> DataFrame:
    """Stream all category changes and return the category table."""
    return _run_dimension_sync(spark, location, "base_category3")


def dim_spu_sync(spark: SparkSession, location: str) -> DataFrame:
    """Stream all SPU (product family) changes and return the SPU table."""
    return _run_dimension_sync(spark, location, "spu_info")


def dim_user_sync(spark: SparkSession, location: str) -> DataFrame:
    """Stream all user changes and return the user table, with age band and gender label."""
    return _run_dimension_sync(spark, location, "user_info")


def dim_sku_sync(spark: SparkSession, location: str) -> DataFrame:
    """Stream all SKU changes and return the SKU table, enriched with names as of each SKU's last change."""
    return _run_dimension_sync(spark, location, "sku_info")


def _run_dimension_sync(spark: SparkSession, location: str, feed: str) -> DataFrame:
    job = Job.one_off(spark, location).run(DIMENSION_SYNCS[feed])
    return job.table(DIMENSIONS[feed]).read().drop("seq", "arrived_at")
