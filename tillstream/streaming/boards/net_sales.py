"""Daily paid sales per trademark, maintained incrementally from CDC events.

Each order line is stored with the date and trademark it is attributed to. A change retracts the affected lines'
previous contributions and adds the new ones, so a micro-batch touches only those lines and their dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.json_values import get_typed_columns
from tillstream.functions.money import MONEY_TOTAL_TYPE, line_gross, money_sum
from tillstream.functions.times import utc_day
from tillstream.model.changes import object_images, row_changes
from tillstream.operators.joins import join_null_safe, union_all, anti_join
from tillstream.sources.schemas import struct_of
from tillstream.sources.tables import DELETED, StoredTable, TableSpec
from tillstream.streaming.first_copies import (
    REPLACES,
    DeduplicatedBatch,
    start_deduplication,
)
from tillstream.streaming.micro_batch import MicroBatch
from tillstream.streaming.runtime import Job

PAID_STATUSES = ("PAID", "SHIPPED", "DONE")

NET_SALES = TableSpec(
    "net_sales",
    "dt date, tm_id bigint, line_count bigint, order_count bigint, gross decimal(38,2)",
    key=("dt", "tm_id"),
    partition_by="dt",
)

# ``dt`` is null for orders excluded from the report.
_ORDERS = TableSpec("orders", "order_id bigint, dt date", key=("order_id",))
_SKUS = TableSpec("skus", "sku_id bigint, tm_id bigint", key=("sku_id",))

# One row per order line. ``order_id`` and ``sku_id`` are in the key only to support lookups by those columns.
_LINES = TableSpec(
    "lines",
    "order_id bigint, line_id bigint, sku_id bigint, gross decimal(38,2), dt date, tm_id bigint",
    key=("order_id", "line_id", "sku_id"),
)

# Paid line totals per order and trademark, used to count distinct orders without reading their other lines.
_ORDER_BRANDS = TableSpec(
    "order_brands",
    "dt date, order_id bigint, tm_id bigint, line_count bigint, gross decimal(38,2)",
    key=("dt", "order_id", "tm_id"),
    partition_by="dt",
)

_CHANGE_FIELDS_SCHEMA = """order_status string, create_time timestamp, tm_id bigint,
    order_id bigint, sku_id bigint, sku_num bigint, order_price decimal(18,2)"""


def start_net_sales(job: Job) -> StreamingQuery:
    """Start aggregating the lines of currently paid, shipped or done orders by each SKU's current trademark."""
    changes = row_changes(object_images(job.source.stream("cdc_object_feed"))).dropna(
        subset="row_id"
    )
    tracked_changes = changes.where(
        F.col("table_name").isin("order_info", "order_detail", "sku_info")
    )
    # Deleted rows have null fields, so they are neither counted nor matched. A row's latest change takes precedence.
    fields = get_typed_columns(
        F.when(F.col("op") != "delete", F.col("image")),
        struct_of(_CHANGE_FIELDS_SCHEMA),
    )
    parsed_df = tracked_changes.select(
        "table_name", "row_id", (-F.col("seq")).alias("precedence"), *fields
    )
    return start_deduplication(
        job,
        NET_SALES.name,
        parsed_df,
        ["table_name", "row_id"],
        _update_report,
        order="precedence",
    )


def net_sales_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream all single-row CDC events and return daily paid line count, order count and gross per trademark."""
    return Job.one_off(spark, location).run(start_net_sales).table(NET_SALES).read()


def _update_report(batch: MicroBatch, changes: DeduplicatedBatch) -> None:
    def get_changes(table: str, key_col: str) -> DataFrame:
        return changes.rows.where(F.col("table_name") == table).withColumn(
            key_col, F.col("row_id")
        )

    orders = batch.state(_ORDERS)
    skus = batch.state(_SKUS)
    lines = batch.state(_LINES)
    sales_date = F.when(
        F.col("order_status").isin(*PAID_STATUSES), utc_day("create_time")
    )
    order_changes = get_changes("order_info", "order_id").withColumn("dt", sales_date)
    line_changes = get_changes("order_detail", "line_id").withColumn(
        "gross", line_gross().cast(MONEY_TOTAL_TYPE)
    )
    affected_lines = batch.together(
        lambda: lines.lookup(orders.store_news(order_changes), on=["order_id"]),
        lambda: lines.lookup(
            skus.store_news(get_changes("sku_info", "sku_id")), on=["sku_id"]
        ),
        lambda: lines.lookup(line_changes.where(REPLACES), on=["line_id"]),
    )
    old_lines = union_all(*affected_lines).distinct()
    unchanged_lines = anti_join(old_lines, line_changes, "line_id").drop("dt", "tm_id")
    current_lines = union_all(
        unchanged_lines, line_changes.select(*unchanged_lines.columns)
    )
    order_dates, sku_brands = batch.together(
        lambda: orders.lookup(current_lines), lambda: skus.lookup(current_lines)
    )
    new_lines = batch.settle(
        join_null_safe(
            join_null_safe(current_lines, order_dates, "order_id"), sku_brands, "sku_id"
        )
    )
    batch.together(
        lambda: lines.revise(old_lines, new_lines),
        lambda: _apply_report_delta(batch, old_lines, new_lines),
    )


def _apply_report_delta(
    batch: MicroBatch, old_lines: DataFrame, new_lines: DataFrame
) -> None:
    retractions = old_lines.withColumns(
        {"line_count": F.lit(-1), "gross": -F.col("gross")}
    )
    line_deltas = union_all(
        new_lines.withColumn("line_count", F.lit(1)), retractions
    ).dropna(subset="dt")
    order_brand_totals = _increment_totals(
        batch, batch.state(_ORDER_BRANDS), line_deltas, ["line_count"]
    )
    prev_line_count = F.col("line_count") - F.col("added.line_count")
    order_count_delta = (
        (F.col("line_count") > 0).cast("int") - (prev_line_count > 0).cast("int")
    ).alias("order_count")
    report_deltas = order_brand_totals.select(
        "dt", "tm_id", "added.*", order_count_delta
    )
    _increment_totals(
        batch, batch.table(NET_SALES), report_deltas, ["line_count", "order_count"]
    )


def _increment_totals(
    batch: MicroBatch, table: StoredTable, deltas: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Apply deltas to a table's counts and gross. Return the changed totals, each with its net delta in ``added``."""
    key_cols = table.spec.key
    sums = [
        *(F.sum(name).alias(name) for name in count_cols),
        money_sum("gross").alias("gross"),
    ]
    net_deltas = (
        deltas.groupBy(*key_cols)
        .agg(*sums)
        .withColumn("added", F.struct(*count_cols, "gross"))
    )
    net_deltas = batch.keep(
        net_deltas.where(
            F.greatest(*[F.col(name) != 0 for name in (*count_cols, "gross")])
        )
    )
    totals = net_deltas.unionByName(
        table.lookup(net_deltas, used_once=True), allowMissingColumns=True
    ).groupBy(*key_cols)
    totals = batch.settle(totals.agg(*sums, F.max("added").alias("added")))
    table.apply(totals.withColumn(DELETED, F.col("line_count") == 0))
    return totals
