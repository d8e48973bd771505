"""Maintenance jobs for the SKU dimension and the order lines that depend on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import parse_time_parameter
from tillstream.model.dimensions import (
    SKU_JOIN_KEYS,
    SKU_NAMES,
    get_or_load_dimension,
    with_current_names,
)
from tillstream.model.shop import Shop
from tillstream.operators.as_of import join_as_of_arrival
from tillstream.operators.joins import join_null_safe, union_all
from tillstream.operators.versions import (
    deduplicate_keep_first,
    deduplicate_keep_latest,
)
from tillstream.session import checkpoint, materialize, new_workspace
from tillstream.sources.feeds import Feeds
from tillstream.sources.schemas import feed_schema
from tillstream.sources.tables import StoredTable, TableSpec

SKU_LOG = TableSpec("sku_log", feed_schema("sku_info"))

_LINE_SCHEMA = "order_detail_id bigint, order_id bigint, sku_id bigint, order_price decimal(18,2), sku_num bigint"

PRODUCT_LINES = TableSpec(
    "product_lines",
    f"{_LINE_SCHEMA}, spu_id bigint, tm_id bigint, category3_id bigint",
    key=("order_detail_id",),
)
PENDING_LINES = TableSpec("pending_lines", _LINE_SCHEMA)


def compact_change_log(log: StoredTable, cut: str) -> StoredTable:
    """Drop versions superseded before ``cut``. As-of lookups for any later time are unaffected."""
    df = log.read()
    is_before_cutoff = F.col("arrived_at") < parse_time_parameter(cut)
    return log.replace(
        union_all(
            deduplicate_keep_latest(df.where(is_before_cutoff), ["id"]),
            df.where(~is_before_cutoff),
        )
    )


def sku_log_compaction(
    spark: SparkSession,
    location: str,
    cut: str = "2024-03-01",
    output: str | None = None,
) -> DataFrame:
    """Compact the SKU change log at ``output``, loading it first if missing, and return the retained rows."""
    log = SKU_LOG.at(spark, output or new_workspace(spark, "sku-log"))
    if not log.last_version():
        log.append(Feeds(spark, location).read("sku_info"))
    return compact_change_log(log, cut).read()


def refresh_sku_names(sku_table: StoredTable, feeds: Feeds) -> DataFrame:
    """Update stored SKUs with current category, SPU and trademark names, and return one row per changed name."""
    stored = sku_table.read().withColumnsRenamed(
        {name: f"stored_{name}" for name in SKU_NAMES}
    )
    name_pairs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"stored_{name}").alias("stored_name"),
            F.col(name).alias("current_name"),
        )
        for name in SKU_NAMES
    ]
    stale = F.filter(
        F.array(*name_pairs),
        lambda pair: ~pair.stored_name.eqNullSafe(pair.current_name),
    )
    updates = checkpoint(
        with_current_names(stored, feeds)
        .withColumn("stale", stale)
        .where(F.size("stale") > 0)
    )
    sku_table.upsert(updates)
    return updates.select(F.col("id").alias("sku_id"), F.inline("stale"))


def stale_sku_names(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Refresh the names in the SKU table at ``output``, loading it first if missing."""
    feeds = Feeds(spark, location)
    return refresh_sku_names(
        get_or_load_dimension(
            "sku_info", feeds, output or new_workspace(spark, "skus")
        ),
        feeds,
    )


def backfill_pending_lines(
    lines_table: StoredTable, pending_table: StoredTable, feeds: Feeds
) -> DataFrame:
    """Backfill pending lines whose SKU has since arrived, using the SKU's first version.

    Returns all previously pending lines, with ``repaired_at`` null for those still unmatched. Lines are removed from
    the pending table only after the upsert, so a failure between the two writes loses no data.
    """
    first_versions = deduplicate_keep_first(
        _read_product_history(feeds), ["sku_id"]
    ).withColumnRenamed("arrived_at", "repaired_at")
    enriched = checkpoint(
        join_null_safe(pending_table.read(), first_versions, "sku_id")
    )
    lines_table.upsert(enriched.where(F.col("repaired_at").isNotNull()))
    pending_table.replace(enriched.where(F.col("repaired_at").isNull()))
    return enriched.select(
        "order_detail_id", "sku_id", "spu_id", "tm_id", "category3_id", "repaired_at"
    )


def late_sku_repair(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Repair the lines at ``output`` that arrived before their SKU, starting with a full load on the first run."""
    shop = Shop(spark, location)
    output = output or new_workspace(spark, "lines")
    lines_table = PRODUCT_LINES.at(spark, output)
    pending_table = PENDING_LINES.at(spark, output)
    if not pending_table.last_version():
        lines = shop.lines().select("seq", "arrived_at", *pending_table.schema.names)
        products = _read_product_history(shop.feeds).withColumn("known", F.lit(True))
        enriched = materialize(join_as_of_arrival(lines, products, "sku_id"))
        lines_table.replace(enriched)
        pending_table.replace(
            enriched.where(F.col("sku_id").isNotNull() & F.col("known").isNull())
        )
    return backfill_pending_lines(lines_table, pending_table, shop.feeds)


def _read_product_history(feeds: Feeds) -> DataFrame:
    return feeds.read("sku_info").select(
        "seq", "arrived_at", F.col("id").alias("sku_id"), *SKU_JOIN_KEYS
    )
