"""Check query plan properties that only matter at scale: pushdown, shuffle count and skew handling."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import create_df
from tillstream import session as sessions
from tillstream.model.logs import (
    DAILY_ACTIVE,
    NEW_DEVICES,
    daily_active,
    get_first_active_days,
)
from tillstream.model.sales import (
    ORDER_WIDE,
    TRADEMARK_REPORT,
    to_trademark_report_rows,
)
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe
from tillstream.operators.key_bounds import compute_key_bounds
from tillstream.operators.versions import deduplicate_keep_first
from tillstream.plans.audits.orders import split_drift_audit
from tillstream.plans.dashboard.headline import (
    hourly_actives_vs_yesterday,
    hourly_amount_vs_yesterday,
)
from tillstream.plans.dashboard.live import Dashboard
from tillstream.plans.dashboard.sales_map import province_sales_map
from tillstream.plans.dashboard.search import sale_search_by_relevance


@pytest.fixture
def large_data(spark):
    """Create a session with automatic broadcast joins disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_column_pruning_applies_through_deduplication(large_data, awkward, plan_of):
    plan = plan_of(province_sales_map(large_data, awkward))
    assert (
        "ReadSchema: struct<seq:bigint,id:bigint,order_id:bigint,sku_num:bigint>"
        in plan
    )
    assert "create_time" not in plan


def test_hourly_queries_push_down_date_filter(large_data, awkward, plan_of):
    actives_plan = plan_of(hourly_actives_vs_yesterday(large_data, awkward))
    assert "GreaterThanOrEqual(ts,1709164800000)" in actives_plan
    assert "common:struct<mid:string>" in actives_plan
    assert "GreaterThanOrEqual(create_time,2024-02-29)" in plan_of(
        hourly_amount_vs_yesterday(large_data, awkward)
    )


def test_order_join_allocation_and_aggregation_share_one_shuffle(
    large_data, awkward, plan_of
):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        plan_of(split_drift_audit(large_data, awkward)),
    )
    assert sorted(shuffle_keys) == ["id", "id", "order_id"]


def test_partition_pruning_applies_before_merge_on_read(
    spark, awkward, tmp_path, plan_of
):
    report_df = to_trademark_report_rows(
        Shop(spark, awkward).branded_live_sales()
    ).dropDuplicates(list(TRADEMARK_REPORT.key))
    report_table = TRADEMARK_REPORT.at(spark, tmp_path).upsert(report_df)
    filtered_df = (
        report_table.upsert(report_table.read())
        .read()
        .where("stat_date = date'2024-03-01'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-03-01", plan_of(filtered_df))
    assert "Exchange" not in plan_of(report_table.compact().read())


def test_key_bounds_skip_files_between_old_and_recent_ids(spark, tmp_path):
    spark.range(400_000, numPartitions=40).write.parquet(f"{tmp_path}/ids")
    keys_df = create_df(
        spark, "id bigint", [(7,), *zip(range(399_000, 399_100)), (9 * 10**12,)]
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/ids").where(
        compute_key_bounds(keys_df)[1]
    )
    assert {row.id for row in filtered_df.collect()} >= {7, *range(399_000, 399_100)}
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2 * 10_000


@pytest.mark.parametrize("count", [0, 5, 3000])
def test_key_bounds_include_every_key(spark, count):
    rng = random.Random(count)
    ids = [
        rng.choice((-1, 1)) * rng.getrandbits(rng.randint(1, 63)) for _ in range(count)
    ]
    boundary_ids = [0, -1, 2**53 + 1, 2**60 - 1, 2**63 - 1, -(2**63)] if count else []
    keys_df = create_df(spark, "id bigint", zip([*ids, *boundary_ids, None]))
    key_count, bounds = compute_key_bounds(keys_df)
    assert (
        keys_df.where(bounds).count() == key_count == len(ids) + len(boundary_ids) + 1
    )


def test_dashboard_totals_prune_by_date_and_avoid_hash_partitioning(
    spark, awkward, tmp_path, plan_of
):
    shop = Shop(spark, awkward)
    actives_df = (
        DAILY_ACTIVE.at(spark, tmp_path)
        .replace(daily_active(shop.feeds.read("start_log")))
        .read()
    )
    NEW_DEVICES.at(spark, tmp_path).replace(get_first_active_days(actives_df))
    ORDER_WIDE.at(spark, tmp_path).replace(
        shop.live_sales().select(*ORDER_WIDE.key, "final_total_amount")
    )
    plan = plan_of(Dashboard(spark, str(tmp_path)).totals("2024-03-01"))
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]* = 2024-03-01", plan))
        == plan.count("FileScan")
        == 3
    )
    assert "hashpartitioning" not in plan


def test_search_materializes_only_matching_rows(large_data, awkward, tmp_path):
    large_data.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    large_data.conf.set(sessions.CHECKPOINT_DIR, str(tmp_path))
    hits = sale_search_by_relevance(large_data, awkward, "lamp").collect()
    assert large_data.read.parquet(f"{tmp_path}/*").count() == len(hits)
    page_df = sale_search_by_relevance(large_data, awkward, "lamp", page=2, size=3)
    assert page_df.drop("total").collect() == hits[3:6]
    day_hits = sale_search_by_relevance(
        large_data, awkward, "lamp", day="2024-03-01"
    ).collect()
    assert {hit.order_detail_id for hit in day_hits} == {
        hit[0] for hit in hits if str(hit.dt) == "2024-03-01"
    }


def test_skew_join_optimization_applies_after_deduplication(large_data, plan_of):
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        large_data.conf.set(f"spark.sql.adaptive.{config_key}", "1k")
    large_data.conf.set("spark.sql.shuffle.partitions", "40")
    id_col = F.col("id")
    lines_df = large_data.range(30_000, numPartitions=8).withColumn(
        "key", F.when(id_col % 3 > 0, id_col).otherwise(0)
    )
    orders_df = deduplicate_keep_first(
        large_data.range(30_000).select(
            (29_999 - id_col).alias("key"), id_col.alias("seq")
        ),
        ["key"],
    )

    joined_df = join_null_safe(lines_df, orders_df, "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def create_session_with_shared_dir(spark, checkpoint_dir: str):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(sessions.CHECKPOINT_DIR, checkpoint_dir)
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    sessions.materialize(create_session_with_shared_dir(spark, str(tmp_path)).range(3))
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=sessions.CHECKPOINT_DIR):
        sessions.get_shared_folder(create_session_with_shared_dir(spark, ""))
