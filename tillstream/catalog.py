"""Registry of the streaming jobs, output tables and queries exposed by the CLI."""

from tillstream.model import dimensions, facts, logs, sales
from tillstream.plans.audits import feeds as feed_audits
from tillstream.plans.audits import orders as order_audits
from tillstream.plans.buyers import first_orders, funnel, profiles
from tillstream.plans.dashboard import headline, ranking, sales_map, search
from tillstream.plans.devices import activity, households, lifecycle
from tillstream.plans.learning import (
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillstream.plans.products import baskets, skus, trademarks
from tillstream.plans.raw import app_usage, changes, conversion, log_archive
from tillstream.plans.raw import orders as raw_orders
from tillstream.plans.upkeep import export
from tillstream.plans.upkeep import sales as sales_upkeep
from tillstream.plans.upkeep import skus as sku_upkeep
from tillstream.plans.upkeep import users as user_upkeep
from tillstream.streaming import bridges, readers
from tillstream.streaming.boards import (
    net_sales,
    order_totals,
    trademark_leaders,
    trademark_report,
)
from tillstream.streaming.changes import mirrors, routing
from tillstream.streaming.dimensions import sync, unkeyed
from tillstream.streaming.logs import daily_active, intake, sessions
from tillstream.streaming.orders import (
    alerts,
    allocation,
    line_facts,
    order_facts,
    warehouse,
    wide,
)

# Maps each job name to the stages passed to ``Job.run``.
JOBS = {
    "log_intake": (intake.start_log_intake,),
    "daily_active": (daily_active.start_daily_active,),
    "new_devices": (daily_active.start_new_devices,),
    "log_path": daily_active.LOG_PIPELINE,
    "device_sessions": (sessions.start_device_sessions,),
    "object_routing": (routing.start_object_routing,),
    "array_fanout": (routing.start_array_fanout,),
    "record_parsing": (routing.start_record_parsing,),
    "table_mirror": (mirrors.start_table_mirror,),
    "line_mirror": (mirrors.start_line_mirror,),
    **{f"sync_{feed}": (stage,) for feed, stage in sync.DIMENSION_SYNCS.items()},
    "dimensions": (list(sync.DIMENSION_SYNCS.values()),),
    "unkeyed_sync": (unkeyed.start_unkeyed_sync,),
    "order_facts": (order_facts.start_order_facts,),
    "line_facts": (line_facts.start_line_facts,),
    "line_dedup": (line_facts.start_line_dedup,),
    "order_wide": (wide.start_order_wide,),
    "order_wide_from_json": (wide.start_order_wide_from_json,),
    "wide_path": wide.WIDE_PATH,
    "amount_split": (allocation.start_amount_split,),
    "order_alerts": (alerts.start_order_alerts,),
    "trademark_report": (trademark_report.start_trademark_report,),
    "trademark_report_from_history": (
        trademark_report.publish_sales_history,
        trademark_report.start_trademark_report,
    ),
    "trademark_report_from_json": (trademark_report.start_trademark_report_from_json,),
    "report_from_json_facts": warehouse.REPORT_FROM_JSON,
    "net_sales": (net_sales.start_net_sales,),
    "trademark_leaders": (trademark_leaders.start_trademark_leaders,),
    "buyer_state": (order_totals.start_buyer_state,),
    "order_windows": (order_totals.start_order_windows,),
    "day_totals": (order_totals.start_day_totals,),
    "warehouse": warehouse.WAREHOUSE,
    "reader": (readers.start_reader,),
    "replay": (readers.start_replay,),
    "landing": (bridges.start_landing,),
    "kafka_forwarding": (bridges.start_kafka_forwarding,),
    "wide_export": (bridges.start_wide_export,),
}

_TABLES = (
    logs.LOG_ARCHIVE,
    logs.DAILY_ACTIVE,
    logs.NEW_DEVICES,
    sessions.SESSIONS,
    mirrors.TABLE_MIRROR,
    mirrors.LINE_MIRROR,
    *dimensions.DIMENSIONS.values(),
    facts.ORDER_FACTS,
    order_facts.USER_STATE,
    line_facts.DISTINCT_LINES,
    sales.ORDER_WIDE,
    sales.LINE_SHARES,
    allocation.ORDER_SUMS,
    alerts.ALERTS,
    sales.TRADEMARK_REPORT,
    trademark_leaders.LEADERBOARD,
    net_sales.NET_SALES,
    order_totals.BUYER_STATE,
    order_totals.ORDER_WINDOWS,
    order_totals.DAY_TOTALS,
)

TABLES = {table.name: table for table in _TABLES}

_QUERIES = (
    intake.app_log_intake,
    daily_active.daily_active_stream,
    daily_active.new_devices_stream,
    daily_active.logs_to_hourly_actives,
    sessions.device_sessions_stream,
    routing.cdc_object_routing,
    routing.cdc_array_fanout,
    mirrors.change_merge_with_deletes,
    mirrors.order_line_mirror,
    sync.dim_province_sync,
    sync.dim_trademark_sync,
    sync.dim_category_sync,
    sync.dim_spu_sync,
    sync.dim_user_sync,
    sync.dim_sku_sync,
    order_facts.order_fact_stream,
    line_facts.order_line_fact_stream,
    line_facts.order_line_dedup_stream,
    wide.order_wide_stream,
    bridges.wide_database_stream,
    allocation.amount_split_state_stream,
    alerts.incomplete_order_alerts,
    warehouse.changes_to_trademark_ranking,
    trademark_report.trademark_amount_stream,
    trademark_leaders.hourly_trademark_leaders,
    net_sales.net_sales_stream,
    order_totals.buyer_state_stream,
    order_totals.sliding_order_window,
    order_totals.running_day_totals,
    headline.dashboard_totals,
    headline.hourly_actives_vs_yesterday,
    headline.hourly_amount_vs_yesterday,
    headline.order_amount_per_day,
    ranking.trademark_range_ranking,
    sales_map.province_sales_map,
    sales_map.province_top_trademarks,
    search.sale_search_page,
    search.sale_search_buyer_shares,
    search.sale_search_by_relevance,
    activity.active_and_new_devices,
    activity.active_devices_cube,
    activity.rolling_active_devices,
    activity.active_device_estimates,
    lifecycle.device_retention_cohorts,
    lifecycle.device_activity_profile,
    households.shared_device_user_groups,
    first_orders.first_order_backfill,
    first_orders.new_vs_returning_sales,
    first_orders.first_order_cohort_value,
    funnel.active_to_buyer_conversion,
    funnel.order_channel_attribution,
    profiles.buyer_profile_lookup,
    profiles.user_sku_day_summary,
    trademarks.trademark_day_over_day,
    trademarks.trademark_repurchase_rate,
    trademarks.trademark_discount_cost,
    trademarks.trademark_buyer_mix,
    trademarks.trademark_buyer_reach,
    skus.category_sales_rollup,
    skus.sku_sales_concentration,
    skus.price_against_list,
    baskets.sku_bought_together,
    baskets.sku_basket_centrality,
    raw_orders.typed_orders_from_changes,
    raw_orders.order_status_milestones,
    raw_orders.booked_amount_by_status,
    changes.unified_change_log,
    changes.change_feed_comparison,
    changes.change_field_drift,
    log_archive.log_archive_reload,
    app_usage.app_release_health,
    app_usage.page_transitions,
    conversion.cart_conversion,
    conversion.purchase_funnel,
    order_audits.join_loss_audit,
    order_audits.join_window_coverage,
    order_audits.first_order_flag_audit,
    order_audits.order_total_reconciliation,
    order_audits.split_drift_audit,
    order_audits.missing_dimension_keys,
    feed_audits.feed_redelivery_audit,
    feed_audits.late_log_filing,
    feed_audits.arrival_delay_quantiles,
    feed_audits.dominant_key_estimates,
    sales_upkeep.amount_split_balanced,
    sales_upkeep.order_wide_backfill,
    sales_upkeep.late_day_rebuild,
    export.sales_database_export,
    user_upkeep.user_history_versions,
    user_upkeep.user_age_band_refresh,
    sku_upkeep.sku_log_compaction,
    sku_upkeep.stale_sku_names,
    sku_upkeep.late_sku_repair,
    segments.buyer_segments,
    repeat_purchase.repeat_purchase_score,
    recommendations.sku_recommendations,
    forecast.hourly_order_forecast,
)

QUERIES = {query.__name__: query for query in _QUERIES}
