"""Release health and page navigation metrics from raw app logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_values
from tillstream.functions.money import ratio
from tillstream.functions.times import utc_day
from tillstream.model.logs import SESSION_GAP_MILLIS, is_start
from tillstream.operators.json_bodies import with_document
from tillstream.operators.scan import GroupScan, highest
from tillstream.session import materialize
from tillstream.sources.feeds import Feeds


def app_release_health(spark: SparkSession, location: str) -> DataFrame:
    """Compute starts, mean load time, errors and the share of devices with errors per arrival day and app version."""
    document = F.col("document")
    logs = with_document(Feeds(spark, location).read("app_log")).where(
        document.isNotNull()
    )
    events = logs.select(
        "seq",
        utc_day("arrived_at").alias("log_date"),
        json_values.text(document, "common.vc").alias("vc"),
        json_values.string(document, "common.mid").alias("mid"),
        is_start(document).alias("is_start"),
        json_values.get_integer(document, "start.load_ms").alias("load_ms"),
        json_values.text(document, "err").isNotNull().alias("has_error"),
    ).distinct()
    device_stats = events.groupBy("log_date", "vc", "mid").agg(
        F.count_if("is_start").alias("starts"),
        F.count_if("has_error").alias("errors"),
        F.sum(F.col("load_ms").cast("double")).alias("load_ms"),
        F.count("load_ms").alias("loads"),
    )
    failing_device_count = F.count_if(F.col("mid").isNotNull() & (F.col("errors") > 0))
    return device_stats.groupBy("log_date", "vc").agg(
        F.sum("starts").alias("starts"),
        ratio(F.sum("load_ms"), F.sum("loads")).alias("mean_load_ms"),
        F.sum("errors").alias("errors"),
        F.count("mid").alias("devices"),
        ratio(failing_device_count, F.count("mid")).alias("failing_share"),
    )


def page_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count transitions between consecutive page views on the same device, with the mean time between views.

    A view with no other view in the preceding 30 minutes starts a new session and has a null ``from_page``.
    """
    document = F.col("document")
    views = with_document(Feeds(spark, location).read("app_log")).select(
        json_values.string(document, "common.mid").alias("mid"),
        json_values.get_integer(document, "ts").alias("ts"),
        json_values.text(document, "page.name").alias("page"),
    )
    scan = GroupScan(materialize(views.dropna().distinct()), ["mid"], ["ts", "page"])
    gap_millis = F.try_subtract("ts", "previous.ts")
    is_same_session = gap_millis <= SESSION_GAP_MILLIS
    transitions = scan.earlier(
        scan.rows, previous=highest(F.struct("ts", "page"))
    ).select(
        F.when(is_same_session, F.col("previous.page")).alias("from_page"),
        F.col("page").alias("to_page"),
        F.when(is_same_session, gap_millis).alias("millis"),
    )
    grouped_transitions = transitions.groupBy("from_page", "to_page")
    return grouped_transitions.agg(
        F.count("*").alias("views"), (F.avg("millis") / 1000).alias("mean_seconds")
    )
