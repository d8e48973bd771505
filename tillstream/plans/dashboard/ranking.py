"""Trademark ranking over a requested time range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import parse_time_parameter
from tillstream.model.sales import (
    TRADEMARK_REPORT,
    rank_trademarks,
    report_aggregates,
    to_trademark_report_rows,
)
from tillstream.model.shop import Shop
from tillstream.session import new_workspace


def get_trademark_ranking(report: DataFrame, start: str, end: str) -> DataFrame:
    """Rank trademarks by descending amount over the report's time slots in ``[start, end)``."""
    return rank_trademarks(report.where(_in_range(start, end))).select(
        "tm_id", "tm_name", "amount", "place"
    )


def trademark_range_ranking(
    spark: SparkSession,
    location: str,
    start: str = "2024-02-26_00:00:00",
    end: str = "2024-03-04_00:00:00",
) -> DataFrame:
    """Write the trademark report for the full history, then use it to rank trademarks over a time range."""
    _in_range(start, end)
    report_rows = to_trademark_report_rows(Shop(spark, location).branded_live_sales())
    report = TRADEMARK_REPORT.at(spark, new_workspace(spark, "ranking"))
    report.replace(report_rows.groupBy(*TRADEMARK_REPORT.key).agg(*report_aggregates()))
    return get_trademark_ranking(report.read(), start, end)


def _in_range(start: str, end: str) -> Column:
    start_time = parse_time_parameter(start)
    end_time = parse_time_parameter(end)
    in_date_range = F.col("stat_date").between(start_time.date(), end_time.date())
    return (
        in_date_range
        & (F.col("stat_time") >= start_time)
        & (F.col("stat_time") < end_time)
    )
