"""Dashboard queries served from the tables maintained by the streaming jobs.

Each query reads only the date partitions it needs, and can run while the jobs are active.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum, zero_if_null
from tillstream.functions.search_terms import contains_keyword
from tillstream.functions.times import parse_date_parameter
from tillstream.model.logs import DAILY_ACTIVE, NEW_DEVICES
from tillstream.model.sales import ORDER_WIDE, TRADEMARK_REPORT
from tillstream.operators.paging import paginate
from tillstream.plans.dashboard.headline import (
    count_active_devices_by_hour,
    sum_amount_by_hour,
    day_totals,
)
from tillstream.plans.dashboard.ranking import get_trademark_ranking
from tillstream.plans.dashboard.search import compute_buyer_shares
from tillstream.sources.folders import Folder
from tillstream.sources.tables import TableSpec

REQUESTS = ("totals", "hourly", "trademarks", "provinces", "search", "buyers")


@dataclass(frozen=True)
class Dashboard:
    """Queries over ``tables``, the output location of the log pipeline and the order warehouse."""

    spark: SparkSession
    tables: str

    def __post_init__(self):
        if not Folder(self.spark, self.tables).exists():
            raise FileNotFoundError(f"no tables at {self.tables}")

    def totals(self, day: str) -> DataFrame:
        """Return a day's active device count, new device count and order amount."""
        return day_totals(
            self._read(DAILY_ACTIVE),
            self._read(NEW_DEVICES),
            self._read(ORDER_WIDE),
            day,
        )

    def hourly(self, metric: str, day: str) -> DataFrame:
        """Return one row with ``dau`` or ``order_amount`` for ``day`` and the previous day, as maps keyed by hour."""
        if metric == "dau":
            hourly_df = count_active_devices_by_hour(self._read(DAILY_ACTIVE), day)
        elif metric == "order_amount":
            hourly_df = sum_amount_by_hour(self._read(ORDER_WIDE), day)
        else:
            raise ValueError(f"figure must be 'dau' or 'order_amount', got {metric!r}")
        series = {
            name: F.sort_array(F.collect_list(F.struct("hr", name)))
            for name in ("yesterday", "today")
        }
        return hourly_df.agg(
            *[
                F.map_from_entries(entries).alias(name)
                for name, entries in series.items()
            ]
        )

    def trademarks(self, start: str, end: str) -> DataFrame:
        """Rank trademarks by descending paid amount in the time range ``[start, end)``."""
        return get_trademark_ranking(self._read(TRADEMARK_REPORT), start, end)

    def provinces(self, day: str) -> DataFrame:
        """Aggregate a day's orders, units and paid amount by province name for the sales map."""
        by_province = self._sales_of(day).groupBy("province_name", "province_area_code")
        return by_province.agg(
            F.count_distinct("order_id").alias("order_count"),
            zero_if_null(F.sum("sku_num")).alias("units"),
            money_sum("final_detail_amount").alias("amount"),
        )

    def search(
        self, day: str, keyword: str = "", page: int = 1, size: int = 10
    ) -> DataFrame:
        """Return one page of a day's wide-table rows whose product name contains ``keyword``, with the hit count."""
        return paginate(
            self._hits(day, keyword).drop("seq", "known_at"),
            "order_detail_id",
            page,
            size,
        )

    def buyers(self, day: str, keyword: str = "") -> DataFrame:
        """Break down a day's wide-table rows whose product name contains ``keyword`` by buyer gender and age group."""
        facets = {"user_gender": "gender", "user_age_group": "age"}
        return compute_buyer_shares(self._hits(day, keyword).withColumnsRenamed(facets))

    def _hits(self, day: str, keyword: str) -> DataFrame:
        return self._sales_of(day).where(contains_keyword(F.col("sku_name"), keyword))

    def _sales_of(self, day: str) -> DataFrame:
        return self._read(ORDER_WIDE).where(F.col("dt") == parse_date_parameter(day))

    def _read(self, spec: TableSpec) -> DataFrame:
        return spec.at(self.spark, self.tables).read()
