"""Pagination of an ordered result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paginate(
    df: DataFrame, order_by: str | list[Column], page: int, size: int
) -> DataFrame:
    """Return the 1-based ``page`` of rows sorted by ``order_by``, with the overall row count in ``total``.

    ``order_by`` must have no ties. No global sort is needed: each task keeps only its top ``page * size`` rows.
    """
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got {page} and {size}")
    page_df = df.orderBy(order_by).offset((page - 1) * size).limit(size)
    return page_df.withColumn("total", F.lit(df.count()).cast("bigint"))
