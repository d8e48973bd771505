"""Allocation of an order's payment across its lines."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    zero_if_null,
    proportional_share,
)
from tillstream.operators.scan import GroupScan, highest, total

# Gross and allocated totals of previously processed lines, used to resume a partially allocated order.
RUNNING_SUM_COLUMNS = ("origin_amount_sum", "split_amount_sum")


class AllocationRule(Enum):
    """The order total that the running gross must equal for a line to receive the remainder.

    ``LIVE`` is used by the streaming wide table. It only reconciles orders whose payment equals their gross.
    ``BALANCED`` reconciles every complete order to the cent.
    """

    LIVE = "final_total_amount"
    BALANCED = "original_total_amount"


def allocate_payment(
    sales: DataFrame, rule: AllocationRule, num_segments: int | None = None
) -> DataFrame:
    """Add each line's ``final_detail_amount``, ``running_gross`` and ``took_remainder``.

    ``sales`` must have each line's ``order_id``, ``seq`` and ``gross``, plus its order's ``original_total_amount`` and
    ``final_total_amount``. The ``RUNNING_SUM_COLUMNS`` are optional. Lines are processed in ``seq`` order. Each gets a
    proportional share of the payment, unless it brings the running gross to exactly the rule's total, in which case it
    gets the unallocated remainder. ``num_segments`` is passed to :class:`GroupScan`.

    The allocation looks sequential, but two prefix scans are enough. After a remainder line, the allocated total equals
    the payment, so a remainder line's amount depends only on the proportional shares and the previous remainder line.
    """
    input_columns = sales.columns
    payment = zero_if_null("final_total_amount")
    initial_gross, initial_allocated = (
        zero_if_null(name) if name in input_columns else F.lit(0)
        for name in RUNNING_SUM_COLUMNS
    )
    sales = sales.withColumn(
        "share",
        proportional_share(
            F.col("gross"), zero_if_null("original_total_amount"), payment
        ),
    )

    scan = GroupScan(sales, ["order_id"], ["seq"], num_segments)
    running_gross = (initial_gross + F.col("gross_before") + F.col("gross")).cast(
        MONEY_TOTAL_TYPE
    )
    lines = scan.earlier(
        scan.rows, gross_before=total("gross"), shares_before=total("share")
    ).withColumns(
        {
            "running_gross": running_gross,
            "took_remainder": running_gross == zero_if_null(rule.value),
            "shortfall": payment
            - initial_allocated
            - F.col("shares_before")
            - F.col("share"),
        }
    )
    lines = scan.earlier(
        lines,
        made_up=highest(F.when(F.col("took_remainder"), F.struct("seq", "shortfall"))),
    )
    adjustment = F.when(
        F.col("took_remainder"), F.col("shortfall") - zero_if_null("made_up.shortfall")
    ).otherwise(0)
    amount = (F.col("share") + adjustment).cast(MONEY_TYPE)
    return lines.select(
        *input_columns,
        "running_gross",
        amount.alias("final_detail_amount"),
        "took_remainder"
    )
