"""Column expressions for buyer age bands and gender labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.times import parse_day

# Labels stored in the warehouse and shown on the dashboard. Age bands are in ascending order.
MALE, FEMALE = "男", "女"
AGE_BANDS = ("20岁及以下", "21岁到30岁", "30岁以上")
SEARCH_PAGE_AGE_BANDS = ("20岁以下", "20-30岁", "30岁以上")


def age_on(birthday: Column, as_of_date: Column) -> Column:
    """Return the age on ``as_of_date`` in whole 365-day years, or null if ``birthday`` is not a valid date string."""
    return F.floor(F.datediff(as_of_date, parse_day(birthday)) / 365).cast("int")


def age_band(age: Column, labels: tuple[str, str, str] = AGE_BANDS) -> Column:
    """Return the age band label (under 20, 20 to 30, or over 30), or null if the age is null."""
    under_20, from_20_to_30, over_30 = labels
    return (
        F.when(age > 30, over_30)
        .when(age >= 20, from_20_to_30)
        .when(age < 20, under_20)
    )


def gender_label(gender: Column) -> Column:
    """Map exactly ``'M'`` to the male label and all other values, including null, to the female label."""
    return F.when(gender == "M", MALE).otherwise(FEMALE)
