"""Groups of accounts that share devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import zero_if_null
from tillstream.operators.components import connected_components
from tillstream.operators.joins import join_null_safe
from tillstream.sources.feeds import Feeds

# A device ID with more accounts than this is treated as a factory default rather than a household device.
MAX_ACCOUNTS_PER_DEVICE = 20


def shared_device_user_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group signed-in accounts into connected components by shared device, using the smallest uid as the group ID."""
    logins = Feeds(spark, location).read("start_log").select("common.mid", "common.uid")
    device_accounts = logins.where(
        (F.col("mid") != "") & (F.col("uid") != "")
    ).distinct()
    devices = device_accounts.groupBy("mid").agg(
        F.count("*").alias("accounts"), F.min("uid").alias("first_uid")
    )
    shared_devices = devices.where(
        F.col("accounts").between(2, MAX_ACCOUNTS_PER_DEVICE)
    )
    edges = join_null_safe(device_accounts, shared_devices, "mid", "inner").select(
        "uid", "first_uid"
    )
    components = connected_components(edges).toDF("uid", "group_id")

    accounts = device_accounts.select("uid").distinct().join(components, "uid", "left")
    account_groups = accounts.withColumn("group_id", F.coalesce("group_id", "uid"))
    accounts_with_counts = join_null_safe(
        account_groups, components.groupBy("group_id").count(), "group_id"
    )
    return accounts_with_counts.select(
        "uid", "group_id", (zero_if_null("count") + 1).alias("group_size")
    )
