"""Maintenance jobs for the user dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.people import age_band, age_on
from tillstream.functions.times import parse_date_parameter
from tillstream.model.dimensions import get_or_load_dimension
from tillstream.operators.scan import GroupScan, highest, lowest, total
from tillstream.session import new_workspace
from tillstream.sources.feeds import Feeds
from tillstream.sources.tables import StoredTable, TableSpec

USER_HISTORY = TableSpec(
    "user_history",
    """id bigint, version int, user_level string, birthday string, gender string,
    valid_from timestamp, valid_to timestamp""",
)


def user_history_versions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 user history table. Records with unchanged attributes do not create a new version."""
    state = F.struct("user_level", "birthday", "gender").alias("state")
    scan = GroupScan(Feeds(spark, location).read("user_info"), ["id"], ["seq"])
    with_previous = scan.earlier(scan.rows, previous=highest(F.struct("seq", state)))
    changes = with_previous.where(~state.eqNullSafe(F.col("previous.state")))
    numbered = scan.earlier(changes, versions_before=total(F.lit(1)))
    versions = scan.later(
        numbered, following=lowest(F.struct("seq", "arrived_at"))
    ).withColumns(
        {
            "version": F.col("versions_before") + 1,
            "valid_from": F.col("arrived_at"),
            "valid_to": F.col("following.arrived_at"),
        }
    )
    return (
        USER_HISTORY.at(spark, output or new_workspace(spark, "user-history"))
        .replace(versions)
        .read()
    )


def refresh_age_bands(user_table: StoredTable, day: str) -> DataFrame:
    """Update users whose age band is stale as of ``day``, and return them with their old and new bands."""
    age = age_on(F.col("birthday"), F.lit(parse_date_parameter(day)))
    users = user_table.read().withColumns(
        {"stored_group": F.col("age_group"), "age": age, "age_group": age_band(age)}
    )
    updates = users.where(F.col("stored_group") != F.col("age_group"))
    user_table.upsert(updates)
    return updates.select("id", "stored_group", "age", "age_group")


def user_age_band_refresh(
    spark: SparkSession,
    location: str,
    day: str = "2024-12-31",
    output: str | None = None,
) -> DataFrame:
    """Refresh the age bands in the user table at ``output``, loading it first if missing."""
    user_table = get_or_load_dimension(
        "user_info", Feeds(spark, location), output or new_workspace(spark, "users")
    )
    return refresh_age_bands(user_table, day)
