"""Parse JSON message bodies into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_values import (
    parse_simple_object,
    get_simple_value,
    get_typed_value,
)
from tillstream.operators.json_bodies import with_document
from tillstream.sources.schemas import (
    RECORD_FEEDS,
    SHOP_TABLES,
    get_key_column,
    struct_of,
)


def parse_bodies(messages: DataFrame, columns: str) -> DataFrame:
    """Replace the bodies of external messages with the typed fields declared in ``columns``.

    Missing or malformed fields become null, and messages whose body is not a JSON object are dropped. Only bodies
    that the simple-object fast path cannot handle fall back to the slower document parser.
    """
    schema = struct_of(columns)
    body = F.col("body")
    simple_obj = F.col("plain")
    document = F.col("document")
    # The explode blocks predicate pushdown, which would otherwise re-parse the body for every filter.
    fast_path_df = messages.withColumn(
        "plain", F.explode(F.array(parse_simple_object(body, schema)))
    )
    parsed_df = with_document(
        fast_path_df.withColumn("body", F.when(simple_obj.isNull(), body))
    )
    typed_columns = [
        F.when(
            simple_obj.isNotNull(),
            get_simple_value(simple_obj, field.name, field.dataType),
        )
        .otherwise(get_typed_value(document, field.name, field.dataType))
        .alias(field.name)
        for field in schema
    ]
    return parsed_df.where(simple_obj.isNotNull() | document.isNotNull()).select(
        *messages.drop("body").columns, *typed_columns
    )


def parse_feed_records(messages: DataFrame, feed: str) -> DataFrame:
    """Parse external messages using the schema of ``feed``. Table rows with a missing or malformed key are dropped."""
    records = parse_bodies(
        messages.select("seq", "arrived_at", "body"), RECORD_FEEDS[feed]
    )
    return (
        records.where(F.col(get_key_column(feed)).isNotNull())
        if feed in SHOP_TABLES
        else records
    )
