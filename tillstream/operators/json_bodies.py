"""JSON parsing for message bodies that may be malformed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import ALLOW_DUPLICATE_JSON_KEYS, borrowed_defaults


def with_document(messages: DataFrame) -> DataFrame:
    """Add ``document``: the parsed ``body`` if it is exactly one JSON object, otherwise null.

    Spark's parser stops after the first value and would accept ``{} junk``. To detect trailing content, the body is
    parsed as the first element of an array, followed by its own hash as a sentinel that must be read back unchanged.

    Duplicate keys are accepted, as JSON allows, and the last value wins. Spark supports this only through a session
    config, which it reads each time it analyses the plan. Streams set it temporarily, and sessions created by this
    library already have it. In any other session where it is unset, a batch query enables it for the rest of the session.
    """
    spark = messages.sparkSession
    body = F.col("body")
    sentinel = F.xxhash64("body")
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    with borrowed_defaults(spark, {ALLOW_DUPLICATE_JSON_KEYS: "true"}):
        parsed = messages.withColumn("sealed", wrapped_body)
    if (
        not messages.isStreaming
        and spark.conf.get(ALLOW_DUPLICATE_JSON_KEYS, None) is None
    ):
        spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    is_object = body.rlike(r"^\s*\{") & (
        F.try_variant_get("sealed", "$[1]", "bigint") == sentinel
    )
    document = F.when(is_object, F.try_variant_get("sealed", "$[0]", "variant"))
    # The explode blocks predicate pushdown, which would parse the body again for each filter.
    return parsed.withColumn("document", F.explode(F.array(document))).drop("sealed")
