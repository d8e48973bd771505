"""Message feeds stored as Parquet files.

The feed ``name`` is the file or directory ``<location>/<name>.parquet``. Jobs publish by adding one
subdirectory per micro-batch, which makes writes to a feed atomic and idempotent.

A message built from a row carries its payload twice: as a JSON ``body`` for consumers outside Spark, and as a typed
``record``, which lets downstream stages read only the columns they need without parsing JSON.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.sources.folders import Folder
from tillstream.sources.schemas import (
    ADD,
    MESSAGE_SCHEMA,
    SHARD_POSITION_SCHEMA,
    feed_schema,
    create_empty_df,
    struct_of,
)

_SUFFIX = ".parquet"


class Feeds:
    """Reads and writes the feeds at one location. ``batch_limit`` is the maximum number of files per micro-batch.

    Revisions are scoped to each ``writer``, so multiple writers can append to the same feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        batch_limit: int | None = None,
        writer: str = "load",
    ):
        self.spark = spark
        self.batch_limit = batch_limit
        self.writer = writer
        self.root = Folder(spark, location)

    def read(self, name: str, record_schema: str | None = None) -> DataFrame:
        """Read all messages currently in a feed, including a typed ``record`` if ``record_schema`` is given."""
        return self._reader(feed_schema(name, record_schema)).parquet(
            self._folder(name).path
        )

    def read_topics(self, prefix: str) -> DataFrame:
        """Read all messages from the published topics whose names start with ``prefix``."""
        paths = [
            f"{self.root.path}/{name}"
            for name in self.root.names()
            if name.startswith(prefix)
        ]
        return (
            self._reader(MESSAGE_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, struct_of(MESSAGE_SCHEMA))
        )

    def stream(self, name: str, record_schema: str | None = None) -> DataFrame:
        """Like :meth:`read`, but stream from the beginning of the feed."""
        return self._stream(name, feed_schema(name, record_schema))

    def stream_shards(self, name: str) -> DataFrame:
        """Stream message bodies that have a shard offset instead of a ``seq``."""
        return self._stream(name, f"{SHARD_POSITION_SCHEMA}, body string")

    def declare(self, *names: str) -> "Feeds":
        """Create any missing feeds so they can be read before their first message arrives."""
        for name in names:
            self._folder(name).create()
        return self

    def append(self, name: str, df: DataFrame, revision: int) -> None:
        """Append rows to a feed, unless this revision has already been written."""
        df = df.to(struct_of(feed_schema(name)))
        self._folder(name).write_once(self._entry(revision), df.write.parquet)

    def publish(
        self, messages: DataFrame, revision: int, in_order: Sequence[str] = ()
    ) -> None:
        """Route each message to the feed named by its ``topic`` column, in a single pass over the data.

        Missing envelope columns are null, except ``action`` and ``revision``, which have defaults. Topics listed in
        ``in_order`` are committed in that order.
        """
        envelope = struct_of(MESSAGE_SCHEMA)
        defaults = {"action": ADD, "revision": revision}
        missing_cols = {
            name: F.lit(defaults.get(name))
            for name in envelope.names
            if name not in messages.columns
        }
        schema = StructType(
            [*envelope, *[field for field in messages.schema if field.name == "record"]]
        )
        routed = (
            messages.withColumns(missing_cols)
            .to(schema)
            .withColumn("feed", safe_folder_name(F.col("topic")))
        )
        with self.root.draft() as staging:
            routed.write.partitionBy("feed").parquet(staging.path)
            staged_feeds = [
                name.removeprefix("feed=")
                for name in staging.names()
                if name.startswith("feed=")
            ]
            for name in sorted(
                staged_feeds,
                key=lambda topic: in_order.index(topic) if topic in in_order else -1,
            ):
                self._folder(name).adopt(
                    staging / f"feed={name}", self._entry(revision)
                )

    def _stream(self, name: str, schema: str) -> DataFrame:
        if not self._folder(name).exists():
            raise FileNotFoundError(f"no feed {name} at {self.root.path}")
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.parquet(f"{self.root.path}/{{{name}{_SUFFIX}}}")

    def _entry(self, revision: int) -> str:
        return f"{self.writer}-{revision:016d}"

    def _folder(self, name: str) -> Folder:
        return self.root / f"{name}{_SUFFIX}"

    def _reader(self, schema: str) -> DataFrameReader:
        return self.spark.read.schema(schema).option("recursiveFileLookup", True)


def safe_folder_name(name: Column) -> Column:
    """Sanitize a value for use as a directory name. Unsafe or overlong values become a prefix plus a hash."""
    hashed = F.concat(
        F.regexp_extract(name, r"^\w{0,40}", 0), F.lit("-"), F.sha2(name, 256)
    )
    return F.when(name.rlike(r"^\w{1,100}\z"), name).otherwise(hashed)


def build_message_columns(
    topic: str, key: str, columns: Sequence[str], action: Column | str = ADD
) -> list[Column]:
    """Build a message's ``topic``, ``key``, ``action``, ``body`` and ``record``, with ``columns`` as the payload.

    Actions other than ``ADD`` are also included in the body, for consumers that read only the body.
    """
    action = F.lit(action)
    body = F.to_json(
        F.struct(*columns, F.nullif(action, F.lit(ADD)).alias("action")),
        {"ignoreNullFields": "true"},
    )
    routing_cols = [F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key")]
    return [
        *routing_cols,
        action.alias("action"),
        body.alias("body"),
        F.struct(*columns).alias("record"),
    ]
