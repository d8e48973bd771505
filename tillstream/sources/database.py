"""JDBC access to relational database tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.joins import anti_join
from tillstream.session import checkpoint, is_local_mode

DATABASE_URL = "spark.tillstream.databaseUrl"

# JDBC insert batch size and maximum number of concurrent connections.
BATCH_ROWS = 100
MAX_CONNECTIONS = 4


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table keyed by the bigint column ``key``. ``options`` holds additional JDBC options.

    If an executor is lost after committing its rows, the task retry inserts them again. The duplicates are
    identical, so reads deduplicate by key.
    """

    spark: SparkSession
    url: str
    name: str
    key: str
    options: Mapping[str, str] = field(default_factory=dict)

    def create_like(self, df: DataFrame) -> "DatabaseTable":
        """Create the table with the schema of ``df`` if it does not exist."""
        self._insert(df.limit(0))
        return self

    def append_new(self, df: DataFrame) -> "DatabaseTable":
        """Insert rows whose key is not yet in the table, creating the table if needed."""
        df = checkpoint(df)
        self.create_like(df)
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is not None:
            existing = self._scan(min_key, max_key).where(
                F.col(self.key).between(min_key, max_key)
            )
            self._insert(
                anti_join(df, existing, self.key).repartition(MAX_CONNECTIONS, self.key)
            )
        return self

    def remove(self, keys: DataFrame) -> "DatabaseTable":
        """Delete rows by key. The keys are written to a staging table so the join runs in the database."""
        request_id = uuid.uuid4().int >> 65
        staging = replace(self, name=f"{self.name}_removals")
        staging._insert(keys.select(self.key, F.lit(request_id).alias("request")))
        key = self._quoted(self.key)
        predicate = f"{self._quoted('request')} = {request_id}"
        statement = f"DELETE FROM {self.name} WHERE {key} IN (SELECT {key} FROM {staging.name} WHERE {predicate})"
        # Spark's JDBC source has no delete API, so run the DELETE as the session init statement of a read.
        reader = self._reader(
            query=self._key_range_query(), sessionInitStatement=statement
        )
        reader.option("fetchsize", 0).load().first()
        return self

    def read(self) -> DataFrame:
        """Read the table in parallel, with predicate pushdown and column pruning."""
        min_key, max_key = self._reader(query=self._key_range_query()).load().first()
        return self._scan(min_key or 0, max_key or 0).dropDuplicates([self.key])

    def _key_range_query(self) -> str:
        """Build SQL to compute the min and max key in the database. Spark would fetch every key into one task."""
        key = self._quoted(self.key)
        return f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {self.name}"

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{quote}{column}{quote}"

    def _reader(self, **options: str | int) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000, **options)
            .options(**self.options)
        )

    def _scan(self, min_key: int, max_key: int) -> DataFrame:
        partition_options = {
            "partitionColumn": self.key,
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": MAX_CONNECTIONS,
        }
        return self._reader(dbtable=self.name, **partition_options).load()

    def _insert(self, df: DataFrame) -> None:
        write_options = {
            "url": self.url,
            "dbtable": self.name,
            "batchsize": BATCH_ROWS,
            "numPartitions": MAX_CONNECTIONS,
        }
        df.write.format("jdbc").options(**write_options).options(**self.options).mode(
            "append"
        ).save()


def default_url(spark: SparkSession) -> str:
    """Return ``spark.tillstream.databaseUrl``, falling back to a new in-memory Derby database in local mode."""
    configured_url = spark.conf.get(DATABASE_URL, None)
    if not configured_url and not is_local_mode(spark):
        raise ValueError(
            f"executors can't see an in-process database; pass a url or set {DATABASE_URL}"
        )
    return configured_url or f"jdbc:derby:memory:sales_{uuid.uuid4().hex};create=true"
