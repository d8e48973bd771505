"""Upserts and exactly-once writes on plain Parquet, using a change log deduplicated on read to the latest row per key.

Each write adds one directory, ``part=<first>_<last>``, named for its version range, and then commits a manifest of the
active parts, so readers never see partial writes. A micro-batch derives its version from its batch ID, which makes
retries idempotent. A part supersedes any parts whose versions it covers. Superseded parts stay on disk for in-flight
readers, and :meth:`StoredTable.superseded` lists them for use by a retention policy.

A table supports one writer at a time and, like Spark checkpoints, requires a file system with atomic renames.
"""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.joins import semi_join, anti_join
from tillstream.operators.key_bounds import compute_key_bounds
from tillstream.operators.versions import deduplicate_keep_latest
from tillstream.sources.folders import Folder
from tillstream.sources.manifests import Manifests, Part
from tillstream.sources.schemas import is_known_empty, create_empty_df, struct_of

DELETED = "_deleted"

# Versions between consecutive micro-batches are reserved for batch jobs that repair a stopped stream's table.
VERSIONS_PER_BATCH = 1_000_000

# Parts are compacted over spans of this many consecutive micro-batches to keep the directory count low.
MERGE_SPANS = (4096, 256, 16)

# If files would average fewer rows than this, rebalance by the partition column before writing.
MIN_FILE_ROWS = 2000

_VERSION = "_version"

# Merges run in the background so that no micro-batch blocks on rewriting hours of data.
_MERGE_EXECUTOR = ThreadPoolExecutor(2, "table-merge")
_merge_futures: dict[tuple, Future] = {}


def batch_version(batch_id: int) -> int:
    """Return the table version that a micro-batch writes."""
    return (batch_id + 1) * VERSIONS_PER_BATCH


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    A table without a ``key`` is append-only. Otherwise the last write per key wins or, if ``newest_by`` is set,
    the row that sorts highest by those columns. The key must include ``partition_by`` to allow partition pruning.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    newest_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def __post_init__(self):
        if self.key and self.partition_by and self.partition_by not in self.key:
            raise ValueError(f"the key of {self.name} must include {self.partition_by}")

    @property
    def column_names(self) -> list[str]:
        """The names of the table's columns."""
        return struct_of(self.columns).names

    def at(self, spark: SparkSession, location: str) -> "StoredTable":
        """Open the table with this spec under the directory ``location``."""
        return StoredTable(self, spark, location)


class StoredTable:
    """A versioned table at a storage location.

    When opened with a ``version``, it writes that version and, until then, reads only earlier ones, so a retried
    micro-batch sees the same snapshot as its first attempt. ``cache_fn`` caches lookup results for reuse.
    """

    def __init__(
        self,
        spec: TableSpec,
        spark: SparkSession,
        location: str,
        version: int | None = None,
        cache_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spec = spec
        self.spark = spark
        self.folder = Folder(spark, f"{location}/{spec.name}")
        self.schema = struct_of(spec.columns)
        self._version, self._keep = version, cache_fn
        self._manifests = Manifests(self.folder)
        self._seen_by_batch = (
            [] if version is None else self._manifests.parts(up_to=version - 1)
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        parts = self._live_parts()
        return self._current(self._scan(parts), parts)

    def lookup(
        self,
        keys: DataFrame,
        on: Sequence[str] | None = None,
        where: Column | None = None,
        used_once: bool = False,
    ) -> DataFrame:
        """Return the rows that match ``keys`` on the join columns ``on``, which default to the full table key.

        The dates and value ranges of ``keys`` are pushed down to the scan, so recent keys read only recent files.
        ``where`` adds another scan filter. Both may only use columns that are immutable for a given key. The result
        is cached for reuse unless ``used_once`` is set.
        """
        on = on or self.spec.key
        parts = self._live_parts()
        key_count, bounds = (
            compute_key_bounds(keys.select(*on))
            if parts and not is_known_empty(keys)
            else (0, None)
        )
        if not key_count:
            return create_empty_df(self.spark, self.schema)
        candidates = self._scan(parts).where(
            bounds if where is None else bounds & where
        )
        matched_df = self._current(semi_join(candidates, keys, on, key_count), parts)
        return matched_df if used_once else self._keep(matched_df)

    def append(self, df: DataFrame) -> "StoredTable":
        """Append rows to a table without a key."""
        return self._write(df.to(self.schema))

    def upsert(
        self, df: DataFrame, deletes: DataFrame | None = None, cached: bool = False
    ) -> "StoredTable":
        """Atomically delete the keys in ``deletes`` and then upsert ``df``, which must have one row per key.

        If ``df`` is ``cached``, check its distribution first and skip the shuffle when the files would be large enough.
        """
        changes = df.withColumn(DELETED, F.lit(False))
        if deletes is not None:
            deleted_keys = anti_join(
                deletes.select(*self.spec.key).distinct(), df, self.spec.key
            )
            changes = changes.unionByName(
                deleted_keys.withColumn(DELETED, F.lit(True)), allowMissingColumns=True
            )
        in_place = (
            cached
            and (deletes is None or is_known_empty(deletes))
            and self._fill_their_files(df)
        )
        return self.apply(changes, in_place)

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> "StoredTable":
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        return self.upsert(
            anti_join(new_df, old_df, self.schema.names),
            deletes=anti_join(old_df, new_df, self.spec.key),
        )

    def store_news(self, df: DataFrame) -> DataFrame:
        """Upsert and return only the rows that are new or changed."""
        df = df.select(*self.schema.names)
        changed_df = self._keep(
            anti_join(df, self.lookup(df, used_once=True), df.columns)
        )
        self.upsert(changed_df)
        return changed_df

    def apply(self, changes: DataFrame, in_place: bool = False) -> "StoredTable":
        """Write one change per key. Rows with ``DELETED`` set are tombstones. ``in_place`` skips the shuffle."""
        return self._write(
            changes.to(struct_of(f"{self.spec.columns}, {DELETED} boolean")),
            in_place=in_place,
        )

    def replace(self, df: DataFrame) -> "StoredTable":
        """Overwrite the table with ``df``. Readers see the previous snapshot until the write commits."""
        df = df.to(self.schema)
        return self._write(
            df.withColumn(DELETED, F.lit(False)) if self.spec.key else df,
            replaces_all=True,
        )

    def compact(self) -> "StoredTable":
        """Merge all parts into one so that reads need no shuffle."""
        if len(parts := self._live_parts()) > 1:
            self._manifests.commit([self._merge(parts)])
        return self

    def last_version(self) -> int:
        """Return the latest visible version, or 0 if there is none."""
        return max((part.last for part in self._live_parts()), default=0)

    def paths(self) -> list[str]:
        """Return the paths of the active parts."""
        return self._paths(self._live_parts())

    def superseded(self) -> list[str]:
        """Return the paths of superseded parts, which new readers no longer need."""
        active_parts = self._live_parts()
        matches = (
            re.fullmatch(r"part=(\d+)_(\d+)", name) for name in self.folder.names()
        )
        stored_parts = [
            Part(int(match[1]), int(match[2])) for match in matches if match
        ]
        return self._paths(
            [
                part
                for part in stored_parts
                if any(other.replaces(part) for other in active_parts)
            ]
        )

    def _live_parts(self) -> list[Part]:
        return self._manifests.parts() if self._version is None else self._seen_by_batch

    def _paths(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.folder.path}/{part.name}" for part in parts]

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        metadata_ddl = (
            f", {DELETED} boolean, {_VERSION} bigint" if self.spec.key else ""
        )
        storage_schema = struct_of(self.spec.columns + metadata_ddl)
        if not (parts := [part for part in parts if part.has_data]):
            return create_empty_df(self.spark, storage_schema)
        reader = (
            self.spark.read.format(self.spec.file_format)
            .schema(storage_schema)
            .option("basePath", self.folder.path)
        )
        return reader.load(self._paths(parts)).select(*storage_schema.names)

    def _newest(self, changes: DataFrame, parts: Sequence[Part]) -> DataFrame:
        if not self.spec.key or sum(part.has_data for part in parts) < 2:
            return changes
        order_by = (
            F.struct(*self.spec.newest_by, _VERSION)
            if self.spec.newest_by
            else _VERSION
        )
        return deduplicate_keep_latest(changes, self.spec.key, order_by)

    def _current(self, changes: DataFrame, parts: Sequence[Part]) -> DataFrame:
        if not self.spec.key:
            return changes
        return (
            self._newest(changes, parts).where(~F.col(DELETED)).drop(DELETED, _VERSION)
        )

    def _fill_their_files(self, df: DataFrame) -> bool:
        """Return whether one file per task and partition is large enough, or rebalancing would not give fewer files."""
        if not (partition_col := self.spec.partition_by):
            return True
        rows_per_file = df.groupBy(F.spark_partition_id(), partition_col).agg(
            F.count("*").alias("_rows")
        )
        one_file_per_partition = F.count("*") == F.count_distinct(
            F.struct(partition_col)
        )
        return rows_per_file.agg(
            one_file_per_partition | (F.avg("_rows") >= MIN_FILE_ROWS)
        ).first()[0]

    def _write(
        self, df: DataFrame, replaces_all: bool = False, in_place: bool = False
    ) -> "StoredTable":
        version = self._version or self._unused_version()
        existing_parts = [] if replaces_all else self._live_parts()
        if self._version:
            existing_parts = self._with_closed_spans_merged(existing_parts)
        if self.spec.key:
            df = df.withColumn(_VERSION, F.lit(version).cast("bigint"))
        self._seen_by_batch = [
            *existing_parts,
            self._add_part(df, Part(0 if replaces_all else version, version), in_place),
        ]
        self._manifests.commit(self._seen_by_batch)
        return self

    def _unused_version(self) -> int:
        """Return the next version that has no orphaned part from a failed write."""
        version = self.last_version() + 1
        while any(
            (self.folder / Part(first, version).name).exists() for first in (0, version)
        ):
            version += 1
        return version

    def _add_part(self, df: DataFrame, part: Part, in_place: bool = False) -> Part:
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        if partition_cols and not in_place:
            # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        if self.spec.key:
            df = df.sortWithinPartitions(
                *dict.fromkeys([*partition_cols, *self.spec.key])
            )
        self.folder.write_once(
            part.name,
            df.write.format(self.spec.file_format).partitionBy(*partition_cols).save,
        )
        return part._replace(has_data=(self.folder / part.name).has_data())

    def _merge(self, parts: Sequence[Part]) -> Part:
        return self._add_part(
            self._newest(self._scan(parts), parts), Part(parts[0].first, parts[-1].last)
        )

    def _with_closed_spans_merged(self, active_parts: Sequence[Part]) -> list[Part]:
        """Return the active parts with completed merges applied, and start any remaining merges asynchronously."""

        def get_widest_closed_span(part: Part) -> tuple[int, int]:
            widths = (span * VERSIONS_PER_BATCH for span in MERGE_SPANS)
            width = next(
                (
                    width
                    for width in widths
                    if part.last // width < self._version // width
                ),
                1,
            )
            return width, part.last // width

        def poll_or_submit_merge(parts: tuple[Part, ...]) -> Sequence[Part]:
            merged_part = Part(parts[0].first, parts[-1].last)
            target = self.folder / merged_part.name
            if target.exists():
                _merge_futures.pop(target.path, None)
                return [merged_part._replace(has_data=target.has_data())]
            if target.path not in _merge_futures:
                _merge_futures[target.path] = _MERGE_EXECUTOR.submit(self._merge, parts)
            elif _merge_futures[target.path].done():
                # A failed merge fails this batch and is resubmitted when the batch is retried.
                _merge_futures.pop(target.path).result()
            return parts

        spans = [
            tuple(parts) for _, parts in groupby(active_parts, get_widest_closed_span)
        ]
        return [
            part
            for parts in spans
            for part in (poll_or_submit_merge(parts) if len(parts) > 1 else parts)
        ]


def await_merges() -> None:
    """Wait for background merges started by micro-batches. Each table's next batch commits the results."""
    wait(_merge_futures.copy().values())


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def overwrite_table(
    df: DataFrame, location: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` at ``location`` with ``df`` and read it back."""
    spec = TableSpec(name, get_schema_ddl(df), partition_by=partition_by)
    return spec.at(df.sparkSession, location).replace(df).read()
