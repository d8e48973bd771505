"""Spark session setup, library settings, and shared storage for intermediate data."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.tillstream.maxGroupRows"
MAX_BROADCAST_KEYS = "spark.tillstream.maxBroadcastKeys"
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Tuning defaults for new sessions and all streams, applied only to settings that are not already set.
EXECUTION_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # JSON compresses well and is expensive to parse, so even a small shuffle benefits from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    ALLOW_DUPLICATE_JSON_KEYS: "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches rerun the same plans. These settings let all streams in a process share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONF_OVERRIDE_LOCK = threading.Lock()


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in get_unset_settings(spark, EXECUTION_DEFAULTS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of lookup keys to broadcast; larger key sets are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_KEYS, "500000"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def borrowed_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset settings. Holds a process-wide lock, so keep the block short."""
    with _CONF_OVERRIDE_LOCK, session_settings(
        spark, get_unset_settings(spark, defaults)
    ):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory removed at process exit.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillstream-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's tables and state."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it can be reused even after executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write ``df`` as Parquet so the optimizer has accurate size statistics."""
    path = new_workspace(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
