"""Spark session configuration and shared scratch space."""

import tempfile
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

# Required for correctness: dates are in UTC, and decimal arithmetic is exact or null, never silently rounded.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
}

# These only affect performance and resource usage, so they are applied only to sessions the library creates.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS``. Called automatically when an input folder or warehouse is opened."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for warehouse jobs; master and resources come from ``settings`` or spark-submit."""
    options = {**PREFERRED_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    return SparkSession.builder.appName("mintmark").config(map=options).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local master may fall back to a temporary folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="mintmark-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
