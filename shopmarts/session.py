"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold), coalesces small shuffle
# partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Split a hot key's join even where the grouping after it then needs its own shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopmarts", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and checkpoints there, never on a machine-local path.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return found.rstrip("/")


# Folders handed out by fresh_dir in this process; drop_dir deletes nothing else.
_made: set[str] = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run's outputs."""
    path = f"{shared_dir(spark)}/shopmarts/{label}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def drop_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that fresh_dir made in this process, or one below it, once nothing
    reads it any more."""
    if not any(path == made or path.startswith(f"{made}/") for made in _made):
        raise ValueError(f"{path} was not made by this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def measured_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, joins broadcast a side only once its rows are measured, up to 1 MB.

    Before a query runs, Spark knows a stored table by the size of its files alone. Sorted ids and copies
    of texts take little room there and many times as much in the driver, which gathers what is broadcast."""
    return _settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"})


# Rows of whole texts that a Python worker gets or returns at once.
TEXTS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, Python workers get ``TEXTS_AT_ONCE`` rows at a time instead of Spark's 10,000, which
    take much memory on both sides where rows are whole texts."""
    return _settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_AT_ONCE)})


def short_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, every finished query deletes its shuffle files at once instead of when the
    driver's garbage collection comes to them. For jobs of many steps that store each result."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
