"""Spark session configuration. The CLI creates its own session; library functions accept any."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Keep partitions small: in a sort or aggregation, an arrival record is about 20x its Parquet size.
PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

DEFAULT_SPARK_CONF = {
    # Joins on skewed keys rely on adaptive query execution to split oversized partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build exceeds the default cache of 100 classes, and streams reuse theirs every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows planning about tenfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and credentials come from ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, *stored: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes so the task count scales with the ``stored`` inputs.

    Files are read in small splits, and a shuffle starts with at least one partition per split.
    Partition settings already configured on the session take precedence.
    """
    with defaults(spark, PARTITION_SIZE_CONF):
        num_splits = sum(df.select().rdd.getNumPartitions() for df in stored)
        num_partitions = max(
            num_splits, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        shuffle_conf = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        }
        with defaults(spark, shuffle_conf):
            yield
