"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.session import defaults
from landfall.sources import filesystem

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, purpose: str = "work") -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return filesystem.make_temporary_folder(
        spark, _shared_root(spark), f"landfall-{purpose}"
    )


def scratch_path(spark: SparkSession, purpose: str = "work") -> str:
    """Return a path that does not exist yet, inside a new scratch directory."""
    return filesystem.child(create_scratch_folder(spark, purpose), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    return _materialize(rows, scratch_path(rows.sparkSession), "snappy")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps.
    """
    with filesystem.temporary_folder(
        spark, _shared_root(spark), "landfall-steps"
    ) as temp_dir:
        with defaults(spark, SHUFFLE_CLEANUP_CONF):
            yield lambda rows: _materialize(
                rows, filesystem.child(temp_dir, uuid4().hex), "zstd"
            )


def _materialize(rows: DataFrame, path: str, compression: str) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
