"""File stream sources and checkpointed queries that can stop and resume at any point."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.schemas import RAW_ARRIVALS_SCHEMA, TEMPERATURE_FILE_SCHEMA
from landfall.session import PARTITION_SIZE_CONF, defaults
from landfall.sources import filesystem
from landfall.sources.delimited import reader_options, with_malformed_column
from landfall.sources.versioned import VersionedTables

CHECKPOINT_FOLDER = "progress"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Unbounded state would outgrow the executor heap, where Spark's default state store keeps it.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory of fully written files, with a limit on files per micro-batch.

    ``multiline`` allows line breaks inside quoted CSV values.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    multiline: bool = False

    def parquet(self, schema: StructType) -> DataFrame:
        """Stream rows from Parquet files."""
        return self._reader(schema).parquet(self.folder)

    def arrivals(self) -> DataFrame:
        """Stream arrival records from Parquet files."""
        return self.parquet(RAW_ARRIVALS_SCHEMA)

    def temperatures(self) -> DataFrame:
        """Stream temperature records for ``validate_records``, failing on a header mismatch."""
        reader = self._reader(with_malformed_column(TEMPERATURE_FILE_SCHEMA))
        options = reader_options(",", self.multiline)
        return reader.options(**options).csv(self.folder, enforceSchema=False)

    def whole_files(self) -> DataFrame:
        """Stream files of any format as ``file_name`` and ``content``, skipping empty files."""
        files_df = (
            self._reader(BINARY_FILE_SCHEMA).format("binaryFile").load(self.folder)
        )
        return files_df.selectExpr(
            "substring_index(path, '/', -1) AS file_name", "content"
        )

    def _reader(self, schema: StructType | str) -> DataStreamReader:
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch)


def start(
    writer: DataStreamWriter, root: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``root`` and resumes from that checkpoint.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps polling for new files.
    Otherwise it processes the available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = filesystem.child(root, CHECKPOINT_FOLDER)
    # A query retains the session config it was started with.
    with defaults(writer._spark, PARTITION_SIZE_CONF):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def publish_summary(
    summary_df: DataFrame, root: str, table: str, trigger_interval: str | None
) -> StreamingQuery:
    """Publish a streaming aggregate after each batch; readers always see a consistent snapshot."""

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        tables = VersionedTables(batch_df.sparkSession, root)
        tables.replace(table, batch_df)
        tables.commit()

    return start(
        summary_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        root,
        trigger_interval,
    )
