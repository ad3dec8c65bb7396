"""Stage incoming SAS files and maintain a ledger of loaded, resent and unreadable deliveries.

A delivery is identified by the SHA-256 digest of a file's content, regardless of file name.
Each batch writes its own partitions and checks only earlier ones, so replays are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from landfall.operators.rows import union_by_name
from landfall.schemas import BIGINT, STRING
from landfall.sources import filesystem, sas
from landfall.sources.parquet import read_or_empty, stage_table, write_table
from landfall.sources.staging import StagingResult, read_staged
from landfall.streaming.feeds import FileStreamSource, start

EMPTY_FOLDER = "empty"
RECEIVED_FOLDER = "received"
STAGED_FOLDER = "staged"
LEDGER_FOLDER = "ledger"

EMPTY_FILE_SCHEMA = StructType([StructField("file_name", STRING)])
LEDGER_SCHEMA = StructType(
    [StructField(name, STRING) for name in ("digest", "file_name", "status")]
    + [
        StructField(name, BIGINT)
        for name in ("times_sent", "size_bytes", "records", "arrivals")
    ]
)


def stage_deliveries(
    feed: FileStreamSource, root: str, every: str | None = None
) -> StreamingQuery:
    """Decode each distinct delivery in a feed once and record every file in the ledger.

    A zero-byte file triggers a batch but produces no row, so each batch also lists the source
    directory to find empty files that no earlier batch has recorded.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        empty_path, received_path, staged_path, ledger_path = (
            filesystem.child(root, folder, f"batch={batch_id}")
            for folder in (EMPTY_FOLDER, RECEIVED_FOLDER, STAGED_FOLDER, LEDGER_FOLDER)
        )
        empty_files_df = sas.find_empty_files(
            spark.read.format("binaryFile").load(feed.folder)
        )
        recorded_empty_df = _read_batches(
            spark, root, EMPTY_FOLDER, EMPTY_FILE_SCHEMA
        ).filter(f"batch < {batch_id}")
        batch_df = batch_df.union(
            stage_table(
                empty_files_df.join(recorded_empty_df, "file_name", "left_anti"),
                empty_path,
            )
        )

        prior_ledger_df = _read_batches(
            spark, root, LEDGER_FOLDER, LEDGER_SCHEMA
        ).filter(f"batch < {batch_id}")
        received_df = stage_table(
            _deduplicate_by_digest(batch_df, prior_ledger_df), received_path
        )
        new_files_df = batch_df.join(
            received_df.filter("is_new"), "file_name", "left_semi"
        )
        ledger_df = _with_outcomes(
            received_df, sas.stage_files(new_files_df, staged_path)
        )
        write_table(ledger_df.select(*LEDGER_SCHEMA.names), ledger_path, "overwrite")

    return start(feed.whole_files().writeStream.foreachBatch(stage_batch), root, every)


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the records staged by ``stage_deliveries``."""
    staging_result = read_staged(
        spark, filesystem.child(root, STAGED_FOLDER), sas.DECODED_SCHEMA
    )
    return staging_result.accepted.drop("problem")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per delivery, with its lexicographically first file name and load status."""
    return (
        _read_batches(spark, root, LEDGER_FOLDER, LEDGER_SCHEMA)
        .groupBy("digest")
        .agg(
            expr("min(file_name) AS file_name"),
            expr("sum(times_sent) AS times_sent"),
            expr("max(size_bytes) AS size_bytes"),
            expr("max(nullif(status, 'resent')) AS status"),
            expr("sum(records) AS records"),
            expr("sum(arrivals) AS arrivals"),
        )
        .drop("digest")
    )


def _read_batches(
    spark: SparkSession, root: str, folder: str, schema: StructType
) -> DataFrame:
    schema_with_batch = StructType([*schema, StructField("batch", BIGINT)])
    return read_or_empty(spark, filesystem.child(root, folder), schema_with_batch)


def _deduplicate_by_digest(
    files_df: DataFrame, prior_ledger_df: DataFrame
) -> DataFrame:
    """Return one row per digest in the batch. Hashing first avoids shuffling file contents."""
    digests_df = files_df.selectExpr(
        "sha2(content, 256) AS digest",
        "file_name",
        "CAST(length(content) AS BIGINT) AS size_bytes",
    )
    return (
        union_by_name([digests_df, prior_ledger_df.select("digest")])
        .groupBy("digest")
        .agg(
            expr("min(file_name) AS file_name"),
            expr("count(file_name) AS times_sent"),
            expr("max(size_bytes) AS size_bytes"),
            expr("count(file_name) = count(*) AS is_new"),
        )
        .filter("times_sent > 0")
    )


def _with_outcomes(received_df: DataFrame, staging_result: StagingResult) -> DataFrame:
    counts_df = staging_result.accepted.groupBy("file_name").agg(
        count("*").alias("records"), count_distinct("cicid").alias("arrivals")
    )
    status_sql = "if(is_new, if(problem IS NULL, 'loaded', 'unreadable'), 'resent')"
    return (
        received_df.join(
            union_by_name([counts_df, staging_result.rejected]), "file_name", "left"
        )
        .fillna(0, ["records", "arrivals"])
        .withColumn("status", expr(status_sql))
    )
