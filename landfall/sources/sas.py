"""Decode SAS7BDAT files in parallel, with one file as the unit of work.

Each file is accepted or rejected as a whole. Readable records from a corrupt transfer must not
be staged, because the file will be redelivered.
"""

import io
import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from landfall.operators.rows import ensure_min_partitions
from landfall.schemas import RAW_ARRIVALS_SCHEMA, STRING
from landfall.sources.staging import StagingResult, stage

# Pickle this module by value, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_SCHEMA = StructType(
    [
        StructField("file_name", STRING),
        *RAW_ARRIVALS_SCHEMA,
        StructField("problem", STRING),
    ]
)
RECORDS_PER_CHUNK = 100_000
FILE_NAME_SQL = (
    "url_decode(replace(substring_index({}, '/', -1), '+', '%2B')) AS file_name"
)

# Header offsets: the alignment flag (shifts later fields by 4 bytes), and the page size and count.
ALIGNMENT_FLAG_OFFSET = 35
PAGE_SIZE_OFFSET = 200


def read_sas_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path as ``file_name`` and ``content``. Spark limits each to 2 GB."""
    files = spark.read.format("binaryFile").load(path)
    scanned_df = files.selectExpr(
        FILE_NAME_SQL.format("_metadata.file_path"), "content"
    )
    return scanned_df.union(find_empty_files(files))


def find_empty_files(files: DataFrame) -> DataFrame:
    """Return the zero-byte files, which a ``binaryFile`` scan lists but skips."""
    uris = pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    names_df = files.sparkSession.createDataFrame(uris).selectExpr(
        FILE_NAME_SQL.format("uri")
    )
    empty_files_df = names_df.exceptAll(
        files.selectExpr(FILE_NAME_SQL.format("_metadata.file_path"))
    )
    return empty_files_df.selectExpr("file_name", "X'' AS content")


def decode_files(files: DataFrame) -> DataFrame:
    """Decode ``(file_name, content)`` rows into arrival records.

    An unreadable file yields a single row with only ``file_name`` and ``problem`` populated.
    """
    record_schema = to_arrow_schema(RAW_ARRIVALS_SCHEMA)
    output_schema = to_arrow_schema(DECODED_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                records, error = _try_decode_file(content.as_py(), record_schema)
                file_names, errors = (
                    pa.repeat(pa.scalar(value, pa.string()), len(records))
                    for value in (file_name.as_py(), error)
                )
                columns = [file_names, *records.columns, errors]
                yield from pa.table(columns, schema=output_schema).to_batches()

    return ensure_min_partitions(files.select("file_name", "content")).mapInArrow(
        decode, DECODED_SCHEMA
    )


def _try_decode_file(content: bytes, schema: pa.Schema) -> tuple[pa.Table, str | None]:
    try:
        return decode_file(content, schema), None
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can make the reader raise almost any exception.
        return pa.Table.from_pylist([{}], schema), f"{type(error).__name__}: {error}"


def decode_file(content: bytes, schema: pa.Schema) -> pa.Table:
    """Decode a whole file, raising if invalid. Missing numbers and blank strings become null."""
    with SAS7BDATReader(
        io.BytesIO(content), convert_dates=False, convert_text=False
    ) as reader:
        expected_size = _declared_size(content, reader)
        if len(content) < expected_size:
            raise ValueError(
                f"the file has {len(content)} of its {expected_size} bytes"
            )
        sas_cols = {
            name.lower(): (name, pa.float64() if sas_type == b"d" else pa.string())
            for name, sas_type in zip(reader.column_names, reader.column_types())
        }
        invalid_cols = [
            f.name
            for f in schema
            if f.name not in sas_cols or sas_cols[f.name][1] != f.type
        ]
        if invalid_cols:
            raise ValueError(
                f"columns absent or of the wrong type: {', '.join(invalid_cols)}"
            )

        batches = []
        for _ in range(0, reader.row_count, RECORDS_PER_CHUNK):
            chunk = reader.read(RECORDS_PER_CHUNK)
            # Strings are still bytes here; the cast validates them as UTF-8.
            columns = [
                pa.array(chunk[sas_cols[f.name][0]].to_numpy(), from_pandas=True).cast(
                    f.type
                )
                for f in schema
            ]
            batches.append(pa.record_batch(columns, schema=schema))
        records = pa.Table.from_batches(batches, schema)
        if len(records) != reader.row_count:
            raise ValueError(
                f"the file has {len(records)} of its {reader.row_count} records"
            )
        return records


def _declared_size(content: bytes, reader: SAS7BDATReader) -> int:
    padding = 4 if content[ALIGNMENT_FLAG_OFFSET] == ord("3") else 0
    struct_format = reader.byte_order + ("IQ" if reader.U64 else "II")
    page_size, page_count = struct.unpack_from(
        struct_format, content, PAGE_SIZE_OFFSET + padding
    )
    return reader.header_length + page_size * page_count


def stage_files(files: DataFrame, path: str) -> StagingResult:
    """Overwrite a staging directory with the decoded records and the list of unreadable files."""
    staged = stage(decode_files(files), "problem", path)
    return StagingResult(
        staged.accepted.drop("problem"), staged.rejected.select("file_name", "problem")
    )
