"""Versioned Parquet tables that support upserts with concurrent readers.

Plain Parquet cannot update rows, and an interrupted overwrite leaves nothing to read.
Instead, new data always goes to a new directory, and a small commit file, written last, lists the
directories that make up each table. A delivery writes only the rows for its own arrival ids, and
readers take the latest row per key (merge-on-read). A separate compaction job rewrites each
table into a single directory.
"""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from landfall.operators.joins import filter_to_batch_key_range
from landfall.operators.rows import first_per_key
from landfall.operators.sieve import split_by_keys
from landfall.session import bounded_tasks
from landfall.sources import filesystem

ID_COLUMNS = ("cic_id",)
VERSION_COLUMN = "_version"


class VersionedTables:
    """A snapshot of the tables under a root at the latest commit, plus uncommitted changes.

    Changes become visible to other readers atomically on ``commit``. Only one writer at a time
    is supported. Superseded directories are retained for readers that still use them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.version = self._newest_version()
        state = {"tables": {}, "deliveries": {}}
        if self.version:
            state = json.loads(
                filesystem.read_text(spark, self._commit_path(self.version))
            )
        self._tables: dict[str, dict] = state["tables"]
        self.deliveries: dict[str, str] = state["deliveries"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Return a table's current rows, deduplicating only keys changed since the base write."""
        if table not in self:
            raise FileNotFoundError(
                f"no table {table!r} has been committed under {self.root}"
            )
        base_folder, *delta_folders = self._tables[table]["folders"]
        base_df = self._scan(table, [base_folder])
        key_columns = self._tables[table]["key"]
        if not delta_folders:
            return base_df.drop(VERSION_COLUMN)
        changes_df = self._scan(table, delta_folders)
        _, unchanged_df = split_by_keys(base_df, changes_df.select(*key_columns))
        return unchanged_df.drop(VERSION_COLUMN).unionByName(
            _latest_per_key(changes_df, key_columns)
        )

    def read_ids(self, table: str, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the arrival ids in a batch."""
        in_range_df = filter_to_batch_key_range(
            self._scan(table, self._tables[table]["folders"]), batch_df, *ID_COLUMNS
        )
        matched_df, _ = split_by_keys(in_range_df, batch_df.select(*ID_COLUMNS))
        return _latest_per_key(matched_df, self._tables[table]["key"])

    def replace(
        self, table: str, df: DataFrame, key_columns: Sequence[str] = ()
    ) -> None:
        """Overwrite an entire table, such as a summary."""
        self._write(table, df, key_columns, kept=[])

    def put(
        self, table: str, df: DataFrame, key_columns: Sequence[str] = ID_COLUMNS
    ) -> DataFrame:
        """Upsert rows, which must be unique by key, and return the stored copy."""
        existing_folders = self._tables[table]["folders"] if table in self else []
        return self._write(table, df, key_columns, existing_folders)

    def merge(
        self,
        table: str,
        batch_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Union a batch with the stored rows for its ids, apply ``deduplicate`` and upsert."""
        with bounded_tasks(self.spark, batch_df):
            if table in self:
                batch_df = self.read_ids(table, batch_df).unionByName(batch_df)
            return self.put(table, deduplicate(batch_df))

    def compact(self) -> None:
        """Rewrite each multi-directory table into one directory, sorted by key, and commit."""
        if not self.version:
            raise FileNotFoundError(f"nothing has been committed under {self.root}")
        for table, metadata in list(self._tables.items()):
            if len(metadata["folders"]) > 1:
                self.replace(
                    table, self.read(table).orderBy(*metadata["key"]), metadata["key"]
                )
        self.commit()

    def commit(self) -> None:
        """Atomically publish pending changes to the tables and to ``deliveries``."""
        state = {"tables": self._tables, "deliveries": self.deliveries}
        filesystem.write_text_atomic(
            self.spark, self._commit_path(self.version + 1), json.dumps(state)
        )
        self.version += 1

    def _write(
        self, table: str, df: DataFrame, key_columns: Sequence[str], kept: list[str]
    ) -> DataFrame:
        folder = filesystem.child(table, f"{self.version + 1:010d}-{uuid4().hex[:8]}")
        versioned_df = df.withColumn(VERSION_COLUMN, lit(len(kept)))
        versioned_df.write.parquet(filesystem.child(self.root, folder))
        schema = versioned_df.schema.jsonValue()
        self._tables[table] = {
            "schema": schema,
            "key": list(key_columns),
            "folders": [*kept, folder],
        }
        return self._scan(table, [folder]).drop(VERSION_COLUMN)

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        )
        return reader.parquet(
            *(filesystem.child(self.root, folder) for folder in folders)
        )

    def _commit_path(self, version: int) -> str:
        return filesystem.child(self.root, "commits", f"{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest commit. Versions have no gaps, so exponential search avoids a listing."""
        version, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _latest_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return first_per_key(df, key_columns, [desc(VERSION_COLUMN)]).drop(VERSION_COLUMN)
