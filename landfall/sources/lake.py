"""Data lake storage: one ``<name>.parquet`` directory per table under a common root.

The fact table is partitioned by year and month to allow partition pruning. Parquet readers put
partition columns last; ``Lake.read`` restores their declared positions and types.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.concurrency import run_concurrently
from landfall.functions.text import quoted
from landfall.schemas import LAKE_TABLES, PARTITION_COLUMNS
from landfall.sources import filesystem
from landfall.sources.parquet import (
    SUCCESS_MARKER,
    empty_table,
    read_table,
    write_table,
)
from landfall.sources.scratch import create_scratch_folder

TABLE_SUFFIX = ".parquet"
STALE_MARKER = "_STALE"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Appended files are named ``load-<name>.part-...``, with the name URL-encoded and % replaced by +.
LOAD_NAME_SQL = r"""url_decode(replace(
    nullif(regexp_extract(_metadata.file_name, r'^load-(.*)\.part-', 1), ''), '+', '%'))"""

# Maps a run's save mode to the Spark save mode used for each table.
SAVE_MODES = {"error": "error", "overwrite": "overwrite", "resume": "overwrite"}


class Lake:
    """Parquet tables under one root, which may be a local path or any URI Spark can write to."""

    def __init__(self, spark: SparkSession, root: str, partitioned: bool = True):
        self.spark = spark
        self.root = str(root)
        self._partition_columns = PARTITION_COLUMNS if partitioned else {}
        self._written_schemas: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, partitioned: bool = True) -> "Lake":
        """Create an empty lake in scratch storage."""
        return cls(spark, create_scratch_folder(spark, "lake"), partitioned)

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return filesystem.child(self.root, table + TABLE_SUFFIX)

    def table_names(self) -> list[str]:
        """List the tables under the root, including incomplete ones."""
        names = filesystem.list_names(self.spark, self.root)
        return [
            name.removesuffix(TABLE_SUFFIX)
            for name in names
            if name.endswith(TABLE_SUFFIX)
        ]

    def is_complete(self, table: str) -> bool:
        """Return whether a table was fully written and not since marked stale by an overwrite."""
        is_committed, is_stale = (
            filesystem.exists(self.spark, filesystem.child(self.path(table), marker))
            for marker in (SUCCESS_MARKER, STALE_MARKER)
        )
        return is_committed and not is_stale

    def stored_schema(self, table: str, all_files: bool = False) -> StructType:
        """Read a table's schema from its first file or ``all_files``, with partition columns."""
        fields = self.spark.read.parquet(
            self.path(table), mergeSchema=all_files
        ).schema.fields
        if self._has_partitions(table):
            partition_cols = set(PARTITION_COLUMNS[table]) & {
                field.name for field in fields
            }
            fields = [field for field in fields if field.name not in partition_cols]
            for position, field in enumerate(LAKE_TABLES[table]):
                if field.name in partition_cols:
                    fields.insert(position, field)
        return StructType(fields)

    def read(self, table: str) -> DataFrame:
        """Read a table, inferring its schema from the files unless this instance wrote them."""
        schema = self._written_schemas.get(table) or self.stored_schema(table)
        return read_table(self.spark, self.path(table), schema)

    def read_with_loads(self, table: str) -> DataFrame:
        """Read a table with the ``load_name`` that appended each row (null for a build's rows)."""
        df = self.read(table)
        return df.selectExpr(*map(quoted, df.columns), f"{LOAD_NAME_SQL} AS load_name")

    def read_to_extend(self, table: str, schema: StructType) -> DataFrame:
        """Validate that a table accepts appends with ``schema`` and return any existing rows.

        Raises ``ValueError`` if the table is incomplete or its schema or partitioning differs.
        """
        names = filesystem.list_names(self.spark, self.path(table))
        if all(name.startswith(("_", ".")) for name in names):
            return empty_table(self.spark, schema)
        if not self.is_complete(table):
            reason = "a build has left it unfinished"
        elif (
            actual_schema := self.stored_schema(table).simpleString()
        ) != schema.simpleString():
            reason = f"it has the columns {actual_schema}, not {schema.simpleString()}"
        elif self._has_partitions(table) != bool(self._partitioning(table, schema)):
            reason = "it is partitioned in another way; build it again"
        else:
            return read_table(self.spark, self.path(table), schema)
        raise ValueError(f"cannot append to {self.path(table)}: {reason}")

    def append(self, table: str, df: DataFrame, load_name: str) -> None:
        """Append rows to a table validated by ``read_to_extend``, leaving existing files intact.

        New files are written to a hidden directory, then moved in with a load name prefix.
        """
        path = self.path(table)
        prefix = f"load-{quote(load_name, safe='').replace('%', '+')}."
        with filesystem.temporary_folder(self.spark, path, "_incoming") as temp_dir:
            write_table(df, temp_dir, "append", self._partitioning(table, df.schema))
            if not self.is_complete(table):
                filesystem.write_text(
                    self.spark, filesystem.child(path, SUCCESS_MARKER), ""
                )
            for file in filesystem.list_files(self.spark, temp_dir):
                *partition_dirs, name = file.split("/")
                if name.startswith("part-"):
                    target = filesystem.child(path, *partition_dirs, prefix + name)
                    filesystem.rename(
                        self.spark, filesystem.child(temp_dir, file), target
                    )
        self._keep_readable(table, df.schema)

    def save(self, tables: Mapping[str, DataFrame], mode: str = "error") -> list[str]:
        """Write the tables concurrently with one save mode and return the names written.

        ``error`` fails before changing anything if any of the tables exists.
        ``overwrite`` fully replaces every table. ``resume`` skips complete tables and
        overwrites the rest.
        """
        names = self._prepare(list(tables), mode)
        write = partial(self._write, mode=SAVE_MODES[mode])
        run_concurrently(
            self.spark, [partial(write, name, tables[name]) for name in names]
        )
        self._written_schemas.update({name: tables[name].schema for name in names})
        return names

    def refuse_stored(self, tables: Sequence[str]) -> None:
        """Raise ``FileExistsError`` if any of the tables already exists."""
        if existing := sorted(set(tables) & set(self.table_names())):
            raise FileExistsError(
                f"{self.root} already holds {', '.join(existing)}; use the mode overwrite or resume"
            )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        write_table(df, self.path(table), mode, self._partitioning(table, df.schema))
        self._keep_readable(table, df.schema)

    def _partitioning(self, table: str, schema: StructType) -> Sequence[str]:
        """Return the partition columns, but only if ``schema`` matches the declared schema.

        Partition paths do not preserve column position or type, so both come from the declaration.
        """
        partition_cols = self._partition_columns.get(table, ())
        can_partition = (
            partition_cols
            and schema.simpleString() == LAKE_TABLES[table].simpleString()
        )
        return partition_cols if can_partition else ()

    def _has_partitions(self, table: str) -> bool:
        if table not in PARTITION_COLUMNS:
            return False
        names = filesystem.list_names(self.spark, self.path(table))
        return any(name.startswith(f"{PARTITION_COLUMNS[table][0]}=") for name in names)

    def _keep_readable(self, table: str, schema: StructType) -> None:
        """Write a schema-only file after an empty partitioned write, which produces no files."""
        partition_cols = self._partitioning(table, schema)
        if partition_cols and not self._has_partitions(table):
            partition_dirs = [f"{name}={NULL_PARTITION}" for name in partition_cols]
            empty_df = empty_table(self.spark, schema).drop(*partition_cols)
            write_table(empty_df, filesystem.child(self.path(table), *partition_dirs))

    def _prepare(self, names: list[str], mode: str) -> list[str]:
        if mode not in SAVE_MODES:
            raise ValueError(
                f"unknown save mode {mode!r}; choose from {', '.join(SAVE_MODES)}"
            )
        if mode == "resume":
            return [name for name in names if not self.is_complete(name)]
        if mode == "error":
            self.refuse_stored(names)
        # Mark existing tables stale so resuming after a failure does not treat them as complete.
        for name in set(names) & set(self.table_names()):
            filesystem.write_text(
                self.spark, filesystem.child(self.path(name), STALE_MARKER), ""
            )
        return names
