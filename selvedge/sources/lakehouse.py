"""Layered catalog tables under one storage location."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from selvedge.sources import storage
from selvedge.sources.schemas import quoted
from selvedge.sources.scratch import new_scratch_path

# Prefix of the commit marker: an empty file, suffixed with a generation number, that marks an overwrite as complete.
_GENERATION = "_generation_"
_SMALL_FILE_BYTES = 8 << 20
# Session setting: the file count above which a table qualifies for small-file compaction.
MAX_SMALL_FILES = "spark.selvedge.maxSmallFiles"
_DEFAULT_MAX_SMALL_FILES = 256


class Lakehouse:
    """Namespaces named ``<name>_<layer>``, whose tables are stored at ``<root>/<layer>/<table>``.

    ``name`` may be catalog-qualified, as in ``retail.planning``. By default it is derived from the root, to
    avoid namespace collisions between lakehouses.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.name = (
            name or f"selvedge_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in scratch space."""
        return cls(spark, new_scratch_path(spark))

    def table(self, layer: str, name: str) -> Table:
        return self._tables.setdefault((layer, name), Table(self, layer, name))


class Table:
    """A Parquet table that is created on first write and supports additive schema evolution.

    Columns are matched by name. Existing columns keep their type and are never dropped; columns missing from
    the input are filled with null. Concurrent writers are not supported.

    Data files are stored in one of two directories, ``a`` and ``b``. An overwrite writes to the inactive one and
    switches to it only on success, so a failure leaves the existing data intact.
    """

    def __init__(self, lakehouse: Lakehouse, layer: str, name: str):
        self.spark = lakehouse.spark
        self._namespace = f"{lakehouse.name}_{layer}"
        self._namespace_location = f"{lakehouse.root}/{layer}"
        self.identifier = f"{self._namespace}.{name}"
        self.location = f"{self._namespace_location}/{name}"
        self._is_defined = False

    @property
    def folder(self) -> str:
        """The table's active data directory."""
        return self._folder_of(self._generation())

    def exists(self) -> bool:
        """Return whether the table exists. Storage is the source of truth; a missing or stale catalog entry is fixed."""
        if self._is_defined:
            return True
        generation = self._generation()
        path = self._folder_of(generation)
        if self.spark.catalog.tableExists(self.identifier):
            self._is_defined = True
            if generation and self._described()["location"][-1] != path[-1]:
                self._switch_to(path, self._partitioning(path))
        elif storage.glob_names(self.spark, f"{path}/[^_.]*"):
            self._define(
                self.spark.read.parquet(path, mergeSchema=True).schema,
                path,
                self._partitioning(path),
            )
        return self._is_defined

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._define(schema, self.folder)
        return self

    def link(self, path: str, schema: str) -> Table:
        """Register files maintained by another process as an external table, without copying them."""
        self._define(schema, storage.qualify_path(self.spark, path))
        return self

    def read(self) -> DataFrame:
        if not self.exists():
            raise LookupError(f"Nothing has been stored at {self.location} yet.")
        return self.spark.table(self.identifier)

    def files(self) -> list[str]:
        return self.read().inputFiles() if self.exists() else []

    def size_in_bytes(self) -> int:
        return storage.size_in_bytes(self.spark, self.folder)

    def is_fragmented(self) -> bool:
        """Return whether the file count is high enough, and the average file small enough, to warrant compaction."""
        max_files = int(
            self.spark.conf.get(MAX_SMALL_FILES, str(_DEFAULT_MAX_SMALL_FILES))
        )
        num_files = len(self.files())
        return (
            num_files > max_files
            and self.size_in_bytes() < num_files * _SMALL_FILE_BYTES
        )

    def refresh(self) -> Table:
        """Reload table metadata from storage to pick up writes from other sessions."""
        self._is_defined = False
        if self.exists():
            self.spark.catalog.refreshTable(self.identifier)
        return self

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Table:
        """Atomically replace all rows. ``df`` may be derived from this table."""
        generation = self._generation() + 1
        path = self._folder_of(generation)
        aligned_df = self._as_stored(df) if self.exists() else df
        aligned_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_by or None
        )
        storage.touch(self.spark, f"{path}/{_GENERATION}{generation}")
        if self._is_defined:
            self._switch_to(path, partition_by)
        else:
            self._define(df.schema, path, partition_by)
        return self

    def append(self, df: DataFrame) -> Table:
        return self._insert(df, overwrite=False)

    def append_row(self, values: Mapping[str, Column]) -> Table:
        """Append a single row of literals, such as a log entry."""
        return self.append(
            self.spark.range(1, numPartitions=1)
            .withColumns(dict(values))
            .select(*values)
        )

    def replace_partitions(self, df: DataFrame, partition_by: str) -> Table:
        """Overwrite only the partitions present in ``df``. After a failure, retry with the same rows."""
        return self._insert(df, overwrite=True, partition_by=[partition_by])

    def _insert(
        self, df: DataFrame, overwrite: bool, partition_by: Sequence[str] = ()
    ) -> Table:
        if not self.exists():
            self._define(df.schema, self.folder, partition_by)
        self._as_stored(df).write.insertInto(self.identifier, overwrite)
        if df.sparkSession is not self.spark:
            # Micro-batches write through a cloned session, and each session caches its own table metadata.
            self.spark.catalog.refreshTable(self.identifier)
            df.sparkSession.catalog.refreshTable(self.identifier)
        return self

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Add any new columns to the table, then align ``df`` with the table's column order and types."""
        table_columns = {column.lower() for column in self.read().columns}
        if new_fields := StructType(
            [field for field in df.schema if field.name.lower() not in table_columns]
        ):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({_to_ddl(new_fields)})"
            )
        schema = self.read().schema
        input_columns = {column.lower() for column in df.columns}
        null_exprs = (
            f"NULL AS {quoted(column)}"
            for column in schema.names
            if column.lower() not in input_columns
        )
        return df.selectExpr("*", *null_exprs).to(schema)

    def _generation(self) -> int:
        markers = storage.glob_names(self.spark, f"{self.location}/[ab]/{_GENERATION}*")
        return max(
            (int(marker.removeprefix(_GENERATION)) for marker in markers), default=0
        )

    def _folder_of(self, generation: int) -> str:
        return f"{self.location}/{'ab'[generation % 2]}"

    def _partitioning(self, path: str) -> list[str]:
        return [
            name.partition("=")[0]
            for name in storage.glob_names(self.spark, f"{path}/*=*")[:1]
        ]

    def _described(self) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
            ).first()[0]
        )

    def _switch_to(self, path: str, partition_by: Sequence[str]) -> None:
        # If the switch fails, it is retried the next time the table is accessed.
        self._is_defined = False
        if partition_by:
            # The catalog stores a location per partition, so recreate the entry. Dropping it does not delete the files.
            schema = self.spark.table(self.identifier).schema
            self.spark.sql(f"DROP TABLE {self.identifier}")
            self._define(schema, path, partition_by)
        else:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET LOCATION {_quote_sql_string(path)}"
            )
            self._is_defined = True

    def _define(
        self, schema: StructType | str, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace} LOCATION {_quote_sql_string(self._namespace_location)}"
        )
        partition_clause = ""
        if partition_by:
            partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partition_by)})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({_to_ddl(schema)}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        if partition_by and self._partitioning(path):
            self.spark.catalog.recoverPartitions(self.identifier)
        self._is_defined = True


def _to_ddl(schema: StructType | str) -> str:
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
