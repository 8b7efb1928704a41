"""Batch and streaming readers for input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from selvedge.sources.schemas import (
    FEED_COLUMNS,
    SCHEMAS,
    INGESTION_METADATA_COLUMNS,
    quoted,
)

# Reader options that preserve raw string values in each supported format.
FEED_FORMATS = {
    "parquet": {"mergeSchema": "true"},
    "orc": {"mergeSchema": "true"},
    "json": {"primitivesAsString": "true"},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "enforceSchema": "false",
    },
}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path under ``data_dir``, which may point to a single file or a directory."""
    return f"{data_dir}/{name}.{file_format}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions, ahead of expensive per-row work.

    Larger tables already have enough input splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_file_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    # By default, Spark silently skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_feed(
    spark: SparkSession, feed_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a raw feed as strings: declared columns first, then any extras. Existing ingestion metadata is dropped."""
    reader = spark.read.format(file_format).options(**FEED_FORMATS[file_format])
    path = table_path(feed_dir, name, file_format)
    declared_columns = FEED_COLUMNS[name]
    fields = [
        (
            StructField(field.name, StringType())
            if field.name in declared_columns
            else field
        )
        for field in reader.load(path).schema
    ]
    raw_df = reader.schema(StructType(fields)).load(path)
    missing_columns = {
        column: lit(None) for column in declared_columns if column not in raw_df.columns
    }
    extra_columns = [
        column
        for column in raw_df.columns
        if column not in declared_columns + INGESTION_METADATA_COLUMNS
    ]
    return raw_df.withColumns(missing_columns).select(
        *(
            col(quoted(column)).cast("string")
            for column in (*declared_columns, *extra_columns)
        )
    )
