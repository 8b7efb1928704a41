"""Read tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.sources.files import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables, preserving any extra columns.

    - ``documents``: doc_id, text, and lang where the language is known.
    - ``labels``: doc_id, quality and toxic (0 or 1), for a subset of the documents.
    - ``benchmark``: item_id and text of the evaluation items.
    - ``pages``: page_id, url and html of raw web pages.
    """
    return spark.read.parquet(table_path(data_dir, name))
