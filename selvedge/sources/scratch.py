"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from selvedge.sources import storage

# The scratch paths allocated in each active ``scratch_scope``, innermost scope last.
_scopes: list[list[str]] = []


def new_scratch_path(spark: SparkSession) -> str:
    """A new path inside the folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="selvedge-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = (
        f"{checkpoint_dir.rstrip('/')}/selvedge-{sc.applicationId}/{uuid.uuid4().hex}"
    )
    if _scopes:
        _scopes[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this process created inside the ``with`` block.

    Results must be written or collected inside the block, because their DataFrames may read from these directories.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for path in _scopes.pop():
            fs, hadoop_path = storage.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once by writing it to scratch Parquet files and reading it back.

    Downstream steps then see the same rows on every read, can prune columns, and have accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
