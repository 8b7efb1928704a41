"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from selvedge.sources.files import read_file_stream
from selvedge.sources.lakehouse import Lakehouse, Table

BATCH_ID = "batch_id"
_COMPACTED_FILE_BYTES = 128 << 20
_MAX_FILTER_KEYS = 256


class StreamJob(ABC):
    """Base class for streaming jobs that update lakehouse tables and can be restarted at any point.

    The checkpoint is stored in the lakehouse. Spark reruns an unfinished micro-batch after a restart, so
    ``publish`` must be idempotent. No job uses a watermark, so late-arriving rows are never dropped.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lakehouse: Lakehouse):
        self.lakehouse = lakehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Spark manages any state these transformations need."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the results published so far."""

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result in a work table that the next micro-batch overwrites."""
        return self.lakehouse.table("work", f"{self.name}_{name}").overwrite(df).read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job on a stream of ``source`` rows. Without an interval, process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.lakehouse.root}/checkpoints/{self.name}"
            )
            .foreachBatch(self.publish)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self,
        folder: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Like ``start``, but stream from the Parquet files that arrive in a folder."""
        return self.start(
            read_file_stream(
                self.lakehouse.spark, folder, self.source, files_per_batch
            ),
            trigger_interval,
        )


def append_batch_idempotently(
    table: Table, batch_df: DataFrame, batch_id: int, cluster_by: Sequence[str] = ()
) -> Table:
    """Append a micro-batch as its own partition, so that a retry overwrites it.

    If the table has accumulated many small files, the earlier batches, which Spark never reruns, are first
    compacted into the previous batch's partition. Sorting them by ``cluster_by`` lets scans skip files.
    """
    if table.is_fragmented():
        committed_df = (
            table.read()
            .filter(col(BATCH_ID) < batch_id)
            .withColumn(BATCH_ID, lit(batch_id - 1))
        )
        num_files = 1 + table.size_in_bytes() // _COMPACTED_FILE_BYTES
        compacted_df = (
            committed_df.repartitionByRange(num_files, *cluster_by)
            if cluster_by
            else committed_df.repartition(num_files)
        )
        table.overwrite(
            compacted_df.sortWithinPartitions(BATCH_ID, *cluster_by), [BATCH_ID]
        )
    return table.replace_partitions(
        batch_df.withColumn(BATCH_ID, lit(batch_id).cast("long")), BATCH_ID
    )


def read_journal_since(
    journal_df: DataFrame, bounds_df: DataFrame, *sequence_cols: str
) -> DataFrame:
    """Return a superset of the journal rows whose ``sequence_cols`` are all at or after their key's lower bound.

    ``bounds_df`` has two columns: the journal key and its lower bound. The filter uses literals so that predicate
    pushdown can skip files and pages. The keys with the earliest bounds are listed explicitly, so they do not
    widen the scan range for the other keys.
    """
    key_col, bound_col = bounds_df.columns
    earliest_rows = (
        bounds_df.filter(col(bound_col).isNotNull())
        .orderBy(bound_col)
        .take(_MAX_FILTER_KEYS + 1)
    )
    if not earliest_rows:
        return journal_df.limit(0)

    def is_at_or_after(bound: object) -> Column:
        return reduce(and_, (col(column) >= lit(bound) for column in sequence_cols))

    min_bound = earliest_rows[0][bound_col]
    default_bound = earliest_rows[-1][bound_col]
    late_keys = [
        row[key_col] for row in earliest_rows if row[bound_col] < default_bound
    ]
    return journal_df.filter(
        is_at_or_after(default_bound)
        | (is_at_or_after(min_bound) & col(key_col).isin(late_keys))
    )
