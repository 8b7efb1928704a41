"""Distributed exact top-k search.

Queries and entries have the columns ``id`` and ``vector`` (see ``scoring``). Hits have ``query_id``,
``rank``, ``entry_id`` and ``score``. Pairs are scored in blocks within each task, so the cross join is never
materialized: only the top ``k`` hits per query are emitted for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc, expr, greatest, lit

from selvedge.operators.ranking import top_k_per_group
from selvedge.search.scoring import find_top_k_matches
from selvedge.session import get_shuffle_partitions
from selvedge.sources.scratch import materialize

# Session config key for the maximum size in bytes of the vectors or tokens in a broadcast or on one side of a block.
BLOCK_BYTES = "spark.selvedge.searchBlockBytes"
_DEFAULT_BLOCK_BYTES = 32 << 20
# The row limit bounds a block's runtime, while the byte limit bounds its memory use.
_BLOCK_ROWS = 1 << 14
_BLOCK_KEY = ("cell", "query_slice", "entry_slice")
_HIT_COLUMNS = ("query_id", "rank", "entry_id", "score")


def search_small_index(queries: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Run an exact search for many queries, broadcasting the entries to avoid a shuffle.

    Falls back to block-partitioned search if the entries are too large to broadcast.
    """
    broadcast_entries = _broadcast_if_small(entries)
    if broadcast_entries is None:
        return search_cells(
            queries.withColumn("cell", lit(0)), entries.withColumn("cell", lit(0)), k
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_matches(pa.table(batch), broadcast_entries.value, k)

    return queries.select("id", "vector").mapInArrow(
        search_partition, _hit_schema(queries, entries)
    )


def search_few_queries(queries: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Run an exact search over a large index, broadcasting the queries to avoid shuffling the index.

    Falls back to ``search_small_index`` if the queries are too large to broadcast.
    """
    broadcast_queries = _broadcast_if_small(queries)
    if broadcast_queries is None:
        return search_small_index(queries, entries, k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_matches(broadcast_queries.value, pa.table(batch), k)

    return rank_hits(
        entries.select("id", "vector").mapInArrow(
            search_partition, _hit_schema(queries, entries)
        ),
        k,
    )


def search_cells(queries: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits among entries that share a ``cell`` with it.

    Queries and entries may belong to multiple cells. A cell too large for one task is split into a grid of blocks,
    so every pair is still scored. If the queries have a ``floor`` column, hits below that minimum score are dropped.
    """

    def search_block(block_queries: pa.Table, block_entries: pa.Table) -> pa.Table:
        hits = list(find_top_k_matches(block_queries, block_entries, k))
        return pa.Table.from_batches(hits) if hits else pa.table({})

    # Materialize the slice counts so Spark has size statistics and can broadcast the table if it is small.
    slice_counts = materialize(
        _compute_slice_counts(queries, "query").join(
            _compute_slice_counts(entries, "entry"), "cell", "full"
        )
    )
    blocks = _group_into_blocks(queries, slice_counts, "query", "entry").cogroup(
        _group_into_blocks(entries, slice_counts, "entry", "query")
    )
    return merge_hits(
        blocks.applyInArrow(search_block, _hit_schema(queries, entries)), k
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Deduplicate hits by query and entry, keeping the highest score, and return the top ``k`` per query."""
    # Repartition by query so the aggregation and the ranking share a single shuffle.
    partitioned_hits = hits.repartition("query_id")
    return rank_hits(
        partitioned_hits.groupBy("query_id", "entry_id").agg(
            F.max("score").alias("score")
        ),
        k,
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query by score. Expects one row per query and entry."""
    return top_k_per_group(hits, ["query_id"], [desc("score"), "entry_id"], k).select(
        *_HIT_COLUMNS
    )


def _broadcast_if_small(vectors: DataFrame) -> Broadcast | None:
    if (vectors.agg(_total_bytes()).first()[0] or 0) > block_bytes(vectors):
        return None
    return vectors.sparkSession.sparkContext.broadcast(
        vectors.select("id", "vector").toArrow()
    )


def _compute_slice_counts(vectors: DataFrame, side: str) -> DataFrame:
    """Return the number of slices needed for each cell where this side exceeds the block size limits."""
    num_slices = ceil(
        greatest(_total_bytes() / block_bytes(vectors), count("*") / _BLOCK_ROWS)
    )
    return (
        vectors.groupBy("cell")
        .agg(num_slices.alias(f"{side}_slices"))
        .filter(f"{side}_slices > 1")
    )


def _group_into_blocks(
    vectors: DataFrame, slice_counts: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Hash each vector to a slice of ``side``, replicate it for each slice of ``other_side``, and group by block."""
    replicated = vectors.join(slice_counts, "cell", "left").selectExpr(
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        *(
            f"{column} AS {column}"
            for column in ("id", "vector", "cell", "floor")
            if column in vectors.columns
        ),
        f"pmod(xxhash64(id), nvl({side}_slices, 1)) AS {side}_slice",
        f"explode(sequence(0L, nvl({other_side}_slices, 1) - 1)) AS {other_side}_slice",
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to score.
    return replicated.repartition(
        get_shuffle_partitions(vectors.sparkSession), *_BLOCK_KEY
    ).groupBy(*_BLOCK_KEY)


def _total_bytes() -> Column:
    return expr("sum(16L * size(vector) + octet_length(string(id)))")


def block_bytes(vectors: DataFrame) -> int:
    return int(vectors.sparkSession.conf.get(BLOCK_BYTES, str(_DEFAULT_BLOCK_BYTES)))


def _hit_schema(queries: DataFrame, entries: DataFrame) -> str:
    return f"query_id {dict(queries.dtypes)['id']}, rank int, entry_id {dict(entries.dtypes)['id']}, score double"
