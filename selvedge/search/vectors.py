"""Approximate nearest neighbour search over dense embeddings, by cosine similarity."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from selvedge.operators.ranking import deterministic_sample, top_k_per_group
from selvedge.operators.skew import lookup_join
from selvedge.search.exact import (
    merge_hits,
    rank_hits,
    search_cells,
    search_few_queries,
)
from selvedge.sources.scratch import materialize

# Approximate maximum number of pivots used to split a cell. Cells that are still too large are split again.
_PIVOTS_PER_CELL = 2048
_AUDITED_QUERIES = 256
_DRAWS = 1 << 52

log = logging.getLogger(__name__)


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``vector`` is nonzero, has the expected length and contains only finite values."""
    # The NaN check returns null rather than false for an array containing a null, so those rows are dropped too.
    return df.filter(
        f"size(vector) = {dimensions} AND NOT array_contains(vector, float('NaN')) "
        "AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('Infinity'))"
    )


def compute_centroids(
    vectors: DataFrame, group_column: str, dimensions: int
) -> DataFrame:
    """Return each group's mean vector, with the group key as ``id``. Null keys and zero centroids are dropped."""
    mean_exprs = ", ".join(
        f"sum(vector[{position}]) / count(*)" for position in range(dimensions)
    )
    centroids = vectors.groupBy(col(group_column).alias("id")).agg(
        expr(f"array({mean_exprs})").alias("vector")
    )
    return centroids.filter("id IS NOT NULL AND exists(vector, value -> value <> 0)")


def nearest_neighbours(
    vectors: DataFrame, k: int = 5, tolerance: float = 0.025
) -> DataFrame:
    """Find ``k`` neighbours per vector, with mean cosine similarity within ``tolerance`` of an exact search.

    Sampled pivots partition the space into cells. Each vector is assigned to the cells of its nearest pivots and
    compared only with their members. Dense regions get more pivots, which keeps the cells balanced. The loss is
    measured against an exact search on a sample. While it is too large, low-scoring vectors are retried with twice
    as many cells each, keeping their best hits across all passes. Scores are always exact cosine similarities.
    """
    vectors = vectors.select("id", "vector", xxhash64("vector").alias("hash"))
    # Keep at most k + 1 copies of a vector; further duplicates cannot improve any neighbour list.
    entries = materialize(top_k_per_group(vectors, ["hash", "vector"], ["id"], k + 1))
    num_entries, max_copies = entries.agg(count("*"), F.max("rank")).first()
    min_hits = min(k, num_entries - 1)
    sample = materialize(deterministic_sample(entries, "id", _AUDITED_QUERIES, seed=1))
    exact = materialize(
        rank_hits(
            search_few_queries(sample, entries, k + 1).filter("query_id <> entry_id"), k
        )
    )
    # Balances the cost of comparing a vector with the pivots against that of comparing it with cell members.
    cell_size = 4 * math.isqrt(num_entries) + 32
    # Start with roughly what unclustered vectors need, as they are the worst case.
    cells_per_vector = max(1, math.ceil(math.log2(1 + num_entries / cell_size)))
    hits, queries = exact.limit(0), entries
    while not queries.isEmpty():
        log.info("Searching with %d cells per vector.", cells_per_vector)
        members = _assign_cells(
            entries,
            num_entries,
            num_entries * cells_per_vector // cell_size,
            cells_per_vector,
        )
        candidates = search_cells(
            members.join(queries.select("id"), "id", "left_semi"), members, k + 1
        )
        hits = materialize(
            merge_hits(hits.unionByName(candidates.filter("query_id <> entry_id")), k)
        )
        queries = materialize(
            _find_ids_to_retry(entries, hits, exact, min_hits, tolerance)
        )
        cells_per_vector *= 2
    return (
        hits.unionByName(_build_duplicate_hits(vectors, entries, k))
        if max_copies == k + 1
        else hits
    )


def _assign_cells(
    entries: DataFrame, num_entries: int, num_cells: int, cells_per_vector: int
) -> DataFrame:
    """Assign vectors to roughly ``num_cells`` cells in total, returning one row per vector and assigned cell.

    All vectors start in one cell. Each iteration samples more pivots and reassigns each vector to the nearest
    pivots among those that share a cell with it. Pivots are joined by cell, so there is no limit on their number.
    """
    vectors = entries.select("id", "vector")
    members = vectors.withColumn("cell", lit(0))
    sample_key = pmod(xxhash64(lit(-cells_per_vector), "id"), lit(_DRAWS)) / _DRAWS
    num_pivots = cells_per_vector
    while num_pivots < num_cells:
        num_pivots = min(
            num_cells, num_pivots * max(2, _PIVOTS_PER_CELL // cells_per_vector)
        )
        nearest = search_cells(
            members,
            members.filter(sample_key < num_pivots / num_entries),
            cells_per_vector,
        )
        assignments = nearest.groupBy(col("query_id").alias("id")).agg(
            collect_list("entry_id").alias("cells")
        )
        members = materialize(vectors.join(assignments, "id")).select(
            "id", "vector", explode("cells").alias("cell")
        )
    return members


def _find_ids_to_retry(
    entries: DataFrame,
    hits: DataFrame,
    exact: DataFrame,
    min_hits: int,
    tolerance: float,
) -> DataFrame:
    """Return the ids with fewer than ``min_hits`` hits. If the sample's mean loss exceeds the tolerance, also
    return all ids that score no higher than the best-scoring sampled vector whose loss exceeds it.
    """

    def sum_scores(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(col("query_id").alias("id")).agg(
            F.sum("score").alias(alias), count("*").alias("hits")
        )

    totals = (
        entries.select("id").join(sum_scores(hits, "found"), "id", "left").fillna(0)
    )
    loss = col("best") - col("found")
    audit = totals.join(broadcast(sum_scores(exact, "best").drop("hits")), "id")
    max_loss = min_hits * tolerance
    cutoff = when(
        avg(loss) > max_loss, F.max(when(loss > max_loss, F.round("found", 6)))
    )
    return totals.filter(
        (col("hits") < min_hits)
        | (F.round("found", 6) <= lit(audit.agg(cutoff).first()[0]))
    ).select("id")


def _build_duplicate_hits(vectors: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Build hits for duplicates excluded from the search, using the vector's first ``k`` copies as neighbours."""
    ids_by_vector = entries.groupBy("hash", "vector").agg(
        sort_array(collect_list("id")).alias("copies")
    )
    capped_groups = ids_by_vector.filter(size("copies") > k)
    excluded_duplicates = lookup_join(
        vectors, capped_groups, ["hash", "vector"]
    ).filter(f"id > get(copies, {k})")
    return excluded_duplicates.select(
        "id", posexplode(F.slice("copies", 1, k))
    ).selectExpr("id AS query_id", "pos + 1 AS rank", "col AS entry_id", "1D AS score")
