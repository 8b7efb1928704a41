"""Trend index maintenance and similarity search over trend documents, the archive and dense embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators.feeds import TREND_SIGNALS
from selvedge.operators.trends import trend_documents, compute_trend_strength
from selvedge.plans import bronze, gold, indexing
from selvedge.queries.inputs import read_requests, read_trends
from selvedge.queries.trends import GOLD_TREND_DOCUMENTS_SQL
from selvedge.search import retrieval, texts, vectors
from selvedge.search.encoding import (
    EncoderLoader,
    load_hashing_encoder,
    load_trigram_encoder,
)
from selvedge.search.exact import search_few_queries
from selvedge.search.index import get_current_documents
from selvedge.search.retrieval import TOP_K
from selvedge.sources.files import read_table, spread
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize

DIMENSIONS = 64
_HOURS_PER_WEEK = 168


def _index_signals(
    lakehouse: Lakehouse, signals: DataFrame, load_encoder: EncoderLoader
) -> DataFrame:
    gold.publish(
        lakehouse,
        "trend_documents",
        trend_documents(compute_trend_strength(TREND_SIGNALS.conform(signals))),
    )
    return indexing.sync_trend_index(lakehouse, load_encoder)


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding AS vector", "label"
    )
    return vectors.filter_valid_vectors(embeddings, DIMENSIONS)


def vector_index_build(
    spark: SparkSession,
    data_dir: str,
    load_encoder: EncoderLoader = load_hashing_encoder,
) -> DataFrame:
    """Embed the trend documents, write them to an index keyed by document ID, and return the index."""
    lakehouse = Lakehouse.temporary(spark)
    _index_signals(
        lakehouse, read_table(spark, data_dir, TREND_SIGNALS.raw_name), load_encoder
    )
    return indexing.trend_index(lakehouse).read()


# Covers only the indexed text, since the embeddings depend on the encoder.
VECTOR_INDEX_BUILD_SQL = f"""
SELECT document_id, max(document_text) AS document_text FROM ({GOLD_TREND_DOCUMENTS_SQL}) GROUP BY document_id
"""


def trend_index_sync(
    spark: SparkSession,
    data_dir: str,
    load_encoder: EncoderLoader = load_hashing_encoder,
) -> DataFrame:
    """Build the trend index as of a week before the latest load, sync it, and return the changed documents."""
    lakehouse = Lakehouse.temporary(spark)
    signals = read_table(spark, data_dir, TREND_SIGNALS.raw_name)
    _index_signals(
        lakehouse, bronze.as_of_hours_ago(signals, _HOURS_PER_WEEK), load_encoder
    )
    return _index_signals(lakehouse, signals, load_encoder)


TREND_INDEX_SYNC_SQL = f"""
WITH earlier_signals AS (
    FROM trend_signals_raw QUALIFY ingested_at < max(ingested_at) OVER () - INTERVAL 168 HOURS
)
SELECT document_id,
    CASE WHEN old_text IS NULL THEN 'insert' WHEN new_text IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_text, new_text
FROM (WITH trend_signals_raw AS (FROM earlier_signals) {VECTOR_INDEX_BUILD_SQL}) earlier (document_id, old_text)
FULL JOIN ({VECTOR_INDEX_BUILD_SQL}) later (document_id, new_text) USING (document_id)
WHERE old_text IS DISTINCT FROM new_text
"""


def vector_index_search(
    spark: SparkSession,
    data_dir: str,
    load_encoder: EncoderLoader = load_trigram_encoder,
) -> DataFrame:
    """Write and reload the trend index, then find each brief's five nearest documents using the same encoder."""
    lakehouse = Lakehouse.temporary(spark)
    _index_signals(
        lakehouse, read_table(spark, data_dir, TREND_SIGNALS.raw_name), load_encoder
    )
    return retrieval.retrieve_index_hits(
        read_requests(spark, data_dir), indexing.trend_index(lakehouse, load_encoder)
    )


def retrieve_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trend documents for each brief by cosine similarity of term frequencies."""
    documents = trend_documents(read_trends(spark, data_dir))
    return retrieval.trend_hits(spread(read_requests(spark, data_dir)), documents)


RETRIEVE_SIGNALS_SQL = rf"""
WITH indexed AS ({VECTOR_INDEX_BUILD_SQL}), texts AS (
    SELECT request_id, NULL AS document_id, brief AS text FROM collection_requests
    UNION ALL SELECT NULL, document_id, document_text FROM indexed
), counts AS (
    SELECT request_id, document_id, word, count(*) AS n,
        sum(n * n) OVER (PARTITION BY request_id, document_id) AS squares
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}]+')) AS word FROM texts)
    GROUP BY request_id, document_id, word
), scored AS (
    SELECT q.request_id, d.document_id, round(sum(q.n * d.n) / sqrt(max(q.squares * d.squares)), 6) AS score
    FROM counts q JOIN counts d USING (word)
    WHERE q.request_id IS NOT NULL AND d.document_id IS NOT NULL GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, document_id)::INTEGER AS rank,
    document_id, document_text, score
FROM scored JOIN indexed USING (document_id) WHERE score > 0 QUALIFY rank <= 5
"""


def archive_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brief's approximate top five matches among past collections, trend notes and sourcing memos."""
    documents = materialize(
        get_current_documents(read_table(spark, data_dir, "document_changes"))
    )
    briefs = spread(read_requests(spark, data_dir)).selectExpr(
        "request_id AS id", "brief AS text"
    )
    hits = texts.search_by_rare_words(briefs, documents.toDF("id", "text"), TOP_K)
    return hits.toDF("request_id", "rank", "document_id", "score")


def vector_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five embeddings nearest to each label's centroid using exact search."""
    index = _read_embeddings(spark, data_dir)
    queries = materialize(vectors.compute_centroids(index, "label", DIMENSIONS))
    return search_few_queries(queries, index, TOP_K).toDF(
        "label", "rank", "vec_id", "score"
    )


VECTOR_SEARCH_EXACT_SQL = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), means AS (
    SELECT label, list(mean ORDER BY position) AS query
    FROM (
        SELECT label, position, avg(value) AS mean
        FROM (SELECT label, generate_subscripts(vector, 1) AS position, unnest(vector) AS value FROM usable)
        WHERE label IS NOT NULL GROUP BY ALL)
    GROUP BY label HAVING bool_or(mean <> 0)
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM (SELECT means.label, vec_id, round(list_cosine_similarity(query, vector), 6) AS score FROM means, usable)
QUALIFY rank <= 5
"""


def vector_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per embedding, for indexes too large for all-pairs comparison."""
    hits = vectors.nearest_neighbours(_read_embeddings(spark, data_dir), TOP_K)
    return hits.toDF("vec_id", "rank", "neighbour_id", "score")
