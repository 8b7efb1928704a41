"""Document retrieval for grounding the specialists' answers to collection requests.

Each function returns ``request_id``, ``rank``, ``document_id``, ``document_text`` and ``score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from selvedge.operators.requests import with_brief_check
from selvedge.operators.trends import deduplicate_documents
from selvedge.search.index import (
    VectorIndex,
    get_current_documents,
    with_document_texts,
)
from selvedge.search.texts import search_by_rare_words, search_by_word_counts
from selvedge.sources.scratch import materialize

TOP_K = 5


def trend_hits(requests: DataFrame, trend_documents: DataFrame) -> DataFrame:
    """Return the trend documents most similar to each brief by term frequency."""
    documents = materialize(deduplicate_documents(trend_documents))
    briefs = requests.selectExpr("request_id AS id", "brief AS text")
    hits = search_by_word_counts(briefs, documents.toDF("id", "text"), TOP_K)
    return _key_by_request(with_document_texts(hits, documents))


def retrieve_index_hits(requests: DataFrame, index: VectorIndex) -> DataFrame:
    """Return the indexed documents nearest to each trimmed brief by embedding similarity."""
    briefs = with_brief_check(requests).selectExpr(
        "request_id AS id", "clean_brief AS text"
    )
    return _key_by_request(index.search(briefs, TOP_K))


def retrieve_archive_hits(
    requests: DataFrame, document_changes: DataFrame
) -> DataFrame:
    """Return the current archive documents most relevant to each request's concept, materials and markets."""
    documents = materialize(get_current_documents(document_changes))
    queries = requests.select(
        "request_id", concat_ws(" ", "concept", "materials", "target_markets")
    )
    hits = search_by_rare_words(
        queries.toDF("id", "text"), documents.toDF("id", "text"), TOP_K
    )
    return _key_by_request(with_document_texts(hits, documents))


def _key_by_request(hits: DataFrame) -> DataFrame:
    return hits.withColumnRenamed("query_id", "request_id")
