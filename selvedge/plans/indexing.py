"""Maintain the vector indexes for trend documents and the archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from selvedge.operators.trends import deduplicate_documents
from selvedge.search.encoding import EncoderLoader, load_hashing_encoder
from selvedge.search.index import VectorIndex
from selvedge.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def trend_index(
    lakehouse: Lakehouse, load_encoder: EncoderLoader = load_hashing_encoder
) -> VectorIndex:
    return VectorIndex(lakehouse, "trend_index", load_encoder)


def archive_index(
    lakehouse: Lakehouse, load_encoder: EncoderLoader = load_hashing_encoder
) -> VectorIndex:
    """Return the index of past collections, trend notes and sourcing memos, which is synced from a change feed."""
    return VectorIndex(lakehouse, "archive_index", load_encoder)


def sync_trend_index(
    lakehouse: Lakehouse, load_encoder: EncoderLoader = load_hashing_encoder
) -> DataFrame:
    """Create or update the index of ``gold.trend_documents``, and return the documents that changed.

    Documents are deduplicated by id, and the dropped rows are written to ``gold.trend_index_clashes``.
    """
    documents = (
        lakehouse.table("gold", "trend_documents")
        .read()
        .select("document_id", "document_text")
    )
    deduplicated = deduplicate_documents(documents)
    duplicates_table = lakehouse.table("gold", "trend_index_clashes").overwrite(
        documents.exceptAll(deduplicated)
    )
    if not duplicates_table.read().isEmpty():
        log.warning(
            "Some trend documents share an id and are not indexed; see %s.",
            duplicates_table.location,
        )
    return trend_index(lakehouse, load_encoder).sync_snapshot(deduplicated)
