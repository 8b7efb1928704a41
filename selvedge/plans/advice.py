"""Specialist inference jobs. Each writes its responses and any ``model_errors`` to gold and returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from selvedge.operators import specialists
from selvedge.operators.approvals import STAGES, modification_requests
from selvedge.operators.garments import collection_outlook
from selvedge.operators.inference import ModelLoader
from selvedge.operators.requests import get_latest_requests
from selvedge.operators.rework import generate_revisions, with_effective_request
from selvedge.plans import gold
from selvedge.search.retrieval import retrieve_archive_hits, trend_hits
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize


def review_collections(
    lakehouse: Lakehouse, requests: DataFrame, load_model: ModelLoader
) -> DataFrame:
    """Run all four specialists on each collection's latest request, grounded in the stored trend documents."""
    latest_requests = materialize(get_latest_requests(requests))
    responses = specialists.run_specialists(
        latest_requests, load_model, _retrieve_trend_hits(lakehouse, latest_requests)
    )
    return (
        lakehouse.table("gold", "collection_reviews")
        .overwrite(specialists.with_merged_reply(responses))
        .read()
    )


def assess_sustainability(
    lakehouse: Lakehouse,
    requests: DataFrame,
    document_changes: DataFrame,
    load_model: ModelLoader,
) -> DataFrame:
    """Generate a sustainability assessment for each request, grounded in archive documents.

    Retrieval and assessment are both skipped for requests without materials.
    """
    hits = retrieve_archive_hits(
        requests.filter(size("materials") > 0), document_changes
    )
    assessments = specialists.assess_with_archive(requests, hits, load_model)
    return (
        lakehouse.table("gold", "sustainability_assessments")
        .overwrite(assessments)
        .read()
    )


def generate_forecast_commentary(
    lakehouse: Lakehouse,
    requests: DataFrame,
    sku_links: DataFrame,
    positions: DataFrame,
    load_model: ModelLoader,
) -> DataFrame:
    """Generate buyer commentary for each collection from the ``forecast_position`` rows of its SKUs."""
    commentaries = specialists.with_buyer_commentary(
        collection_outlook(requests, sku_links, positions), load_model
    )
    return lakehouse.table("gold", "buyer_commentaries").overwrite(commentaries).read()


def generate_requested_revisions(
    lakehouse: Lakehouse,
    requests: DataFrame,
    decisions: DataFrame,
    load_model: ModelLoader,
) -> DataFrame:
    """Generate a revision for every ``modify`` decision, using the specialist for its approval stage."""
    modifications = materialize(
        with_effective_request(materialize(modification_requests(decisions)), requests)
    )
    trend_request_ids = (
        modifications.filter(col("stage") == STAGES[0]).select("request_id").distinct()
    )
    hits = _retrieve_trend_hits(
        lakehouse, requests.join(trend_request_ids, "request_id")
    )
    return (
        lakehouse.table("gold", "reworks")
        .overwrite(generate_revisions(modifications, requests, hits, load_model))
        .read()
    )


def _retrieve_trend_hits(lakehouse: Lakehouse, requests: DataFrame) -> DataFrame:
    return trend_hits(requests, gold.table(lakehouse, "trend_documents").read())
