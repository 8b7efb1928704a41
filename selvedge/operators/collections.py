"""Join collection requests with their approval state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from selvedge.operators.approvals import STAGES
from selvedge.operators.materials import with_material_mix
from selvedge.operators.requests import (
    SUBMISSION_ORDER,
    get_latest_requests,
    with_supply_risk,
)
from selvedge.operators.skew import lookup_join
from selvedge.sources.scratch import materialize


def collection_profiles(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Full outer join each collection's latest brief and concept with its ``approval_state`` row."""
    submissions = requests.select(
        "collection_id", *SUBMISSION_ORDER, "brief", "concept"
    )
    joined = get_latest_requests(submissions, request_count=count("*")).join(
        states, "collection_id", "full"
    )
    return joined.fillna(
        {"request_count": 0, "decision_count": 0, "stage": STAGES[0]}
    ).select(
        "collection_id",
        "request_id",
        "brief",
        "concept",
        "request_count",
        "decision_count",
        "stage",
        "last_decision_type",
        "last_decided_at",
    )


def signed_off_collections(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Return exported collections with details of the request effective at sign-off and a count of later requests."""
    exports = materialize(
        states.filter("exported_at IS NOT NULL").select("collection_id", "exported_at")
    )
    request_cols = (
        *SUBMISSION_ORDER,
        "concept",
        "materials",
        "forecast_summary",
        "inventory_summary",
    )
    submissions = lookup_join(
        requests.select("collection_id", *request_cols), exports, ["collection_id"]
    )
    is_pre_export = col("submitted_at") <= col("exported_at")
    # Union in the exports so that collections with no requests are retained.
    effective_requests = (
        submissions.unionByName(exports, allowMissingColumns=True)
        .groupBy("collection_id", "exported_at")
        .agg(
            F.max(when(is_pre_export, struct(*request_cols))).alias("request"),
            count_if(~is_pre_export).alias("later_requests"),
        )
        .select("*", "request.*")
    )
    has_request = col("request_id").isNotNull()
    metrics = (
        when(has_request, col(name)).alias(name)
        for name in ("synthetic_count", "natural_count", "risk_band")
    )
    return with_supply_risk(with_material_mix(effective_requests)).select(
        "collection_id",
        "exported_at",
        "request_id",
        "concept",
        *metrics,
        "later_requests",
    )
