"""Validation checks and metrics computed for collection requests before model inference.

Each ``with_`` function is a stateless row-level transformation, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from selvedge.functions.numbers import first_number, number_count
from selvedge.functions.risk import UNKNOWN_RISK
from selvedge.functions.text import null_to_empty, strip
from selvedge.operators.latest import latest_per_key
from selvedge.operators.materials import NO_MATERIALS, with_material_mix
from selvedge.operators.supply import with_risk_band

# Minimum number of characters for a brief to be useful as model input.
MIN_BRIEF_LENGTH = 15
USABLE = "usable"
MISSING = "missing"
SUBMISSION_ORDER = ("submitted_at", "request_id")


def get_latest_requests(requests: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest request for each collection, excluding ad hoc requests with no ``collection_id``."""
    submissions = requests.filter("collection_id IS NOT NULL")
    return latest_per_key(
        submissions, ["collection_id"], SUBMISSION_ORDER, **aggregates
    )


def with_brief_check(requests: DataFrame) -> DataFrame:
    """Add ``clean_brief``, ``brief_length`` and ``brief_status`` (missing, short or usable)."""
    length = F.length("clean_brief")
    status = (
        when(length == 0, MISSING)
        .when(length < MIN_BRIEF_LENGTH, "short")
        .otherwise(USABLE)
    )
    cleaned = requests.withColumn("clean_brief", strip(null_to_empty("brief")))
    return cleaned.withColumns({"brief_length": length, "brief_status": status})


def with_story_check(requests: DataFrame) -> DataFrame:
    """Add ``clean_concept``, ``clean_audience`` and ``story_status``, which reports the first missing field."""
    cleaned = requests.withColumns(
        {
            "clean_concept": strip(null_to_empty("concept")),
            "clean_audience": strip(null_to_empty("target_audience")),
        }
    )
    status = (
        when(col("clean_concept") == "", "missing_concept")
        .when(col("clean_audience") == "", "missing_audience")
        .otherwise(USABLE)
    )
    return cleaned.withColumn("story_status", status)


def with_supply_risk(requests: DataFrame) -> DataFrame:
    """Parse ``demand`` and ``inventory`` from the two summaries and add their ``ratio`` and ``risk_band``."""
    quantity_cols = {
        "demand": first_number("forecast_summary"),
        "inventory": first_number("inventory_summary"),
    }
    return with_risk_band(requests.withColumns(quantity_cols), stock="inventory")


def with_all_checks(requests: DataFrame) -> DataFrame:
    """Add the validation columns for all four specialists."""
    return with_story_check(
        with_supply_risk(with_material_mix(with_brief_check(requests)))
    )


def triage_requests(requests: DataFrame) -> DataFrame:
    """Return the status of each check and flag requests that need more detail from the submitter."""
    needs_detail = (
        (col("brief_status") != USABLE)
        | (col("material_status") == NO_MATERIALS)
        | (col("risk_band") == UNKNOWN_RISK)
        | (col("story_status") != USABLE)
    )
    status_cols = ("brief_status", "material_status", "risk_band", "story_status")
    return with_all_checks(requests).select(
        "request_id", "collection_id", *status_cols, needs_detail.alias("needs_detail")
    )


def extract_summary_figures(requests: DataFrame) -> DataFrame:
    """Return the first number and the count of numbers found, per request and summary field."""
    summaries = requests.unpivot(
        "request_id", ["forecast_summary", "inventory_summary"], "field", "text"
    )
    return summaries.select(
        "request_id",
        "field",
        first_number("text").alias("figure"),
        number_count("text").alias("number_count"),
    )
