"""Validation, material classification and supply metrics for collection requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from selvedge.material_list import MATERIAL_LIST
from selvedge.operators import materials, requests
from selvedge.plans.entities import publish_materials
from selvedge.queries import sql
from selvedge.queries.inputs import read_requests
from selvedge.sources.lakehouse import Lakehouse


def brief_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each creative brief and classify it as missing, too short or usable."""
    validated = requests.with_brief_check(read_requests(spark, data_dir))
    return validated.selectExpr(
        "request_id", "clean_brief", "brief_length", "brief_status AS status"
    )


BRIEF_CHECK_SQL = f"""
SELECT request_id, coalesce({sql.strip("brief")}, '') AS clean_brief, length(clean_brief)::INTEGER AS brief_length,
    CASE WHEN brief_length = 0 THEN 'missing' WHEN brief_length < 15 THEN 'short' ELSE 'usable' END AS status
FROM collection_requests
"""


def story_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request has the concept and audience required for a narrative."""
    validated = requests.with_story_check(read_requests(spark, data_dir))
    return validated.selectExpr(
        "request_id", "clean_concept", "clean_audience", "story_status AS status"
    )


STORY_CHECK_SQL = f"""
SELECT request_id, coalesce({sql.strip("concept")}, '') AS clean_concept,
    coalesce({sql.strip("target_audience")}, '') AS clean_audience,
    CASE WHEN clean_concept = '' THEN 'missing_concept' WHEN clean_audience = '' THEN 'missing_audience'
         ELSE 'usable' END AS status
FROM collection_requests
"""


def extract_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit quantity from each forecast and stock summary; ``number_count > 1`` marks it as ambiguous."""
    return requests.extract_summary_figures(read_requests(spark, data_dir))


# The only non-ASCII digits this query parses are full-width digits.
EXTRACT_FIGURES_SQL = sql.union_all(rf"""
    SELECT request_id, '{field}' AS field, translate(numbers[1], '０１２３４５６７８９', '0123456789')::DOUBLE AS figure,
        coalesce(len(numbers), 0)::INTEGER AS number_count
    FROM (SELECT *, regexp_extract_all({field}, '\p{{Nd}}+(\.\p{{Nd}}+)?') AS numbers FROM collection_requests)
    """ for field in ("forecast_summary", "inventory_summary"))


def supply_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's supply risk from the quantities in its free-text summaries."""
    requests_with_risk = requests.with_supply_risk(read_requests(spark, data_dir))
    return requests_with_risk.select(
        "request_id", "demand", "inventory", "ratio", "risk_band"
    )


SUPPLY_RISK_SQL = sql.with_risk_band(
    f"""
    SELECT request_id, max(figure) FILTER (field = 'forecast_summary') AS demand,
        max(figure) FILTER (field = 'inventory_summary') AS inventory
    FROM ({EXTRACT_FIGURES_SQL}) GROUP BY request_id
    """,
    stock="inventory",
)


def material_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's materials as synthetic, natural or unclassified."""
    return materials.classify_materials(read_requests(spark, data_dir))


MATERIAL_CLASSIFY_SQL = f"""
SELECT *,
    CASE WHEN lower({sql.strip("material")}) IN {list(MATERIAL_LIST["synthetic"])} THEN 'synthetic'
         WHEN lower({sql.strip("material")}) IN {list(MATERIAL_LIST["natural"])} THEN 'natural'
         ELSE 'unclassified' END AS material_class
FROM (
    SELECT request_id, generate_subscripts(materials, 1)::INTEGER AS position, unnest(materials) AS material
    FROM collection_requests)
"""


def material_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's materials by class, and list the labelled materials in their original order."""
    return materials.with_material_mix(read_requests(spark, data_dir)).select(
        "request_id",
        col("material_status").alias("status"),
        *materials.CLASS_COUNTS,
        coalesce(materials.format_material_labels(), array()).alias("labelled"),
    )


MATERIAL_MIX_SQL = f"""
SELECT request_id, if(count(position) = 0, 'no_materials', 'classified') AS status,
    count(*) FILTER (material_class = 'synthetic')::INTEGER AS synthetic_count,
    count(*) FILTER (material_class = 'natural')::INTEGER AS natural_count,
    count(*) FILTER (material_class = 'unclassified')::INTEGER AS unclassified_count,
    coalesce(list(concat(material, ': ', material_class) ORDER BY position) FILTER (position > 0), []) AS labelled
FROM collection_requests LEFT JOIN ({MATERIAL_CLASSIFY_SQL}) USING (request_id) GROUP BY request_id
"""


def gold_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the material entity table with each material's class and usage, exposing gaps in ``MATERIAL_LIST``."""
    return publish_materials(Lakehouse.temporary(spark), read_requests(spark, data_dir))


GOLD_MATERIALS_SQL = f"""
SELECT name AS material, material_class, count(*) AS mentions, count(DISTINCT request_id) AS requests,
    count(DISTINCT collection_id) AS collections, min(submitted_at) AS first_used_at
FROM (SELECT *, lower({sql.strip("material")}) AS name FROM ({MATERIAL_CLASSIFY_SQL}))
JOIN collection_requests USING (request_id) WHERE name <> '' GROUP BY ALL
"""


def market_material_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current collections' exposure to synthetic or unclassified materials by target market."""
    submissions = read_requests(spark, data_dir).select(
        "collection_id", *requests.SUBMISSION_ORDER, "materials", "target_markets"
    )
    return materials.aggregate_market_exposure(
        requests.get_latest_requests(submissions)
    )


LATEST_REQUESTS_SQL = """
SELECT * FROM collection_requests WHERE collection_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY collection_id ORDER BY submitted_at DESC, request_id DESC)
"""
MARKET_MATERIAL_EXPOSURE_SQL = f"""
SELECT market, count(*) AS collections, count(*) FILTER (m.synthetic_count > 0) AS with_synthetic,
    sum(m.synthetic_count)::BIGINT AS synthetic_count, sum(natural_count)::BIGINT AS natural_count,
    sum(unclassified_count)::BIGINT AS unclassified_count,
    sum(m.synthetic_count) / nullif(sum(len(labelled)), 0) AS synthetic_share
FROM (
    SELECT request_id,
        unnest(if(list_count(target_markets) > 0, list_distinct(target_markets), ['not specified'])) AS market
    FROM ({LATEST_REQUESTS_SQL})
) JOIN ({MATERIAL_MIX_SQL}) m USING (request_id) GROUP BY market
"""
