"""Prompt templates for the four specialists: fact sheets, facts and instructions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from selvedge.functions.numbers import plain_decimal
from selvedge.functions.risk import UNKNOWN_RISK
from selvedge.functions.text import labelled, lines
from selvedge.operators.inference import PromptStep
from selvedge.operators.materials import (
    NO_MATERIALS,
    UNCLASSIFIED,
    format_material_labels,
    target_markets_or_default,
)

TREND_SPECIALIST = PromptStep(
    "trend_proposal",
    "Suggest two or three concept directions for this brief, and name suitable materials for each.",
)
SUSTAINABILITY_SPECIALIST = PromptStep(
    "sustainability_assessment",
    "Rate the circularity and regulatory fit of this concept, and offer material substitutions.",
    builds_on=(TREND_SPECIALIST,),
)
BUYER_SPECIALIST = PromptStep(
    "buyer_commentary",
    "Weigh the commercial feasibility, advise volumes by market, and point out budget or supply risks.",
    builds_on=(TREND_SPECIALIST,),
)
STORY_SPECIALIST = PromptStep(
    "narrative",
    "Write a short collection narrative for this audience, followed by a one-line positioning statement.",
    builds_on=(TREND_SPECIALIST, SUSTAINABILITY_SPECIALIST, BUYER_SPECIALIST),
)
SPECIALISTS = (
    TREND_SPECIALIST,
    SUSTAINABILITY_SPECIALIST,
    BUYER_SPECIALIST,
    STORY_SPECIALIST,
)


def build_prompts(
    requests: DataFrame, facts: Column, specialist: PromptStep, *keep_cols: str
) -> DataFrame:
    """Return each request's ``facts`` and a ``prompt`` made of those facts followed by the specialist's instruction."""
    request_facts = requests.select("request_id", *keep_cols, facts.alias("facts"))
    return request_facts.withColumn(
        "prompt", lines("facts", lit(specialist.instruction))
    )


def with_signals(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``signals`` (retrieved document texts in rank order) and ``hit_count``. Assumes few hits per request."""
    ranked_texts = sort_array(collect_list(struct("rank", "document_text")))[
        "document_text"
    ]
    signals = hits.groupBy("request_id").agg(ranked_texts.alias("signals"))
    joined = requests.join(signals, "request_id", "left")
    return joined.withColumn("hit_count", coalesce(array_size("signals"), lit(0)))


def trend_facts() -> Column:
    """Format a request's brief and trend signals as text. Requires the columns added by ``with_signals``."""
    signals = coalesce("signals", array(lit("No prior signals retrieved.")))
    return lines(labelled("Brief", "brief"), lit("Relevant trend signals:"), signals)


def sustainability_facts() -> Column:
    return lines(
        labelled("Concept", "concept"),
        labelled("Materials", array_join("materials", ", ")),
        labelled("Target markets", array_join("target_markets", ", ")),
    )


def buyer_facts() -> Column:
    return lines(
        labelled("Concept", "concept"),
        labelled("Demand forecast summary", "forecast_summary"),
        labelled("Inventory and supply summary", "inventory_summary"),
    )


def story_facts() -> Column:
    return lines(
        labelled("Concept", "concept"), labelled("Target audience", "target_audience")
    )


def format_material_facts() -> Column:
    """Format a request's material classification as text. Requires the columns added by ``with_material_mix``."""
    class_labels = transform(
        "material_classes",
        lambda class_name: when(
            class_name == UNCLASSIFIED, "unclassified, not in the reference list"
        ).otherwise(class_name),
    )
    classification = lines(
        labelled("Target markets", array_join(target_markets_or_default(), ", ")),
        concat_ws(
            "\n  ",
            lit("Material classification:"),
            format_material_labels(class_labels),
        ),
        labelled("Synthetic materials", col("synthetic_count").cast("string")),
        labelled("Natural materials", col("natural_count").cast("string")),
    )
    body = when(
        col("material_status") == NO_MATERIALS, "No materials were provided."
    ).otherwise(classification)
    return lines(labelled("Concept", "concept"), body)


def format_supply_facts() -> Column:
    """Format a request's supply metrics and risk band as text. Requires the columns added by ``with_supply_risk``."""
    fallback_text = lines(
        labelled("Forecast summary", "forecast_summary"),
        labelled("Inventory summary", "inventory_summary"),
        lit("Ratio: could not be calculated"),
    )
    body = when(col("risk_band") == UNKNOWN_RISK, fallback_text).otherwise(
        format_supply_figures()
    )
    return lines(labelled("Concept", "concept"), body)


def format_supply_figures() -> Column:
    """Format ``demand``, ``inventory`` and ``ratio`` (all doubles) and ``risk_band`` as labelled lines."""
    return format_string(
        "Forecast demand: %s units\nCommitted inventory: %s units\n"
        "Demand-to-inventory ratio: %s\nRisk band: %s supply risk",
        *(plain_decimal(col(column)) for column in ("demand", "inventory", "ratio")),
        "risk_band",
    )
