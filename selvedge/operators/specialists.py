"""Run the four specialist prompts on collection requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from selvedge.functions.risk import UNKNOWN_RISK
from selvedge.functions.text import labelled, lines
from selvedge.operators import prompts
from selvedge.operators.inference import (
    ModelLoader,
    PromptStep,
    run_prompt_chain,
    load_placeholder_writer,
)
from selvedge.operators.materials import NO_MATERIALS, with_material_mix
from selvedge.operators.prompts import (
    BUYER_SPECIALIST,
    SPECIALISTS,
    STORY_SPECIALIST,
    SUSTAINABILITY_SPECIALIST,
    TREND_SPECIALIST,
)
from selvedge.operators.requests import MISSING, USABLE, with_all_checks

# Messages shown to the submitter when a specialist's required input is missing.
FOLLOW_UPS = {
    TREND_SPECIALIST: "Please add a creative brief.",
    SUSTAINABILITY_SPECIALIST: "Please list the materials.",
    BUYER_SPECIALIST: "Please give the forecast and the stock in units.",
    STORY_SPECIALIST: "Please describe the concept and its audience.",
}


def run_specialists(
    requests: DataFrame,
    load_model: ModelLoader = load_placeholder_writer,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Validate each request, then run every specialist whose precondition is met.

    Facts are precomputed and passed to the model, which cannot change them. The trend specialist runs first,
    the sustainability and buyer specialists use its output, and the story specialist runs last. ``hits``
    optionally provides the trend specialist with the trend documents retrieved for each request.
    """
    validated_df = with_all_checks(requests)
    brief = labelled("Brief", "clean_brief")
    if hits is not None:
        validated_df = prompts.with_signals(validated_df, hits)
        brief = prompts.trend_facts()
    facts = {
        TREND_SPECIALIST: lines(brief, labelled("Brief status", "brief_status")),
        SUSTAINABILITY_SPECIALIST: prompts.format_material_facts(),
        BUYER_SPECIALIST: prompts.format_supply_facts(),
        STORY_SPECIALIST: lines(
            labelled("Concept", "clean_concept"),
            labelled("Target audience", "clean_audience"),
        ),
    }
    preconditions = _specialist_preconditions()
    return run_prompt_chain(
        validated_df,
        {step: when(preconditions[step], facts[step]) for step in SPECIALISTS},
        load_model,
    )


def assess_with_archive(
    requests: DataFrame, hits: DataFrame, load_model: ModelLoader
) -> DataFrame:
    """Generate each request's sustainability ``assessment`` from ``facts``: material classes and archive ``hits``."""
    sorted_hits = sort_array(
        collect_list(struct("rank", "document_id", "score", "document_text"))
    )
    hits_by_request = hits.groupBy("request_id").agg(sorted_hits.alias("hits"))
    document_texts = coalesce("hits.document_text", lit(["No documents retrieved."]))
    context_df = (
        with_material_mix(requests)
        .join(hits_by_request, "request_id", "left")
        .select(
            "request_id",
            "material_status",
            coalesce("hits.document_id", array()).alias("document_ids"),
            coalesce("hits.score", array()).alias("scores"),
            lines(
                prompts.format_material_facts(),
                lit("Relevant archive documents:"),
                document_texts,
            ).alias("facts"),
        )
    )
    return _run_specialist(
        context_df, SUSTAINABILITY_SPECIALIST, "facts", "assessment", load_model
    ).drop("material_status")


def with_buyer_commentary(outlook: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Add a fact ``sheet`` and buyer ``commentary`` to each ``collection_outlook`` row with a known risk band."""
    supply_cols = {
        "demand": col("forecast_units").cast("double"),
        "inventory": col("stock").cast("double"),
    }
    fact_sheet = when(
        _specialist_preconditions()[BUYER_SPECIALIST],
        lines(labelled("Concept", "concept"), prompts.format_supply_figures()),
    )
    context_df = (
        outlook.withColumns(supply_cols)
        .withColumn("sheet", fact_sheet)
        .drop("concept", *supply_cols)
    )
    return _run_specialist(
        context_df, BUYER_SPECIALIST, "sheet", "commentary", load_model
    )


def with_merged_reply(responses: DataFrame) -> DataFrame:
    """Add ``reply``: a Markdown summary followed by each specialist's response or follow-up message."""
    summary = format_string(
        "Brief: %s. Materials: %d synthetic, %d natural, %d unclassified. Supply risk: %s.",
        *(
            "brief_status",
            "synthetic_count",
            "natural_count",
            "unclassified_count",
            "risk_band",
        ),
    )
    sections = []
    for step, follow_up in FOLLOW_UPS.items():
        sections += [lit(f"## {step.title}"), coalesce(step.output, lit(follow_up))]
    return responses.withColumn("reply", concat_ws("\n\n", summary, *sections))


def _run_specialist(
    df: DataFrame,
    specialist: PromptStep,
    facts_col: str,
    output_col: str,
    load_model: ModelLoader,
) -> DataFrame:
    responses = run_prompt_chain(
        df,
        {specialist: when(_specialist_preconditions()[specialist], col(facts_col))},
        load_model,
    )
    return responses.withColumnRenamed(specialist.output, output_col)


def _specialist_preconditions() -> dict[PromptStep, Column]:
    return {
        TREND_SPECIALIST: col("brief_status") != MISSING,
        SUSTAINABILITY_SPECIALIST: col("material_status") != NO_MATERIALS,
        BUYER_SPECIALIST: col("risk_band") != UNKNOWN_RISK,
        STORY_SPECIALIST: col("story_status") == USABLE,
    }
