"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory containing the labels and benchmark
tables. Every stage except the last returns the retained documents with their input columns. Null texts are treated
as empty, so the first stage filters them out; the third stage removes duplicate rows. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from selvedge.llm.corpus import read_corpus_table
from selvedge.llm.decontamination import flag_contamination
from selvedge.llm.lines import drop_shared_lines
from selvedge.llm.packing import pack_documents
from selvedge.llm.quality import apply_quality_rules, learn_quality_rules
from selvedge.llm.simhash import drop_near_duplicates
from selvedge.llm.tokens import read_tokenizer
from selvedge.sources.files import spread
from selvedge.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the fixed quality rules or by rules learned from the labels."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_with_original_row(docs), rules)
        .filter("kept")
        .select("original.*")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each line in only one of them.

    No rows are dropped. ``n_chars`` is recomputed if present.
    """
    updates = {"text": when(col("text").isNotNull(), col("kept_text"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length(updates["text"]).cast(
            docs.schema["n_chars"].dataType
        )
    updated_row = col("original")
    for name, value in updates.items():
        updated_row = updated_row.withField(name, value)
    deduplicated = drop_shared_lines(
        _with_original_row(docs), min_chars=20, min_documents=3
    )
    return deduplicated.select(updated_row.alias("document")).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark item."""
    flagged = flag_contamination(
        _with_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning chunks of token IDs with their positions."""
    return pack_documents(
        docs, read_tokenizer("byte_bpe_50k.json"), end_id=1, capacity=2048
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = spread(read_corpus_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Copy each row into an ``original`` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
