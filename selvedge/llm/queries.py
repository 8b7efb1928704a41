"""Table-level queries for each corpus operator, with equivalent DuckDB SQL where the result is expressible in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from selvedge.llm.corpus import read_corpus_table
from selvedge.llm.decontamination import flag_contamination
from selvedge.llm.extraction import with_main_text
from selvedge.llm.language import train_language_model, with_language
from selvedge.llm.licenses import scan_licenses
from selvedge.llm.lines import drop_shared_lines
from selvedge.llm.packing import pack_documents
from selvedge.llm.quality import apply_quality_rules, learn_quality_rules
from selvedge.llm.simhash import near_duplicate_groups
from selvedge.llm.substrings import drop_repeated_spans
from selvedge.llm.tokens import read_tokenizer
from selvedge.llm.toxicity import train_toxicity_model, with_toxicity
from selvedge.sources.files import spread

_WORDS_SQL = r"""
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)"""


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = with_main_text(spread(read_corpus_table(spark, data_dir, "pages")))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    flagged = flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    predictions = with_language(docs, train_language_model(docs.filter(~_is_holdout())))
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares and the category of the most restrictive one."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "category", "licenses", "license_sentences"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted
    )


SUBSTRING_DEDUP_SQL = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 35 AS complete FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT *, complete AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return per-document word counts and a hash of the remaining words."""
    deduped = drop_repeated_spans(_read_documents(spark, data_dir), window=35)
    normalised_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


QUALITY_RULES_SQL = rf"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 8 AS complete FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
judged AS (SELECT *, complete AND count(*) OVER (PARTITION BY doc_id, content) > 1 AS repeated FROM windows),
covered AS (
    SELECT doc_id FROM judged QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)),
lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM split)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM covered GROUP BY doc_id) USING (doc_id)"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and those learned from labels."""
    docs = _read_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key FROM placed),
judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return per-document line counts and a hash of the remaining text."""
    deduped = drop_shared_lines(
        _read_documents(spark, data_dir), min_chars=20, min_documents=3
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, read_tokenizer("byte_bpe_50k.json"), end_id=1, capacity=2048
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    """Return a predicate for the 20% of ids held out from training to measure model accuracy."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
