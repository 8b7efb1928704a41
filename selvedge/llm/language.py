"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    length,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
)

from selvedge.llm.batches import (
    slice_by_bytes,
    concatenated_ranges,
    make_batch_udf,
    cumulative_offsets,
)
from selvedge.llm.frames import deterministic_uniform, with_struct_fields
from selvedge.sources.scratch import materialize

UNDETERMINED = "und"
_MAX_LANGUAGES = 2000
# Sentinel order for storing whole words alongside the n-grams.
_WHOLE_WORD_ORDER = 0
# Pseudocount for a feature unseen in a language, relative to one occurrence in the largest language.
_SMOOTHING_COUNT = 0.1
_SCORED_BYTES_TIMES_LANGUAGES = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Word (``tables[0]``) and n-gram (``tables[n]``) tables mapping each ``feature`` to its ``seen`` languages.

    A language's ``gain`` is the feature's log frequency in that language minus that of an unseen feature.
    """

    languages: list[str]
    tables: list[pa.Table]


def train_language_model(
    docs: DataFrame, max_order: int = 5, max_training_bytes: int = 24 << 20
) -> LanguageModel:
    """Train a model on the rows that have both ``text`` and ``lang``. Duplicate texts count once.

    The model is fitted on a sample of whole texts. Each language gets an equal share of ``max_training_bytes`` and
    exceeds it by at most one text. Every word and n-gram in the sample is kept.
    """
    labelled = (
        docs.select("lang", "text")
        .dropna()
        .withColumn("draw", deterministic_uniform("text"))
        .filter("text != ''")
    )
    sizes = labelled.groupBy("lang").agg(
        F.sum(octet_length("text")).alias("bytes"), F.min("draw").alias("first")
    )
    lang_stats = sizes.orderBy(desc("bytes"), "lang").take(_MAX_LANGUAGES + 1)
    if len(lang_stats) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {_MAX_LANGUAGES} values, so it cannot hold languages."
        )
    if not lang_stats:
        return LanguageModel([], [])
    languages = [row.lang for row in lang_stats]
    budget = max_training_bytes / len(lang_stats)
    lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
    downsampled = labelled.filter(
        col("draw")
        <= lit([max(budget / row.bytes, row.first) for row in lang_stats])[lang_index]
    )
    preceding_rows = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = downsampled.distinct().withColumn(
        "spent", coalesce(F.sum(octet_length("text")).over(preceding_rows), lit(0))
    )
    sample = running_totals.filter(col("spent") < budget).select(
        lang_index.alias("language"), make_valid_utf8("text")
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language int, feature string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "feature").agg(F.sum("count").alias("count"))
    )
    table = _compute_feature_gains(
        materialize(_with_ngrams(word_counts, max_order))
    ).toArrow()
    tables_by_order = (
        table.filter(pc.field("order") == order).combine_chunks()
        for order in range(max_order + 1)
    )
    return LanguageModel(languages, list(tables_by_order))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the model's languages. Reads only ``text``, in full.

    A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of its
    known n-grams at the highest order that has any. Ties go to the language with the most training text. The result is
    "und" with score 0 if the text is null or has no letters, or if the model was trained on empty input.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(model.tables)

    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), num_languages)
        scores = np.zeros(len(texts))
        for chunk in (
            slice_by_bytes(
                texts, _SCORED_BYTES_TIMES_LANGUAGES // max(num_languages, 4)
            )
            if num_languages
            else ()
        ):
            vocabulary, word_ids, text_indices = tokenise_words(texts[chunk])
            rows_with_words, text_indices = np.unique(text_indices, return_inverse=True)
            gains = _lookup_word_gains(
                vocabulary, broadcast_tables.value, num_languages
            )
            totals = np.stack(
                [
                    np.bincount(text_indices, lang_gains[word_ids])
                    for lang_gains in gains.T
                ],
                axis=1,
            )
            predictions[chunk][rows_with_words] = totals.argmax(axis=1)
            scores[chunk][rows_with_words] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs,
        make_batch_udf(predict, "lang_pred string, score double")(
            make_valid_utf8("text")
        ),
    )


def tokenise_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of lowercased letter sequences, and each occurrence's vocabulary index and text index."""
    tokens = pc.ascii_split_whitespace(texts)
    # Dictionary-encode so that the slow Unicode-aware steps run only once per distinct token.
    encoded = tokens.flatten().dictionary_encode()
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+"
    )
    is_word = pc.match_substring_regex(letter_runs.flatten(), r"\pL")
    words = letter_runs.flatten().filter(is_word).dictionary_encode()
    words_per_token = np.bincount(
        letter_runs.value_parent_indices().filter(is_word).to_numpy(),
        minlength=len(letter_runs),
    )
    token_ids = encoded.indices.to_numpy()
    occurrences = concatenated_ranges(
        cumulative_offsets(words_per_token)[token_ids], words_per_token[token_ids]
    )
    text_indices = np.repeat(
        tokens.value_parent_indices().to_numpy(), words_per_token[token_ids]
    )
    return words.dictionary, words.indices.to_numpy()[occurrences], text_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = batch.columns
        vocabulary, word_ids, text_indices = tokenise_words(texts)
        occurrences = pa.table(
            {
                "language": languages.take(text_indices),
                "feature": vocabulary.take(word_ids),
            }
        )
        word_counts = occurrences.group_by(
            ["language", "feature"], use_threads=False
        ).aggregate([([], "count_all")])
        yield from word_counts.rename_columns({"count_all": "count"}).to_batches()


def _with_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Union the word counts with their character n-gram counts, padding each word with a space on both sides."""
    padded = concat(lit(" "), "feature", lit(" "))
    order = col("order")
    with_orders = word_counts.withColumn(
        "order", explode(sequence(lit(1), least(lit(max_order), length(padded))))
    )
    with_starts = with_orders.withColumn(
        "start", explode(sequence(lit(1), length(padded) - order + 1))
    )
    ngrams = with_starts.withColumn(
        "feature", padded.substr(col("start"), order)
    ).filter("feature != ' '")
    ngram_counts = ngrams.groupBy("order", "language", "feature").agg(
        F.sum("count").alias("count")
    )
    return ngram_counts.unionByName(
        word_counts.withColumn("order", lit(_WHOLE_WORD_ORDER))
    )


def _compute_feature_gains(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("order", "language").agg(F.sum("count").alias("total"))
    # Small enough to broadcast: one row per order and language.
    totals = broadcast(
        totals.withColumn("largest", F.max("total").over(Window.partitionBy("order")))
    )
    gain = log(col("count") / col("total")) - log(_SMOOTHING_COUNT / col("largest"))
    lang_gains = collect_list(
        struct("language", gain.cast("float").alias("gain"))
    ).alias("seen")
    return (
        counts.join(totals, ["order", "language"])
        .groupBy("order", "feature")
        .agg(lang_gains)
    )


def _lookup_word_gains(
    words: pa.Array, tables: list[pa.Table], num_languages: int
) -> np.ndarray:
    """Return one row of per-language gains per word, backing off to progressively shorter n-grams for unknown words."""
    gains = _mean_gains(
        words,
        np.arange(len(words)),
        tables[_WHOLE_WORD_ORDER],
        (len(words), num_languages),
    )
    for order in range(len(tables) - 1, 0, -1):
        unknown = np.flatnonzero(~gains.any(axis=1))
        padded = [f" {word} " for word in words.take(unknown).to_pylist()]
        ngrams = [
            word[start : start + order]
            for word in padded
            for start in range(len(word) - order + 1)
        ]
        word_ids = np.repeat(
            np.arange(len(padded)), [max(len(word) - order + 1, 0) for word in padded]
        )
        gains[unknown] = _mean_gains(
            pa.array(ngrams, pa.string()),
            word_ids,
            tables[order],
            (len(unknown), num_languages),
        )
    return gains


def _mean_gains(
    features: pa.Array, word_ids: np.ndarray, table: pa.Table, shape: tuple[int, int]
) -> np.ndarray:
    """Return the mean gain per word and language over the word's features found in ``table``, or zero if none are."""
    row_indices = pc.index_in(features, table["feature"])
    word_ids = word_ids[row_indices.is_valid().to_numpy(zero_copy_only=False)]
    lang_gains = table["seen"].take(row_indices.drop_null()).combine_chunks()
    lang_indices, gains = (field.to_numpy() for field in lang_gains.flatten().flatten())
    flat_indices = (
        word_ids[lang_gains.value_parent_indices().to_numpy()] * shape[1] + lang_indices
    )
    sums = np.bincount(flat_indices, gains, minlength=shape[0] * shape[1]).reshape(
        shape
    )
    return sums / np.maximum(np.bincount(word_ids, minlength=shape[0]), 1)[:, None]
