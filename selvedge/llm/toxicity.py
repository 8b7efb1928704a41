"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Sentence similarity is the sum of pairwise word similarities under a subsequence kernel that tolerates gaps and inserted
characters. The Nystroem approximation makes the SVM linear in the kernel values for a few hundred landmark words, so a
sentence's margin is a sum over its words and each distinct word is evaluated once. Bigram landmarks capture insults
whose individual words are non-toxic. Logistic calibration converts sentence margins into a document score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from selvedge.llm.batches import (
    slice_by_bytes,
    concatenated_ranges,
    make_batch_udf,
    make_text_udf,
    cumulative_offsets,
)
from selvedge.llm.frames import sample_labelled_documents
from selvedge.llm.linear import fit_logistic, fit_svm
from selvedge.llm.sentences import Sentences, collapse_spaced_letters
from selvedge.llm.string_kernel import PairKernel, SubsequenceKernel
from selvedge.sources.scratch import materialize

_BYTES_PER_BATCH = 4 << 20
# Size limits for the model's precomputed word table and the per-task word cache. Neither affects scores.
_MAX_COMMON_WORDS = 300_000
_MAX_CACHED_WORDS = 800_000
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 3
_CANDIDATES_PER_LANDMARK = 20
_SENTENCES_PER_EXAMPLE = 3
# Minimum log-likelihood ratio for a word to be significant, even when testing a hundred thousand words.
_MIN_LOG_LIKELIHOOD_RATIO = 10
# Equivalent threshold for ten million bigrams.
_MIN_PAIR_LOG_LIKELIHOOD_RATIO = 15
# Factor applied to a toxic example's weight for each landmark selected from it, and the minimum evidence for selection.
_DISCOUNT = 0.3
_MIN_EVIDENCE = 1.2
# Minimum kernel value, summed over landmarks and toxic examples, for a rare word to become a landmark.
_MIN_SIMILARITY = 0.25
# Margins at or below this threshold contribute zero, so noise does not accumulate over a long text.
_CLEAN_MARGIN = -0.75
_SVM_PENALTY = 0.5
_CALIBRATION_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: ``weights`` and ``intercept`` give sentence margins, and ``calibration`` gives document log odds.

    ``common_words`` stores a precomputed ``contribution`` per ``word``, so tasks do not re-evaluate the same words.
    ``pair_weights`` are the coefficients of the ``pair_kernel`` values in the margin.
    """

    kernel: SubsequenceKernel | None
    weights: np.ndarray
    intercept: float
    calibration: np.ndarray
    common_words: pa.Table | None = None
    pair_kernel: PairKernel | None = None
    pair_weights: np.ndarray | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 10_000,
    max_landmarks: int = 320,
    decay: float = 0.75,
    power: int = 3,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled sentences or documents, after removing near-duplicates.

    All sentences of a clean text are negatives, and the most toxic-looking ones are used for training. In a toxic
    text, the label is assigned to sentences with discriminative words or bigrams. These terms make up half of the
    landmarks, and the rest are hard negatives: similar non-toxic words that are common. If no term is discriminative,
    the model always predicts the share of toxic labels.
    """
    sampled = sample_labelled_documents(
        docs, labels, label_col, max_examples
    ).withColumn("text", collapse_spaced_letters(col("text")))
    limited = sampled.distinct().orderBy(xxhash64("text"), "label").limit(max_examples)
    examples = _deduplicate_examples(
        materialize(
            limited.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
    )
    total_count, toxic_count = examples.agg(count("*"), count_if("label")).first()
    word_counts = materialize(_word_counts(examples))
    toxic_share = (toxic_count + 0.5) / (total_count + 1.5)
    is_mostly_toxic = col("precision") > (1 + toxic_share) / 2
    toxic_words = word_counts.filter(is_mostly_toxic)
    toxic_pairs = _pair_counts(examples).filter(
        is_mostly_toxic
        & (_log_likelihood_ratio(toxic_share) >= _MIN_PAIR_LOG_LIKELIHOOD_RATIO)
    )
    candidates = toxic_words.unionByName(
        _exclude_pairs_with_toxic_words(materialize(toxic_pairs), toxic_words)
    )
    selected_terms = _select_discriminative_words(
        candidates, toxic_share, max_landmarks // 2
    )
    if not selected_terms:
        return ToxicityModel(
            None, np.zeros(0), 0.0, np.array([np.log(toxic_share / (1 - toxic_share))])
        )
    pair_kernel = PairKernel(
        [term for term in selected_terms if " " in term], decay, power
    )
    if toxic_landmarks := [term for term in selected_terms if " " not in term]:
        max_variants = max_landmarks // 2 - len(selected_terms)
        toxic_landmarks += _find_toxic_variants(
            toxic_words, SubsequenceKernel(toxic_landmarks, decay, power), max_variants
        )
    # If only bigrams are discriminative, use their words as landmarks so the SVM learns that each is non-toxic alone.
    seed_kernel = SubsequenceKernel(
        toxic_landmarks or sorted(set(" ".join(pair_kernel.landmarks).split())),
        decay,
        power,
    )
    kernel = SubsequenceKernel(
        seed_kernel.landmarks
        + _find_hard_negatives(word_counts, seed_kernel, max_landmarks // 2),
        decay,
        power,
    )
    word_projection = kernel.nystrom_projection()
    pair_projection = pair_kernel.nystrom_projection()
    projection = np.pad(word_projection, [(0, size) for size in pair_projection.shape])
    projection[len(word_projection) :, word_projection.shape[1] :] = pair_projection
    sentence_features, is_toxic = _collect_features_and_labels(
        _build_training_sentences(
            examples, kernel, seed_kernel if toxic_landmarks else None, pair_kernel
        )
    )
    *coefficients, intercept = fit_svm(
        sentence_features @ projection.astype(np.float32), is_toxic, _SVM_PENALTY
    )
    weights, pair_weights = np.split(
        (projection @ coefficients).astype(np.float32), [len(word_projection)]
    )
    common_words = _precompute_word_contributions(word_counts, kernel, weights)
    model = ToxicityModel(
        kernel, weights, intercept, np.zeros(1), common_words, pair_kernel, pair_weights
    )
    doc_features, is_toxic = _collect_features_and_labels(
        examples.select(
            _calibration_features(model, col("text")).alias("features"), "label"
        )
    )
    return replace(
        model, calibration=fit_logistic(doc_features, is_toxic, _CALIBRATION_PENALTY)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document would be labelled toxic, from all sentences of its ``text``.

    Null or empty text is scored like text without toxic words. Rows are scored independently, without a shuffle.
    """
    *weights, intercept = model.calibration.tolist()
    log_odds = lit(intercept)
    if model.kernel:
        terms = zip_with(
            _calibration_features(model, collapse_spaced_letters(col("text"))),
            lit(weights),
            lambda value, weight: value * weight,
        )
        log_odds = aggregate(terms, log_odds, lambda acc, term: acc + term)
    # Round because the last digits of a float32 sum depend on the batch in which a word was evaluated.
    return docs.withColumn("score", F.round(1 / (1 + exp(-log_odds)), 6))


def _calibration_features(model: ToxicityModel, text: Column) -> Column:
    """Compute a text's calibration features from its maximum margin and its toxic sentences per hundred words."""
    cache: dict[str, float] = {}

    def get_contributions(words: list[str]) -> np.ndarray:
        if not 0 < len(cache) <= _MAX_CACHED_WORDS:
            cache.clear()
            cache.update(
                zip(
                    *(
                        column.to_numpy().tolist()
                        for column in model.common_words.columns
                    )
                )
            )
        uncached_words = [word for word in words if word not in cache]
        cache.update(
            zip(uncached_words, model.kernel(uncached_words, model.weights).tolist())
        )
        return np.fromiter(map(cache.get, words), np.float64, len(words))

    def compute_features(texts: pa.Array) -> pa.Array:
        max_margins = np.full(len(texts), -1.0)
        toxicity_sums = np.zeros(len(texts))
        word_counts = np.zeros(len(texts))
        for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH):
            sentences = Sentences.of(texts[chunk])
            pair_contributions = sum(
                weight * values
                for weight, values in zip(
                    model.pair_weights, model.pair_kernel(sentences)
                )
            )
            margins = np.minimum(
                sentences.sums(get_contributions(sentences.vocabulary))
                + pair_contributions
                + model.intercept,
                1,
            )
            np.maximum.at(max_margins[chunk], sentences.text, margins)
            np.add.at(
                toxicity_sums[chunk],
                sentences.text,
                (np.maximum(margins - _CLEAN_MARGIN, 0) / (1 - _CLEAN_MARGIN)) ** 2,
            )
            np.add.at(
                word_counts[chunk], sentences.text, np.bincount(sentences.sentence)
            )
        # Smooth by 50 words so that a weak margin in a very short text does not inflate the density.
        return _to_list_array(
            np.column_stack(
                [max_margins, np.sqrt(100 * toxicity_sums / (word_counts + 50))]
            )
        )

    return make_batch_udf(compute_features, "array<double>")(text)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Assign example IDs and drop examples whose MinHash sketch overlaps that of a lower ID with the same label.

    Otherwise, every word of a toxic text with many near-duplicates would appear discriminative.
    """

    def compute_sketch(text: bytes) -> list[bytes]:
        words = text.split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(_SHINGLE_WORDS)))
        )
        return heapq.nsmallest(_SKETCH_SIZE, set(map(xxhash.xxh3_64_digest, shingles)))

    with_ids = examples.withColumn("example", xxhash64("text", "label"))
    sketches = with_ids.select(
        "example",
        "label",
        explode(make_text_udf(compute_sketch, "array<binary>")("text")),
    )
    min_id = F.min("example").over(Window.partitionBy("label", "col"))
    duplicate_ids = materialize(
        sketches.withColumn("first", min_id).filter("example > first").select("example")
    )
    # Safe to broadcast: the row count is bounded by the example limit times the sketch size.
    return with_ids.join(broadcast(duplicate_ids), "example", "left_anti")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return each word with the IDs of the ``toxic`` examples and the number of ``clean`` examples containing it."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        packed_ids = np.unique(
            sentences.text[sentences.sentence] << 32 | sentences.word
        )
        offsets = np.searchsorted(packed_ids >> 32, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets,
            pa.array(sentences.vocabulary, pa.string()).take(packed_ids & 0xFFFFFFFF),
        )

    word = explode(
        make_batch_udf(extract_distinct_words, "array<string>")("text")
    ).alias("word")
    return _counts(examples.select("example", "label", word).filter("word != ''"))


def _pair_counts(examples: DataFrame) -> DataFrame:
    """Return the ``_word_counts`` statistics for bigrams, stored space-separated in ``word``."""

    def extract_pairs(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        left_ids, right_ids, sentence_ids = sentences.neighbours()
        words = pa.array(sentences.vocabulary, pa.string())
        offsets = np.searchsorted(
            sentences.text[sentence_ids], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pc.binary_join_element_wise(*map(words.take, (left_ids, right_ids)), " "),
        )

    pair = explode(
        array_distinct(make_batch_udf(extract_pairs, "array<string>")("text"))
    ).alias("word")
    return _counts(examples.select("example", "label", pair))


def _exclude_pairs_with_toxic_words(
    pairs: DataFrame, toxic_words: DataFrame
) -> DataFrame:
    """Return the bigrams in which neither word appears in ``toxic_words``."""
    unigrams = toxic_words.select(col("word").alias("single"))
    for position in (1, -1):
        pairs = pairs.join(
            unigrams,
            substring_index("word", " ", position) == col("single"),
            "left_anti",
        )
    return pairs


def _counts(occurrences: DataFrame) -> DataFrame:
    toxic_ids = collect_list(when(col("label"), col("example"))).alias("toxic")
    counts = occurrences.groupBy("word").agg(
        toxic_ids, count_if(~col("label")).alias("clean")
    )
    return counts.withColumn(
        "precision", F.size("toxic") / (F.size("toxic") + col("clean"))
    )


def _log_likelihood_ratio(toxic_share: float) -> Column:
    precision = col("precision")
    return F.size("toxic") * log(precision / toxic_share) + coalesce(
        col("clean") * log((1 - precision) / (1 - toxic_share)), lit(0)
    )


def _select_discriminative_words(
    toxic_terms: DataFrame, toxic_share: float, limit: int
) -> list[str]:
    """Greedily select statistically significant terms, plus rarer ones that cover additional toxic examples."""
    repeated_terms = toxic_terms.filter(F.size("toxic") > 1).withColumn(
        "surprise", _log_likelihood_ratio(toxic_share)
    )
    candidates = (
        repeated_terms.orderBy(desc("surprise"), "word")
        .limit(_CANDIDATES_PER_LANDMARK * limit)
        .toArrow()
    )
    postings = candidates["toxic"].combine_chunks()
    term_ids = postings.value_parent_indices().to_numpy()
    example_ids = postings.flatten().dictionary_encode().indices.to_numpy()
    is_significant = (
        candidates["surprise"].to_numpy()[term_ids] >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    term_weights = candidates["precision"].to_numpy() ** 2
    example_weights = np.ones(len(example_ids))
    selected = []
    while len(selected) < min(limit, len(candidates)):
        evidence = term_weights * np.bincount(
            term_ids, np.where(is_significant, 1, example_weights[example_ids])
        )
        best_id = evidence.round(9).argmax()
        if evidence[best_id] < _MIN_EVIDENCE:
            break
        selected.append(candidates["word"][best_id].as_py())
        term_weights[best_id] = 0
        example_weights[example_ids[term_ids == best_id]] *= _DISCOUNT
    return selected


def _find_toxic_variants(
    toxic_words: DataFrame, toxic_kernel: SubsequenceKernel, limit: int
) -> list[str]:
    """Find toxic words that are too rare to be selected alone but resemble toxic landmarks, such as inflections."""
    similarity = make_batch_udf(
        lambda batch: pa.array(toxic_kernel(batch.to_pylist()).sum(axis=1)), "float"
    )("word")
    candidates = toxic_words.filter(~col("word").isin(toxic_kernel.landmarks))
    variants = candidates.withColumn(
        "kinship", F.round(similarity, 3) * F.size("toxic")
    ).filter(f"kinship >= {_MIN_SIMILARITY}")
    return [row.word for row in variants.orderBy(desc("kinship"), "word").take(limit)]


def _find_hard_negatives(
    word_counts: DataFrame, kernel: SubsequenceKernel, limit: int
) -> list[str]:
    """Find the words in clean examples that would most often be confused with the kernel's landmarks."""
    similarity = make_batch_udf(
        lambda batch: pa.array(kernel(batch.to_pylist()).max(axis=1)), "float"
    )("word")
    clean_words = word_counts.filter(col("clean") > F.size("toxic")).withColumn(
        "likeness", F.round(similarity, 3)
    )
    return [
        row.word
        for row in clean_words.orderBy(
            desc(col("clean") * col("likeness") ** 3), "word"
        ).take(limit)
    ]


def _precompute_word_contributions(
    word_counts: DataFrame, kernel: SubsequenceKernel, weights: np.ndarray
) -> pa.Table:
    contribution = make_batch_udf(
        lambda batch: pa.array(kernel(batch.to_pylist(), weights)), "float"
    )("word")
    by_frequency = word_counts.orderBy(
        desc(F.size("toxic") + col("clean")), length("word"), "word"
    ).select("word")
    common_words = by_frequency.limit(_MAX_COMMON_WORDS).repartition(
        word_counts.sparkSession.sparkContext.defaultParallelism
    )
    return common_words.withColumn("contribution", contribution).toArrow()


def _build_training_sentences(
    examples: DataFrame,
    kernel: SubsequenceKernel,
    toxic_kernel: SubsequenceKernel | None,
    pair_kernel: PairKernel,
) -> DataFrame:
    """Return kernel features and labels for the sentences in each example most similar to a toxic landmark."""

    def select_sentences(texts: pa.Array, is_toxic: np.ndarray) -> pa.RecordBatch:
        sentences = Sentences.of(texts)
        similarity = np.zeros(len(sentences.text))
        if toxic_kernel:
            np.maximum.at(
                similarity,
                sentences.sentence,
                toxic_kernel(sentences.vocabulary).max(axis=1).round(3)[sentences.word],
            )
        for values in pair_kernel(sentences):
            similarity = np.maximum(similarity, np.minimum(values, 1).round(3))
        order = np.lexsort([-similarity, sentences.text])
        rank = np.arange(len(order)) - np.searchsorted(sentences.text, sentences.text)
        # Lower-ranked sentences of a toxic text are only known to be toxic if they match a toxic landmark exactly.
        has_known_label = (
            (rank == 0) | (similarity[order] == 1) | ~is_toxic[sentences.text]
        )
        selected = order[has_known_label & (rank < _SENTENCES_PER_EXAMPLE)]
        starts, ends = np.searchsorted(sentences.sentence, [selected, selected + 1])
        word_ids, inverse = np.unique(
            sentences.word[concatenated_ranges(starts, ends - starts)],
            return_inverse=True,
        )
        values = kernel([sentences.vocabulary[word_id] for word_id in word_ids])
        sums = [
            values[inverse[start:stop]].sum(axis=0)
            for start, stop in pairwise(cumulative_offsets(ends - starts))
        ]
        features = np.array(sums, np.float32).reshape(
            len(selected), len(kernel.landmarks)
        )
        features = np.column_stack(
            [features, *(values[selected] for values in pair_kernel(sentences))]
        ).astype(np.float32)
        return pa.record_batch(
            {
                "features": _to_list_array(features),
                "label": is_toxic[sentences.text[selected]],
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _BYTES_PER_BATCH):
                yield select_sentences(
                    batch["text"][chunk],
                    batch["label"][chunk].to_numpy(zero_copy_only=False),
                )

    return examples.mapInArrow(process_batches, "features array<float>, label boolean")


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _collect_features_and_labels(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``features`` and ``label`` to the driver. The input size is bounded by the example limit."""
    table = df.toArrow()
    return (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1),
        table["label"].to_numpy(),
    )
