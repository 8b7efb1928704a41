"""Tests for exact and approximate search against a brute-force baseline, and for vector index maintenance."""

import cProfile
import math
import pstats
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from selvedge.operators.skew import HOT_KEY_ROWS
from selvedge.plans import gold, indexing
from selvedge.queries import advice, search
from selvedge.search import exact, scoring, vectors
from selvedge.search.encoding import embed, load_hashing_encoder
from selvedge.search.index import PROBE_TEXT
from selvedge.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    evaluate_column_function,
    collect_sorted_rows,
    table,
)


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(
        enumerate(matrix.tolist()), "id bigint, vector array<float>"
    )


def create_texts_df(spark, texts):
    return spark.createDataFrame(enumerate(texts), "id bigint, text string")


def compute_cosine_similarities(left, right):
    def l2_normalize(matrix):
        matrix = matrix.astype(float)
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    return np.round(l2_normalize(left) @ l2_normalize(right).T, 6)


def get_top_five_hits(scores):
    return [
        (query_id, rank, int(entry_id), float(row[entry_id]))
        for query_id, row in enumerate(scores)
        for rank, entry_id in enumerate(np.argsort(-row, kind="stable")[:5], 1)
    ]


def assert_scores_correct_and_ranked(hits, scores):
    hits_by_query = defaultdict(list)
    for query_id, rank, entry_id, score in sorted(hits):
        assert score == pytest.approx(scores[query_id, entry_id], abs=1.1e-6)
        hits_by_query[query_id].append((-score, entry_id))
        assert rank == len(hits_by_query[query_id]) <= 5
    assert all(
        query_hits == sorted(set(query_hits)) for query_hits in hits_by_query.values()
    )


def build_term_matrices(queries, documents):
    term_counts = [
        Counter(re.findall(r"[^\W_]+", (text or "").lower()))
        for text in (*queries, *documents)
    ]
    vocabulary = sorted(set().union(*term_counts))
    matrix = np.array([[counts[term] for term in vocabulary] for counts in term_counts])
    return matrix[: len(queries)], matrix[len(queries) :]


def compute_tf_idf_similarities(queries, documents):
    query_tf, document_tf = build_term_matrices(queries, documents)
    document_frequency = (document_tf > 0).sum(axis=0)
    idf = np.where(
        document_frequency > 0,
        np.log(len(documents) / np.maximum(document_frequency, 1)),
        0,
    )
    return compute_cosine_similarities(query_tf * idf, document_tf * idf)


def assert_near_neighbours(hits, matrix, tolerance):
    scores = compute_cosine_similarities(matrix, matrix)
    np.fill_diagonal(scores, -2)
    assert len(hits) == 5 * len(matrix)
    assert_scores_correct_and_ranked(hits, scores)
    assert (
        np.sort(scores)[:, -5:].mean() - np.mean([hit[3] for hit in hits]) <= tolerance
    )


def assert_min_score_ratio_per_rank(hits, scores, min_ratio):
    assert_scores_correct_and_ranked(hits, scores)
    actual_scores = np.zeros((len(scores), 5))
    for query_id, rank, _, score in hits:
        actual_scores[query_id, rank - 1] = score
    assert (actual_scores >= min_ratio * -np.sort(-scores)[:, :5] - 2e-6).all()


def query_columns(data_dir, statement):
    return map(list, zip(*connect_duckdb(data_dir).sql(statement).fetchall()))


def load_archive_documents(data_dir):
    is_latest_version = (
        "row_number() OVER (PARTITION BY document_id ORDER BY commit_version DESC) = 1"
    )
    current_documents_sql = f"FROM document_changes QUALIFY {is_latest_version} AND change_type <> 'delete' AND document_text <> ''"
    return query_columns(
        data_dir,
        f"SELECT document_id, document_text {current_documents_sql} ORDER BY document_id",
    )


def generate_themed_texts(count, max_common_terms, seed):
    rng = random.Random(seed)
    common_terms = [f"Écru{number}" for number in range(40)]
    themes = [
        "hot" if rng.random() < 1 / 3 else f"theme{rng.randrange(150)}"
        for _ in range(count)
    ]
    return [
        " ".join(
            [
                "the",
                theme,
                *rng.choices(common_terms, k=rng.randint(1, max_common_terms)),
            ]
        )
        for theme in themes
    ]


@pytest.mark.parametrize("block_bytes", [3000, 1 << 25])
@pytest.mark.parametrize("method", [exact.search_small_index, exact.search_few_queries])
def test_broadcast_and_blocked_exact_search_match_brute_force(
    spark, setting, method, block_bytes
):
    setting(exact.BLOCK_BYTES, block_bytes)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(60, 8)).astype("f4")
    entries = np.tile(rng.normal(size=(50, 8)).astype("f4"), (2, 1))
    hits_df = method(
        create_vectors_df(spark, queries), create_vectors_df(spark, entries), 5
    )
    assert_same_rows(
        hits_df.collect(),
        get_top_five_hits(compute_cosine_similarities(queries, entries)),
    )


def test_invalid_vectors_are_filtered_out(spark):
    values = [
        [1.0, -2.0],
        [-1.0, 0.0],
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    vectors_df = spark.createDataFrame(
        enumerate(values), "id bigint, vector array<float>"
    )
    assert collect_sorted_rows(vectors.filter_valid_vectors(vectors_df, 2), "id") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_index_smaller_than_k_returns_all_other_vectors(spark, count):
    hits_df = vectors.nearest_neighbours(
        create_vectors_df(spark, np.eye(3)[:count] - 0.5)
    )
    assert hits_df.count() == count * (count - 1)


def test_approximate_neighbours_stay_within_tolerance_with_many_duplicates(
    spark, setting
):
    setting(HOT_KEY_ROWS, 500)
    matrix = np.random.default_rng(1).normal(size=(4800, 24)).astype("f4")
    matrix[::3] = matrix[0]
    scores = compute_cosine_similarities(matrix, matrix)
    np.fill_diagonal(scores, -2)
    hits = vectors.nearest_neighbours(create_vectors_df(spark, matrix)).collect()
    assert len(hits) == 5 * len(matrix)
    assert_scores_correct_and_ranked(hits, scores)
    assert (
        0
        < np.sort(scores)[:, -5:].mean() - np.mean([hit.score for hit in hits])
        <= 0.03
    )


def test_cells_are_subdivided_and_expanded_until_accuracy_check_passes(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(vectors, "_PIVOTS_PER_CELL", 12)
    matrix = np.random.default_rng(2).normal(size=(900, 32)).astype("f4")
    with caplog.at_level("INFO", vectors.__name__):
        hits = vectors.nearest_neighbours(
            create_vectors_df(spark, matrix), tolerance=0.005
        ).collect()
    assert len(caplog.records) > 1
    assert_near_neighbours(hits, matrix, 0.007)


def test_approximate_neighbours_stay_within_tolerance_on_sample_data(spark, data_dir):
    is_valid_embedding = "len([x FOR x IN embedding IF isfinite(x)]) = 64 AND len(embedding) = 64 AND embedding <> repeat([0], 64)"
    vector_ids, matrix = query_columns(
        data_dir,
        f"SELECT vec_id, embedding FROM embeddings WHERE {is_valid_embedding} ORDER BY vec_id",
    )
    hits = search.vector_neighbours_approx(spark, data_dir).collect()
    indexed_hits = [
        (vector_ids.index(query_id), rank, vector_ids.index(neighbour_id), score)
        for query_id, rank, neighbour_id, score in hits
    ]
    assert_near_neighbours(indexed_hits, np.array(matrix), 0.03)


def to_sparse_arrow_table(matrix):
    sparse_vectors = [
        [{"term": term, "weight": weight} for term, weight in enumerate(row) if weight]
        for row in matrix.tolist()
    ]
    return pa.table({"id": range(len(matrix)), "vector": sparse_vectors})


def generate_skewed_term_counts(num_rows, seed):
    counts = (
        np.random.default_rng(seed)
        .poisson(2 / np.arange(1, 301), (num_rows, 300))
        .astype(float)
    )
    counts[:, 0] += 1
    return counts


@pytest.mark.parametrize("matrix_size", [0, 3000, 1 << 22])
def test_sparse_scores_are_exact_regardless_of_matrix_size_limit(
    monkeypatch, matrix_size
):
    monkeypatch.setattr(scoring, "_MATRIX_SIZE", matrix_size)
    queries = generate_skewed_term_counts(700, 0)
    entries = generate_skewed_term_counts(500, 1)
    (hits,) = scoring.find_top_k_matches(
        to_sparse_arrow_table(queries), to_sparse_arrow_table(entries), 5
    )
    assert_same_rows(
        [tuple(hit.values()) for hit in hits.to_pylist()],
        get_top_five_hits(compute_cosine_similarities(queries, entries)),
    )


def test_block_scoring_avoids_per_query_python_calls():
    queries = to_sparse_arrow_table(generate_skewed_term_counts(3000, 2))
    entries = to_sparse_arrow_table(generate_skewed_term_counts(30, 3))
    # Warm up before profiling, since the first call lazily loads parts of Arrow.
    list(scoring.find_top_k_matches(queries, entries, 5))
    with cProfile.Profile() as profile:
        (hits,) = scoring.find_top_k_matches(queries, entries, 5)
    assert len(hits) == 5 * len(queries)
    assert pstats.Stats(profile).total_calls < len(queries)


def test_archive_search_approximates_exact_tf_idf_on_sample_data(spark, data_dir):
    document_ids, documents = load_archive_documents(data_dir)
    request_ids, briefs = query_columns(
        data_dir, "SELECT request_id, brief FROM collection_requests"
    )
    hits = search.archive_search_approx(spark, data_dir).collect()
    indexed_hits = [
        (request_ids.index(request_id), rank, document_ids.index(document_id), score)
        for request_id, rank, document_id, score in hits
    ]
    assert_min_score_ratio_per_rank(
        indexed_hits, compute_tf_idf_similarities(briefs, documents), 0.9
    )


def test_sustainability_review_retrieves_top_archive_documents_on_sample_data(
    spark, data_dir
):
    document_ids, documents = load_archive_documents(data_dir)
    query_text_sql = "if(len(materials) > 0, array_to_string(list_concat([concept], materials, target_markets), ' '), '')"
    request_ids, query_texts = query_columns(
        data_dir, f"SELECT request_id, {query_text_sql} FROM collection_requests"
    )
    reviews = advice.sustainability_archive_review(spark, data_dir).collect()
    indexed_hits = [
        (
            request_ids.index(review.request_id),
            rank,
            document_ids.index(document_id),
            score,
        )
        for review in reviews
        for rank, (document_id, score) in enumerate(
            zip(review.document_ids, review.scores), 1
        )
    ]
    assert len(reviews) == len(request_ids)
    assert_min_score_ratio_per_rank(
        indexed_hits, compute_tf_idf_similarities(query_texts, documents), 0.9
    )


def test_vector_index_search_matches_brute_force(spark, data_dir):
    def embed_texts(texts):
        counts = np.zeros((len(texts), 512))
        for row, text in enumerate(
            (raw_text or "").strip().lower() for raw_text in texts
        ):
            for trigram in zip(text, text[1:], text[2:]):
                counts[row, zlib.crc32("".join(trigram).encode()) % 512] += 1
        return counts

    document_ids, documents = query_columns(
        data_dir, f"FROM ({search.VECTOR_INDEX_BUILD_SQL}) ORDER BY document_id"
    )
    request_ids, briefs = query_columns(
        data_dir, "SELECT request_id, brief FROM collection_requests"
    )
    top_hits = get_top_five_hits(
        compute_cosine_similarities(embed_texts(briefs), embed_texts(documents))
    )
    expected = [
        (request_ids[query_idx], rank, document_ids[doc_idx], documents[doc_idx], score)
        for query_idx, rank, doc_idx, score in top_hits
        if score
    ]
    assert_same_rows(search.vector_index_search(spark, data_dir).collect(), expected)


def test_default_encoder_distinguishes_similar_texts(spark):
    sentences = [f"Observed in {count} signals." for count in range(300)]
    embeddings = evaluate_column_function(
        spark,
        lambda text: embed(text, load_hashing_encoder),
        [*sentences, sentences[0], "?", None],
    )
    *sentence_vectors, duplicate_vector, punctuation_vector, null_vector = embeddings
    collisions = sum(
        frequency * (frequency - 1)
        for frequency in Counter(map(tuple, sentence_vectors)).values()
    )
    assert collisions <= 0.01 * 300 * 299 and np.allclose(
        np.linalg.norm(sentence_vectors, axis=1), 1
    )
    assert (duplicate_vector, punctuation_vector, null_vector) == (
        sentence_vectors[0],
        [0.0] * len(duplicate_vector),
        None,
    )


@pytest.fixture
def encoded(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def load_length_encoder(encoded):
    """Provide a stub encoder that embeds each text as its length (NaN for "poison") and counts documents in ``encoded``."""

    def encode(batch):
        encoded.add(sum(text != PROBE_TEXT for text in batch))
        return [[math.nan if text == "poison" else len(text)] for text in batch]

    return lambda: encode


def test_snapshot_sync_embeds_only_changed_documents_and_reports_id_conflicts(
    spark, lakehouse, encoded, load_length_encoder
):
    def sync(*documents):
        documents_df = spark.createDataFrame(
            documents, "document_id string, document_text string"
        )
        gold.table(lakehouse, "trend_documents").overwrite(documents_df)
        return collect_sorted_rows(
            indexing.sync_trend_index(lakehouse, load_length_encoder)
        )

    sync(("kept", "k"), ("edited", "e"), ("edited", "a"), ("gone", "g"))
    assert collect_sorted_rows(
        lakehouse.table("gold", "trend_index_clashes").read()
    ) == [("edited", "a")]
    next_snapshot = [("kept", "k"), ("edited", "ee"), ("new", "nnn")]
    assert sync(*next_snapshot) == [
        ("edited", "update", "e", "ee"),
        ("gone", "delete", "g", None),
        ("new", "insert", None, "nnn"),
    ]
    assert sync(*next_snapshot) == []
    assert collect_sorted_rows(indexing.trend_index(lakehouse).read()) == sorted(
        (document_id, text, [len(text)]) for document_id, text in next_snapshot
    )
    assert encoded.value == 5


def test_apply_changes_handles_out_of_order_versions_and_recovers_from_failure(
    spark, lakehouse, encoded, load_length_encoder
):
    index = indexing.archive_index(lakehouse, load_length_encoder)

    def apply_changes(*changes):
        fields = ("document_id", "commit_version", "change_type", "document_text")
        index.apply_changes(
            table(
                spark,
                "document_changes",
                *(dict(zip(fields, change)) for change in changes),
            )
        )
        return collect_sorted_rows(
            index.read(), "document_id", "commit_version", "embedding"
        )

    assert apply_changes(
        ("a", 2, "update", "aa"), ("b", 5, "delete", None), ("c", 1, "insert", "")
    ) == [("a", 2, [2.0])]
    with pytest.raises(PySparkException, match="finite vector"):
        apply_changes(("a", 9, "update", "poison"))
    assert apply_changes(("a", 1, "insert", "a"), ("b", 4, "insert", "b")) == [
        ("a", 2, [2.0])
    ]
    assert apply_changes(("a", 3, "update", "aa"), ("b", 6, "insert", "bbb")) == [
        ("a", 3, [2.0]),
        ("b", 6, [3.0]),
    ]
    assert encoded.value == 2


def test_index_uses_configured_encoder_and_rejects_mismatched_encoder(
    spark, lakehouse, encoded
):
    def make_encoder_loader(letters):
        def encode(batch):
            encoded.add(sum(text != PROBE_TEXT for text in batch))
            return [[text.count(letter) for letter in letters] for text in batch]

        return lambda: encode

    documents_df = spark.createDataFrame(
        [("1", "axy"), ("2", "abx"), ("3", "-")], ["document_id", "document_text"]
    )
    queries_df = create_texts_df(spark, ["ax", "", None])
    for open_index, letters, expected_id in (
        (indexing.trend_index, "ab", "1"),
        (indexing.archive_index, "xy", "2"),
    ):
        open_index(lakehouse, make_encoder_loader(letters)).sync_snapshot(documents_df)
        hits_df = open_index(lakehouse, make_encoder_loader(letters)).search(
            queries_df, k=1
        )
        assert collect_sorted_rows(hits_df, "query_id", "document_id", "score") == [
            (0, expected_id, 1.0)
        ]
    assert encoded.value == 2 * (3 + 2)
    with pytest.raises(ValueError, match="another encoder"):
        indexing.trend_index(lakehouse, make_encoder_loader("xy")).search(queries_df)
    with pytest.raises(ValueError, match="2 dimensions"):
        indexing.trend_index(lakehouse).sync_snapshot(documents_df.limit(1))
    assert (
        indexing.trend_index(lakehouse).read().filter("size(embedding) = 2").count()
        == 3
    )


def test_documents_are_embedded_on_all_cores(spark, lakehouse):
    index = indexing.archive_index(
        lakehouse,
        lambda: lambda batch: [[TaskContext.get().partitionId()]] * len(batch),
    )
    changes = ({"document_id": str(i)} for i in range(30))
    index.apply_changes(
        table(
            spark,
            "document_changes",
            *changes,
            document_text="text",
            change_type="insert",
        )
    )
    assert (
        index.read().select("embedding").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
