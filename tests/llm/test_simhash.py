"""Tests for SimHash fingerprints, Hamming ball hashing and connected components against brute-force references."""

import random
import re

import pytest
import xxhash

from selvedge.llm.components import connected_components
from selvedge.llm.hamming import find_hamming_edges
from selvedge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from selvedge.operators.skew import HOT_KEY_ROWS
from tests.helpers import normalize_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if distance(left, right) <= max_distance
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_ball_hashing_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, -1}
    for _ in range(120):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(to_signed_int64(fingerprint))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
    edges = collect_sorted_rows(
        find_hamming_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), max_distance
        )
    )
    assert all(distance(*edge) <= max_distance for edge in edges) and len(
        set(edges)
    ) == len(edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, max_distance)
    )


def test_connected_components_on_long_chain_and_skewed_star_graph(spark, setting):
    setting(HOT_KEY_ROWS, 100)
    chain = random.Random(1).sample(range(-40, 40), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(500, 900)),
        (77, 77),
        (1000, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_with_many_exact_duplicates(spark):
    edited_texts = [
        f"{generate_text(seed, 300)} {generate_text(f'{seed}/{edit}', edit)}"
        for seed in range(12)
        for edit in range(6)
    ]
    rows = [
        *enumerate(
            [*edited_texts, *[edited_texts[3]] * 45, "ÉA b", "éa B", "Éa\tB", "a b c d"]
        ),
        *make_edge_case_rows(),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints), 3)
    )
    min_doc_id_by_root = {}
    for doc_id, fingerprint in sorted(
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_doc_id_by_root.setdefault(roots[fingerprint], doc_id)
    assert len(set(roots.values())) < len(roots)

    docs = with_clashing_columns(documents(spark, rows), "fingerprint", "leader")
    expected = [
        (doc_id, fingerprint, min_doc_id_by_root.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert collect_sorted_rows(near_duplicate_groups(docs)) == normalize_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == normalize_rows(
        (min_doc_id_by_root.get(root),) for root in set(roots.values())
    )
    assert_input_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_drop_near_duplicates_shuffles_text_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(
        spark.range(4).selectExpr("id AS doc_id", "string(id % 2) AS text")
    )
    # One exchange shuffles the text; the other shuffles the keys of the rows to keep.
    assert get_physical_plan(deduplicated_df).count(
        "Exchange"
    ) == 2 and collect_sorted_rows(deduplicated_df) == [(0, "0"), (1, "1")]
