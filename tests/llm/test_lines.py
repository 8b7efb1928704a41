"""Tests for line deduplication against a brute-force reference, with and without a broadcast index."""

import re
from collections import defaultdict

import numpy as np
import pytest

from selvedge.llm.frames import BROADCAST_BYTES
from selvedge.llm.lines import LineIndex, drop_shared_lines
from selvedge.llm.perfect_hash import PerfectHash
from tests.helpers import normalize_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FOOTER = "Subscribe to our weekly letter"


def deduplicate_lines_reference(rows):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    split_docs = [
        (doc_id, -1 if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(list)
    for _, rank, lines in split_docs:
        for line_key in set(map(normalize_line, lines)):
            ranks_by_line[line_key].append(rank)
    max_rank_by_line = {
        line_key: max(ranks)
        for line_key, ranks in ranks_by_line.items()
        if len(line_key) >= 20 and len(ranks) >= 3
    }
    for doc_id, rank, lines in split_docs:
        kept_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize_line(line), rank) == rank
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits.packed) <= 3.5 * count + 256


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_keeps_shared_lines_only_in_highest_doc_id(spark, setting, broadcast_bytes):
    setting(BROADCAST_BYTES, broadcast_bytes)
    texts = [
        f"{generate_text(i, 9)}\n{generate_text(i // 3 + 500, 9)}\n\n{FOOTER}"
        for i in range(100)
    ]
    texts += [
        f"\t{FOOTER.upper()}\r\n{FOOTER}\n",
        " " + FOOTER,
        "only twice in the corpus\n" * 3,
    ]
    texts += ["only twice in the corpus", *["é" * 19 + "\n" + "é" * 20] * 3, "É" * 20]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, FOOTER),
        (999, f"{FOOTER}\n{FOOTER}"),
        (999, FOOTER),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_lines", "hash", "shard")
    deduplicated_df = LineIndex.build(docs, shard_lines=10).apply(docs)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "kept_text", "n_lines", "n_dropped"
    ) == normalize_rows(deduplicate_lines_reference(rows))
    assert_input_columns_preserved(deduplicated_df)


def test_applies_existing_index_to_new_documents_without_join(spark):
    index = LineIndex.build(documents(spark, [FOOTER] * 300))
    new_docs = documents(
        spark, [(1000 + i, f"{generate_text(i, 9)}\n{FOOTER}") for i in range(500)]
    )
    deduplicated_df = index.apply(new_docs)
    assert collect_sorted_rows(deduplicated_df, "kept_text") == sorted(
        (generate_text(i, 9),) for i in range(500)
    )
    assert "Join" not in get_physical_plan(deduplicated_df)


def test_corpus_without_long_lines_is_unchanged(spark):
    assert drop_shared_lines(documents(spark, [])).isEmpty()
    assert (
        collect_sorted_rows(
            drop_shared_lines(documents(spark, ["a"] * 3)), "kept_text", "n_dropped"
        )
        == [("a", 0)] * 3
    )
