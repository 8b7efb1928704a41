"""Tests for tokenization and sequence packing, including a lossless round trip of token IDs."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from selvedge.llm.packing import (
    Piece,
    assemble_sequences,
    pack_harmonic_bins,
    pack_documents,
    piece_lengths,
)
from selvedge.llm.tokens import TextEncoder, read_tokenizer
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "\0",
    "a",
    "the",
    "'s",
    "'",
    "ll",
    "42",
    "!",
]
FRAGMENTS += ["é", "привет", "日本", "🙂", "…", "<|endoftext|>", "<|", ".", ","]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    encoder = TextEncoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["sliced off", *texts])[1:])
        ] == expected

    assert_encodings_match()


def test_harmonic_bin_of_class_k_holds_k_pieces():
    lengths = [60, 26, 40, 30, 33, 50, 9]
    bins = pack_harmonic_bins(
        (Piece(0, 0, length, length, b"") for length in lengths), 100
    )
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [60],
        [26, 30, 33],
        [40, 50],
        [9],
    ]


def test_splits_documents_only_to_fit_capacity_or_reduce_padding():
    assert list(piece_lengths(4096 + 1500, 2048, 1.0)) == [2048, 2048, 1500]
    assert list(piece_lengths(1500, 2048, 0.02)) == [1024, 409, 67]
    assert list(piece_lengths(1010, 2048, 0.02)) == [1010]


def test_packing_round_trips_token_ids_with_little_padding(spark, definition):
    rows = [
        *enumerate(generate_text(seed, seed * 7 % 300) for seed in range(200)),
        (900, None),
        (901, ""),
    ]
    rows += [(None, "unnamed"), (903, generate_text("long", 40_000))]
    docs = with_clashing_columns(documents(spark, rows), "start", "offset")
    pieces_df = pack_documents(docs, definition, end_id=1, capacity=512).cache()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=50256, capacity=512).collect()
    }
    reconstructed_ids = defaultdict(list)
    token_counts = Counter()
    for piece in pieces_df.orderBy("start").collect():
        token_ids = unpack_token_ids(sequences[piece.sequence_id].token_ids)[
            piece.offset :
        ][: piece.length]
        assert piece.start == len(
            reconstructed_ids[piece.doc_id, piece.doc_tokens]
        ) and token_ids == unpack_token_ids(piece.token_ids)
        reconstructed_ids[piece.doc_id, piece.doc_tokens] += token_ids
        token_counts[piece.sequence_id] += piece.length

    tokenizer = Tokenizer.from_str(definition)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    assert reconstructed_ids == {
        (doc_id, len(ids)): ids for doc_id, ids in expected.items()
    }
    for sequence_id, row in sequences.items():
        assert row.n_tokens == token_counts[sequence_id] <= 512
        assert unpack_token_ids(row.token_ids)[row.n_tokens :] == [50256] * (
            512 - row.n_tokens
        )
    assert token_counts.total() >= 0.98 * 512 * len(sequences)


def test_packing_edge_case_rows_is_order_independent_and_avoids_shuffle(
    spark, definition
):
    forward_df, reversed_df = (
        pack_documents(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1),
            definition,
            end_id=1,
        )
        for rows in (make_edge_case_rows(), make_edge_case_rows()[::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(
        reversed_df
    ) and forward_df.filter("start = 0").count() == len(make_edge_case_rows())
    assert "Exchange" not in get_physical_plan(forward_df)
    assert pack_documents(documents(spark, []), definition, end_id=1).isEmpty()
