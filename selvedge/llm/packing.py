"""Packing tokenised documents into training sequences with the Harmonic algorithm (Lee and Lee, 1985).

A piece of more than capacity / (k + 1) and at most capacity / k tokens belongs to class k, and a sequence of that
class holds exactly k pieces. No piece's place depends on the lengths of the others, so every task packs its own
documents and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    struct,
)

from selvedge.llm.batches import arrow_type
from selvedge.llm.tokens import TextEncoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    A document is its ids followed by ``end_id``, and each of these lies in exactly one piece. A null or empty text
    is the end id alone, a long text fills whole sequences first, and rows with a null or repeated id are packed like
    any other. Other columns are ignored.

    Args:
        docs: Documents with an integer ``doc_id`` and a ``text``.
        tokenizer: The JSON definition of a tokenizer, as from ``read_tokenizer``.
        end_id: The id that closes each document.
        capacity: The most tokens in a sequence.
        max_padding: See ``piece_lengths``. Less padding means more cuts.

    Returns:
        ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``doc_tokens``, ``token_ids``
        (little-endian unsigned 32-bit integers), ``sequence_id`` (unique, but not consecutive) and ``offset``.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative."
        )
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    row_type = arrow_type(_PIECES_SCHEMA)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(definition.value)
        closing = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.concatenate([text_ids, closing])
                start = 0
                for length in piece_lengths(len(ids), capacity, max_padding):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )
                    start += length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _assign_sequence_offsets(
            pack_harmonic_bins(cut(batches), capacity),
            first_id=TaskContext.get().partitionId() << 32,
        )
        while some := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(some, row_type))

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    # In a fixed order, a task that is run again makes the same sequences.
    ordered = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text
    ).sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """One row per sequence: its ``token_ids`` padded to ``capacity``, ``n_tokens``, and each piece's id and offset."""
    ordered = array_sort(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        ordered, F.sum("length").alias("n_tokens")
    )
    joined = aggregate(
        "pieces.token_ids", lit(b""), lambda ids, more: concat(ids, more)
    )
    padded = rpad(joined, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
        "token_ids"
    )
    places = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", padded, "n_tokens", *places)


def piece_lengths(tokens: int, capacity: int, max_padding: float) -> Iterator[int]:
    """Cut a document so that its pieces nearly fill the slots of their classes.

    What is left stays whole if it would leave at most ``max_padding`` times the document's length unused in its
    slot. Otherwise a piece is cut off that fills the next smaller slot exactly.
    """
    rest = tokens
    while rest:
        per_bin = capacity // rest
        stays_whole = per_bin > 0 and capacity // per_bin - rest <= max_padding * tokens
        length = rest if stays_whole else capacity // (per_bin + 1)
        yield length
        rest -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill one open bin per class. Those still open at the end are merged, longest piece first."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        per_bin = capacity // piece.length
        open_bins[per_bin].append(piece)
        if len(open_bins[per_bin]) == per_bin:
            yield open_bins.pop(per_bin)
    waiting = sorted(
        (piece for held in open_bins.values() for piece in held),
        key=lambda piece: -piece.length,
    )
    while waiting:
        room, merged, passed_over = capacity, [], []
        for piece in waiting:
            if piece.length <= room:
                merged.append(piece)
                room -= piece.length
            else:
                passed_over.append(piece)
        yield merged
        waiting = passed_over


def _assign_sequence_offsets(
    bins: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(bins, first_id):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
