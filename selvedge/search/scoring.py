"""Scoring one block of queries against one block of entries, inside a task.

Both blocks have the columns ``id`` and ``vector``. A vector is either dense, a list of numbers, or sparse,
a list of ``(term, weight)`` structs. No vector may be all zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from selvedge.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Scores are compared and reported to six places.
_SCALE = 1e6
# Scores held at a time; small enough to stay in the processor's cache.
_SCORES_PER_STRIP = 1 << 17
# A term that this share of a block's pairs have in common costs less in a matrix product than in a posting list.
_COMMON_SHARE = 1 / 128
# The most numbers that either side's matrix of common terms may hold.
_MATRIX_SIZE = 1 << 22


def find_top_k_matches(
    queries: pa.Table, entries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Each query's ``k`` best entries by cosine, ties to the smaller id, and none below its ``floor``, if any."""
    if not (len(queries) and len(entries)):
        return
    entries = entries.sort_by("id")
    count, k = len(entries), min(k, len(entries))
    is_sparse = pa.types.is_struct(entries["vector"].type.value_type)
    strips = (_sparse_cosines if is_sparse else _dense_cosines)(
        queries["vector"], entries["vector"]
    )
    best = [_top_k_packed(cosines, k) for cosines in strips]
    scores, preferences = np.divmod(np.concatenate(best).ravel(), count)
    hits = pa.record_batch(
        {
            "query_id": queries["id"]
            .take(np.repeat(np.arange(len(queries)), k))
            .combine_chunks(),
            "rank": np.tile(np.arange(1, k + 1, dtype=np.int32), len(queries)),
            "entry_id": entries["id"]
            .take(count - 1 - preferences.astype(np.int64))
            .combine_chunks(),
            "score": scores / _SCALE,
        }
    )
    if "floor" in queries.column_names:
        hits = hits.filter(scores / _SCALE >= np.repeat(queries["floor"].to_numpy(), k))
    yield hits


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_packed(cosines: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k`` best, from the best down. Works in place.

    The score and a preference for earlier columns are packed into one whole number, so that one selection
    applies both.
    """
    count = cosines.shape[1]
    cosines *= _SCALE
    cosines += 0.5
    packed = np.floor(cosines, out=cosines)
    packed *= count
    packed += np.arange(count - 1.0, -1, -1)
    packed.partition(count - k)
    return np.sort(packed[:, count - k :])[:, ::-1]


def _dense_cosines(
    queries: pa.ChunkedArray, entries: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    left = _normalize_rows(queries)
    right = np.ascontiguousarray(_normalize_rows(entries).T)
    for strip in _split_row_chunks(np.zeros(len(queries)), len(entries)):
        yield left[strip] @ right


def _sparse_cosines(
    queries: pa.ChunkedArray, entries: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """Multiplies the common terms as matrices, and adds up the posting lists of the others, a strip at a time."""
    owners, terms, weights = _to_coo(entries)
    askers, asked_terms, asked_weights = _to_coo(queries)
    entry_squares = np.bincount(owners, weights**2, len(entries))
    query_squares = np.bincount(askers, asked_weights**2, len(queries))
    numbered = pa.array(np.concatenate([terms, asked_terms])).dictionary_encode()
    terms, asked_terms = np.split(numbered.indices.to_numpy(), [len(terms)])
    holders = np.bincount(terms, minlength=len(numbered.dictionary))
    pairs = holders * np.bincount(asked_terms, minlength=len(holders))

    columns = _map_frequent_terms(pairs, len(queries), len(entries))
    left = _build_dense_matrix(
        askers, columns[asked_terms], asked_weights, (len(queries), columns.max() + 1)
    )
    right = _build_dense_matrix(
        owners, columns[terms], weights, (len(entries), columns.max() + 1)
    ).T

    lengths = np.where((pairs > 0) & (columns < 0), holders, 0)
    ends = lengths.cumsum()
    listed = np.flatnonzero(lengths[terms])
    listed = listed[np.argsort(terms[listed])]
    owners, weights = owners[listed], weights[listed]

    for strip in _split_row_chunks(
        np.bincount(askers, lengths[asked_terms], len(queries)), len(entries)
    ):
        own = slice(*np.searchsorted(askers, [strip.start, strip.stop]))
        sizes = lengths[asked_terms[own]]
        postings = np.repeat(
            ends[asked_terms[own]] - sizes.cumsum(), sizes
        ) + np.arange(sizes.sum())
        places = (
            np.repeat((askers[own] - strip.start) * len(entries), sizes)
            + owners[postings]
        )
        dots = left[strip] @ right
        np.add.at(
            dots.reshape(-1),
            places,
            weights[postings] * np.repeat(asked_weights[own], sizes),
        )
        squares = np.outer(query_squares[strip], entry_squares)
        yield np.divide(dots, np.sqrt(squares, out=squares), out=dots)


def _map_frequent_terms(pairs: np.ndarray, queries: int, entries: int) -> np.ndarray:
    """A matrix column for each of the terms that the most ``pairs`` share, and -1 for the others."""
    common = np.flatnonzero(pairs >= _COMMON_SHARE * queries * entries)
    common = common[np.argsort(-pairs[common])[: _MATRIX_SIZE // max(queries, entries)]]
    columns = np.full(len(pairs), -1)
    columns[common] = np.arange(len(common))
    return columns


def _build_dense_matrix(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix, placed = np.zeros(shape), columns >= 0
    np.add.at(matrix.reshape(-1), (rows * shape[1] + columns)[placed], weights[placed])
    return matrix


def _to_coo(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, term and weight of every item of sparse vectors."""
    items = pc.list_flatten(vectors)
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy())
    return (
        rows,
        pc.struct_field(items, "term").to_numpy(),
        pc.struct_field(items, "weight").to_numpy(),
    )


def _split_row_chunks(postings: np.ndarray, columns: int) -> Iterator[slice]:
    """Runs of rows of about equal size, where a row holds ``columns`` scores and its number of ``postings``."""
    numbers = (postings + columns).cumsum() // max(32 * columns, _SCORES_PER_STRIP)
    edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(postings)]
    return map(slice, edges, edges[1:])
