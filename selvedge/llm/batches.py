"""Working on Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def make_batch_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function from a function of Arrow arrays."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    # The mark keeps the optimizer from copying the call into a filter, which would do the work twice.
    return arrow_udf(on_batch, returns).asNondeterministic()


def make_text_udf(
    function: Callable[..., object], returns: str
) -> Callable[..., Column]:
    """A column function that calls ``function`` with the bytes of each text, and then any further values."""
    result_type = arrow_type(returns)

    def apply(texts: pa.Array, *others: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    function,
                    iter_utf8_bytes(texts),
                    *(other.to_pylist() for other in others),
                )
            ),
            result_type,
        )

    return make_batch_udf(apply, returns)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text as bytes, empty for null. On bytes, ``split``, ``strip`` and ``lower`` only know ASCII."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Consecutive ranges of a batch, each of which exceeds ``max_bytes`` by one text at most."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, firsts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return [
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    ]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, in one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def cumulative_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
