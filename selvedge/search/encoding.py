"""Text embedding with a caller-supplied encoder.

An encoder is any function that maps a list of texts to one vector per text, all of the same dimension. Callers
pass a loader that returns the encoder, so it is initialized on the executors once per task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from selvedge.session import pickle_module_by_value

pickle_module_by_value(__name__)

Encoder = Callable[[Sequence[str]], ArrayLike]
EncoderLoader = Callable[[], Encoder]


def load_hashing_encoder(dimensions: int = 128) -> Encoder:
    """Return the default offline encoder, which applies signed feature hashing to token counts.

    Vectors are L2-normalized. Text with no tokens produces a zero vector.
    """
    token_pattern = re.compile(r"[^\W_]+")

    def encode_text(text: str) -> np.ndarray:
        checksums = np.array(
            [
                zlib.crc32(token.encode())
                for token in token_pattern.findall(text.lower())
            ],
            np.uint64,
        )
        # Similar tokens have correlated checksums, so multiply by a large odd constant to mix the bits.
        hashes = (checksums * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(
            np.int64
        )
        vector = np.bincount(
            (hashes >> 1) % dimensions, 1.0 - 2 * (hashes & 1), dimensions
        )
        return vector / (np.linalg.norm(vector) or 1.0)

    return lambda texts: [encode_text(text) for text in texts]


def load_trigram_encoder(dimensions: int = 512) -> Encoder:
    """Return a typo-tolerant offline encoder that counts hashed character trigrams of the lowercased text."""

    def encode_text(text: str) -> np.ndarray:
        buckets = [
            zlib.crc32(text[start : start + 3].encode()) % dimensions
            for start in range(len(text) - 2)
        ]
        return np.bincount(np.array(buckets, np.int64), minlength=dimensions)

    return lambda texts: [encode_text(text.lower()) for text in texts]


def embed(text: Column | str, load_encoder: EncoderLoader) -> Column:
    """Embed a text column. Null inputs return null and are never passed to the encoder."""

    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for texts in batches:
            yield _embed_batch(texts, encode)

    # Mark the UDF as non-deterministic so the optimizer does not duplicate encoder calls.
    return arrow_udf(embed_batches, "array<float>").asNondeterministic()(text)


def _embed_batch(texts: pa.Array, encode: Encoder) -> pa.Array:
    non_null_texts = texts.drop_null().to_pylist()
    vectors = np.asarray(
        encode(non_null_texts) if non_null_texts else np.empty((0, 0)), np.float32
    )
    if (
        vectors.ndim != 2
        or len(vectors) != len(non_null_texts)
        or not np.isfinite(vectors).all()
    ):
        raise ValueError(
            "An encoder must return one finite vector per text, all of one length."
        )
    lengths = texts.is_valid().to_numpy(zero_copy_only=False) * vectors.shape[1]
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, vectors.ravel(), mask=texts.is_null())
