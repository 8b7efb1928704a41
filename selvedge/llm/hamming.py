"""Link 64-bit fingerprints within a small Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints are within distance d if and only if some value is within floor(d / 2) of one and ceil(d / 2) of the
other. Each fingerprint therefore emits all its variants within half the distance, the variants are shuffled, and
fingerprints whose variants collide are linked. The number of distinct fingerprints sharing a variant is bounded by the
size of the Hamming ball, however large a cluster of near-duplicates is.

A ball of radius two has 2,081 variants, too many to shuffle as individual rows. Variants are instead partitioned by a
linear hash, the XOR of their bit slices, which maps a ball to a few dozen buckets. Each fingerprint is shuffled as one
row per bucket and expanded into its variants after the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, explode, lit, shiftrightunsigned

from selvedge.llm.batches import concatenated_ranges

_MAX_DISTANCE = 6
_VARIANTS_PER_BUCKET = 1 << 22
_MIN_BUCKET_BITS = 10
_FINGERPRINTS_PER_BATCH = 2048


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``left``, ``right``) between the distinct values of the ``fingerprint`` column.

    The endpoints of each edge differ in at most ``max_distance`` bits, and any two values within that distance are
    connected by a path. Values that collide on a variant are linked to a single hub rather than pairwise.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {_MAX_DISTANCE}.")
    outer_radius = (max_distance + 1) // 2
    variant_count = fingerprints.count() * sum(
        math.comb(64, flips) for flips in range(outer_radius + 1)
    )
    bucket_bits = max(
        _MIN_BUCKET_BITS, (variant_count // _VARIANTS_PER_BUCKET).bit_length()
    )
    inner = _HammingBall(max_distance // 2, bucket_bits)
    outer = _HammingBall(outer_radius, bucket_bits)

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        values = np.sort(bucket["fingerprint"].to_numpy())
        offsets = _xor_fold(values, bucket_bits) ^ bucket["bucket"][0].as_py()
        hubs, members = _find_collisions(values, offsets, inner, outer)
        return pa.table({"left": values[hubs], "right": values[members]})

    base_buckets = fingerprints.select(
        "fingerprint", _xor_fold_column("fingerprint", bucket_bits).alias("home")
    )
    exploded = base_buckets.withColumn("offset", explode(lit(np.unique(outer.offsets))))
    bucketed = exploded.select(
        "fingerprint", col("home").bitwiseXOR(col("offset")).alias("bucket")
    )
    pairs = (
        bucketed.groupBy("bucket")
        .applyInArrow(find_bucket_edges, "left long, right long")
        .distinct()
    )
    return pairs.filter(bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance)


class _HammingBall:
    """All masks that flip at most ``radius`` bits, sorted by the XOR offset they apply to a value's bucket."""

    def __init__(self, radius: int, bucket_bits: int):
        bit_combinations = (
            bits
            for flips in range(radius + 1)
            for bits in combinations(range(64), flips)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        ).view(np.int64)
        self.masks = masks[np.argsort(_xor_fold(masks, bucket_bits))]
        self.offsets = _xor_fold(self.masks, bucket_bits)

    def variants(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's variants in the bucket at its offset, and the index of each variant's source value."""
        starts = np.searchsorted(self.offsets, offsets)
        counts = np.searchsorted(self.offsets, offsets, "right") - starts
        variants = (
            np.repeat(values, counts) ^ self.masks[concatenated_ranges(starts, counts)]
        )
        return variants, np.repeat(np.arange(len(values)), counts)


def _find_collisions(
    values: np.ndarray, offsets: np.ndarray, inner: _HammingBall, outer: _HammingBall
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking each variant's hub (smallest value with it in its inner ball) to larger matches."""
    inner_variants, source_indices = inner.variants(values, offsets)
    midpoints, first_indices = np.unique(inner_variants, return_index=True)
    pairs = []
    batch_size = max(_FINGERPRINTS_PER_BATCH, len(midpoints) // 4)
    for start in range(0, len(values), batch_size):
        outer_variants, members = outer.variants(
            values[start : start + batch_size], offsets[start : start + batch_size]
        )
        match_indices = pc.index_in(outer_variants, pa.array(midpoints))
        hubs = source_indices[first_indices[match_indices.drop_null().to_numpy()]]
        members = (
            start + members[match_indices.is_valid().to_numpy(zero_copy_only=False)]
        )
        pairs.append(np.unique((hubs * len(values) + members)[hubs < members]))
    return np.divmod(np.concatenate(pairs), len(values))


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    slices = (values.view(np.uint64) >> shift for shift in range(0, 64, bits))
    return reduce(np.bitwise_xor, slices).view(np.int64) & ((1 << bits) - 1)


def _xor_fold_column(col_name: str, bits: int) -> Column:
    slices = (shiftrightunsigned(col_name, shift) for shift in range(0, 64, bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), slices).bitwiseAND(
        (1 << bits) - 1
    )
