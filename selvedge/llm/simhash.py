"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct

from selvedge.llm.batches import make_text_udf
from selvedge.llm.components import connected_components
from selvedge.llm.frames import row_key, unused_column_name
from selvedge.llm.hamming import find_hamming_edges
from selvedge.operators.skew import lookup_join
from selvedge.sources.scratch import materialize

_SEED = 42
_BYTE_OFFSETS = 256 * np.arange(8)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id``
    is the minimum id in the connected component. Null and blank texts have fingerprint zero and are matched like any
    other. Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Texts are
    never truncated, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = lookup_join(
        fingerprints, _find_canonical_keys(fingerprints, max_distance), ["fingerprint"]
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the ``near_duplicate_groups``, preserving all columns."""
    canonical = (
        _find_canonical_keys(_compute_fingerprints(docs, shingle_words), max_distance)
        .select("leader")
        .distinct()
    )
    key_col = unused_column_name(docs)
    # Cast to the exact type of the materialized keys so the join can reuse the window's shuffle.
    keyed = docs.withColumn(
        key_col, row_key().cast(canonical.schema["leader"].dataType)
    )
    row_num_col = unused_column_name(keyed)
    ranked = keyed.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        ranked.filter(col(row_num_col) == 1)
        .join(canonical.toDF(key_col), key_col)
        .drop(key_col, row_num_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bitwise strict majority vote over the XXH64 hashes of the lower-cased shingles.

    Duplicate shingles each count. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    # A histogram of values at each of the eight byte positions is faster than counting 64 bits individually.
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash_udf = make_text_udf(lambda text: fingerprint(text, shingle_words), "long")
    return materialize(
        docs.select(row_key().alias("key"), simhash_udf("text").alias("fingerprint"))
    )


def _find_canonical_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to its component's canonical document key, deduplicating before building edges."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_hamming_edges(deduped, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root = deduped.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_root = materialize(with_root)
    canonical = with_root.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    return materialize(
        lookup_join(with_root.drop("first"), canonical, ["root"]).drop("root")
    )
