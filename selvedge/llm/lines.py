"""Cross-document line deduplication using a sharded minimal perfect hash index.

The distinct lines of a corpus are counted once, keyed by their 128-bit hash, and stored in shards. Within a shard, a
minimal perfect hash function maps each line to its slot in a fingerprint array and a count array, using under six
bytes per line. Documents then look up their lines in these arrays. Individual lines are never joined or shuffled as
text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from selvedge.llm.batches import (
    arrow_type,
    make_batch_udf,
    make_text_udf,
    iter_utf8_bytes,
)
from selvedge.llm.bits import BitVector
from selvedge.llm.frames import (
    broadcast_if_small,
    broadcast_limit,
    row_key,
    with_struct_fields,
    join_by_row_key,
)
from selvedge.llm.perfect_hash import PerfectHash
from selvedge.session import get_shuffle_partitions
from selvedge.sources.scratch import materialize

_SHARD_SCHEMA = (
    "shard long, probes long, size long, level_sizes array<long>, bits binary, fingerprints binary, counts binary, "
    "keepers binary"
)
_RESULT_SCHEMA = "kept_text string, n_lines long, n_dropped long"
_MIN_DOC_ID = -(1 << 63)


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    Text is split on line feeds, and lines are compared after stripping ASCII whitespace and lower-casing A to Z. A
    line of at least ``min_chars`` code points that occurs in at least ``min_documents`` rows is kept only in those
    with the highest ``doc_id``, which retain every occurrence. Null IDs sort lowest, and duplicate rows are counted
    separately. Null or empty text counts as one empty line. Text is never truncated.
    """
    return LineIndex.build(docs, min_chars, min_documents).apply(docs)


@dataclass(frozen=True)
class LineIndex:
    """Per-line document frequencies for a corpus, materialized as a table with one row per shard."""

    shards: DataFrame
    shard_count: int
    shard_lines: int
    min_chars: int
    min_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = 20,
        min_documents: int = 3,
        shard_lines: int = 500_000,
    ) -> LineIndex:
        """Index distinct lines of at least ``min_chars`` code points, with up to about ``shard_lines`` per shard."""
        lines = docs.select(
            _doc_id_or_min().alias("holder"),
            _line_hashes_column(min_chars).alias("lines"),
        )
        hashes = array_distinct(transform("lines", lambda line: line["hash"]))
        doc_hashes = lines.select("holder", explode(hashes).alias("hash"))
        line_counts = materialize(
            doc_hashes.groupBy("hash").agg(
                count("*").alias("count"), F.max("holder").alias("keeper")
            )
        )
        shard_count = max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(line_counts.count() / shard_lines),
        )
        schema = pa.schema(arrow_type(_SHARD_SCHEMA))

        def pack_shard(shard_rows: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [_Shard.pack(shard_rows, min_documents)], schema
            )

        by_shard = line_counts.withColumn("shard", _shard_column(shard_count)).groupBy(
            "shard"
        )
        return cls(
            materialize(by_shard.applyInArrow(pack_shard, _SHARD_SCHEMA)),
            shard_count,
            shard_lines,
            min_chars,
            min_documents,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Drop the index's shared lines from ``docs``, which may differ from the indexed corpus.

        Unindexed lines have a false positive rate of 1 in 2^32. The index is broadcast if it fits the broadcast
        limit; otherwise the line hashes are shuffled to their shards. Both strategies give the same result.
        """
        index_bytes = self.shards.agg(F.sum("size")).first()[0] or 0
        return (
            self._probe_in_place(docs)
            if index_bytes <= broadcast_limit(docs.sparkSession)
            else self._probe_at_shards(docs)
        )

    def _probe_in_place(self, docs: DataFrame) -> DataFrame:
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            self.shards.toArrow().to_pylist()
        )
        shard_count = self.shard_count
        min_chars = self.min_chars
        min_documents = self.min_documents
        result_type = arrow_type(_RESULT_SCHEMA)
        shard_cache: dict[int, _Shard] = {}

        def deduplicate_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
            if not shard_cache:
                shard_cache.update(
                    {
                        row["shard"]: _Shard(row, min_documents)
                        for row in broadcast_shards.value
                    }
                )
            lines_by_doc = _hash_lines(texts, min_chars)
            lines = lines_by_doc.flatten()
            row_indices = lines_by_doc.value_parent_indices().to_numpy()
            keys = _hashes_to_keys(lines.field("hash"))
            line_doc_ids = doc_ids.to_numpy()[row_indices]
            shard_ids = _shard_numbers(keys, shard_count)
            drop_mask = np.zeros(len(keys), bool)
            for shard_id in shard_cache.keys() & np.unique(shard_ids).tolist():
                indices = np.flatnonzero(shard_ids == shard_id)
                drop_mask[indices] = shard_cache[shard_id].loses(
                    keys[indices], line_doc_ids[indices]
                )
            split_points = np.searchsorted(
                row_indices[drop_mask], np.arange(1, len(texts))
            )
            dropped_by_doc = np.split(
                lines.field("number").to_numpy()[drop_mask], split_points
            )
            return pa.array(
                list(map(_remove_lines, iter_utf8_bytes(texts), dropped_by_doc)),
                result_type,
            )

        return with_struct_fields(
            docs,
            make_batch_udf(deduplicate_batch, _RESULT_SCHEMA)("text", _doc_id_or_min()),
        )

    def _probe_at_shards(self, docs: DataFrame) -> DataFrame:
        min_documents = self.min_documents
        # Very common lines cause skew, so replicate hot shards and salt their probes across the replicas.
        shards = self.shards.withColumn(
            "copies", ceil(col("probes") / (2 * self.shard_lines))
        )
        replicas = shards.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        hot_shards = broadcast_if_small(
            shards.filter("copies > 1").select("shard", "copies"), row_bytes=32
        )
        lines = docs.select(
            row_key().alias("key"),
            _doc_id_or_min().alias("holder"),
            inline(_line_hashes_column(self.min_chars)),
        )
        probes = lines.withColumn("shard", _shard_column(self.shard_count)).join(
            hot_shards, "shard", "left"
        )
        probes = probes.withColumn(
            "copy", pmod(xxhash64("key", "number"), coalesce("copies", lit(1)))
        )

        def find_duplicate_lines(
            probe_rows: pa.Table, shard_rows: pa.Table
        ) -> pa.Table:
            drop_mask = np.zeros(len(probe_rows), bool)
            if len(probe_rows) and len(shard_rows):
                shard = _Shard(shard_rows.to_pylist()[0], min_documents)
                drop_mask = shard.loses(
                    _hashes_to_keys(probe_rows["hash"].combine_chunks()),
                    probe_rows["holder"].to_numpy(),
                )
            return probe_rows.select(["key", "number"]).filter(drop_mask)

        cogrouped = probes.groupBy("shard", "copy").cogroup(
            replicas.groupBy("shard", "copy")
        )
        duplicate_lines = cogrouped.applyInArrow(
            find_duplicate_lines, probes.select("key", "number").schema
        )
        dropped_by_doc = duplicate_lines.groupBy("key").agg(
            collect_set("number").alias("numbers")
        )
        remove_lines_udf = make_text_udf(
            lambda text, numbers: _remove_lines(text, numbers or ()), _RESULT_SCHEMA
        )
        return join_by_row_key(
            docs,
            dropped_by_doc,
            lambda matched: remove_lines_udf("text", matched["numbers"]),
        )


class _Shard:
    """Lookup arrays for one shard. Counts saturate, and the retaining document's ID is stored only for shared lines."""

    def __init__(self, row: Mapping, min_documents: int):
        self._function = PerfectHash(row["level_sizes"], BitVector(row["bits"]))
        self._fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
        self._shared = BitVector.of(
            np.frombuffer(row["counts"], np.min_scalar_type(min_documents))
            >= min_documents
        )
        self._keepers = np.frombuffer(row["keepers"], np.int64)

    @staticmethod
    def pack(lines: pa.Table, min_documents: int) -> dict:
        keys = _hashes_to_keys(lines["hash"].combine_chunks())
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        counts = lines["count"].to_numpy()[slot_order]
        count_dtype = np.min_scalar_type(min_documents)
        buffers = {
            "bits": perfect_hash.bits.packed,
            "fingerprints": _fingerprints(keys[slot_order]).tobytes(),
            "counts": np.minimum(counts, np.iinfo(count_dtype).max)
            .astype(count_dtype)
            .tobytes(),
            "keepers": lines["keeper"]
            .to_numpy()[slot_order][counts >= min_documents]
            .tobytes(),
        }
        stats = {"probes": int(counts.sum()), "size": sum(map(len, buffers.values()))}
        return {
            "shard": lines["shard"][0].as_py(),
            "level_sizes": perfect_hash.level_sizes,
            **stats,
            **buffers,
        }

    def loses(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the lines to drop: shared lines that are retained by a different document."""
        slots = self._function.slots(keys)
        drop_mask = (
            (slots >= 0)
            & (self._fingerprints[slots] == _fingerprints(keys))
            & self._shared.at(slots)
        )
        drop_mask[drop_mask] = (
            self._keepers[self._shared.rank(slots[drop_mask])] != doc_ids[drop_mask]
        )
        return drop_mask


def _doc_id_or_min() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MIN_DOC_ID))


def _line_hashes_column(min_chars: int) -> Column:
    return make_batch_udf(
        lambda texts: _hash_lines(texts, min_chars),
        "array<struct<number:int,hash:binary>>",
    )("text")


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.ListArray:
    """Return, for each text, the line number and hash of every line with at least ``min_chars`` code points."""
    line_numbers, hashes, offsets = [], [], [0]
    for text in iter_utf8_bytes(texts):
        for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A UTF-8 code point is at most four bytes, so only short lines need decoding.
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_128_digest(line))
        offsets.append(len(line_numbers))
    fields = [pa.array(line_numbers, pa.int32()), pa.array(hashes, pa.binary())]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["number", "hash"])
    )


def _hashes_to_keys(hashes: pa.Array) -> np.ndarray:
    packed = hashes.cast(pa.binary(16))
    return np.frombuffer(
        packed.buffers()[1], np.int64, 2 * len(packed), 16 * packed.offset
    ).reshape(-1, 2)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype(np.uint32)


def _shard_column(shard_count: int) -> Column:
    """Compute a line's shard ID from the first four bytes of its hash."""
    return conv(F.hex(substring("hash", 1, 4)), 16, 10).cast("long") % shard_count


def _shard_numbers(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return keys.view(">u4")[:, 0] % shard_count


def _remove_lines(text: bytes, numbers: Iterable[int]) -> tuple[bytes, int, int]:
    lines, to_drop = text.split(b"\n"), set(numbers)
    kept_text = (
        b"\n".join(
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        )
        if to_drop
        else text
    )
    return kept_text, len(lines), len(to_drop)
