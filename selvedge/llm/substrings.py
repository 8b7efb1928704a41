"""Exact substring deduplication: remove long word sequences that repeat in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content. A window's anchor
is its minimum word n-gram hash (its minimizer), and consecutive windows with the same anchor form a passage.
Identical windows have the same anchor, so a passage can only repeat within its anchor's shard, and cannot repeat at
all if that anchor is unique. Each shard indexes its passages and queries them against the index to find the
intervals whose matching statistics reach the window length.

A boilerplate phrase can cause skew by anchoring more passages than fit in a shard. These passages are searched
recursively as a separate corpus, with longer anchors that include the context around the phrase.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from selvedge.llm.batches import (
    concatenated_ranges,
    make_batch_udf,
    make_text_udf,
    cumulative_offsets,
    iter_utf8_bytes,
)
from selvedge.llm.fm_index import SEPARATOR, FMIndex
from selvedge.llm.frames import broadcast_limit, row_key, join_by_row_key
from selvedge.operators.skew import lookup_join
from selvedge.session import get_shuffle_partitions
from selvedge.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_PASSAGE_FIELDS = {
    "anchor": "long",
    "digest": "long",
    "start": "int",
    "words": "int",
    "recurs": "boolean",
}
_RESULT = "kept_text string, removed_spans array<struct<start:long,end:long>>, n_words long, n_removed long"
# Maximum fraction of a shard that the passages of a single anchor may occupy.
_MAX_ANCHOR_SHARE = 1 / 16
_WANTED_PASSAGE_BYTES = 128


def drop_repeated_spans(
    docs: DataFrame, window: int = 35, shard_words: int = 500_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Duplicates are detected on the original input and all occurrences are removed. Words are split on ASCII whitespace
    and compared without normalisation. Adds ``kept_text``, ``removed_spans`` (zero-based, end-exclusive word ranges),
    ``n_words`` and ``n_removed``. A span's trailing whitespace is removed with it; all other whitespace is preserved.
    Null text is treated as empty, duplicate rows count as repeats, and texts are never truncated. ``shard_words``
    bounds the memory used per index and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    repeats = _find_repeated_spans(docs, window, max(1, window // 4), shard_words)
    spans = repeats.groupBy("key").agg(
        collect_set(array("first", "end")).alias("spans")
    )
    return join_by_row_key(
        docs,
        spans,
        lambda matched: make_text_udf(_remove_spans, _RESULT)("text", matched["spans"]),
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return word ranges (``first`` to ``end``, per document ``key``) that together cover all repeated windows."""
    passages = _find_candidate_passages(docs, window, anchor_words)
    # Index each distinct passage only once, flagging those that have duplicates.
    first_location = F.min(struct("key", "start", "words"))
    grouped = passages.groupBy("anchor", "digest").agg(
        (count("*") > 1).alias("doubled"), first_location.alias("first")
    )
    deduped = materialize(grouped.select("anchor", "digest", "doubled", "first.*"))
    max_passages = max(1, int(_MAX_ANCHOR_SHARE * shard_words / (2 * window)))
    over_limit = (
        deduped.groupBy("anchor")
        .agg(count("*").alias("variety"))
        .filter(col("variety") > max_passages)
    )
    # If an anchor spans a whole window, its passages differ only in length, so there are few of them.
    if anchor_words == window or (skewed_anchors := materialize(over_limit)).isEmpty():
        intervals = _search_shards(deduped, docs, window, shard_words)
    else:
        flagged = materialize(lookup_join(deduped, skewed_anchors, ["anchor"], "left"))
        next_anchor_words = (
            window - anchor_words if 2 * anchor_words < window else window
        )
        intervals = _search_shards(
            flagged.filter("variety IS NULL").drop("variety"), docs, window, shard_words
        ).union(
            _search_skewed_anchors(
                flagged.filter("variety IS NOT NULL").drop("variety"),
                docs,
                window,
                next_anchor_words,
                shard_words,
            )
        )
    # Downstream steps do not need this join's partitioning, so AQE can split partitions skewed by duplicate passages.
    matched = passages.join(intervals, ["anchor", "digest"])
    return matched.select(
        "key", *((col("start") + col(bound)).alias(bound) for bound in ("first", "end"))
    )


def _search_shards(
    passages: DataFrame, docs: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find each distinct passage's repeated interval, if any, using the index of its anchor's shard."""
    total_words = passages.agg(F.sum("words")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_words / shard_words)
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeated_intervals(shard, window)

    shard = pmod(xxhash64("anchor"), lit(n_shards)).cast("int").alias("shard")
    with_words = _join_document_words(_group_by_document(passages), docs)
    sharded = with_words.select(
        shard, "anchor", "digest", "doubled", _passage_text().alias("text")
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        search_shard, "anchor long, digest long, first int, end int"
    )


def _search_skewed_anchors(
    passages: DataFrame,
    docs: DataFrame,
    window: int,
    anchor_words: int,
    shard_words: int,
) -> DataFrame:
    """Find repeated intervals for skewed anchors by recursing with longer anchors, one document per distinct passage."""
    by_doc = _group_by_document(passages)
    if passages.count() * _WANTED_PASSAGE_BYTES <= broadcast_limit(docs.sparkSession):
        by_doc = broadcast(by_doc)
    passage_docs = _join_document_words(by_doc, docs).select(
        struct("anchor", "digest").alias("doc_id"), _passage_text().alias("text")
    )
    repeats = _find_repeated_spans(
        materialize(passage_docs), window, anchor_words, shard_words
    )
    exact_duplicates = passages.filter("doubled").select(
        "anchor", "digest", lit(0), "words"
    )
    spans = repeats.select("key.doc_id.*", "first", "end").union(exact_duplicates)
    return spans.groupBy("anchor", "digest").agg(
        F.min("first").alias("first"), F.max("end").alias("end")
    )


def _find_candidate_passages(
    docs: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the location (``key``, ``start``, ``words``), ``anchor`` and ``digest`` of passages whose anchor repeats."""

    def split_batch(texts: pa.Array) -> pa.Array:
        per_document = [
            _split_passages(text.split(), window, anchor_words)
            for text in iter_utf8_bytes(texts)
        ]
        fields = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*per_document))), list(_PASSAGE_FIELDS)
        )
        offsets = cumulative_offsets([len(anchors) for anchors, *_ in per_document])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), fields)

    schema = "array<struct<" + ",".join(map(":".join, _PASSAGE_FIELDS.items())) + ">>"
    passages = materialize(
        docs.select(
            row_key().alias("key"), inline(make_batch_udf(split_batch, schema)("text"))
        )
    )
    anchor_counts = passages.groupBy("anchor").agg(
        F.sum(when(col("recurs"), 2).otherwise(1)).alias("sightings")
    )
    repeated_anchors = materialize(
        anchor_counts.filter("sightings > 1").select("anchor")
    )
    return materialize(
        lookup_join(passages.drop("recurs"), repeated_anchors, ["anchor"])
    )


def _split_passages(
    words: list[bytes], window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Split a document into passages, returning one array per passage field.

    A passage contains at most ``window`` windows, so all of them overlap.
    """
    if len(words) < window:
        return tuple(
            np.zeros(0, dtype)
            for dtype in (np.int64, np.int64, np.int32, np.int32, bool)
        )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)
    # Build n-gram hashes by doubling n until it reaches the anchor length.
    ngrams, width = hashes, 1
    while width < anchor_words:
        step = min(width, anchor_words - width)
        ngrams = (ngrams ^ ngrams >> 29)[:-step] * 0x2545F4914F6CDD1D + ngrams[step:]
        width = width + step
    minimizers = ngrams
    while width < window:
        step = min(len(ngrams) - len(minimizers) + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    positions = np.arange(len(minimizers))
    is_new_anchor = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    starts = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_new_anchor)) % window == 0
    )
    ends = np.append(starts[1:], len(minimizers)) + window - 1
    digests = [
        xxhash.xxh3_64_intdigest(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    anchors = minimizers[starts]
    sorted_ngrams = np.sort(ngrams)
    # A passage can contain an internal repeat if its anchor occurs more than once.
    is_repeated = (
        sorted_ngrams.searchsorted(anchors, "right")
        - sorted_ngrams.searchsorted(anchors)
        > 1
    )
    locations = starts.astype(np.int32), (ends - starts).astype(np.int32)
    return anchors, np.array(digests, np.uint64).view(np.int64), *locations, is_repeated


def _group_by_document(passages: DataFrame) -> DataFrame:
    fields = [column for column in passages.columns if column != "key"]
    return passages.groupBy("key").agg(collect_list(struct(*fields)).alias("passages"))


def _join_document_words(passages_by_doc: DataFrame, docs: DataFrame) -> DataFrame:
    """Explode ``passages`` to one row per passage, joined with its document's words as ``all_words``."""
    joined = (
        docs.select("doc_id", "text")
        .join(passages_by_doc, row_key() == col("key"))
        .dropDuplicates(["key"])
    )
    with_words = joined.select(
        "key", "passages", regexp_extract_all("text", lit(_WORD), 0).alias("all_words")
    )
    return with_words.select("key", "all_words", inline("passages"))


def _passage_text() -> Column:
    """Return a passage's words joined by spaces."""
    return array_join(F.slice("all_words", col("start") + 1, col("words")), " ")


def _find_repeated_intervals(shard: pa.Table, window: int) -> pa.Table:
    """Return the word range from the first repeated window to the end of the last, for each passage that has one."""
    words = pc.split_pattern(shard["text"].combine_chunks(), " ")
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    symbols = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1,
        np.cumsum(sizes),
        SEPARATOR,
    )
    index = FMIndex(symbols, np.repeat(shard["doubled"].to_numpy(), sizes + 1))
    offsets = cumulative_offsets(sizes + 1)[:-1]
    # A passage's suffix match resolves every window within that match. Query the rest from their own end positions.
    suffix_lengths = index.matching_statistics(symbols, offsets + sizes)
    n_pending = sizes - np.maximum(suffix_lengths, window)
    pending_ids = np.repeat(np.arange(len(sizes)), n_pending)
    pending_ends = concatenated_ranges(window, n_pending)
    lengths = np.concatenate(
        [
            suffix_lengths,
            index.matching_statistics(symbols, offsets[pending_ids] + pending_ends),
        ]
    )
    passage_ids = np.concatenate([np.arange(len(sizes)), pending_ids])
    ends = np.concatenate([sizes, pending_ends])
    is_repeated = lengths >= window
    first, end = sizes.copy(), np.zeros_like(sizes)
    np.minimum.at(first, passage_ids[is_repeated], (ends - lengths)[is_repeated])
    np.maximum.at(end, passage_ids[is_repeated], ends[is_repeated])
    bounds = {"first": first.astype(np.int32), "end": end.astype(np.int32)}
    return pa.table(
        {"anchor": shard["anchor"], "digest": shard["digest"], **bounds}
    ).filter(end > 0)


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]], int, int]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [
        0,
        *(word_starts[word_index] for span in merged for word_index in span),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        kept_text,
        merged,
        len(word_starts) - 1,
        sum(end - start for start, end in merged),
    )
