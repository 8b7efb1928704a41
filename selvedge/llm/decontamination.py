"""Detect benchmark contamination in documents, including copies with altered numbers, names or units.

Benchmark items and documents are converted to templates, and their sliding windows are joined on hashes. Windows that
match at the same offset form an alignment, which is accepted if the document fills the item's placeholders
consistently, i.e. item values map one-to-one to document values. Implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from selvedge.llm.frames import broadcast_if_small, row_key, join_by_row_key
from selvedge.llm.templates import (
    PLACEHOLDERS,
    text_variants,
    build_template,
    tokenise,
    lowercase_tokens,
)
from selvedge.sources.scratch import materialize


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_item_tokens: int = 4,
    min_passage_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add ``contaminated`` and ``n_items``, and the best match's ``item_id``, ``coverage`` and ``reparameterised``.

    Matching ignores whitespace and punctuation, detects all-uppercase and all-lowercase copies, and allows a multi-word
    name or number to replace a single-word one. Texts are never truncated. Null or empty texts are clean, as are all
    texts if the benchmark is empty; clean rows have a null ``item_id`` and coverage 0. Duplicate documents get
    identical results. Items are deduplicated by text, and coverage ties are broken by the lowest ``item_id``.

    A copy with altered values is identified by the item's literal (non-placeholder) tokens. It must contain at least
    half a window's worth of them, at any distance apart, or all of them if the item has fewer. An item with no
    literals, such as a row of numbers, only matches if its values are unchanged.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        benchmark: Items with an integer ``item_id`` and a ``text``.
        window: Window size in tokens. A shorter item is treated as a single window.
        min_item_tokens: Minimum item length. Shorter items, such as a bare "yes", are uninformative and ignored.
        min_passage_tokens: An item matches if a single alignment covers at least this many of its tokens.
        min_coverage: An item also matches if all alignments combined cover at least this fraction of its tokens.
        min_consistency: Minimum ratio of distinct values to distinct value pairs in an alignment's placeholders.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError("min_item_tokens must lie between 1 and the window's length.")
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = _tokenise_variants(items, "item_id", xxhash64("text").alias("text_hash"))
    items = items.withColumn("length", size("tokens")).filter(
        col("length") >= min_item_tokens
    )
    items = items.withColumn("width", least("length", lit(window)))
    widths = sorted(
        {window, *(row.width for row in items.select("width").distinct().collect())}
    )
    alignments = _build_alignments(
        _match_windows(docs, _build_item_windows(items, (window + 1) // 2), widths)
    )
    item_coverage = _compute_coverage(
        _select_match_evidence(alignments, min_consistency)
    )
    matches = item_coverage.filter(
        (col("passage") >= min_passage_tokens) | (col("coverage") >= min_coverage)
    )
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("best")
    doc_matches = matches.groupBy("key").agg(
        count_distinct("item.text_hash").alias("n_items"), best_match
    )

    def build_result(doc_match: Column) -> Column:
        return struct(
            doc_match.isNotNull().alias("contaminated"),
            coalesce(doc_match["n_items"], lit(0)).alias("n_items"),
            doc_match["best"]["item_id"].alias("item_id"),
            coalesce(doc_match["best"]["coverage"], lit(0.0)).alias("coverage"),
            coalesce(doc_match["best"]["reparameterised"], lit(False)).alias(
                "reparameterised"
            ),
        )

    return join_by_row_key(
        docs, broadcast_if_small(doc_matches, row_bytes=128), build_result
    )


def _tokenise_variants(texts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per text variant, with its index (``reading``) and ``tokens``."""
    variants = texts.select(
        *keep_cols, posexplode(text_variants(col("text"))).alias("reading", "wording")
    )
    return variants.withColumn("tokens", tokenise(col("wording"))).drop("wording")


def _build_item_windows(items: DataFrame, min_literals: int) -> DataFrame:
    """Build item windows with ``needed``, the literal count an altered copy must match (null if the item has none)."""
    # Names cannot be detected in a single-case copy, so also emit a fully lowercased version of each item.
    tokens = col("tokens")
    case_variants = explode(array(tokens, lowercase_tokens(tokens))).alias("tokens")
    item = struct("item_id", "text_hash", "length").alias("item")
    literal_count = size(
        F.filter(
            build_template(tokens, lowercase_tokens(tokens)),
            lambda token: ~token.isin(*PLACEHOLDERS),
        )
    )
    required_literals = nullif(least(literal_count, lit(min_literals)), lit(0))
    return _build_sliding_windows(
        items.select(item, "width", case_variants).withColumn(
            "needed", required_literals
        )
    )


def _build_sliding_windows(texts: DataFrame) -> DataFrame:
    """Return one row per ``width``-token window, with a 1-based ``start`` and ``template`` and ``values`` slices."""
    tokens, width = col("tokens"), col("width")
    lowercased = texts.withColumn("values", lowercase_tokens(tokens))
    templated = lowercased.withColumn("template", build_template(tokens, col("values")))
    starts = when(size(tokens) >= width, sequence(lit(1), size(tokens) - width + 1))
    windows = templated.withColumn("start", explode(starts)).drop("tokens")
    return windows.withColumns(
        {name: F.slice(name, col("start"), width) for name in ("template", "values")}
    )


def _match_windows(
    docs: DataFrame, item_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Join document and item windows, keeping their value hashes as ``found`` and ``expected`` respectively."""
    template_hash = xxhash64("template")
    has_literals = exists("template", lambda token: ~token.isin(*PLACEHOLDERS))
    # All rows of numbers share a template, so placeholder-only windows must match by value to seed an alignment.
    signature = when(has_literals, template_hash).otherwise(xxhash64("values"))
    join_keys = signature.alias("signature"), when(~has_literals, template_hash).alias(
        "slot_run"
    )
    value_hashes = transform("values", lambda value: xxhash64(value))
    slot_mask = transform("template", lambda token: token.isin(*PLACEHOLDERS)).alias(
        "slots"
    )
    item_pos = col("start").alias("place")
    item_lookup = item_windows.select(
        *join_keys,
        "item",
        "needed",
        item_pos,
        slot_mask,
        value_hashes.alias("expected"),
    )
    item_lookup = broadcast_if_small(
        item_lookup.distinct(), row_bytes=144 + 9 * max(widths)
    )
    item_hashes = broadcast_if_small(
        item_windows.select(template_hash.alias("shape")).distinct(), row_bytes=16
    )
    doc_tokens = _tokenise_variants(docs, row_key().alias("key")).withColumn(
        "width", explode(lit(widths))
    )
    # This semi join filters out nearly all windows before anything but the template hash is computed.
    candidates = _build_sliding_windows(doc_tokens).join(
        item_hashes, template_hash == col("shape"), "left_semi"
    )
    doc_windows = materialize(
        candidates.select(
            *join_keys, "key", "reading", "start", value_hashes.alias("found")
        )
    )
    seeds = doc_windows.join(item_lookup.drop("slot_run"), "signature").drop(
        "signature"
    )
    return seeds.unionByName(_extend_slot_matches(seeds, doc_windows, item_lookup))


def _extend_slot_matches(
    seeds: DataFrame, doc_windows: DataFrame, item_lookup: DataFrame
) -> DataFrame:
    """Find placeholder-only windows whose templates match at the same offset as a seed match for the same item."""
    is_slot_run = col("slot_run").isNotNull()
    shifts = seeds.filter(~is_slot_run).select(
        "key", "reading", "item", (col("start") - col("place")).alias("shift")
    )
    candidates = shifts.distinct().join(
        item_lookup.filter(is_slot_run).drop("signature"), "item"
    )
    aligned = candidates.withColumn("start", col("place") + col("shift")).drop("shift")
    return aligned.join(
        doc_windows.filter(is_slot_run).drop("signature"),
        ["key", "reading", "start", "slot_run"],
    )


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Group matches by document variant, item and offset, and score the consistency of their placeholder values.

    ``places`` holds the covered item positions. Of these, ``words`` holds the literal positions and ``copied`` the
    positions in windows with unchanged values.
    """
    tokens = matches.select(
        "key",
        "reading",
        "item",
        "place",
        "needed",
        (col("expected") == col("found")).alias("unchanged"),
        (col("start") - col("place")).alias("shift"),
        posexplode(arrays_zip("slots", "expected", "found")).alias("step", "token"),
    )
    value_pair = when(col("token.slots"), struct("token.expected", "token.found"))
    item_pos = col("place") + col("step")
    aligned = tokens.groupBy("key", "reading", "item", "shift").agg(
        collect_set(item_pos).alias("places"),
        sort_array(collect_set(when(~col("token.slots"), item_pos))).alias("words"),
        collect_set(when(col("unchanged"), item_pos)).alias("copied"),
        F.min("needed").alias("needed"),
        collect_set(value_pair).alias("fillings"),
        bool_or(col("token.expected") != col("token.found")).alias("changed"),
    )
    distinct_count = least(
        *(size(array_distinct(f"fillings.{side}")) for side in ("expected", "found"))
    )
    return aligned.withColumn(
        "consistency", coalesce(try_divide(distinct_count, size("fillings")), lit(1.0))
    )


def _select_match_evidence(alignments: DataFrame, min_consistency: float) -> DataFrame:
    """Keep consistent alignments in full if they jointly match enough literals; otherwise keep verbatim positions."""
    doc_item_window = Window.partitionBy("key", "item")
    is_consistent = col("consistency") >= min_consistency
    literals = array_distinct(
        flatten(collect_set(when(is_consistent, col("words"))).over(doc_item_window))
    )
    has_enough_literals = coalesce(
        size(literals) >= F.min("needed").over(doc_item_window), lit(False)
    )
    flagged = alignments.withColumn("whole", is_consistent & has_enough_literals)
    is_accepted = col("whole")
    positions = (
        when(is_accepted, col("places")).otherwise(col("copied")).alias("places")
    )
    return flagged.select(
        "key", "item", positions, (is_accepted & col("changed")).alias("changed")
    )


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    """Compute coverage, the longest ``passage`` length and whether that passage was altered, per document and item."""
    longest = struct(
        size("places").alias("passage"), (~col("changed")).alias("verbatim")
    ).alias("longest")
    positions = alignments.select(
        "key", "item", longest, explode("places").alias("place")
    )
    stats = positions.groupBy("key", "item").agg(
        collect_set("place").alias("places"), F.max("longest").alias("longest")
    )
    coverage = (size("places") / col("item.length")).alias("coverage")
    return stats.select(
        "key", "item", "item.item_id", coverage, "longest.*"
    ).withColumn("reparameterised", ~col("verbatim"))
