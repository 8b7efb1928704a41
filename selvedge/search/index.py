"""A persisted vector index that is updated incrementally, without re-embedding unchanged text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, when

from selvedge.functions.text import empty_to_null
from selvedge.operators.inference import repartition_for_inference
from selvedge.operators.latest import latest_per_key
from selvedge.operators.skew import lookup_join
from selvedge.search.encoding import EncoderLoader, embed, load_hashing_encoder
from selvedge.search.exact import search_small_index
from selvedge.sources.keyed_table import KeyedTable
from selvedge.sources.lakehouse import Lakehouse
from selvedge.sources.scratch import materialize

# An encoder is fingerprinted by its embedding of this text. The tolerance allows for numerical noise across hardware.
PROBE_TEXT = "Season: Resort. Quiet écru linen coats, boxy denim jackets and 12 pleated silk skirts for wet cities."
_PROBE_TOLERANCE = 1e-2


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each document's latest state in a change feed. The text is null for deleted or empty documents."""
    text = when(col("change_type") != "delete", empty_to_null("document_text"))
    states = changes.select(
        "document_id", text.alias("document_text"), "season", "commit_version"
    )
    return latest_per_key(states, ["document_id"], ["commit_version"])


def get_current_documents(changes: DataFrame) -> DataFrame:
    """Return the id and text of the documents that remain after applying a complete change feed."""
    return (
        get_latest_changes(changes)
        .filter("document_text IS NOT NULL")
        .select("document_id", "document_text")
    )


def with_document_texts(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Join hits to documents, returning ``query_id``, ``rank``, ``document_id``, ``document_text`` and ``score``."""
    document_hits = materialize(hits.withColumnRenamed("entry_id", "document_id"))
    joined = lookup_join(
        document_hits, documents.select("document_id", "document_text"), ["document_id"]
    )
    return joined.select("query_id", "rank", "document_id", "document_text", "score")


class VectorIndex:
    """Texts and embeddings keyed by ``document_id`` in the gold table ``name``, which is created on the first sync.

    The table ``<name>_encoder`` records the encoder. Other encoders are rejected, as their vectors are not comparable.
    Deleted documents remain as tombstones. Snapshot and incremental syncs are both safe to retry after an interruption.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        name: str,
        load_encoder: EncoderLoader = load_hashing_encoder,
    ):
        self._rows = KeyedTable(lakehouse, "gold", name, ["document_id"])
        self._encoder_record = lakehouse.table("gold", f"{name}_encoder")
        self._load_encoder = load_encoder
        self._encoder_checked = False

    def read(self) -> DataFrame:
        return self._rows.read().filter("document_text IS NOT NULL")

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the exact top ``k`` documents with positive cosine similarity for each query (``id``, ``text``)."""
        entries = self.read().selectExpr("document_id AS id", "embedding AS vector")
        embedded = materialize(
            repartition_for_inference(queries).select(
                "id", self._embedding("text").alias("vector")
            )
        )
        is_nonzero = "array_max(vector) <> 0 OR array_min(vector) <> 0"
        hits = search_small_index(
            embedded.filter(is_nonzero), entries.filter(is_nonzero), k
        )
        return with_document_texts(hits.filter("score > 0"), self.read())

    def sync_snapshot(self, documents: DataFrame) -> DataFrame:
        """Sync the index to a full snapshot with one document per id, and return the changes applied."""
        embedding = self._embedding("document_text")
        indexed = self._rows.read_or_empty(
            "document_id string, document_text string"
        ).toDF("document_id", "old_text")
        joined = documents.selectExpr("document_id", "document_text AS new_text").join(
            indexed, "document_id", "full"
        )
        change_type = "CASE WHEN old_text IS NULL THEN 'insert' WHEN new_text IS NULL THEN 'delete' ELSE 'update' END"
        diff = materialize(
            joined.filter("old_text IS DISTINCT FROM new_text").selectExpr(
                "document_id", f"{change_type} AS change_type", "old_text", "new_text"
            )
        )
        updates = diff.selectExpr("document_id", "new_text AS document_text")
        self._rows.upsert(
            repartition_for_inference(updates).withColumn("embedding", embedding)
        )
        return diff

    def apply_changes(self, changes: DataFrame) -> None:
        """Apply a batch from a change feed, tolerating out-of-order and duplicate changes."""
        text_unchanged = col("document_text").eqNullSafe(col("stored_text"))
        new_embedding = self._embedding(when(~text_unchanged, col("document_text")))
        latest = materialize(get_latest_changes(changes))
        schema = "document_id string, commit_version bigint, document_text string, embedding array<float>"
        stored = self._rows.read_or_empty(schema, latest).toDF(
            "document_id", "stored_version", "stored_text", "kept"
        )
        updates = latest.join(stored, "document_id", "left").filter(
            "(stored_version >= commit_version) IS NOT TRUE"
        )
        embedding = (
            when(text_unchanged, col("kept"))
            .otherwise(new_embedding)
            .alias("embedding")
        )
        self._rows.upsert(
            repartition_for_inference(updates).select(*latest.columns, embedding)
        )

    def _embedding(self, text: Column | str) -> Column:
        if not self._encoder_checked:
            self._check_encoder()
            self._encoder_checked = True
        return embed(text, self._load_encoder)

    def _check_encoder(self) -> None:
        """Record the encoder's fingerprint for a new index, or validate it against the stored fingerprint."""
        name = getattr(self._load_encoder, "__qualname__", repr(self._load_encoder))
        probe = self._encoder_record.spark.range(1, numPartitions=1).select(
            lit(name).alias("encoder"),
            embed(lit(PROBE_TEXT), self._load_encoder).alias("probe"),
        )
        if not self._rows.exists():
            self._encoder_record.overwrite(
                probe.withColumn("dimensions", size("probe"))
            )
            return
        recorded = self._encoder_record.read().first()
        actual = np.array(probe.first().probe)
        max_distance = _PROBE_TOLERANCE * np.linalg.norm(actual)
        if (
            recorded.dimensions != len(actual)
            or np.linalg.norm(actual - recorded.probe) > max_distance
        ):
            raise ValueError(
                f"This index was built with another encoder: {recorded.encoder}, of {recorded.dimensions} dimensions. "
                "Use that one, or build an index under another name."
            )
