"""Weighing the words of one batch of texts, inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from selvedge.session import pickle_module_by_value

pickle_module_by_value(__name__)


def build_tfidf_vectors(texts: pa.RecordBatch, rarities: pa.Table) -> pa.RecordBatch:
    """Turn each ``id`` and its ``terms`` into a sparse ``vector`` of count times rarity, heaviest term first.

    ``rarities`` has ``term`` and ``rarity``, sorted by term. Other terms are dropped, as are texts with no term left.
    """
    vocabulary = rarities["term"].to_numpy()
    terms = pc.list_flatten(texts["terms"]).dictionary_encode()
    distinct = terms.dictionary.to_numpy()
    codes = terms.indices.to_numpy()
    places = np.searchsorted(vocabulary, distinct, "left")
    known = places < np.searchsorted(vocabulary, distinct, "right")
    rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(texts["terms"]).to_numpy()
    )
    items, counts = np.unique(
        (rows * len(vocabulary) + places[codes])[known[codes]], return_counts=True
    )
    rows, places = np.divmod(items, len(vocabulary))
    weights = counts * rarities["rarity"].to_numpy()[places]
    order = np.lexsort((-places, -weights, rows))
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    weighted = pa.StructArray.from_arrays(
        [vocabulary[places[order]], weights[order]], ["term", "weight"]
    )
    kept, starts = np.unique(rows, return_index=True)
    vectors = pa.ListArray.from_arrays(
        np.append(starts, len(rows)).astype(np.int32), weighted
    )
    return pa.record_batch({"id": texts["id"].take(kept), "vector": vectors})
