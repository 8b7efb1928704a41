"""Resumable end-to-end batch job, from source feeds to gold."""

from __future__ import annotations

from pyspark.sql.functions import current_timestamp, desc, lit

from selvedge.plans import bronze, gold, silver
from selvedge.sources import storage
from selvedge.sources.lakehouse import Lakehouse

LAYERS = ("bronze", "silver", "gold")
_LOG_SCHEMA = "entry bigint, ingestion_run_id string, feed_dir string, layer string, finished_at timestamp"


def refresh(
    lakehouse: Lakehouse,
    feed_dir: str,
    file_format: str = "parquet",
    until: str = "gold",
) -> str:
    """Build each layer from the previous layer's tables, up to and including ``until``, and return the run id.

    Each completed layer is recorded in ``ops.refresh_log``. If the last run read the same directory and did not
    reach gold, this call resumes it instead of re-ingesting the feeds. A different directory starts a new run,
    which replaces everything the incomplete run would have built. Layers only overwrite their tables, so an
    interrupted layer is safe to rebuild.
    """
    log_table = lakehouse.table("ops", "refresh_log").create(_LOG_SCHEMA)
    feed_dir = storage.qualify_path(lakehouse.spark, feed_dir)
    last_entry = log_table.read().orderBy(desc("entry")).first()
    entry_no, run_id = (
        (last_entry.entry, last_entry.ingestion_run_id) if last_entry else (0, None)
    )
    resume_at = (
        (LAYERS.index(last_entry.layer) + 1) % len(LAYERS)
        if last_entry and last_entry.feed_dir == feed_dir
        else 0
    )
    for layer in LAYERS[resume_at : LAYERS.index(until) + 1]:
        if layer == "bronze":
            run_id = bronze.ingest(lakehouse, feed_dir, file_format).ingestion_run_id
        elif layer == "silver":
            silver.refresh(lakehouse)
        else:
            gold.refresh(lakehouse)
        entry_no += 1
        log_table.append_row(
            {
                "entry": lit(entry_no),
                "ingestion_run_id": lit(run_id),
                "feed_dir": lit(feed_dir),
                "layer": lit(layer),
                "finished_at": current_timestamp(),
            }
        )
    return run_id
