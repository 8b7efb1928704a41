"""Build the silver layer: one typed table and one ``_rejected`` table per feed."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from selvedge.operators.feeds import FEEDS, Feed
from selvedge.session import run_concurrently
from selvedge.sources.files import spread
from selvedge.sources.lakehouse import Lakehouse, Table
from selvedge.sources.scratch import cached


def rejected_table(lakehouse: Lakehouse, feed: Feed) -> Table:
    return lakehouse.table("silver", f"{feed.name}_rejected")


def refresh(lakehouse: Lakehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Rebuild silver from bronze, routing each deduplicated row to its feed's typed or rejected table."""
    run_concurrently(lakehouse.spark, partial(_refresh_feed, lakehouse), feeds)


def _refresh_feed(lakehouse: Lakehouse, feed: Feed) -> None:
    latest = feed.latest(lakehouse.table("bronze", feed.raw_name).read())
    # Cache keyed feeds so both writes share the deduplication. A plain scan is cheaper to repeat than to cache.
    with cached(latest) if feed.key else nullcontext():
        outputs = {
            lakehouse.table("silver", feed.name): feed.accepted(
                spread(latest) if feed.unpack else latest
            ),
            rejected_table(lakehouse, feed): feed.rejected(latest),
        }
        run_concurrently(
            lakehouse.spark, lambda table: table.overwrite(outputs[table]), outputs
        )
