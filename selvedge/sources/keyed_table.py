"""Upserts into a lakehouse table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from selvedge.operators.latest import latest_per_key
from selvedge.sources.lakehouse import Lakehouse, Table

# Session setting: changes are compacted into the base table once they exceed both this size and half the base's size.
COMPACTION_BYTES = "spark.selvedge.compactionBytes"
_DEFAULT_COMPACTION_BYTES = 64 << 20
_UPSERT = "_upsert"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base table plus a change log ``<name>_changes``.

    Upserts append to the change log, and reads return the latest row per key. Upserts are idempotent, so an
    interrupted one can be retried. To delete a key, upsert a tombstone row: the tombstone prevents an older,
    late-arriving row from restoring the key.

    Args:
        lakehouse, layer, name: Where the rows are stored.
        key: The primary key columns, compared with null-safe equality.
        newest_by: Ordering columns. A stored row is kept if it is greater in these columns than the upserted row.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        layer: str,
        name: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self.base = lakehouse.table(layer, name)
        self.changes = lakehouse.table(layer, f"{name}_changes")
        self._key = list(key)
        self._newest_by = list(newest_by)

    def exists(self) -> bool:
        return self.base.exists()

    def state(self) -> str:
        """Return a fingerprint of the table's file listing, which changes with every write."""
        return hashlib.sha256(
            repr(sorted(self.base.files() + self.changes.files())).encode()
        ).hexdigest()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys`` is given, filter to those keys before any shuffle."""

        def read_filtered(table: Table) -> DataFrame:
            return (
                table.read()
                if keys is None
                else self._compared(table.read(), keys, "left_semi")
            )

        if not self.changes.files():
            return read_filtered(self.base)
        base = read_filtered(self.base)
        changes = read_filtered(self.changes)
        order = [*self._newest_by, _UPSERT]
        if self._newest_by:
            # Compaction leaves an empty file behind.
            if self.changes.read().isEmpty():
                return base
            return latest_per_key(
                base.unionByName(changes, allowMissingColumns=True), self._key, order
            ).drop(_UPSERT)
        latest = latest_per_key(changes, self._key, order).drop(_UPSERT)
        return self._compared(base, self.changes.read(), "left_anti").unionByName(
            latest, allowMissingColumns=True
        )

    def superseding(self, df: DataFrame) -> DataFrame:
        """Return the rows that are new or greater in ``newest_by`` than the stored row. Input keys must be unique.

        The added struct column ``replaced`` holds the stored row, and is null for a new key.
        """
        if not self.exists():
            return df.withColumn("replaced", lit(None).cast(df.schema))
        incoming = df.withColumn("_key", self._whole_key())
        stored = self.base.read()
        if self.changes.files():
            stored = stored.unionByName(
                self.changes.read().drop(_UPSERT), allowMissingColumns=True
            )
        # Both joins and the aggregation use the same key, so a stored row is shuffled at most once.
        versions = stored.withColumn("_key", self._whole_key()).join(
            incoming.select("_key"), "_key", "left_semi"
        )
        current = latest_per_key(versions, ["_key"], self._newest_by)
        joined = incoming.join(
            current.select("_key", struct(*stored.columns).alias("replaced")),
            "_key",
            "left",
        )
        replaced = col("replaced")
        stored_order = struct(
            *(replaced[column].alias(column) for column in self._newest_by)
        )
        return joined.filter(
            replaced.isNull() | (struct(*self._newest_by) > stored_order)
        ).drop("_key")

    def read_or_empty(self, schema: str, keys: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but select the columns in ``schema`` and return an empty DataFrame before the first upsert."""
        empty_df = self.base.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
        return self.read(keys).select(*empty_df.columns) if self.exists() else empty_df

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. Input keys must be unique."""
        if not self.exists():
            self.base.overwrite(df)
            return
        # Every non-empty upsert adds files, so the file count serves as a sequence number.
        self.changes.append(df.withColumn(_UPSERT, lit(len(self.changes.files()))))
        min_compaction_bytes = int(
            self.base.spark.conf.get(COMPACTION_BYTES, str(_DEFAULT_COMPACTION_BYTES))
        )
        if self.changes.size_in_bytes() > max(
            min_compaction_bytes, self.base.size_in_bytes() // 2
        ):
            self.compact()
        elif self.changes.is_fragmented():
            latest = latest_per_key(
                self.changes.read(), self._key, [*self._newest_by, _UPSERT]
            )
            self.changes.overwrite(latest.withColumn(_UPSERT, lit(0)))

    def compact(self) -> None:
        """Merge the changes into the base table. A failure between the two writes only causes them to be reapplied."""
        # With ``newest_by``, the read has already shuffled the rows into balanced partitions.
        merged = self.read() if self._newest_by else self.read().hint("rebalance")
        self.base.overwrite(merged.sortWithinPartitions(*self._key))
        if self.changes.exists():
            self.changes.overwrite(self.changes.read().limit(0))

    def _compared(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(
            keys.select(self._whole_key().alias("_key")),
            self._whole_key() == col("_key"),
            how,
        )

    def _whole_key(self) -> Column:
        # Wrapping the key columns in a struct makes equality null-safe.
        return struct(*self._key)
