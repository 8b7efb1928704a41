"""Deliver unseen artifacts to chat sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from selvedge.operators.sessions import FILE_KEY, find_unseen_artifacts
from selvedge.sources.lakehouse import Lakehouse, Table
from selvedge.sources.schemas import SCHEMAS


def seen_artifacts_table(lakehouse: Lakehouse) -> Table:
    return lakehouse.table("chat", "seen_artifacts").create(SCHEMAS["seen_artifacts"])


def deliver_new_artifacts(lakehouse: Lakehouse, artifacts: DataFrame) -> DataFrame:
    """Write unseen artifacts to ``chat.new_artifacts``, then mark them as seen and return them.

    Delivery is at-least-once: a failure between the two writes redelivers artifacts rather than losing them.
    """
    seen_table = seen_artifacts_table(lakehouse)
    new_artifacts = (
        lakehouse.table("chat", "new_artifacts")
        .overwrite(find_unseen_artifacts(artifacts, seen_table.read()))
        .read()
    )
    seen_table.append(
        new_artifacts.select(*FILE_KEY, current_timestamp().alias("seen_at"))
    )
    return new_artifacts
