"""Tests for reading a stream's journal with per-key lower bounds."""

import re

import pytest

from selvedge.streaming.job import read_journal_since
from tests.helpers import get_physical_plan, collect_sorted_rows

STARTS_SCHEMA = "key long, since long"


@pytest.fixture
def journal(spark, lakehouse):
    """Return a journal with one row per key (0 to 999) and day (0 to 9)."""
    df = spark.range(10_000).selectExpr("id % 1000 AS key", "id DIV 1000 AS day")
    return lakehouse.table("silver", "journal").overwrite(df).read()


def test_late_key_does_not_extend_lookback_for_other_keys(spark, journal):
    starts_df = spark.range(1000).selectExpr("id AS key", "IF(id = 7, 6L, 9L) AS since")
    result_df = read_journal_since(journal, starts_df, "day")
    assert collect_sorted_rows(result_df.filter("day < 9"), "key", "day") == [
        (7, 6),
        (7, 7),
        (7, 8),
    ]
    assert result_df.count() == 1003
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(key,7\)", get_physical_plan(result_df)
    )


def test_reads_all_required_rows_when_many_keys_are_late(spark, journal):
    starts_df = spark.range(1000).selectExpr("id AS key", "id % 10 AS since")
    predicate = "day >= key % 10"
    assert (
        read_journal_since(journal, starts_df, "day").filter(predicate).count()
        == journal.filter(predicate).count()
    )


@pytest.mark.parametrize("starts", [[], [(1, None)]])
def test_missing_or_null_lower_bound_returns_no_rows(spark, journal, starts):
    assert read_journal_since(
        journal, spark.createDataFrame(starts, STARTS_SCHEMA), "day"
    ).isEmpty()
