"""Tests for feed files, lakehouse tables and scratch storage."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from selvedge.sources import storage
from selvedge.sources.files import read_feed, spread
from selvedge.sources.keyed_table import COMPACTION_BYTES, KeyedTable
from selvedge.sources.lakehouse import MAX_SMALL_FILES, Lakehouse, Table
from selvedge.sources.schemas import FEED_COLUMNS
from selvedge.sources.scratch import materialize, scratch_scope
from selvedge.sources.synthetic import generate_feeds
from tests.helpers import collect_sorted_rows


def reopened(lakehouse):
    """Reopen the same storage root with an empty catalog to simulate a new session."""
    return Lakehouse(lakehouse.spark, lakehouse.root, f"{lakehouse.name}_again")


def things(lakehouse, **options):
    return KeyedTable(lakehouse, "gold", "things", ["id"], **options)


def count_by_state(keyed_table):
    return dict(collect_sorted_rows(keyed_table.read().groupBy("state").count()))


def stop(*_):
    raise OSError("stopped")


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        (
            "csv",
            'season,region,avg_temp_c,wind.kmh,ingested_at\n""," a\n""b""",007,\\N,x\n',
        ),
        (
            "json",
            '{"season": "", "region": " a\\n\\"b\\"", "avg_temp_c": "007", "wind.kmh": null}\n',
        ),
    ],
)
def test_feed_columns_are_matched_by_name_and_read_as_strings(
    spark, tmp_path, file_format, content
):
    (tmp_path / f"climate_raw.{file_format}").write_text(content)
    feed_df = read_feed(spark, str(tmp_path), "climate_raw", file_format)
    assert feed_df.dtypes == [
        (column, "string") for column in (*FEED_COLUMNS["climate_raw"], "wind.kmh")
    ]
    assert collect_sorted_rows(feed_df) == [(' a\n"b"', "", "007", None, None, None)]


def test_schema_evolution_matches_by_name_and_preserves_columns_and_types(
    spark, lakehouse
):
    table = lakehouse.table("silver", "things").create("a int, b string")
    table.overwrite(spark.sql("SELECT 'x' AS b, 0L AS a"))
    table.overwrite(spark.sql("SELECT 1L AS A, 'y' AS `c.d`"))
    table.append(spark.sql("SELECT true AS e, 2 AS a"))
    for stored_df in (
        table.read(),
        reopened(lakehouse).table("silver", "things").read(),
    ):
        assert stored_df.dtypes == [
            ("a", "int"),
            ("b", "string"),
            ("c.d", "string"),
            ("e", "boolean"),
        ]
        assert collect_sorted_rows(stored_df) == [
            (1, None, "y", None),
            (2, None, None, True),
        ]


def test_root_path_supports_special_characters(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path / "buyer's lake"))
    lakehouse.table("gold", "things").append(spark.range(3))
    assert reopened(lakehouse).table("gold", "things").read().count() == 3
    with pytest.raises(LookupError):
        lakehouse.table("gold", "others").read()


def test_failed_overwrite_preserves_existing_rows(spark, lakehouse):
    table = (
        lakehouse.table("gold", "things")
        .overwrite(spark.range(5))
        .overwrite(spark.range(100))
    )
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(50).selectExpr(
                "IF(id = 13, bigint(raise_error('lost')), id) AS id"
            )
        )
    assert (
        table.read().count()
        == reopened(lakehouse).table("gold", "things").read().count()
        == 100
    )
    assert collect_sorted_rows(
        table.overwrite(table.read().filter("id < 2")).read()
    ) == [(0,), (1,)]


def test_integer_overflow_on_write_raises_with_ansi_mode_disabled(
    spark, lakehouse, setting
):
    setting("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="OVERFLOW"):
        lakehouse.table("gold", "things").create("id int").overwrite(
            spark.range(2**31, 2**31 + 1)
        )


def test_stale_catalog_picks_up_latest_overwrite(spark, lakehouse, monkeypatch):
    table = lakehouse.table("gold", "things").overwrite(spark.range(5))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "_switch_to", stop)
        table.overwrite(spark.range(7))
    assert Lakehouse(spark, lakehouse.root).table("gold", "things").read().count() == 7
    reopened(lakehouse).table("gold", "things").overwrite(spark.range(9))
    assert table.refresh().read().count() == 9


def test_small_upsert_does_not_rewrite_base_files(spark, lakehouse):
    keyed_table = things(lakehouse)
    keyed_table.upsert(
        spark.range(200_000).selectExpr("nullif(id, 0) AS id", "'old' AS state")
    )
    original_files = sorted(keyed_table.base.files())
    keyed_table = things(reopened(lakehouse))
    keyed_table.upsert(
        spark.range(20).selectExpr("nullif(id, 0) AS id", "'new' AS state")
    )
    assert (
        sorted(keyed_table.base.files()) == original_files
        and keyed_table.changes.read().count() == 20
    )
    assert count_by_state(keyed_table) == {"new": 20, "old": 199_980}
    assert collect_sorted_rows(
        keyed_table.read(spark.sql("VALUES (NULL), (50L) AS keys(id)"))
    ) == [(None, "new"), (50, "old")]


@pytest.mark.parametrize("finished_writes", [0, 1])
def test_interrupted_compaction_loses_no_data(
    spark, lakehouse, monkeypatch, finished_writes
):
    keyed_table = things(lakehouse)
    for size, state in ((9, "c"), (5, "b"), (2, "a")):
        keyed_table.upsert(spark.range(size).selectExpr("id", f"'{state}' AS state"))
    side_effects = iter([storage.touch] * finished_writes + [stop])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(storage, "touch", lambda *args: next(side_effects)(*args))
        keyed_table.compact()
    assert count_by_state(things(reopened(lakehouse))) == {"a": 2, "b": 3, "c": 4}


def test_changes_are_compacted_when_fragmented_and_merged_into_base_when_large(
    spark, lakehouse, setting
):
    setting(MAX_SMALL_FILES, 2)
    keyed_table = things(lakehouse)
    for size, state in ((9, "e"), (8, "d"), (6, "c"), (3, "b"), (1, "a")):
        keyed_table.upsert(
            spark.range(size, numPartitions=1).selectExpr("id", f"'{state}' AS state")
        )
    assert len(keyed_table.changes.files()) == 2 and count_by_state(keyed_table) == {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 2,
        "e": 1,
    }
    setting(COMPACTION_BYTES, 0)
    keyed_table.upsert(spark.range(1, 7).selectExpr("id", "'z' AS state"))
    assert keyed_table.changes.read().isEmpty() and count_by_state(keyed_table) == {
        "a": 1,
        "z": 6,
        "d": 1,
        "e": 1,
    }


def test_stale_empty_and_failed_upserts_leave_table_unchanged(spark, lakehouse):
    keyed_table = things(lakehouse, newest_by=["version"])
    df = spark.range(20).selectExpr("id", "5 AS version")
    keyed_table.upsert(df.limit(0))
    keyed_table.upsert(df)
    keyed_table.upsert(df.selectExpr("id", "4 AS version"))
    keyed_table.upsert(df.limit(0))
    with pytest.raises(PySparkException):
        keyed_table.upsert(
            df.selectExpr("id", "IF(id = 13, int(raise_error('lost')), 6) AS version")
        )
    assert collect_sorted_rows(keyed_table.read()) == collect_sorted_rows(df)


def test_scratch_files_are_written_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    (existing_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert storage.glob_names(spark, scoped_file)
    assert storage.glob_names(spark, existing_file) and not storage.glob_names(
        spark, scoped_file
    )


def test_spread_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(partitioned_df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_synthetic_feeds_are_deterministic_and_sized_by_scale_factor(spark):
    feeds, same_seed_feeds, other_seed_feeds = (
        generate_feeds(spark, date(2026, 6, 1), scale=2, seed=seed)
        for seed in (1, 1, 2)
    )
    assert {
        name: tuple(feed_df.columns) for name, feed_df in feeds.items()
    } == FEED_COLUMNS
    assert [feed_df.count() for feed_df in feeds.values()] == [200, 400, 600, 16, 300]
    feed_name = "sales_history_raw"
    assert (
        collect_sorted_rows(feeds[feed_name])
        == collect_sorted_rows(same_seed_feeds[feed_name])
        != collect_sorted_rows(other_seed_feeds[feed_name])
    )
