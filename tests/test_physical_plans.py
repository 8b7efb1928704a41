"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from selvedge.operators import tasks
from selvedge.queries import get_query_catalogue
from selvedge.sources.files import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(get_query_catalogue()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("material_mix", 0),
        ("supply_fact_sheets", 0),
        ("flow_expectation_metrics", 1),
        ("approval_history", 1),
        ("approval_state", 1),
        ("supply_position", 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_task_outcome_aggregation_uses_one_shuffle(spark, data_dir):
    parsed_df = tasks.parse_lines(
        read_table(spark, data_dir, "task_event_lines"), *tasks.EVENT_FIELDS
    )
    assert (
        get_physical_plan(tasks.aggregate_task_outcomes(parsed_df)).count("Exchange")
        == 1
    )


def test_scans_prune_unused_columns(plan_of):
    plan = plan_of("supply_position")
    assert "ReadSchema: struct<sku:string,units_sold:string>" in plan
    assert "payload" not in plan and re.search(
        r"PushedFilters: \[.*IsNotNull\(sku\)", plan
    )
    assert "comment" not in plan_of("approval_state")


def test_latest_per_key_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of("latest_per_key")
    assert "partial_max" in plan and "Window" not in plan


def test_demand_features_use_broadcast_join(plan_of):
    plan = plan_of("demand_features")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_required_column_is_parsed_once(plan_of):
    assert plan_of("supply_position").count("RLIKE(units_sold") == 1


def test_rollup_does_not_shuffle_payloads(plan_of):
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*payload", plan_of("market_demand_rollup")
    )
