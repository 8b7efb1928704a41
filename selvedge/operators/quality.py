"""Row-level data quality rules: filter valid rows, report rule violations and compute pass/fail metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

# A rule is a boolean column or SQL condition. A null result counts as a failure.
Rules = Mapping[str, Column | str]


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    return df.filter(_all_rules_pass(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with a ``failed_rules`` column."""
    return df.filter(_violates_rule(_all_rules_pass(rules))).withColumn(
        "failed_rules", failed_rules(rules)
    )


def failed_rules(rules: Rules) -> Column:
    """Return the sorted, comma-separated names of the rules a row violates, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(_violates_rule(rules[name]), name) for name in sorted(rules))
    )


def compute_expectation_metrics(
    df: DataFrame, rules: Rules, *group_cols: str
) -> DataFrame:
    """Count passed and failed rows per group and rule, plus rows dropped by any rule, in a single pass."""
    rule_metrics = (
        struct(
            lit(name).alias("expectation"),
            count_if(_to_condition(rule)).alias("passed_rows"),
            count_if(_violates_rule(rule)).alias("failed_rows"),
        )
        for name, rule in rules.items()
    )
    counts = df.groupBy(*group_cols).agg(
        array(*rule_metrics).alias("per_rule"),
        count_if(_violates_rule(_all_rules_pass(rules))).alias("dropped_rows"),
    )
    return counts.select(*group_cols, inline("per_rule"), "dropped_rows")


def _to_condition(rule: Column | str) -> Column:
    return expr(rule) if isinstance(rule, str) else rule


def _violates_rule(rule: Column | str) -> Column:
    return ~_to_condition(rule).eqNullSafe(True)


def _all_rules_pass(rules: Rules) -> Column:
    return reduce(and_, map(_to_condition, rules.values()), lit(True))
