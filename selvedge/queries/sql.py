"""DuckDB SQL expression builders shared across queries. All expressions assume the UTC time zone."""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
_ASCII_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def as_int(expr: str) -> str:
    return _cast_if_matches(expr, r"[+-]?\d+", "INTEGER")


def as_double(expr: str) -> str:
    return _cast_if_matches(
        expr, r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)", "DOUBLE"
    )


def as_date(expr: str) -> str:
    return rf"try_cast(regexp_extract(trim({expr}, {_ASCII_WHITESPACE}), '^(\d{{4}}-\d\d-\d\d)([T ]|$)', 1) AS DATE)"


def as_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    return _cast_if_matches(expr, pattern, "TIMESTAMPTZ") + "::TIMESTAMP"


def json_text(json_expr: str, path: str) -> str:
    return f"(CASE WHEN json_valid({json_expr}) THEN json_extract_string({json_expr}, '{path}') END)"


def json_of_type(json_expr: str, path: str, *types: str) -> str:
    """Build SQL that extracts the value at ``path`` as text if the JSON is valid and the value's type is in ``types``."""
    valid_json = f"CASE WHEN json_valid({json_expr}) THEN {json_expr} END"
    return f"(CASE WHEN json_type({valid_json}, '{path}') IN {list(types)} THEN {json_text(json_expr, path)} END)"


def json_string(json_expr: str, path: str) -> str:
    return json_of_type(json_expr, path, "VARCHAR")


def stable_mean(expr: str) -> str:
    return f"CASE WHEN abs(avg({expr})) <= 1e-12 THEN 0 ELSE avg({expr}) END"


def is_uuid(expr: str) -> str:
    return f"regexp_full_match({expr}, '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')"


def with_risk_band(query: str, demand: str = "demand", stock: str = "stock") -> str:
    return f"""
    SELECT *,
        CASE WHEN {demand} IS NULL OR {stock} IS NULL THEN NULL
             WHEN {stock} <= 0 THEN 'Infinity'::DOUBLE
             ELSE printf('%.2f', {demand}::DOUBLE / {stock})::DOUBLE END AS ratio,
        CASE WHEN ratio >= 2 THEN 'high' WHEN ratio >= 1 THEN 'moderate' WHEN ratio < 1 THEN 'low'
             ELSE 'unknown' END AS risk_band
    FROM ({query})
    """


def union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({expr}, {_ASCII_WHITESPACE})"
    return f"(CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END)"
