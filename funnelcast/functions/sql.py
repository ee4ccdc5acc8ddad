"""Quoting and aliasing helpers for Spark SQL expression strings.

Operators are parameterized by column names, and a single SQL string is far cheaper to pass to the JVM than a
tree of ``Column`` calls, so expressions throughout the library are built as strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names for unpacking into ``selectExpr``."""
    return [quote_identifier(name) for name in names]


def join_identifiers(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(quote_identifiers(names))


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal."""
    return string_array(text(value) for value in values)


def string_array(expressions: Iterable[str]) -> str:
    """Build an ``array<string>`` from expressions. The cast ensures the type even for an empty array."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<STRING>)"


def double(value: float) -> str:
    """Format a finite value as a double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def alias_expressions(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for unpacking into ``agg`` or ``select``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return (
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def over(keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build a window clause partitioned by ``keys``, with an optional ordering and frame."""
    clauses = [
        f"PARTITION BY {join_identifiers(keys)}" if keys else "",
        f"ORDER BY {order}" if order else "",
        frame,
    ]
    return f"OVER ({' '.join(clause for clause in clauses if clause)})"
