"""Expressions that convert column values to discrete states."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FractionalType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from funnelcast.functions.sql import double, quote_identifier, text
from funnelcast.schema import NO_PARENTS


def is_continuous(field: StructField) -> bool:
    """Return whether a column is fractional and must be binned into discrete states."""
    return isinstance(field.dataType, FractionalType)


def is_categorical(field: StructField) -> bool:
    """Return whether a column has a non-numeric type, such as string, boolean or date."""
    return not isinstance(field.dataType, NumericType)


def to_state_string(field: StructField) -> str:
    """Cast a column to a state string. Booleans become '0' or '1'; strings and nulls are unchanged."""
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        raise ValueError(
            f"Column '{field.name}' is nested ({field.dataType.simpleString()}) and has no states."
        )
    if isinstance(field.dataType, BooleanType):
        return f"CAST(CAST({quote_identifier(field.name)} AS INT) AS STRING)"
    return f"CAST({quote_identifier(field.name)} AS STRING)"


def is_finite(value: str) -> str:
    """Build a predicate that is true for finite numbers. NaN fails it because Spark orders NaN above infinity."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null."""
    double_value = f"CAST({value} AS DOUBLE)"
    return f"IF({is_finite(double_value)}, {double_value}, NULL)"


def bin_index(value: str, bin_edges: Sequence[float]) -> str:
    """Compute a value's right-closed bin index: the number of ascending ``bin_edges`` strictly below it."""
    when_clauses = "".join(
        f" WHEN {value} <= {double(edge)} THEN {index}"
        for index, edge in enumerate(bin_edges)
    )
    return f"CASE{when_clauses} WHEN {value} IS NOT NULL THEN {len(bin_edges)} END"


def stack_rows(rows: Mapping[str, str], *columns: str) -> str:
    """Build a ``stack`` call with one row per entry: its key as a string, then its comma-separated expressions."""
    entries = ", ".join(f"{text(name)}, {values}" for name, values in rows.items())
    return f"stack({len(rows)}, {entries}) AS ({', '.join(columns)})"


def stack_feature_states(schema: StructType, features: Sequence[str]) -> str:
    """Unpivot the feature columns into ``(feature, state)`` rows."""
    return stack_rows(
        {name: to_state_string(schema[name]) for name in features}, "feature", "state"
    )


def combination_label(parents: str, states: str) -> str:
    """Format two parallel arrays as ``parent=state|parent=state``. A null state becomes an empty string."""
    pairs = f"zip_with({parents}, {states}, (parent, value) -> concat(parent, '=', coalesce(value, '')))"
    return f"IF(size({parents}) > 0, array_join({pairs}, '|'), {text(NO_PARENTS)})"
