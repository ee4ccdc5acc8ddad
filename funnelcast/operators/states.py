"""Column profiling, feature states (distinct values), drift detection and ordinal encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from funnelcast.functions.sql import alias_expressions, quote_identifier, text
from funnelcast.functions.states import (
    stack_feature_states,
    stack_rows,
    to_state_string,
)
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import Materialized, materialize

# A HyperLogLog sketch with 2^14 registers estimates cardinality with a standard error below 1%.
SKETCH_BITS = 14


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and non-null and missing counts, in a single pass."""

    def non_null_count_expr(field: StructField) -> str:
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return f"count_if(NOT isnan({quote_identifier(field.name)}) AND {quote_identifier(field.name)} IS NOT NULL)"
        return f"count({quote_identifier(field.name)})"

    profile_exprs = {
        field.name: f"{position}, {text(field.dataType.simpleString())}, count(*), {non_null_count_expr(field)}"
        for position, field in enumerate(rows.schema, start=1)
    }
    profile_df = rows.selectExpr(
        stack_rows(
            profile_exprs,
            "column_name",
            "column_no",
            "data_type",
            "row_count",
            "non_null",
        )
    )
    return profile_df.selectExpr("*", "row_count - non_null AS missing")


def estimate_state_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with its exact non-null count and approximate distinct count, in a single pass."""

    def count_exprs(name: str) -> str:
        # Hash the values first because the sketch ignores empty strings and supports only a few types.
        hash_expr = f"IF({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        return f"count({quote_identifier(name)}), hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))"

    return rows.selectExpr(
        stack_rows(
            {name: count_exprs(name) for name in features},
            "feature",
            "non_null",
            "approx_states",
        )
    )


def aggregate_by_state(
    rows: DataFrame, features: Sequence[str], /, **measures: str
) -> DataFrame:
    """Sum each expression in ``measures`` by ``feature`` and non-null ``state``, in a single pass."""
    measure_exprs = [f"{expr} AS {name}" for name, expr in measures.items()]
    return (
        rows.selectExpr(stack_feature_states(rows.schema, features), *measure_exprs)
        .where("state IS NOT NULL")
        .groupBy("feature", "state")
        .agg(*alias_expressions(**{name: f"sum({name})" for name in measures}))
    )


def ordered_states(rows: DataFrame, features: Sequence[str]) -> Materialized:
    """Return each feature's states with their count (``rows``) and a zero-based ``ordinal`` in code point order."""
    states = materialize(aggregate_by_state(rows, features, rows="1"))
    indexed_df = with_running_totals(states, ["feature"], ["state"], position="1")
    return states.bounding(
        indexed_df.selectExpr("feature", "state", "position - 1 AS ordinal", "rows")
    )


def with_ordinal_codes(
    rows: DataFrame, states: Materialized, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_code`` columns with the ordinals from ``ordered_states``. Null or unknown values map to null."""
    for name in features:
        codes_df = states.frame.where(f"feature = {text(name)}").selectExpr(
            "state AS _state", f"ordinal AS {quote_identifier(f'{name}_code')}"
        )
        keyed_df = rows.selectExpr(
            "*", f"{to_state_string(rows.schema[name])} AS _state"
        )
        rows = lookup_join(keyed_df, states.bounding(codes_df), ["_state"]).drop(
            "_state"
        )
    return rows


def state_drift(
    train_df: DataFrame, live_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each state's count and share of its feature in training and live data, flagging unseen states."""
    combined_df = train_df.select(*features, *alias_expressions(_live="0")).unionByName(
        live_df.select(*features, *alias_expressions(_live="1"))
    )
    states = materialize(
        aggregate_by_state(
            combined_df, features, train_rows="1 - _live", live_rows="_live"
        )
    )
    totals_df = states.frame.groupBy("feature").agg(
        *alias_expressions(train="sum(train_rows)", live="sum(live_rows)")
    )
    return lookup_join(
        states.frame, states.bounding(totals_df), ["feature"]
    ).selectExpr(
        *states.frame.columns,
        "try_divide(train_rows, train) AS train_share",
        "try_divide(live_rows, live) AS live_share",
        "train_rows = 0 AS is_unknown",
    )
