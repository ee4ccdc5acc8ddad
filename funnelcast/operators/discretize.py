"""Quantile binning of float columns and conversion of mixed-type columns to discrete states."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from funnelcast.functions.sql import double, alias_expressions, quote_identifier, text
from funnelcast.functions.states import (
    bin_index,
    finite_or_null,
    is_continuous,
    stack_rows,
    to_state_string,
)
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import materialize

QUARTILES = 4

# An approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY. Brackets are several times wider,
# so they also cover the adjacent rank needed for interpolation when there are more than SKETCH_ACCURACY values.
SKETCH_ACCURACY = 10_000
BRACKET_MARGIN = 5 / SKETCH_ACCURACY

Edges = Mapping[str, Sequence[float]]


def approximate_quantiles(
    df: DataFrame, features: Sequence[str], num_bins: int = QUARTILES
) -> DataFrame:
    """Estimate the inner edges of ``num_bins`` equal-frequency bins in one pass, using a mergeable sketch.

    Returns one row per feature and 1-based ``edge_no``. ``n`` is the exact count of finite values; features with
    none are omitted.
    """
    sketches = _sketch_features(
        df, features, [i / num_bins for i in range(1, num_bins)]
    )
    return sketches.selectExpr(
        "feature", "n", "posexplode(sketched) AS (position, edge)"
    ).selectExpr("feature", "position + 1 AS edge_no", "n", "edge")


def compute_quantile_edges(
    df: DataFrame, features: Sequence[str], num_bins: int = QUARTILES
) -> dict[str, list[float]]:
    """Compute distinct bin edges from each feature's finite values: min, exact linearly interpolated quantiles and max.

    The first pass brackets each quantile with a sketch. The second clamps values outside the brackets to the next
    bracket boundary. This preserves ranks while leaving few distinct values to shuffle and sort.
    """
    edges: dict[str, list[float]] = {name: [] for name in features}
    bracket_probs = [
        i / num_bins + sign * BRACKET_MARGIN
        for i in range(1, num_bins)
        for sign in (-1, 1)
    ]
    sketches = (
        _sketch_features(df, features, bracket_probs).collect() if features else []
    )
    if not sketches:
        return edges
    clamped_exprs = {sketch.feature: _clamp_to_brackets(sketch) for sketch in sketches}
    histogram = (
        df.selectExpr(stack_rows(clamped_exprs, "feature", "value"))
        .groupBy("feature", "value")
        .agg(*alias_expressions(copies="count(value)"))
    )
    ranked = with_running_totals(
        materialize(histogram), ["feature"], ["value"], through="copies"
    )
    when_clauses = " ".join(
        f"WHEN {text(sketch.feature)} THEN array({', '.join(f'{rank}L' for rank in _required_ranks(sketch.n, num_bins))})"
        for sketch in sketches
    )
    matching_ranks_expr = f"filter(CASE feature {when_clauses} END, rank -> rank >= through - copies AND rank < through)"
    order_statistics = ranked.selectExpr(
        "feature", f"explode({matching_ranks_expr}) AS rank", "value"
    ).collect()
    value_at = {(feature, rank): value for feature, rank, value in order_statistics}
    for sketch in sketches:
        quantiles = []
        for rank, remainder in _quantile_positions(sketch.n, num_bins):
            lower = value_at[sketch.feature, rank]
            quantiles.append(
                lower
                + (value_at[sketch.feature, rank + 1] - lower) * (remainder / num_bins)
                if remainder
                else lower
            )
        edges[sketch.feature] = sorted({sketch.lowest, *quantiles, sketch.highest})
    return edges


def compute_float_edges(
    train_df: DataFrame, features: Sequence[str], num_bins: int = QUARTILES
) -> dict[str, list[float]]:
    """Run ``compute_quantile_edges`` on the float and decimal features. Integers are never binned."""
    return compute_quantile_edges(
        train_df,
        [name for name in features if is_continuous(train_df.schema[name])],
        num_bins,
    )


def with_bins(df: DataFrame, edges: Edges) -> DataFrame:
    """Replace each column in ``edges`` with its 0-based bin index. Null, NaN and infinities become null.

    Bins are right-closed and the outermost bins are unbounded, so new data maps to the same bins as the
    training data.
    """
    return _replace_columns(
        df,
        {
            name: bin_index(finite_or_null(quote_identifier(name)), col_edges[1:-1])
            for name, col_edges in edges.items()
        },
    )


def with_string_states(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Convert the feature columns to string-valued states."""
    return _replace_columns(
        df, {name: to_state_string(df.schema[name]) for name in features}
    )


def _replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def _sketch_features(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the count, min, max and approximate quantiles of finite values, one row per feature that has any."""
    if not probabilities:
        raise ValueError("Quantile binning needs at least two bins.")
    percentiles = (
        f"array({', '.join(double(min(max(p, 0), 1)) for p in probabilities)})"
    )
    value_exprs = {name: finite_or_null(quote_identifier(name)) for name in features}
    summaries = {
        name: f"count({expr}), min({expr}), max({expr}), percentile_approx({expr}, {percentiles}, {SKETCH_ACCURACY})"
        for name, expr in value_exprs.items()
    }
    return df.selectExpr(
        stack_rows(summaries, "feature", "n", "lowest", "highest", "sketched")
    ).where("n > 0")


def _clamp_to_brackets(sketch: Row) -> str:
    expr = finite_or_null(quote_identifier(sketch.feature))
    if sketch.n <= SKETCH_ACCURACY:
        return expr
    brackets = zip(sketch.sketched[::2], sketch.sketched[1::2])
    when_clauses = " ".join(
        f"WHEN {expr} <= {double(high)} THEN greatest({expr}, {double(low)})"
        for low, high in brackets
    )
    return (
        f"CASE {when_clauses} WHEN {expr} IS NOT NULL THEN {double(sketch.highest)} END"
    )


def _quantile_positions(count: int, num_bins: int) -> list[tuple[int, int]]:
    """Return ``(rank, remainder)`` for each inner quantile, whose 0-based position is ``rank + remainder / num_bins``."""
    return [divmod((count - 1) * i, num_bins) for i in range(1, num_bins)]


def _required_ranks(count: int, num_bins: int) -> list[int]:
    return sorted(
        {
            rank + offset
            for rank, _ in _quantile_positions(count, num_bins)
            for offset in (0, 1)
        }
    )
