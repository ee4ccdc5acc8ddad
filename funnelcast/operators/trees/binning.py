"""Discretize numeric and categorical features into ordinal bins. Bin 0 holds missing or uninformative values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    double,
    alias_expressions,
    over,
    quote_identifier,
    text,
)
from funnelcast.functions.states import (
    bin_index,
    finite_or_null,
    is_categorical,
    stack_rows,
    to_state_string,
)
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import Materialized, materialize

MAX_BINS = 32

# A category's purchase rate is smoothed towards the overall rate with a pseudocount of RATE_PRIOR_SESSIONS. It is
# significant if it still differs from the overall rate by more than SIGNIFICANCE_STD_ERRORS standard errors.
RATE_PRIOR_SESSIONS = 20
SIGNIFICANCE_STD_ERRORS = 2


@dataclass(frozen=True)
class Binning:
    """Fitted bin mapping. Numeric features are split at ``borders``; all others are looked up in ``categories``."""

    features: Sequence[str]
    borders: dict[str, list[float]]
    categories: Materialized | None

    @property
    def columns(self) -> list[str]:
        return [f"_bin{position}" for position in range(len(self.features))]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add one bin index column per feature, named as in ``columns``."""
        numeric_bin_exprs = []
        for name, bin_col in zip(self.features, self.columns):
            if name in self.borders:
                value_expr = f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL)"
                numeric_bin_exprs.append(
                    f"coalesce({bin_index(value_expr, self.borders[name])} + 1, 0) AS {bin_col}"
                )
            else:
                category_bins = self.categories.bounding(
                    self.categories.frame.where(f"feature = {text(name)}").drop(
                        "feature"
                    )
                )
                keyed_df = df.selectExpr(
                    "*", f"{to_state_string(df.schema[name])} AS _category"
                )
                joined_df = lookup_join(keyed_df, category_bins, ["_category"])
                df = joined_df.selectExpr(
                    "* EXCEPT (_category, _bin)", f"coalesce(_bin, 0) AS {bin_col}"
                )
        return df.selectExpr("*", *numeric_bin_exprs)


def fit_binning(
    counts_df: DataFrame,
    features: Sequence[str],
    overall_rate: float,
    max_bins: int = MAX_BINS,
) -> Binning:
    """Fit up to ``max_bins`` bins per feature from training counts with ``n`` and ``positives`` columns.

    Columns with a numeric data type are treated as numeric features and all others as categorical.
    """
    if not 2 <= max_bins <= 255:
        raise ValueError(f"The number of bins must lie from 2 to 255, not {max_bins}.")
    categorical_cols = [
        name for name in features if is_categorical(counts_df.schema[name])
    ]
    numeric_cols = [name for name in features if name not in categorical_cols]
    value_exprs = {
        name: f"CAST(NULL AS DOUBLE), {to_state_string(counts_df.schema[name])}"
        for name in categorical_cols
    }
    value_exprs |= {
        name: f"{finite_or_null(quote_identifier(name))}, CAST(NULL AS STRING)"
        for name in numeric_cols
    }
    value_counts = materialize(
        counts_df.selectExpr(
            stack_rows(value_exprs, "feature", "number", "_category"), "n", "positives"
        )
        .groupBy("feature", "number", "_category")
        .agg(*alias_expressions(n="sum(n)", positives="sum(positives)"))
    )
    return Binning(
        list(features),
        (
            _fit_numeric_borders(
                value_counts.where("number IS NOT NULL"), numeric_cols, max_bins
            )
            if numeric_cols
            else {}
        ),
        (
            _fit_category_bins(
                value_counts.where("_category IS NOT NULL"), overall_rate, max_bins
            )
            if categorical_cols
            else None
        ),
    )


def _fit_numeric_borders(
    value_counts: Materialized, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Compute bin borders: one bin per distinct value if there are at most ``max_bins``, otherwise quantile bins."""
    totals_df = value_counts.frame.groupBy("feature").agg(
        *alias_expressions(distinct_values="count(*)", total="sum(n)")
    )
    # Safe to collect: either condition keeps at most max_bins rows per feature.
    border_rows = (
        lookup_join(
            with_running_totals(value_counts, ["feature"], ["number"], through="n"),
            value_counts.bounding(totals_df),
            ["feature"],
        )
        .where(
            f"distinct_values <= {max_bins} OR through * {max_bins} div total > (through - n) * {max_bins} div total"
        )
        .select("feature", "number")
        .collect()
    )
    return {
        name: sorted(border for feature, border in border_rows if feature == name)[:-1]
        for name in features
    }


def _fit_category_bins(
    value_counts: Materialized, overall_rate: float, max_bins: int
) -> Materialized:
    """Map each ``_category`` to a ``_bin``, using the same rule regardless of cardinality.

    The most frequent categories that occur more than once each get their own bin, ordered by smoothed purchase rate.
    Other categories are assigned to the bin with the nearest rate if they differ significantly from the overall rate.
    The rest are treated as missing, like unseen categories, which prevents target leakage from rare categories.
    """
    weight = f"(n + {RATE_PRIOR_SESSIONS})"
    prior_rate = double(overall_rate)
    rates_df = value_counts.frame.where("n > 1").selectExpr(
        "*", f"{prior_rate} + (positives - n * {prior_rate}) / {weight} AS rate"
    )
    top_categories_df = (
        rates_df.selectExpr(
            "*", f"row_number() {over(['feature'], 'n DESC, _category')} AS place"
        )
        .where(f"place <= {max_bins}")
        .groupBy("feature")
        .agg(
            *alias_expressions(
                openers="sort_array(collect_list(struct(rate, _category)))"
            )
        )
    )
    is_significant = f"abs(rate - {prior_rate}) > {SIGNIFICANCE_STD_ERRORS} * sqrt({prior_rate} * (1 - {prior_rate}) / {weight})"
    nearest_bin = "array_min(transform(openers, (opener, i) -> struct(abs(opener.rate - rate) AS gap, i + 1 AS bin))).bin"
    dedicated_bin = "nullif(int(array_position(openers._category, _category)), 0)"
    return materialize(
        lookup_join(rates_df, value_counts.bounding(top_categories_df), ["feature"])
        .selectExpr(
            "feature",
            "_category",
            f"coalesce({dedicated_bin}, IF({is_significant}, {nearest_bin}, NULL)) AS _bin",
        )
        .where("_bin IS NOT NULL")
    )
