"""Refit a network so that sessions with missing features contribute to every conditional probability table (CPT)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.functions.sql import alias_expressions, over
from funnelcast.operators.elimination import with_factor_products
from funnelcast.operators.network import Network, encode_counts, estimate_cpts
from funnelcast.operators.sessions import filter_labelled
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize

ITERATIONS = 10


def refit_with_missing(
    network: Network, counts: DataFrame, iterations: int = ITERATIONS
) -> Network:
    """Run expectation-maximization (Dempster, Laird and Rubin, 1977) on the counts used to fit ``network``.

    The E-step distributes each pattern's session count across its completions in proportion to their joint
    probability with the label. The M-step re-estimates all CPTs from these expected counts. Completions are
    enumerated once, sessions are not rescanned, and the CPTs are checkpointed after every iteration.
    """
    layout = network.layout
    patterns = encode_counts(layout, filter_labelled(counts, layout.target)).selectExpr(
        "*", "_assignment AS _pattern"
    )
    unobserved = f"filter(sequence(0, {len(layout.features)}), i -> _assignment[i] IS NULL AND _widths[i] > 0)"
    completions = materialize(
        layout.fill_in(layout.attach(patterns, "_widths"), unobserved).drop(
            "_widths", "_number"
        )
    )
    assignments = materialize(
        completions.frame.select(*layout.keys, "_assignment").distinct()
    )
    for _ in range(iterations):
        expected_counts = (
            lookup_join(
                completions.frame,
                assignments.bounding(with_factor_products(network, assignments.frame)),
                assignments.frame.columns,
            )
            .selectExpr(
                "*",
                f"n * _product / sum(_product) {over([*layout.by, '_pattern'])} AS _share",
            )
            .groupBy(*layout.keys, "_assignment")
            .agg(*alias_expressions(n="sum(_share)"))
        )
        network = estimate_cpts(layout, expected_counts, network.prior_weight)
    return network
