"""Two-stage fit and explain workflow. The stages share only an exported file, so the second can be rerun alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.funnel_network import train_funnel
from funnelcast.operators.explain import Explanation
from funnelcast.operators.exported_tables import SUM_TOLERANCE, audit_tables
from funnelcast.plans.actions import run_concurrently
from funnelcast.schema import LABEL, SEED
from funnelcast.sources.files import write_csv
from funnelcast.sources.networks import export_long_table, read_long_table
from funnelcast.sources.outputs import long_table_path


def run_fitting_stage(sessions: DataFrame, output: str, seed: int = SEED) -> None:
    """Fit the funnel network on the training split and export its intent table as long-format CSV."""
    export_long_table(train_funnel(sessions, seed).network, LABEL, output)


def run_explaining_stage(spark: SparkSession, output: str) -> DataFrame:
    """Write and return the effect of each feature state in the exported table.

    The table must exist, and its probabilities must sum to 1 for every combination of parent states.
    """
    path = long_table_path(output, LABEL)
    table = read_long_table(spark, path)
    bad_sums, explanation = run_concurrently(
        spark,
        lambda: audit_tables(table).select("bad_sums").first().bad_sums,
        lambda: Explanation(table),
    )
    if bad_sums:
        raise ValueError(
            f"{bad_sums} combinations in {path} do not sum to 1 within {SUM_TOLERANCE}."
        )
    effects = explanation.states().select(
        "feature", "state", "expected_p_intent_1", "delta_vs_overall", "mi_bits"
    )
    return write_csv(effects, f"{output}/effects.csv")
