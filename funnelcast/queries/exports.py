"""Queries to audit, convert, explain and score with exported intent conditional probability tables (CPTs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.fit_then_explain import run_explaining_stage, run_fitting_stage
from funnelcast.jobs.table_analysis import (
    build_inventory,
    run_analysis,
    run_explainer,
    run_long_to_wide,
    run_wide_to_long,
)
from funnelcast.operators.explain import TOP_FEATURES, Explanation
from funnelcast.operators.exported_tables import TableScorer, audit_tables, parent_edges
from funnelcast.plans.storage import unique_folder_path
from funnelcast.schema import KEY
from funnelcast.sources.artifacts import MODEL_KEYS, read_archived_tables, read_archive
from funnelcast.sources.tables import read_table
from funnelcast.sources.wide_tables import WideTables

PREVIEWED_EFFECTS = 20


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived model's exports, their row counts, and whether the model can be analysed."""
    return build_inventory(read_archive(spark, data_dir))


def cpt_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's CPT is complete and normalized, and count its uninformative combinations."""
    return audit_tables(read_archived_tables(spark, data_dir))


def cpt_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each long-format CPT to one row per intent state and one column per combination, and return the cells."""
    return run_long_to_wide(
        read_archived_tables(spark, data_dir), unique_folder_path(spark, "wide-tables")
    )


def cpt_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each parseable wide-format CPT to long format."""
    return run_wide_to_long(
        read_table(spark, data_dir, "past_cpt_wide_lines"),
        MODEL_KEYS,
        unique_folder_path(spark, "long-tables"),
    )


def cpt_positive_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract purchase probabilities from wide-format CPTs, inferring each table's positive class label."""
    return WideTables(
        read_table(spark, data_dir, "past_cpt_wide_lines"), MODEL_KEYS
    ).positive_cells()


def cpt_positive_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase probability for each parent combination in the long-format CPTs."""
    return read_archived_tables(spark, data_dir).positive_slice()


def cpt_overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean purchase probability over parent combinations, the baseline for marginal effects."""
    return Explanation(read_archived_tables(spark, data_dir), features=[]).overall()


def direct_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the parent nodes of intent from each model's CPT."""
    return parent_edges(read_archived_tables(spark, data_dir))


def mutual_information_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten features by mutual information with intent."""
    return Explanation(read_archived_tables(spark, data_dir)).ranking(TOP_FEATURES)


def marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature state's expected purchase probability and its difference from the model's mean."""
    return Explanation(read_archived_tables(spark, data_dir)).effects()


def effects_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty marginal effects per model, in feature and state order."""
    return marginal_effects(spark, data_dir).where(f"list_no <= {PREVIEWED_EFFECTS}")


def sensitivity_table(
    spark: SparkSession, data_dir: str, feature: str = "traffic_source"
) -> DataFrame:
    """Rank the states of ``feature`` by expected purchase probability for each model."""
    return (
        Explanation(read_archived_tables(spark, data_dir), [feature])
        .sensitivity(feature)
        .drop("feature", "mi_bits")
    )


def cpt_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived model's most informative feature and the metrics of its saved predictions."""
    return run_analysis(
        read_archive(spark, data_dir), unique_folder_path(spark, "table-analysis")
    )


def cpt_explainer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-state marginal effects of each archived model's most informative feature."""
    return run_explainer(
        read_archived_tables(spark, data_dir),
        unique_folder_path(spark, "table-explainer"),
    )


def fit_then_explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and export the intent CPT, then compute marginal effects using only the exported file."""
    output_dir = unique_folder_path(spark, "fit-then-explain")
    run_fitting_stage(read_table(spark, data_dir, "web_sessions"), output_dir)
    return run_explaining_stage(spark, output_dir)


def score_with_saved_cpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live message with its model's exported CPT and deduplicate; unmatched messages get a null score."""
    scored = TableScorer(read_archived_tables(spark, data_dir)).score(
        read_table(spark, data_dir, "session_feed")
    )
    return scored.select("message_id", KEY, *MODEL_KEYS, "p_intent").distinct()
