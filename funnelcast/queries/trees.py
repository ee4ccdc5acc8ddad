"""Queries that train, calibrate, tune, save and compare boosted tree models on session data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs import boosted_trees as jobs
from funnelcast.operators.trees import boost
from funnelcast.plans.storage import unique_folder_path
from funnelcast.schema import KEY, LABEL, SIGNALS
from funnelcast.sources.sessions import read_sessions
from funnelcast.sources.tables import read_table, table_path

MIXED_FEATURES = (
    *SIGNALS,
    "logged_in",
    "page_views",
    "dwell_seconds",
    "cart_value",
    "campaign",
)


def boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training split and return raw and calibrated scores for held-out web sessions."""
    sessions = read_sessions(spark, table_path(data_dir, "web_sessions"))
    return jobs.run_boosted_trees(
        sessions, unique_folder_path(spark, "boosted-trees")
    ).predictions


def encoded_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out behaviour sessions with trees trained on label-encoded features."""
    sessions = read_table(spark, data_dir, "behaviour_sessions")
    return jobs.run_encoded_trees(
        sessions, unique_folder_path(spark, "encoded-trees")
    ).predictions


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mixed-type training data: session and purchase counts per distinct combination of feature bins."""
    data, _ = jobs.split_for_trees(
        read_table(spark, data_dir, "web_sessions"), MIXED_FEATURES
    )
    return data.cells.frame.toDF(
        "held_out", *(f"{name}_bin" for name in MIXED_FEATURES), "n", "positives"
    )


def trees_mixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out sessions with trees trained on mixed-type features, including high-cardinality ``campaign``."""
    data, held_out = jobs.split_for_trees(
        read_table(spark, data_dir, "web_sessions"), MIXED_FEATURES
    )
    return (
        boost(data)
        .model.score_raw(held_out, "p_intent")
        .selectExpr(KEY, f"{LABEL} AS y", "p_intent")
    )


def trees_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss and validation AUROC for each of 500 boosting rounds, and identify the best round."""
    data, _ = jobs.split_for_trees(read_table(spark, data_dir, "web_sessions"), SIGNALS)
    return jobs.learning_curve(data, boost(data, jobs.SHORT_RUN))


def trees_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's feature importance as a percentage of the total prediction change across tree splits."""
    data, _ = jobs.split_for_trees(read_table(spark, data_dir, "web_sessions"), SIGNALS)
    return jobs.write_importances(
        spark, boost(data).model, unique_folder_path(spark, "feature-importances")
    )


def trees_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over two depths and two learning rates, reporting held-out AUROC on a fixed split."""
    data, _ = jobs.split_for_trees(read_table(spark, data_dir, "web_sessions"), SIGNALS)
    return jobs.search_parameters(data)


def trees_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session with the same model before and after a save/load round trip."""
    return jobs.run_saved_model_scoring(
        read_table(spark, data_dir, "web_sessions"),
        unique_folder_path(spark, "saved-trees"),
    )


def trees_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each session's tree score into per-signal contributions, to compare with the network's explanations."""
    return jobs.explain_scores(read_table(spark, data_dir, "web_sessions"))


def trees_separate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and calibrated scores for the calibration set and a separate test fold."""
    sessions = read_table(spark, data_dir, "web_sessions")
    return jobs.run_separate_calibration(
        sessions, unique_folder_path(spark, "calibrated-trees")
    ).predictions


def network_versus_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same held-out sessions with both the intent table and boosted trees."""
    sessions = read_table(spark, data_dir, "web_sessions")
    return jobs.run_network_versus_trees(
        sessions, unique_folder_path(spark, "network-versus-trees")
    )
