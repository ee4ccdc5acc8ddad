"""Queries to build, profile, discretize, encode and split the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.preparation import (
    merge_source,
    read_merged,
    run_discretization,
    run_inspection,
    run_label_encoding,
    run_split,
)
from funnelcast.operators.discretize import approximate_quantiles
from funnelcast.operators.sessions import (
    available_features,
    build_daily_sessions,
    filter_labelled,
)
from funnelcast.operators.states import (
    estimate_state_counts,
    ordered_states,
    state_drift,
)
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.ordering import get_latest_rows
from funnelcast.plans.storage import unique_folder_path
from funnelcast.schema import (
    HELD_OUT_SHARE,
    KEY,
    LABEL,
    SEED,
    SIGNALS,
    TEXT_SIGNALS,
    TRACKER_COLUMN_MAPPING,
)
from funnelcast.sources.sessions import read_sessions
from funnelcast.sources.tables import read_table, table_path

# Maps each float column in web_sessions to its bin column name.
FLOAT_BINS = {"dwell_seconds": "dwell_bin", "cart_value": "cart_bin"}


def sessions_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled session per user and day from the event log and customer records."""
    return build_daily_sessions(
        read_table(spark, data_dir, "events"), read_table(spark, data_dir, "customer")
    )


def unify_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge labelled sessions from both trackers into one deduplicated table with canonical signal names."""
    output_dir = unique_folder_path(spark, "merged-sessions")
    # Only the behaviour tracker emits duplicate sessions.
    behaviour_sessions = read_table(spark, data_dir, "behaviour_sessions").distinct()
    run_concurrently(
        spark,
        lambda: merge_source(
            read_table(spark, data_dir, "web_sessions"), "web", output_dir
        ),
        lambda: merge_source(
            behaviour_sessions, "behaviour", output_dir, TRACKER_COLUMN_MAPPING
        ),
    )
    return read_merged(spark, output_dir)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training columns from labelled sessions: the key, available signals and binary label."""
    sessions = read_sessions(spark, table_path(data_dir, "web_sessions"))
    return filter_labelled(sessions).select(KEY, *available_features(sessions), LABEL)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type and value count of each ``web_sessions`` column."""
    return run_inspection(read_sessions(spark, table_path(data_dir, "web_sessions")))


def approx_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate feature's cardinality to assess its impact on CPT size."""
    candidates = [
        *SIGNALS,
        "shop_id",
        "visitor_id",
        "page_views",
        "campaign",
        "landing_path",
    ]
    return estimate_state_counts(
        read_table(spark, data_dir, "web_sessions"), candidates
    )


def state_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ordered states of each discrete variable with their labelled session counts."""
    sessions = filter_labelled(read_table(spark, data_dir, "web_sessions"))
    states = ordered_states(
        sessions, [*SIGNALS, "logged_in", "page_views", "campaign", LABEL]
    )
    return states.frame.toDF("variable_name", "state", "ordinal", "sessions")


def feed_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each signal's state distribution between the training data and the latest message per live session."""
    messages = read_table(spark, data_dir, "session_feed").select(
        KEY, "sent_at", "message_id", *SIGNALS
    )
    latest_messages = get_latest_rows(messages, [KEY], ["sent_at", "message_id"])
    return state_drift(
        filter_labelled(read_table(spark, data_dir, "web_sessions")),
        latest_messages,
        SIGNALS,
    )


def discretize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the features of all sessions, binning float columns at the labelled sessions' quartiles."""
    features = [*SIGNALS, "logged_in", "page_views", *FLOAT_BINS]
    sessions = read_table(spark, data_dir, "web_sessions").select(KEY, *features, LABEL)
    return run_discretization(
        sessions, features, unique_folder_path(spark, "discretization")
    ).withColumnsRenamed(FLOAT_BINS)


def approx_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the float features in a single pass, with a relative rank error of at most 0.001."""
    sessions = filter_labelled(read_table(spark, data_dir, "web_sessions"))
    return approximate_quantiles(sessions, list(FLOAT_BINS)).withColumnRenamed(
        "edge_no", "quartile"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode string features, including high-cardinality ``campaign``, as consecutive integers in sorted order."""
    features = [*TEXT_SIGNALS, "campaign"]
    sessions = read_table(spark, data_dir, "web_sessions").select(KEY, *features)
    return run_label_encoding(
        sessions, features, unique_folder_path(spark, "label-encoding")
    ).drop(*features)


def stratified_split(
    spark: SparkSession, data_dir: str, share: float = HELD_OUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign labelled sessions to a reproducible train/holdout split (80/20 by default) with exact class proportions."""
    sessions = read_table(spark, data_dir, "web_sessions").select(KEY, LABEL)
    return run_split(sessions, unique_folder_path(spark, "split"), share, seed)
