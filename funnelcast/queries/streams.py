"""Queries that run a streaming job over all available feed data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.plans.storage import unique_folder_path
from funnelcast.sources.artifacts import read_archived_tables
from funnelcast.sources.tables import read_table, stream_table
from funnelcast.streaming.learning import LiveIntentTable, LiveQuality
from funnelcast.streaming.monitoring import (
    HighIntentMoments,
    HourlyIntent,
    LatestScores,
)
from funnelcast.streaming.scoring import NetworkScores, TreeScores


def stream_score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message with the funnel network, including messages with missing signals."""
    scores = NetworkScores(spark, unique_folder_path(spark, "network-scores"))
    scores.train_once(read_table(spark, data_dir, "web_sessions"))
    scores.start(_read_message_stream(spark, data_dir)).awaitTermination()
    return scores.read()


def stream_score_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message with a saved, calibrated tree model."""
    scores = TreeScores(spark, unique_folder_path(spark, "tree-scores"))
    scores.train_once(read_table(spark, data_dir, "web_sessions"))
    scores.start(_read_message_stream(spark, data_dir)).awaitTermination()
    return scores.read()


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score of each live session for pricing lookups."""
    view = LatestScores(spark, unique_folder_path(spark, "latest-scores"))
    view.start(
        _read_message_stream(spark, data_dir), read_archived_tables(spark, data_dir)
    ).awaitTermination()
    return view.read()


def stream_hourly_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume and intent by shop and hour, updating the results for late-arriving messages."""
    view = HourlyIntent(spark, unique_folder_path(spark, "hourly-intent"))
    view.start(
        _read_message_stream(spark, data_dir), read_archived_tables(spark, data_dir)
    ).awaitTermination()
    return view.read()


def stream_high_intent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first high-intent message of each live session, for offer decisions."""
    view = HighIntentMoments(spark, unique_folder_path(spark, "high-intent"))
    view.start(
        _read_message_stream(spark, data_dir), read_archived_tables(spark, data_dir)
    ).awaitTermination()
    return view.read()


def stream_live_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily quality metrics on live sessions as outcomes arrive or are corrected."""
    view = LiveQuality(spark, unique_folder_path(spark, "live-quality"))
    outcomes = stream_table(spark, data_dir, "session_outcomes")
    view.start(
        _read_message_stream(spark, data_dir),
        outcomes,
        read_archived_tables(spark, data_dir),
    ).awaitTermination()
    return view.read()


def stream_cpt_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update the intent table from live sessions and their outcomes."""
    view = LiveIntentTable(spark, unique_folder_path(spark, "live-intent-table"))
    view.start(
        _read_message_stream(spark, data_dir),
        stream_table(spark, data_dir, "session_outcomes"),
    ).awaitTermination()
    return view.read()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "session_feed")
