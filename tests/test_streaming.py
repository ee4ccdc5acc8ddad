"""Streaming results match a batch run over the full input, regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelcast.operators.exported_tables import TableScorer
from funnelcast.operators.trees import BoostingSettings, TreeModel
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import SMALL_TABLE_SETTING, materialize
from funnelcast.queries import exports_sql, streams_sql
from funnelcast.sources.artifacts import read_archived_tables
from funnelcast.sources.literals import literal_table
from funnelcast.sources.tables import read_table, stream_table, table_path
from funnelcast.streaming.learning import LiveIntentTable, LiveQuality
from funnelcast.streaming.monitoring import (
    HighIntentMoments,
    HourlyIntent,
    LatestScores,
)
from funnelcast.streaming.runner import REDELIVERY_SETTING, STATE_STORE_SETTING
from funnelcast.streaming.scoring import NetworkScores, TreeScores
from tests.comparing import assert_same_rows, physical_plan, run_sql


@pytest.fixture
def output(spark, tmp_path):
    """Yield a stream output path, with fewer shuffle partitions because each state partition writes its own files."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield str(tmp_path / "output")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def replay(spark, data_dir, tmp_path, output):
    """Stream the feed and outcomes in random order as two micro-batches, then force the second to be reprocessed."""
    input_dir = str(tmp_path / "arrivals")

    def write_input_batch(batch_id):
        for name in ("session_feed", "session_outcomes"):
            table = pq.read_table(table_path(data_dir, name))
            row_order = random.Random(9).sample(range(table.num_rows), table.num_rows)
            Path(table_path(input_dir, name)).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(row_order[batch_id::2]),
                f"{table_path(input_dir, name)}/part-{batch_id}.parquet",
            )

    def run_replay(start_query):
        def process_available_batches():
            inputs = (
                stream_table(spark, input_dir, name)
                for name in ("session_feed", "session_outcomes")
            )
            query = start_query(*inputs)
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        for batch_id in (0, 1):
            write_input_batch(batch_id)
            assert process_available_batches() == [batch_id]
        # Delete the batch's commit log entry to simulate a failure right after the output was written.
        for commit_file in ("1", ".1.crc"):
            Path(output, "progress", "commits", commit_file).unlink()
        assert process_available_batches() == [1]

    return run_replay


@pytest.mark.parametrize(
    ("view_type", "statement"),
    [
        pytest.param(LatestScores, streams_sql.STREAM_LATEST_SCORES, id="latest"),
        pytest.param(HourlyIntent, streams_sql.STREAM_HOURLY_INTENT, id="hourly"),
        pytest.param(
            HighIntentMoments, streams_sql.STREAM_HIGH_INTENT_SESSIONS, id="high"
        ),
    ],
)
def test_late_messages_update_views(
    spark, data_dir, output, replay, view_type, statement
):
    replay(
        lambda messages, _: view_type(spark, output).start(
            messages, read_archived_tables(spark, data_dir)
        )
    )
    assert_same_rows(view_type(spark, output).read(), run_sql(statement, data_dir))
    assert "RocksDB" in Path(output, "progress", "offsets", "0").read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_later_messages_and_labels_update_quality_metrics(
    spark, data_dir, output, replay
):
    replay(
        lambda *inputs: LiveQuality(spark, output).start(
            *inputs, read_archived_tables(spark, data_dir)
        )
    )
    assert_same_rows(
        LiveQuality(spark, output).read(),
        run_sql(streams_sql.STREAM_LIVE_QUALITY, data_dir),
    )


def test_retracts_counts_and_drops_zero_count_combinations(
    spark, data_dir, output, replay
):
    replay(lambda *inputs: LiveIntentTable(spark, output).start(*inputs))
    assert_same_rows(
        LiveIntentTable(spark, output).read(),
        run_sql(streams_sql.STREAM_CPT_REFRESH, data_dir),
    )


def test_redelivery_window_deduplicates_without_dropping_late_messages(
    spark, data_dir, output, tmp_path
):
    feed = pq.read_table(table_path(data_dir, "session_feed")).sort_by(
        [("received_at", "descending")]
    )
    feed_dir = Path(table_path(str(tmp_path), "session_feed"))
    feed_dir.mkdir()
    view = HourlyIntent(spark, output)
    spark.conf.set(REDELIVERY_SETTING, "1 hour")
    try:
        for batch_index, batch in enumerate([feed.slice(0, 100), feed]):
            pq.write_table(batch, feed_dir / f"part-{batch_index}.parquet")
            query = view.start(
                stream_table(spark, str(tmp_path), "session_feed"),
                read_archived_tables(spark, data_dir),
            )
            query.awaitTermination()
    finally:
        spark.conf.unset(REDELIVERY_SETTING)
    assert query.lastProgress.stateOperators[0].operatorName == "dedupeWithinWatermark"
    assert_same_rows(view.read(), run_sql(streams_sql.STREAM_HOURLY_INTENT, data_dir))


def test_small_batch_does_not_shuffle_large_model_archive(
    spark, data_dir, nothing_is_small
):
    scorer = TableScorer(read_archived_tables(spark, data_dir))
    spark.conf.unset(SMALL_TABLE_SETTING)
    scored_df = scorer.score_batch(
        materialize(read_table(spark, data_dir, "session_feed").distinct())
    )
    assert "Exchange hash" not in physical_plan(scored_df)
    expected = run_sql(exports_sql.SCORE_WITH_SAVED_CPT, data_dir)
    assert_same_rows(scored_df.select(expected.column_names), expected)


def test_network_scores_each_message_once(spark, data_dir, output, replay):
    scores = NetworkScores(spark, output)
    sessions = read_table(spark, data_dir, "web_sessions")
    scores.train_once(sessions)
    scores.train_once(sessions.where("false"))
    replay(lambda messages, _: scores.start(messages))
    assert_same_rows(
        scores.read(), run_sql(streams_sql.STREAM_SCORE_SESSIONS, data_dir)
    )


def test_streamed_value_is_unseen_when_signal_was_all_null_in_training(
    spark, data_dir, output
):
    scores = NetworkScores(spark, output)
    sessions = read_table(spark, data_dir, "web_sessions")
    scores.train_once(
        sessions.selectExpr("* EXCEPT (device)", "string(NULL) AS device")
    )
    scores.start(stream_table(spark, data_dir, "session_feed")).awaitTermination()
    scored_df = scores.read().join(
        read_table(spark, data_dir, "session_feed"), "message_id"
    )
    non_fallback_df = (
        scored_df.where("p_intent != 0.5").selectExpr("device IS NULL").distinct()
    )
    assert_same_rows(non_fallback_df, [(True,)])


def test_streaming_salted_join_matches_null_keys(spark, data_dir, nothing_is_small):
    codes = materialize(
        literal_table(spark, [(None, 0), ("mobile", 1)], "device STRING, code INT")
    )
    joined_df = lookup_join(
        stream_table(spark, data_dir, "session_feed").select("message_id", "device"),
        codes,
        ["device"],
    )
    joined_df.writeStream.format("memory").queryName("coded").trigger(
        availableNow=True
    ).start().awaitTermination()
    messages = (
        read_table(spark, data_dir, "session_feed")
        .select("message_id", "device")
        .collect()
    )
    assert_same_rows(
        spark.table("coded"),
        [(*row, {None: 0, "mobile": 1}.get(row.device)) for row in messages],
    )


def test_tree_model_scores_each_message_once_without_retraining(
    spark, data_dir, output, replay
):
    scores = TreeScores(spark, output)
    sessions = read_table(spark, data_dir, "web_sessions")
    scores.train_once(sessions, BoostingSettings(rounds=30))
    scores.train_once(sessions.where("false"))
    replay(lambda messages, _: scores.start(messages))
    batch_scores_df = TreeModel.load(spark, f"{output}/model").score(
        read_table(spark, data_dir, "session_feed")
    )
    assert_same_rows(
        scores.read(),
        batch_scores_df.select(scores.read().columns).distinct().collect(),
    )
