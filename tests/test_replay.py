"""Session replay builds correct snapshots from edge-case messages and avoids unnecessary shuffles."""

from datetime import datetime, timedelta

import pytest

from funnelcast.operators.replay import ELAPSED_SECONDS, build_snapshots
from funnelcast.plans import joins
from funnelcast.queries import evaluation, evaluation_sql
from funnelcast.sources.artifacts import read_archived_tables
from funnelcast.sources.files import write_table
from funnelcast.sources.literals import literal_table
from funnelcast.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, physical_plan, run_sql

MESSAGES_SCHEMA = "message_id BIGINT, session_id BIGINT, sent_at TIMESTAMP_NTZ"
OUTCOMES_SCHEMA = (
    "outcome_id BIGINT, session_id BIGINT, reported_at TIMESTAMP_NTZ, intent INT"
)

# One minute before a DST transition in the Spark session time zone.
START_TIME = datetime(2025, 3, 30, 1, 59)


def make_timestamp(seconds):
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def feed(spark, base_dir, hot):
    """Build a synthetic feed with ties, duplicates, null timestamps and IDs, a null session key and one hot key."""
    offsets = [None, 0, 0, 30, 30.000001, 45, 45, 299, 600, 600.000001]
    events = [
        (key, offset)
        for key in (None, *range(400))
        for offset in offsets[(key or 0) % 7 :]
    ]
    events += [(hot, step / 10) for step in range(7000)] + [(400, None)]
    rows = [
        (message_id, key, make_timestamp(offset))
        for message_id, (key, offset) in enumerate(events)
    ]
    rows += [*rows[::3], (None, 5, make_timestamp(45)), (None, 6, make_timestamp(100))]
    labels = {
        key: (1, 0, 1, None, 2)[(key or 0) % 5] for key in (None, *range(401))
    } | {0: 0}
    outcomes = [
        (revision, key, make_timestamp(revision), label if revision else 1)
        for key, label in labels.items()
        for revision in (0, 1)
    ]
    messages = write_table(
        literal_table(spark, rows, MESSAGES_SCHEMA).repartition(4),
        f"{base_dir}/messages",
    )
    return (
        rows,
        labels,
        messages,
        write_table(
            literal_table(spark, outcomes, OUTCOMES_SCHEMA), f"{base_dir}/outcomes"
        ),
    )


@pytest.mark.parametrize(
    ("hot", "seconds"), [(1, ELAPSED_SECONDS), (None, (60, 30, 60, -5))]
)
def test_snapshots_handle_edge_cases_and_skewed_sessions(spark, tmp_path, hot, seconds):
    rows, labels, messages, outcomes = feed(spark, tmp_path, hot)
    expected = []
    for key, session_rows in brute_force.group_rows(
        [row for row in rows if row[2]], lambda row: row[1]
    ).items():
        session_rows.sort(key=lambda row: (row[2], -1 if row[0] is None else row[0]))
        for elapsed in set(seconds):
            rows_until_cutoff = [
                row
                for row in session_rows
                if row[2] <= session_rows[0][2] + timedelta(seconds=elapsed)
            ]
            if rows_until_cutoff and labels[key] in (0, 1):
                expected.append((*rows_until_cutoff[-1], labels[key], elapsed))
    assert_same_rows(build_snapshots(messages, outcomes, seconds), expected)


def test_no_shuffle_after_label_join(spark, tmp_path):
    plan = physical_plan(build_snapshots(*feed(spark, tmp_path, hot=1)[2:]))
    last_stage = plan[: plan.index("Exchange")]
    assert "Generate" in last_stage and "SortMergeJoin" in last_stage


def test_scores_each_stored_message_once_in_large_table_mode(
    spark, data_dir, nothing_is_small, monkeypatch
):
    join_inputs, original_join = [], joins.salted_join
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    messages, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("session_feed", "session_outcomes")
    )
    build_snapshots(messages, outcomes, models=read_archived_tables(spark, data_dir))
    scoring_input_df = next(df for df in join_inputs if "message_id" in df.columns)
    assert "Exchange" not in physical_plan(scoring_input_df)
    assert (
        scoring_input_df.count()
        == scoring_input_df.select("message_id").distinct().count()
    )


def test_replay_matches_reference_sql_in_large_table_mode(
    spark, data_dir, nothing_is_small
):
    expected = run_sql(evaluation_sql.DECISION_TIME_REPLAY, data_dir)
    assert_same_rows(evaluation.decision_time_replay(spark, data_dir), expected)
