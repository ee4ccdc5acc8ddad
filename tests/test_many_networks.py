"""Test that many small networks are evaluated within their assigned partitions and match per-network results."""

import random

import pytest

from funnelcast.operators.inference import marginals, score
from funnelcast.operators.network import (
    count_patterns,
    encode_counts,
    fit_network,
    format_cpts,
)
from funnelcast.plans.storage import SMALL_TABLE_SETTING
from funnelcast.sources.files import write_table
from funnelcast.sources.literals import literal_table
from tests import brute_force
from tests.brute_force import ReferenceNetwork
from tests.comparing import assert_same_rows, physical_plan

SESSIONS_SCHEMA = "file_id BIGINT, device STRING, used_search INT, intent INT"
EDGES = [("device", "used_search"), ("device", "intent"), ("used_search", "intent")]
FILE_IDS = (None, *range(1, 8))
DEVICES = ("", *(f"device{i}" for i in range(11)))


@pytest.fixture(scope="module")
def sessions(spark, tmp_path_factory):
    """Generate synthetic sessions with a null file ID, empty strings, null signals and labels, and duplicate rows."""
    rng = random.Random(7)
    rows = [
        (
            file_id,
            rng.choice([None, *DEVICES]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, 1, None]),
        )
        for file_id in FILE_IDS
        for _ in range(80)
    ]
    return write_table(
        literal_table(spark, rows + rows[:30], SESSIONS_SCHEMA),
        str(tmp_path_factory.mktemp("sessions")),
    )


@pytest.fixture(scope="module", params=["broadcast counts", "dealt counts"])
def networks(spark, sessions, request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("funnelcast.operators.layout.MAX_FAN_OUT", 100)
        patch.setattr("funnelcast.plans.storage.ONE_PARTITION_ROWS", 0)
        if request.param == "dealt counts":
            spark.conf.set(SMALL_TABLE_SETTING, 20_000)
            request.addfinalizer(lambda: spark.conf.unset(SMALL_TABLE_SETTING))
        fitted = fit_network(
            count_patterns(sessions, sessions.columns), EDGES, by=["file_id"]
        )
        assert fitted.layout.is_large and fitted.cells.small == (
            request.param == "broadcast counts"
        )
        yield fitted


def get_downstream_shuffles(df, plan_node):
    """Count the shuffles downstream of a node on the physical plan's leftmost branch."""
    plan = physical_plan(df)
    return plan[: plan.index(plan_node)].count(" Exchange ")


def test_networks_spanning_multiple_tasks_match_brute_force(
    spark, sessions, networks, monkeypatch
):
    monkeypatch.setattr("funnelcast.plans.colocation.TASK_ROWS", 60)
    files = brute_force.group_rows(
        brute_force.labelled(sessions.toArrow().to_pylist()), lambda row: row["file_id"]
    )
    references = {
        file_id: ReferenceNetwork(rows, EDGES, 10) for file_id, rows in files.items()
    }
    unknown_rows = [(99, "", 1, 1), (1, "unseen", 1, 1)]
    expected = [
        (*row, references[row.file_id].score(row.asDict()))
        for row in sessions.collect()
    ]
    scored_df = score(
        networks, sessions.union(literal_table(spark, unknown_rows, SESSIONS_SCHEMA))
    )
    assert_same_rows(scored_df, expected + [(*row, 0.5) for row in unknown_rows])
    expected_cells = [
        (file_id, *cell)
        for file_id, network in references.items()
        for cell in network.cells()
    ]
    assert_same_rows(format_cpts(networks), expected_cells)
    assert score(networks, sessions.where("file_id = 99")).isEmpty()


def test_marginals_shuffle_only_aggregated_completions(sessions, networks):
    queries_df = (
        sessions.drop("intent")
        .distinct()
        .selectExpr("*", "CAST(NULL AS INT) AS node_no")
    )
    assert (
        get_downstream_shuffles(
            marginals(networks, queries_df), "Generate explode(sequence"
        )
        == 2
    )


def test_expanded_cpts_are_not_shuffled(networks):
    assert (
        get_downstream_shuffles(format_cpts(networks), "Generate explode(sequence") == 0
    )


def test_encoded_patterns_are_not_shuffled(sessions, networks):
    encoded_df = encode_counts(networks.layout, sessions.selectExpr("*", "1 AS n"))
    assert get_downstream_shuffles(encoded_df, "Generate posexplode") == 0
