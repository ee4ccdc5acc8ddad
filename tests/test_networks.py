"""Test Bayesian network fitting and inference against worked examples and brute-force enumeration."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import pairwise, permutations
from unittest.mock import Mock

import pytest

from funnelcast.functions.probability import log_gamma
from funnelcast.operators import elimination, layout, structure
from funnelcast.operators.elimination import plan_elimination_stages
from funnelcast.operators.graphs import validate_graphs, funnel_edges
from funnelcast.operators.inference import missing_feature_posteriors, score
from funnelcast.operators.network import (
    count_patterns,
    encode_counts,
    fit_funnel,
    fit_network,
    format_cpts,
)
from funnelcast.plans import expansion
from funnelcast.plans.storage import SMALL_TABLE_SETTING
from funnelcast.queries import evaluation, fitting, scoring, uploads, uploads_sql
from funnelcast.schema import SIGNALS
from funnelcast.sources import files
from funnelcast.sources.literals import literal_table
from funnelcast.sources.networks import load_network, save_network
from funnelcast.sources.tables import read_table
from tests import brute_force
from tests.brute_force import ReferenceNetwork
from tests.comparing import assert_same_rows, physical_plan, run_sql
from tests.odd_data import read_rows

TRIANGLE = [("a", "b"), ("a", "intent"), ("b", "intent")]
TRIANGLE_ROWS = [(0, 0, 0)] * 3 + [
    (0, 0, 1),
    (1, 0, 0),
    (1, 1, 1),
    (1, 1, 1),
    (1, 1, 0),
]
TRIANGLE_SCORES = [
    (0, 0, 9 / 34),
    (0, 1, 1 / 2),
    (1, 0, 1 / 10),
    (1, 1, 17 / 26),
    (0, None, 5 / 18),
    (1, None, 1 / 2),
    (None, 0, 5 / 22),
    (None, 1, 9 / 14),
    (None, None, 7 / 18),
]


@pytest.fixture(scope="module")
def triangle_counts(spark):
    return count_patterns(
        literal_table(spark, TRIANGLE_ROWS, "a INT, b INT, intent INT"),
        ["a", "b", "intent"],
    )


@pytest.fixture(scope="module")
def triangle(triangle_counts):
    return fit_network(triangle_counts, TRIANGLE, prior_weight=1)


@pytest.fixture(scope="module")
def sessions(data_dir):
    return brute_force.labelled(read_rows(data_dir, "web_sessions"))


@pytest.fixture(scope="module")
def complete_sessions(sessions):
    return [row for row in sessions if all(row[name] is not None for name in SIGNALS)]


@pytest.fixture(scope="module")
def usable_graphs(data_dir):
    graphs = {}
    rows_by_graph = brute_force.group_rows(
        read_rows(data_dir, "network_edges"), lambda row: row["graph_id"]
    )
    for graph_id, rows in rows_by_graph.items():
        edges = {(row["parent_node"], row["child_node"]) for row in rows}
        nodes = {name for edge in edges for name in edge}
        if {"intent"} <= nodes <= {"intent", *SIGNALS} and brute_force.is_acyclic(
            edges
        ):
            graphs[graph_id] = edges
    return graphs


def make_evidence_df(spark, rows):
    return literal_table(spark, [row[:2] for row in rows], "a INT, b INT")


def test_funnel_edges_do_not_connect_across_missing_step():
    assert len(funnel_edges()) == 12
    features = ["traffic_source", "applied_filters", "added_to_cart"]
    assert funnel_edges(features) == [
        ("applied_filters", "added_to_cart"),
        *((name, "intent") for name in features),
    ]


def test_cpts_match_worked_example(triangle):
    assert_same_rows(
        format_cpts(triangle).where("state = '1' AND node != 'intent'"),
        [
            ("a", "<no_parents>", "1", 4, 1 / 2),
            ("b", "a=0", "1", 0, 1 / 18),
            ("b", "a=1", "1", 3, 13 / 18),
        ],
    )


def test_saved_network_posteriors_match_worked_example(spark, triangle, tmp_path):
    save_network(triangle, str(tmp_path))
    assert_same_rows(
        score(
            load_network(spark, str(tmp_path)), make_evidence_df(spark, TRIANGLE_SCORES)
        ),
        TRIANGLE_SCORES,
    )


def test_missing_column_is_marginalized(spark, triangle):
    assert_same_rows(
        score(triangle, literal_table(spark, [(1, 0)], "b INT, intent INT")),
        [(1, 0, 9 / 14)],
    )


def test_score_uses_per_group_network_including_null_key(spark):
    rows = [(None, *row) for row in TRIANGLE_ROWS] + [
        (1, a, b, 1 - intent) for a, b, intent in TRIANGLE_ROWS
    ]
    sessions = literal_table(spark, rows, "shop INT, a INT, b INT, intent INT")
    networks = fit_network(
        count_patterns(sessions, sessions.columns), TRIANGLE, 1, by=["shop"]
    )
    expected = [(None, 1, 9 / 14), (1, 1, 5 / 14), (2, 1, 1 / 2)]
    assert_same_rows(
        score(
            networks,
            literal_table(spark, [row[:2] for row in expected], "shop INT, b INT"),
        ),
        expected,
    )


def test_distributing_completions_across_tasks_preserves_scores(
    spark, triangle, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_FAN_OUT", 1)
    monkeypatch.setattr(expansion, "MAX_FAN_OUT", 3)
    assert_same_rows(
        score(triangle, make_evidence_df(spark, TRIANGLE_SCORES)), TRIANGLE_SCORES
    )


@pytest.mark.parametrize(
    ("policy", "expected"), [("uniform", 1 / 2), ("missing", 9 / 14)]
)
def test_unknown_state_follows_policy(spark, triangle, policy, expected):
    assert_same_rows(
        score(triangle, make_evidence_df(spark, [(7, 1)]), on_unknown=policy),
        [(7, 1, expected)],
    )


def test_unknown_state_raises_with_error_policy(spark, triangle):
    with pytest.raises(Exception, match="unknown state 7"):
        score(triangle, make_evidence_df(spark, [(7, 1)]), on_unknown="error")


@pytest.mark.parametrize(
    ("edges", "message"),
    [
        ([("a", "b"), ("b", "a")], "cycle"),
        ([("a", "a")], "cycle"),
        ([("c", "intent")], "unknown columns: c"),
    ],
)
def test_fit_network_rejects_invalid_edges(triangle_counts, edges, message):
    with pytest.raises(ValueError, match=message):
        fit_network(triangle_counts, edges)


def test_supports_high_cardinality_feature(spark):
    sessions = spark.range(40_000).selectExpr(
        "concat('page ', id % 20000) AS page", "int(id % 2) AS intent"
    )
    network = fit_network(
        count_patterns(sessions, sessions.columns),
        [("page", "intent")],
        prior_weight=20_000,
    )
    expected = [("page 19999", 2.5 / 3), ("page 0", 0.5 / 3), ("new", 0.5), (None, 0.5)]
    assert_same_rows(
        score(network, literal_table(spark, expected, "page STRING")), expected
    )


def test_long_chain_of_missing_ancestors_is_marginalized(spark):
    rng = random.Random(8)
    chain = [*(f"step{i}" for i in range(40)), "intent"]
    rows = [
        dict(zip(chain, [state] * 41)) | {rng.choice(chain): rng.randrange(2)}
        for state in [0, 0, 1] * 30
    ]
    schema = ", ".join(f"{name} INT" for name in chain)
    counts = count_patterns(literal_table(spark, map(dict.values, rows), schema), chain)
    network = fit_network(counts, list(pairwise(chain)), prior_weight=1)
    reference = ReferenceNetwork(rows, pairwise(chain), 1)
    expected = []
    for observed in (0, 1, None):
        probs = [
            (
                reference.probability("step0", (), state)
                if observed is None
                else state == observed
            )
            for state in (0, 1)
        ]
        for node in chain[1:]:
            probs = [
                sum(
                    probs[prev] * reference.probability(node, (prev,), curr)
                    for prev in (0, 1)
                )
                for curr in (0, 1)
            ]
        expected.append((observed, probs[1]))
    assert expected[1][1] - expected[0][1] > 0.05
    assert_same_rows(
        score(network, literal_table(spark, expected, "step0 INT")), expected
    )


def test_multistage_variable_elimination_matches_enumeration(spark, monkeypatch):
    monkeypatch.setattr(elimination, "STAGE_ASSIGNMENTS", 1)
    rng = random.Random(3)
    names = ["a", "b", "c", "d", "e", "intent"]
    edges = [
        ("a", "b"),
        ("a", "c"),
        ("b", "intent"),
        ("c", "intent"),
        ("intent", "d"),
        ("d", "e"),
    ]
    rows = [{name: rng.choice([0, 1, 1, None]) for name in names} for _ in range(80)]
    df = literal_table(
        spark, map(dict.values, rows), ", ".join(f"{name} INT" for name in names)
    )
    network = fit_network(count_patterns(df, names), edges)
    reference = ReferenceNetwork(brute_force.labelled(rows), edges, 10)
    assert (
        len(plan_elimination_stages(network.layout.widths, network.layout.parents)) > 2
    )
    expected = [
        (*row.values(), *posterior)
        for row in rows
        for posterior in reference.missing_posteriors(row)
    ]
    assert_same_rows(missing_feature_posteriors(network, df), expected)


def test_value_of_unobserved_feature_is_unknown_unless_feature_is_dropped(spark):
    rows = [(a, None, intent) for a, _, intent in TRIANGLE_ROWS]
    counts = count_patterns(
        literal_table(spark, rows, "a INT, b INT, intent INT"), ["a", "b", "intent"]
    )
    evidence_df = make_evidence_df(spark, [(0, 1), (0, None)])
    for network in (
        fit_funnel(counts, ["a", "b"]),
        fit_network(counts, [("a", "intent"), ("intent", "b")], 1),
    ):
        assert_same_rows(score(network, evidence_df), [(0, 1, 0.5), (0, None, 5 / 18)])
    pruned_network = fit_funnel(counts, ["a", "b"], drop_unobserved=True)
    assert_same_rows(
        score(pruned_network, evidence_df), [(0, 1, 5 / 18), (0, None, 5 / 18)]
    )


def test_interrupted_save_preserves_previous_network(
    spark, triangle, triangle_counts, tmp_path, monkeypatch
):
    save_network(triangle, str(tmp_path))
    monkeypatch.setattr(files, "write_document", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        save_network(fit_network(triangle_counts, [("intent", "a")]), str(tmp_path))
    assert_same_rows(
        format_cpts(load_network(spark, str(tmp_path))), format_cpts(triangle).toArrow()
    )


def test_random_graph_scores_match_enumeration(spark):
    rng = random.Random(11)
    domains = {
        "odd name": ["x", "", "x|y"],
        "flag": [True, False],
        "intent": [0, 1],
        "pages": [2, 10, 3],
        "z": [5],
    }
    edges = [
        (a, b)
        for i, a in enumerate(domains)
        for b in list(domains)[i + 1 :]
        if rng.random() < 0.8
    ]
    rows = [
        {name: rng.choice([*states, None]) for name, states in domains.items()}
        for _ in range(150)
    ]
    schema = "`odd name` STRING, flag BOOLEAN, intent INT, pages INT, z INT"
    df = literal_table(spark, map(dict.values, rows), schema)
    network = fit_network(count_patterns(df, df.columns), edges, prior_weight=2.5)
    reference = ReferenceNetwork(brute_force.labelled(rows), edges, 2.5)
    assert_same_rows(
        score(network, df.repartition(3)),
        [(*row.values(), reference.score(row)) for row in rows],
    )


def test_supports_many_missing_children_but_rejects_many_missing_parents(spark):
    rng = random.Random(5)
    flags = [f"flag{i}" for i in range(40)]
    rows = [
        {name: rng.choice([0, 1, None]) for name in ("intent", *flags)}
        for _ in range(30)
    ]
    rows.append(dict.fromkeys(rows[0]))
    df = literal_table(
        spark, map(dict.values, rows), ", ".join(f"{name} INT" for name in rows[0])
    )
    counts = count_patterns(df, df.columns)
    expected = []
    for row in rows:
        observed_edges = [("intent", name) for name in flags if row[name] is not None]
        expected.append(
            (
                ReferenceNetwork(brute_force.labelled(rows), observed_edges, 10).score(
                    row
                ),
            )
        )
    scored_df = score(fit_network(counts, [("intent", name) for name in flags]), df)
    assert_same_rows(scored_df.select("p_intent"), expected)
    with pytest.raises(Exception, match="use fewer parents"):
        score(fit_network(counts, [(name, "intent") for name in flags]), df)


def test_scoring_prunes_columns_and_avoids_shuffling_sessions(spark, data_dir):
    plan = physical_plan(scoring.score_missing_evidence(spark, data_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hash" not in plan
        and "landing_path" not in plan
    )


def test_fits_separate_network_per_uploaded_file(spark, data_dir):
    lines = run_sql(uploads_sql.SCAN_LABELLED_CSV, data_dir).to_pylist()
    expected = []
    for file_id, rows in brute_force.group_rows(
        lines, lambda row: row["file_id"]
    ).items():
        train, holdout = brute_force.split(rows, key="line_no")
        signals = [
            name for name in SIGNALS if any(row[name] is not None for row in train)
        ]
        network = ReferenceNetwork(train, funnel_edges(signals), 1)
        expected += [
            (file_id, row["line_no"], network.score(row), row["intent"])
            for row in holdout
        ]
    assert_same_rows(uploads.uploaded_files_network_job(spark, data_dir), expected)


@pytest.mark.parametrize(("states_per_row", "shuffle_joins"), [(256, 1), (1, 2)])
def test_networks_above_broadcast_threshold_shuffle_only_for_large_cpts(
    spark, monkeypatch, request, states_per_row, shuffle_joins
):
    columns = (
        "id % 3 AS file_id",
        "int(id % 5) AS a",
        "int(id % 7) AS b",
        "int(id % 11 < 4) AS intent",
    )
    sessions = spark.range(150).selectExpr(*columns)
    counts = count_patterns(sessions, sessions.columns)
    small = fit_network(counts, [("a", "intent"), ("b", "intent")], by=["file_id"])
    assignments = encode_counts(small.layout, counts.frame).drop("n")
    exprs = ("file_id", "string(_assignment) AS assignment", "_product")
    expected = [
        elimination.with_factor_products(small, assignments)
        .selectExpr(*exprs)
        .toArrow(),
        format_cpts(small).toArrow(),
    ]

    monkeypatch.setattr(
        "funnelcast.operators.network.STATES_PER_ROW", states_per_row, raising=False
    )
    request.addfinalizer(lambda: spark.conf.unset(SMALL_TABLE_SETTING))
    spark.conf.set(SMALL_TABLE_SETTING, small.cells.measures["bytes"] // 2)
    large = replace(small, cells=replace(small.cells, small=False))
    products = elimination.with_factor_products(large, assignments).selectExpr(*exprs)
    cpts = format_cpts(large)
    assert [physical_plan(df).count("SortMergeJoin") for df in (products, cpts)] == [
        shuffle_joins
    ] * 2
    assert "hashpartitioning(_row" not in physical_plan(products) + physical_plan(cpts)
    assert [(nodes, part.cells.small) for nodes, part in large.by_size] == [
        ({0, 1}, True),
        ({2}, False),
    ]
    for df, broadcast_result in zip((products, cpts), expected):
        assert_same_rows(df, broadcast_result)


def test_validate_graphs_reports_rejection_reasons(spark, data_dir, usable_graphs):
    graphs = validate_graphs(
        read_table(spark, data_dir, "network_edges")
    ).frame.collect()
    reasons = {graph.graph_id: graph.problem for graph in graphs}
    assert {graph_id for graph_id, reason in reasons.items() if reason is None} == set(
        usable_graphs
    )
    assert "unknown name" in reasons[901] and "cycle" in reasons[902]
    assert len(set(reasons.values())) == 5
    assert [set(graph.left_out) for graph in graphs if graph.graph_id == 903] == [
        set(SIGNALS) - {"device"}
    ]


def test_fits_all_valid_graphs(spark, data_dir, sessions, usable_graphs):
    networks = {
        graph_id: ReferenceNetwork(sessions, edges, 10)
        for graph_id, edges in usable_graphs.items()
    }
    expected = [
        (graph_id, *cell)
        for graph_id, network in networks.items()
        for cell in network.cells()
    ]
    assert_same_rows(fitting.fit_supplied_graphs(spark, data_dir), expected)


def test_graphs_are_ranked_by_holdout_log_loss(
    spark, data_dir, sessions, usable_graphs
):
    train, holdout = brute_force.split(sessions)
    losses = []
    for graph_id, edges in usable_graphs.items():
        network = ReferenceNetwork(train, edges, 10)
        abs_errors = [abs(network.score(row) - row["intent"]) for row in holdout]
        log_loss = -sum(math.log(1 - error) for error in abs_errors) / len(holdout)
        losses.append(
            (
                graph_id,
                len(holdout),
                log_loss,
                sum(error**2 for error in abs_errors) / len(holdout),
            )
        )
    sorted_losses = sorted(losses, key=lambda row: (round(row[2], 9), row[0]))
    expected = [(*row, rank) for rank, row in enumerate(sorted_losses, start=1)]
    assert_same_rows(evaluation.compare_supplied_graphs(spark, data_dir), expected)


def test_structure_report_assigns_closest_relation_to_each_signal(
    spark, data_dir, sessions, usable_graphs
):
    expected = []
    for name in SIGNALS:
        mi = brute_force.mutual_information(
            [(row[name], row["intent"]) for row in sessions if row[name] is not None]
        )
        for graph_id, edges in usable_graphs.items():
            relations = {
                "parent": (name, "intent") in edges,
                "child": ("intent", name) in edges,
                "co_parent": any(
                    {(name, other), ("intent", other)} <= edges for other in SIGNALS
                ),
                "indirect": name
                in brute_force.reachable(
                    "intent", edges | {edge[::-1] for edge in edges}
                ),
                "disconnected": any(name in edge for edge in edges),
                "left_out": True,
            }
            expected.append(
                (graph_id, name, next(filter(relations.get, relations)), mi)
            )
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(fitting.network_structure_report(spark, data_dir), expected)


def test_expectation_maximization_matches_enumeration(spark, data_dir, sessions):
    network = ReferenceNetwork(sessions, funnel_edges(), 1)
    pattern_counts = Counter(
        tuple((name, row[name]) for name in network.states) for row in sessions
    )
    for _ in range(10):
        network.count(
            (row, n * p)
            for pattern, n in pattern_counts.items()
            for row, p in network.completions(dict(pattern))
        )
    expected = [(*cell[:3], cell[4]) for cell in network.cells()]
    assert_same_rows(fitting.em_fit_missing_signals(spark, data_dir), expected)


def test_log_gamma_is_accurate_for_small_priors_and_large_counts(spark):
    values = [1e-15, 1e-4, 0.5, 1.0, 2.0, 7.25, 1e3, 1e13]
    actual = (
        literal_table(spark, [(x,) for x in values], "x DOUBLE")
        .selectExpr(log_gamma("x"))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [math.lgamma(x) for x in values], rel=1e-13, abs=1e-13
    )


@pytest.mark.parametrize("prefetched_sets", [0, structure.PREFETCHED_SETS])
def test_parents_are_added_while_score_improves(
    spark, data_dir, complete_sessions, monkeypatch, prefetched_sets
):
    monkeypatch.setattr(structure, "PREFETCHED_SETS", prefetched_sets)
    parents = []
    steps = [(0, None, brute_force.family_score(complete_sessions, "intent", []))]
    while True:
        candidates = sorted(set(SIGNALS) - set(parents))
        scores = {
            name: brute_force.family_score(
                complete_sessions, "intent", [*parents, name]
            )
            for name in candidates
        }
        best = max(scores, key=scores.get)
        if scores[best] <= steps[-1][2]:
            break
        parents.append(best)
        steps.append((len(parents), best, scores[best]))
    assert parents
    assert_same_rows(fitting.select_intent_parents(spark, data_dir), steps)


def test_learned_graph_is_local_optimum(spark, data_dir, complete_sessions):
    nodes = [*SIGNALS, "intent"]
    family_score = cache(
        lambda node, parents: brute_force.family_score(complete_sessions, node, parents)
    )

    def score_graph(edges):
        families = {
            node: tuple(sorted(parent for parent, child in edges if child == node))
            for node in nodes
        }
        if not brute_force.is_acyclic(edges) or max(map(len, families.values())) > 4:
            return -math.inf
        return sum(family_score(*family) for family in families.items())

    learned_edges = {
        tuple(edge)
        for edge in fitting.learn_network_structure(spark, data_dir).collect()
    }
    neighbours = [learned_edges ^ {edge} for edge in permutations(nodes, 2)]
    neighbours += [learned_edges ^ {edge, edge[::-1]} for edge in learned_edges]
    assert score_graph(learned_edges) > score_graph(set())
    assert max(map(score_graph, neighbours)) <= score_graph(learned_edges) + 1e-4
