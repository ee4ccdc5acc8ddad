"""Cross-check queries that already have DuckDB reference SQL against plain Python implementations."""

import math
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest

from funnelcast.operators.graphs import funnel_edges
from funnelcast.queries import evaluation, exports, fitting, scoring
from funnelcast.schema import FLAGS, SIGNALS
from tests import brute_force
from tests.brute_force import group_rows, reference_intent_scorer
from tests.comparing import assert_same_rows
from tests.odd_data import read_rows


@pytest.fixture(scope="module")
def sessions(data_dir):
    return read_rows(data_dir, "web_sessions")


@pytest.fixture(scope="module")
def complete(sessions):
    return [
        row for row in brute_force.labelled(sessions) if None not in signals_of(row)
    ]


@pytest.fixture(scope="module")
def network(sessions):
    reference_network = brute_force.ReferenceNetwork(
        brute_force.labelled(sessions), funnel_edges(), 1
    )
    reference_network.probability = cache(reference_network.probability)
    return reference_network


@pytest.fixture(scope="module")
def score(network):
    score_signals = cache(lambda signals: network.score(dict(zip(SIGNALS, signals))))
    return lambda row: score_signals(signals_of(row))


def signals_of(row):
    return tuple(row[name] for name in SIGNALS)


def get_labels(rows):
    return [row["intent"] for row in rows]


def get_scenario_overrides(scenario):
    return {name: scenario[name] for name in SIGNALS if scenario[name] is not None}


def test_weekly_backtest(spark, data_dir, complete):
    dated_rows = [row for row in complete if row["started_at"]]
    expected = []
    rows_by_week = group_rows(
        dated_rows,
        lambda row: row["started_at"].date() - timedelta(row["started_at"].weekday()),
    )
    for week_start, rows in rows_by_week.items():
        if train := [
            row
            for row in dated_rows
            if row["started_at"].date() < week_start and row["loaded_on"] <= week_start
        ]:
            scores, seen_signals = list(
                map(reference_intent_scorer(train, SIGNALS), rows)
            ), set(map(signals_of, train))
            n_unseen = sum(signals_of(row) not in seen_signals for row in rows)
            _, brier = brute_force.losses(scores, get_labels(rows))
            expected.append(
                (
                    week_start,
                    len(train),
                    len(rows),
                    n_unseen,
                    np.mean(scores),
                    np.mean(get_labels(rows)),
                    brier,
                )
            )
    assert_same_rows(evaluation.weekly_backtest(spark, data_dir), expected)


def test_cross_validation(spark, data_dir, complete):
    folds = group_rows(complete, lambda row: brute_force.fold_of(row["session_id"]))
    expected = []
    for fold, rows in folds.items():
        train = [
            row for train_fold in folds.keys() - {fold} for row in folds[train_fold]
        ]
        scores = list(map(reference_intent_scorer(train, SIGNALS), rows))
        auroc = brute_force.auroc(
            [round(value, 12) for value in scores], get_labels(rows)
        )
        expected.append(
            (fold, len(rows), *brute_force.losses(scores, get_labels(rows)), auroc)
        )
    assert_same_rows(evaluation.cross_validate_network(spark, data_dir), expected)


def test_prior_weight_sweep(spark, data_dir, complete):
    train, holdout = brute_force.split(complete)
    losses = {
        weight: brute_force.losses(
            list(map(reference_intent_scorer(train, SIGNALS, weight), holdout)),
            get_labels(holdout),
        )
        for weight in (0.1, 1.0, 10.0, 100.0, 1000.0)
    }
    expected = [
        (weight, len(holdout), *pair, pair == min(losses.values()))
        for weight, pair in losses.items()
    ]
    assert_same_rows(evaluation.prior_weight_sweep(spark, data_dir), expected)


def test_toggle_effects(spark, data_dir, complete):
    scorer = reference_intent_scorer(complete, SIGNALS)
    expected = []
    for flag in FLAGS:
        mean_on, mean_off = (
            np.mean([scorer(row | {flag: value}) for row in complete])
            for value in (1, 0)
        )
        expected.append((flag, len(complete), mean_on, mean_off, mean_on - mean_off))
    assert_same_rows(scoring.toggle_effects(spark, data_dir), expected)


def test_what_if(spark, data_dir, sessions, score):
    baseline_scores = np.array(list(map(score, sessions)))
    expected = []
    for scenario in read_rows(data_dir, "what_if_scenarios"):
        scenario_scores = np.array(
            [score(row | get_scenario_overrides(scenario)) for row in sessions]
        )
        was_positive = baseline_scores.round(12) >= 0.5
        is_positive = scenario_scores.round(12) >= 0.5
        crossings = int((is_positive > was_positive).sum()), int(
            (is_positive < was_positive).sum()
        )
        expected.append(
            (
                scenario["scenario_id"],
                len(sessions),
                baseline_scores.mean(),
                scenario_scores.mean(),
                *crossings,
            )
        )
    assert_same_rows(scoring.what_if_rescore(spark, data_dir), expected)


def test_interventions(spark, data_dir, network):
    def compute_marginals(overrides):
        marginals = Counter()
        free_nodes = {
            node: parents
            for node, parents in network.parents.items()
            if node not in overrides
        }
        for values in product(
            *(
                network.states[node] if node in free_nodes else [overrides[node]]
                for node in network.states
            )
        ):
            assignment = dict(zip(network.states, values))
            cells = (
                (node, tuple(map(assignment.get, parents)), assignment[node])
                for node, parents in free_nodes.items()
            )
            marginals.update(
                dict.fromkeys(
                    assignment.items(),
                    math.prod(network.probability(*cell) for cell in cells),
                )
            )
        return marginals

    baseline, expected = compute_marginals({}), []
    for scenario in read_rows(data_dir, "what_if_scenarios"):
        intervened = (
            compute_marginals(get_scenario_overrides(scenario))
            if network.knows(scenario)
            else dict.fromkeys(baseline)
        )
        for (node, state), p_before in baseline.items():
            expected.append(
                (
                    scenario["scenario_id"],
                    node,
                    str(state),
                    p_before,
                    intervened[node, state],
                )
            )
    assert_same_rows(scoring.intervention_effects(spark, data_dir), expected)


def test_score_reasons(spark, data_dir, sessions, network, score):
    expected = []
    for row in filter(network.knows, sessions):
        if ablated_scores := {
            name: score(row | {name: None})
            for name in sorted(get_scenario_overrides(row))
        }:
            top_signal = max(
                ablated_scores,
                key=lambda name: round(abs(ablated_scores[name] - score(row)), 12),
            )
            expected.append(
                (
                    row["session_id"],
                    score(row),
                    top_signal,
                    str(row[top_signal]),
                    ablated_scores[top_signal],
                )
            )
    assert_same_rows(scoring.session_score_reasons(spark, data_dir), expected)


def test_missing_signal_posteriors(spark, data_dir, sessions, network):
    expected = [
        (row["session_id"], *posterior)
        for row in sessions
        for posterior in network.missing_posteriors(row)
    ]
    assert_same_rows(scoring.missing_signal_posteriors(spark, data_dir), expected)


def test_signal_dependencies(spark, data_dir, sessions):
    def compute_mutual_info(rows, signal_a, signal_b):
        return brute_force.mutual_information(
            [(row[signal_a], row[signal_b]) for row in rows]
        )

    expected = []
    for pair in combinations(sorted(SIGNALS), 2):
        rows = [
            row
            for row in brute_force.labelled(sessions)
            if None not in map(row.get, pair)
        ]
        weighted_mi_sum = sum(
            len(group) * compute_mutual_info(group, *pair)
            for group in group_rows(rows, lambda row: row["intent"]).values()
        )
        expected.append(
            (
                *pair,
                len(rows),
                compute_mutual_info(rows, *pair),
                weighted_mi_sum / len(rows),
            )
        )
    assert_same_rows(fitting.signal_dependencies(spark, data_dir), expected)


def test_threshold_curve(spark, data_dir):
    scored_rows = [
        row
        for row in read_rows(data_dir, "past_predictions")
        if row["p_intent"] is not None
    ]
    valid_rows = [
        row for row in scored_rows if row["y"] in (0, 1) and 0 <= row["p_intent"] <= 1
    ]
    expected = []
    for model_id, rows in group_rows(valid_rows, lambda row: row["model_id"]).items():
        class_counts, points = Counter(row["y"] for row in rows), []
        for rank, threshold in enumerate(
            sorted({row["p_intent"] for row in rows}, reverse=True), start=1
        ):
            fp, tp = (
                sum(row["y"] == y and row["p_intent"] >= threshold for row in rows)
                for y in (0, 1)
            )
            rates = (
                tp / (tp + fp),
                tp / max(class_counts[1], 1),
                fp / max(class_counts[0], 1),
                2 * tp / (tp + fp + class_counts[1]),
            )
            points.append((model_id, rank, threshold, tp, fp, *rates))
        expected += [
            (*point, point is max(points, key=lambda candidate: candidate[-1]))
            for point in points
        ]
    assert_same_rows(evaluation.threshold_curve(spark, data_dir), expected)


def test_positive_states(spark, data_dir):
    def parse_finite_float(field):
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
        )
        return float(field) if is_decimal and math.isfinite(float(field)) else None

    expected = []
    for model_id, rows in group_rows(
        read_rows(data_dir, "past_cpt_wide_lines"), lambda row: row["model_id"]
    ).items():
        lines = [
            row["line_text"].split(",")
            for row in sorted(rows, key=lambda row: row["line_no"])
        ]
        marker_indices = [
            index for index, line in enumerate(lines) if line[0] == "intent_state"
        ]
        if (
            len(marker_indices) != 1
            or len(set(map(len, lines))) != 1
            or not (state_lines := lines[marker_indices[0] + 1 :])
        ):
            continue
        numeric_labels = [parse_finite_float(line[0]) for line in state_lines]
        fallback = (
            state_lines[-1]
            if None in numeric_labels
            else state_lines[numeric_labels.index(max(numeric_labels))]
        )
        label, *cells = next((line for line in state_lines if line[0] == "1"), fallback)
        expected += [
            (model_id, column, label, parse_finite_float(cell))
            for column, cell in enumerate(cells, start=1)
        ]
    assert_same_rows(exports.cpt_positive_state(spark, data_dir), expected)
