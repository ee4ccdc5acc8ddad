"""End-to-end tests for CLI jobs, covering outputs, reporting and error handling."""

import csv
import json
import logging
import random
import re
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from funnelcast.cli import QUERIES, main
from funnelcast.jobs import promotion
from funnelcast.jobs.funnel_network import train_funnel
from funnelcast.jobs.table_analysis import (
    build_inventory,
    run_long_to_wide,
    run_wide_to_long,
)
from funnelcast.jobs.uploads import run_ingestion, run_upload_networks
from funnelcast.operators.explain import Explanation
from funnelcast.operators.exported_tables import LongTables, audit_tables
from funnelcast.operators.graphs import funnel_edges
from funnelcast.operators.network import count_patterns, fit_funnel
from funnelcast.queries import exports, fitting, fitting_sql, uploads_sql
from funnelcast.schema import SIGNALS
from funnelcast.sources.artifacts import MODEL_KEYS, read_archived_tables, read_export
from funnelcast.sources.literals import literal_table
from funnelcast.sources.networks import export_tables, read_long_table
from funnelcast.sources.sessions import read_sessions
from funnelcast.sources.tables import read_table, table_path
from funnelcast.sources.wide_tables import WideTables
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.odd_data import read_rows

PROFILE_FILES = ("profile_before.csv", "profile_after.csv")


def read_output_text(output_dir):
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def read_csv_records(output_dir):
    return [
        record
        for part in sorted(output_dir.glob("part-*"))
        for record in csv.DictReader(part.open(newline=""))
    ]


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def sessions_csv(spark, tmp_path_factory):
    """Write a CSV of synthetic sessions with no key column and three signals, including a float and a nullable one."""
    rng = random.Random(4)
    lines = ["note,reached_checkout,device,added_to_cart,intent"]
    for _ in range(300):
        checkout = rng.randrange(2)
        device = rng.choice(["mobile", "desktop ", ""])
        lines.append(
            f"x,{checkout},{device},{rng.random():.3f},{int(rng.random() < 0.1 + 0.7 * checkout)}"
        )
    path = tmp_path_factory.mktemp("input") / "sessions.csv"
    path.write_text("\n".join([*lines, "x,1,mobile,0.5,", "x,1,mobile,0.5,7"]))
    return path


@pytest.fixture(scope="module")
def export(sessions_csv, tmp_path_factory):
    """Run the funnel network job over stale output from an interrupted run and return the output directory."""
    output_dir = tmp_path_factory.mktemp("export")
    (output_dir / "val_predictions.csv").mkdir()
    (output_dir / "val_predictions.csv" / "part-stale.csv").write_text(
        "session_id,p_intent,y\n-1,0.5,1\n"
    )
    run("funnel-network", "--data", sessions_csv, "--output", output_dir, "--seed", 7)
    return output_dir


def test_funnel_job_metrics_match_written_predictions(spark, export):
    predictions = read_csv_records(export / "val_predictions.csv")
    scores = [float(row["p_intent"]) for row in predictions]
    labels = [int(row["y"]) for row in predictions]
    metrics = json.loads((export / "metrics.json").read_text())
    assert len(predictions) == metrics["n"] == 60
    assert (
        metrics["auroc"]
        == round(brute_force.auroc([round(score, 12) for score in scores], labels), 4)
        > 0.7
    )
    assert len(json.loads((export / "edges.json").read_text())["added_to_cart"]) == 5
    assert spark.read.parquet(str(export / "unlabelled")).count() == 2


def test_wide_and_long_exports_have_matching_cells_and_parent_names(export):
    *parents, marker, negative, positive = csv.reader(
        read_output_text(export / "intent_cpt_wide.csv").splitlines()
    )
    parent_names = [line[0] for line in parents]
    assert parent_names == [
        "added_to_cart",
        "device",
        "reached_checkout",
    ] and marker == ["intent_state", *[""] * 16]
    assert parents[1][1:5] == ["desktop ", "desktop ", "mobile", "mobile"] and parents[
        2
    ][1:3] == ["0", "1"]
    wide_cells = {
        (line[0], *cell)
        for line in (negative, positive)
        for cell in list(zip(*parents, line))[1:]
    }
    long_rows = read_csv_records(export / "intent_cpt_long.csv")
    assert {
        (row["intent_state"], *map(row.get, parent_names), row["prob"])
        for row in long_rows
    } == wide_cells
    assert [
        float(a) + float(b) for a, b in zip(negative[1:], positive[1:])
    ] == pytest.approx([1] * 16)


def test_saved_network_reproduces_validation_scores(
    spark, sessions_csv, export, tmp_path
):
    run("score", "--data", sessions_csv, "--trained", export, "--output", tmp_path)
    scored = {
        row.session_id: row
        for row in spark.read.parquet(str(tmp_path / "scores")).collect()
    }
    assert len(scored) == 302 and [
        row.added_to_cart for row in scored.values() if row.intent == 7
    ] == [0.5]
    for row in read_csv_records(export / "val_predictions.csv"):
        assert scored[int(row["session_id"])].p_intent == pytest.approx(
            float(row["p_intent"])
        )


def test_keyless_session_split_is_independent_of_partitioning(spark, sessions_csv):
    conf_key = "spark.sql.files.maxPartitionBytes"
    predictions = []
    try:
        for size in ("1k", "1m"):
            spark.conf.set(conf_key, size)
            predictions.append(
                train_funnel(read_sessions(spark, str(sessions_csv)))
                .predictions()
                .toArrow()
            )
    finally:
        spark.conf.unset(conf_key)
    assert_same_rows(*predictions)


def test_read_export_loads_all_artifacts(spark, export):
    assert tuple(build_inventory(read_export(spark, str(export))).first()) == (
        32,
        6,
        60,
        60,
        60,
        True,
    )


def test_analyse_and_explain_commands_process_export(export, tmp_path):
    run("analyse", "--exports", export, "--output", tmp_path / "analysis")
    (summary,) = read_csv_records(tmp_path / "analysis" / "summary.csv")
    assert (summary["top_feature"], summary["n"]) == ("reached_checkout", "60")
    sizes = json.loads((tmp_path / "analysis" / "input_sizes.json").read_text())
    assert sizes == {"long_rows": 32, "wide_lines": 6, "predictions": 60}
    assert {
        row["feature"]
        for row in read_csv_records(tmp_path / "analysis" / "sensitivity.csv")
    } == {"device"}
    assert (
        sum(
            int(row["n"])
            for row in read_csv_records(tmp_path / "analysis" / "reliability.csv")
        )
        == 60
    )

    run("explain", "--exports", export, "--output", tmp_path / "explained")
    states = read_csv_records(tmp_path / "explained" / "top_feature.csv")
    assert {row["state_rank"]: row["state"] for row in states} == {"1": "1", "2": "0"}
    effects = [
        (row["feature"], row["state"])
        for row in read_csv_records(tmp_path / "explained" / "marginal_effects.csv")
    ]
    assert len(effects) == 8 and effects == sorted(effects)
    assert len(read_csv_records(tmp_path / "explained" / "edges.csv")) == 3


@pytest.mark.parametrize(
    ("source", "missing"),
    [("--exports", "intent_cpt_wide.csv"), ("--tables", "past_predictions")],
)
def test_analyse_reports_missing_inputs(spark, tmp_path, source, missing):
    with pytest.raises(FileNotFoundError, match=missing):
        run("analyse", source, tmp_path, "--output", tmp_path / "analysis")


def test_explain_stage_requires_only_valid_cpt_file_to_resume(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="intent_cpt_long.csv"):
        run("fit-then-explain", "--output", tmp_path)
    cpt_path = tmp_path / "intent_cpt_long.csv"
    cpt_path.write_text(
        'intent_state,device,prob\n0,"",0.9\n1,"",0.1\n0, a ,0.5\n1, a ,0.49\n'
    )
    with pytest.raises(ValueError, match="1 combinations .* do not sum to 1"):
        run("fit-then-explain", "--output", tmp_path)
    cpt_path.write_text(cpt_path.read_text().replace("0.49", "0.5"))
    run("fit-then-explain", "--output", tmp_path)
    lifts = {
        row["state"]: float(row["delta_vs_overall"])
        for row in read_csv_records(tmp_path / "effects.csv")
    }
    assert lifts == pytest.approx({"": -0.2, " a ": 0.2})


def test_explanation_matches_worked_example(spark):
    cells = [
        ("1", "0", "0", 9 / 34),
        ("1", "0", "1", 1 / 2),
        ("1", "1", "0", 1 / 10),
        ("1", "1", "1", 17 / 26),
    ]
    cpt_df = literal_table(
        spark, cells, "intent_state STRING, a STRING, b STRING, prob DOUBLE"
    )
    explanation = Explanation(LongTables(cpt_df))
    assert tuple(explanation.summary().first()) == pytest.approx(
        (0.379638, "b", 0.123758), abs=1e-6
    )
    lifts = {
        row.state: row.delta_vs_overall
        for row in explanation.sensitivity("b").collect()
    }
    assert lifts == pytest.approx({"0": -0.197285, "1": 0.197285}, abs=1e-6)


def test_sensitivity_table_rejects_unknown_feature(spark, data_dir):
    with pytest.raises(ValueError, match="Unknown feature: weather"):
        exports.sensitivity_table(spark, data_dir, "weather")


def test_boosted_trees_job_respects_cli_options(spark, sessions_csv, tmp_path):
    options = [
        "--rounds",
        9,
        "--depth",
        2,
        "--rate",
        0.3,
        "--penalty",
        1,
        "--no-calibration",
    ]
    run("boosted-trees", "--data", sessions_csv, "--output", tmp_path / "new", *options)
    model = json.loads((tmp_path / "new" / "model" / "trees.json").read_text())
    assert len(model["trees"]) <= 9 and {
        len(splits) for splits, *_ in model["trees"]
    } == {2}
    assert all(
        row["p_raw"] == row["p_intent"]
        for row in read_csv_records(tmp_path / "new" / "val_predictions.csv")
    )
    assert (
        read_csv_records(tmp_path / "new" / "feature_importances.csv")[0]["feature"]
        == "reached_checkout"
    )

    (tmp_path / "live.csv").write_text(
        "reached_checkout,device,added_to_cart\n0,tv,0.5\n1,,0.5\n"
    )
    run(
        "score",
        "--data",
        tmp_path / "live.csv",
        "--trained",
        tmp_path / "new",
        "--output",
        tmp_path,
    )
    no_checkout_row, checkout_row = (
        spark.read.parquet(str(tmp_path / "scores"))
        .orderBy("reached_checkout")
        .collect()
    )
    assert no_checkout_row.p_intent < checkout_row.p_intent


def test_attribute_table_logs_columns_excluded_from_supplied_graph(
    sessions_csv, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "funnelcast"):
        run(
            "attribute-table",
            "--data",
            sessions_csv,
            "--output",
            tmp_path,
            "--edges",
            "intent:reached_checkout",
        )
    assert "left out of the graph: note, device, added_to_cart" in caplog.text
    p_high = {
        row["attribute_value"]: float(row["intent_high"])
        for row in read_csv_records(tmp_path / "attributes.csv")
    }
    assert p_high["No"] < 0.3 < 0.7 < p_high["Yes"]
    assert len(read_csv_records(tmp_path / "tables.csv")) == 6


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("query direct_parents --tables {}", ["direct_parents"]),
        ("event-sessions --tables {}", ["val_predictions.csv", "metrics.json"]),
        (
            "upload-networks --tables {}",
            ["lines", "refused_files", "predictions", "metrics", "intent_tables"],
        ),
        ("merge-loads --tables {}", ["counts", "ledger"]),
        ("stream latest-scores --tables {}", ["latest_scores", "progress"]),
        (
            "network-report --data {}/behaviour_sessions.parquet",
            ["summary.csv", "metrics.json", "attributes.csv", "left_out.json"],
        ),
        (
            "encoded-trees --rounds 5 --data {}/behaviour_sessions.parquet",
            [
                "val_predictions.csv",
                "metrics.json",
                "codes",
                "training_loss.csv",
                *PROFILE_FILES,
            ],
        ),
    ],
)
def test_command_writes_expected_outputs(spark, data_dir, tmp_path, command, written):
    run(*(arg.format(data_dir) for arg in command.split()), "--output", tmp_path)
    assert {path.name for path in tmp_path.glob("[!.]*")} == set(written)


def test_docs_list_all_queries():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == set(QUERIES)


def test_root_node_exports_single_column(spark, tmp_path):
    labels = literal_table(
        spark, [(label,) for label in (0, 1, 0, 1, 1, 0, 1, 0)], "intent INT"
    )
    export_tables(
        fit_funnel(count_patterns(labels, ["intent"]), []), ["intent"], str(tmp_path)
    )
    assert (
        read_output_text(tmp_path / "intent_cpt_wide.csv")
        == "intent_state,<no_parents>\n0,0.5\n1,0.5\n"
    )
    assert read_csv_records(tmp_path / "intent_cpt_long.csv") == [
        {"intent_state": state, "prob": "0.5"} for state in "01"
    ]


def test_fitted_cpt_round_trips_through_wide_format(spark, data_dir):
    cells = (
        WideTables(fitting.cpt_wide(spark, data_dir), quoting=True).cells().collect()
    )
    actual = {
        (
            "|".join(map("=".join, zip(row.parents, row.parent_states))),
            row.state,
        ): row.prob
        for row in cells
    }
    expected_rows = run_sql(
        f"{fitting_sql.FIT_FUNNEL_NETWORK} WHERE node = 'intent'", data_dir
    ).to_pylist()
    assert actual == pytest.approx(
        {(row["parent_states"], row["state"]): row["prob"] for row in expected_rows}
    )


def test_long_to_wide_writes_wide_file_layout(spark, data_dir, tmp_path):
    run_long_to_wide(read_archived_tables(spark, data_dir), str(tmp_path))
    lines = (
        spark.read.parquet(str(tmp_path / "wide_lines"))
        .where("model_id = 903")
        .orderBy("line_no")
        .collect()
    )
    assert [line.line_text for line in lines] == [
        "device,,desktop,mobile,mobile",
        "traffic_source,ads,,,ads",
        "intent_state,,,,",
        "0,,0.5,,",
        "1,0.0,,0.0,1.0",
    ]


def test_cpt_with_70k_columns_round_trips_through_wide_format(spark, tmp_path):
    device_expr = (
        """CASE id WHEN 0 THEN 'x"y' WHEN 1 THEN 'a,b' ELSE string(id) END AS device"""
    )
    long_df = spark.range(70_000).selectExpr(
        "1L AS model_id", "'1' AS intent_state", device_expr, "id / 70000 AS prob"
    )
    run_long_to_wide(LongTables(long_df, MODEL_KEYS), str(tmp_path))
    lines = spark.read.parquet(str(tmp_path / "wide_lines"))
    assert_same_rows(lines.drop("line_text"), [(1, 1), (1, 2), (1, 3)])
    actual_df = run_wide_to_long(lines, MODEL_KEYS, str(tmp_path), quoting=True).select(
        "parent_states", "prob"
    )
    assert_same_rows(
        actual_df,
        long_df.selectExpr("'device=' || device AS parent_states", "prob").toArrow(),
    )


def test_node_export_fields_match_reference_export(spark, data_dir):
    network = brute_force.ReferenceNetwork(
        brute_force.labelled(read_rows(data_dir, "web_sessions")), funnel_edges(), 1
    )
    expected = []
    for node, parents in network.parents.items():
        states, *parent_domains = (
            sorted(network.states[name], key=str) for name in (node, *parents)
        )
        columns = list(product(*parent_domains))
        probs = {
            state: [network.probability(node, given, state) for given in columns]
            for state in states
        }
        long_rows = [
            [state, *given, prob]
            for state in states
            for given, prob in zip(columns, probs[state])
        ]
        header_rows = [[parent, *line] for parent, line in zip(parents, zip(*columns))]
        marker = [f"{node}_state", *["" if parents else "<no_parents>"] * len(columns)]
        records_by_layout = {
            "long": [[f"{node}_state", *parents, "prob"], *long_rows],
            "wide": [
                *header_rows,
                marker,
                *([state, *probs[state]] for state in states),
            ],
        }
        expected += [
            (
                node,
                layout,
                record_no,
                field_no,
                *((None, field) if isinstance(field, float) else (str(field), None)),
            )
            for layout, records in records_by_layout.items()
            for record_no, record in enumerate(records, start=1)
            for field_no, field in enumerate(record, start=1)
        ]
    assert_same_rows(fitting.node_export_job(spark, data_dir), expected)


def test_export_nodes_writes_selected_nodes_and_rejects_unknown_node(
    sessions_csv, tmp_path
):
    run(
        "export-nodes",
        "--data",
        sessions_csv,
        "--output",
        tmp_path,
        "--nodes",
        "device",
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "device_cpt_long.csv",
        "device_cpt_wide.csv",
    }
    with pytest.raises(ValueError, match="no node named weather"):
        run(
            "export-nodes",
            "--data",
            sessions_csv,
            "--output",
            tmp_path,
            "--nodes",
            "weather",
        )


def test_interrupted_promotion_preserves_published_version(
    spark, data_dir, tmp_path, monkeypatch
):
    tables = dict(
        sessions="web_sessions",
        feed="session_feed",
        outcomes="session_outcomes",
        models="past_cpt_long",
    )
    input_args = [
        f"--{option}={table_path(data_dir, name)}" for option, name in tables.items()
    ]
    command = ["promote", "--output", tmp_path, *input_args]
    run(*command)
    published_path = promotion.get_published_path(spark, str(tmp_path))
    monkeypatch.setattr(promotion, "fit_funnel", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        run(*command)
    assert promotion.get_published_path(spark, str(tmp_path)) == published_path
    assert (
        audit_tables(read_long_table(spark, f"{published_path}/intent_cpt_long.csv"))
        .first()
        .is_valid
    )
    decisions = (
        spark.read.parquet(f"{published_path}/decisions")
        .select("promoted", "serving")
        .distinct()
    )
    assert_same_rows(decisions, [(True, "candidate"), (False, "own")])


def test_upload_networks_writes_complete_intent_cpt_per_file(spark, data_dir, tmp_path):
    run_upload_networks(read_table(spark, data_dir, "session_csv_lines"), str(tmp_path))
    cpts = spark.read.parquet(str(tmp_path / "intent_tables"))
    lines = run_sql(uploads_sql.SCAN_LABELLED_CSV, data_dir).to_pylist()
    expected = []
    for file_id, rows in brute_force.group_rows(
        lines, lambda row: row["file_id"]
    ).items():
        train, _ = brute_force.split(rows, key="line_no")
        parents = sorted(
            name for name in SIGNALS if any(row[name] is not None for row in train)
        )
        network = brute_force.ReferenceNetwork(train, funnel_edges(parents), 1)
        for state, *given in (
            product(*(network.states[name] for name in ("intent", *parents)))
            if train
            else ()
        ):
            states = map(dict(zip(parents, map(str, given))).get, SIGNALS)
            expected.append(
                (
                    file_id,
                    str(state),
                    *states,
                    network.probability("intent", tuple(given), state),
                )
            )
    assert_same_rows(cpts, expected)
    assert audit_tables(LongTables(cpts, ("file_id",))).where("NOT is_valid").isEmpty()


def test_wide_to_long_reports_skip_reason_for_malformed_tables(
    spark, data_dir, tmp_path
):
    run_wide_to_long(
        read_table(spark, data_dir, "past_cpt_wide_lines"), MODEL_KEYS, str(tmp_path)
    )
    reasons = dict(spark.read.parquet(str(tmp_path / "skipped")).collect())
    assert (
        reasons[904] == reasons[907] == "not exactly one line starts with intent_state"
    )
    assert 905 not in reasons


def test_ingestion_accepts_or_quarantines_every_line(spark, data_dir, tmp_path):
    for _ in range(2):
        accepted_df = run_ingestion(
            read_table(spark, data_dir, "session_csv_lines"), str(tmp_path)
        )
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "lines" / "verdict=quarantined")
    ).collect()
    data_line_count = sum(
        row["line_no"] > 1 for row in read_rows(data_dir, "session_csv_lines")
    )
    assert accepted_df.count() + len(quarantined_rows) == data_line_count
    reasons = {(row.file_id, row.line_no): row.problem for row in quarantined_rows}
    assert [reasons[904, line_no] for line_no in (3, 4, 11)] == [
        "the line is empty",
        "the label is not 0 or 1",
        "the field count differs from the header",
    ]
    assert {reasons[905, line_no] for line_no in (5, 6, 9)} == {"the quoting is broken"}
    rejected_files = dict(spark.read.parquet(str(tmp_path / "refused_files")).collect())
    assert {rejected_files[file_id] for file_id in (901, 902, 903)} == {
        "the file's header is missing or malformed"
    }
    assert (
        "the file must contain a binary column named 'intent'"
        in rejected_files.values()
    )
