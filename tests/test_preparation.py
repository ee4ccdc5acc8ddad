"""Tests for reading, labelling, splitting, discretizing and merging sessions."""

import math
import random
from unittest.mock import Mock

import numpy as np
import pytest

from funnelcast.jobs.preparation import (
    merge_source,
    read_merged,
    run_discretization,
    run_label_encoding,
)
from funnelcast.operators import split
from funnelcast.operators.discretize import (
    SKETCH_ACCURACY,
    compute_quantile_edges,
    with_bins,
    with_string_states,
)
from funnelcast.operators.sessions import (
    available_features,
    filter_labelled,
    filter_unlabelled,
)
from funnelcast.operators.split import assign_holdout
from funnelcast.queries import preparation
from funnelcast.schema import TRACKER_COLUMN_MAPPING
from funnelcast.sources.files import read_csv, read_document, write_csv, write_document
from funnelcast.sources.literals import literal_table
from funnelcast.sources.sessions import read_sessions
from funnelcast.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, physical_plan
from tests.odd_data import EDGE_CASE_STRINGS, read_rows


def test_read_sessions_rejects_missing_label_column(spark, tmp_path):
    (tmp_path / "sessions.csv").write_text("foo\n1\n2\n3\n")
    with pytest.raises(ValueError, match="must contain a binary column named 'intent'"):
        read_sessions(spark, str(tmp_path / "sessions.csv"))


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_sessions(spark, str(tmp_path / "nowhere"))


def test_csv_sessions_have_inferred_types_unique_ids_and_parsed_labels(spark, tmp_path):
    (tmp_path / "part-1.csv").write_text(
        'other,used_search,device,intent\nx,1," a,b ",True\ny,,"",0.0\nz,0,,?\n'
    )
    sessions = read_sessions(spark, str(tmp_path))
    assert available_features(sessions) == ["device", "used_search"]
    assert sessions.select("session_id").distinct().count() == 3
    assert_same_rows(
        filter_labelled(sessions).drop("session_id"),
        [("x", 1, " a,b ", 1), ("y", None, "", 0)],
    )
    assert_same_rows(
        filter_unlabelled(sessions).drop("session_id"), [("z", 0, None, "?")]
    )


def test_float_formatted_binary_flags_are_cast_to_int(spark, tmp_path):
    (tmp_path / "sessions.csv").write_text(
        "session_id,used_search,added_to_cart,intent\n1,1.0,0.5,1\n2,,1.0,0\n"
    )
    dtypes = dict(read_sessions(spark, str(tmp_path)).dtypes)
    assert (dtypes["used_search"], dtypes["added_to_cart"]) == ("int", "double")


def test_csv_header_must_match_explicit_schema(spark, tmp_path):
    (tmp_path / "sessions.csv").write_text("session_id,used_search,intent\n1,0,1\n")
    sessions = read_sessions(
        spark, str(tmp_path), schema="session_id BIGINT, used_search INT, intent INT"
    )
    assert_same_rows(sessions, [(1, 0, 1)])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_sessions(
            spark,
            str(tmp_path),
            schema="session_id BIGINT, intent INT, used_search INT",
        ).collect()


def test_reads_sessions_from_catalog_table(spark):
    spark.range(4).selectExpr(
        "id AS session_id", "id % 2 = 0 AS intent"
    ).createOrReplaceTempView("visits")
    assert_same_rows(
        filter_labelled(read_sessions(spark, "visits", "table")),
        [(0, 1), (1, 0), (2, 1), (3, 0)],
    )


def test_csv_round_trip_preserves_strings_nulls_and_doubles(spark, tmp_path):
    texts = (
        *EDGE_CASE_STRINGS,
        "a\r\nb",
        "\r",
        "\t",
        "a\0",
        "\ufeffa",
        "#hash",
        '"',
        '""',
        "\\",
        "state",
        None,
    )
    rows = [*((text, 0.1 + 0.2) for text in texts), ("x", None)]
    write_csv(literal_table(spark, rows, "state STRING, prob DOUBLE"), str(tmp_path))
    assert [
        tuple(row)
        for row in read_csv(spark, str(tmp_path), "state STRING, prob DOUBLE").collect()
    ] == rows


def test_write_document_overwrites_and_leaves_no_temp_file(spark, tmp_path):
    for content in ({"old": 1}, {"new": list(EDGE_CASE_STRINGS)}):
        write_document(spark, content, str(tmp_path / "new" / "doc.json"))
        assert read_document(spark, str(tmp_path / "new" / "doc.json")) == content
    assert [path.name for path in (tmp_path / "new").glob("[!.]*")] == ["doc.json"]


def test_holdout_splits_each_group_independently(spark, either_size):
    rng = random.Random(3)
    rows = [
        {
            "team": size,
            "session_id": rng.randrange(size),
            "intent": int(rng.random() < 0.4),
        }
        for size in (1, 2, 3, 4, 5, 8, 9, 10, 30, 700)
        for _ in range(size)
    ]
    rows += [
        {"team": None, "session_id": 1, "intent": label}
        for label in (0, 1)
        for _ in range(2)
    ]
    expected = []
    for team_rows in brute_force.group_rows(rows, lambda row: row["team"]).values():
        for held_out, split_rows in enumerate(
            brute_force.split(team_rows, one_in=4, seed=123)
        ):
            expected += [(*row.values(), bool(held_out)) for row in split_rows]
    df = literal_table(
        spark, [row.values() for row in rows], "team INT, session_id INT, intent INT"
    )
    assert_same_rows(
        assign_holdout(df.repartition(5), share=0.25, seed=123, by=["team"]), expected
    )


def test_holdout_needs_one_pass_for_high_cardinality_keys(spark, monkeypatch):
    pass_spy = Mock(wraps=split._last_places)
    monkeypatch.setattr(split, "_last_places", pass_spy)
    sessions = spark.range(200_001).selectExpr(
        "id AS session_id", "int(id % 3 = 0) AS intent"
    )
    _, holdout_rows = brute_force.split(sessions.toArrow().to_pylist())
    assert_same_rows(
        assign_holdout(sessions).where("held_out"),
        [(*row.values(), True) for row in holdout_rows],
    )
    assert pass_spy.call_count == 1


def test_stratified_split_avoids_sort_and_shuffle(spark, data_dir):
    plan = physical_plan(preparation.stratified_split(spark, data_dir))
    assert not [
        operator
        for operator in ("Window", "Sort", "Exchange hash", "Exchange range")
        if operator in plan
    ]
    assert (
        "ReadSchema: struct<session_id:bigint,intent:int>" in plan
        and "PushedFilters: [In(intent" in plan
    )


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_holdout_rejects_out_of_range_fraction(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        assign_holdout(
            spark.range(1).selectExpr("id AS session_id", "1 AS intent"), share
        )


def test_discretizes_mixed_types_and_reuses_bin_edges_for_new_rows(spark, tmp_path):
    rows = [
        (0, True, 0.1, 0),
        (1, False, 0.2, 1),
        (1, True, 0.9, 0),
        (0, False, 0.4, 1),
        (1, None, 0.6, 0),
    ]
    sessions = literal_table(
        spark, rows, "pages BIGINT, known BOOLEAN, dwell DOUBLE, intent INT"
    )
    discretized_df = run_discretization(
        sessions, ["pages", "known", "dwell"], str(tmp_path)
    )
    expected = [
        ("0", "1", 0, 0),
        ("1", "0", 0, 1),
        ("1", "1", 3, 0),
        ("0", "0", 1, 1),
        ("1", None, 2, 0),
    ]
    assert_same_rows(discretized_df, expected)
    new_df = literal_table(
        spark,
        enumerate([-9.0, 0.41, 9.0, math.nan, math.inf, None]),
        "id INT, dwell DOUBLE",
    )
    edges = read_document(spark, str(tmp_path / "edges.json"))
    assert_same_rows(
        with_bins(new_df, edges), list(enumerate([0, 2, 3, None, None, None]))
    )


def test_quantile_edges_are_exact(spark, either_size):
    count = 3 * SKETCH_ACCURACY + 2
    rng = np.random.default_rng(5)
    columns = {
        "long_tail": rng.lognormal(size=count),
        "mostly_zero": rng.random(count) * (rng.random(count) < 0.3),
        "two_halves": np.arange(count) % 2 * 10.0,
        "constant": np.full(count, 2.5),
        "few": np.where(np.arange(count) < 6, np.arange(count), math.nan),
        "none": np.full(count, math.inf),
    }
    df = literal_table(
        spark, zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    edges = compute_quantile_edges(df.repartition(6), list(columns))
    assert edges.pop("none") == []
    for name, actual in edges.items():
        expected = np.unique(np.nanquantile(columns[name], [0, 0.25, 0.5, 0.75, 1]))
        assert actual == pytest.approx(expected.tolist(), rel=1e-14)


def test_with_string_states_rejects_nested_columns(spark):
    with pytest.raises(ValueError, match="nested"):
        with_string_states(spark.range(1).selectExpr("array(id) AS pages"), ["pages"])


def test_approx_quartiles_are_within_rank_error_tolerance(spark, sample_dir):
    sessions = brute_force.labelled(read_rows(sample_dir, "web_sessions"))
    estimates = preparation.approx_quartile_edges(spark, sample_dir).collect()
    assert len(estimates) == 6
    for feature, quartile, n, edge in estimates:
        values = np.array([row[feature] for row in sessions], float)
        values = values[np.isfinite(values)]
        assert n == len(values)
        assert (values < edge).sum() <= (quartile / 4 + 0.001) * n + 1
        assert (values <= edge).sum() >= (quartile / 4 - 0.001) * n - 1


def test_approx_state_counts_are_within_five_percent(spark, data_dir):
    sessions = read_rows(data_dir, "web_sessions")
    estimates = preparation.approx_state_counts(spark, data_dir).collect()
    assert len(estimates) == 13
    for feature, non_null_count, approx_states in estimates:
        values = [row[feature] for row in sessions if row[feature] is not None]
        assert non_null_count == len(values)
        assert approx_states == pytest.approx(len(set(values)), rel=0.05)


def test_label_encoding_uses_code_point_order_and_saves_mapping(spark, tmp_path):
    sessions = literal_table(
        spark, [(text,) for text in (None, *EDGE_CASE_STRINGS, "")], "campaign STRING"
    )
    codes = [(text, code) for code, text in enumerate(sorted(EDGE_CASE_STRINGS))]
    assert_same_rows(
        run_label_encoding(sessions, ["campaign"], str(tmp_path)),
        [(None, None), ("", 0), *codes],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "codes")).select("state", "ordinal"), codes
    )


def test_merge_source_is_idempotent(spark, data_dir, tmp_path):
    sessions = read_table(spark, data_dir, "behaviour_sessions").distinct()
    for _ in range(2):
        merge_source(sessions, "behaviour", str(tmp_path), TRACKER_COLUMN_MAPPING)
    quarantined_count = spark.read.parquet(
        str(tmp_path / "set_aside" / "behaviour" / "unlabelled")
    ).count()
    assert quarantined_count > 0
    assert (
        read_merged(spark, str(tmp_path)).count()
        == sessions.count() - quarantined_count
    )
