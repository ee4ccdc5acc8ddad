"""Gradient-boosted tree tests: numerical correctness on synthetic sessions and accuracy on the sample holdout set."""

import math
import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler

from funnelcast.jobs import boosted_trees
from funnelcast.operators.sessions import filter_labelled
from funnelcast.operators.trees import (
    BoostingSettings,
    TrainingSet,
    TreeModel,
    boost,
    cells,
    training_set,
)
from funnelcast.operators.trees.binning import Binning, fit_binning
from funnelcast.operators.trees.tree import Tree, sum_leaf_values
from funnelcast.plans.storage import materialize
from funnelcast.queries import streams, trees
from funnelcast.schema import FLAGS, SIGNALS
from funnelcast.sources import files
from funnelcast.sources.literals import literal_table
from funnelcast.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.odd_data import EDGE_CASE_STRINGS, read_rows

SESSIONS_SCHEMA = "session_id BIGINT, channel STRING, known BOOLEAN, dwell DOUBLE, campaign STRING, idle INT, intent INT"
FEATURES = ["channel", "known", "dwell", "campaign", "idle"]
HOLDOUT_FILTER = "session_id % 4 = 0"


@pytest.fixture(scope="module")
def made_up(spark):
    """Synthetic sessions whose purchase probability depends on dwell time and a high-cardinality campaign column."""
    rng = random.Random(2)
    rows = []
    for session_id in range(6000):
        dwell = rng.choice([rng.expovariate(0.01)] * 20 + [None, math.nan, math.inf])
        campaign = rng.randrange(80)
        purchase_prob = 0.05 + 0.4 * ((dwell or 0) > 100) + 0.4 * (campaign % 2)
        channel = rng.choice([*EDGE_CASE_STRINGS, None])
        known = rng.choice([True, False, None])
        rows.append(
            (
                session_id,
                channel,
                known,
                dwell,
                f"c{campaign}",
                1,
                int(rng.random() < purchase_prob),
            )
        )
    return literal_table(spark, rows, SESSIONS_SCHEMA)


@pytest.fixture(scope="module")
def data(made_up):
    return training_set(made_up, FEATURES, HOLDOUT_FILTER)


@pytest.fixture(scope="module", autouse=True)
def runs():
    """Cache training runs by settings, features and row counts, so fits shared by several queries run only once."""
    cache = {}

    def cached_boost(data, settings=BoostingSettings()):
        key = (
            settings,
            tuple(data.binning.features),
            data.train_rows,
            data.validation_rows,
        )
        if key not in cache:
            cache[key] = boost(data, settings)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        for module in (boosted_trees, trees):
            patch.setattr(module, "boost", cached_boost)
        yield cache


@pytest.fixture(scope="module")
def sample(sample_dir):
    """Labelled sample sessions indexed by session ID, with a `held_out` flag marking the holdout set."""
    rows = brute_force.labelled(read_rows(sample_dir, "web_sessions"))
    sessions = pd.DataFrame(rows).set_index("session_id")
    return sessions.assign(
        held_out=sessions.index.isin(
            row["session_id"] for row in brute_force.split(rows)[1]
        )
    )


def join_sessions(result, sample):
    return result.toPandas().join(sample, on="session_id", how="inner")


def auroc_gain_over_baseline(scored, column):
    return brute_force.auroc(scored[column], scored.intent) - checkout_baseline_auroc(
        scored
    )


def checkout_baseline_auroc(sessions):
    return brute_force.auroc(sessions.reached_checkout.fillna(0), sessions.intent)


def assert_one_probability_per_combination(scored, column):
    assert scored[column].between(0, 1).all()
    assert (scored.groupby(list(SIGNALS), dropna=False)[column].nunique() == 1).all()


def assert_near_purchase_rates(scored, column, sample):
    rates = sample.groupby(list(SIGNALS)).intent.agg(["mean", "size"])
    joined = rates.join(scored.groupby(list(SIGNALS))[column].first(), how="inner")
    assert len(joined) > 100
    assert (
        (joined[column] - joined["mean"]).abs() <= 0.05 + 2 / np.sqrt(joined["size"])
    ).all()


def test_stump_takes_one_damped_regularized_newton_step(spark):
    rows = [(i, i // 10, int(i in (0, *range(10, 17)))) for i in range(20)]
    sessions = literal_table(spark, rows, "session_id INT, flag INT, intent INT")
    model = boost(
        training_set(sessions, ["flag"]),
        BoostingSettings(rounds=1, depth=1, l2_penalty=3),
    ).model
    p = 8.5 / 21
    newton_steps = [
        (positives - 10 * p) / (10 * p * (1 - p) + 3) for positives in (1, 7)
    ]
    damped_steps = [
        0.08 * math.copysign(math.log1p(abs(step)), step) for step in newton_steps
    ]
    assert model.start == pytest.approx(math.log(p / (1 - p)))
    assert model.trees[0].values.tolist() == pytest.approx(damped_steps)


def test_boosting_converges_with_extreme_class_imbalance_and_large_counts(spark):
    counts = [(False, 1, 10**12, 10**7), (False, 2, 10**8, 5 * 10**7)]
    table = materialize(
        literal_table(
            spark, counts, "_validation BOOLEAN, _bin0 INT, n BIGINT, positives BIGINT"
        )
    )
    binning = Binning(["flag"], {"flag": [0.0]}, None)
    model = boost(
        TrainingSet(binning, table, 6e-5, 10**12 + 10**8, 0, 0),
        BoostingSettings(rounds=300),
    ).model
    scores = model.score_raw(spark.range(2).toDF("flag")).collect()
    assert dict(scores) == pytest.approx({0: 1e-5, 1: 0.5}, rel=1e-3)


def test_binning_strategy_depends_on_column_type(data):
    assert set(data.binning.borders) == {"dwell", "idle"}
    bins = brute_force.group_rows(
        data.binning.categories.frame.collect(), lambda row: row.feature
    )
    assert {row[1] for row in bins["channel"]} == set(EDGE_CASE_STRINGS) and {
        row[1] for row in bins["known"]
    } == {"0", "1"}
    assert [
        len({row[2] for row in bins[name]}) for name in ("channel", "known", "campaign")
    ] == [7, 2, 32]


def test_category_beyond_bin_limit_shares_a_bin_without_reassigning_others(spark):
    counts = [(f"c{i}", 1000 - i, 20 * i) for i in range(32)] + [("last", 900, 560)]
    input_df = literal_table(spark, [*counts, ("unseen",), (None,)], "campaign STRING")
    bins_at_limit, bins_over_limit = (
        dict(fit_binning(table, ["campaign"], 0.3).apply(input_df).collect())
        for table in (
            literal_table(spark, counts[:n], "campaign STRING, n INT, positives INT")
            for n in (32, 33)
        )
    )
    assert bins_at_limit == {f"c{i}": i + 1 for i in range(32)} | {
        "last": 0,
        "unseen": 0,
        None: 0,
    }
    assert bins_over_limit == bins_at_limit | {"last": bins_at_limit["c30"]}


def test_best_split_per_feature_matches_brute_force(data):
    binned = data.cells.frame.selectExpr(
        f"array({', '.join(data.binning.columns)}) AS bins", "n", "positives"
    )
    rows = binned.toPandas()
    existing_splits = ((2, 20), (0, 3))
    p = 1 / (1 + math.exp(0.3))
    bins = np.stack(rows.bins)
    derivatives = pd.DataFrame(
        {"gradient": rows.positives - rows.n * p, "curvature": rows.n * p * (1 - p)}
    )

    def gain(split):
        sums = derivatives.groupby(
            [bins[:, feature] > border for feature, border in (*existing_splits, split)]
        ).sum()
        return (sums.gradient**2 / (sums.curvature + 3)).sum()

    expected = [
        max(((feature, border) for border in np.unique(bins[:, feature])), key=gain)
        for feature in range(5)
    ]
    initial_cells = cells.Cells.of(data.cells.view(binned), -0.3, depth=4)
    (extensions,) = initial_cells.best_extensions(
        [existing_splits], penalty=3, rate=0.1, seed=1
    )
    actual = [tree.splits[-1] for tree in extensions]
    # Splits that separate no rows all tie, so compare gains rather than borders.
    assert {split[0]: gain(split) for split in actual} == {
        split[0]: gain(split) for split in expected
    }
    assert list(map(gain, actual)) == sorted(map(gain, expected), reverse=True)


def test_split_search_computes_leaf_counts_and_values_for_full_depth_trees(data):
    binned = data.cells.frame.selectExpr(
        f"array({', '.join(data.binning.columns)}) AS bins", "n", "positives"
    )
    rows = binned.toPandas()
    p = 1 / (1 + math.exp(0.3))
    initial_cells = cells.Cells.of(data.cells.view(binned), -0.3, depth=3)
    shallow, full_depth = initial_cells.best_extensions(
        [(), ((2, 20), (0, 3))], penalty=3, rate=0.1, seed=1
    )
    assert len(shallow) == len(full_depth) == len(FEATURES) and not any(
        tree.values.any() for tree in shallow
    )
    for tree in full_depth:
        features, borders = zip(*tree.splits)
        leaf_indices = (np.stack(rows.bins)[:, features] > borders) @ [4, 2, 1]
        n, positives = (
            np.bincount(leaf_indices, rows[name], 8) for name in ("n", "positives")
        )
        steps = (positives - n * p) / (n * p * (1 - p) + 3)
        assert tree.sessions.tolist() == n.tolist()
        np.testing.assert_allclose(
            tree.values, 0.1 * np.sign(steps) * np.log1p(np.abs(steps)), atol=1e-10
        )


def test_learning_curves_and_importances_match_final_model(made_up, data):
    run = boost(data, BoostingSettings(rounds=200))
    best_round = len(run.model.trees) - 1
    holdout = run.model.score_raw(made_up.where(HOLDOUT_FILTER)).toPandas()
    assert (
        best_round == np.argmax(run.validation_aurocs)
        and best_round + 50 < len(run.validation_aurocs) == 200
    )
    assert brute_force.auroc(holdout.p_raw, holdout.intent) == pytest.approx(
        run.validation_aurocs[best_round]
    )
    assert run.validation_aurocs[best_round] > 0.78
    assert (np.diff(run.train_losses) < 0).all()
    assert sum(run.model.importances.values()) == pytest.approx(100)
    assert run.model.importances["idle"] == 0
    assert run.model.importances["dwell"] + run.model.importances["campaign"] > 85


def test_training_loss_matches_log_loss_of_predictions(made_up):
    run = boost(
        training_set(made_up, ["dwell", "channel"]), BoostingSettings(rounds=30)
    )
    scored = run.model.score_raw(made_up).toPandas()
    assert len(run.model.trees) == 30 and not run.validation_aurocs
    assert -np.log(1 - (scored.p_raw - scored.intent).abs()).mean() == pytest.approx(
        run.train_losses[-1]
    )


def test_holdout_auroc_is_comparable_to_mllib(spark, sample_dir):
    sessions = filter_labelled(read_table(spark, sample_dir, "web_sessions")).fillna(
        -1, list(FLAGS)
    )
    run = boost(
        training_set(sessions, FLAGS, HOLDOUT_FILTER), BoostingSettings(rounds=10)
    )
    vectors = VectorAssembler(inputCols=FLAGS, outputCol="features").transform(sessions)
    mllib_gbt = GBTClassifier(
        labelCol="intent", maxIter=10, maxDepth=6, stepSize=0.08, seed=42
    )
    scored = mllib_gbt.fit(vectors.where(f"NOT {HOLDOUT_FILTER}")).transform(
        vectors.where(HOLDOUT_FILTER)
    )
    mllib_auroc = BinaryClassificationEvaluator(labelCol="intent", numBins=0).evaluate(
        scored
    )
    assert run.validation_aurocs[-1] >= mllib_auroc - 0.005


def test_singleton_categories_do_not_leak_labels(spark):
    sessions = spark.range(500).selectExpr(
        "id AS session_id", "string(id) AS coupon", "int(id % 2) AS intent"
    )
    run = boost(training_set(sessions, ["coupon"]), BoostingSettings(rounds=20))
    assert run.train_losses[-1] == pytest.approx(math.log(2))


def test_distributed_training_matches_single_task_training(
    data, nothing_is_small, monkeypatch
):
    settings = BoostingSettings(rounds=7, depth=3, trees_per_pass=3)
    monkeypatch.setattr(cells, "CELLS_PER_TASK", (data.cells.rows, data.cells.rows))
    single_task = boost(data, settings)
    monkeypatch.setattr(cells, "CELLS_PER_TASK", (1000, 1000))
    distributed = boost(replace(data, cells=replace(data.cells, small=False)), settings)
    assert single_task.training.tasks == 1 < distributed.training.tasks
    assert [tree.splits for tree in distributed.trees] == [
        tree.splits for tree in single_task.trees
    ]
    assert distributed.train_losses == pytest.approx(single_task.train_losses, rel=1e-9)
    assert distributed.validation_aurocs == pytest.approx(
        single_task.validation_aurocs, rel=1e-9
    )
    assert distributed.model.importances == pytest.approx(
        single_task.model.importances, rel=1e-6
    )


def test_residual_disk_usage_does_not_grow_with_rounds(
    spark, data, tmp_path, monkeypatch
):
    # Other applications may write to the shared folder, so only this session's own files are counted.
    monkeypatch.setattr(
        "funnelcast.plans.storage.shared_folder", lambda _: str(tmp_path)
    )
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def list_part_files():
        return {*checkpoint_dir.rglob("part-*"), *tmp_path.rglob("part-*")}

    def measure_residual_bytes(rounds):
        existing_files = list_part_files()
        run = boost(
            replace(data, cells=replace(data.cells, small=False)),
            BoostingSettings(rounds=rounds, depth=2),
        )
        assert len(run.validation_aurocs) == rounds
        return sum(path.stat().st_size for path in list_part_files() - existing_files)

    assert measure_residual_bytes(180) < 1.5 * measure_residual_bytes(60)


@pytest.mark.parametrize("cells_per_range", [40, 1000])
def test_per_round_auroc_is_exact_with_ties_at_range_boundaries(
    spark, monkeypatch, cells_per_range
):
    monkeypatch.setattr(
        "funnelcast.operators.trees.rounds.CELLS_PER_RANGE", cells_per_range
    )
    monkeypatch.setattr("funnelcast.operators.trees.rounds.ROUNDS_PER_STRETCH", 4)
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 256, (3, 500))
    n = rng.integers(1, 4, 500)
    positives = rng.binomial(n, bins[0] / 255)
    cells_df = spark.createDataFrame(
        zip(bins.T.tolist(), n.tolist(), positives.tolist()),
        "bins ARRAY<INT>, n BIGINT, positives BIGINT",
    )
    # The first tree's leaf values are all zero, so every cell has the same score in the first round.
    leaf_values = [np.zeros(8), *rng.integers(-99, 100, (13, 8)) / 64]
    ensemble = [
        Tree(list(enumerate(rng.integers(0, 255, 3).tolist())), values, np.ones(8))
        for values in leaf_values
    ]
    labels = np.concatenate(
        [np.arange(size) < num_positives for size, num_positives in zip(n, positives)]
    )
    expected = [
        brute_force.auroc(sum_leaf_values(bins, ensemble[:end]).repeat(n), labels)
        for end in range(1, 15)
    ]
    assert cells.Cells.of(materialize(cells_df), 0.0, depth=3).aurocs(
        ensemble
    ) == pytest.approx(expected, abs=1e-12)


def test_interrupted_save_preserves_previous_model(
    spark, made_up, data, tmp_path, monkeypatch
):
    model = boost(data, BoostingSettings(rounds=5, depth=2)).model
    previous, updated = (
        model.calibrated_on(model.score_raw(made_up.where(condition)))
        for condition in (HOLDOUT_FILTER, "intent = 1")
    )
    previous.save(spark, str(tmp_path))
    monkeypatch.setattr(files, "write_document", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        updated.save(spark, str(tmp_path))
    assert_same_rows(
        TreeModel.load(spark, str(tmp_path)).calibration.frame,
        previous.calibration.frame.toArrow(),
    )


def test_save_and_load_preserves_scores(spark, made_up, data, tmp_path):
    uncalibrated = boost(data, BoostingSettings(rounds=20)).model
    unseen = literal_table(
        spark,
        [(-1, "new", None, -math.inf, "new", 9, 0), (-2, *[None] * 6)],
        SESSIONS_SCHEMA,
    )
    input_df = made_up.limit(200).union(unseen)
    for model in (
        uncalibrated.calibrated_on(
            uncalibrated.score_raw(made_up.where(HOLDOUT_FILTER))
        ),
        uncalibrated,
    ):
        model.save(spark, str(tmp_path))
        trained_scores, loaded_scores = (
            sorted(
                scorer.score(input_df)
                .select("session_id", "p_raw", "p_intent")
                .collect()
            )
            for scorer in (model, TreeModel.load(spark, str(tmp_path)))
        )
        assert trained_scores == loaded_scores
        assert all(
            0 < row.p_raw < 1 and 0 <= row.p_intent <= 1 for row in loaded_scores
        )


@pytest.mark.parametrize(
    "change", [{"rounds": 0}, {"depth": 13}, {"learning_rate": 0}, {"l2_penalty": -1}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        BoostingSettings(**change)


def test_training_set_rejects_empty_input(made_up):
    with pytest.raises(ValueError, match="no labelled sessions"):
        training_set(made_up.where("false"), FEATURES)


def test_job_scores_and_calibrates_on_holdout_set(spark, sample_dir, sample):
    scored = join_sessions(trees.boosted_trees_job(spark, sample_dir), sample)
    assert (
        sorted(scored.session_id) == sorted(sample.index[sample.held_out])
        and (scored.y == scored.intent).all()
    )
    assert_one_probability_per_combination(scored, "p_raw")
    assert auroc_gain_over_baseline(scored, "p_raw") >= 0.02
    np.testing.assert_allclose(
        scored.p_intent,
        np.interp(
            scored.p_raw, *brute_force.isotonic_regression(scored.p_raw, scored.y)
        ),
    )


def test_mixed_type_features_improve_auroc_over_baseline(spark, sample_dir, sample):
    scored = join_sessions(trees.trees_mixed_columns(spark, sample_dir), sample)
    assert len(scored) == sample.held_out.sum() and scored.p_intent.between(0, 1).all()
    assert auroc_gain_over_baseline(scored, "p_intent") >= 0.04


def test_assembled_cells_count_all_labelled_sessions(spark, data_dir):
    assembled = trees.assemble_features(spark, data_dir).toPandas()
    subsets = brute_force.split(
        brute_force.labelled(read_rows(data_dir, "web_sessions"))
    )
    expected = [
        [len(subset), sum(row["intent"] for row in subset)] for subset in subsets
    ]
    assert (
        assembled.groupby("held_out")[["n", "positives"]].sum().values.tolist()
        == expected
    )
    assert assembled.filter(like="_bin").stack().between(0, 32).all()


def test_learning_curve_includes_every_round(spark, sample_dir, sample):
    curve = trees.trees_learning_curve(spark, sample_dir).toPandas()
    assert curve.round_no.tolist() == list(range(500))
    assert {*curve.train_rows, *curve.validation_rows} == set(
        sample.held_out.value_counts()
    )
    assert curve.train_loss.is_monotonic_decreasing
    assert curve.round_no[curve.is_best].tolist() == [curve.validation_auroc.idxmax()]
    assert (
        curve.validation_auroc.max()
        >= checkout_baseline_auroc(sample[sample.held_out]) + 0.02
    )


def test_checkout_ranks_in_top_three_by_feature_importance(spark, sample_dir):
    ranked = trees.trees_feature_importances(spark, sample_dir).toPandas()
    assert sorted(ranked.feature) == sorted(
        SIGNALS
    ) and ranked.feature_rank.tolist() == list(range(1, 9))
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(100)
    )
    assert "reached_checkout" in ranked.feature[:3].tolist()


def test_hyperparameter_search_flags_best_trial(spark, sample_dir, sample, runs):
    trials = trees.trees_parameter_search(spark, sample_dir).toPandas()
    for trial in trials.itertuples():
        settings = BoostingSettings(
            depth=trial.depth, learning_rate=trial.learning_rate
        )
        aurocs = runs[
            settings,
            SIGNALS,
            len(sample) - trial.validation_rows,
            trial.validation_rows,
        ].validation_aurocs
        assert (len(aurocs), trial.rounds, trial.auroc) == (
            1200,
            np.argmax(aurocs) + 1,
            max(aurocs),
        )
    assert trials[["depth", "learning_rate"]].values.tolist() == [
        [4, 0.08],
        [4, 0.1],
        [6, 0.08],
        [6, 0.1],
    ]
    assert trials.index[trials.is_best].tolist() == [trials.auroc.idxmax()]
    assert trials.rounds.between(1, 1200).all()
    assert trials.auroc.min() >= checkout_baseline_auroc(sample[sample.held_out]) + 0.02


def test_reloaded_model_scores_all_sessions_near_purchase_rates(
    spark, sample_dir, sample
):
    result = trees.trees_saved_model_scoring(spark, sample_dir)
    assert result.where("p_trained = p_loaded").count() == len(
        read_rows(sample_dir, "web_sessions")
    )
    assert_near_purchase_rates(join_sessions(result, sample), "p_loaded", sample)


def test_feature_contributions_sum_to_log_odds_and_reflect_predictive_signals(
    spark, sample_dir, sample
):
    result = trees.trees_score_reasons(spark, sample_dir)
    assert result.count() == len(read_rows(sample_dir, "web_sessions"))
    scored = join_sessions(result, sample)
    contributions = scored[[f"{name}_part" for name in sorted(SIGNALS)]]
    log_odds = np.log(scored.p_raw / (1 - scored.p_raw))
    np.testing.assert_allclose(
        scored.base_log_odds + contributions.sum(axis=1), log_odds, atol=1e-9
    )
    np.testing.assert_allclose(scored.base_log_odds, log_odds.mean())
    assert (contributions.abs().idxmax(axis=1) == scored.top_feature + "_part").all()
    assert_near_purchase_rates(scored, "p_raw", sample)
    for flag in ("reached_checkout", "prior_purchaser"):
        means = scored.groupby(flag)[f"{flag}_part"].mean()
        assert means[1] - means[0] > 0.7


def test_calibration_is_fitted_on_separate_fold(spark, sample_dir, sample):
    scored = join_sessions(trees.trees_separate_calibration(spark, sample_dir), sample)
    calibration, test = (
        scored[scored.subset == name] for name in ("calibration", "test")
    )
    folds = sample.index.map(brute_force.fold_of)
    assert [set(calibration.session_id), set(test.session_id)] == [
        set(sample.index[folds == fold]) for fold in (0, 1)
    ]
    knots = brute_force.isotonic_regression(calibration.p_raw, calibration.y)
    np.testing.assert_allclose(
        scored.p_intent, np.interp(scored.p_raw, *knots), atol=1e-12
    )
    assert auroc_gain_over_baseline(test, "p_raw") >= 0


def test_tree_auroc_is_comparable_to_intent_table(spark, sample_dir, sample):
    scored = join_sessions(trees.network_versus_trees(spark, sample_dir), sample)
    for column in ("p_network", "p_trees"):
        assert_one_probability_per_combination(scored, column)
    assert (
        auroc_gain_over_baseline(scored, "p_trees")
        >= auroc_gain_over_baseline(scored, "p_network") - 0.02
    )


def test_encoded_trees_classify_all_holdout_rows_including_duplicates(spark, data_dir):
    rows = read_rows(data_dir, "behaviour_sessions")
    _, holdout = brute_force.split(brute_force.labelled(rows))
    source_codes, device_codes = (
        {
            value: code
            for code, value in enumerate(sorted({row[name] for row in rows} - {None}))
        }
        for name in ("traffic_source", "device")
    )
    result = trees.encoded_trees_job(spark, data_dir)
    expected = [
        (
            row["session_id"],
            source_codes.get(row["traffic_source"]),
            device_codes.get(row["device"]),
            row["intent"],
        )
        for row in holdout
    ]
    assert_same_rows(result.drop("y_pred"), expected)
    baseline_correct = sum(
        (row["basket_activity"] or 0) == row["intent"] for row in holdout
    )
    assert result.where("y = y_pred").count() >= baseline_correct - 1.5 * math.sqrt(
        len(holdout)
    )


def test_streaming_scores_are_near_purchase_rates_with_monotonic_calibration(
    spark, sample_dir, sample
):
    messages = pd.DataFrame(read_rows(sample_dir, "session_feed")).drop_duplicates(
        "message_id"
    )
    scored = (
        streams.stream_score_trees(spark, sample_dir)
        .toPandas()
        .merge(messages, validate="one_to_one")
    )
    assert len(scored) == len(messages)
    assert_one_probability_per_combination(scored, "p_intent")
    assert scored.sort_values("p_raw").p_intent.is_monotonic_increasing
    assert_near_purchase_rates(scored, "p_raw", sample)
