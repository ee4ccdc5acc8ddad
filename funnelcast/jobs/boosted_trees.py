"""Train, calibrate, tune and compare boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product, zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.hashing import assign_fold
from funnelcast.functions.probability import predicted_class
from funnelcast.functions.sql import quote_identifiers
from funnelcast.functions.states import is_categorical
from funnelcast.jobs.preparation import run_label_encoding
from funnelcast.jobs.reporting import (
    logger,
    compute_quality_metrics,
    report_metrics,
    report_quality,
    quarantine_unlabelled,
)
from funnelcast.operators.intent_table import score_held_out
from funnelcast.operators.metrics import round_metrics
from funnelcast.operators.sessions import available_features, complete, filter_labelled
from funnelcast.operators.split import assign_holdout
from funnelcast.operators.states import profile_columns
from funnelcast.operators.trees import (
    BoostingRun,
    BoostingSettings,
    TrainingSet,
    TreeModel,
    boost,
    training_set,
)
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize
from funnelcast.schema import KEY, LABEL, SIGNALS, TEXT_SIGNALS, TRACKER_COLUMN_MAPPING
from funnelcast.sources.files import write_csv, write_document, write_table
from funnelcast.sources.literals import literal_table
from funnelcast.sources.outputs import model_path, predictions_path

# Shorter, faster training schedule for quick classifiers and learning curves.
SHORT_RUN = BoostingSettings(rounds=500, learning_rate=0.1)

# Tracker columns used as classifier features. search_use is excluded as redundant with the traffic source.
TRACKER_FEATURES = (
    *TEXT_SIGNALS,
    *(name for name in TRACKER_COLUMN_MAPPING.values() if name != "search_use"),
)

CALIBRATION_FOLD, TEST_FOLD = 0, 1


@dataclass(frozen=True)
class TreesResult:
    """A trained model with its held-out predictions and reported metrics."""

    model: TreeModel
    predictions: DataFrame
    metrics: dict[str, Any]


def split_for_trees(
    sessions: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[TrainingSet, DataFrame]:
    """Split the labelled sessions and return the training set and the held-out sessions it uses for validation."""
    split_df = assign_holdout(
        filter_labelled(sessions).select(KEY, *features, LABEL), seed=settings.seed
    )
    return training_set(split_df, features, "held_out", settings.bins), split_df.where(
        "held_out"
    )


def run_boosted_trees(
    sessions: DataFrame,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
    calibrate: bool = True,
    features: Sequence[str] | None = None,
) -> TreesResult:
    """Train on ``features`` (default: the available signals); write predictions, metrics, importances and the model.

    The held-out sessions are used to select the number of trees, fit the calibration and evaluate the model, so the
    metrics are optimistically biased. ``run_separate_calibration`` evaluates on an independent test set.
    """
    spark = sessions.sparkSession
    data, held_out_df = split_for_trees(
        sessions, features or available_features(sessions), settings
    )
    model = boost(data, settings).model
    scored_df = materialize(
        model.score_raw(held_out_df).select(KEY, LABEL, "p_raw")
    ).frame
    if calibrate:
        model = model.calibrated_on(scored_df)

    def evaluate() -> TreesResult:
        calibrated_df = model.calibrate(scored_df).selectExpr(
            KEY, f"{LABEL} AS y", "p_raw", "p_intent"
        )
        predictions = write_csv(calibrated_df, predictions_path(output))
        return TreesResult(model, predictions, report_quality(predictions, output))

    result, *_ = run_concurrently(
        spark,
        evaluate,
        lambda: write_importances(spark, model, output),
        lambda: model.save(spark, model_path(output)),
        lambda: quarantine_unlabelled(sessions, output),
    )
    return result


def run_separate_calibration(
    sessions: DataFrame, output: str, settings: BoostingSettings = BoostingSettings()
) -> TreesResult:
    """Train on three folds, select the number of trees and calibrate on a fourth, and test on the fifth.

    Saves the model, reports the test Brier score before and after calibration, and returns both scored folds.
    """
    features = available_features(sessions)
    folds_df = filter_labelled(sessions).selectExpr(
        KEY, *features, LABEL, f"{assign_fold(seed=settings.seed)} AS fold"
    )
    is_calibration = f"fold = {CALIBRATION_FOLD}"
    data = training_set(
        folds_df.where(f"fold != {TEST_FOLD}"), features, is_calibration, settings.bins
    )
    model = boost(data, settings).model
    held_out_df = folds_df.where(f"fold IN ({CALIBRATION_FOLD}, {TEST_FOLD})")
    scored_df = materialize(model.score_raw(held_out_df).drop(*features)).frame
    model = model.calibrated_on(scored_df.where(is_calibration))
    predictions = model.calibrate(scored_df).selectExpr(
        KEY,
        f"IF({is_calibration}, 'calibration', 'test') AS subset",
        f"{LABEL} AS y",
        "p_raw",
        "p_intent",
    )
    brier_scores = predictions.where("subset = 'test'").selectExpr(
        "avg(pow(p_raw - y, 2)) AS brier_before",
        "avg(pow(p_intent - y, 2)) AS brier_after",
    )
    metrics, _ = run_concurrently(
        sessions.sparkSession,
        lambda: report_metrics(
            round_metrics(brier_scores), "Test Brier score around calibration", output
        ),
        lambda: model.save(sessions.sparkSession, model_path(output)),
    )
    return TreesResult(model, predictions, metrics)


def train_calibrated(
    sessions: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> TreeModel:
    """Train a serving model on four folds, keeping all boosting rounds, and calibrate it on the fifth."""
    features = available_features(sessions)
    is_calibration = f"{assign_fold(seed=settings.seed)} = {CALIBRATION_FOLD}"
    labelled_df = filter_labelled(sessions).select(KEY, *features, LABEL)
    model = boost(
        training_set(
            labelled_df.where(f"NOT {is_calibration}"), features, bins=settings.bins
        ),
        settings,
    ).model
    return model.calibrated_on(model.score_raw(labelled_df.where(is_calibration)))


def run_saved_model_scoring(
    sessions: DataFrame, output: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train on all labelled sessions, save and reload the model, and write both models' scores for every session."""
    spark = sessions.sparkSession
    features = available_features(sessions)
    model = boost(
        training_set(filter_labelled(sessions), features, bins=settings.bins), settings
    ).model
    model.save(spark, model_path(output))
    loaded_model = TreeModel.load(spark, model_path(output))
    scored_df = loaded_model.score_raw(
        model.score_raw(sessions.select(KEY, *features), "p_trained"), "p_loaded"
    )
    return write_table(scored_df.drop(*features), f"{output}/scores")


def explain_scores(
    sessions: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train on all labelled sessions and return every session's score with its per-feature contributions."""
    features = available_features(sessions)
    model = boost(
        training_set(filter_labelled(sessions), features, bins=settings.bins), settings
    ).model
    explanations = materialize(model.explain(sessions.select(*features).distinct()))
    return lookup_join(sessions.select(KEY, *features), explanations, features).drop(
        *features
    )


def run_encoded_trees(
    sessions: DataFrame,
    output: str,
    settings: BoostingSettings = SHORT_RUN,
    features: Sequence[str] = TRACKER_FEATURES,
) -> TreesResult:
    """Label-encode categorical features in sorted order, train on the numeric codes and classify held-out sessions.

    Writes the code mappings, the column profiles before and after encoding, the loss per round and the accuracy.
    """
    spark = sessions.sparkSession
    code_cols = {
        name: f"{name}_code"
        for name in features
        if is_categorical(sessions.schema[name])
    }
    encoded_df = (
        run_label_encoding(sessions, list(code_cols), output).drop(*code_cols)
        if code_cols
        else sessions
    )
    feature_cols = [code_cols.get(name, name) for name in features]

    def train_and_evaluate() -> TreesResult:
        split_df = assign_holdout(
            filter_labelled(encoded_df).select(KEY, *feature_cols, LABEL),
            seed=settings.seed,
        )
        data = training_set(
            split_df.where("NOT held_out"), feature_cols, bins=settings.bins
        )
        run = boost(data, settings)
        write_csv(
            learning_curve(data, run).select("round_no", "train_loss"),
            f"{output}/training_loss.csv",
        )
        classified_df = run.model.score_raw(split_df.where("held_out")).selectExpr(
            KEY,
            *(
                f"CAST({column} AS INT) AS {column}"
                for column in quote_identifiers(code_cols.values())
            ),
            f"{LABEL} AS y",
            f"{predicted_class('p_raw')} AS y_pred",
        )
        predictions = write_csv(classified_df, predictions_path(output))
        accuracy = predictions.selectExpr(
            "bround(100 * avg(IF(y = y_pred, 1D, 0D)), 2) AS accuracy_percent"
        )
        return TreesResult(
            run.model,
            predictions,
            report_metrics(accuracy, "Held-out accuracy", output),
        )

    result, *_ = run_concurrently(
        spark,
        train_and_evaluate,
        lambda: write_csv(profile_columns(sessions), f"{output}/profile_before.csv"),
        lambda: write_csv(profile_columns(encoded_df), f"{output}/profile_after.csv"),
    )
    return result


def run_network_versus_trees(
    sessions: DataFrame, output: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Score the same held-out complete sessions with the intent table and with trees, and report metrics for both."""
    spark = sessions.sparkSession
    split_df = assign_holdout(
        complete(sessions).select(KEY, *SIGNALS, LABEL), seed=settings.seed
    )
    network_scores, run = run_concurrently(
        spark,
        lambda: score_held_out(split_df),
        lambda: boost(
            training_set(split_df.where("NOT held_out"), SIGNALS, bins=settings.bins),
            settings,
        ),
    )
    scored_df = run.model.score_raw(network_scores, "p_trees").selectExpr(
        KEY, f"{LABEL} AS y", "p_intent AS p_network", "p_trees"
    )
    predictions = write_csv(scored_df, predictions_path(output))
    unpivoted_df = predictions.selectExpr(
        "y", "stack(2, 'network', p_network, 'trees', p_trees) AS (model, p_intent)"
    )
    metrics = [
        row.asDict()
        for row in sorted(compute_quality_metrics(unpivoted_df, ["model"]).collect())
    ]
    logger.info("Held-out metrics: %s", metrics)
    write_document(spark, metrics, f"{output}/metrics.json")
    return predictions


def search_parameters(
    data: TrainingSet,
    depths: Sequence[int] = (4, 6),
    learning_rates: Sequence[float] = (0.08, 0.1),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Grid-search depth and learning rate, returning each pair's best number of rounds and its validation AUROC.

    Ties are broken by the lower depth, then the lower learning rate.
    """
    spark = data.cells.frame.sparkSession
    grid = sorted(product(depths, learning_rates))
    fit_tasks = (
        partial(boost, data, replace(settings, depth=depth, learning_rate=rate))
        for depth, rate in grid
    )
    trials = [
        (
            *params,
            data.validation_rows,
            len(run.model.trees),
            max(run.validation_aurocs, default=None),
        )
        for params, run in zip(grid, run_concurrently(spark, *fit_tasks))
    ]
    best_trial = max(trials, key=lambda trial: trial[-1] or 0)
    return literal_table(
        spark,
        [(*trial, trial is best_trial) for trial in trials],
        "depth INT, learning_rate DOUBLE, validation_rows BIGINT, rounds INT, auroc DOUBLE, is_best BOOLEAN",
    )


def learning_curve(data: TrainingSet, run: BoostingRun) -> DataFrame:
    """Return the training loss and validation AUROC after each boosting round.

    Rounds are zero-based, and ``is_best`` marks the last tree retained in the model.
    """
    rounds = [
        (
            round_no,
            data.train_rows,
            data.validation_rows,
            loss,
            auroc,
            round_no + 1 == len(run.model.trees),
        )
        for round_no, (loss, auroc) in enumerate(
            zip_longest(run.train_losses, run.validation_aurocs)
        )
    ]
    return literal_table(
        data.cells.frame.sparkSession,
        rounds,
        "round_no INT, train_rows BIGINT, validation_rows BIGINT, train_loss DOUBLE, validation_auroc DOUBLE, "
        "is_best BOOLEAN",
    )


def write_importances(spark: SparkSession, model: TreeModel, output: str) -> DataFrame:
    """Write and return the model's feature importances, highest first."""
    return write_csv(model.importance_table(spark), f"{output}/feature_importances.csv")
