"""Newton boosting of symmetric trees, fitting several trees per pass over the cells."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    quote_identifiers,
    join_identifiers,
    alias_expressions,
)
from funnelcast.functions.states import is_continuous
from funnelcast.operators.intent_table import count_labels
from funnelcast.operators.trees.binning import MAX_BINS, Binning, fit_binning
from funnelcast.operators.trees.cells import Cells
from funnelcast.operators.trees.model import TreeModel
from funnelcast.operators.trees.tree import Split, Tree
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.storage import Materialized, materialize_parquet
from funnelcast.schema import LABEL, SEED

# Number of trees in a pass that differ only in their last split.
TREES_PER_CANDIDATE = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training runs all ``rounds``, one tree each, with at most ``bins`` bins per feature.

    ``trees_per_pass`` trees are fitted to the same gradients. The default is ``floor(1 / learning_rate)`` (at least
    1), the largest number for which the loss is guaranteed to decrease. Set it to 1 for fully sequential boosting.
    """

    rounds: int = 1200
    depth: int = 6
    learning_rate: float = 0.08
    l2_penalty: float = 3.0
    seed: int = SEED
    bins: int = MAX_BINS
    trees_per_pass: int | None = None

    def __post_init__(self) -> None:
        if (
            self.rounds < 1
            or not 1 <= self.depth <= 12
            or self.learning_rate <= 0
            or self.l2_penalty < 0
        ):
            raise ValueError(
                f"Need rounds >= 1, a depth from 1 to 12, a positive rate and a penalty >= 0: {self}"
            )
        if self.trees_per_pass is not None and self.trees_per_pass < 1:
            raise ValueError(f"A pass needs at least one tree: {self}")


@dataclass(frozen=True)
class TrainingSet:
    """Sessions aggregated into weighted cells, reusable across training runs."""

    binning: Binning
    cells: Materialized
    purchase_rate: float
    train_rows: int
    validation_rows: int
    validation_positives: int


@dataclass(frozen=True)
class BoostingRun:
    """The selected model, all ``trees`` fitted on the ``training`` cells, and the validation AUROC per round."""

    model: TreeModel
    training: Cells
    trees: list[Tree]
    validation_aurocs: list[float]

    @cached_property
    def train_losses(self) -> list[float]:
        """The mean training loss after each round."""
        return self.training.losses(self.trees)


def training_set(
    sessions_df: DataFrame,
    features: Sequence[str],
    validation_filter: str = "false",
    bins: int = MAX_BINS,
) -> TrainingSet:
    """Bin and aggregate labelled sessions in one scan. Rows matching ``validation_filter`` are not used for fitting."""
    if not features:
        raise ValueError("Trees need at least one feature.")
    flagged_df = sessions_df.selectExpr(
        *quote_identifiers(features),
        LABEL,
        f"({validation_filter}) IS TRUE AS _validation",
    )
    # Float values are nearly all distinct, so aggregating before binning would shuffle every row for no benefit.
    has_floats = any(is_continuous(flagged_df.schema[name]) for name in features)
    unaggregated_df = flagged_df.selectExpr(
        *quote_identifiers(features), "_validation", "1L AS n", f"{LABEL} AS positives"
    )
    counts = materialize_parquet(
        (
            unaggregated_df
            if has_floats
            else count_labels(flagged_df, [*features, "_validation"])
        ),
        train_n="sum(IF(_validation, 0, n))",
        train_positives="sum(IF(_validation, 0, positives))",
        validation_n="sum(IF(_validation, n, 0))",
        validation_positives="sum(IF(_validation, positives, 0))",
    )
    totals = counts.measures
    if not totals["train_n"]:
        raise ValueError("There are no labelled sessions to train on.")
    purchase_rate = (totals["train_positives"] + 0.5) / (totals["train_n"] + 1)
    binning = fit_binning(
        counts.frame.where("NOT _validation"), features, purchase_rate, bins
    )
    cells = materialize_parquet(
        binning.apply(counts.frame)
        .groupBy("_validation", *binning.columns)
        .agg(*alias_expressions(n="sum(n)", positives="sum(positives)"))
    )
    return TrainingSet(
        binning,
        cells,
        purchase_rate,
        totals["train_n"],
        totals["validation_n"],
        totals["validation_positives"],
    )


def boost(
    data: TrainingSet, settings: BoostingSettings = BoostingSettings()
) -> BoostingRun:
    """Train all rounds. If the validation set has both classes, truncate the model at the earliest best AUROC."""
    initial_log_odds = math.log(data.purchase_rate / (1 - data.purchase_rate))
    bins_expr = f"array({join_identifiers(data.binning.columns)}) AS bins"
    binned_df = data.cells.frame.selectExpr("_validation", bins_expr, "n", "positives")

    def select_cells(condition: str) -> Cells:
        return Cells.of(
            data.cells.view(binned_df.where(condition).drop("_validation")),
            initial_log_odds,
            settings.depth,
        )

    train_cells = select_cells("NOT _validation")
    trees = list(islice(_grow_trees(train_cells, settings), settings.rounds))
    aurocs = (
        select_cells("_validation").aurocs(trees)
        if 0 < data.validation_positives < data.validation_rows
        else []
    )
    selected_trees = trees[: np.argmax(aurocs) + 1] if aurocs else trees
    model = TreeModel(
        data.binning,
        initial_log_odds,
        selected_trees,
        _compute_importances(selected_trees, data.binning.features),
    )
    return BoostingRun(model, train_cells, trees, aurocs)


def _grow_trees(cells: Cells, settings: BoostingSettings) -> Iterator[Tree]:
    """Yield fitted trees indefinitely.

    A pass over the cells can fit only one level of a tree, so growth is pipelined: partial trees of every depth are
    in progress at once, and each pass adds a split to all of them. Those that reach full depth get leaf values based
    on the current model. Each pass's cells are checkpointed concurrently with the next pass's split search.
    """
    penalty = max(settings.l2_penalty, 1e-9)
    trees_per_pass = settings.trees_per_pass or max(
        1, math.floor(1 / settings.learning_rate)
    )
    trees_per_depth = math.ceil(trees_per_pass / TREES_PER_CANDIDATE)
    partial_trees: list[Sequence[Split]] = [()]
    while True:
        find_splits = partial(
            cells.best_extensions,
            partial_trees,
            penalty,
            settings.learning_rate,
            settings.seed,
        )
        extensions_by_tree, cells = run_concurrently(
            cells.table.frame.sparkSession, find_splits, cells.settled
        )
        extended_trees: dict[tuple[Split, ...], Tree] = {}
        for splits, extensions in zip(partial_trees, extensions_by_tree):
            max_extensions = (1 if splits else trees_per_depth) * (
                TREES_PER_CANDIDATE if len(splits) == settings.depth - 1 else 1
            )
            # Deduplicate on the sorted splits, since split order does not change a symmetric tree.
            unique_trees = (
                tree
                for tree in extensions
                if tuple(sorted(tree.splits)) not in extended_trees
            )
            extended_trees |= {
                tuple(sorted(tree.splits)): tree
                for tree in islice(unique_trees, max_extensions)
            }
        partial_trees = [
            (),
            *(
                tree.splits
                for tree in extended_trees.values()
                if len(tree.splits) < settings.depth
            ),
        ]
        if complete_trees := [
            tree
            for tree in extended_trees.values()
            if len(tree.splits) == settings.depth
        ]:
            trees = list(islice(cycle(complete_trees), trees_per_pass))
            yield from trees
            cells = cells.after(trees)


def _compute_importances(
    trees: Sequence[Tree], features: Sequence[str]
) -> dict[str, float]:
    """Return the percentage of tree output variance over the training sessions explained by each feature's splits.

    If no split changes any prediction, all features get equal importance.
    """
    variances = np.zeros(len(features))
    for tree in trees:
        split_variances = (
            np.diff(tree.expectations(), axis=0).round(12) ** 2 @ tree.sessions
        )
        np.add.at(variances, [feature for feature, _ in tree.splits], split_variances)
    shares = (
        variances / variances.sum()
        if variances.any()
        else np.full(len(features), 1 / len(features))
    )
    return dict(zip(features, (100 * shares).tolist()))
