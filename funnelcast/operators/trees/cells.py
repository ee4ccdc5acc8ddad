"""Spark aggregations over weighted cells that provide all the statistics needed for boosting.

A cell is a distinct combination of ``bins`` with its session count ``n``, its ``positives`` count and its current
``log_odds``. Cells stay on the executors. The driver collects only the selected splits, leaf values, one metric per
round and a small sample used to balance partitions for ranking.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from funnelcast.functions.probability import log_loss
from funnelcast.functions.sql import double, alias_expressions, over
from funnelcast.operators.metrics import AUROC_OF_RUNS
from funnelcast.operators.trees.rounds import (
    HISTOGRAM_STATS,
    partial_histograms,
    score_runs,
    staged_log_odds,
)
from funnelcast.operators.trees.tree import LEAF_UNIT, Split, Tree
from funnelcast.plans.actions import with_shuffle_cleanup
from funnelcast.plans.expansion import cluster_parallelism
from funnelcast.plans.ordering import CUMULATIVE_FRAME
from funnelcast.plans.storage import Materialized, as_parquet, unique_folder_path

# Minimum and maximum cells per task. The minimum amortizes the cost of building a histogram in each task.
CELLS_PER_TASK = (5_000, 2_000_000)

PROBABILITY = "(1 / (1 + exp(-log_odds)))"
DERIVATIVES = {
    "gradient": f"positives - n * {PROBABILITY}",
    "curvature": f"n * {PROBABILITY} * (1 - {PROBABILITY})",
}


@dataclass(frozen=True)
class Cells:
    """Weighted cells partitioned across a fixed number of ``tasks``, for trees of a given ``depth``.

    ``shape`` is the number of features and the largest bin count of any feature. ``moved`` is true if the log-odds
    were updated since the last checkpoint. Checkpoints alternate between two ``folders``; the first is written next.
    """

    table: Materialized
    tasks: int
    depth: int
    shape: tuple[int, int]
    moved: bool = False
    folders: tuple[str, str] | None = None

    @classmethod
    def of(cls, binned: Materialized, start: float, depth: int) -> Cells:
        """Build cells from distinct rows of ``bins``, ``n`` and ``positives``, with initial log-odds ``start``."""
        min_tasks, max_tasks = (
            math.ceil(binned.rows / size) for size in reversed(CELLS_PER_TASK)
        )
        num_tasks = max(
            1, min_tasks, min(max_tasks, cluster_parallelism(binned.frame.sparkSession))
        )
        partitioned_df = (
            binned.frame.repartition(num_tasks)
            if num_tasks > 1
            else binned.frame.coalesce(1)
        )
        cells_df = as_parquet(
            partitioned_df.selectExpr("*", f"{double(start)} AS log_odds")
        )
        ((row_count, *shape),) = cells_df.selectExpr(
            "count(*)", "max(size(bins))", "max(array_max(bins)) + 1"
        ).collect()
        return cls(
            Materialized(
                _read_partitioned(cells_df, num_tasks), row_count, binned.small
            ),
            num_tasks,
            depth,
            tuple(shape),
        )

    def after(self, trees: Sequence[Tree]) -> Cells:
        """Return the cells with the predictions of ``trees`` added to their log-odds. Evaluation is lazy.

        One lookup per feature returns a bitmask of the right branches its bin takes in a batch of trees. The bitwise
        OR over all features gives a cell's leaf indices (Lucchese et al., 2015).
        """
        bitmask_exprs, leaf_value_exprs = [], []
        for batch_index, batch in enumerate(batched(trees, 63 // self.depth)):
            branch_masks = np.zeros(self.shape, np.int64)
            for tree_index, tree in enumerate(batch):
                for bit, (feature, border) in enumerate(
                    reversed(tree.splits), tree_index * self.depth
                ):
                    branch_masks[feature, border + 1 :] |= 1 << bit
                leaf_index = f"int(shiftright(leaves{batch_index}, {tree_index * self.depth}) & {2**self.depth - 1}L)"
                leaf_value_exprs.append(
                    f"get({_array_literal(tree.values.tolist(), 'DOUBLE')}, {leaf_index})"
                )
            # The unused last entry stops Spark from merging identical tables, which would change the generated code.
            lookup_tables = (
                _array_literal([*row, batch_index], "BIGINT")
                for row in branch_masks.tolist()
            )
            lookups = (
                f"get({table}, get(bins, {feature}))"
                for feature, table in enumerate(lookup_tables)
            )
            bitmask_exprs.append(f"{' | '.join(lookups)} AS leaves{batch_index}")
        log_odds_expr = f"log_odds + {' + '.join(leaf_value_exprs)} AS log_odds"
        updated_df = self.table.frame.selectExpr("*", *bitmask_exprs).selectExpr(
            "bins", "n", "positives", log_odds_expr
        )
        return replace(self, table=self.table.view(updated_df), moved=True)

    def settled(self) -> Cells:
        """Checkpoint updated cells to Parquet, so losing an executor never recomputes more than one pass.

        This overwrites the checkpoint from two passes ago, so disk usage does not grow with the number of rounds.
        """
        if not self.moved:
            return self
        cells_df = self.table.frame
        spark = self.table.frame.sparkSession
        next_path, current_path = self.folders or (
            unique_folder_path(spark, "cells"),
            unique_folder_path(spark, "cells"),
        )
        cells_df.write.parquet(next_path, "overwrite")
        checkpoint_df = _read_partitioned(
            spark.read.schema(cells_df.schema).parquet(next_path), self.tasks
        )
        return replace(
            self,
            table=self.table.view(checkpoint_df),
            moved=False,
            folders=(current_path, next_path),
        )

    def best_extensions(
        self,
        partial_trees: Sequence[Sequence[Split]],
        penalty: float,
        rate: float,
        seed: int,
    ) -> list[list[Tree]]:
        """Return each partial tree's extensions, one per feature using its best split, in descending order of gain.

        The seed breaks ties. Trees that reach full depth get their leaf values from the same histogram. A leaf value
        is ``rate`` times a damped, L2-regularized Newton step. Damping maps a step s to ln(1 + s), which barely affects
        small steps and, unlike a full step, never increases the log loss, however rare purchases are (Sun and
        Tran-Dinh, 2019).
        """
        newton_step = f"sum(gradient) / (sum(curvature) + {double(penalty)})"
        leaf_value_expr = f"rint(sign({newton_step}) * log1p(abs({newton_step})) * {double(rate / LEAF_UNIT)}) * {double(LEAF_UNIT)}"
        leaf = alias_expressions(
            leaf="IF(completes, 2 * leaf + int(bin > best.border), NULL)"
        )
        leaves_df = (
            _with_best_split(self._histogram(partial_trees), penalty, seed)
            .groupBy("number", "best.gain", "best.lot", "feature", "best.border", *leaf)
            .agg(*alias_expressions(value=leaf_value_expr, sessions="sum(n)"))
        )
        extensions: list[list[Tree]] = [[] for _ in partial_trees]
        candidate_key = itemgetter(slice(5))
        leaf_rows = sorted(
            with_shuffle_cleanup(leaves_df).collect(), key=candidate_key, reverse=True
        )
        for (tree_index, _, _, *split), rows in groupby(leaf_rows, candidate_key):
            tree = Tree(
                (*partial_trees[tree_index], tuple(split)),
                np.zeros(2**self.depth),
                np.zeros(2**self.depth),
            )
            for *_, leaf, leaf_value, session_count in rows:
                if leaf is not None:
                    tree.values[leaf], tree.sessions[leaf] = leaf_value, session_count
            extensions[tree_index].append(tree)
        return extensions

    def losses(self, trees: Sequence[Tree]) -> list[float]:
        """Return the mean log loss after adding each of ``trees`` in sequence."""
        loss_expr = (
            f"sum({log_loss(PROBABILITY, 'positives', 'n - positives')}) / sum(n)"
        )
        losses_df = (
            staged_log_odds(self.table.frame, trees)
            .groupBy("number")
            .agg(*alias_expressions(loss=loss_expr))
        )
        return [row.loss for row in sorted(losses_df.collect())]

    def aurocs(self, trees: Sequence[Tree]) -> list[float]:
        """Return the exact AUROC after adding each of ``trees`` in sequence. Cells must start with equal log-odds."""
        true_positives_expr = (
            f"sum(positives) {over(['number'], 'score DESC', CUMULATIVE_FRAME)} AS tp"
        )
        runs_df = score_runs(self.table, trees, self.tasks).selectExpr(
            "*", true_positives_expr
        )
        aurocs_df = runs_df.groupBy("number").agg(
            *alias_expressions(auroc=AUROC_OF_RUNS)
        )
        return [row.auroc for row in sorted(with_shuffle_cleanup(aurocs_df).collect())]

    def _histogram(self, partial_trees: Sequence[Sequence[Split]]) -> DataFrame:
        """Sum ``n`` and the ``DERIVATIVES`` by partial tree index (``number``), ``leaf``, ``feature`` and ``bin``.

        ``completes`` is true if one more split brings the tree to full depth.
        """
        derivative_exprs = (f"{expr} AS {name}" for name, expr in DERIVATIVES.items())
        is_final_level = [len(splits) == self.depth - 1 for splits in partial_trees]
        histograms_df = partial_histograms(
            self.table.frame.selectExpr("bins", "n", *derivative_exprs),
            partial_trees,
            self.shape[1],
        )
        partitioned_df = (
            histograms_df.repartition(self.tasks, "number", "feature")
            if self.tasks > 1
            else histograms_df
        )
        return (
            partitioned_df.groupBy("number", "leaf", "feature", "bin")
            .agg(
                *alias_expressions(**{name: f"sum({name})" for name in HISTOGRAM_STATS})
            )
            .selectExpr(
                "*",
                f"get({_array_literal(is_final_level, 'BOOLEAN')}, int(number)) AS completes",
            )
        )


def _read_partitioned(df: DataFrame, num_tasks: int) -> DataFrame:
    """Coalesce to one partition for a single task so Spark skips shuffles. Otherwise, each task reads one file."""
    return df if num_tasks > 1 else df.coalesce(1)


def _array_literal(values: list[Any], element_type: str) -> str:
    """Build an array expression that Spark constant-folds. Its values are not inlined, so passes reuse compiled code."""
    return f"from_json('{json.dumps(values)}', 'ARRAY<{element_type}>')"


def _with_best_split(histogram_df: DataFrame, penalty: float, seed: int) -> DataFrame:
    """Add the ``best`` split per partial tree and feature: its ``gain``, tie-breaker hash (``lot``) and ``border``.

    A leaf's gain changes only at its non-empty bins, so the total gain is a cumulative sum of all leaves' deltas in
    bin order. This lets the histogram stay sparse.
    """

    def gain_expr(gradient: str, hessian: str) -> str:
        child_stats = (
            (gradient, hessian),
            (f"all_gradient - ({gradient})", f"all_curvature - ({hessian})"),
        )
        return " + ".join(
            f"pow({g}, 2) / (abs({h}) + {double(penalty)})" for g, h in child_stats
        )

    window_frames = {
        "left": CUMULATIVE_FRAME,
        "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    }
    sum_exprs = (
        f"sum({name}) {over(['number', 'feature', 'leaf'], 'bin', frame)} AS {prefix}_{name}"
        for prefix, frame in window_frames.items()
        for name in DERIVATIVES
    )
    gain_with_bin = gain_expr("left_gradient", "left_curvature")
    gain_without_bin = gain_expr(
        "left_gradient - gradient", "left_curvature - curvature"
    )
    # Round so that floating-point summation order cannot decide between equally good splits.
    total_gain = f"float(round(sum({gain_with_bin} - ({gain_without_bin})) OVER (PARTITION BY number, feature ORDER BY bin), 6))"
    candidate_split = (
        f"struct(gain, xxhash64({int(seed)}L, feature, bin) AS lot, bin AS border)"
    )
    return (
        histogram_df.selectExpr("*", *sum_exprs)
        .selectExpr("*", f"{total_gain} AS gain")
        .selectExpr(
            "*", f"max({candidate_split}) OVER (PARTITION BY number, feature) AS best"
        )
    )
