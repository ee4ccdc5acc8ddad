"""Per-tree statistics over cells (binned rows), pre-aggregated to avoid storing or shuffling a row per cell and tree."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from funnelcast.functions.sql import alias_expressions
from funnelcast.operators.trees.tree import LEAF_UNIT, Split, Tree, sum_leaf_values
from funnelcast.plans.storage import Materialized

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ranking handles one score range and one stretch (block of boosting rounds) at a time. The product of these two
# constants bounds the number of cells held in memory.
CELLS_PER_RANGE = 100_000
ROUNDS_PER_STRETCH = 100

# The sample is only used to balance the ranges; it does not affect results.
SAMPLE_PER_RANGE = 100

# Hash-based jitter spreads tied scores across ranges. It is always smaller than the gap between two distinct scores.
JITTER_BUCKETS = 4096
JITTER_STEP = LEAF_UNIT / (2 * JITTER_BUCKETS)

# Number of Arrow batches a task aggregates before emitting a partial histogram.
BATCHES_PER_HISTOGRAM = 25

HISTOGRAM_SCHEMA = "number BIGINT, feature BIGINT, leaf BIGINT, bin BIGINT, n DOUBLE, gradient DOUBLE, curvature DOUBLE"
HISTOGRAM_STATS = ("n", "gradient", "curvature")
RANGE_ASSIGNMENT_SCHEMA = "stretch BIGINT, range BIGINT, bins ARRAY<TINYINT>, score DOUBLE, lot INT, positives BIGINT, negatives BIGINT"
RUN_FIELDS = ("number", "score", "positives", "negatives", "lead")


def partial_histograms(
    cells: DataFrame, partial_trees: Sequence[Sequence[Split]], num_bins: int
) -> DataFrame:
    """Compute partial sums of ``HISTOGRAM_STATS`` by tree ``number``, ``leaf``, ``feature`` and ``bin``."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.from_batches, batched(batches, BATCHES_PER_HISTOGRAM)
        ):
            bins, stats = _to_bin_matrix(table), [
                table[name].to_numpy().astype(float) for name in HISTOGRAM_STATS
            ]
            for tree_index, splits in enumerate(partial_trees):
                node = np.zeros(len(table), np.uint16)
                for feature, threshold in splits:
                    node += node + (bins[feature] > threshold)
                leaf_offsets = node.astype(np.intp) * num_bins
                flat_indices = (leaf_offsets + column for column in bins)
                sums = [
                    [
                        np.bincount(indices, stat, num_bins << len(splits))
                        for stat in stats
                    ]
                    for indices in flat_indices
                ]
                sums = np.swapaxes(sums, 0, 1).reshape(
                    len(HISTOGRAM_STATS), len(bins), -1, num_bins
                )
                nonempty = sums[0].nonzero()
                columns = [
                    np.full(len(nonempty[0]), tree_index),
                    *nonempty,
                    *(total[nonempty] for total in sums),
                ]
                yield pa.record_batch(
                    columns, ["number", "feature", "leaf", "bin", *HISTOGRAM_STATS]
                )

    return cells.mapInArrow(build_histograms, HISTOGRAM_SCHEMA)


def staged_log_odds(cells: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return each cell's ``log_odds`` after every tree ``number``. Aggregate the result before shuffling it."""

    def predict_stages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {name: batch[name] for name in ("n", "positives")}
            base_log_odds = batch["log_odds"].to_numpy()
            for tree_index, score in enumerate(
                _iter_staged_scores(_to_bin_matrix(batch), trees)
            ):
                yield pa.record_batch(
                    {
                        "number": np.full(len(batch), tree_index),
                        **counts,
                        "log_odds": base_log_odds + score,
                    }
                )

    typed = cells.selectExpr(
        "bins", "bigint(n) AS n", "bigint(positives) AS positives", "log_odds"
    )
    return typed.mapInArrow(
        predict_stages, "number BIGINT, n BIGINT, positives BIGINT, log_odds DOUBLE"
    )


def score_runs(cells: Materialized, trees: Sequence[Tree], num_tasks: int) -> DataFrame:
    """For each tree ``number``, summarize all cells as a few contiguous runs in order of cumulative tree score.

    Each run has its minimum ``score``, its ``positives`` and ``negatives``, and its concordant pair count
    (``ordered_pairs``), with ties counting half. Each round's scores are partitioned into equal-sized ranges. Ranks
    change slowly, so a cell is shuffled once to each range it falls in during a block of rounds and rescored there.
    """
    rows = cells.frame.selectExpr(
        "bins",
        f"int(pmod(xxhash64(bins), {JITTER_BUCKETS})) AS lot",
        "bigint(positives) AS positives",
        "bigint(n - positives) AS negatives",
    )
    round_blocks = list(batched(range(len(trees)), ROUNDS_PER_STRETCH))
    num_ranges = max(
        math.ceil(cells.rows / CELLS_PER_RANGE),
        math.ceil(num_tasks / len(round_blocks)),
    )
    bounds = _range_bounds(rows, trees, num_ranges)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_to_ranges(batch, trees, round_blocks, bounds)

    def summarize_range(range_cells: pa.Table) -> pa.Table:
        block_index, range_index = (
            range_cells[name][0].as_py() for name in ("stretch", "range")
        )
        runs = list(
            _iter_score_runs(
                range_cells,
                trees,
                round_blocks[block_index],
                bounds[:, range_index : range_index + 2],
            )
        )
        return pa.table(
            list(np.array(runs, float).reshape(-1, len(RUN_FIELDS)).T), RUN_FIELDS
        )

    ordered_pairs = "sum(lead) + sum(positives) * sum(negatives) / 2"
    return (
        rows.mapInArrow(assign_batches, RANGE_ASSIGNMENT_SCHEMA)
        .repartition(
            max(num_tasks, num_ranges * len(round_blocks) // 4), "stretch", "range"
        )
        .groupBy("stretch", "range")
        .applyInArrow(
            summarize_range, ", ".join(f"{name} DOUBLE" for name in RUN_FIELDS)
        )
        .groupBy(*alias_expressions(number="int(number)"), "score")
        .agg(
            *alias_expressions(
                ordered_pairs=ordered_pairs,
                positives="sum(positives)",
                negatives="sum(negatives)",
            )
        )
    )


def _range_bounds(
    rows: DataFrame, trees: Sequence[Tree], num_ranges: int
) -> np.ndarray:
    """Return the score range boundaries for each round, from negative to positive infinity."""
    bounds = np.full((len(trees), num_ranges + 1), np.inf)
    bounds[:, 0] = -np.inf
    if num_ranges > 1:
        sample = (
            rows.orderBy(xxhash64("lot", "bins"))
            .limit(num_ranges * SAMPLE_PER_RANGE)
            .toArrow()
        )
        jitter = sample["lot"].to_numpy() * JITTER_STEP
        cut_indices = np.arange(1, num_ranges) * len(sample) // num_ranges
        bounds[:, 1:-1] = [
            np.sort(score + jitter)[cut_indices]
            for score in _iter_staged_scores(_to_bin_matrix(sample), trees)
        ]
    return bounds


def _assign_to_ranges(
    cells: pa.RecordBatch,
    trees: Sequence[Tree],
    round_blocks: Sequence[Sequence[int]],
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit each cell once per block (``stretch``) and ``range`` it falls in, with its ``score`` before that block."""
    bins = _to_bin_matrix(cells)
    jitter = cells["lot"].to_numpy() * JITTER_STEP
    base_score = np.zeros(len(cells))
    packed_bins = cells["bins"].cast(pa.list_(pa.int8()), safe=False)
    all_indices = np.arange(len(cells))
    for block_index, tree_indices in enumerate(round_blocks):
        in_range = np.zeros((len(cells), bounds.shape[1] - 1), bool)
        for tree_index, score in zip(
            tree_indices,
            _iter_staged_scores(bins, trees[tree_indices[0] :], base_score),
        ):
            in_range[
                all_indices,
                bounds[tree_index, 1:-1].searchsorted(score + jitter, "right"),
            ] = True
        cell_ids, range_ids = in_range.nonzero()
        columns = {
            "stretch": np.full(len(cell_ids), block_index),
            "range": range_ids,
            "bins": packed_bins.take(cell_ids),
            "score": base_score[cell_ids],
        }
        yield pa.record_batch(
            columns
            | {
                name: cells[name].take(cell_ids)
                for name in ("lot", "positives", "negatives")
            }
        )
        base_score = score


def _iter_score_runs(
    cells: pa.Table,
    trees: Sequence[Tree],
    tree_indices: Sequence[int],
    bounds: np.ndarray,
) -> Iterator[tuple[float, ...]]:
    """Yield ``RUN_FIELDS`` tuples for the cells within each round's ``bounds``.

    The minimum and maximum scores form separate runs because other ranges may share them. A run's ``lead`` is its
    concordant pair count minus half of all its positive-negative pairs.
    """
    jitter = cells["lot"].to_numpy() * JITTER_STEP
    counts = [cells[name].to_numpy() for name in ("positives", "negatives")]
    for tree_index, score in zip(
        tree_indices,
        _iter_staged_scores(
            _to_bin_matrix(cells), trees[tree_indices[0] :], cells["score"].to_numpy()
        ),
    ):
        (low, high), jittered_scores = bounds[tree_index], score + jitter
        in_range = np.flatnonzero((low <= jittered_scores) & (jittered_scores < high))
        if not len(in_range):
            continue
        unique_scores, ranks = np.unique(score[in_range], return_inverse=True)
        histogram = np.array([np.bincount(ranks, count[in_range]) for count in counts])
        for start, end in pairwise(
            sorted({0, 1, len(unique_scores) - 1, len(unique_scores)})
        ):
            positives, negatives = histogram[:, start:end]
            net_positives_above = positives.sum() - 2 * positives.cumsum() + positives
            yield tree_index, unique_scores[start], positives.sum(), negatives.sum(), (
                negatives * net_positives_above
            ).sum() / 2


def _iter_staged_scores(
    bins: np.ndarray, trees: Sequence[Tree], score: np.ndarray | float = 0.0
) -> Iterator[np.ndarray]:
    """Yield the cumulative score of every column of ``bins`` after each tree, starting from ``score``."""
    for tree in trees:
        score = score + sum_leaf_values(bins, [tree])
        yield score


def _to_bin_matrix(cells: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the ``bins`` column to a matrix with one row per feature and one column per cell."""
    return (
        pc.list_flatten(cells["bins"])
        .to_numpy()
        .reshape(len(cells), -1)
        .T.astype(np.uint8, order="C")
    )
