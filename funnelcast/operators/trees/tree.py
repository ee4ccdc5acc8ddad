"""Symmetric (oblivious) decision trees and batch scoring of tree ensembles."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Split = tuple[int, int]

# Leaf values are multiples of this, so sums are exact and equal features get equal scores in any summation order.
LEAF_UNIT = 2.0**-36

LEAF_BATCH_SIZE = 65_536


class Tree(NamedTuple):
    """A symmetric tree with one ``(feature, bin)`` split per level; rows with a higher bin go right.

    ``values`` holds each leaf's log-odds increment and ``sessions`` its training session count.
    """

    splits: Sequence[Split]
    values: np.ndarray
    sessions: np.ndarray

    def expectations(self) -> np.ndarray:
        """Return the session-weighted mean value of each node on each leaf's path, indexed by depth and leaf."""
        means = []
        for level in range(len(self.splits)):
            sums, counts = np.reshape(
                [self.sessions * self.values, self.sessions], (2, 2**level, -1)
            ).sum(axis=2)
            means.append(
                np.repeat(sums / np.maximum(counts, 1), len(self.values) >> level)
            )
        return np.array([*means, self.values])

    def part_of(self, feature: int) -> Tree:
        """Return a tree of one feature's contributions: the summed changes in ``expectations`` at its splits."""
        feature_mask = [split_feature == feature for split_feature, _ in self.splits]
        return self._replace(
            values=np.diff(self.expectations(), axis=0)[feature_mask].sum(axis=0)
        )


def sum_leaf_values(bins: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    """Sum the trees' log-odds increments for each column of ``bins``. Smaller inputs use larger batches of trees."""
    total = np.zeros(bins.shape[1])
    for tree_batch in batched(trees, 1 + LEAF_BATCH_SIZE // (1 + bins.shape[1])):
        values = np.array([tree.values for tree in tree_batch])
        leaves = np.zeros((len(tree_batch), bins.shape[1]), np.uint16)
        for features, thresholds in np.array(
            [tree.splits for tree in tree_batch]
        ).transpose(1, 2, 0):
            leaves += leaves + (bins[features] > thresholds.astype(np.uint8)[:, None])
        total += values.take(
            leaves + np.arange(0, values.size, values.shape[1])[:, None]
        ).sum(axis=0)
    return total
