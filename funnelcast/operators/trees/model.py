"""Trained tree model: scoring, calibration, feature importances and persistence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pandas_udf

from funnelcast.functions.sql import double, quote_identifiers, quote_identifier, text
from funnelcast.operators.calibration import (
    apply_calibration,
    build_calibration_map,
    fit_isotonic,
)
from funnelcast.operators.metrics import score_histogram
from funnelcast.operators.trees.binning import Binning
from funnelcast.operators.trees.tree import Tree, sum_leaf_values
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import LABEL
from funnelcast.sources.files import read_bundle, write_bundle
from funnelcast.sources.literals import literal_table


@dataclass(frozen=True)
class TreeModel:
    """Tree ensemble whose log-odds are ``start`` plus one leaf value per tree. ``importances`` are percentages."""

    binning: Binning
    start: float
    trees: Sequence[Tree]
    importances: dict[str, float]
    calibration: Materialized | None = None

    def score_raw(self, df: DataFrame, output_col: str = "p_raw") -> DataFrame:
        """Add the uncalibrated purchase probability. Supports null, NaN and unseen values, and streaming input."""
        probability_expr = f"1 / (1 + exp(-{double(self.start)} - _log_odds))"
        return (
            self.binning.apply(df)
            .withColumn("_log_odds", self._sum_of(self.trees))
            .selectExpr(
                *quote_identifiers(df.columns),
                f"{probability_expr} AS {quote_identifier(output_col)}",
            )
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``p_raw`` and decompose its log-odds into ``base_log_odds`` and ``<feature>_part`` contributions.

        The base is the mean log-odds over the training sessions. Each split attributes the change in the tree's
        expected value to its feature (Saabas, 2014). ``top_feature`` is the feature with the largest absolute
        contribution, with ties broken by name.
        """
        contribution_cols = {name: f"{name}_part" for name in self.binning.features}
        base_log_odds = self.start + sum(
            tree.expectations()[0, 0] for tree in self.trees
        )
        contributions = {
            column: self._sum_of([tree.part_of(i) for tree in self.trees])
            for i, column in enumerate(contribution_cols.values())
        }
        sort_keys = ", ".join(
            f"struct(-abs({quote_identifier(column)}) AS size, {text(name)} AS name)"
            for name, column in contribution_cols.items()
        )
        return (
            self.binning.apply(self.score_raw(df))
            .withColumns({"base_log_odds": lit(float(base_log_odds)), **contributions})
            .drop(*self.binning.columns)
            .selectExpr("*", f"array_min(array({sort_keys})).name AS top_feature")
        )

    def calibrate(self, scored_df: DataFrame) -> DataFrame:
        """Add ``p_intent`` by calibrating ``p_raw``. If the model has no calibration, ``p_raw`` is copied unchanged."""
        if self.calibration is None:
            return scored_df.selectExpr("*", "p_raw AS p_intent")
        return apply_calibration(scored_df, self.calibration, "p_raw", "p_intent")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the raw (``p_raw``) and calibrated (``p_intent``) purchase probabilities."""
        return self.calibrate(self.score_raw(df))

    def calibrated_on(self, scored_df: DataFrame) -> TreeModel:
        """Return a copy of this model with an isotonic calibration fitted to labelled rows containing ``p_raw``."""
        histogram = materialize(
            score_histogram(scored_df.selectExpr("p_raw AS p_intent", f"{LABEL} AS y"))
        )
        if not histogram.rows:
            raise ValueError("There are no labelled sessions to calibrate on.")
        return replace(self, calibration=build_calibration_map(fit_isotonic(histogram)))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return the feature importances and their ``feature_rank``, highest first, breaking ties by name."""
        sorted_importances = sorted(
            self.importances.items(), key=lambda entry: (-entry[1], entry[0])
        )
        rows = [
            (*entry, rank) for rank, entry in enumerate(sorted_importances, start=1)
        ]
        return literal_table(
            spark, rows, "feature STRING, importance DOUBLE, feature_rank INT"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, atomically replacing any existing model."""
        document = {
            "binning": {
                "features": self.binning.features,
                "borders": self.binning.borders,
            },
            "start": self.start,
            "trees": [
                [tree.splits, tree.values.tolist(), tree.sessions.tolist()]
                for tree in self.trees
            ],
            "importances": self.importances,
        }
        tables = {
            "categories": self.binning.categories,
            "calibration": self.calibration,
        }
        dataframes = {name: table.frame for name, table in tables.items() if table}
        write_bundle(spark, document, dataframes, self.document_path(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by ``save``."""
        document, dataframes = read_bundle(spark, cls.document_path(path))
        tables = {name: materialize(df) for name, df in dataframes.items()}
        trees = [
            Tree(list(map(tuple, splits)), *map(np.array, leaf_arrays))
            for splits, *leaf_arrays in document["trees"]
        ]
        binning = Binning(**document["binning"], categories=tables.get("categories"))
        return cls(
            binning,
            document["start"],
            trees,
            document["importances"],
            tables.get("calibration"),
        )

    @staticmethod
    def document_path(path: str) -> str:
        """Return the path of the model's JSON file, whose presence marks a completed save."""
        return f"{path}/trees.json"

    def _sum_of(self, trees: Sequence[Tree]) -> Column:
        """Sum the leaf values of ``trees`` for each binned row, evaluating duplicate bin combinations once per batch."""

        @pandas_udf("double")
        def log_odds(*columns):
            bins = np.column_stack(columns).astype(np.uint8, order="C")
            _, unique_indices, inverse_indices = np.unique(
                bins.view(f"V{len(columns)}").ravel(),
                return_index=True,
                return_inverse=True,
            )
            return pd.Series(
                sum_leaf_values(np.ascontiguousarray(bins[unique_indices].T), trees)[
                    inverse_indices
                ]
            )

        return log_odds(*self.binning.columns)
