"""Gradient-boosted symmetric trees for log loss, trained with Spark aggregations.

Spark bins the features and aggregates sessions with identical bins into weighted rows called cells (``binning``).
Training (``boosting``) uses only sums over those cells (``cells``), and the fitted model scores batch and streaming
DataFrames (``model``).

MLlib's gradient boosting is not used because it has no L2 leaf penalty, cannot keep the round with the best AUROC,
and bases feature importance on impurity instead of prediction changes. It also runs one job per level of every tree,
whereas this implementation runs three jobs per dozen trees.
"""

from funnelcast.operators.trees.boosting import (
    BoostingRun,
    BoostingSettings,
    TrainingSet,
    boost,
    training_set,
)
from funnelcast.operators.trees.model import TreeModel

__all__ = [
    "BoostingRun",
    "BoostingSettings",
    "TrainingSet",
    "TreeModel",
    "boost",
    "training_set",
]
