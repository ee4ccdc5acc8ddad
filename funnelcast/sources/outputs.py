"""Paths of the artifacts that training jobs write to their output directory for downstream jobs."""


def predictions_path(folder: str) -> str:
    """Return the path of the validation set predictions."""
    return f"{folder}/val_predictions.csv"


def long_table_path(folder: str, node: str) -> str:
    """Return the path of a node's long-format CPT, which has one row per cell."""
    return f"{folder}/{node}_cpt_long.csv"


def wide_table_path(folder: str, node: str) -> str:
    """Return the path of a node's wide-format CPT, which has one column per parent combination."""
    return f"{folder}/{node}_cpt_wide.csv"


def edges_path(folder: str) -> str:
    """Return the path of the features' quantile bin edges."""
    return f"{folder}/edges.json"


def model_path(folder: str) -> str:
    """Return the path of the saved network or tree model."""
    return f"{folder}/model"
