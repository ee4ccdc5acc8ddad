"""Score new sessions with the model saved in a training job's output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.operators.discretize import with_bins
from funnelcast.operators.inference import score
from funnelcast.operators.trees import TreeModel
from funnelcast.sources.files import glob_paths, write_table
from funnelcast.sources.networks import load_bin_edges, load_network
from funnelcast.sources.outputs import model_path


def run_batch_scoring(
    sessions: DataFrame, training_output: str, output: str
) -> DataFrame:
    """Score sessions with the tree model or network saved in ``training_output``.

    Writes and returns all sessions, labelled or not, with a ``p_intent`` column.
    """
    spark = sessions.sparkSession
    model_dir = model_path(training_output)
    if glob_paths(spark, TreeModel.document_path(model_dir)):
        scored_df = TreeModel.load(spark, model_dir).score(sessions)
    else:
        network = load_network(spark, model_dir)
        binned_df = with_bins(
            sessions.selectExpr("*", "struct(*) AS _given"),
            load_bin_edges(spark, model_dir),
        )
        scored_df = score(network, binned_df).select("_given.*", "p_intent")
    return write_table(scored_df, f"{output}/scores")
