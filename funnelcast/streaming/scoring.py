"""Score each streaming message once with a saved model and append the results to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelcast.jobs.boosted_trees import train_calibrated
from funnelcast.operators.inference import score
from funnelcast.operators.network import count_patterns, fit_funnel
from funnelcast.operators.sessions import filter_labelled
from funnelcast.operators.trees import BoostingSettings, TreeModel
from funnelcast.plans.storage import materialize
from funnelcast.schema import SIGNALS
from funnelcast.sources.files import glob_paths
from funnelcast.sources.networks import (
    load_network,
    network_document_path,
    save_network,
)
from funnelcast.sources.outputs import model_path
from funnelcast.streaming.runner import deduplicate_messages, start, start_foreach_batch


class NetworkScores:
    """Computes ``p_intent`` with the funnel network, marginalizing over missing signals."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output

    def train_once(self, sessions: DataFrame) -> None:
        """Fit and save the network if no saved model exists, so scores stay consistent across restarts."""
        if not glob_paths(self._spark, network_document_path(model_path(self._output))):
            save_network(
                fit_funnel(count_patterns(filter_labelled(sessions))),
                model_path(self._output),
            )

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available data and stop."""
        network = load_network(self._spark, model_path(self._output))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = score(network, materialize(batch_df).frame).select(
                "message_id", "session_id", "p_intent"
            )
            scored_df.write.parquet(
                f"{self._output}/scores/batch={batch_id}", mode="overwrite"
            )

        deduplicated_df = deduplicate_messages(
            messages.select("message_id", "session_id", *SIGNALS)
        )
        return start_foreach_batch(deduplicated_df, write_batch, self._output, interval)

    def read(self) -> DataFrame:
        """Return the scores written so far, with one row per message."""
        reader = self._spark.read.schema(
            "message_id BIGINT, session_id BIGINT, p_intent DOUBLE"
        )
        return reader.parquet(f"{self._output}/scores").drop("batch")


class TreeScores:
    """Writes ``p_raw`` and calibrated ``p_intent`` scores from boosted trees to Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output

    def train_once(
        self, sessions: DataFrame, settings: BoostingSettings = BoostingSettings()
    ) -> None:
        """Train, calibrate and save the trees if no saved model exists, so restarts do not retrain."""
        if not glob_paths(
            self._spark, TreeModel.document_path(model_path(self._output))
        ):
            train_calibrated(sessions, settings).save(
                self._spark, model_path(self._output)
            )

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available data and stop."""
        model = TreeModel.load(self._spark, model_path(self._output))
        deduplicated_df = deduplicate_messages(
            messages.select("message_id", "session_id", *model.binning.features)
        )
        scored_df = model.score(deduplicated_df).select(
            "message_id", "session_id", "p_raw", "p_intent"
        )
        writer = scored_df.writeStream.format("parquet").option(
            "path", f"{self._output}/scores"
        )
        return start(self._spark, writer, self._output, interval)

    def read(self) -> DataFrame:
        """Return the scores written so far, with one row per message."""
        reader = self._spark.read.schema(
            "message_id BIGINT, session_id BIGINT, p_raw DOUBLE, p_intent DOUBLE"
        )
        return reader.parquet(f"{self._output}/scores")
