"""Schemas and readers for the platform's tables, each stored in a data directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from funnelcast.schema import FLAGS, SIGNALS, TEXT_SIGNALS, TRACKER_COLUMN_MAPPING
from funnelcast.sources.files import require_paths


def _columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SIGNAL_COLUMNS = f"{_columns_ddl(TEXT_SIGNALS, 'STRING')}, {_columns_ddl(FLAGS, 'INT')}"

# Approximate micro-batch size when a stream is processing a backlog.
BATCH_BYTES = 16 << 30

SCHEMAS = {
    "web_sessions": (
        "session_id BIGINT, shop_id BIGINT, visitor_id BIGINT, started_at TIMESTAMP_NTZ, loaded_on DATE, "
        f"{SIGNAL_COLUMNS}, logged_in BOOLEAN, page_views INT, dwell_seconds DOUBLE, cart_value DOUBLE, "
        "campaign STRING, landing_path STRING, intent INT"
    ),
    "behaviour_sessions": (
        f"session_id BIGINT, {_columns_ddl(TEXT_SIGNALS, 'STRING')}, {_columns_ddl(TRACKER_COLUMN_MAPPING.values(), 'INT')}, intent INT"
    ),
    "session_csv_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "session_feed": (
        "message_id BIGINT, session_id BIGINT, shop_id BIGINT, model_id BIGINT, sent_at TIMESTAMP_NTZ, "
        f"received_at TIMESTAMP_NTZ, {SIGNAL_COLUMNS}"
    ),
    "session_outcomes": "outcome_id BIGINT, session_id BIGINT, reported_at TIMESTAMP_NTZ, intent INT",
    "past_predictions": "model_id BIGINT, session_id BIGINT, p_intent DOUBLE, y INT",
    "past_cpt_long": f"model_id BIGINT, intent_state STRING, {_columns_ddl(SIGNALS, 'STRING')}, prob DOUBLE",
    "past_cpt_wide_lines": "model_id BIGINT, line_no BIGINT, line_text STRING",
    "network_edges": "graph_id BIGINT, parent_node STRING, child_node STRING",
    "what_if_scenarios": f"scenario_id BIGINT, scenario_name STRING, {SIGNAL_COLUMNS}",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
    "customer": "c_custkey BIGINT, c_acctbal DOUBLE, c_mktsegment STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a platform table with its declared schema, which avoids a schema inference job."""
    path = table_path(data_dir, name)
    require_paths(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a platform table as a file stream, in micro-batches of about ``batch_bytes`` and at least one file."""
    require_paths(spark, table_path(data_dir, name))
    # The file source accepts a directory or a glob but not a single file; a glob matches either table layout.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
