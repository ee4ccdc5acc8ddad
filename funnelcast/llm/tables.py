"""Reader for the corpus tables, each stored as ``<name>.parquet`` in the data directory.

``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))
