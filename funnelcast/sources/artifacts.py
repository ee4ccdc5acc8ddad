"""Readers for model artifacts: long- and wide-format conditional probability tables, and predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.csv_text import RECORD_PATTERN
from funnelcast.functions.sql import text
from funnelcast.operators.exported_tables import LongTables
from funnelcast.schema import KEY, LABEL
from funnelcast.sources.files import CSV_READ_OPTIONS, require_paths
from funnelcast.sources.networks import read_long_table
from funnelcast.sources.outputs import (
    long_table_path,
    predictions_path,
    wide_table_path,
)
from funnelcast.sources.tables import read_table, table_path

MODEL_KEYS = ("model_id",)
ARCHIVE_TABLES = ("past_cpt_long", "past_cpt_wide_lines", "past_predictions")


@dataclass(frozen=True)
class Artifacts:
    """Exported artifacts for one model, or for multiple models identified by the key columns of ``long_tables``."""

    long_tables: LongTables
    wide_lines: DataFrame
    predictions: DataFrame


def read_archived_tables(spark: SparkSession, data_dir: str) -> LongTables:
    """Read the long-format intent tables of all archived models."""
    return LongTables(read_table(spark, data_dir, "past_cpt_long"), MODEL_KEYS)


def read_archive(spark: SparkSession, data_dir: str) -> Artifacts:
    """Read the artifacts of all archived models. Fails if any of the three tables is missing."""
    require_paths(spark, *(table_path(data_dir, name) for name in ARCHIVE_TABLES))
    long_rows, wide_lines, predictions = (
        read_table(spark, data_dir, name) for name in ARCHIVE_TABLES
    )
    return Artifacts(LongTables(long_rows, MODEL_KEYS), wide_lines, predictions)


def read_export(spark: SparkSession, output_dir: str) -> Artifacts:
    """Read the CSV exports from a network job's output directory. Fails if any of the three is missing."""
    long_path = long_table_path(output_dir, LABEL)
    wide_path = wide_table_path(output_dir, LABEL)
    require_paths(spark, long_path, wide_path, predictions_path(output_dir))
    predictions = spark.read.options(**CSV_READ_OPTIONS).csv(
        predictions_path(output_dir)
    )
    key_expr = KEY if KEY in predictions.columns else f"NULL AS {KEY}"
    # Split records by regex: quoted fields may contain newlines, and rows may exceed Spark's CSV column limit.
    records_expr = f"explode(regexp_extract_all(concat(value, chr(10)), {text(RECORD_PATTERN)}, 1)) AS line_text"
    return Artifacts(
        read_long_table(spark, long_path),
        spark.read.text(wide_path, wholetext=True)
        .selectExpr(records_expr)
        .where("line_text != ''"),
        predictions.selectExpr(
            key_expr,
            "try_cast(p_intent AS DOUBLE) AS p_intent",
            "try_cast(y AS INT) AS y",
        ),
    )
