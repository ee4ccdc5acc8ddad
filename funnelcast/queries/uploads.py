"""Queries over uploaded session CSV files: ingestion, validation, schema inference and model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.uploads import run_ingestion, run_upload_networks
from funnelcast.plans.storage import unique_folder_path
from funnelcast.sources.tables import read_table
from funnelcast.sources.uploads import infer_column_types, file_report


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed, labelled rows of all uploads into one typed table, even if their headers differ."""
    return run_ingestion(
        read_table(spark, data_dir, "session_csv_lines"),
        unique_folder_path(spark, "ingestion"),
    )


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload has a label column, which signals it contains, and how many rows are valid."""
    return file_report(read_table(spark, data_dir, "session_csv_lines"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from all of its rows."""
    return infer_column_types(read_table(spark, data_dir, "session_csv_lines"))


def uploaded_files_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate funnel network for each upload and score that upload's held-out rows."""
    return run_upload_networks(
        read_table(spark, data_dir, "session_csv_lines"),
        unique_folder_path(spark, "upload-networks"),
    )
