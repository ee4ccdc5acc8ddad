"""Materialization of intermediate results to shared storage, with size metrics."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from funnelcast.functions.sql import alias_expressions, quote_identifier

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum size in bytes of a table that may be broadcast or processed by a single task. Set to 0 to disable both.
SMALL_TABLE_SETTING = "spark.funnelcast.smallTableBytes"
SMALL_TABLE_BYTES = 32 << 20

# Small tables with at most this many rows are coalesced to one partition to avoid downstream shuffles.
ONE_PARTITION_ROWS = 50_000


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="funnelcast-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def small_table_bytes(spark: SparkSession) -> int:
    """Return the size limit in bytes for broadcasting a table or processing it in a single task."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)))


@dataclass(frozen=True)
class Materialized:
    """A materialized table that is cheap to re-read and survives executor loss.

    ``rows`` is an upper bound on its row count, and ``small`` is true if its size is within the session's byte limit.
    """

    frame: DataFrame
    rows: int
    small: bool
    measures: Mapping[str, Any] = field(default_factory=dict)

    def view(self, subset: DataFrame) -> Materialized:
        """Wrap a subset of this table's rows or columns, reusing its checkpoint and size bounds."""
        return Materialized(subset, self.rows, self.small)

    def where(self, condition: str) -> Materialized:
        """Return a ``view`` of the rows matching ``condition``."""
        return self.view(self.frame.where(condition))

    def bounding(self, derived: DataFrame) -> Materialized:
        """Wrap a derived table whose row count and row width the caller guarantees are roughly at most this table's.

        If this table is small, so is the derived one, and no job is needed to measure it. Otherwise it is materialized.
        """
        return self.view(derived) if self.small else materialize(derived)


def materialize(rows: DataFrame, **measures: str) -> Materialized:
    """Checkpoint ``rows``, collecting the row count, size and any additional ``measures`` in the same job."""
    return _materialize_with_metrics(
        rows, lambda observed: observed.checkpoint(), measures
    )


def materialize_parquet(rows: DataFrame, **measures: str) -> Materialized:
    """Like ``materialize``, but write Parquet, which uses far less disk than a checkpoint for many small values."""
    return _materialize_with_metrics(rows, as_parquet, measures)


def as_parquet(rows: DataFrame) -> DataFrame:
    """Write the rows to a new Parquet table in the shared folder and read them back."""
    folder = unique_folder_path(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _materialize_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    measures: Mapping[str, str],
) -> Materialized:
    spark = rows.sparkSession
    shared_folder(spark)
    observation = Observation()
    size_expr = f"coalesce(sum({row_size_expr(rows.schema)}), 0)"
    df = store(
        rows.observe(
            observation,
            *alias_expressions(rows="count(*)", bytes=size_expr, **measures),
        )
    )
    metrics = observation.get
    is_small = metrics["bytes"] <= small_table_bytes(spark)
    if is_small and metrics["rows"] <= ONE_PARTITION_ROWS:
        df = df.coalesce(1)
    return Materialized(df, metrics["rows"], is_small, metrics)


def row_size_expr(schema: StructType) -> str:
    """Build SQL estimating a row's in-memory size. Nested values are sized conservatively from their string length."""
    parts = [f"{8 * (len(schema) + 1)}L"]
    for column in schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            parts.append(
                f"coalesce(octet_length({quote_identifier(column.name)}) + 7, 0)"
            )
        elif isinstance(column.dataType, (ArrayType, MapType, StructType)):
            parts.append(
                f"coalesce(6L * octet_length(CAST({quote_identifier(column.name)} AS STRING)), 0)"
            )
    return " + ".join(parts)
