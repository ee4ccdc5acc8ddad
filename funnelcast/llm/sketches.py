"""Mergeable quantile sketches stored as tables of logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019).

A sketch stores a count per bucket, so sketches merge by addition and are deterministic across partitionings and
retries. Sketch size depends on the value range rather than the row count: about 115 buckets per order of magnitude.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count a non-negative column's values per group and ``bucket``. Zeros use the null bucket; nulls are excluded."""
    bucket = when(col(value_col) > 0, ceil(log(value_col) / math.log(GROWTH)))
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial sketches, such as those from separate sources or daily loads, into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each group's value count ``n`` and one column per named quantile, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols)
    ranked = sketches.withColumns(
        {
            "n": F.sum("count").over(window),
            "rank": F.sum("count").over(window.orderBy(asc_nulls_first("bucket"))),
        }
    )
    value = coalesce(2 * F.pow(lit(GROWTH), "bucket") / (GROWTH + 1), lit(0.0))
    estimates = (
        F.min(when(col("rank") >= q * col("n"), value)).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*group_cols).agg(F.max("n").alias("n"), *estimates)
