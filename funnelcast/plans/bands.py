"""Balanced partitioning of groups of any size in one shuffle, so each partition can be sorted locally."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, pmod, when

from funnelcast.functions.sql import quote_identifiers, quote_identifier

BAND_COLUMNS = ("_band", "_tied", "_task")

# Band ID for a group that is not split.
UNCUT = -1

# Approximate minimum number of rows that justifies a separate task.
MIN_TASK_ROWS = 10_000

# Compute more quantiles than split points, so any group or value large enough to fill a task is detected.
QUANTILES_PER_TASK = 3


def repartition_by_bands(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    same_keys: DataFrame,
    fan_out: int = 1,
) -> DataFrame:
    """Repartition the rows and add ``BAND_COLUMNS``. Aggregates and windows keyed by these need no further shuffle.

    A group that fits in one ``_task`` has ``_band`` set to ``UNCUT``. Larger groups are split into ascending bands at
    quantiles of the ``value`` column, which must be finite. A very frequent value gets its own ``_tied`` band, and
    only those bands span multiple partitions.

    Sizes are estimated from ``same_keys``, as in ``salted_join``; a poor estimate only affects partition balance. If
    each row will expand to ``fan_out`` rows, up to that many tasks are used per shuffle partition.
    """
    group_hash = F.hash(lit(0), *quote_identifiers(by)).cast("long")
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would treat them as different values.
    value_col = col(quote_identifier(value)) + 0.0
    max_partitions = fan_out * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_quantiles, value_quantiles = _approx_quantiles(
        same_keys, max_partitions, group_hash, value_col
    )
    bounds = value_quantiles[::QUANTILES_PER_TASK]
    hot_values = _heavy_hitters(value_quantiles)
    splits = sorted(
        {
            -math.inf,
            *bounds,
            *hot_values,
            *(math.nextafter(x, math.inf) for x in hot_values),
            math.inf,
        }
    )
    num_partitions = max(len(bounds), len(splits) - 1)

    is_large_group = group_hash.isin(_heavy_hitters(group_quantiles))
    partition_key = when(
        is_large_group, expr("_band + IF(_tied, spark_partition_id(), 0)")
    ).otherwise(group_hash)
    return (
        Bucketizer(splits=splits, inputCol="_number", outputCol="_bucket")
        .transform(rows.withColumn("_number", value_col))
        .withColumn(
            "_band", when(is_large_group, col("_bucket").cast("int")).otherwise(UNCUT)
        )
        .withColumn("_tied", is_large_group & value_col.isin(hot_values))
        .withColumn("_task", pmod(partition_key, lit(num_partitions)).cast("int"))
        .drop("_number", "_bucket")
        .repartitionById(num_partitions, "_task")
    )


def _approx_quantiles(
    rows: DataFrame, max_partitions: int, *columns: Column
) -> list[list[float]]:
    """Return evenly spaced approximate quantiles per column, downsampled when the rows need fewer partitions."""
    steps = QUANTILES_PER_TASK * max_partitions
    probabilities = [step / steps for step in range(steps + 1)]
    sketches = (
        percentile_approx(column, probabilities, accuracy=4 * steps)
        for column in columns
    )
    row_count, *column_quantiles = rows.agg(count("*"), *sketches).first()
    stride = math.ceil(max_partitions / (row_count // MIN_TASK_ROWS + 1))
    return [quantiles[::stride] if row_count else [0] for quantiles in column_quantiles]


def _heavy_hitters(quantiles: Sequence[float]) -> list[float]:
    """Return the values frequent enough to span two consecutive quantiles."""
    return sorted({low for low, high in pairwise(quantiles) if low == high})
