"""Row fan-out helpers that distribute the work across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.sql import quote_identifiers, quote_identifier
from funnelcast.plans.joins import with_scalar_columns

# Maximum number of output rows per input row between two shuffles.
MAX_FAN_OUT = 10_000


def cluster_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, raised to at least the shuffle partition count under dynamic allocation."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(
            default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return default_parallelism


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, round-robin or by key, before a step that is expensive for its input size."""
    return rows.repartition(
        cluster_parallelism(rows.sparkSession), *quote_identifiers(keys)
    )


def replicate_rows(
    rows: DataFrame, count_expr: str, name: str, few: bool = False
) -> DataFrame:
    """Replicate each row ``count_expr`` times (at least 1), numbering the copies from 0 in column ``name``.

    Index ranges are first distributed across all cores. Set ``few`` to skip that shuffle for a small number of copies.
    """
    if few:
        return rows.selectExpr(
            "*", f"explode(sequence(0L, {count_expr} - 1)) AS {quote_identifier(name)}"
        )
    chunks = repartition_across_cores(
        rows.selectExpr(
            "*", f"explode(sequence(0L, {count_expr} - 1, {MAX_FAN_OUT}L)) AS _first"
        )
    )
    indices_expr = f"sequence(_first, least(_first + {MAX_FAN_OUT}, {count_expr}) - 1)"
    return chunks.selectExpr(
        *quote_identifiers(rows.columns),
        f"explode({indices_expr}) AS {quote_identifier(name)}",
    )


def expand_by_column_set(rows: DataFrame, source: DataFrame, name: str) -> DataFrame:
    """Replicate each row for every distinct set of column names in the array column ``name`` of ``source``.

    Regardless of the size of ``source``, k columns have only 2^k subsets. The caller can aggregate the rows once per
    set and then equi-join back to ``source`` on that set.
    """
    column_sets = source.selectExpr(
        f"collect_set({quote_identifier(name)}) AS _column_sets"
    )
    return with_scalar_columns(rows, column_sets).selectExpr(
        *quote_identifiers(rows.columns),
        f"explode(_column_sets) AS {quote_identifier(name)}",
    )
