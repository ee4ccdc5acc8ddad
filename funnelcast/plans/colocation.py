"""Co-partitioning of rows with their lookup table ahead of a fan-out."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    quote_identifiers,
    join_identifiers,
    alias_expressions,
)
from funnelcast.plans.expansion import cluster_parallelism
from funnelcast.plans.joins import lookup_join, shuffle_join
from funnelcast.plans.storage import Materialized, materialize_parquet, materialize

PARTITION_COLUMN = "_task"

# Target number of rows per task after fan-out.
TASK_ROWS = 20_000


def copartition(
    rows: DataFrame, table: Materialized, keys: Sequence[str], fan_out_expr: str
) -> tuple[DataFrame, Materialized]:
    """Repartition by key and add ``PARTITION_COLUMN``, so aggregates keyed by it and ``local_join`` avoid a shuffle.

    ``fan_out_expr`` gives the number of output rows per input row. Its sum determines the partition count, and a key
    too large for one partition is salted across several. Unless ``table`` is small enough to broadcast, its rows are
    replicated to all of their key's partitions, so it must have few rows per key.
    """
    stored = materialize_parquet(rows).frame
    key_loads = materialize(
        stored.groupBy(*quote_identifiers(keys)).agg(
            *alias_expressions(_load=f"sum({fan_out_expr})")
        ),
        load="sum(_load)",
    )
    total_rows = max(key_loads.measures["load"] or 0, table.rows)
    num_partitions = max(
        cluster_parallelism(rows.sparkSession), math.ceil(total_rows / TASK_ROWS)
    )
    num_salts = f"least(ceil(_load / {TASK_ROWS}), {num_partitions})"

    def repartition_with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        partition_expr = f"int(pmod(hash({join_identifiers(keys)}) + _share, {num_partitions})) AS {PARTITION_COLUMN}"
        salted = lookup_join(df, key_loads, keys, "inner").selectExpr(
            "*", f"{salt_expr} AS _share"
        )
        return salted.selectExpr(
            *quote_identifiers(df.columns), partition_expr
        ).repartitionById(num_partitions, PARTITION_COLUMN)

    if not table.small:
        table = table.view(
            repartition_with_salt(table.frame, f"explode(sequence(0, {num_salts} - 1))")
        )
    return (
        repartition_with_salt(
            stored, f"pmod(xxhash64({join_identifiers(rows.columns)}), {num_salts})"
        ),
        table,
    )


def local_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the outputs of ``copartition`` within each partition, where the table is small enough for a hash join."""
    renamed = table.withColumnRenamed(PARTITION_COLUMN, "_home")
    return shuffle_join(
        rows, renamed, keys, how, f"{PARTITION_COLUMN} = _home", hint="shuffle_hash"
    ).drop("_home")
