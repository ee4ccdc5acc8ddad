"""Running totals, row numbers and latest rows in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.sql import (
    quote_identifiers,
    join_identifiers,
    alias_expressions,
    over,
    quote_identifier,
)
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import (
    Materialized,
    materialize,
    row_size_expr,
    small_table_bytes,
)

# Maximum number of rows per group to sort in a single task.
MAX_WINDOW_ROWS = 150_000

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_totals(
    table: Materialized, by: Sequence[str], order_by: Sequence[str], **totals: str
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in ``totals``.

    ``order_by`` lists ascending sort expressions and must have no ties within a group. Summing ``"1"`` numbers the rows.

    A window sorts each group in one task, so it is used directly only if every group is small. Otherwise the table is
    range-partitioned, and each partition's running total is offset by the totals of the preceding partitions.
    """
    order_clause = ", ".join(order_by)
    if (table.small and table.rows <= MAX_WINDOW_ROWS) or (
        by and _all_groups_are_small(table.frame, by)
    ):
        window = over(by, order_clause, CUMULATIVE_FRAME)
        return table.frame.selectExpr(
            "*", *(f"sum({expr}) {window} AS {name}" for name, expr in totals.items())
        )

    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = table.frame.repartitionByRange(
        *(F.expr(expr) for expr in (*quote_identifiers(by), *order_by))
    )
    checkpointed = partitioned.selectExpr(
        "*", "spark_partition_id() AS _range"
    ).checkpoint()
    range_keys = [*by, "_range"]
    preceding_window = over(by, "_range", PRECEDING_FRAME)
    offsets = (
        checkpointed.groupBy(*quote_identifiers(range_keys))
        .agg(
            *alias_expressions(
                **{name: f"sum({expr})" for name, expr in totals.items()}
            )
        )
        .selectExpr(
            *quote_identifiers(range_keys),
            *(f"sum({name}) {preceding_window} AS _before_{name}" for name in totals),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in totals])
    )
    # Only a group continuing from an earlier partition has an offset, so there is at most one row per partition.
    window = over(range_keys, order_clause, CUMULATIVE_FRAME)
    return lookup_join(checkpointed, materialize(offsets), range_keys).selectExpr(
        *quote_identifiers(table.frame.columns),
        *(
            f"coalesce(_before_{name}, 0) + sum({expr}) {window} AS {name}"
            for name, expr in totals.items()
        ),
    )


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = alias_expressions(
        _latest=f"max_by(struct({join_identifiers(value_columns)}), struct({join_identifiers(order_by)}))"
    )
    columns = (
        quote_identifier(name) if name in keys else f"_latest.{quote_identifier(name)}"
        for name in rows.columns
    )
    return rows.groupBy(*quote_identifiers(keys)).agg(*latest).selectExpr(*columns)


def _all_groups_are_small(rows: DataFrame, by: Sequence[str]) -> bool:
    sizes = rows.groupBy(*quote_identifiers(by)).agg(
        *alias_expressions(
            _rows="count(*)", _bytes=f"sum({row_size_expr(rows.schema)})"
        )
    )
    return sizes.where(
        f"_rows > {MAX_WINDOW_ROWS} OR _bytes > {small_table_bytes(rows.sparkSession)}"
    ).isEmpty()
