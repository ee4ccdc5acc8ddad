"""Null-safe equi-joins that handle tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampNTZType

from funnelcast.functions.sql import (
    all_not_null,
    quote_identifiers,
    join_identifiers,
    alias_expressions,
    quote_identifier,
)
from funnelcast.plans.storage import Materialized, materialize

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 200 hot keys.
HOT_KEY_SHARE = 0.005

# Maximum number of key ranges pushed down to a scan. Each range falls within one day or one integer bucket.
MAX_KEY_RANGES = 64
KEY_RANGE_WIDTH = 1 << 24


def lookup_join(
    rows: DataFrame,
    table: Materialized,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``rows`` on ``keys`` and the ``where`` condition.

    A small table is broadcast to avoid shuffling ``rows``; a large one uses ``salted_join``. If ``keys`` is empty,
    the table must have at most one row, whose columns are added to all ``rows``.
    """
    if not keys:
        return with_scalar_columns(rows, table.frame)
    if table.small:
        return _join(rows, broadcast(table.frame), keys, how, where)
    return salted_join(rows, table.frame, keys, how, where, same_keys)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``rows`` and replicates ``table`` rows for those keys only.

    A single-pass frequent-items sketch finds every hot key; false positives are harmless. A stream cannot be
    profiled in advance, so its keys are treated as hot if they contain a null, which represents all missing values.
    If given, ``same_keys`` is sketched instead of ``rows``. It should have the same keys and be cheaper to recompute.
    """
    if rows.isStreaming:
        is_hot = f"NOT ({all_not_null(keys)})"
    else:
        key_hash = f"xxhash64({join_identifiers(keys)})"
        keys_df = rows if same_keys is None else same_keys
        hot_hashes = (
            keys_df.selectExpr(f"{key_hash} AS digest")
            .freqItems(["digest"], HOT_KEY_SHARE)
            .first()[0]
        )
        is_hot = (
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            if hot_hashes
            else "false"
        )
    num_salts = f"IF({is_hot}, {int(rows.sparkSession.conf.get('spark.sql.shuffle.partitions'))}, 1)"
    # Salting by partition ID also distributes exact duplicates and, unlike a random salt, is stable across retries.
    salted_rows = rows.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    salted_table = table.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return shuffle_join(salted_rows, salted_table, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
    hint: str = "merge",
) -> DataFrame:
    """Join on unskewed keys. Without ``hint``, Spark may underestimate the size of generated data and broadcast it."""
    return _join(rows, table.hint(hint), keys, how, where)


def filter_by_keys(
    rows: DataFrame, table: Materialized, keys: Sequence[str]
) -> DataFrame:
    """Return the stored ``rows`` whose keys appear in ``table``.

    If the first key is an integer, date or timestamp whose lookup values fall in a few narrow ranges, as with active
    sessions, the ranges are pushed down to the scan so it can skip most historical data.
    """
    lookup_keys = table.bounding(
        table.frame.select(*quote_identifiers(keys)).distinct()
    )
    return lookup_join(
        rows.where(_range_pushdown_predicate(lookup_keys.frame, rows.schema[keys[0]])),
        lookup_keys,
        keys,
        "inner",
    )


def prune_lookup_table(
    table: Materialized, batch: Materialized, keys: Sequence[str]
) -> Materialized:
    """Filter a large lookup table to the keys in a small batch. This costs a scan but avoids a shuffle join."""
    if table.small or not batch.small:
        return table
    batch_keys = batch.view(batch.frame.select(*quote_identifiers(keys)).distinct())
    return materialize(lookup_join(table.frame, batch_keys, keys, "inner"))


def with_scalar_columns(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a grand total, to every row using a scalar subquery."""
    with_struct_df = rows.withColumn(
        "_single", single_row_df.selectExpr("struct(*)").scalar()
    )
    return with_struct_df.selectExpr(*quote_identifiers(rows.columns), "_single.*")


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, where: str
) -> DataFrame:
    aliases = {key: f"_key{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    aliased_table = table.toDF(*(aliases.get(name, name) for name in table.columns))
    return rows.join(aliased_table, expr(f"{condition} AND ({where})"), how).drop(
        *aliases.values()
    )


def _range_pushdown_predicate(keys_df: DataFrame, key: StructField) -> str:
    """Build a predicate covering every ``key`` value in ``keys_df`` that a scan can check against its statistics."""
    column = quote_identifier(key.name)
    data_type = key.dataType.simpleString()
    if isinstance(key.dataType, IntegralType):
        bucket_expr = f"{column} div {KEY_RANGE_WIDTH}"
    elif isinstance(key.dataType, (DateType, TimestampNTZType)):
        bucket_expr = f"CAST({column} AS DATE)"
    else:
        return "true"
    bounds_df = keys_df.groupBy(expr(bucket_expr)).agg(
        *alias_expressions(low=f"string(min({column}))", high=f"string(max({column}))")
    )
    ranges = bounds_df.limit(MAX_KEY_RANGES + 1).collect()
    if len(ranges) > MAX_KEY_RANGES:
        return "true"
    predicates = [
        f"{column} BETWEEN '{low}'::{data_type} AND '{high}'::{data_type}"
        for _, low, high in ranges
        if low
    ]
    return " OR ".join([f"{column} IS NULL", *predicates])
