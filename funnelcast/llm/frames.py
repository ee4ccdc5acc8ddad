"""Join and checkpoint helpers shared by the corpus operators.

Each operator works on its own narrow table, keyed by ``document_key``, and joins its results back to the input as the
last step. Wide rows are therefore shuffled at most once, and input columns cannot collide with intermediate columns.

Tables that grow with the corpus are saved with ``checkpoint_reliably`` and always use shuffle joins, so small and large
runs have the same query plan. Side tables such as benchmarks and thresholds are ``Materialized``, and are broadcast
if their measured size is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from funnelcast.llm.text import null_to_empty
from funnelcast.plans.actions import with_shuffle_cleanup
from funnelcast.plans.storage import Materialized, shared_folder

# The Bloom filter is capped at 2^19 64-bit words, regardless of the number of keys.
FILTER_WORD_BITS = 19


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared storage, so that they survive executor loss and cleanup of upstream shuffles."""
    shared_folder(rows.sparkSession)
    return with_shuffle_cleanup(rows).checkpoint()


def document_key() -> Column:
    """Build a composite key that handles a null or duplicate ``doc_id``. Rows with the same id and text share a key."""
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and ``text``, replacing null text with an empty string."""
    return documents.select(
        document_key().alias("document"), null_to_empty("text").alias("text")
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with the existing columns, regardless of their case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def prepare_join_side(table: DataFrame | Materialized) -> DataFrame:
    """Hint the right side of a join: broadcast if its measured size is small, and sort-merge otherwise.

    A checkpointed table feeds the shuffle join through a plain exchange, so AQE can split skewed partitions.
    """
    if isinstance(table, DataFrame):
        return table.hint("merge")
    return broadcast(table.frame) if table.small else table.frame.hint("merge")


def attach(
    rows: DataFrame, key: Column, table: DataFrame | Materialized, name: str
) -> DataFrame:
    """Left-join ``table`` as the struct column ``name``, matching ``key`` to its first column, which must be unique.

    The struct is null for unmatched rows. The join is null-safe, so null keys match each other.
    """
    join_key_col = unique_column_name(rows, f"{name}_key")
    right_df = prepare_join_side(table)
    condition = col(join_key_col).eqNullSafe(col(name)[right_df.columns[0]])
    return (
        rows.withColumn(join_key_col, key)
        .join(right_df.select(struct("*").alias(name)), condition, "left")
        .drop(join_key_col)
    )


def bloom_prefilter(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` may be in the first column of ``keys``, to avoid shuffling the rest.

    The keys are broadcast as a fixed-size Bloom filter, which allows false positives but no false negatives. With
    very many keys, the filter saturates and every row passes.
    """
    return rows.join(*_build_bloom_filter(rows, key, keys), "left_semi")


def anti_join_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the checkpointed ``excluded_keys``. Only Bloom filter matches are shuffled."""
    excluded_col = unique_column_name(rows, "unwanted")
    bloom_filter = _build_bloom_filter(rows, key, excluded_keys)
    candidates = rows.join(*bloom_filter, "left_semi")
    false_positives = candidates.join(
        prepare_join_side(excluded_keys.toDF(excluded_col)),
        key.eqNullSafe(col(excluded_col)),
        "left_anti",
    )
    return rows.join(*bloom_filter, "left_anti").union(false_positives)


def _build_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a broadcast table of 64-bit words, and the join condition that tests membership."""

    def word_index(value: Column) -> Column:
        return shiftrightunsigned(xxhash64(value), 64 - FILTER_WORD_BITS)

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), xxhash64(value).bitwiseAND(63).cast("int")
        )

    index_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bitmap = keys.groupBy(word_index(keys[0]).alias(index_col)).agg(
        bit_or(bit_mask(keys[0])).alias(bits_col)
    )
    return broadcast(bitmap), (word_index(key) == col(index_col)) & (
        bit_mask(key).bitwiseAND(col(bits_col)) != 0
    )
