"""Tests for the corpus operators' shared DataFrame helpers on skewed data, where one key has a third of the rows."""

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from funnelcast.llm import frames
from funnelcast.llm.frames import (
    attach,
    bloom_prefilter,
    checkpoint_reliably,
    anti_join_keys,
)
from funnelcast.plans.actions import borrowed_settings

# Lower the AQE thresholds so that a partition with a few thousand rows is treated as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_skewed_df(spark, hot_key):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_skew_join_splits_hot_key_across_tasks(spark, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    counts_df = checkpoint_reliably(skewed_df.groupBy("key").agg(count("*").alias("n")))
    with borrowed_settings(spark, SKEW_JOIN_CONF):
        joined_df = checkpoint_reliably(
            attach(skewed_df, col("key"), counts_df, "group").withColumn(
                "task", spark_partition_id()
            )
        )
    rows_per_task = [
        row["count"]
        for row in joined_df.where("group.n = 10000").groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 10_000 and max(rows_per_task) <= 2_500


@pytest.mark.parametrize("word_bits", [frames.FILTER_WORD_BITS, 1])
def test_bloom_filter_preserves_results_even_when_saturated(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(frames, "FILTER_WORD_BITS", word_bits)
    skewed_df = make_skewed_df(spark, "NULL")
    keys_df = checkpoint_reliably(
        skewed_df.where("id % 3 < 2").select("key").distinct()
    )
    assert (
        bloom_prefilter(skewed_df, col("key"), keys_df).where("id % 3 < 2").count()
        == 20_000
    )
    assert sorted(
        row.id for row in anti_join_keys(skewed_df, col("key"), keys_df).collect()
    ) == list(range(2, 30_000, 3))
