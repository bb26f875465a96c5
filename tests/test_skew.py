"""Salted joins: the same rows as the plain join, with a hot key spread over several tasks."""

import pytest
from pyspark.sql import functions as F

from review_insights.operators.skew import hot_keys, salted_join


@pytest.fixture
def skewed(spark):
    # A third of the left rows share one key, as a reseller account might.
    left = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        F.col("id").alias("v"),
    )
    right = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("k2", 4), ("absent", 5)], "key string, w long")
    return left, right


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hot_keys_finds_the_heavy_key(skewed):
    left, _ = skewed
    assert hot_keys(left, "key", fraction=0.1, min_rows=1) == ["hot"]
    assert hot_keys(left, "key", fraction=0.5, min_rows=1) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    left, right = skewed
    salted = salted_join(left, right, "key", how, buckets=8, fraction=0.1, min_rows=1)
    assert rows(salted) == rows(left.join(right, "key", how))


def test_hot_rows_reach_several_tasks(spark, skewed):
    left, right = skewed
    # Force a shuffle join whose partitions are kept, as with large inputs.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = salted_join(left, right, "key", "inner", buckets=8, fraction=0.1, min_rows=1)
        tasks = salted.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = left.join(right, "key", "inner").where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain == 1 and tasks > 1
