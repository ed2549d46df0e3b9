"""Landing plans pick one capture of each key, without gathering a busy key's payloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from oddsforge.plans.capture import landing_plan


def test_busy_key_lands_once_and_stays_spread_out(spark, tmp_path):
    path = str(tmp_path / "captures")
    at = F.timestamp_micros(F.lit(1_740_000_000_000_000) + F.col("id") % 1000)
    rows = spark.range(8_000).select(F.col("id").alias("capture_id"), F.lit("sport").alias("sport"), at.alias("captured_at"),
                                     F.lit("[]").alias("payload"))
    rows.union(rows.filter("capture_id = 0")).write.parquet(path)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = landing_plan(spark.read.parquet(path)).withColumn("part", F.spark_partition_id()).collect()
        none = landing_plan(spark.read.parquet(path), spark.createDataFrame([(plan[0].bronze_key,)], "bronze_key string"))
        assert none.filter("written").count() == 0 and none.count() == len(plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(plan) == 8_001 and len({r.bronze_key for r in plan}) == 1
    assert [r.capture_id for r in plan if r.written] == [0]
    parts = [r.part for r in plan]
    assert max(map(parts.count, set(parts))) < 4_000
