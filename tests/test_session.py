"""Session helpers: Python stages get one partition per core, large inputs are left alone."""

from __future__ import annotations

from stockroom.session import spread


def test_spread_fills_cores_only_when_needed(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 3)
    assert spread(many).rdd.getNumPartitions() == cores * 3
    assert sorted(r.id for r in spread(one).collect()) == list(range(100))
