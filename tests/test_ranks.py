"""Ranks within groups, one of which holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ranks import rank_in_group


@pytest.mark.parametrize("ranges", [None, 7])
def test_ranks_match_a_plain_sort(spark, ranges):
    rng = random.Random(4)
    rows = [(rng.choice(["big"] * 8 + ["b", "", None]), i, rng.choice([None, 0, 1, 2, 3, 50])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = rank_in_group(df, "g", [F.col("v").desc_nulls_last(), F.col("id").asc()], "place", "v", "total", ranges)
    expected = []
    for group in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        expected += [(*r, k, sum(x[2] or 0 for x in own)) for k, r in enumerate(own, 1)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(expected, key=lambda r: r[1])
    assert rank_in_group(df.limit(0), "g", [F.col("id")], "place", "v", "total", ranges).collect() == []


def test_a_large_group_is_ranked_in_many_ranges(spark):
    df = spark.range(5000).select(F.lit("one").alias("g"), "id", F.lit(1).alias("v"))
    got = rank_in_group(df, "g", [F.col("id").desc()], "place", "v", "total", ranges=6)
    assert got.filter(F.col("place") + F.col("id") != 5000).count() == 0
    assert df.repartitionByRange(6, "g", F.col("id").desc()).select(F.spark_partition_id()).distinct().count() == 6
