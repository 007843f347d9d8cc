"""Dense positions from the range-partitioned ordinal, against a sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hirelytics.operators.ordinal import with_ordinal


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ordinal_matches_sorted_positions(spark, partitions):
    rng = random.Random(partitions)
    data = [(rng.randint(0, 50), i, rng.choice(["x", "y", None])) for i in range(500)]
    df = spark.createDataFrame(data, "k int, i int, s string").repartition(4)
    got = with_ordinal(df, [F.col("k").desc(), F.col("i").asc()], "pos", partitions)
    positions = {r["i"]: r["pos"] for r in got.collect()}
    want = {row[1]: n for n, row in enumerate(sorted(data, key=lambda r: (-r[0], r[1])), start=1)}
    assert positions == want
