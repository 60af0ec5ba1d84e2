"""Exact quantiles from order statistics equal numpy's linear quantiles,
including a group that holds most rows and is split over many blocks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators.quantiles import exact_quantiles

PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p0": 0.0, "p100": 1.0}


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    # One hot group with many repeated and negative values, a few small ones,
    # a single-value group and a group of one repeated value.
    rows += [("hot", float(rnd.randint(-50, 400)) / 4) for _ in range(3000)]
    rows += [("small", rnd.uniform(0, 10)) for _ in range(7)]
    rows += [("one", 3.5)]
    rows += [("same", 2.0)] * 5
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_numpy(spark, seed):
    rows = _rows(seed)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.createDataFrame(rows, "k string, v double")
        freq = df.groupBy("k", "v").agg(F.count("*").alias("n"))
        got = {r["k"]: r for r in exact_quantiles(freq, "k", "v", "n", PROBS).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        for name, prob in PROBS.items():
            assert got[k][name] == pytest.approx(float(np.quantile(vals, prob)), rel=1e-12, abs=1e-12)


def test_matches_spark_percentile(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k string, v double")
    freq = df.groupBy("k", "v").agg(F.count("*").alias("n"))
    ours = {r["k"]: (r["q1"], r["median"], r["q3"]) for r in
            exact_quantiles(freq, "k", "v", "n", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    theirs = {r["k"]: tuple(r["q"]) for r in df.groupBy("k").agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).collect()}
    assert ours.keys() == theirs.keys()
    for k in ours:
        assert ours[k] == pytest.approx(theirs[k], rel=1e-12, abs=1e-12)
