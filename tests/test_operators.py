"""Operator checks on small made-up rows: exact orders and quantiles, correlations,
scaling, encodings, sampling laws, nearest neighbours and SMOTE."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_even, round_half_up
from quarry.functions.text import format_percent
from quarry.operators import features
from quarry.operators.ordering import exact_quantiles, rank_rows, with_position


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 10)] + [("b", 5.0), ("b", None)], "g string, v double")
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75)
    assert got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("b", 0.75)] == 5.0


def test_exact_quantiles_of_groups_ties_and_long_tails(spark):
    rng = np.random.default_rng(4)
    groups = {"tail": rng.lognormal(0, 3, 30_000), "ties": np.repeat([1.0, 2.0, 7.0], [9000, 9001, 2]), None: rng.normal(0, 1, 501)}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double").repartition(7)
    probs = [0.0, 0.01, 0.5, 0.75, 1.0]
    got = {(r.g, r.p): (r.value, r.n) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert got.keys() == {(g, p) for g in groups for p in probs}
    for (g, p), (value, n) in got.items():
        assert n == len(groups[g]) and value == pytest.approx(np.quantile(groups[g], p), rel=1e-12)
    assert exact_quantiles(df.where("false"), ["g"], "v", probs).count() == 0


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(13)
    placed = with_position(df, ["k"], "pos").collect()
    assert sorted(r.pos for r in placed) == list(range(5000))
    assert all(r.pos == r.k for r in placed)


def test_ranks_with_heavy_ties(spark):
    # A third of the rows share one value.
    df = spark.createDataFrame([(i, 0 if i % 3 == 0 else i) for i in range(3000)], "id long, v long")
    ranked = rank_rows(df, [F.col("v").desc(), F.col("id").asc()]).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 3001))
    assert ranked[0].v == 2999 and ranked[-1].id == 2997


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.005, 1.015, 0.1225, None, 1.00499999999999)], "a double, b double, c double, d double, e double")
    r = df.select(round_half_up("a", 2).alias("a"), round_half_up("b", 2).alias("b"), round_half_up("e", 2).alias("e"),
                  round_half_even("a", 2).alias("ea"), round_half_even("b", 2).alias("eb"),
                  format_percent("c").alias("p"), format_percent("d").alias("q")).first()
    assert (r.a, r.b, r.e) == (1.01, 1.02, 1.0)
    assert (r.ea, r.eb) == (1.0, 1.02)
    assert r.p == "12.2%" and r.q is None


def test_standardize_and_weights(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 0), (None, 1)], "x double, y long")
    got = [r.x for r in features.standardize(df, ["x"]).collect()]
    assert got[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6) and got[3] is None
    w = {r.y: r.weight for r in features.class_weights(df, "y").collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_target_encoding_blend(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0)], "g string, t double")
    enc = {r.g: r.encoded for r in features.fit_target_encoding(df, "g", "t").collect()}
    prior = 14 / 3
    w = 1 / (1 + math.exp(-(2 - 20) / 10))
    assert enc["a"] == pytest.approx(prior * (1 - w) + 2.0 * w)
    assert enc["b"] == pytest.approx(prior)


def test_one_hot_arrays(spark):
    df = spark.createDataFrame([("x", "p"), ("y", None), ("x", "q")], "a string, b string")
    rows = features.one_hot_arrays(df, ["a", "b"]).collect()
    assert rows[0].category_names == ["a_x", "a_y", "b_p", "b_q"]
    assert [r.indicators for r in rows] == [[1, 0, 1, 0], [0, 1, 0, 0], [1, 0, 0, 1]]


def _brute_knn(q, r, labels, k):
    d = np.sqrt(((q[:, None, :] - r[None, :, :]) ** 2).sum(axis=2))
    out = []
    for row in d:
        order = sorted(range(len(r)), key=lambda j: (row[j], labels[j]))[:k]
        votes = labels[order].sum()
        out.append((int(votes * 2 > k), row[order[-1]]))
    return out
