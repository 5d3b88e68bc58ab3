"""Operators against brute-force versions computed with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.operators.duplicates import count_copies, count_rare_copies, expand_counts
from tripwise.operators.histogram import equal_width_histogram
from tripwise.operators.pagerank import pagerank
from tripwise.operators.ranking import top_k_per_group
from tripwise.operators.sampling import bernoulli_sample
from tripwise.operators.trimming import iterative_sigma_trim


def _hist(spark, values, bins=50):
    df = spark.createDataFrame([("a", float(v)) for v in values], "g string, v double")
    rows = equal_width_histogram(df, "v", ["g"], bins).orderBy("bin").collect()
    return [r.trips for r in rows], rows


@pytest.mark.parametrize("values", [
    [0.0, 10.0], [3.0, 3.0], list(np.random.default_rng(1).uniform(0, 50, 500)),
    [1.0, 1.0, 2.0, 7.5, 7.5, 49.0, 50.0],
])
def test_histogram_matches_numpy(spark, values):
    counts, rows = _hist(spark, values)
    expected, edges = np.histogram(values, bins=50)
    assert counts == list(expected)
    assert rows[0].low_km == pytest.approx(edges[0]) and rows[-1].high_km == pytest.approx(edges[-1])
    assert sum(counts) == len(values)


def test_histogram_keeps_groups_apart(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 100.0)], "g string, v double")
    rows = equal_width_histogram(df, "v", ["g"], 4).collect()
    assert len(rows) == 8
    assert sum(r.trips for r in rows if r.g == "b") == 1


def test_sample_is_repeatable_and_independent_of_splits(spark):
    df = spark.range(200_000).select(F.lit("f").alias("file"), F.col("id").alias("row"))
    a = bernoulli_sample(df, 0.08, 42, ["file", "row"])
    b = bernoulli_sample(df.repartition(13), 0.08, 42, ["file", "row"])
    c = bernoulli_sample(df, 0.08, 43, ["file", "row"])
    ids_a = {r.row for r in a.collect()}
    assert ids_a == {r.row for r in b.collect()}
    assert ids_a != {r.row for r in c.collect()}
    n = 200_000
    assert abs(len(ids_a) - 0.08 * n) <= 4 * np.sqrt(0.0736 * n) + 1


def test_trim_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    data = {"a": np.concatenate([rng.normal(10, 2, 2000), [80.0, 95.0, -40.0]]),
            "b": np.concatenate([rng.exponential(3, 1500), [200.0]]),
            "c": np.array([4.0, 4.0, 4.0])}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs]
    got = {r.g: r for r in iterative_sigma_trim(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", 3.0).collect()}
    for g, vs in data.items():
        cur, rounds = np.array(vs), 0
        while True:
            m, s = cur.mean(), cur.std()
            keep = cur[np.abs(cur - m) <= 3 * s]
            if len(keep) == len(cur):
                break
            cur, rounds = keep, rounds + 1
        r = got[g]
        assert (r.rounds, r.kept) == (rounds, len(cur))
        assert r.mean == pytest.approx(cur.mean(), rel=1e-9)
        assert r.std == pytest.approx(cur.std(), rel=1e-9, abs=1e-12)
        assert (r.low, r.high) == (cur.min(), cur.max())


def test_pagerank_matches_power_iteration(spark):
    n = 6
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 3, 2.0), (4, 1, 1.0), (1, 4, 1.0)]
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)], "node long")
    got = {r.node: r.rank for r in pagerank(nodes, spark.createDataFrame(edges, "src long, dst long, w double"),
                                            tol=1e-14).collect()}
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[s - 1, d - 1] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.array([sum(r[a] * m[a, b] / out[a] for a in range(n) if out[a] > 0) for b in range(n)])
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    assert sum(got.values()) == pytest.approx(1.0)
    for i in range(n):
        assert got[i + 1] == pytest.approx(r[i], abs=1e-9)


def test_copies_round_trip(spark):
    rows = [("x", 1.0)] * 5 + [("y", None)] * 2 + [("z", float("nan"))] * 3 + [("w", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    copies = count_copies(df, ["k", "v"])
    assert sorted(r.copies for r in copies.collect()) == [1, 2, 3, 5]
    back = expand_counts(copies, "copies", chunk_rows=2)
    assert back.count() == len(rows)
    assert sorted((r.k for r in back.collect())) == sorted(r[0] for r in rows)


def test_rare_copies_are_counted_like_all_copies(spark):
    nan = float("nan")
    rows = [("x", 1.0, 1), ("x", 1.0, 1), ("x", 1.0, 2), ("n", nan, 1), ("n", nan, 1), ("z", 0.0, 1), ("z", -0.0, 1),
            ("single", -0.0, 1), (None, None, 1), (None, None, 1), (None, None, None), (None, 1.0, None)]
    df = spark.createDataFrame(rows, "k string, v double, n int").repartition(3)
    for some in (df, df.limit(0)):
        want, got = (count(some, ["k", "v", "n"]) for count in (count_copies, count_rare_copies))
        assert got.schema == want.schema
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_rows_without_copies_are_not_grouped(spark):
    counted = count_rare_copies(spark.range(5000).selectExpr("id AS k", "'text' AS v"), ["k", "v"])
    assert len(counted.collect()) == 5000
    final = counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Aggregate" not in final and "Exchange" not in final


def test_top_k_per_group_is_total_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 3, "w"), ("a", 1, "z"), ("b", 1, "q")], "g string, n int, z string")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("z")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.z, r.rank) for r in got] == [("a", "w", 1), ("a", "x", 2), ("b", "q", 1)]


def test_hot_repeated_row_is_expanded_by_many_tasks(spark):
    copies = spark.createDataFrame([("hot", 200_000), ("cold", 3)], "k string, n long")
    out = expand_counts(copies, "n", chunk_rows=10_000)
    per_task = {r.p: r.c for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("c")).collect()}
    assert sum(per_task.values()) == 200_003
    assert len(per_task) > 1 and max(per_task.values()) < 200_000


def test_hot_key_counts_combine_before_the_shuffle(spark):
    # A third of the rows share one key.
    df = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    agg = count_copies(df.repartition(12), ["k"])
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    assert dict((r.k, r.copies) for r in agg.where("k = -1").collect()) == {-1: 100_000}


def test_broadcast_only_below_the_row_bound(spark):
    from tripwise.operators.lookup import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=20), "k")._jdf.queryExecution().executedPlan().toString()
        plain = big.join(bounded_broadcast(small, max_rows=5), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain


def test_trim_keeps_equal_values(spark):
    df = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 1.0), ("b", 2.0)], "g string, v double")
    assert {r["g"]: (r["rounds"], r["kept"]) for r in iterative_sigma_trim(df, "g", "v").collect()} == {"a": (0, 3), "b": (0, 2)}
