"""Exact stratified splits and seeded permutations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnkit.operators.split import bernoulli_sample, exact_split, hash_positions
from churnkit.plans import splits


def _classes(spark, sizes: dict):
    rows = []
    k = 0
    for label, n in sizes.items():
        for _ in range(n):
            k += 1
            rows.append((k, label))
    return spark.createDataFrame(rows, "id bigint, label bigint")


def _test_counts(df):
    return {r["label"]: r["n"] for r in df.filter(F.col("split") == "test").groupBy("label").agg(F.count("*").alias("n")).collect()}


def test_quota_is_the_floor_per_class(spark):
    df = _classes(spark, {0: 20, 1: 6, 2: 2875})
    out = exact_split(df, "label", "id", 0.15, 42, "t")
    counts = _test_counts(out)
    assert counts.get(0) == 3
    assert counts.get(1, 0) == 0
    assert counts.get(2) == math.floor(2875 * 0.15)
    val = exact_split(_classes(spark, {1: 2875}), "label", "id", 0.176, 42, "v")
    assert _test_counts(val)[1] == 505


def test_split_is_disjoint_complete_and_partition_independent(spark):
    df = _classes(spark, {0: 700, 1: 300})
    a = exact_split(df, "label", "id", 0.2, 7, "s")
    b = exact_split(df.repartition(5).orderBy(F.rand(3)), "label", "id", 0.2, 7, "s")
    ra = {r["id"]: r["split"] for r in a.collect()}
    rb = {r["id"]: r["split"] for r in b.collect()}
    assert len(ra) == 1000
    assert ra == rb
    assert _test_counts(a) == {0: 140, 1: 60}


def test_other_seed_gives_other_rows(spark):
    df = _classes(spark, {0: 200})
    a = {r["id"] for r in exact_split(df, "label", "id", 0.5, 1, "s").filter("split = 'test'").collect()}
    b = {r["id"] for r in exact_split(df, "label", "id", 0.5, 2, "s").filter("split = 'test'").collect()}
    assert a != b


def test_positions_form_a_permutation_per_group(spark):
    df = _classes(spark, {0: 150, 1: 90})
    pos = hash_positions(df, "id", 42, "p", ["label"])
    for label, n in ((0, 150), (1, 90)):
        got = sorted(r["position"] for r in pos.filter(F.col("label") == label).collect())
        assert got == list(range(1, n + 1))


def test_bernoulli_sample_is_seeded(spark):
    df = _classes(spark, {0: 4000})
    a = {r["id"] for r in bernoulli_sample(df, "id", 0.15, 42).collect()}
    b = {r["id"] for r in bernoulli_sample(df.repartition(3), "id", 0.15, 42).collect()}
    assert a == b
    assert abs(len(a) - 600) <= 4 * math.sqrt(0.1275 * 4000) + 1


def test_staged_split_counts(spark, small_dir):
    out = splits.train_val_test_split(spark, small_dir)
    ids = [r["record_id"] for r in out.collect()]
    assert len(ids) == len(set(ids))
    labelled = splits._labelled_current(spark, small_dir)
    n = {r["churn"]: r["n"] for r in labelled.groupBy("churn").agg(F.count("*").alias("n")).collect()}
    test = {r["churn"]: r["n"] for r in out.filter("split = 'test'").groupBy("churn").agg(F.count("*").alias("n")).collect()}
    for c, total in n.items():
        assert test.get(c, 0) == math.floor(total * 0.15)
    rest = out.filter("split != 'test'").groupBy("churn").agg(F.count("*").alias("m"), F.count_if(F.col("split") == "val").alias("v"))
    for r in rest.collect():
        assert r["v"] == math.floor(r["m"] * 0.176)


def test_minibatches_cover_every_row_once(spark, small_dir):
    out = splits.minibatch_assign(spark, small_dir)
    for e in (1, 2, 3):
        rows = out.filter(F.col("epoch") == e).collect()
        ids = [r["record_id"] for r in rows]
        assert len(ids) == len(set(ids))
        sizes = {}
        for r in rows:
            sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
        full = sorted(sizes)[:-1]
        assert all(sizes[b] == 32 for b in full)
