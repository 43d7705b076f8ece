"""Header names, one-hot, scaling, assembly, scoring and metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.functions.columns import log1p_or_null, normalize_header
from churnkit.functions.network import forward
from churnkit.operators import metrics as M
from churnkit.operators.features import FeatureState, apply_state, assemble, fit_state, one_hot_expressions
from churnkit.operators.scoring import score_raw
from churnkit.plans import scoring, training


def test_header_normalisation(spark):
    df = spark.createDataFrame([(" Call  Failure ",), ("A   B",), ("Customer Value",)], "raw string")
    got = [r[0] for r in df.select(normalize_header(F.col("raw"))).collect()]
    assert got == ["call_failure", "a__b", "customer_value"]


def test_one_hot_sorts_numerically_and_drops_the_first(spark):
    train = spark.createDataFrame([(10,), (2,), (1,)], "c bigint")
    state = fit_state(train, numeric=[], categorical=["c"], log_columns=[])
    assert state.categories == {"c": [1, 2, 10]}
    apply = spark.createDataFrame([(1,), (10,), (7,), (None,)], "c bigint")
    exprs = one_hot_expressions(state.categories)
    got = [tuple(r) for r in apply.select(*[e.alias(n) for n, e in exprs.items()]).collect()]
    assert list(exprs) == ["c_2", "c_10"]
    assert got == [(0, 0), (0, 1), (0, 0), (0, 0)]


def test_single_category_is_kept_and_scales_to_zero(spark):
    train = spark.createDataFrame([(5,), (5,)], "c bigint")
    state = fit_state(train, numeric=[], categorical=["c"], log_columns=[])
    assert state.features() == ["c_5"]
    out = apply_state(train, state).collect()
    assert [r["c_5"] for r in out] == [0.0, 0.0]


def test_minmax_does_not_clip(spark):
    train = spark.createDataFrame([(10.0,), (20.0,)], "x double")
    state = fit_state(train, numeric=["x"], categorical=[], log_columns=[])
    apply = spark.createDataFrame([(5.0,), (15.0,), (30.0,)], "x double")
    assert [r["x"] for r in apply_state(apply, state).collect()] == [-0.5, 0.5, 2.0]


def test_log_is_null_at_or_below_minus_one(spark):
    df = spark.createDataFrame([(-1.0,), (-2.0,), (0.0,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(log1p_or_null("x")).collect()]
    assert got[:2] == [None, None] and got[2] == 0.0 and got[3] is None and got[4] is None


def test_assembled_vector_is_null_when_an_element_is_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, None), (float("nan"), 0.0)], "a double, b double")
    got = [r[0] for r in df.select(assemble(["a", "b"])).collect()]
    assert got[0] == [1.0, 2.0] and got[1] is None and got[2] is None


def test_metrics_on_a_tiny_table(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (1, 0.4, 0)], "churn bigint, churn_probability double, predicted_churn int")
    cells = {r["cell"]: r["n"] for r in M.confusion_matrix(df).collect()}
    assert cells == {"tn": 1, "fp": 0, "fn": 1, "tp": 0}
    acc = M.accuracy(df).first()
    assert acc["n_rows"] == 2 and acc["accuracy_pct"] == 50.0
    loss = M.log_loss(spark.createDataFrame([(1, 0.0)], "churn bigint, churn_probability double")).first()["log_loss"]
    assert loss == pytest.approx(34.538776, abs=1e-6)


def test_scores_equal_a_numpy_forward_pass(spark, small_dir):
    model = scoring.saved_model(spark, small_dir)
    feats = scoring.assemble_features(spark, small_dir).collect()
    scored = {r["record_id"]: r for r in scoring.mlp_score(spark, small_dir).collect()}
    assert len(feats) == len(scored)
    for r in feats:
        s = scored[r["record_id"]]
        if r["features"] is None:
            assert s["churn_probability"] is None and s["predicted_churn"] is None
            continue
        p = float(forward(model.network, np.asarray([r["features"]]))[0])
        assert s["churn_probability"] == pytest.approx(p, rel=1e-12, abs=1e-12)
        assert s["predicted_churn"] == int(p > 0.5)


def test_column_order_does_not_change_scores(spark, small_dir):
    model = scoring.saved_model(spark, small_dir)
    cur = scoring._current(spark, small_dir)
    a = score_raw(cur, model.network, model.state).select("record_id", "churn_probability")
    b = score_raw(cur.select(*reversed(cur.columns)).drop("churn"), model.network, model.state).select(
        "record_id", F.col("churn_probability").alias("p2")
    )
    diff = a.join(b, "record_id").filter(~F.col("churn_probability").eqNullSafe(F.col("p2"))).count()
    assert diff == 0


def test_scoring_adds_no_shuffle(spark, small_dir):
    model = scoring.saved_model(spark, small_dir)
    df = scoring.tables.churn_records(spark, small_dir)
    plan = score_raw(df, model.network, model.state)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_reloaded_model_scores_the_same(spark, small_dir):
    params = {(r["tensor"], r["idx"]): r["value"] for r in training.model_roundtrip(spark, small_dir).collect()}
    model = scoring.saved_model(spark, small_dir)
    assert params == {(t, i): v for t, i, v in model.network.parameter_rows()}


def test_invalid_models_are_named(spark, small_dir):
    got = {r["model_id"]: r["problems"] for r in training.validate_models_job(spark, small_dir).collect()}
    assert got[7010] == ["non_finite"]
    assert got[7011] == ["length_mismatch"]
    assert got[7007] == []


def test_calibration_bins_cover_every_scored_row(spark, small_dir):
    bins = scoring.calibration_table(spark, small_dir).collect()
    assert sum(r["n_rows"] for r in bins) == scoring.accuracy(spark, small_dir).first()["n_rows"]
    for r in bins:
        assert r["bin"] / 10 <= r["mean_probability"] <= (r["bin"] + 1) / 10


def test_accuracy_is_finite(spark, small_dir):
    r = scoring.accuracy(spark, small_dir).first()
    assert r["n_rows"] > 0 and 0 <= r["accuracy_pct"] <= 100 and math.isfinite(r["accuracy_pct"])


def test_state_round_trips_through_json():
    s = FeatureState(["a"], {"c": [1, 2]}, {"a": (0.0, 1.0), "c_2": (0.0, 1.0)}, ["a", "c_2"], 0.02)
    back = FeatureState.from_config_json(s.to_config_json())
    assert back == s


def test_drift_report_matches_scaled_inputs(spark, small_dir):
    got = scoring.drift_report(spark, small_dir).toPandas()
    feats = scoring.apply_feature_state(spark, small_dir).toPandas()
    months = scoring._current(spark, small_dir).select("record_id", "snapshot_month").toPandas()
    wide = feats.merge(months, on="record_id")
    names = [c for c in feats.columns if c != "record_id"]
    assert sorted(got["feature"].unique()) == sorted(names)
    assert len(got) == wide["snapshot_month"].nunique() * len(names)
    for _, r in got.iterrows():
        x = wide.loc[wide["snapshot_month"] == r["snapshot_month"], r["feature"]].astype(float)
        v = x[~np.isnan(x)]
        assert r["n_rows"] == len(x) and r["n_values"] == len(v)
        if len(v):
            assert r["share_below_range"] == pytest.approx(float((v < 0).mean()))
            assert r["share_above_range"] == pytest.approx(float((v > 1).mean()))
            assert r["mean_scaled"] == pytest.approx(float(v.mean()))
