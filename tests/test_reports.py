"""Reports over saved models, and text categories."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.network import cross_entropy, forward
from churnkit.operators import metrics as M
from churnkit.operators.features import FeatureState, apply_state, categories_table, fit_state, state_table
from churnkit.operators.records import with_attributes
from churnkit.plans import scoring, training


def test_all_models_score_in_one_pass_as_each_does_alone(spark, small_dir):
    together = scoring.score_all_models(spark, small_dir)
    plan = together._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    one = together.where("model_id = 7007").drop("model_id").withColumnRenamed("churn_probability", "p")
    both = one.join(scoring.mlp_score(spark, small_dir).select("record_id", "churn_probability"), "record_id")
    assert both.count() == one.count() > 0
    assert both.where("abs(p - churn_probability) > 1e-12 OR p IS NULL").count() == 0


def _auc(rows: list[tuple]) -> float:
    churned, stayed = [p for y, p in rows if y == 1], [p for y, p in rows if y == 0]
    return sum((c > s) + (c == s) / 2 for c in churned for s in stayed) / (len(churned) * len(stayed))


def test_ranking_quality_equals_counting_pairs(spark):
    rng = np.random.default_rng(5)
    many = [(int(y), float(p)) for y, p in zip(rng.integers(0, 2, 400), rng.integers(0, 30, 400) / 30)]
    groups = {"few": [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)], "flat": [(1, 0.5), (0, 0.5), (0, 0.5)], "many": many}
    rows = [(g, y, p) for g, pairs in groups.items() for y, p in pairs] + [("one class", 1, 0.3), ("few", None, 0.2)]
    df = spark.createDataFrame(rows, "model string, churn int, churn_probability double")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # several parts in spite of the few rows
    try:
        got = {r["model"]: r for r in M.ranking_quality(df, ["model"]).collect()}
    finally:
        spark.conf.unset(coalesce)
    assert got["few"]["auc"] == 0.875 and got["flat"]["auc"] == 0.5
    assert got["many"]["auc"] == pytest.approx(_auc(many), abs=1e-12)
    assert got["one class"]["auc"] is None and got["one class"]["n_churn"] == 1


def test_influence_is_the_loss_with_an_input_at_its_mean(spark, small_dir):
    model = scoring.saved_model(spark, small_dir)
    rows = scoring.labelled(scoring._clean(spark, small_dir))
    data = apply_state(rows, model.state, keep=[S.LABEL]).toPandas()
    x, y = data[model.state.features()].to_numpy(float), data[S.LABEL].to_numpy(float)
    got = {r["feature"]: r for r in scoring.feature_influence(spark, small_dir).collect()}
    assert sorted(got) == sorted(model.state.features())
    base = scoring.log_loss(spark, small_dir).first()["log_loss"]
    for i, f in enumerate(model.state.features()):
        held = x.copy()
        held[:, i] = x[:, i].mean()
        assert got[f]["base_log_loss"] == pytest.approx(base, abs=1e-9)
        assert got[f]["log_loss"] == pytest.approx(cross_entropy(y, forward(model.network, held)).mean(), abs=1e-9)


def test_text_categories_are_fitted_saved_and_applied_exactly(spark):
    train = spark.createDataFrame([("b a.c",), ("B a.c",), ("é",), (None,), ("b a.c ",)], "place string")
    state = fit_state(train, numeric=[], categorical=["place"], log_columns=[])
    assert state.categories == {"place": ["B a.c", "b a.c", "b a.c ", "é"]}
    back = FeatureState.from_config_json(state.to_config_json())
    assert back == state
    rows = [tuple(r) for r in apply_state(train, back).collect()]
    assert rows == [(1.0, 0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, 1.0), (0.0, 0.0, 0.0), (0.0, 1.0, 0.0)]
    assert {r["category_text"] for r in state_table(spark, state).collect()} == {"b a.c", "b a.c ", "é"}


def test_a_vocabulary_may_hold_more_than_a_thousand_categories(spark):
    df = spark.range(3000).select((F.col("id") % 1500).alias("code"))
    table = categories_table(df, ["code"])
    assert table.count() == 1500 and table.where("kept").count() == 1499
    assert table.where("position <> category").count() == 0


def test_attributes_join_hot_keys_and_missing_keys(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") == 1, None).otherwise(F.col("id")).alias("key"))
    names = spark.range(4000).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    got = with_attributes(df, names, "key")
    want = df.join(names, "key", "left").select(*got.columns)
    assert got.count() == 5000 and got.exceptAll(want).count() == 0


def test_networks_compared_on_scaled_features_score_like_one_alone(spark, small_dir):
    model = scoring.saved_model(spark, small_dir)
    rows = scoring.labelled(scoring._clean(spark, small_dir)).withColumn("split", F.lit("test"))
    feats = apply_state(rows, model.state, keep=[S.LABEL, "split"])
    got = training._evaluate_networks(feats, model.state, {"a": model.network, "b": scoring.saved_model(spark, small_dir, 7004).network})
    losses = {r["model"]: r["log_loss"] for r in got.collect()}
    assert sorted(losses) == ["a", "b"]
    assert losses["a"] == pytest.approx(scoring.log_loss(spark, small_dir).first()["log_loss"], abs=1e-9)
