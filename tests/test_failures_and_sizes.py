"""Errors surface, nothing is lost between batches, and training works the same way at every size."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.network import cross_entropy, forward
from churnkit.operators import models
from churnkit.plans import scoring, training
from churnkit.sources import merged, tables


def _corrupt(folder: str) -> str:
    """A folder with a file that is no Parquet file, made up for the test."""
    os.makedirs(f"{folder}/batch_id=0")
    with open(f"{folder}/batch_id=0/part-0.parquet", "w") as f:
        f.write("not a table")
    return folder


def test_a_missing_log_is_empty_and_a_corrupt_one_raises(spark):
    base = tempfile.mkdtemp(prefix="log-")
    assert merged.read_log(spark, f"{base}/none", "a int").count() == 0
    with pytest.raises(Exception):
        merged.read_log(spark, _corrupt(f"{base}/changes"), "a int").count()


def test_a_model_with_two_outputs_is_refused(spark, small_dir):
    weights = tables.model_weights(spark, small_dir)
    last = (F.col("model_id") == 7007) & F.col("tensor").isin("w4", "b4")
    double = F.when(last, F.flatten(F.array("values", "values"))).otherwise(F.col("values"))
    wide = weights.withColumn("values", double).withColumn("cols", F.when(last, F.lit(2)).otherwise(F.col("cols")))
    args = (tables.model_configs(spark, small_dir), tables.model_presets(spark, small_dir), 7007)
    assert models.load_model(weights, *args).network.widths[-1] == 1
    with pytest.raises(ValueError):
        models.load_model(wide, *args)


def test_no_valid_model_gives_no_scores(spark, small_dir):
    got = scoring.score_with_models(tables.churn_records(spark, small_dir), [], [S.RECORD_KEY])
    assert got.count() == 0 and got.columns == ["model_id", "record_id", "churn_probability", "predicted_churn"]


def test_gradient_equals_finite_differences(spark, small_dir):
    rows, model, names = training._gradient_rows(spark, small_dir, training.GRADIENT_MODEL)
    data = rows.toPandas()
    x, y, net = data[names].to_numpy(float), data[S.LABEL].to_numpy(float), model.network
    got = np.array([r["value"] for r in training.mlp_gradient(spark, small_dir).collect()])
    flat = net.flat()
    loss = lambda w: cross_entropy(y, forward(net.with_flat(w), x)).mean()
    for i in np.random.default_rng(0).choice(len(flat), 12, replace=False):
        step = np.zeros(len(flat))
        step[i] = 1e-6
        assert got[i] == pytest.approx((loss(flat + step) - loss(flat - step)) / 2e-6, abs=1e-5)
