"""CSV folders, the written holdout, and models that are trained, saved, reloaded and applied."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnkit.operators.records import clean_records, labelled
from churnkit.plans import features, scoring, splits, training
from churnkit.sources import tables


def _folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="csv files+")
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_train_save_reload_and_score(spark, small_dir):
    out = tempfile.mkdtemp(prefix="deploy-") + "/d"
    scored = training.train_and_deploy(spark, small_dir, epochs=8, output_dir=out)
    test = spark.read.options(**splits.RECORD_CSV).csv(f"{out}/holdout").where("split = 'test'")
    assert scored.count() == test.count() > 0
    clean = scored.join(clean_records(tables.churn_records(spark, small_dir)).select("record_id"), "record_id")
    right, churned = clean.agg(F.avg((F.col("churn") == F.col("predicted_churn")).cast("int")), F.avg("churn")).first()
    assert right >= max(churned, 1 - churned) - 0.01
    again = scoring.batch_inference(spark, small_dir, f"{out}/model").select("record_id", F.col("churn_probability").alias("p"))
    both = scored.join(again, "record_id")
    assert both.count() == scored.count() and both.where("abs(p - churn_probability) > 1e-12").count() == 0


def test_backtest_measures_only_later_months(spark, small_dir):
    months = training.backtest_months(spark, small_dir, epochs=8).collect()
    clean = labelled(clean_records(tables.churn_records(spark, small_dir))).where("snapshot_month > '2025-04-01'")
    assert {r["snapshot_month"]: r["n_rows"] for r in months} == {m: n for m, n in clean.groupBy("snapshot_month").count().collect()}
    total = sum(r["n_rows"] for r in months)
    churned = clean.agg(F.avg("churn")).first()[0]
    assert sum(r["accuracy_pct"] * r["n_rows"] for r in months) / total >= 100 * max(churned, 1 - churned) - 1
    assert all(math.isfinite(r["log_loss"]) and r["majority_pct"] >= 50 for r in months)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_enriched_features_carry_text_indicators(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    out = tempfile.mkdtemp(prefix="enriched-") + "/state"
    got = features.prepare_enriched_features(spark, folder, output_dir=out)
    rows = labelled(clean_records(tables.churn_records(spark, folder)))
    assert got.count() == rows.count()
    assert got.where("features IS NULL OR exists(features, x -> x < 0 OR x > 1)").count() == 0
    homes = rows.join(tables.subscribers(spark, folder), "subscriber_id", "left")
    state = spark.read.parquet(out).where("source_column = 'region'").collect()
    counts = {r["region"]: r["count"] for r in homes.groupBy("region").count().collect()}
    assert len(state) == len([r for r in counts if r is not None]) - 1
    for r in state:
        assert got.agg(F.sum(F.col("features")[r["position"]])).first()[0] == counts[r["category_text"]]
