"""Jobs around training, each against NumPy, plain row counts or what was written; few epochs keep them short."""

from __future__ import annotations

import math
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.network import cross_entropy, forward, gradient_sums, he_initialised, sgd_epoch
from churnkit.operators.features import apply_state, load_state
from churnkit.operators.records import clean_records, current_records, labelled, merge_late_labels
from churnkit.operators.split import deal_groups
from churnkit.plans import features, scoring, splits, training
from churnkit.sources import tables


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return training.materialize(labelled(clean_records(tables.churn_records(spark, small_dir))), spark, "clean")


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return training.materialize(labelled(current_records(tables.churn_records(spark, small_dir))), spark, "current")


def fresh(name):
    return tempfile.mkdtemp(prefix=name) + "/out"


# -- splits ------------------------------------------------------------------------------
def test_split_counts_are_exact_per_class(spark, small_dir, current):
    got = {(r["split"], r["churn"]): r["n_rows"] for r in splits.split_counts(spark, small_dir).collect()}
    split = {(r["split"], r["churn"]): r["count"] for r in splits.train_val_test_split(spark, small_dir).groupBy("split", "churn").count().collect()}
    assert got == split
    for label, n in current.groupBy("churn").count().collect():
        assert got["test", label] == math.floor(n * 0.15)
        assert got["val", label] == math.floor((got["val", label] + got["train", label]) * 0.176)


def test_what_the_split_sink_wrote_is_the_split(spark, small_dir, current):
    back = splits.split_sink(spark, small_dir)
    split = splits.train_val_test_split(spark, small_dir).select("record_id", "split")
    want = split.join(current, "record_id").select("record_id", "split", *S.DATA_COLUMNS)
    text = lambda df: df.select([F.col(c).cast("string") for c in df.columns])
    assert back.count() == want.count() > 0 and text(back).exceptAll(text(want)).count() == 0


def test_experiment_split_holds_out_a_fifth_of_distinct_rows(spark, small_dir, current):
    got = splits.experiment_split(spark, small_dir)
    distinct = current.select(*S.DATA_COLUMNS).distinct().groupBy("churn").count().collect()
    counts = {(r["split"], r["churn"]): r["count"] for r in got.groupBy("split", "churn").count().collect()}
    assert {label: math.floor(n * 0.2) for label, n in distinct} == {label: counts["test", label] for label, _ in distinct}
    assert got.count() == sum(n for _, n in distinct) == got.select("record_id").distinct().count()


def test_leakage_counts_the_copies_of_test_rows(spark, odd_dir):
    held = splits.stratified_split(spark, odd_dir).select("record_id", "split").toPandas().set_index("record_id")["split"]
    rows = current_records(tables.churn_records(spark, odd_dir)).select("record_id", *S.DATA_COLUMNS).collect()
    value = lambda r: str(tuple(r)[1:])
    source: dict = {}
    for r in rows:
        if held.get(r["record_id"]) == "train":
            source[value(r)] = source.get(value(r), 0) + 1
    want = {r["record_id"]: source[value(r)] for r in rows if held.get(r["record_id"]) == "test" and value(r) in source}
    assert {r["record_id"]: r["n_train_copies"] for r in splits.split_leakage(spark, odd_dir).collect()} == want and want


# -- features ------------------------------------------------------------------------------
def test_prepared_features_are_fitted_on_train_rows_alone(spark, small_dir, clean):
    out = fresh("prepared-")
    got = training.prepare_features(spark, small_dir, output_dir=out)
    outside = got.where("exists(features, x -> x < 0 OR x > 1)")
    assert outside.where("split = 'train'").count() == 0 and got.where("split = 'train' AND features IS NULL").count() == 0
    train = clean.join(got.where("split = 'train'").select("record_id"), "record_id")
    state = load_state(spark, f"{out}/state")
    for name, column in (("age", F.col("age")), ("seconds_of_use", F.log1p("seconds_of_use"))):
        low, high = train.agg(F.min(column), F.max(column)).first()
        assert state.scale[name] == pytest.approx((low, high - low))


def test_a_reloaded_state_gives_the_same_features(spark, odd_dir):
    out = fresh("state-")
    first = features.prepare_enriched_features(spark, odd_dir, output_dir=out)
    rows = features.enriched(spark, odd_dir, labelled(clean_records(tables.churn_records(spark, odd_dir))))
    again = features.model_inputs(rows, load_state(spark, out))
    assert again.count() == first.count() > 0 and again.exceptAll(first).count() == 0
    later = features.apply_enriched_state(spark, odd_dir, out)
    waiting = clean_records(tables.churn_records(spark, odd_dir)).where("churn IS NULL")
    assert later.count() == waiting.count() > 0
    assert later.where(f"features IS NULL OR size(features) != {len(load_state(spark, out).features())}").count() == 0


# -- full-batch training -----------------------------------------------------------------------
def test_full_batch_training_equals_a_numpy_loop(spark, small_dir, clean):
    model = scoring.saved_model(spark, small_dir, training.GRADIENT_MODEL)
    rows = apply_state(clean, model.state, keep=["churn"]).toPandas()
    x, y = rows[model.state.features()].to_numpy(float), rows["churn"].to_numpy(float)
    net, want = model.network.copy(), []
    for _ in range(3):
        before = cross_entropy(y, forward(net, x)).mean()
        net = net.with_flat(net.flat() - 0.01 * gradient_sums(net, x, y) / len(y))
        p = forward(net, x)
        want.append((before, cross_entropy(y, p).mean(), 100 * ((p > 0.5) == (y == 1)).mean()))
    curves = training.learning_curves(spark, small_dir, epochs=3).orderBy("epoch").collect()
    assert np.allclose([tuple(r)[1:] for r in curves], want, atol=1e-9)
    trained = {(r["tensor"], r["idx"]): r["value"] for r in training.train_full_batch(spark, small_dir, epochs=3).collect()}
    assert trained == pytest.approx({(t, i): v for t, i, v in net.parameter_rows()}, abs=1e-9)


def test_he_start_has_the_right_spread_and_zero_biases():
    net = he_initialised([200, 300, 1], 7)
    assert net.weights[0].std() == pytest.approx(math.sqrt(2 / 200), rel=0.02) and abs(net.weights[0].mean()) < 0.002
    assert net.weights[1].std() == pytest.approx(math.sqrt(2 / 300), rel=0.2)
    assert all((b == 0).all() for b in net.biases)


def test_lanes_are_the_mean_of_separate_descents():
    rng = np.random.default_rng(3)
    x, y, order = rng.random((103, 2)), (rng.random(103) > 0.6).astype(float), rng.permutation(103)
    net = he_initialised([2, 3, 1], 1)
    parts = [(len(order[lane::4]), sgd_epoch(net, x, y, order[lane::4], 8, 0.1).flat()) for lane in range(4)]
    assert np.allclose(sgd_epoch(net, x, y, order, 8, 0.1, lanes=4).flat(), sum(n * flat for n, flat in parts) / 103, atol=1e-12)


# -- models ------------------------------------------------------------------------------------
def test_compared_models_are_measured_on_all_held_out_rows(spark, small_dir):
    out = fresh("compare-")
    got = training.compare_models(spark, small_dir, preset_ids=(1, 7), epochs=3, output_dir=out).collect()
    assert [r["preset_id"] for r in got] == [1, 7] and all(r["stop_epoch"] == 3 and math.isfinite(r["test_log_loss"]) for r in got)
    last = {r["model"]: r for r in spark.read.parquet(f"{out}/history").where("epoch = 3").collect()}
    for r in got:
        assert r["test_log_loss"] == pytest.approx(last[str(r["preset_id"])]["val_loss"], rel=1e-6)
        assert r["test_accuracy_pct"] == pytest.approx(last[str(r["preset_id"])]["val_accuracy_pct"])


def test_an_experiment_writes_its_reports(spark, small_dir):
    out = fresh("experiment-")
    curves = training.experiment_run(spark, small_dir, epochs=2, output_dir=out)
    assert curves.count() == 2 and curves.where("val_loss IS NULL").count() == 0
    cells = {r["cell"]: r["n"] for r in spark.read.parquet(f"{out}/confusion_matrix").collect()}
    assert set(cells) == {"tn", "fp", "fn", "tp"} and sum(cells.values()) > 0
    assert spark.read.parquet(f"{out}/profile").count() > 0 and spark.read.parquet(f"{out}/outliers").count() > 0


def test_written_predictions_equal_the_scores(spark, small_dir):
    back = scoring.prediction_sink(spark, small_dir)
    scores = scoring.score_current(spark, small_dir)
    text = lambda df: df.select([F.col(c).cast("string") for c in back.columns])
    assert back.count() == scores.count() > 0 and text(back).exceptAll(text(scores)).count() == 0


def test_the_best_candidate_is_promoted(spark, small_dir, clean):
    out = fresh("promote-")
    got = training.promote_model(spark, small_dir, epochs=4, output_dir=out).collect()
    tested = clean.where("snapshot_month >= '2025-08-01'").count()
    assert len(got) == len(scoring.valid_models(spark, small_dir)) + 1 and {r["n_rows"] for r in got} == {tested}
    assert [r["model_id"] for r in got if r["promoted"]] == [min(got, key=lambda r: (r["log_loss"], r["model_id"]))["model_id"]]
    challenger = scoring.saved_model(spark, small_dir, f"{out}/model")
    assert challenger.model_id == max(r["model_id"] for r in got)


def test_every_record_is_scored_by_a_model_that_never_saw_its_subscriber(spark, small_dir, clean):
    out = fresh("folds-")
    got = training.cross_validate(spark, small_dir, epochs=8, output_dir=out)
    text = lambda df: df.select("record_id", "churn")
    assert got.count() == clean.count() and text(got).exceptAll(text(clean)).count() == 0
    owner = got.join(clean.select("record_id", "subscriber_id"), "record_id")
    assert owner.groupBy("subscriber_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    report = {r["fold"]: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert set(report) == {1, 2, 3, 4, 5} and sum(r["n_rows"] for r in report.values()) == clean.count()
    # The second fold's model, state included, is what the other folds' records alone give.
    model = scoring.saved_model(spark, small_dir, f"{out}/fold-2")
    others = clean.join(got.where("fold != 2").select("record_id"), "record_id", "left_semi")
    train = training.source_split(others).where("split = 'train'")
    low, high = train.agg(F.min("age"), F.max("age")).first()
    assert model.state.scale["age"] == pytest.approx((low, high - low))
    again = scoring.score_raw(clean, model.network, model.state).select("record_id", F.col("churn_probability").alias("p"))
    apart = got.where("fold = 2").join(again, "record_id").where("abs(churn_probability - p) > 1e-12 OR p IS NULL")
    assert apart.count() == 0


def test_few_groups_fill_every_fold(spark):
    rows = spark.range(60).selectExpr("id", "id % 6 AS owner")
    dealt = deal_groups(rows, "owner", 5, seed=42)
    assert {r["fold"] for r in dealt.collect()} == {1, 2, 3, 4, 5}
    assert dealt.groupBy("owner").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    assert deal_groups(rows.where("id < 0"), "owner", 5, seed=42).count() == 0


def test_live_performance_counts_each_first_version_for_the_newest_model(spark, odd_dir):
    got = {r["model_id"]: r["n_rows"] for r in scoring.live_performance(spark, odd_dir).collect()}
    valid = {m.model_id for m in scoring.valid_models(spark, odd_dir)}
    saved = sorted((r["saved_at"], r["model_id"]) for r in tables.model_configs(spark, odd_dir).collect() if r["model_id"] in valid)
    records = tables.churn_records(spark, odd_dir)
    known = {r["record_id"] for r in merge_late_labels(current_records(records), tables.churn_outcomes(spark, odd_dir)).where("churn IS NOT NULL").collect()}
    first: dict = {}
    for r in records.select("record_id", "loaded_at", F.size(scoring.validation_rules(records.columns)).alias("broken")).collect():
        if r["record_id"] not in first or r["loaded_at"] < first[r["record_id"]][0]:
            first[r["record_id"]] = (r["loaded_at"], r["broken"])
    want: dict = {}
    for record, (loaded, broken) in first.items():
        before = [m for at, m in saved if at <= loaded]
        if before and not broken and record in known:
            want[before[-1]] = want.get(before[-1], 0) + 1
    assert got == want and want


def test_reasons_are_the_inputs_whose_mean_lowers_the_score_most(spark, small_dir):
    got = {r["subscriber_id"]: r for r in scoring.churn_reasons(spark, small_dir).collect()}
    model = scoring.saved_model(spark, small_dir)
    names = model.state.features()
    rows = apply_state(scoring._newest_clean(spark, small_dir), model.state, keep=["subscriber_id"]).toPandas()
    x = rows[names].to_numpy(float)
    base, without = forward(model.network, x), []
    for i in range(len(names)):
        changed = x.copy()
        changed[:, i] = x[:, i].mean()
        without.append(forward(model.network, changed))
    without = np.stack(without, axis=1)
    assert len(got) == len(rows)
    for subscriber, p, others in zip(rows["subscriber_id"], base, without):
        r = got[subscriber]
        assert (r["churn_probability"], r["probability_without"]) == pytest.approx((p, others.min()), abs=1e-12)
        assert r["reason"] == names[int(np.flatnonzero(others <= others.min() + 1e-9)[0])]
