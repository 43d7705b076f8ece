"""Training jobs, model persistence and model inspection."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.columns import value_or_null
from churnkit.functions.network import Network, he_initialised
from churnkit.operators import metrics as M
from churnkit.operators import models as MD
from churnkit.operators import outliers, profile
from churnkit.operators import training as TR
from churnkit.operators.dedup import drop_duplicates
from churnkit.operators.features import FeatureState, apply_state, assemble, fit_state, state_table
from churnkit.operators.records import clean_records, current_records, labelled, merge_late_labels, validation_rules
from churnkit.operators.scoring import predicted_class, probability_column, score_raw, score_together
from churnkit.operators.split import deal_groups, exact_split
from churnkit.plans.exports import read_csv_folder
from churnkit.plans.scoring import predictions, saved_model, score_with_models, store_predictions, valid_models
from churnkit.plans.splits import RECORD_CSV, SEED, experiment_split_of, holdout, staged_split, store_holdout
from churnkit.sources import tables
from churnkit.sources.workspace import fresh_dir, materialize

log = logging.getLogger(__name__)

GRADIENT_MODEL = 7004
STAGED_PRESET = 8
EXPERIMENT_PRESET = 7
FULL_BATCH_EPOCHS = 20
FULL_BATCH_RATE = 0.01


# -- model inspection ---------------------------------------------------------------
def validate_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model's problems (non-finite, length, shape, config) and a validity flag."""
    return MD.validate_models(
        tables.model_weights(spark, tables_dir), tables.model_configs(spark, tables_dir), tables.model_presets(spark, tables_dir)
    )


def model_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MD.model_shape(tables.model_weights(spark, tables_dir), tables.model_presets(spark, tables_dir), tables.model_configs(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the model checks, used by the tests: per-tensor flags,
# layers paired as w_k / b_k with the previous layer's width, then the four problems.
VALIDATE_MODELS_SQL = r"""
WITH t AS (
  SELECT model_id, substr(tensor, 1, 1) AS kind, TRY_CAST(nullif(regexp_extract(tensor, '^[wb](\d+)$', 1), '') AS INTEGER) AS k,
         rows, cols, coalesce(list_bool_or(list_transform(values, lambda v: isnan(v) OR isinf(v))), false) AS nonfinite,
         len(values) != rows * cols AS badlen
  FROM model_weights),
w AS (SELECT model_id, k, rows AS w_rows, cols AS w_cols FROM t WHERE kind = 'w'),
b AS (SELECT model_id, k, rows AS b_rows, cols AS b_cols FROM t WHERE kind = 'b'),
prev AS (SELECT model_id, k + 1 AS k, w_cols AS prev_cols FROM w),
layers AS (SELECT * FROM w FULL JOIN b USING (model_id, k) LEFT JOIN prev USING (model_id, k)),
ls AS (
  SELECT model_id, max(k) AS max_k, count(w_rows) AS n_w, count(b_rows) AS n_b,
         count_if(w_rows IS NULL OR b_rows IS NULL OR b_rows != 1 OR b_cols != w_cols
                  OR (prev_cols IS NOT NULL AND prev_cols != w_rows)) AS bad_layers,
         arg_max(w_cols, k) AS last_cols, max(CASE WHEN k = 1 THEN w_rows END) AS w1_rows
  FROM layers GROUP BY model_id),
fl AS (SELECT model_id, max(CAST(nonfinite AS INTEGER)) AS nf, max(CAST(badlen AS INTEGER)) AS bl FROM t GROUP BY model_id),
cfg AS (
  SELECT c.model_id,
         CASE WHEN json_type(c.config_json, '$.scale_params') = 'OBJECT' THEN len(json_keys(c.config_json, '$.scale_params')) END AS n_scale,
         len(p.hidden) AS n_hidden
  FROM model_configs c LEFT JOIN model_presets p USING (preset_id)),
ids AS (SELECT model_id FROM model_configs UNION SELECT model_id FROM model_weights),
j AS (
  SELECT ids.model_id,
         coalesce(cfg.n_scale IS NULL OR ls.w1_rows != cfg.n_scale, true) AS config_bad,
         coalesce(fl.bl = 1, false) AS length_bad,
         coalesce(fl.nf = 1, false) AS nonfinite_bad,
         coalesce(ls.max_k IS NULL OR ls.bad_layers > 0 OR ls.last_cols != 1 OR ls.n_w != ls.max_k OR ls.n_b != ls.max_k
                  OR (cfg.n_hidden IS NOT NULL AND ls.n_w != cfg.n_hidden + 1), true) AS shape_bad
  FROM ids LEFT JOIN fl USING (model_id) LEFT JOIN ls USING (model_id) LEFT JOIN cfg USING (model_id)),
pr AS (
  SELECT model_id, list_filter([CASE WHEN config_bad THEN 'config_mismatch' END, CASE WHEN length_bad THEN 'length_mismatch' END,
                                CASE WHEN nonfinite_bad THEN 'non_finite' END, CASE WHEN shape_bad THEN 'shape_mismatch' END],
                               lambda x: x IS NOT NULL) AS problems
  FROM j)
SELECT model_id, len(problems) = 0 AS valid, problems FROM pr
"""


def load_model_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MD.load_model_config(tables.model_configs(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the flattened configs, used by the tests: every
# scale_params key in written order, matched to the first cat_params col_category name.
LOAD_MODEL_CONFIG_SQL = """
WITH c AS (SELECT model_id, config_json AS j FROM model_configs),
e AS (SELECT model_id, j, unnest(json_keys(j, '$.scale_params')) AS feature FROM c),
cp AS (SELECT model_id, ci, json_extract(j, '$.cat_params[' || ci || ']') AS p
       FROM (SELECT model_id, j, unnest(range(CAST(coalesce(json_array_length(j, '$.cat_params'), 0) AS BIGINT))) AS ci FROM c)),
ind AS (SELECT model_id, ci, vi, json_extract_string(p, '$.col') AS col,
               CAST(json_extract(p, '$.categories[' || vi || ']') AS BIGINT) AS cat
        FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(p, '$.categories'), 0) AS BIGINT))) AS vi FROM cp)),
m AS (SELECT e.model_id, e.feature, i.col, i.cat,
             row_number() OVER (PARTITION BY e.model_id, e.feature ORDER BY i.ci, i.vi) AS rn
      FROM e JOIN ind i ON i.model_id = e.model_id AND i.col || '_' || CAST(i.cat AS VARCHAR) = e.feature)
SELECT e.model_id, e.feature,
       CAST(coalesce(list_position(CASE WHEN json_type(j, '$.feature_order') = 'ARRAY'
                                        THEN json_extract_string(j, '$.feature_order[*]')
                                        ELSE json_keys(j, '$.scale_params') END, e.feature), 0) - 1 AS INTEGER) AS position,
       CAST(json_extract(json_extract(j, '$.scale_params'), '$."' || e.feature || '"[0]') AS DOUBLE) AS min_value,
       CAST(json_extract(json_extract(j, '$.scale_params'), '$."' || e.feature || '"[1]') AS DOUBLE) AS value_range,
       coalesce(m.col, e.feature) AS source_column,
       m.cat AS category,
       coalesce(list_contains(json_extract_string(j, '$.cols_log[*]'), coalesce(m.col, e.feature)), false) AS is_log,
       coalesce(CAST(json_extract(j, '$.negative_slope') AS DOUBLE), 0.01) AS negative_slope
FROM e LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (model_id, feature)
"""


def lr_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset and one-based epoch: learning rate after step decay, and the leaky slope."""
    p = tables.model_presets(spark, tables_dir)
    e = p.select("*", F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
    eff = F.when(F.col("decay") == "before", F.col("epoch")).otherwise(F.col("epoch") - 1)
    step = (F.floor(eff / 100) * 100 - 1).cast("double")
    rate = F.when((F.col("decay") == "none") | (eff < 100), F.col("learning_rate")).otherwise(
        F.col("learning_rate") * F.pow(F.lit(0.95), step / 10)
    )
    slope = F.when(F.col("activation") == "relu", F.lit(None).cast("double")).when(
        F.col("tie_slope_to_rate"), rate
    ).otherwise(F.col("negative_slope"))
    return e.select("preset_id", F.col("epoch").cast("int").alias("epoch"), rate.alias("learning_rate"), slope.alias("leaky_slope"))


# Reference SQL (DuckDB dialect) for the schedule, used by the tests.
LR_SCHEDULE_SQL = """
WITH e AS (SELECT *, unnest(range(1, epochs + 1)) AS epoch FROM model_presets),
r AS (SELECT preset_id, epoch, activation, tie_slope_to_rate, negative_slope,
             CASE WHEN decay = 'none' OR (CASE WHEN decay = 'before' THEN epoch ELSE epoch - 1 END) < 100 THEN learning_rate
                  ELSE learning_rate * pow(0.95, (((CASE WHEN decay = 'before' THEN epoch ELSE epoch - 1 END) // 100) * 100 - 1) / 10.0)
             END AS learning_rate
      FROM e)
SELECT preset_id, CAST(epoch AS INTEGER) AS epoch, learning_rate,
       CASE WHEN activation = 'relu' THEN NULL WHEN tie_slope_to_rate THEN learning_rate ELSE negative_slope END AS leaky_slope
FROM r
"""

# Reference SQL (DuckDB dialect) for the shape of every saved network, used by the tests.
MODEL_SHAPE_SQL = """
WITH w AS (SELECT model_id, tensor, rows, cols, len(values) AS n, CAST(substr(tensor, 2) AS INTEGER) AS k FROM model_weights),
m AS (SELECT model_id,
             CAST(count(*) FILTER (WHERE tensor LIKE 'w%') AS INTEGER) AS n_layers,
             CAST(sum(n) AS BIGINT) AS n_parameters,
             list_concat([min(rows) FILTER (WHERE tensor = 'w1')], list(cols ORDER BY k) FILTER (WHERE tensor LIKE 'w%')) AS layer_widths
      FROM w GROUP BY model_id)
SELECT m.model_id, m.n_layers, CAST(m.layer_widths AS INTEGER[]) AS layer_widths, m.n_parameters, p.activation
FROM m LEFT JOIN model_configs c ON m.model_id = c.model_id LEFT JOIN model_presets p ON c.preset_id = p.preset_id
"""


# -- model persistence ----------------------------------------------------------------
def save_model(spark: SparkSession, path: str, model_id: int, preset_id: int, net: Network, state: FeatureState, history: DataFrame | None = None, extra: dict | None = None) -> None:
    """Write a model as tables: weights, config, preprocessing state, one-row metadata, history."""
    saved_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(model_id, name, int(t.shape[0]), int(t.shape[1]), [float(v) for v in t.ravel()]) for name, t in net.tensors()]
    spark.createDataFrame(rows, "model_id bigint, tensor string, rows int, cols int, values array<double>").write.parquet(f"{path}/weights")
    state.negative_slope = float(net.slope)
    spark.createDataFrame([(model_id, preset_id, saved_at, state.to_config_json())], "model_id bigint, preset_id bigint, saved_at timestamp, config_json string").write.parquet(f"{path}/configs")
    state_table(spark, state).withColumn("model_id", F.lit(model_id).cast("bigint")).write.parquet(f"{path}/state")
    meta = {"model_id": model_id, "preset_id": preset_id, "activation": net.activation, "negative_slope": float(net.slope), "n_parameters": net.n_parameters}
    meta.update(extra or {})
    spark.createDataFrame(
        [(model_id, preset_id, net.activation, float(net.slope), net.n_parameters, saved_at, str(meta))],
        "model_id bigint, preset_id bigint, activation string, negative_slope double, n_parameters bigint, saved_at timestamp, note string",
    ).write.parquet(f"{path}/metadata")
    if history is not None:
        history.write.parquet(f"{path}/history")


def model_roundtrip(spark: SparkSession, tables_dir: str, model_id: int = 7007) -> DataFrame:
    """Save a model's tensors and preprocessing state as tables in a fresh folder, reload, return parameters."""
    model = saved_model(spark, tables_dir, model_id)
    path = fresh_dir(spark, "model-roundtrip")
    save_model(spark, path, model_id, model.preset_id, model.network, model.state)
    back = MD.load_model_folder(spark, path)
    if not np.allclose(back.network.flat(), model.network.flat(), rtol=0, atol=0):
        raise ValueError("reloaded parameters differ from the saved ones")
    reloaded = spark.read.parquet(f"{path}/weights").filter(F.col("model_id") == model_id)
    return MD.flat_parameters(reloaded).select("tensor", "idx", "value")


# -- features for training ----------------------------------------------------------------
def prepare_split(split_df: DataFrame, train_name: str = "train") -> tuple[DataFrame, FeatureState]:
    """Fit the state on ``train_name`` rows only, and scale every row with it.

    The split is written to the checkpoint folder first, so the fitting passes
    and the scaling read it instead of recomputing the split's lineage.
    """
    split_df = materialize(split_df, split_df.sparkSession, "split")
    state = fit_state(split_df.filter(F.col("split") == train_name))
    return apply_state(split_df, state, keep=[S.RECORD_KEY, S.LABEL, "split"]), state


def prepare_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Staged split of labelled clean records; state fitted on train rows; features for every split.

    The fitted state is saved next to the features.
    """
    clean = labelled(clean_records(tables.churn_records(spark, tables_dir)))
    feats, state = prepare_split(staged_split(clean))
    out = output_dir or fresh_dir(spark, "prepared-features")
    state_table(spark, state).write.parquet(f"{out}/state")
    feats.select(S.RECORD_KEY, S.LABEL, "split", assemble(state.features())).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


@dataclass
class TrainingTable:
    """Cached train rows in shards, cached validation rows, and the names of the feature columns."""

    train: DataFrame
    held: DataFrame
    features: list[str]

    def fit(self, spark: SparkSession, runs: list[TR.ModelRun], out: str, stop_after: int | None = None, resume: bool = False) -> None:
        """Train all ``runs`` in the same jobs, with checkpoints under ``out``."""
        trainer = TR.Trainer(spark, self.train, self.features, S.LABEL, S.RECORD_KEY, runs, checkpoint=f"{out}/checkpoints", held=self.held)
        if resume:
            trainer.restore_latest()
        trainer.fit(stop_after=stop_after)
        self.train.unpersist()
        self.held.unpersist()


def training_table(spark: SparkSession, feats: DataFrame, state: FeatureState, val_name: str, seed: int, fit_rows: int | None = None) -> TrainingTable:
    """All rows of the splits ``train`` and ``val_name``, in partitions of a bounded size.

    A caller may ask for a sample of about ``fit_rows`` train rows.
    """
    names = [f"f{i}" for i in range(len(state.features()))]
    rows = feats.filter(F.col("split").isin("train", val_name)).select(
        "split", S.RECORD_KEY, F.col(S.LABEL).cast("double").alias(S.LABEL), *[F.col(f).alias(n) for f, n in zip(state.features(), names)]
    )
    rows = materialize(rows, spark, "training-rows")
    train, held = (rows.filter(c).drop("split") for c in (F.col("split") == "train", F.col("split") == val_name))
    n_train, n_held = train.count(), held.count()
    if fit_rows is not None:
        train, n_train = TR.fit_sample(train, S.RECORD_KEY, n_train, fit_rows, seed), min(n_train, fit_rows)
    return TrainingTable(TR.sharded(train, S.RECORD_KEY, TR.shard_count(n_train), seed), TR.spread(held, S.RECORD_KEY, TR.shard_count(n_held)), names)


def run_for_preset(preset: MD.Preset, width: int, name: str | None = None, epochs: int | None = None) -> TR.ModelRun:
    widths = [width] + list(preset.hidden) + [1]
    slope = preset.learning_rate if preset.tie_slope_to_rate else preset.negative_slope
    net = he_initialised(widths, preset.seed, preset.activation, slope)
    return TR.ModelRun(
        name=name or str(preset.preset_id),
        net=net,
        batch_size=preset.batch_size,
        learning_rate=preset.learning_rate,
        decay=preset.decay,
        epochs=epochs or preset.epochs,
        patience=preset.patience,
        target_loss=preset.target_loss,
        tie_slope_to_rate=preset.tie_slope_to_rate,
        negative_slope=preset.negative_slope,
        seed=preset.seed,
    )


def _presets(spark, tables_dir) -> dict[int, MD.Preset]:
    return MD.load_presets(tables.model_presets(spark, tables_dir))


def _final_network(run: TR.ModelRun) -> Network:
    net = (run.final or run.net).copy()
    net.slope = run.slope(run.stop_epoch or run.epochs)
    return net


# -- staged training --------------------------------------------------------------------
def staged_training_split(current: DataFrame, seed: int = SEED, val_fraction: float = 0.176) -> tuple[DataFrame, DataFrame]:
    """(split rows of the clean train source with train/val, holdout test rows).

    The holdout is cut from all labelled current records; the training source
    keeps its clean rows, de-duplicated on the 14 data columns, and a per-class
    validation share is drawn from it.
    """
    held = holdout(labelled(current), rest="train_source")
    test = held.filter(F.col("split") == "test").drop("split")
    return source_split(held.filter(F.col("split") == "train_source").drop("split"), seed, val_fraction), test


def source_split(source: DataFrame, seed: int = SEED, val_fraction: float = 0.176) -> DataFrame:
    """The clean, de-duplicated rows of a training source, a share of each class marked for validation."""
    source = source.filter(F.size(validation_rules(source.columns)) == 0)
    source = drop_duplicates(source, S.DATA_COLUMNS, [S.RECORD_KEY]).drop("age_group")
    return exact_split(source, S.LABEL, S.RECORD_KEY, val_fraction, seed, "val", "val", "train")


def _train_staged(spark: SparkSession, current: DataFrame, tables_dir: str, out: str, model_id: int, stop_after: int | None = None, resume: bool = False) -> tuple[TR.ModelRun, FeatureState, DataFrame]:
    preset = _presets(spark, tables_dir)[STAGED_PRESET]
    split, test = staged_training_split(current, preset.seed, preset.val_fraction or 0.176)
    run, state = _fit_preset(spark, preset, split, out, None, stop_after, resume)
    return run, state, test


def _fit_preset(spark: SparkSession, preset: MD.Preset, split: DataFrame, out: str, epochs: int | None = None, stop_after: int | None = None, resume: bool = False) -> tuple[TR.ModelRun, FeatureState]:
    """Prepare the features of a train/val split and train ``preset`` on them; checkpoints go under ``out``."""
    feats, state = prepare_split(split)
    data = training_table(spark, feats, state, "val", preset.seed)
    run = run_for_preset(preset, len(data.features), epochs=epochs)
    data.fit(spark, [run], out, stop_after, resume)
    return run, state


def _save_and_report(spark, out, model_id, run, state, test) -> DataFrame:
    net = _final_network(run)
    hist = TR.history_frame(spark, [run])
    save_model(spark, out, model_id, STAGED_PRESET, net, state, hist, {"stop_epoch": run.stop_epoch})
    acc = M.accuracy(score_raw(test, net, state)).first()
    log.info("model %s stopped at epoch %s; holdout accuracy %s%% over %s rows", model_id, run.stop_epoch, acc["accuracy_pct"], acc["n_rows"])
    return TR.parameters_frame(spark, net)


def train_staged_model(spark: SparkSession, tables_dir: str, model_id: int = 9001, output_dir: str | None = None) -> DataFrame:
    """Train the staged 12-32-16-8-1 network on the clean training source and save it.

    Writes weights, preprocessing state, config, per-epoch history and metadata
    under ``output_dir``; returns one row per parameter.
    """
    out = output_dir or fresh_dir(spark, "staged-model")
    cur = current_records(tables.churn_records(spark, tables_dir))
    run, state, test = _train_staged(spark, cur, tables_dir, out, model_id)
    return _save_and_report(spark, out, model_id, run, state, test)


def train_resume(spark: SparkSession, tables_dir: str, model_id: int = 9002, stopped_at: int = 25, output_dir: str | None = None) -> DataFrame:
    """A staged run interrupted after ``stopped_at`` epochs, restarted from its last checkpoint and finished.

    Shuffles are keyed by (seed, epoch, shard) and the stopping state is part of
    the checkpoint, so the resumed run ends exactly where an uninterrupted one would.
    """
    out = output_dir or fresh_dir(spark, "resumed-model")
    cur = current_records(tables.churn_records(spark, tables_dir))
    _train_staged(spark, cur, tables_dir, out, model_id, stop_after=stopped_at)
    run, state, test = _train_staged(spark, cur, tables_dir, out, model_id, resume=True)
    return _save_and_report(spark, out, model_id, run, state, test)


def retrain_with_late_labels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fill labels from late decisions, retrain the staged model, and save it under a new model id."""
    cur = current_records(tables.churn_records(spark, tables_dir))
    merged = merge_late_labels(cur, tables.churn_outcomes(spark, tables_dir)).drop("label_source", "decided_at")
    new_id = int(tables.model_weights(spark, tables_dir).agg(F.max("model_id")).first()[0]) + 1
    out = output_dir or fresh_dir(spark, f"model-{new_id}")
    run, state, test = _train_staged(spark, merged, tables_dir, out, new_id)
    params = _save_and_report(spark, out, new_id, run, state, test)
    return params.select(F.lit(new_id).cast("bigint").alias("model_id"), "*")


def train_and_deploy(spark: SparkSession, tables_dir: str, model_id: int = 9003, epochs: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Isolate a test set, train on the rest, save the model, then reload it and score the isolated records.

    Training reads only the written training source; scoring reads only the saved
    model and the written test set, as a deployment would. Under ``output_dir``:
    ``holdout`` (both sides, headed CSV), ``model``, and ``inference`` (the
    predictions, and their row count and accuracy).
    """
    out = output_dir or fresh_dir(spark, "deployment")
    preset = _presets(spark, tables_dir)[STAGED_PRESET]
    held = store_holdout(labelled(current_records(tables.churn_records(spark, tables_dir))), f"{out}/holdout")
    split = source_split(held.where("split = 'train_source'").drop("split"), preset.seed, preset.val_fraction or 0.176)
    run, state = _fit_preset(spark, preset, split, out, epochs)
    save_model(spark, f"{out}/model", model_id, STAGED_PRESET, _final_network(run), state, TR.history_frame(spark, [run]), {"stop_epoch": run.stop_epoch})
    model = saved_model(spark, tables_dir, f"{out}/model")
    scored = store_predictions(predictions(held.where("split = 'test'"), model), f"{out}/inference")
    return scored.select(S.RECORD_KEY, S.LABEL, "churn_probability", "predicted_churn")


def train_csv_folder(spark: SparkSession, folder: str, preset: MD.Preset, model_id: int = 9005, epochs: int | None = None, output_dir: str | None = None) -> DataFrame:
    """From a folder of CSV files to a tested model: isolate a test set, train on the rest, save, reload, and score the test set.

    Under ``output_dir``: ``rejected`` (lines that don't parse), ``holdout`` (both
    sides, headed CSV), ``model``, and ``inference`` (predictions, and their row count and
    accuracy). The model learns only from the written training source.
    """
    out = output_dir or fresh_dir(spark, "csv-model")
    rows = labelled(read_csv_folder(spark, folder, out)).withColumn(S.RECORD_KEY, F.monotonically_increasing_id())
    held = store_holdout(materialize(rows, spark, "numbered-rows"), f"{out}/holdout")
    split = source_split(held.where("split = 'train_source'").drop("split"), preset.seed, preset.val_fraction or 0.176)
    run, state = _fit_preset(spark, preset, split, out, epochs)
    save_model(spark, f"{out}/model", model_id, preset.preset_id, _final_network(run), state, TR.history_frame(spark, [run]), {"stop_epoch": run.stop_epoch})
    model = MD.load_model_folder(spark, f"{out}/model")
    columns = [value_or_null(c).alias(c) if c in S.DOUBLE_DATA_COLUMNS else F.col(c) for c in S.DATA_COLUMNS if c != "age_group"]
    scored = score_raw(held.where("split = 'test'"), model.network, model.state).select(*columns, "churn_probability", "predicted_churn")
    scored.write.options(**RECORD_CSV).csv(f"{out}/inference/predictions")
    back = spark.read.options(**RECORD_CSV).schema(scored.schema).csv(f"{out}/inference/predictions")
    M.accuracy(back).write.options(**RECORD_CSV).csv(f"{out}/inference/report")
    return back


def promote_model(spark: SparkSession, tables_dir: str, first_test_month: str = "2025-08-01", epochs: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Train a challenger on earlier months, and compare it with every valid saved model on the later ones.

    The one with the lowest log loss is promoted. Under ``output_dir``: ``model`` (the
    challenger) and ``promoted`` (the table returned, for later scoring jobs).
    """
    out = output_dir or fresh_dir(spark, "promotion")
    preset = _presets(spark, tables_dir)[STAGED_PRESET]
    clean = materialize(labelled(clean_records(tables.churn_records(spark, tables_dir))), spark, "labelled-records")
    later = F.col("snapshot_month") >= F.lit(first_test_month).cast("date")
    run, state = _fit_preset(spark, preset, source_split(clean.where(~later), preset.seed, preset.val_fraction or 0.176), out, epochs)
    new_id = int(tables.model_configs(spark, tables_dir).agg(F.max("model_id")).first()[0]) + 1
    net = _final_network(run)
    save_model(spark, f"{out}/model", new_id, STAGED_PRESET, net, state, TR.history_frame(spark, [run]), {"first_test_month": first_test_month})
    candidates = [*valid_models(spark, tables_dir), MD.SavedModel(new_id, net, state, STAGED_PRESET)]
    results = M.evaluation(score_with_models(clean.where(later), candidates, [S.LABEL]), ["model_id"])
    results = materialize(results.select("model_id", "n_rows", "accuracy_pct", "log_loss"), spark, "candidates")
    best = results.agg(F.min(F.struct("log_loss", "model_id"))["model_id"].alias("best"))
    results.crossJoin(best).select("model_id", "n_rows", "accuracy_pct", "log_loss", (F.col("model_id") == F.col("best")).alias("promoted")).write.parquet(f"{out}/promoted")
    return spark.read.parquet(f"{out}/promoted")


def backtest_months(
    spark: SparkSession, tables_dir: str, last_month: str = "2025-04-01", model_id: int = 9004, epochs: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Train on the snapshot months up to ``last_month`` and measure how well each later month is predicted.

    The model and its history are saved under ``output_dir``.
    """
    out = output_dir or fresh_dir(spark, "backtest")
    preset = _presets(spark, tables_dir)[STAGED_PRESET]
    clean = materialize(labelled(clean_records(tables.churn_records(spark, tables_dir))), spark, "labelled-records")
    known = F.col("snapshot_month") <= F.lit(last_month).cast("date")
    run, state = _fit_preset(spark, preset, source_split(clean.where(known), preset.seed, preset.val_fraction or 0.176), out, epochs)
    net = _final_network(run)
    save_model(spark, out, model_id, STAGED_PRESET, net, state, TR.history_frame(spark, [run]), {"last_month": last_month})
    months = M.evaluation(score_raw(clean.where(~known), net, state), ["snapshot_month"])
    larger = F.greatest(F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp"))
    return months.select("snapshot_month", "n_rows", (F.lit(100.0) * larger / F.col("n_rows")).alias("majority_pct"), "accuracy_pct", "log_loss")


def cross_validate(
    spark: SparkSession, tables_dir: str, folds: int = 5, epochs: int | None = None, output_dir: str | None = None, parallelism: int = 5
) -> DataFrame:
    """Score every labelled record with a network that learned from other subscribers only.

    Subscribers are dealt into folds; for each fold a network and its preprocessing
    state are fitted on the other folds, ``parallelism`` of them at a time. Under
    ``output_dir``: ``fold-<k>`` (each model with its history), ``predictions`` (the table
    returned) and ``report`` (rows, accuracy and log loss per fold).
    """
    out = output_dir or fresh_dir(spark, "cross-validation")
    preset = _presets(spark, tables_dir)[STAGED_PRESET]
    clean = labelled(clean_records(tables.churn_records(spark, tables_dir)))
    dealt = materialize(deal_groups(clean, "subscriber_id", folds, preset.seed), spark, "dealt-records")
    used = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())

    def score_fold(fold: int) -> DataFrame:
        others = dealt.where(F.col("fold") != fold).drop("fold")
        run, state = _fit_preset(spark, preset, source_split(others, preset.seed, preset.val_fraction or 0.176), f"{out}/fold-{fold}", epochs)
        net = _final_network(run)
        save_model(spark, f"{out}/fold-{fold}", fold, preset.preset_id, net, state, TR.history_frame(spark, [run]), {"held_out_fold": fold})
        return score_raw(dealt.where(F.col("fold") == fold), net, state)

    with ThreadPoolExecutor(parallelism) as pool:
        scored = list(pool.map(inheritable_thread_target(spark)(score_fold), used))
    columns = [S.RECORD_KEY, "fold", S.LABEL, "churn_probability", "predicted_churn"]
    reduce(DataFrame.unionByName, [s.select(*columns) for s in scored]).write.parquet(f"{out}/predictions")
    predicted = spark.read.parquet(f"{out}/predictions")
    M.evaluation(predicted, ["fold"]).select("fold", "n_rows", "accuracy_pct", "log_loss").write.parquet(f"{out}/report")
    return predicted


def train_minibatch(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """Preset 8 trained by shuffled mini-batch descent on prepare_features' train rows, stopping on val."""
    preset = _presets(spark, tables_dir)[STAGED_PRESET]
    clean = labelled(clean_records(tables.churn_records(spark, tables_dir)))
    feats, state = prepare_split(staged_split(clean, preset.seed))
    data = training_table(spark, feats, state, "val", preset.seed)
    run = run_for_preset(preset, len(data.features), epochs=epochs)
    out = fresh_dir(spark, "minibatch-run")
    data.fit(spark, [run], out)
    TR.history_frame(spark, [run]).write.parquet(f"{out}/history")
    return TR.parameters_frame(spark, _final_network(run))


# -- full-batch from a saved model ---------------------------------------------------------
def _gradient_rows(spark, tables_dir, model_id) -> tuple[DataFrame, MD.SavedModel, list[str]]:
    model = saved_model(spark, tables_dir, model_id)
    clean = labelled(clean_records(tables.churn_records(spark, tables_dir)))
    feats = apply_state(clean, model.state, keep=[S.LABEL])
    names = [f"f{i}" for i in range(len(model.state.features()))]
    rows = feats.select(F.col(S.LABEL).cast("double").alias(S.LABEL), *[F.col(f).alias(n) for f, n in zip(model.state.features(), names)])
    return rows, model, names


def _parameter_names(net: Network) -> list[tuple[str, int]]:
    return [(name, i) for name, t in net.tensors() for i in range(t.size)]


def mlp_gradient(spark: SparkSession, tables_dir: str, model_id: int = GRADIENT_MODEL) -> DataFrame:
    """Mean cross-entropy gradient of every parameter of a saved network over labelled clean records."""
    rows, model, names = _gradient_rows(spark, tables_dir, model_id)
    grad, _, _, _ = TR.gradient_job(TR.packed_rows(rows, names, S.LABEL), model.network)
    ids = _parameter_names(model.network)
    return spark.createDataFrame([(t, i, float(v)) for (t, i), v in zip(ids, grad)], "tensor string, idx int, value double")


def train_full_batch(spark: SparkSession, tables_dir: str, model_id: int = GRADIENT_MODEL, epochs: int = FULL_BATCH_EPOCHS, rate: float = FULL_BATCH_RATE, output_dir: str | None = None) -> DataFrame:
    """Continue training a saved network with full-batch gradient descent; per-epoch history is written."""
    net, rows = _learning_curve_rows(spark, tables_dir, model_id, epochs, rate)
    out = output_dir or fresh_dir(spark, "full-batch")
    spark.createDataFrame(rows, "epoch int, train_loss_before double, train_loss double, train_accuracy_pct double").write.parquet(f"{out}/history")
    return TR.parameters_frame(spark, net)


def _learning_curve_rows(spark, tables_dir, model_id, epochs, rate):
    rows, model, names = _gradient_rows(spark, tables_dir, model_id)
    rows = TR.packed_rows(materialize(rows, spark, "full-batch-rows"), names, S.LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    net = model.network.copy()
    before = []
    measured = []
    for _ in range(epochs):
        grad, loss, acc, _ = TR.gradient_job(rows, net)
        before.append(loss)
        measured.append((loss, acc))
        net = net.with_flat(net.flat() - rate * grad)
    _, loss, acc, _ = TR.gradient_job(rows, net)
    measured.append((loss, acc))
    rows.unpersist()
    out = [(e + 1, float(before[e]), float(measured[e + 1][0]), float(measured[e + 1][1])) for e in range(epochs)]
    return net, out


def learning_curves(spark: SparkSession, tables_dir: str, model_id: int = GRADIENT_MODEL, epochs: int = FULL_BATCH_EPOCHS, rate: float = FULL_BATCH_RATE) -> DataFrame:
    """Per epoch of the full-batch run: loss before the update, and loss and accuracy after it."""
    _, rows = _learning_curve_rows(spark, tables_dir, model_id, epochs, rate)
    return spark.createDataFrame(rows, "epoch int, train_loss_before double, train_loss double, train_accuracy_pct double")


# -- experiments ----------------------------------------------------------------------------
def _experiment_data(spark, tables_dir, seed=SEED):
    clean = labelled(clean_records(tables.churn_records(spark, tables_dir)))
    split = experiment_split_of(clean, seed)
    feats, state = prepare_split(split)
    return feats, state


def _evaluate_networks(feats: DataFrame, state: FeatureState, nets: dict[str, Network], split_name: str = "test") -> DataFrame:
    """Per model: n_rows, accuracy, log loss and confusion counts on ``split_name`` rows, in one scan."""
    rows = feats.filter(F.col("split") == split_name)
    scaled = FeatureState(scale={f: (0.0, 1.0) for f in state.features()})  # the rows hold scaled features already
    wide = score_together(rows, {f"_p_{name}": (net, scaled) for name, net in nets.items()}, [S.LABEL])
    pairs = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"_p_{name}").alias("churn_probability")) for name in nets])
    long = wide.select(S.LABEL, F.inline(pairs)).withColumn("predicted_churn", predicted_class(F.col("churn_probability")))
    return M.evaluation(long, ["model"])


def compare_models(spark: SparkSession, tables_dir: str, preset_ids: tuple = (1, 2, 3, 4, 5, 6, 7), epochs: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Train presets 1-7 together on one shared 80/20 split and compare them on the held-out rows.

    All presets read one shared, cached feature table and train in the same
    per-epoch jobs; each stops on its own held-out loss or target loss.
    """
    presets = _presets(spark, tables_dir)
    feats, state = _experiment_data(spark, tables_dir)
    data = training_table(spark, feats, state, "test", SEED)
    runs = [run_for_preset(presets[p], len(data.features), epochs=epochs) for p in preset_ids]
    out = output_dir or fresh_dir(spark, "compare-models")
    data.fit(spark, runs, out)
    TR.history_frame(spark, runs).write.parquet(f"{out}/history")
    nets = {r.name: _final_network(r) for r in runs}
    ev = _evaluate_networks(feats, state, nets).collect()
    evs = {r["model"]: r for r in ev}
    rows = []
    for r in runs:
        e = evs.get(r.name)
        rows.append((int(r.name), nets[r.name].n_parameters, int(r.stop_epoch), e["accuracy_pct"] if e else None, e["log_loss"] if e else None))
    return spark.createDataFrame(rows, "preset_id bigint, n_parameters bigint, stop_epoch int, test_accuracy_pct double, test_log_loss double")


def experiment_run(spark: SparkSession, tables_dir: str, preset_id: int = EXPERIMENT_PRESET, epochs: int | None = None, output_dir: str | None = None) -> DataFrame:
    """One experiment end to end; returns its learning curves.

    Profiles the landed table and reports outliers, de-duplicates first, splits
    80/20 per class, prepares features on the train rows, trains one preset
    (stopping on the held-out rows), and writes the profile, outlier summary,
    curves and held-out confusion matrix under ``output_dir``.
    """
    out = output_dir or fresh_dir(spark, f"experiment-{preset_id}")
    records = tables.churn_records(spark, tables_dir)
    profile.profile_describe(records, S.DATA_COLUMNS).write.parquet(f"{out}/profile")
    outliers.outlier_summary(records, S.DATA_COLUMNS, spark).write.parquet(f"{out}/outliers")
    feats, state = _experiment_data(spark, tables_dir)
    data = training_table(spark, feats, state, "test", SEED)
    run = run_for_preset(_presets(spark, tables_dir)[preset_id], len(data.features), epochs=epochs)
    data.fit(spark, [run], out)
    net = _final_network(run)
    scored = feats.filter(F.col("split") == "test").withColumn(
        "churn_probability", probability_column(net, [F.col(f) for f in state.features()])
    ).withColumn("predicted_churn", predicted_class(F.col("churn_probability")))
    M.confusion_matrix(scored).write.parquet(f"{out}/confusion_matrix")
    curves = TR.history_frame(spark, [run])
    curves.write.parquet(f"{out}/curves")
    return spark.read.parquet(f"{out}/curves")
