"""Jobs that apply saved models to snapshot records.

Every job reads the landed tables under ``tables_dir``. The saved model is small
and loaded to the driver; records stay distributed, and scoring never shuffles.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import metrics as M
from churnkit.operators.features import apply_state, assemble, scaled_feature_columns
from churnkit.operators.models import SavedModel, load_model, load_model_folder, load_models, load_presets, validate_models
from churnkit.operators.records import clean_records, current_records, labelled, merge_late_labels, validation_rules
from churnkit.operators.scoring import predicted_class, score_raw, score_together
from churnkit.functions.columns import cross_entropy, present
from churnkit.plans.landing import CLEAN_RECORDS_SQL, CURRENT_RECORDS_SQL
from churnkit.sources import tables
from churnkit.sources.workspace import fresh_dir, materialize

log = logging.getLogger(__name__)

DEFAULT_MODEL = 7007


def saved_model(spark: SparkSession, tables_dir: str, model_id: int | str = DEFAULT_MODEL) -> SavedModel:
    """Load and check one saved model; raises on bad shapes or non-finite values.

    ``model_id`` names a model of the landed tables, or is the folder a training
    job saved its model in. Every job here that takes a model takes either.
    """
    if isinstance(model_id, str):
        return load_model_folder(spark, model_id)
    return load_model(
        tables.model_weights(spark, tables_dir),
        tables.model_configs(spark, tables_dir),
        tables.model_presets(spark, tables_dir),
        model_id,
    )


def _current(spark, tables_dir) -> DataFrame:
    return current_records(tables.churn_records(spark, tables_dir))


def _clean(spark, tables_dir) -> DataFrame:
    return clean_records(tables.churn_records(spark, tables_dir))


# -- features ------------------------------------------------------------------
def apply_feature_state(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """A saved model's scaled inputs for every current record, from its saved config only."""
    model = saved_model(spark, tables_dir, model_id)
    return apply_state(_current(spark, tables_dir), model.state, keep=[S.RECORD_KEY])


def assemble_features(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The saved model's inputs packed into one ordered double array per current record."""
    model = saved_model(spark, tables_dir, model_id)
    feats = apply_state(_current(spark, tables_dir), model.state, keep=[S.RECORD_KEY])
    return feats.select(S.RECORD_KEY, assemble(model.state.features()))


# -- scoring -------------------------------------------------------------------
def mlp_score(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Churn probability and class of every current record."""
    model = saved_model(spark, tables_dir, model_id)
    scored = score_raw(_current(spark, tables_dir), model.network, model.state)
    return scored.select(S.RECORD_KEY, "churn_probability", "predicted_churn")


def _scored_labelled(spark, tables_dir, model_id) -> DataFrame:
    model = saved_model(spark, tables_dir, model_id)
    return score_raw(labelled(_clean(spark, tables_dir)), model.network, model.state)


def accuracy(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return M.accuracy(_scored_labelled(spark, tables_dir, model_id))


def log_loss(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return M.log_loss(_scored_labelled(spark, tables_dir, model_id))


def confusion_matrix(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    return M.confusion_matrix(_scored_labelled(spark, tables_dir, model_id))


def valid_models(spark: SparkSession, tables_dir: str) -> list[SavedModel]:
    """Every model that passes validation, loaded. The model tables are fixed-size."""
    checks = validate_models(
        tables.model_weights(spark, tables_dir), tables.model_configs(spark, tables_dir), tables.model_presets(spark, tables_dir)
    )
    ids = sorted(r["model_id"] for r in checks.filter("valid").select("model_id").collect())
    return load_models(
        tables.model_weights(spark, tables_dir), tables.model_configs(spark, tables_dir), tables.model_presets(spark, tables_dir), ids
    )


def score_with_models(df: DataFrame, models: list[SavedModel], keep: list[str]) -> DataFrame:
    """Long table (model_id, keep..., churn_probability, predicted_churn) from ONE scan.

    All models score in one pass through Python, and the result is unpivoted with
    ``inline``, so adding models adds no scans or shuffles.
    """
    if not models:
        return df.select(F.lit(0).cast("bigint").alias("model_id"), *keep, F.lit(0.0).alias("churn_probability"), F.lit(0).alias("predicted_churn")).where("false")
    wide = score_together(df, {f"_p{m.model_id}": (m.network, m.state) for m in models}, keep)
    pairs = F.array(*[F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"), F.col(f"_p{m.model_id}").alias("churn_probability")) for m in models])
    long = wide.select(*keep, F.inline(pairs))
    return long.select("model_id", *keep, "churn_probability", predicted_class(F.col("churn_probability")).alias("predicted_churn"))


def score_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean current record scored by every valid saved model."""
    models = valid_models(spark, tables_dir)
    return score_with_models(_clean(spark, tables_dir), models, [S.RECORD_KEY])


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, log loss and confusion counts of every valid model on labelled clean records."""
    models = valid_models(spark, tables_dir)
    scored = score_with_models(labelled(_clean(spark, tables_dir)), models, [S.RECORD_KEY, S.LABEL])
    return M.evaluation(scored, ["model_id"])


def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every valid model ranks churned above stayed records, whatever the decision threshold."""
    scored = score_with_models(labelled(_clean(spark, tables_dir)), valid_models(spark, tables_dir), [S.LABEL])
    return M.ranking_quality(scored, ["model_id"])


def _without_each_input(rows: DataFrame, model: SavedModel, keep: list[str]) -> DataFrame:
    """``keep``, the model's probability (``_base``), and for input i the one with that input held at its mean over ``rows`` (``_i``).

    An input held at a constant only adds to the first layer's biases, so every
    variant is a network of its own, and all of them score in one pass.
    """
    features = model.state.features()
    scaled = scaled_feature_columns(rows, model.state)
    means = rows.agg(F.array(*[F.avg(scaled[f]) for f in features])).first()[0]
    variants = {"_base": (model.network, model.state)}
    for i, mean in enumerate(means):
        net = model.network.copy()
        net.biases[0] = net.biases[0] + (mean or 0.0) * net.weights[0][i]
        net.weights[0][i] = 0.0
        variants[f"_{i}"] = (net, model.state)
    return score_together(rows, variants, keep)


def feature_influence(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per input of a saved model: its loss on labelled clean records once that input is held at its mean."""
    model = saved_model(spark, tables_dir, model_id)
    wide = _without_each_input(labelled(_clean(spark, tables_dir)), model, [S.LABEL])
    losses = wide.agg(*[F.avg(cross_entropy(F.col(S.LABEL), F.col(v))).alias(v) for v in wide.columns if v != S.LABEL])
    features = model.state.features()
    table = F.array(*[F.struct(F.lit(f).alias("feature"), F.col("_base").alias("base_log_loss"), F.col(f"_{i}").alias("log_loss")) for i, f in enumerate(features)])
    return losses.select(F.inline(table))


def churn_reasons(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per subscriber, the input of the newest snapshot that raises the predicted churn most.

    That is the one whose replacement by its mean over all subscribers gives the
    lowest probability; of equal ones (to 1e-9), the first in the model's order.
    """
    model = saved_model(spark, tables_dir, model_id)
    newest = materialize(_newest_clean(spark, tables_dir), spark, "newest-snapshots")
    wide = _without_each_input(newest, model, ["subscriber_id", S.RECORD_KEY])
    features = model.state.features()
    without = F.array(*[F.col(f"_{i}") for i in range(len(features))])
    lowest = wide.select("subscriber_id", S.RECORD_KEY, F.col("_base").alias("churn_probability"), without.alias("without"), F.array_min(without).alias("probability_without"))
    place = F.array_position(F.transform("without", lambda p: p <= F.col("probability_without") + 1e-9), F.lit(True))
    reason = F.element_at(F.array(*map(F.lit, features)), place.cast("int"))
    return lowest.select("subscriber_id", S.RECORD_KEY, "churn_probability", reason.alias("reason"), "probability_without")


def live_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid saved model on the records that first arrived while it was the newest one, by the labels known today.

    Later corrections don't change what was scored then, so a record counts as it first arrived.
    """
    records = tables.churn_records(spark, tables_dir)
    models = valid_models(spark, tables_dir)
    in_force = tables.model_configs(spark, tables_dir).where(F.col("model_id").isin([m.model_id for m in models]))
    in_force = in_force.agg(F.sort_array(F.collect_list(F.struct("saved_at", "model_id")), asc=False).alias("models"))
    first = records.withColumn("_rn", F.row_number().over(Window.partitionBy(S.RECORD_KEY).orderBy(S.LOAD_TIME))).where("_rn = 1").drop("_rn")
    first = first.where(F.size(validation_rules(first.columns)) == 0).crossJoin(F.broadcast(in_force))
    serving = F.get(F.filter("models", lambda m: m["saved_at"] <= F.col(S.LOAD_TIME)), F.lit(0))["model_id"]
    first = first.withColumn("serving", serving).where("serving IS NOT NULL").drop("models", S.LABEL)
    known = labelled(merge_late_labels(current_records(records), tables.churn_outcomes(spark, tables_dir))).select(S.RECORD_KEY, S.LABEL)
    scored = score_with_models(first.join(known, S.RECORD_KEY), models, ["serving", S.LABEL]).where("model_id = serving")
    return M.evaluation(scored, ["model_id"]).select("model_id", "n_rows", "accuracy_pct", "log_loss")


def latest_snapshot_scores(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each subscriber's newest clean snapshot, scored.

    The newest snapshot per subscriber is a max over a struct ordered by
    (snapshot_month, loaded_at, record_id); the aggregation combines map-side, so a
    subscriber holding a large share of the rows (a pooled test line) does not
    land on one task. Scoring runs after the reduction, once per subscriber.
    """
    model = saved_model(spark, tables_dir, model_id)
    scored = score_raw(_newest_clean(spark, tables_dir), model.network, model.state)
    return scored.select("subscriber_id", S.RECORD_KEY, "snapshot_month", "churn_probability", "predicted_churn")


def _newest_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["snapshot_month", S.LOAD_TIME, S.RECORD_KEY] + S.INPUT_COLUMNS
    return _clean(spark, tables_dir).groupBy("subscriber_id").agg(F.max(F.struct(*cols)).alias("r")).select("subscriber_id", "r.*")


def region_scores(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per home region and sales channel: subscribers, and how many of them a saved model expects to churn now.

    Subscribers without attributes form groups of their own (null). The join meets
    one row per subscriber on each side.
    """
    latest = latest_snapshot_scores(spark, tables_dir, model_id).select("subscriber_id", "churn_probability")
    homes = tables.subscribers(spark, tables_dir).select("subscriber_id", "region", "sales_channel")
    expected = F.sum("churn_probability")
    return latest.join(homes, "subscriber_id", "left").groupBy("region", "sales_channel").agg(
        F.count(F.lit(1)).alias("n_subscribers"), expected.alias("expected_churners"), (expected / F.count(F.lit(1))).alias("mean_probability")
    )


PREDICTION_COLUMNS = [c for c in S.RECORD_COLUMNS if c not in ("source_file", "loaded_at", "age_group")]


def score_current(spark: SparkSession, tables_dir: str, model_id: int | str = DEFAULT_MODEL) -> DataFrame:
    """Current records less age_group with churn_probability and predicted_churn."""
    return predictions(_current(spark, tables_dir), saved_model(spark, tables_dir, model_id))


def predictions(records: DataFrame, model: SavedModel) -> DataFrame:
    scored = score_raw(records, model.network, model.state)
    return scored.select(*PREDICTION_COLUMNS, "predicted_churn", "churn_probability")


def write_predictions(scored: DataFrame, path: str) -> None:
    """Headed CSV, written by the executors."""
    scored.write.option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(
        f"{c} {'date' if c == 'snapshot_month' else 'double' if c == 'customer_value' else 'bigint'}" for c in PREDICTION_COLUMNS
    )
    schema += ", predicted_churn int, churn_probability double"
    return spark.read.option("header", True).schema(schema).csv(path)


def batch_inference(spark: SparkSession, tables_dir: str, model_id: int | str = DEFAULT_MODEL, output_dir: str | None = None) -> DataFrame:
    """Validate a saved model, score every current record, report accuracy, write predictions.

    The model is checked before use (missing tensors, shapes, non-finite values).
    Accuracy over labelled rows is logged and written next to the predictions.
    Returns the scored rows (raw columns less age_group, plus the two outputs).
    """
    scored = score_current(spark, tables_dir, model_id)
    return store_predictions(scored, output_dir or fresh_dir(spark, "predictions"))


def store_predictions(scored: DataFrame, out: str) -> DataFrame:
    """Write predictions and their accuracy under ``out``, and return the predictions as written."""
    spark = scored.sparkSession
    write_predictions(scored, f"{out}/predictions")
    written = read_predictions(spark, f"{out}/predictions")
    report = M.accuracy(written)
    report.write.option("header", True).csv(f"{out}/report")
    r = report.first()
    log.info("batch inference: %s labelled rows, accuracy %s%%", r["n_rows"], r["accuracy_pct"])
    return written


def prediction_sink(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Write scored records with raw columns as headed CSV to a fresh folder and read them back."""
    path = fresh_dir(spark, "prediction-sink")
    write_predictions(score_current(spark, tables_dir, model_id), path)
    return read_predictions(spark, path)


def calibration_table(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, bins: int = 10) -> DataFrame:
    """Per probability bin of a saved model: rows, mean predicted churn, observed churn rate.

    Labelled clean records are scored and bucketed by floor(p * bins) (p = 1 goes
    to the top bin); a well-calibrated model has mean_probability close to
    churn_rate in every bin. One scan and one small aggregation.
    """
    scored = _scored_labelled(spark, tables_dir, model_id).filter(F.col("churn_probability").isNotNull())
    b = F.least(F.floor(F.col("churn_probability") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg(F.col(S.LABEL).cast("double")).alias("churn_rate"),
    )


def drift_report(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per snapshot month and model input: current records against the model's training state.

    Every input is scaled with the saved min-max state, so the values the
    training rows spanned fall in [0, 1]. Per (snapshot_month, feature): rows,
    rows with a value, the share of those below 0 and above 1 (outside the
    fitted range) and the mean scaled value, which for an indicator input is
    the share of rows carrying that category. A month whose shares outside the
    range grow, or whose indicator rates move, is drifting away from the data
    the model learned from. One scan; the unpivoted values combine map-side, so
    a month holding most rows costs one partial row per task.
    """
    model = saved_model(spark, tables_dir, model_id)
    df = _current(spark, tables_dir)
    feats = scaled_feature_columns(df, model.state)
    items = [
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), feats[f].cast("double").alias("x"))
        for i, f in enumerate(model.state.features())
    ]
    long = df.select("snapshot_month", F.inline(F.array(*items)))
    x = F.when(present(F.col("x")), F.col("x"))
    return long.groupBy("snapshot_month", "position", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(x).alias("n_values"),
        F.avg(F.when(x.isNotNull(), (x < 0).cast("double"))).alias("share_below_range"),
        F.avg(F.when(x.isNotNull(), (x > 1).cast("double"))).alias("share_above_range"),
        F.avg(x).alias("mean_scaled"),
    )


# -- reference SQL (DuckDB dialect), used by the tests ---------------------------------------
# Every parameter (logged columns, kept categories, fitted minimum and range) is read from
# the staged model's saved config_json; NaN inputs count as missing, as in the jobs.
_INDICATOR_NAMES = {"complains": "complains_1", "tariff_plan": "tariff_plan_2", "status": "status_2"}


def _sql_state_feature(c: str) -> str:
    x = f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
    logged = f"(CASE WHEN list_contains(json_extract_string(j, '$.cols_log[*]'), '{c}') THEN (CASE WHEN {x} > -1 THEN ln(1 + {x}) END) ELSE {x} END)"
    return _sql_scaled(logged, c)


def _sql_scaled(value: str, name: str) -> str:
    lo = f"CAST(json_extract(j, '$.scale_params.{name}[0]') AS DOUBLE)"
    rng = f"CAST(json_extract(j, '$.scale_params.{name}[1]') AS DOUBLE)"
    return f"(CASE WHEN {value} IS NULL THEN NULL WHEN {rng} = 0 THEN 0.0 ELSE ({value} - {lo}) / {rng} END)"


def _sql_state_indicator(i: int, c: str) -> str:
    kept = f"CAST(json_extract(j, '$.cat_params[{i}].categories[1]') AS BIGINT)"
    value = f"CAST(coalesce(CAST({c} AS BIGINT) = {kept}, false) AS DOUBLE)"
    return _sql_scaled(value, _INDICATOR_NAMES[c])


_STATE_COLUMNS = [f"{_sql_state_feature(c)} AS {c}" for c in S.NUMERIC_FEATURES] + [
    f"{_sql_state_indicator(i, c)} AS {_INDICATOR_NAMES[c]}" for i, c in enumerate(S.CATEGORICAL_COLUMNS)
]
_FEATURE_NAMES = list(S.NUMERIC_FEATURES) + [_INDICATOR_NAMES[c] for c in S.CATEGORICAL_COLUMNS]


def _apply_state_sql(records_sql: str) -> str:
    return (
        f"WITH cur AS ({records_sql}), cfg AS (SELECT config_json AS j FROM model_configs WHERE model_id = {DEFAULT_MODEL}) "
        f"SELECT record_id, {', '.join(_STATE_COLUMNS)} FROM cur, cfg"
    )


def _assemble_sql(records_sql: str) -> str:
    return (
        f"WITH s AS ({_apply_state_sql(records_sql)}) SELECT record_id, CASE WHEN "
        + " OR ".join(f"{c} IS NULL OR isnan({c})" for c in _FEATURE_NAMES)
        + f" THEN NULL ELSE [{', '.join(_FEATURE_NAMES)}] END AS features FROM s"
    )


# The forward pass as relational matrix products: one row per (record, unit) per layer,
# joined with the saved weight entries (row-major index -> row, column) of the next layer.
_LAYERS = 4


def _mlp_score_sql(records_sql: str) -> str:
    ctes = [
        f"feat AS ({_assemble_sql(records_sql)})",
        f"cfg AS (SELECT coalesce(CAST(json_extract(c.config_json, '$.negative_slope') AS DOUBLE), 0.01) AS slope, "
        f"p.activation FROM model_configs c LEFT JOIN model_presets p USING (preset_id) WHERE c.model_id = {DEFAULT_MODEL})",
        f"w AS (SELECT CAST(substr(tensor, 2) AS INTEGER) AS layer, tensor[1] AS kind, cols, "
        f"unnest(range(len(values))) AS idx, unnest(values) AS v FROM model_weights WHERE model_id = {DEFAULT_MODEL})",
        "a0 AS (SELECT record_id, unnest(range(12)) AS j, unnest(features) AS v FROM feat WHERE features IS NOT NULL)",
    ]
    for k in range(1, _LAYERS + 1):
        z = (
            f"SELECT a.record_id, w.idx % w.cols AS j, sum(a.v * w.v) AS z FROM a{k - 1} a "
            f"JOIN w ON w.layer = {k} AND w.kind = 'w' AND a.j = w.idx // w.cols GROUP BY ALL"
        )
        zb = f"SELECT z.record_id, z.j, z.z + b.v AS z FROM ({z}) z JOIN w b ON b.layer = {k} AND b.kind = 'b' AND b.idx = z.j"
        if k < _LAYERS:
            act = "CASE WHEN cfg.activation = 'relu' THEN greatest(zb.z, 0) WHEN zb.z > 0 THEN zb.z ELSE cfg.slope * zb.z END"
            ctes.append(f"a{k} AS (SELECT zb.record_id, zb.j, {act} AS v FROM ({zb}) zb, cfg)")
        else:
            ctes.append(f"a{k} AS (SELECT record_id, 1 / (1 + exp(-z)) AS p FROM ({zb}))")
    return (
        "WITH " + ", ".join(ctes) + f" SELECT f.record_id, o.p AS churn_probability, "
        f"CASE WHEN o.p IS NULL THEN NULL WHEN o.p > 0.5 THEN 1 ELSE 0 END AS predicted_churn "
        f"FROM feat f LEFT JOIN a{_LAYERS} o USING (record_id)"
    )


APPLY_FEATURE_STATE_SQL = _apply_state_sql(CURRENT_RECORDS_SQL)
ASSEMBLE_FEATURES_SQL = _assemble_sql(CURRENT_RECORDS_SQL)
MLP_SCORE_SQL = _mlp_score_sql(CURRENT_RECORDS_SQL)

# Evaluation rows: clean current records with a label, scored by the staged model.
_LABELLED_SCORES_SQL = (
    f"SELECT s.churn_probability AS p, s.predicted_churn AS predicted, c.churn AS actual "
    f"FROM ({_mlp_score_sql(CLEAN_RECORDS_SQL)}) s JOIN ({CLEAN_RECORDS_SQL}) c USING (record_id) WHERE c.churn IS NOT NULL"
)

ACCURACY_SQL = (
    f"SELECT count(*) AS n_rows, 100.0 * count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy_pct "
    f"FROM ({_LABELLED_SCORES_SQL})"
)

LOG_LOSS_SQL = (
    f"SELECT count(*) AS n_rows, avg(-(actual * ln(q) + (1 - actual) * ln(1 - q))) AS log_loss "
    f"FROM (SELECT actual, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM ({_LABELLED_SCORES_SQL}))"
)

CONFUSION_MATRIX_SQL = (
    f"WITH cells AS (SELECT * FROM (VALUES (0, 0, 'tn'), (0, 1, 'fp'), (1, 0, 'fn'), (1, 1, 'tp')) t(actual, predicted, cell)) "
    f"SELECT CAST(cells.actual AS BIGINT) AS actual, CAST(cells.predicted AS INTEGER) AS predicted, cells.cell, count(s.p) AS n "
    f"FROM cells LEFT JOIN ({_LABELLED_SCORES_SQL}) s ON s.actual = cells.actual AND s.predicted = cells.predicted "
    f"GROUP BY ALL"
)

# Each subscriber's newest clean snapshot (latest month, then latest load, then largest record id).
_LATEST_CLEAN_SQL = (
    f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id "
    f"ORDER BY snapshot_month DESC, loaded_at DESC, record_id DESC) AS _rn FROM ({CLEAN_RECORDS_SQL})) WHERE _rn = 1"
)

LATEST_SNAPSHOT_SCORES_SQL = (
    f"SELECT l.subscriber_id, l.record_id, l.snapshot_month, s.churn_probability, s.predicted_churn "
    f"FROM ({_LATEST_CLEAN_SQL}) l JOIN ({_mlp_score_sql(_LATEST_CLEAN_SQL)}) s USING (record_id)"
)

# Probability bins of the staged model over labelled clean records; p = 1 joins the top bin.
CALIBRATION_TABLE_SQL = (
    f"SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows, "
    f"avg(p) AS mean_probability, avg(CAST(actual AS DOUBLE)) AS churn_rate "
    f"FROM ({_LABELLED_SCORES_SQL}) WHERE p IS NOT NULL GROUP BY ALL"
)

# One row per (current record, model input) with the scaled value, then per month and input
# the rows, values present, shares outside the fitted [0, 1] range and the mean scaled value.
_DRIFT_LONG_SQL = " UNION ALL ".join(
    f"SELECT c.snapshot_month, {i + 1} AS position, '{f}' AS feature, "
    f"CASE WHEN isnan(s.{f}) THEN NULL ELSE s.{f} END AS x "
    f"FROM ({APPLY_FEATURE_STATE_SQL}) s JOIN ({CURRENT_RECORDS_SQL}) c USING (record_id)"
    for i, f in enumerate(_FEATURE_NAMES)
)

DRIFT_REPORT_SQL = (
    f"SELECT snapshot_month, position, feature, count(*) AS n_rows, count(x) AS n_values, "
    f"avg(CAST(x < 0 AS DOUBLE)) AS share_below_range, avg(CAST(x > 1 AS DOUBLE)) AS share_above_range, "
    f"avg(x) AS mean_scaled FROM ({_DRIFT_LONG_SQL}) GROUP BY ALL"
)

REGION_SCORES_SQL = (
    "SELECT region, sales_channel, count(*) AS n_subscribers, sum(churn_probability) AS expected_churners, "
    "sum(churn_probability) / count(*) AS mean_probability "
    f"FROM ({LATEST_SNAPSHOT_SCORES_SQL}) LEFT JOIN (SELECT subscriber_id, region, sales_channel FROM subscribers) USING (subscriber_id) "
    "GROUP BY region, sales_channel"
)
