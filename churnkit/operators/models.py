"""Saved models: weights, preprocessing configs and training presets.

Model tables are small and fixed in size (a few thousand numbers per model),
so loading one model brings its rows to the driver; every check on *all*
models runs as a Spark aggregation over the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.network import Network
from churnkit.operators.features import FeatureState


@dataclass
class Preset:
    preset_id: int
    hidden: list
    activation: str
    batch_size: int | None
    decay: str
    epochs: int
    learning_rate: float
    patience: int
    target_loss: float | None
    tie_slope_to_rate: bool
    negative_slope: float
    holdout_fraction: float
    val_fraction: float | None
    seed: int


def _nan_to_none(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    return v


def load_presets(presets: DataFrame) -> dict[int, Preset]:
    out = {}
    for r in presets.collect():
        d = r.asDict()
        out[int(d["preset_id"])] = Preset(
            preset_id=int(d["preset_id"]),
            hidden=[int(h) for h in d["hidden"]],
            activation=d["activation"],
            batch_size=_nan_to_none(d["batch_size"]),
            decay=d["decay"],
            epochs=int(d["epochs"]),
            learning_rate=float(d["learning_rate"]),
            patience=int(d["patience"]),
            target_loss=_nan_to_none(d["target_loss"]),
            tie_slope_to_rate=bool(d["tie_slope_to_rate"]),
            negative_slope=float(d["negative_slope"]),
            holdout_fraction=float(d["holdout_fraction"]),
            val_fraction=_nan_to_none(d["val_fraction"]),
            seed=int(d["seed"]),
        )
    return out


def load_config(configs: DataFrame, model_id: int) -> tuple[FeatureState, int]:
    row = configs.filter(F.col("model_id") == model_id).select("config_json", "preset_id").first()
    if row is None:
        raise KeyError(f"no config for model {model_id}")
    return FeatureState.from_config_json(row["config_json"]), int(row["preset_id"])


def load_network(weights: DataFrame, model_id: int, activation: str, slope: float) -> Network:
    """Assemble a model's tensors; raises when they are missing, misshapen or non-finite."""
    rows = weights.filter(F.col("model_id") == model_id).select("tensor", "rows", "cols", "values").collect()
    return _network_from_rows(rows, model_id, activation, slope)


def _network_from_rows(rows: list, model_id: int, activation: str, slope: float) -> Network:
    tensors = {r["tensor"]: r for r in rows}
    depth = sum(1 for t in tensors if t.startswith("w"))
    ws, bs = [], []
    for k in range(1, depth + 1):
        w, b = tensors.get(f"w{k}"), tensors.get(f"b{k}")
        if w is None or b is None:
            raise ValueError(f"model {model_id}: missing w{k} or b{k}")
        wv = np.asarray(w["values"], dtype=float)
        bv = np.asarray(b["values"], dtype=float)
        if wv.size != w["rows"] * w["cols"] or bv.size != b["cols"] or b["cols"] != w["cols"]:
            raise ValueError(f"model {model_id}: tensor sizes do not match their shapes")
        if ws and ws[-1].shape[1] != w["rows"]:
            raise ValueError(f"model {model_id}: w{k} does not fit the layer before it")
        if not (np.isfinite(wv).all() and np.isfinite(bv).all()):
            raise ValueError(f"model {model_id}: non-finite parameters")
        ws.append(wv.reshape(w["rows"], w["cols"]))
        bs.append(bv)
    if not ws or ws[-1].shape[1] != 1:
        raise ValueError(f"model {model_id}: the last layer must have one output")
    return Network(ws, bs, activation, slope, {"model_id": model_id})


@dataclass
class SavedModel:
    model_id: int
    network: Network
    state: FeatureState
    preset_id: int


def load_model(weights: DataFrame, configs: DataFrame, presets: DataFrame, model_id: int) -> SavedModel:
    state, preset_id = load_config(configs, model_id)
    pre = presets.filter(F.col("preset_id") == preset_id).select("activation", "hidden").first()
    activation = pre["activation"] if pre is not None else "leaky_relu"
    net = load_network(weights, model_id, activation, state.negative_slope)
    if pre is not None and len(net.weights) != len(pre["hidden"]) + 1:
        raise ValueError(f"model {model_id}: its depth differs from its preset")
    if net.widths[0] != len(state.features()):
        raise ValueError(f"model {model_id}: input width differs from its feature list")
    return SavedModel(model_id, net, state, preset_id)


def load_model_folder(spark: SparkSession, folder: str) -> SavedModel:
    """Load and check the model that a training job saved in ``folder``."""
    meta = spark.read.parquet(f"{folder}/metadata").first()
    model_id = meta["model_id"]
    state, preset_id = load_config(spark.read.parquet(f"{folder}/configs"), model_id)
    net = load_network(spark.read.parquet(f"{folder}/weights"), model_id, meta["activation"], float(meta["negative_slope"]))
    if net.n_parameters != meta["n_parameters"] or net.widths[0] != len(state.features()):
        raise ValueError(f"model {model_id}: its parameters do not match its description")
    return SavedModel(model_id, net, state, preset_id)


def load_models(weights: DataFrame, configs: DataFrame, presets: DataFrame, model_ids: list[int]) -> list[SavedModel]:
    """Load several models with one read of each model table (three small jobs in all)."""
    ids = [int(m) for m in model_ids]
    if not ids:
        return []
    w_rows = weights.filter(F.col("model_id").isin(ids)).collect()
    c_rows = {r["model_id"]: r for r in configs.filter(F.col("model_id").isin(ids)).collect()}
    p_rows = {r["preset_id"]: r for r in presets.collect()}
    out = []
    for m in ids:
        state = FeatureState.from_config_json(c_rows[m]["config_json"])
        preset_id = int(c_rows[m]["preset_id"])
        activation = p_rows[preset_id]["activation"] if preset_id in p_rows else "leaky_relu"
        tensors = [r for r in w_rows if r["model_id"] == m]
        net = _network_from_rows(tensors, m, activation, state.negative_slope)
        out.append(SavedModel(m, net, state, preset_id))
    return out


def flat_parameters(weights: DataFrame) -> DataFrame:
    """(model_id, tensor, idx, value): one row per stored parameter."""
    return weights.select("model_id", "tensor", F.posexplode("values").alias("idx", "value")).withColumn(
        "idx", F.col("idx").cast("int")
    )


def model_shape(weights: DataFrame, presets: DataFrame, configs: DataFrame) -> DataFrame:
    """Layer widths and stored parameter count of every saved network."""
    w = weights.withColumn("_k", F.regexp_extract("tensor", r"^[wb](\d+)$", 1).cast("int"))
    per_model = w.groupBy("model_id").agg(
        F.count_if(F.col("tensor").startswith("w")).cast("int").alias("n_layers"),
        F.sum(F.size("values")).cast("bigint").alias("n_parameters"),
        F.array_sort(F.collect_list(F.when(F.col("tensor").startswith("w"), F.struct("_k", "rows", "cols")))).alias("_ws"),
    )
    widths = F.concat(
        F.slice(F.transform("_ws", lambda s: s["rows"]), 1, 1),
        F.transform("_ws", lambda s: s["cols"]),
    ).cast(T.ArrayType(T.IntegerType()))
    act = configs.select("model_id", "preset_id").join(presets.select("preset_id", "activation"), "preset_id", "left")
    return (
        per_model.join(act.select("model_id", "activation"), "model_id", "left")
        .select("model_id", "n_layers", widths.alias("layer_widths"), "n_parameters", "activation")
    )


def validate_models(weights: DataFrame, configs: DataFrame, presets: DataFrame) -> DataFrame:
    """One row per model in configs or weights: sorted problem names and a validity flag."""
    w = weights.withColumn("_kind", F.substring("tensor", 1, 1)).withColumn(
        "_k", F.regexp_extract("tensor", r"^[wb](\d+)$", 1).cast("int")
    )
    per_tensor = w.select(
        "model_id",
        "_kind",
        "_k",
        "rows",
        "cols",
        F.exists("values", lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf")))).alias("_nonfinite"),
        (F.size("values") != F.col("rows") * F.col("cols")).alias("_badlen"),
    )
    wrows = per_tensor.filter(F.col("_kind") == "w").select(
        "model_id", "_k", F.col("rows").alias("w_rows"), F.col("cols").alias("w_cols")
    )
    brows = per_tensor.filter(F.col("_kind") == "b").select(
        "model_id", "_k", F.col("rows").alias("b_rows"), F.col("cols").alias("b_cols")
    )
    prev = wrows.select("model_id", (F.col("_k") + 1).alias("_k"), F.col("w_cols").alias("prev_cols"))
    layers = wrows.join(brows, ["model_id", "_k"], "full").join(prev, ["model_id", "_k"], "left")

    cfg = configs.select(
        "model_id",
        "preset_id",
        F.size(F.map_keys(F.from_json("config_json", "struct<scale_params: map<string, array<double>>>")["scale_params"])).alias(
            "_n_scale"
        ),
    )
    depth = presets.select("preset_id", F.size("hidden").alias("_n_hidden"))
    cfg = cfg.join(depth, "preset_id", "left")

    layer_summary = layers.groupBy("model_id").agg(
        F.max("_k").alias("_max_k"),
        F.count_if(F.col("w_rows").isNotNull()).alias("_n_w"),
        F.count_if(F.col("b_rows").isNotNull()).alias("_n_b"),
        F.count_if(
            F.col("w_rows").isNull()
            | F.col("b_rows").isNull()
            | (F.col("b_rows") != 1)
            | (F.col("b_cols") != F.col("w_cols"))
            | (F.col("prev_cols").isNotNull() & (F.col("prev_cols") != F.col("w_rows")))
        ).alias("_bad_layers"),
        F.max_by("w_cols", "_k").alias("_last_cols"),
        F.max(F.when(F.col("_k") == 1, F.col("w_rows"))).alias("_w1_rows"),
    )
    flags = per_tensor.groupBy("model_id").agg(
        F.max(F.col("_nonfinite").cast("int")).alias("_nf"), F.max(F.col("_badlen").cast("int")).alias("_bl")
    )
    ids = configs.select("model_id").unionByName(weights.select("model_id")).distinct()
    j = ids.join(flags, "model_id", "left").join(layer_summary, "model_id", "left").join(cfg, "model_id", "left")
    expected_depth = F.col("_n_hidden") + 1
    shape_bad = (
        F.col("_max_k").isNull()
        | (F.col("_bad_layers") > 0)
        | (F.col("_last_cols") != 1)
        | (F.col("_n_w") != F.col("_max_k"))
        | (F.col("_n_b") != F.col("_max_k"))
        | (F.col("_n_hidden").isNotNull() & (F.col("_n_w") != expected_depth))
    )
    config_bad = F.col("_n_scale").isNull() | (F.col("_w1_rows") != F.col("_n_scale"))
    problems = F.array_compact(
        F.array(
            F.when(F.coalesce(config_bad, F.lit(True)), F.lit("config_mismatch")),
            F.when(F.coalesce(F.col("_bl") == 1, F.lit(False)), F.lit("length_mismatch")),
            F.when(F.coalesce(F.col("_nf") == 1, F.lit(False)), F.lit("non_finite")),
            F.when(F.coalesce(shape_bad, F.lit(True)), F.lit("shape_mismatch")),
        )
    )
    return j.select("model_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def load_model_config(configs: DataFrame) -> DataFrame:
    """One row per model and scale_params entry, with category, log flag and slope."""
    cfg_schema = (
        "struct<scale_params: map<string, array<double>>, "
        "cat_params: array<struct<col: string, categories: array<string>>>, "
        "cols_log: array<string>, feature_order: array<string>, negative_slope: double>"
    )
    # Keys of the scale_params object in their written order, for configs without feature_order.
    key_order = F.regexp_extract_all(
        F.regexp_extract(F.col("config_json"), r'"scale_params"\s*:\s*\{([^}]*)\}', 1),
        F.lit(r'"([^"]+)"\s*:'),
        1,
    )
    parsed = configs.select("model_id", F.from_json("config_json", cfg_schema).alias("c"), key_order.alias("_keys"))
    order = F.coalesce(F.col("c.feature_order"), F.col("_keys"))
    entries = parsed.select(
        "model_id",
        "c",
        order.alias("_order"),
        F.explode(F.col("c.scale_params")).alias("feature", "pair"),
    )
    indicator_names = F.flatten(
        F.transform(
            F.coalesce(F.col("c.cat_params"), F.array()),
            lambda cp: F.transform(
                cp["categories"],
                lambda v: F.struct(
                    F.concat(cp["col"], F.lit("_"), v).alias("name"), cp["col"].alias("col"), v.alias("cat")
                ),
            ),
        )
    )
    match = F.filter(indicator_names, lambda s: s["name"] == F.col("feature"))
    src = F.coalesce(F.get(match, 0)["col"], F.col("feature"))
    return entries.select(
        "model_id",
        "feature",
        (F.array_position("_order", F.col("feature")) - 1).cast("int").alias("position"),
        F.col("pair")[0].alias("min_value"),
        F.col("pair")[1].alias("value_range"),
        src.alias("source_column"),
        F.get(match, 0)["cat"].try_cast("bigint").alias("category"),
        F.coalesce(F.array_contains(F.col("c.cols_log"), src), F.lit(False)).alias("is_log"),
        F.coalesce(F.col("c.negative_slope"), F.lit(0.01)).alias("negative_slope"),
    )
