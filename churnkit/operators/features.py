"""Feature preparation: log1p, one-hot, min-max scaling and vector assembly.

Fitting runs one aggregation over the training rows and brings back only
statistics (vocabularies and per-feature min/max). Applying a fitted state is a
single projection of literal-folded expressions, so log, one-hot, scaling and
assembly fuse into one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.columns import indicator, log1p_or_null, minmax_scaled, value_or_null


@dataclass
class FeatureState:
    """Everything needed to turn raw columns into model inputs."""

    log_columns: list = field(default_factory=list)
    categories: dict = field(default_factory=dict)  # column -> sorted category list
    scale: dict = field(default_factory=dict)  # feature -> (min, range)
    feature_order: list = field(default_factory=list)
    negative_slope: float = 0.01

    # -- naming ---------------------------------------------------------------
    def indicator_features(self) -> list[tuple[str, str, object]]:
        """(feature, source column, category) for each kept indicator, in list order."""
        out = []
        for col, cats in self.categories.items():
            kept = cats[1:] if len(cats) > 1 else cats
            out.extend((f"{col}_{_cat_text(v)}", col, v) for v in kept)
        return out

    def features(self) -> list[str]:
        return list(self.feature_order) if self.feature_order else list(self.scale.keys())

    def sources(self) -> dict[str, tuple[str, object]]:
        """Feature -> (source column, category); the category of a numeric feature is None."""
        found = {f: (f, None) for f in self.features()}
        found.update({name: (col, v) for name, col, v in self.indicator_features() if name in found})
        return found

    # -- (de)serialisation ------------------------------------------------------
    @classmethod
    def from_config_json(cls, text: str) -> "FeatureState":
        cfg = json.loads(text)
        scale = {k: (float(v[0]), float(v[1])) for k, v in cfg.get("scale_params", {}).items()}
        cats = {c["col"]: list(c["categories"]) for c in cfg.get("cat_params", [])}
        return cls(
            log_columns=list(cfg.get("cols_log", [])),
            categories=cats,
            scale=scale,
            feature_order=list(cfg.get("feature_order") or scale.keys()),
            negative_slope=float(cfg["negative_slope"]) if cfg.get("negative_slope") is not None else 0.01,
        )

    def to_config_json(self) -> str:
        return json.dumps(
            {
                "scale_params": {k: [v[0], v[1]] for k, v in self.scale.items()},
                "cat_params": [{"col": c, "categories": v} for c, v in self.categories.items()],
                "cols_log": self.log_columns,
                "feature_order": self.features(),
                "negative_slope": self.negative_slope,
            }
        )


def _cat_text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


# -- expressions ---------------------------------------------------------------
def log_expressions(df: DataFrame, log_columns: list[str]) -> dict[str, Column]:
    """ln(1 + x) for each listed column present in ``df``; absent ones are skipped."""
    return {c: log1p_or_null(c) for c in log_columns if c in df.columns}


def log_transform(df: DataFrame, log_columns: list[str] = S.LOG_COLUMNS) -> DataFrame:
    return df.withColumns(log_expressions(df, log_columns))


def one_hot_expressions(categories: dict) -> dict[str, Column]:
    """Indicator per kept category: the first (smallest) is dropped unless it is the only one."""
    out = {}
    for col, cats in categories.items():
        kept = cats[1:] if len(cats) > 1 else cats
        for v in kept:
            out[f"{col}_{_cat_text(v)}"] = indicator(col, v)
    return out


def raw_feature_columns(df: DataFrame, state: FeatureState) -> dict[str, Column]:
    """Unscaled features (after log and one-hot) as doubles, keyed by feature name."""
    logs = set(state.log_columns)
    out: dict[str, Column] = {}
    inds = {name: (col, v) for name, col, v in state.indicator_features()}
    for feat in state.features():
        if feat in inds:
            col, v = inds[feat]
            out[feat] = indicator(col, v).cast("double")
        elif feat in logs:
            out[feat] = log1p_or_null(feat)
        else:
            out[feat] = value_or_null(feat)
    return out


def scaled_feature_columns(df: DataFrame, state: FeatureState) -> dict[str, Column]:
    raw = raw_feature_columns(df, state)
    return {f: minmax_scaled(expr, *state.scale[f]) for f, expr in raw.items()}


def apply_state(df: DataFrame, state: FeatureState, keep: list[str] | None = None) -> DataFrame:
    """Project ``keep`` columns plus the scaled features, named as in the state."""
    keep = keep or []
    feats = scaled_feature_columns(df, state)
    return df.select(*[F.col(c) for c in keep], *[e.alias(f) for f, e in feats.items()])


def assemble(features: list[str], name: str = "features") -> Column:
    """Ordered double array; NULL when any element is NULL or NaN."""
    return packed([F.col(f) for f in features], name)


def packed(values: list[Column], name: str = "features") -> Column:
    arr = F.array(*[v.cast("double") for v in values])
    bad = F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    return F.when(~bad, arr).alias(name)


# -- fitting -------------------------------------------------------------------
def distinct_categories(train: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, number, text) for each distinct non-null value: whole numbers in ``number``, all else in ``text``.

    One distinct aggregation for all columns; no task gathers a vocabulary in a buffer.
    """
    whole = {n for n, t in train.dtypes if t in ("tinyint", "smallint", "int", "bigint")}
    none = {"number": F.lit(None).cast("bigint"), "text": F.lit(None).cast("string")}
    cells = []
    for c in columns:
        value = {"number": F.col(c).cast("bigint")} if c in whole else {"text": F.col(c).cast("string")}
        cells.append(F.struct(F.lit(c).alias("column_name"), *[e.alias(k) for k, e in (none | value).items()]))
    return train.select(F.inline(F.array(*cells))).where("number IS NOT NULL OR text IS NOT NULL").distinct()


def fit_categories(train: DataFrame, columns: list[str] = S.CATEGORICAL_COLUMNS) -> dict:
    """Sorted distinct non-null training values of each column: numbers by value, text by code point.

    The vocabularies are part of the model (each category is an input of its own),
    so they come to the driver like its other parameters.
    """
    if not columns:
        return {}
    found: dict = {c: [] for c in columns}
    for name, number, text in distinct_categories(train, columns).collect():
        found[name].append(text if number is None else number)
    return {c: sorted(values) for c, values in found.items()}


def categories_table(train: DataFrame, columns: list[str] = S.CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, position, category, kept) of whole-number columns, computed entirely in Spark."""
    by_column = Window.partitionBy("column_name")
    ranked = distinct_categories(train, columns).select(
        "column_name",
        (F.row_number().over(by_column.orderBy("number")) - 1).alias("position"),
        F.col("number").alias("category"),
        F.max("number").over(by_column).alias("_last"),
    )
    only = (F.col("position") == 0) & (F.col("category") == F.col("_last"))
    return ranked.select("column_name", "position", "category", ((F.col("position") > 0) | only).alias("kept"))


def fit_minmax(train: DataFrame, expressions: dict[str, Column]) -> dict:
    """(min, range) of each expression over non-null values, in one aggregation."""
    bounds = [F.array(F.min(e), F.max(e)) for e in expressions.values()]
    row = train.agg(F.array(*bounds)).first()[0] if bounds else []
    out = {}
    for name, (lo, hi) in zip(expressions, row):
        out[name] = (None, None) if lo is None else (float(lo), float(hi) - float(lo))
    return out


def fit_state(
    train: DataFrame,
    numeric: list[str] = S.NUMERIC_FEATURES,
    categorical: list[str] = S.CATEGORICAL_COLUMNS,
    log_columns: list[str] = S.LOG_COLUMNS,
    negative_slope: float = 0.01,
) -> FeatureState:
    """Fit log columns, vocabularies and min-max scaling on training rows only.

    Feature order: numeric columns in input order, then indicators in list order.
    """
    cats = fit_categories(train, categorical)
    state = FeatureState(log_columns=[c for c in log_columns if c in train.columns], categories=cats, negative_slope=negative_slope)
    order = [c for c in numeric if c in train.columns] + [n for n, _, _ in state.indicator_features()]
    state.feature_order = order
    state.scale = {f: (0.0, 0.0) for f in order}
    raw = raw_feature_columns(train, state)
    fitted = fit_minmax(train, raw)
    state.scale = {f: (v[0] if v[0] is not None else 0.0, v[1] if v[1] is not None else 0.0) for f, v in fitted.items()}
    return state


def state_table(spark, state: FeatureState) -> DataFrame:
    """The fitted state as rows: feature, position, source_column, category, category_text, is_log, min_value, value_range.

    ``category`` holds whole-number categories, ``category_text`` those of text columns.
    """
    rows = []
    logs, sources = set(state.log_columns), state.sources()
    for pos, feat in enumerate(state.features()):
        src, cat = sources[feat]
        number, text = (None, cat) if isinstance(cat, str) else (None if cat is None else int(cat), None)
        lo, rng = state.scale.get(feat, (None, None))
        rows.append((feat, pos, src, number, text, src in logs, lo, rng))
    return spark.createDataFrame(
        rows,
        "feature string, position int, source_column string, category bigint, category_text string, is_log boolean, min_value double, value_range double",
    )


def load_state(spark, path: str) -> FeatureState:
    """The state that ``state_table`` was saved from. The categories that have no feature are not saved, and read as one null."""
    rows = spark.read.parquet(path).orderBy("position").collect()
    state = FeatureState(feature_order=[r["feature"] for r in rows], scale={r["feature"]: (r["min_value"], r["value_range"]) for r in rows})
    state.log_columns = [r["source_column"] for r in rows if r["is_log"]]
    for r in rows:
        category = r["category_text"] if r["category"] is None else r["category"]
        if category is not None:
            state.categories.setdefault(r["source_column"], [None]).append(category)
    return state
