"""Jobs that fit and apply the preprocessing: log, one-hot, min-max, assembled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.columns import log1p_or_null, minmax_scaled
from churnkit.operators import features as FT
from churnkit.operators.models import load_config
from churnkit.operators.records import clean_records, current_records, labelled, with_attributes
from churnkit.sources import tables
from churnkit.sources.workspace import fresh_dir, materialize

STAGED_MODEL = 7007
SUBSCRIBER_CATEGORIES = ["region", "sales_channel"]


def _current(spark, tables_dir) -> DataFrame:
    return current_records(tables.churn_records(spark, tables_dir))


def log_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + x) on the seven skewed usage columns of every current record."""
    cur = FT.log_transform(_current(spark, tables_dir), S.LOG_COLUMNS)
    return cur.select(S.RECORD_KEY, *[c for c in S.LOG_COLUMNS if c in cur.columns])


def one_hot_encode(spark: SparkSession, tables_dir: str, model_id: int = STAGED_MODEL) -> DataFrame:
    """Indicators from the vocabulary saved with a model (first category dropped)."""
    state, _ = load_config(tables.model_configs(spark, tables_dir), model_id)
    exprs = FT.one_hot_expressions(state.categories)
    return _current(spark, tables_dir).select(S.RECORD_KEY, *[e.alias(n) for n, e in exprs.items()])


def fit_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted vocabulary of each code column over labelled current records."""
    return FT.categories_table(labelled(_current(spark, tables_dir)), S.CATEGORICAL_COLUMNS)


def _logged_numeric(df: DataFrame) -> dict:
    logs = set(S.LOG_COLUMNS)
    return {c: (log1p_or_null(c) if c in logs else F.col(c).cast("double")) for c in S.NUMERIC_FEATURES}


def minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and range of the nine numeric features after log, over labelled current records."""
    train = labelled(_current(spark, tables_dir))
    exprs = _logged_numeric(train)
    aggs = []
    for name, e in exprs.items():
        aggs.append(F.struct(F.lit(name).alias("feature"), F.min(e).alias("lo"), F.max(e).alias("hi")))
    stats = train.agg(F.array(*aggs).alias("s")).select(F.posexplode("s").alias("position", "r"))
    return stats.select(
        F.col("r.feature").alias("feature"),
        F.col("position").cast("int").alias("position"),
        F.col("r.lo").alias("min_value"),
        (F.col("r.hi") - F.col("r.lo")).alias("value_range"),
    )


def minmax_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale the nine logged numeric features of every current record with state fitted on labelled ones.

    The fitted minimum and range are folded into the projection as literals.
    """
    cur = _current(spark, tables_dir)
    exprs = _logged_numeric(cur)
    fitted = FT.fit_minmax(labelled(cur), exprs)
    cols = []
    for name, e in exprs.items():
        lo, rng = fitted[name]
        cols.append((minmax_scaled(e, lo, rng) if lo is not None else F.lit(None).cast("double")).alias(name))
    return cur.select(S.RECORD_KEY, *cols)


def fit_feature_state(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the staged preprocessing state on labelled clean records and save it as a table."""
    train = labelled(clean_records(tables.churn_records(spark, tables_dir)))
    state = FT.fit_state(train)
    table = FT.state_table(spark, state)
    out = output_dir or fresh_dir(spark, "feature-state")
    table.write.parquet(out)
    return spark.read.parquet(out).drop("category_text")


def enriched(spark: SparkSession, tables_dir: str, records: DataFrame) -> DataFrame:
    """Records with their subscribers' region and sales channel, null where a subscriber has none on file."""
    homes = tables.subscribers(spark, tables_dir).select("subscriber_id", *SUBSCRIBER_CATEGORIES)
    return materialize(with_attributes(materialize(records, spark, "records"), homes, "subscriber_id"), spark, "enriched-records")


def model_inputs(rows: DataFrame, state: FT.FeatureState) -> DataFrame:
    return rows.select(S.RECORD_KEY, FT.packed(list(FT.scaled_feature_columns(rows, state).values())))


def prepare_enriched_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scaled inputs from labelled clean records joined with their subscribers' region and sales channel.

    Text categories become indicators like the codes do. The fitted state
    (categories, order, scaling) is saved for ``apply_enriched_state``.
    """
    rows = enriched(spark, tables_dir, labelled(clean_records(tables.churn_records(spark, tables_dir))))
    state = FT.fit_state(rows, categorical=S.CATEGORICAL_COLUMNS + SUBSCRIBER_CATEGORIES)
    FT.state_table(spark, state).write.parquet(output_dir or fresh_dir(spark, "enriched-state"))
    return model_inputs(rows, state)


def apply_enriched_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The same inputs for clean records that still await their label, from the state saved in ``state_dir``.

    Without ``state_dir`` an earlier run is made first, and only its saved state is used.
    """
    if state_dir is None:
        state_dir = fresh_dir(spark, "enriched-state")
        prepare_enriched_features(spark, tables_dir, state_dir)
    waiting = clean_records(tables.churn_records(spark, tables_dir)).where(F.col(S.LABEL).isNull())
    return model_inputs(enriched(spark, tables_dir, waiting), FT.load_state(spark, state_dir))


# -- reference SQL (DuckDB dialect), used by the tests ---------------------------------------
_CURRENT = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS _rn "
    "FROM churn_records) WHERE _rn = 1"
)


def _sql_log1p(c: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) AND {c} > -1 THEN ln(1 + CAST({c} AS DOUBLE)) END"


def _sql_feature(c: str) -> str:
    if c in S.LOG_COLUMNS:
        return _sql_log1p(c)
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


LOG_TRANSFORM_SQL = f"SELECT record_id, {', '.join(f'{_sql_log1p(c)} AS {c}' for c in S.LOG_COLUMNS)} FROM ({_CURRENT})"

FIT_CATEGORIES_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS BIGINT) AS category FROM ({_CURRENT}) WHERE churn IS NOT NULL AND {c} IS NOT NULL"
        for c in S.CATEGORICAL_COLUMNS
    )
    + "), r AS (SELECT column_name, category, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS position, "
    + "count(*) OVER (PARTITION BY column_name) AS n FROM v) "
    + "SELECT column_name, position, category, (position > 0 OR n = 1) AS kept FROM r"
)

MINMAX_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS position, min(v) AS min_value, max(v) - min(v) AS value_range "
    f"FROM (SELECT {_sql_feature(c)} AS v FROM ({_CURRENT}) WHERE churn IS NOT NULL)"
    for i, c in enumerate(S.NUMERIC_FEATURES)
)

MINMAX_TRANSFORM_SQL = (
    f"WITH cur AS ({_CURRENT}), fit AS (SELECT "
    + ", ".join(f"min({_sql_feature(c)}) AS {c}_min, max({_sql_feature(c)}) - min({_sql_feature(c)}) AS {c}_rng" for c in S.NUMERIC_FEATURES)
    + " FROM cur WHERE churn IS NOT NULL) SELECT record_id, "
    + ", ".join(
        f"CASE WHEN {_sql_feature(c)} IS NULL THEN NULL WHEN {c}_rng = 0 THEN 0.0 ELSE ({_sql_feature(c)} - {c}_min) / {c}_rng END AS {c}"
        for c in S.NUMERIC_FEATURES
    )
    + " FROM cur, fit"
)

# The kept category of each code column is read from the vocabulary saved with the staged
# model; the output names are that model's indicator columns.
_ONE_HOT_NAMES = {"complains": "complains_1", "tariff_plan": "tariff_plan_2", "status": "status_2"}

ONE_HOT_ENCODE_SQL = (
    f"WITH cur AS ({_CURRENT}), vocab AS (SELECT "
    + ", ".join(
        f"CAST(json_extract(config_json, '$.cat_params[{i}].categories[1]') AS BIGINT) AS {c}_kept"
        for i, c in enumerate(S.CATEGORICAL_COLUMNS)
    )
    + f" FROM model_configs WHERE model_id = {STAGED_MODEL}) SELECT record_id, "
    + ", ".join(
        f"CAST(coalesce(CAST({c} AS BIGINT) = {c}_kept, false) AS INTEGER) AS {_ONE_HOT_NAMES[c]}"
        for c in S.CATEGORICAL_COLUMNS
    )
    + " FROM cur, vocab"
)
