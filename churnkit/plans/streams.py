"""Streaming jobs over the landed tables.

Each job streams the landed files (``availableNow``: everything that has
landed, then stop) into a fresh folder under the checkpoint root and returns
the resulting table. Run again with the same ``base`` folder, a job resumes
from its checkpoint and applies only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.columns import cross_entropy
from churnkit.operators.scoring import score_raw
from churnkit.plans.scoring import DEFAULT_MODEL, saved_model
from churnkit.sources import tables
from churnkit.sources.workspace import fresh_dir
from churnkit.streaming import exports as SX
from churnkit.streaming import ingest as SI


def _source(tables_dir: str, name: str) -> str:
    return SI.single_file_glob(tables.table_path(tables_dir, name))


def stream_ingest_records(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stream snapshot records: quarantine rule-breaking rows, upsert the latest valid version per record."""
    base = base or fresh_dir(spark, "stream-records")
    SI.ingest_records(spark, _source(tables_dir, "churn_records"), base)
    return SI.current_table(spark, base)


def stream_score(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, base: str | None = None) -> DataFrame:
    """Score records as they arrive with a model loaded once; corrections are rescored."""
    model = saved_model(spark, tables_dir, model_id)
    base = base or fresh_dir(spark, "stream-scores")
    SI.score_records(spark, _source(tables_dir, "churn_records"), base, model)
    return SI.current_scores(spark, base)


def stream_label_metrics(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, base: str | None = None) -> DataFrame:
    """Monthly accuracy and loss of a model as snapshots and late label decisions stream in."""
    model = saved_model(spark, tables_dir, model_id)
    base = base or fresh_dir(spark, "stream-label-metrics")
    SI.ingest_records(spark, _source(tables_dir, "churn_records"), base)
    outcomes_schema = tables.churn_outcomes(spark, tables_dir).schema
    SI.ingest_outcomes(spark, _source(tables_dir, "churn_outcomes"), base, outcomes_schema)
    labelled = SI.labelled_current(spark, base).filter(F.col(S.LABEL).isNotNull())
    scored = score_raw(labelled, model.network, model.state).filter(F.col("churn_probability").isNotNull())
    n = F.count(F.lit(1))
    return scored.groupBy("snapshot_month").agg(
        n.alias("n_rows"),
        (F.lit(100.0) * F.count_if(F.col("predicted_churn") == F.col(S.LABEL)) / n).alias("accuracy_pct"),
        F.avg(cross_entropy(F.col(S.LABEL), F.col("churn_probability"))).alias("log_loss"),
    )


def stream_ingest_exports(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stream whole export files into the typed subscriber table, quarantining bad lines and rows."""
    base = base or fresh_dir(spark, "stream-exports")
    SX.ingest_exports(spark, _source(tables_dir, "export_lines"), base)
    return SX.typed_table(spark, base)
