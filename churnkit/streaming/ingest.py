"""Structured Streaming ingestion and scoring.

Each stream merges its micro-batches with ``foreachBatch`` into a merged table
(see ``sources.merged``), or writes them into folders keyed by batch id. A batch
replayed after a crash replaces its own output instead of adding to it, and
together with the checkpointed source offsets every input row is applied once.

Streams run with ``availableNow`` by default (process what has landed, then
stop); pass a processing-time trigger to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators.records import merge_late_labels, with_rules
from churnkit.operators.scoring import score_raw
from churnkit.sources.merged import MergedTable, write_batch


def file_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single landed file can be streamed."""
    return path[:-1] + "[" + path[-1] + "]"


def run(query_builder, checkpoint: str, trigger: dict | None = None):
    """Start a stream with its checkpoint; with the default trigger, wait until it has drained."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    else:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if not trigger:
        q.awaitTermination()
    return q


# -- snapshot records ----------------------------------------------------------------
RECORD_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RECORD_SCHEMA.fields)


def record_table(base: str) -> MergedTable:
    return MergedTable(f"{base}/records", RECORD_DDL, S.RECORD_KEY, S.LOAD_TIME)


def record_batch_writer(base: str):
    """foreachBatch function: quarantine rule-breaking rows, log the newest valid version per record."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = with_rules(batch)
        write_batch(checked.filter(F.size("rules") > 0).select(*S.RECORD_COLUMNS, "rules"), f"{base}/quarantine", batch_id)
        record_table(base).merge(checked.filter(F.size("rules") == 0).drop("rules"), batch_id)

    return write


def ingest_records(spark: SparkSession, source: str, base: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Stream snapshot records from ``source`` into ``base`` (records, quarantine, checkpoint)."""
    stream = file_source(spark, source, S.RECORD_SCHEMA, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(record_batch_writer(base)), f"{base}/_checkpoint", trigger)


def current_table(spark: SparkSession, base: str) -> DataFrame:
    """The upserted table: per record_id, its valid version with the greatest loaded_at."""
    return record_table(base).current(spark).select(*S.RECORD_COLUMNS)


# -- scores ---------------------------------------------------------------------------
def score_table(base: str) -> MergedTable:
    return MergedTable(f"{base}/scores", "record_id bigint, loaded_at timestamp, churn_probability double, predicted_churn int", S.RECORD_KEY, S.LOAD_TIME)


def score_batch_writer(base: str, model):
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = with_rules(batch).filter(F.size("rules") == 0).drop("rules")
        scored = score_raw(valid, model.network, model.state).select(S.RECORD_KEY, S.LOAD_TIME, "churn_probability", "predicted_churn")
        score_table(base).merge(scored, batch_id)

    return write


def score_records(spark: SparkSession, source: str, base: str, model, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Stream snapshot records and score each new valid version with ``model`` (loaded once)."""
    stream = file_source(spark, source, S.RECORD_SCHEMA, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(score_batch_writer(base, model)), f"{base}/_checkpoint", trigger)


def current_scores(spark: SparkSession, base: str) -> DataFrame:
    return score_table(base).current(spark)


# -- late label decisions ---------------------------------------------------------------
OUTCOME_DDL = "record_id bigint, churn bigint, decided_at timestamp, source string"


def decision_table(base: str) -> MergedTable:
    return MergedTable(f"{base}/decisions", OUTCOME_DDL, S.RECORD_KEY, "decided_at")


def decided(outcomes: DataFrame) -> DataFrame:
    return outcomes.where("churn IS NOT NULL").select("record_id", "churn", "decided_at", "source")


def outcome_batch_writer(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decision_table(base).merge(decided(batch), batch_id)

    return write


def ingest_outcomes(spark: SparkSession, source: str, base: str, schema, trigger: dict | None = None):
    stream = file_source(spark, source, schema)
    return run(stream.writeStream.foreachBatch(outcome_batch_writer(base)), f"{base}/_outcomes_checkpoint", trigger)


def labelled_current(spark: SparkSession, base: str) -> DataFrame:
    """Current valid records with labels filled from the streamed decisions (latest decision wins)."""
    return merge_late_labels(current_table(spark, base), decision_table(base).current(spark))
