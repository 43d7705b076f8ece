"""Streaming ingestion of raw CSV export files into the typed subscriber table.

Every file is parsed with its own header. Headers are kept, and lines that
arrive before the header of their file wait for it, so a file may be spread over
several micro-batches in any order. Each batch writes anew the lines that still
wait, and reads only those of the batch before it, so its cost depends on what
arrives and waits, not on how long the stream has run. Headers, one line per file,
are a merged table with snapshots. Typed rows, unparsable lines and
rule-breaking rows are written per batch id; the typed table is the set of
rows keyed by (file_name, line_no), so a file seen again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.sources import exports as X
from churnkit.sources.merged import MergedTable, latest_per_key, read_log, write_batch
from churnkit.streaming.ingest import file_source, run

LINES_DDL = "file_name string, line_no bigint, line string"
TYPED_DDL = "file_name string, line_no bigint, " + ", ".join(
    f"{c} {'double' if c in S.DOUBLE_DATA_COLUMNS else 'bigint'}" for c in S.DATA_COLUMNS
)


def header_table(base: str) -> MergedTable:
    """The first line of each file; the first batch that brings one counts."""
    return MergedTable(f"{base}/headers", "file_name string, line_no bigint, line string, earliness bigint", "file_name", "earliness")


def waiting_lines(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """The lines without a header after batch ``batch_id``; none before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], LINES_DDL)
    return spark.read.schema(LINES_DDL).parquet(f"{base}/waiting/batch_id={batch_id}")


def export_batch_writer(base: str):
    from churnkit.operators.records import validation_rules_where_present

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again starts from the same waiting lines, and its headers replace their own first copy.
        spark = batch.sparkSession
        batch = batch.select("file_name", "line_no", "line").persist()
        header_table(base).merge(batch.where("line_no = 1").withColumn("earliness", F.lit(-batch_id).cast("bigint")), batch_id)
        known = header_table(base).current(spark)
        lines = batch.where("line_no > 1").unionByName(waiting_lines(spark, base, batch_id - 1))
        write_batch(lines.join(known, "file_name", "left_anti"), f"{base}/waiting", batch_id)
        # The lines are parsed once and kept while their three outputs are written.
        parsed = X.parse_body(lines, X.header_names(known), "line_no").persist()
        write_batch(X.rejected_of(parsed), f"{base}/rejected", batch_id)
        rows = X.rows_of(parsed).withColumn("rules", validation_rules_where_present(F.col("present")))
        write_batch(rows.filter(F.size("rules") > 0).select("file_name", "line_no", "rules"), f"{base}/quarantine", batch_id)
        write_batch(rows.filter(F.size("rules") == 0).select("file_name", "line_no", *S.DATA_COLUMNS), f"{base}/typed", batch_id)
        parsed.unpersist()
        batch.unpersist()

    return write


def ingest_exports(spark: SparkSession, source: str, base: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    stream = file_source(spark, source, LINES_DDL, max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(export_batch_writer(base)), f"{base}/_checkpoint", trigger)


def typed_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per (file_name, line_no) across all batches."""
    typed = read_log(spark, f"{base}/typed", TYPED_DDL)
    return latest_per_key(typed, ["file_name", "line_no"], [F.col("batch_id").desc()]).select("file_name", "line_no", *S.DATA_COLUMNS)
