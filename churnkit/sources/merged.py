"""Tables that batches of rows are merged into: one row per key, the newest version wins.

A merge writes only its own batch; the table is the newest version of each key
over the latest snapshot and the batches after it. Every ``compact_every``
batches the whole table is written as a new snapshot, so reading never goes
through a long history. The result does not depend on how the rows were split
into batches, on their order, or on a batch being written again after a crash.
One writer at a time may merge into a table.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.sources.tables import read_if_present


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch into its own folder; the same batch written again replaces itself."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches written so far; empty if there is none yet. A log that cannot be read raises."""
    log = read_if_present(spark, folder)
    return spark.createDataFrame([], schema + ", batch_id int") if log is None else log


def latest_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


@dataclass(frozen=True)
class MergedTable:
    """``schema`` is the table's DDL, ``version`` the column whose greatest value is a key's current row."""

    folder: str
    schema: str
    key: str
    version: str
    compact_every: int = 20

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``rows``; streams pass their batch id, other callers get the next one."""
        spark = rows.sparkSession
        if batch_id is None:
            last = read_log(spark, f"{self.folder}/changes", self.schema).agg(F.max("batch_id")).first()[0]
            batch_id = 0 if last is None else last + 1
        write_batch(latest_per_key(rows, [self.key], [F.col(self.version).desc()]), f"{self.folder}/changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(spark, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        changes = read_log(spark, f"{self.folder}/changes", self.schema)
        columns = [c for c in changes.columns if c != "batch_id"]
        snapshots = read_if_present(spark, f"{self.folder}/snapshots")
        if snapshots is not None:
            upto, path = snapshots.select(F.max(F.struct("upto", "path")).alias("s")).select("s.*").first()
            known = spark.read.parquet(path).withColumn("batch_id", F.lit(upto))
            changes = changes.where(F.col("batch_id") > upto).unionByName(known)
        return latest_per_key(changes, [self.key], [F.col(self.version).desc(), F.col("batch_id").desc()]).select(*columns)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as a snapshot of all batches up to ``upto``; it counts once it is listed."""
        path = f"{self.folder}/snapshot-{uuid.uuid4().hex[:12]}"
        self.current(spark).write.parquet(path)
        spark.createDataFrame([(upto, path)], "upto int, path string").write.mode("append").parquet(f"{self.folder}/snapshots")
