"""Streams survive restarts; training resumes exactly; raw CSV lines parse by their own header."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from churnkit.operators.records import current_records, with_rules
from churnkit.sources import tables
from churnkit.streaming import exports as SX
from churnkit.streaming import ingest as SI


def _land(spark, records, folder, months):
    part = records.filter(F.col("snapshot_month").isin(months))
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{months[0]}"))


def test_record_stream_survives_a_restart(spark, small_dir):
    records = tables.churn_records(spark, small_dir)
    months = sorted(r[0] for r in records.select("snapshot_month").distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    base = tempfile.mkdtemp(prefix="stream-")
    half = len(months) // 2
    _land(spark, records, landing, months[:half])
    SI.ingest_records(spark, f"{landing}/*", base, max_files_per_trigger=1)
    _land(spark, records, landing, months[half:])
    SI.ingest_records(spark, f"{landing}/*", base, max_files_per_trigger=1)
    # A third run finds nothing new and changes nothing.
    SI.ingest_records(spark, f"{landing}/*", base, max_files_per_trigger=1)
    got = {r["record_id"]: r["loaded_at"] for r in SI.current_table(spark, base).collect()}
    valid = with_rules(records).filter(F.size("rules") == 0).drop("rules")
    want = {r["record_id"]: r["loaded_at"] for r in current_records(valid).collect()}
    assert got == want
    quarantined = spark.read.parquet(f"{base}/quarantine").count()
    assert quarantined == with_rules(records).filter(F.size("rules") > 0).count()


def test_released_export_lines_are_not_read_again(spark):
    # Made-up export lines; the first file's header comes after its rows.
    ddl = "file_name string, line_no bigint, line string"
    batches = [[("a.csv", 2, "1,0"), ("a.csv", 3, "1,1")], [("b.csv", 1, "Age,Churn"), ("b.csv", 2, "30,1")], [("a.csv", 1, "Churn,Complains")]]
    batches += [[("a.csv", i, "0,0")] for i in range(4, 7)]
    base = tempfile.mkdtemp(prefix="long-stream-") + "/out"
    write = SX.export_batch_writer(base)
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, ddl), i)
        if i in (1, 2):
            write(spark.createDataFrame(rows, ddl), i)  # as after a crash
        assert SX.waiting_lines(spark, base, i).count() == (2 if i < 2 else 0)
    assert SX.header_table(base).current(spark).count() == 2
    got = {(r["file_name"], r["line_no"]): (r["churn"], r["complains"], r["age"]) for r in SX.typed_table(spark, base).collect()}
    assert len(got) == 6 and got["a.csv", 3] == (1, 1, None) and got["b.csv", 2] == (1, None, 30)


# Made-up export lines for the test: a byte-order mark, odd spacing, quotes, missing tokens and junk.
RAW = [
    ("f.csv", 1, "﻿ Call  Failure ,Complains,Customer  Value,Churn\r"),
    ("f.csv", 2, ' 3 , "1" ,12.5,0\r'),
    ("f.csv", 3, "NA,0,nan,1"),
    ("f.csv", 4, "   "),
    ("f.csv", 5, "﻿ Call  Failure ,Complains,Customer  Value,Churn\r"),
    ("f.csv", 6, "4,12a,1.0,0"),
    ("f.csv", 7, "4,0,1.0"),
    ("g.csv", 1, "Churn,Status"),
    ("g.csv", 2, "1,2"),
]
