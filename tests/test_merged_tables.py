"""Merging rows into a table gives the same result in any order, in parts, and again."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnkit.operators.records import current_records
from churnkit.plans import landing
from churnkit.sources import tables
from churnkit.sources.merged import MergedTable

SCHEMA = "id bigint, v int, text string"


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_parts_order_and_repeats_do_not_matter(spark, compact_every):
    rows = [(i % 40, i // 40, f"{i % 40}-{i // 40}") for i in range(120)]
    parts = [spark.createDataFrame(rows[i::3], SCHEMA) for i in range(3)]
    want = {(i, 2, f"{i}-2") for i in range(40)}
    for order in ([0, 1, 2], [2, 0, 1, 1, 2]):
        table = MergedTable(tempfile.mkdtemp(prefix="merged-"), SCHEMA, "id", "v", compact_every)
        assert table.current(spark).count() == 0
        for i in order:
            table.merge(parts[i])
        got = table.current(spark).collect()
        assert len(got) == 40 and {tuple(r) for r in got} == want


def test_a_batch_written_again_changes_nothing(spark):
    table = MergedTable(tempfile.mkdtemp(prefix="merged-"), SCHEMA, "id", "v", 2)
    first, second = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], SCHEMA), spark.createDataFrame([(1, 2, "c")], SCHEMA)
    for batch_id, rows in [(0, first), (1, second), (1, second)]:
        table.merge(rows, batch_id)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [(1, 2, "c"), (2, 1, "b")]


def test_landed_records_merge_into_an_existing_table(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="records-")
    landing.upsert_records(spark, odd_dir, target)
    again = landing.upsert_records(spark, odd_dir, target)
    want = current_records(tables.churn_records(spark, odd_dir)).select("record_id", "loaded_at", "source_file")
    assert again.select(*want.columns).exceptAll(want).count() == 0 and again.count() == want.count()


def test_rule_breaking_rows_go_to_quarantine(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    got = landing.validate_records(spark, odd_dir, out)
    kept = spark.read.parquet(out)
    assert kept.count() == got.count() > 0 and "customer_value" in kept.columns
    assert kept.where(F.size("rules") == 0).count() == 0
