"""The pipeline from raw documents to packed sequences, on a table with nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from churnkit.llm import simhash
from churnkit.llm.text import word_count
from churnkit.sources.tables import read_table
from churnkit.sources.workspace import materialize


def test_every_stage_works_on_what_the_one_before_kept(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd_dir), spark, "stage")
        seen[name] = docs
        assert docs.columns == columns or name == "packing"
    labels = read_table(spark, odd_dir, "labels").where("toxic = 0").select("doc_id").distinct()
    harmless = read_table(spark, odd_dir, "documents").join(labels, "doc_id", "left_semi").count()
    assert seen["toxicity"].join(labels, "doc_id", "left_semi").count() >= 0.98 * harmless
    assert simhash.near_duplicates(seen["near-duplicates"]).groupBy("component_id").count().where("count > 1").count() == 0
    words = [seen[n].select(F.sum(word_count(F.coalesce("text", F.lit(""))))).first()[0] for n in ("near-duplicates", "source mix")]
    assert 1.4 < words[1] / words[0] < 1.6
    full = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("n != end or n > 1024").count() == 0


def test_one_row_of_each_group_stays_when_rows_and_ids_repeat(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("river", "stone", "cloud"))
    rows = [(1, one), (1, one), (2, one), (3, two), (3, three), (None, one), (None, "a text without an id"), (None, "another one, quite unlike it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, one), *rows[3:5], *rows[6:]]))
