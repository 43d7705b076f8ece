"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one before
it kept and returns them changed or thinned out, with the same columns; the last
returns the packed pieces. ``run`` applies them and writes every result to the
shared checkpoint folder, so a step survives lost executors and never repeats
the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import jobs, line_dedup, mixing, packing, simhash, toxicity
from churnkit.sources.tables import read_table
from churnkit.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are more likely harmless than toxic, by a classifier trained on the labelled ones."""
    labelled = jobs.labelled_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs, toxicity.train(labelled), score_column="__toxicity")
    return scored.where("__toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of line runs of 50 words or more; documents that repeat others in full are left empty and go."""
    cut = line_dedup.remove_repeated_runs(docs)
    changed = F.col("removed_lines") > 0
    left = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return left.withColumn("n_chars", chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each SimHash group; of a row delivered again, one stays."""
    # Ids may repeat or be null, so a document is known by its id and text; those without an id come last.
    known = docs.withColumn("__doc", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(known, shingle_words=3, max_distance=3, id_column="__doc")
    kept = groups.where(F.col("__doc") == F.col("component_id")).select("__doc").distinct()
    return known.join(kept, "__doc", "left_semi").dropDuplicates(["__doc"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words; longer ones are repeated first."""
    mix = mixing.mix(docs, jobs.SOURCE_WEIGHTS, preference=mixing.longer_first()).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    taken = docs.join(mix.withColumnRenamed("doc_id", "__taken"), F.col("doc_id").eqNullSafe(F.col("__taken")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(docs, jobs.default_tokenizer(), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
