"""Holdout, validation and experiment splits, and the outputs written from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators.dedup import drop_duplicates
from churnkit.operators.records import clean_records, current_records, labelled
from churnkit.operators.split import bernoulli_sample, exact_split, hash_positions
from churnkit.sources import tables
from churnkit.sources.workspace import fresh_dir

SEED = 42
HOLDOUT_FRACTION = 0.15
VAL_FRACTION = 0.176
EXPERIMENT_FRACTION = 0.2
BATCH_SIZE = 32


def _labelled_current(spark, tables_dir) -> DataFrame:
    return labelled(current_records(tables.churn_records(spark, tables_dir)))


def holdout(df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED, rest: str = "train") -> DataFrame:
    return exact_split(df, S.LABEL, S.RECORD_KEY, fraction, seed, "holdout", "test", rest)


def staged_split(df: DataFrame, seed: int = SEED, holdout_fraction: float = HOLDOUT_FRACTION, val_fraction: float = VAL_FRACTION) -> DataFrame:
    """test (exact share per class, repeats kept) / val / train (de-duplicated, exact share per class).

    Among the non-test rows, rows equal in all 14 data columns keep only the
    smallest record_id before validation rows are drawn.
    """
    first = holdout(df, holdout_fraction, seed)
    test = first.filter(F.col("split") == "test")
    rest = drop_duplicates(first.filter(F.col("split") != "test").drop("split"), S.DATA_COLUMNS, [S.RECORD_KEY])
    second = exact_split(rest, S.LABEL, S.RECORD_KEY, val_fraction, seed, "val", "val", "train")
    return test.unionByName(second)


def experiment_split_of(df: DataFrame, seed: int = SEED, fraction: float = EXPERIMENT_FRACTION) -> DataFrame:
    """De-duplicate first (smallest record_id per data-value group), then an exact per-class test share."""
    dedup = drop_duplicates(df, S.DATA_COLUMNS, [S.RECORD_KEY])
    return exact_split(dedup, S.LABEL, S.RECORD_KEY, fraction, seed, "experiment", "test", "train")


# -- jobs ------------------------------------------------------------------------
def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly floor(0.15 n) seeded rows of each churn class held out as 'test'."""
    return holdout(_labelled_current(spark, tables_dir)).select(S.RECORD_KEY, S.LABEL, "split")


def train_val_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_split(_labelled_current(spark, tables_dir)).select(S.RECORD_KEY, S.LABEL, "split")


def experiment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment_split_of(_labelled_current(spark, tables_dir)).select(S.RECORD_KEY, S.LABEL, "split")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_split(_labelled_current(spark, tables_dir)).groupBy("split", S.LABEL).agg(F.count(F.lit(1)).alias("n_rows"))


def approx_stratified_sample(spark: SparkSession, tables_dir: str, fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> DataFrame:
    """About ``fraction`` of each class, each record kept independently by a seeded hash."""
    return bernoulli_sample(_labelled_current(spark, tables_dir), S.RECORD_KEY, fraction, seed).select(S.RECORD_KEY, S.LABEL)


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A reproducible permutation 1..n of the current records."""
    cur = current_records(tables.churn_records(spark, tables_dir)).select(S.RECORD_KEY)
    return hash_positions(cur, S.RECORD_KEY, seed, "shuffle").select(S.RECORD_KEY, "position")


def minibatch_assign(spark: SparkSession, tables_dir: str, epochs: int = 3, batch_size: int = BATCH_SIZE, seed: int = SEED) -> DataFrame:
    """Per epoch, a fresh seeded order of the staged train rows cut into batches of ``batch_size``."""
    train = staged_split(_labelled_current(spark, tables_dir)).filter(F.col("split") == "train").select(S.RECORD_KEY)
    per_epoch = train.select(S.RECORD_KEY, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    pos = hash_positions(per_epoch, S.RECORD_KEY, seed, F.concat(F.lit("epoch-"), F.col("epoch").cast("string")), ["epoch"])
    return pos.select(S.RECORD_KEY, "epoch", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("bigint").alias("batch"))


def isolate_holdout(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Carve the per-class 15% holdout and write 'test' and 'train_source' as headed CSV folders.

    Per-class counts of each side are written next to them. Returns every labelled
    current record with its split.
    """
    back = store_holdout(_labelled_current(spark, tables_dir), output_dir or fresh_dir(spark, "holdout"))
    return back.drop("source_file", S.LOAD_TIME)


# Headed CSV that keeps microseconds, quotes and outer spaces.
RECORD_CSV = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def store_holdout(records: DataFrame, out: str) -> DataFrame:
    """Split off the per-class holdout, write both sides to ``out`` with all columns, and return what was written."""
    spark = records.sparkSession
    split = holdout(records, rest="train_source").select(*[c for c in S.RECORD_COLUMNS if c in records.columns], "split")
    split.write.partitionBy("split").options(**RECORD_CSV).csv(out)
    back = spark.read.options(**RECORD_CSV).schema(split.schema).csv(out)
    back.groupBy("split", S.LABEL).count().write.option("header", True).csv(out + "-counts")
    return back


def split_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged split as headed CSV, one folder per split, and read it back."""
    split = staged_split(_labelled_current(spark, tables_dir)).select(S.RECORD_KEY, "split", *S.DATA_COLUMNS)
    out = fresh_dir(spark, "split-sink")
    split.write.partitionBy("split").option("header", True).csv(out)
    schema = "record_id bigint, " + ", ".join(f"{c} {'double' if c == 'customer_value' else 'bigint'}" for c in S.DATA_COLUMNS) + ", split string"
    back = spark.read.option("header", True).schema(schema).csv(out)
    return back.select(S.RECORD_KEY, "split", *S.DATA_COLUMNS)


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test records whose exact data copy sits in the training source, with the copy count.

    The training source is first reduced to one row per data-value group with
    its size, so the join is many-to-one and a hot group never multiplies rows.
    """
    split = holdout(_labelled_current(spark, tables_dir), rest="train_source")
    test = split.filter(F.col("split") == "test").select(S.RECORD_KEY, *S.DATA_COLUMNS)
    train_groups = (
        split.filter(F.col("split") == "train_source")
        .groupBy(*S.DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_train_copies"))
    )
    cond = [test[c].eqNullSafe(train_groups[c]) for c in S.DATA_COLUMNS]
    return test.join(train_groups, cond, "inner").select(test[S.RECORD_KEY], "n_train_copies")
