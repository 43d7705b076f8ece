"""Exact, seeded, partition-independent splits and permutations.

Each row gets a 64-bit hash of (seed, salt, key); its top ``bits`` bits are a
bucket, so rows are ordered by (bucket, hash, key) — a seeded random order that
does not depend on partitioning or row order.

Exact split (``exact_split``): the input is written once to the checkpoint
folder (cutting its lineage), then

1. one aggregation counts rows per (class, bucket) — at most
   ``classes * 2**bits`` small rows reach the driver;
2. per class, the quota ``floor(n * fraction)`` (double precision) falls inside
   one boundary bucket; only that bucket's rows are ranked, and only the
   quota-th (hash, key) pair comes back;
3. the split is one projection comparing each row with its class's cut-off,
   folded into the plan as literals — no join, no union, no sort of a class.

Permutation (``hash_positions``): position = (rows in earlier buckets of the
group) + rank within the bucket. Buckets are hash ranges, so the window work
is spread evenly over tasks; the per-bucket offsets are a small table joined
back (adaptive execution broadcasts it once it has measured it).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.sources.workspace import materialize

DEFAULT_BITS = 12


def seeded_hash(seed: int, salt: str, key: str | Column) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(str(salt)), k)


def _bucket(h: Column, bits: int) -> Column:
    return F.shiftrightunsigned(h, 64 - bits)


def exact_split(
    df: DataFrame,
    label: str,
    key: str,
    fraction: float,
    seed: int,
    salt: str,
    chosen: str = "test",
    rest: str = "train",
    bits: int = DEFAULT_BITS,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col``: exactly floor(n_class * fraction) rows of each class get ``chosen``.

    The chosen rows are those of each class smallest in (bucket, hash, key).
    """
    spark = df.sparkSession
    hashed = df.withColumn("_h", seeded_hash(seed, salt, key)).withColumn("_b", _bucket(F.col("_h"), bits))
    hashed = materialize(hashed, spark, "split-input")

    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    per_class: dict = {}
    for r in counts:
        per_class.setdefault(r[label], []).append((int(r["_b"]), int(r["n"])))

    # Per class: every bucket below `full_below` is chosen whole; `take` rows of bucket `edge` are chosen.
    plan = {}
    for cls, buckets in per_class.items():
        buckets.sort()
        total = sum(n for _, n in buckets)
        quota = int(math.floor(float(total) * float(fraction)))
        seen = 0
        full_below, edge, take = None, None, 0
        for b, n in buckets:
            if seen + n <= quota:
                seen += n
                full_below = b + 1
                continue
            edge, take = b, quota - seen
            break
        plan[cls] = (full_below if full_below is not None else 0, edge, take)

    # The cut-off inside each edge bucket: the take-th smallest (hash, key); one row per class.
    edges = [(cls, e, t) for cls, (_, e, t) in plan.items() if e is not None and t > 0]
    cut = {}
    if edges:
        cond = F.lit(False)
        for cls, e, _ in edges:
            cond = cond | ((F.col(label) == F.lit(cls)) & (F.col("_b") == F.lit(e)))
        take_of = F.lit(None).cast("long")
        for cls, _, t in edges:
            take_of = F.when(F.col(label) == F.lit(cls), F.lit(t)).otherwise(take_of)
        ranked = hashed.filter(cond).withColumn("_r", F.row_number().over(Window.partitionBy(label).orderBy("_h", key)))
        for r in ranked.filter(F.col("_r") == take_of).select(label, "_h", key).collect():
            cut[r[label]] = (r["_h"], r[key])

    chosen_cond = F.lit(False)
    for cls, (full_below, edge, _) in plan.items():
        is_cls = F.col(label) == F.lit(cls)
        c = F.col("_b") < F.lit(full_below)
        if cls in cut:
            h, k = cut[cls]
            c = c | (
                (F.col("_b") == F.lit(edge))
                & ((F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col(key) <= F.lit(k))))
            )
        chosen_cond = chosen_cond | (is_cls & c)
    return hashed.withColumn(split_col, F.when(chosen_cond, F.lit(chosen)).otherwise(F.lit(rest))).drop("_h", "_b")


def hash_positions(
    df: DataFrame, key: str, seed: int, salt: str | Column, group: list[str] | None = None, bits: int = DEFAULT_BITS, name: str = "position"
) -> DataFrame:
    """A seeded permutation 1..n of the rows (per ``group``), as column ``name``."""
    group = group or []
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    h = F.xxhash64(F.lit(int(seed)), salt_col, F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_b", _bucket(F.col("_h"), bits))
    hashed = materialize(hashed, df.sparkSession, "shuffle-input")
    counts = hashed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(running), F.lit(0))).drop("_cnt")
    rank = F.row_number().over(Window.partitionBy(*group, "_b").orderBy("_h", key))
    return (
        hashed.withColumn("_rank", rank)
        .join(offsets, [*group, "_b"])
        .withColumn(name, (F.col("_before") + F.col("_rank")).cast("bigint"))
        .drop("_h", "_b", "_before", "_rank")
    )


def deal_groups(df: DataFrame, group: str, folds: int, seed: int, tries: int = 16) -> DataFrame:
    """Add ``fold`` (1 to ``folds``), the same for all rows of a ``group``, by a seeded hash and without a shuffle.

    With few groups a hash may leave a fold empty, so the first of several hashes that
    fills the most folds is taken.
    """
    fold = lambda i: F.pmod(seeded_hash(seed, f"fold-{i}", group), F.lit(folds)).cast("int")
    filled = df.agg(*[F.size(F.collect_set(fold(i))) for i in range(tries)]).first()
    return df.withColumn("fold", fold(max(range(tries), key=lambda i: filled[i])) + 1)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int, salt: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of its key."""
    u = F.shiftrightunsigned(seeded_hash(seed, salt, key), 11).cast("double") / F.lit(float(2**53))
    return df.filter(u < F.lit(float(fraction)))
