"""Exact duplicates by composable polynomial fingerprints.

A text is compared without its white space. Its UTF-8 bytes are the coefficients
of a polynomial, evaluated at two fixed points modulo a prime. The values of
separate chunks combine: the value of ``AB`` is the value of ``A`` shifted by
the length of ``B``, plus the value of ``B``. All chunks of a long text are
therefore hashed side by side.

Equal fingerprints are only candidates. Their texts are cut into chunks and each
chunk number's smallest and largest text are compared, an aggregation that
streams and never holds a group. If they ever differ, the texts themselves
decide for that fingerprint.

Edge cases: null counts as empty, and all empty texts are equal; of equal texts
the one with most characters before normalising stays, then the smallest id (a
null id comes last); rows that repeat an id and a text are copies like others,
and exactly one row of every group is ``kept``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import WHITE_SPACE, text_or_empty
from churnkit.operators.records import with_attributes
from churnkit.sources.workspace import materialize

PRIME = (1 << 31) - 1
POINTS = (1_103_515_245, 48_271_829)
HASH_CHUNK = 4096  # byte x power x chunk stays below 2**53: exact in double precision
COMPARE_CHUNK = 1 << 16


def normalised(column: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(column), WHITE_SPACE, "")


def powers() -> np.ndarray:
    """For each point, its powers from HASH_CHUNK - 1 down to 0."""
    out = np.ones((HASH_CHUNK, len(POINTS)))
    for i in range(HASH_CHUNK - 2, -1, -1):
        out[i] = [int(out[i + 1, k]) * x % PRIME for k, x in enumerate(POINTS)]
    return out


def chunk_values(data: bytes, table: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """(length, values) of each chunk of ``data``, all full chunks evaluated at once."""
    a = np.frombuffer(data, np.uint8)
    full = len(a) // HASH_CHUNK
    out = []
    for i in range(0, full, 256):
        part = a[i * HASH_CHUNK : min(i + 256, full) * HASH_CHUNK].reshape(-1, HASH_CHUNK)
        out += [(HASH_CHUNK, tuple(int(v) % PRIME for v in row)) for row in part.astype(np.float64) @ table]
    rest = a[full * HASH_CHUNK :]
    if len(rest):
        out.append((len(rest), tuple(int(v) % PRIME for v in rest.astype(np.float64) @ table[-len(rest) :])))
    return out


def combine(left: tuple[int, tuple[int, ...]], right: tuple[int, tuple[int, ...]]) -> tuple[int, tuple[int, ...]]:
    """The (length, values) of two texts in a row, from those of each."""
    n = right[0]
    return left[0] + n, tuple((a * pow(x, n, PRIME) + b) % PRIME for a, b, x in zip(left[1], right[1], POINTS))


def fingerprint_of(data: bytes, table: np.ndarray) -> int:
    whole = (0, (0,) * len(POINTS))
    for chunk in chunk_values(data, table):
        whole = combine(whole, chunk)
    return whole[1][0] << 31 | whole[1][1]


def fingerprint(text: Column, bits: int = 62) -> Column:
    """The polynomial fingerprint of a text as a non-negative long of up to ``bits`` bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        table, mask = powers(), (1 << bits) - 1
        return pd.Series([fingerprint_of(t.encode(), table) & mask for t in texts], dtype="int64")

    return of(text)


def _differing(candidates: DataFrame) -> DataFrame:
    """Fingerprints (fp, size) under which some chunk differs between texts."""
    n_chunks = F.ceil(F.length("norm") / COMPARE_CHUNK).cast("int")
    chunks = candidates.where("size > 0").select(
        "fp", "size", "norm", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("no")
    )
    chunk = F.substring("norm", F.col("no") * COMPARE_CHUNK + 1, F.lit(COMPARE_CHUNK))
    ends = chunks.select("fp", "size", "no", chunk.alias("chunk")).groupBy("fp", "size", "no").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return ends.where("low != high").select("fp", "size").distinct()


def exact_duplicates(docs: DataFrame, keep: dict[str, Column] | None = None, id_column: str = "doc_id", text_column: str = "text", bits: int = 62) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, and the columns of ``keep``.

    ``keep`` maps names to expressions over ``norm``, the text without white
    space; they are computed in the same scan as the fingerprint.
    """
    spark = docs.sparkSession
    keep = keep or {}
    base = docs.select(
        F.col(id_column).alias("_id"),
        F.length(text_or_empty(text_column)).alias("chars"),
        F.xxhash64(F.col(text_column)).alias("mark"),
        normalised(text_column).alias("norm"),
    )
    slim = base.select(
        "_id", "chars", "mark", F.octet_length("norm").alias("size"), fingerprint(F.col("norm"), bits).alias("fp"), *[c.alias(f"_k_{n}") for n, c in keep.items()]
    )
    slim = materialize(slim.withColumn("row", F.monotonically_increasing_id()), spark, "text-fingerprints")
    groups = slim.groupBy("fp", "size").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = slim.join(groups, ["fp", "size"], "left_semi").select("_id", "mark", "fp", "size").distinct()
    same = F.col("d._id").eqNullSafe(F.col("r._id")) & (F.col("d.mark") == F.col("r.mark"))
    candidates = base.alias("d").join(rows.alias("r"), same).select("d._id", "d.mark", "r.fp", "r.size", "norm")
    differing = materialize(_differing(candidates), spark, "differing-texts")
    if differing.take(1):
        clash = candidates.join(differing, ["fp", "size"])
        variants = clash.groupBy("fp", "size", "norm").agg(F.min(F.struct("_id", "mark")).alias("v"))
        of_row = clash.join(variants, ["fp", "size", "norm"]).select("_id", "mark", F.to_json("v").alias("variant")).distinct()
        same = F.col("s._id").eqNullSafe(F.col("v._id")) & (F.col("s.mark") == F.col("v.mark"))
        slim = slim.alias("s").join(of_row.alias("v"), same, "left").select("s.*", "variant")
    else:
        slim = slim.withColumn("variant", F.lit(None).cast("string"))
    slim = slim.withColumn("group", F.struct("fp", "size", F.coalesce("variant", F.lit("")).alias("variant"))).drop("variant")
    order = F.struct(-F.col("chars"), F.col("_id").isNull(), F.col("_id"), F.col("row"))
    kept = slim.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first"))
    # Groups that hold a large share of all rows meet their summary by broadcast, and stay in their tasks.
    return with_attributes(slim, kept, "group").select(
        F.col("_id").alias(id_column),
        F.col("first._id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        *[F.col(f"_k_{n}").alias(n) for n in keep],
    )
