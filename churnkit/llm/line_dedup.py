"""Removing repeated runs of lines with a suffix array over line ids.

Every document is a sequence of line ids. A run of lines that holds at least
``min_words`` words and stands earlier in the collection (by document id, then
line) is deleted; the first copy stays. Deleting all late *minimal* runs, those
that fall short of ``min_words`` once a line is taken off their end or their
start, deletes exactly the lines of all late maximal runs.

The suffix array is built by distributed prefix doubling: suffixes are ranked by
their first line, then by 2, 4, 8 ... lines, each time by sorting the pairs of
ranks of their halves. Only suffixes that still share their rank go on, so the
table shrinks quickly, and a minimal run has no more lines than ``min_words``,
which bounds the rounds. Suffixes that share a prefix of any length are an
interval of the array, named by the ranks of the prefix's first and last 2^k
lines. The smallest position in each interval is its first copy.

Blank lines belong to the line before them. Edge cases: null and empty texts
have no lines and stay as they are; a document without an id comes last; rows
that repeat both id and text are one document delivered twice, and get the same
result; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.sources.workspace import materialize

MARK = "mark"


# -- lines and minimal runs --------------------------------------------------------------
def lines_of(text: str) -> list[str]:
    """Lines that hold a word, each with the blank lines after it; leading blank lines go with the first."""
    out: list[str] = []
    lead = ""
    for line in text.split("\n"):
        if line.encode().split():
            out.append(lead + line)
            lead = ""
        elif out:
            out[-1] += "\n" + line
        else:
            lead += line + "\n"
    return out


def minimal_runs(words: np.ndarray, min_words: int) -> np.ndarray:
    """(first line, lines) of every run that has ``min_words`` words but not without its last, or first, line."""
    total = np.concatenate([[0], np.cumsum(words)])
    n = len(words)
    start = np.arange(n)
    end = np.searchsorted(total, total[:-1] + min_words)  # shortest run from each start
    forward = np.stack([start, end - start], axis=1)[end <= n]
    stop = np.arange(1, n + 1)
    begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # shortest run up to each end
    backward = np.stack([begin, stop - begin], axis=1)[begin >= 0]
    return np.unique(np.concatenate([forward, backward]), axis=0)


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line: document (id and key), line number, the line's 128-bit id, and the lengths of runs that start there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                cols: list[list] = [[], [], [], [], [], []]
                for key, doc, text in zip(*(part[c].to_pylist() for c in ("id", "doc", "text"))):
                    lines = [x.strip().encode() for x in lines_of(text or "")]
                    if not lines:
                        continue
                    runs: list[list[int]] = [[] for _ in lines]
                    for first, n in minimal_runs(np.array([len(x.split()) for x in lines]), min_words).tolist():
                        runs[first].append(n)
                    cols[0] += [key] * len(lines)
                    cols[1] += [doc] * len(lines)
                    cols[2] += range(len(lines))
                    digests = np.array([xxhash.xxh3_128_digest(x) for x in lines], "V16").view(">i8").astype(np.int64)
                    cols[3] += digests[0::2].tolist()
                    cols[4] += digests[1::2].tolist()
                    cols[5] += runs
                types = [part["id"].type, pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(cols, types)], names=["id", "doc", "no", "high", "low", "runs"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, doc long, no int, high long, low long, runs array<int>")


# -- suffix array ------------------------------------------------------------------------
def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Join ``groups``, a stored row per key with its number of rows ``copies``, to the rows.

    Groups with over a thousandth of all ``total`` rows, fewer than 1,000, are broadcast, so
    their rows stay where they are; only the others are shuffled.
    """
    large = F.col("copies") > total / 1000
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(groups.where(~large), keys))


def _ranked(suffixes: DataFrame, keys: list[str], total: int) -> DataFrame:
    """(doc, no, rank) of suffixes whose ``keys`` occur more than once; ranks are in the order of the keys.

    Equal keys are counted before they are sorted, so a very common one is a
    single row of the sort.
    """
    shared = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    order = materialize(shared.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), suffixes.sparkSession, "ranks")
    return _join_groups(suffixes, order, keys, total).select("doc", "no", F.col("place").alias("rank"))


def suffix_ranks(lines: DataFrame, max_lines: int) -> DataFrame:
    """(doc, no, level, rank): the ranks of suffixes by their first 2^level lines, where shared.

    ``max_lines`` is the longest prefix that the ranks have to tell apart.
    """
    spark = lines.sparkSession
    ranks = materialize(_ranked(lines, ["high", "low"], lines.count()), spark, "suffixes")
    levels = [ranks.withColumn("level", F.lit(0))]
    level = 1
    while 1 << level <= max_lines:
        half = 1 << (level - 1)
        after = ranks.select("doc", (F.col("no") - half).alias("no"), F.col("rank").alias("next"))
        ranks = materialize(_ranked(ranks.join(after, ["doc", "no"]), ["rank", "next"], ranks.count()), spark, "suffixes")
        if not ranks.take(1):
            break
        levels.append(ranks.withColumn("level", F.lit(level)))
        level += 1
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


# -- repeated runs -----------------------------------------------------------------------
def repeated_lines(lines: DataFrame) -> DataFrame:
    """(doc, lines): the numbers of each document's lines to delete."""
    runs = lines.select("id", "doc", "no", F.explode("runs").alias("n"))
    longest = lines.agg(F.max(F.array_max("runs"))).first()[0]
    ranks = suffix_ranks(lines.select("doc", "no", "high", "low"), longest or 0)
    level = F.floor(F.log2(F.col("n") + F.lit(0.5))).cast("int")
    runs = runs.withColumn("level", level).withColumn("tail", (F.col("no") + F.col("n") - F.expr("shiftleft(1, level)")).cast("int"))
    head = ranks.select("doc", "no", "level", F.col("rank").alias("first"))
    tail = ranks.select("doc", F.col("no").alias("tail"), "level", F.col("rank").alias("last"))
    found = runs.join(head, ["doc", "no", "level"]).join(tail, ["doc", "tail", "level"])
    found = materialize(found.select("id", "doc", "no", "n", "first", "last"), lines.sparkSession, "runs")
    interval = ["n", "first", "last"]
    place = F.struct(F.col("id").isNull(), F.col("id"), F.col("doc"), F.col("no"))
    copies = found.groupBy(*interval).agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = materialize(copies, lines.sparkSession, "repeated-runs")
    late = _join_groups(found, copies, interval, found.count()).where(place > F.col("original"))
    return late.select("doc", F.explode(F.sequence("no", F.col("no") + F.col("n") - 1)).alias("no")).groupBy("doc").agg(F.collect_set("no").alias("lines"))


def _without(text: Column, lines: Column) -> Column:
    """The text without the lines of these numbers."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for text, late in zip(texts, numbers):
            gone = set() if late is None else set(late)
            out.append(None if text is None else "\n".join(x for i, x in enumerate(lines_of(text)) if i not in gone))
        return pd.Series(out, dtype=object)

    return cut(text, lines)


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with later copies of repeated runs cut from their text, and ``removed_lines`` (long) added."""
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    lines = _lines(docs.select(F.col(id_column).alias("id"), key.alias("doc"), F.col(text_column).alias("text")), min_words)
    lines = materialize(lines, docs.sparkSession, "lines").dropDuplicates(["doc", "no"])
    late = repeated_lines(lines).select(F.col("doc").alias("__doc"), F.col("lines").alias("__lines"))
    joined = docs.withColumn("__key", key).join(late, F.col("__key") == F.col("__doc"), "left")
    changed = F.col("__lines").isNotNull()
    text = F.when(changed, _without(F.when(changed, F.col(text_column)), F.col("__lines"))).otherwise(F.col(text_column))
    return joined.select(
        *[text.alias(c) if c == text_column else F.col(c) for c in docs.columns if c != "removed_lines"],
        F.when(changed, F.size("__lines")).otherwise(0).cast("bigint").alias("removed_lines"),
    )
