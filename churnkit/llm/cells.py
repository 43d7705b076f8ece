"""Bringing rows of a bucket together for comparison, however large the bucket is.

Rows that share a bucket key have to meet pairwise. A bucket of up to
``cell_rows`` rows is one cell. A larger one is dealt into equal parts by hash,
and each pair of parts is a cell of its own, so that no task gathers the whole
bucket while every pair of rows still meets in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_cells(
    rows: DataFrame, keys: list[str], id_column: str, compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str, cell_rows: int = 4096
) -> DataFrame:
    """Apply ``compare`` to the cells of every bucket with two rows or more.

    ``compare(table, starts, parts)`` gets whole cells one after the other:
    ``starts`` holds the first row of each cell and the end of the last, and
    ``parts`` the part of each row. In a cell with two different parts only
    rows of different parts are to be compared.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / cell_rows).cast("int")
    dealt = rows.join(sizes, keys).withColumn("_parts", parts)
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), F.col(id_column)), F.col("_parts")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    low, high = F.least("_part", "_other"), F.greatest("_part", "_other")
    dealt = dealt.withColumn("_cell", F.xxhash64(*keys, low, high)).drop("_n", "_parts", "_other", *keys)
    dealt = dealt.repartition("_cell").sortWithinPartitions("_cell", "_part", id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "_cell"):
            out = compare(table, starts, table["_part"].to_numpy())
            yield from out.combine_chunks().to_batches()

    return dealt.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream of rows sorted by ``key`` into tables of whole groups, with the bounds of the groups."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        k = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(k, k[-1]))
        if last or (kept and kept[-1][key][0].as_py() != k[0]):
            kept.append(batch.slice(0, last))
            yield _bounded(kept, key)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield _bounded(kept, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    k = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(k[1:] != k[:-1]) + 1, [len(k)]])


class Labels:
    """Union-find over row numbers, to keep only links that join something new."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        p = self.parent
        while p[i] != i:
            p[i] = p[p[i]]
            i = p[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        a, b = self.root(i), self.root(j)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True
