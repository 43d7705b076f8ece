"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set if it is set in over half of
the hashes of the document's word shingles. Two fingerprints are linked when
they differ in at most ``max_distance`` bits, and links chain to groups.

Copies fall together first, as equal fingerprints. The 64 bits are then cut into
``max_distance + 2`` blocks: two fingerprints within the distance agree in at
least two blocks, so they meet in the table of those two. Inside such a bucket
the comparison is bit-sliced (see ``within_distance``).

Edge cases: null and empty texts have no shingle and the fingerprint zero, and
are linked like any other; a text with fewer words than a shingle is one
shingle; rows that repeat an id stay separate rows of one group; a group whose
ids are all null has a null group id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.cells import Labels, compare_in_cells
from churnkit.llm.components import connected_components
from churnkit.sources.workspace import materialize

BITS = 64
SEED = 42


# -- fingerprints ------------------------------------------------------------------
def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, over the XXH64 hashes of its lower-cased (A-Z) word shingles."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(ends) - k] + 1])
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts.tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in pairs), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 255):  # sums of up to 255 bits fit a byte
        bits = np.unpackbits(hashes[i : i + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


# -- bit-sliced comparison -----------------------------------------------------------
def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Vertical layout: row j holds bit j of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, np.uint64)
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within_distance(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Which stored fingerprints differ from each query in at most ``radius`` bits, as packed bits.

    The distances of 64 stored fingerprints grow at once: each plane's
    differences are added to bitwise counters by carry-save steps. Counters
    start so that passing the radius carries out of the highest one. A query
    leaves a block of fingerprints as soon as all of them have passed it.
    """
    n_counters = max(1, int(radius).bit_length())
    start = (1 << n_counters) - 1 - radius
    width = planes.shape[1]
    result = np.zeros((len(queries), width), np.uint64)
    alive = np.arange(len(queries))
    full = ~np.uint64(0)
    counters = [np.full((len(queries), width), full if start >> b & 1 else 0, np.uint64) for b in range(n_counters)]
    over = np.zeros((len(queries), width), np.uint64)
    for j in range(BITS):
        bit = queries[alive] >> np.uint64(j) & np.uint64(1)
        carry = planes[j][None, :] ^ (np.uint64(0) - bit)[:, None]
        for c in counters:
            c ^= carry
            carry = carry & ~c
        over |= carry
        if j % 8 == 7:
            on = (over != full).any(axis=1)
            if not on.all():
                alive, over, counters = alive[on], over[on], [c[on] for c in counters]
                if not len(alive):
                    return result
    result[alive] = ~over
    return result


def _links_of_cell(fps: np.ndarray, parts: np.ndarray, radius: int, block: int = 1024) -> list[tuple[int, int]]:
    """Links that join the linked rows of one cell, as few as connect them."""
    n = len(fps)
    if n == 2:
        return [(0, 1)] if (int(fps[0]) ^ int(fps[1])).bit_count() <= radius else []
    labels, out = Labels(n), []
    split = int(np.searchsorted(parts, parts[0], side="right")) if parts[0] != parts[-1] else n
    low = split if split < n else 0  # rows of two parts: the second against the first
    for b in range(0, split, block):
        stored = fps[b : min(b + block, split)]
        planes = bit_planes(stored)
        for q in range(low, n, block):
            if low == 0 and q + block <= b:
                continue
            hits = within_distance(fps[q : q + block], planes, radius)
            for i in np.flatnonzero(hits.any(axis=1)):
                near = np.flatnonzero(np.unpackbits(hits[i].view(np.uint8), bitorder="little")[: len(stored)]) + b
                fresh = near[labels.parent[near] != labels.parent[q + i]]
                out += [(q + int(i), int(j)) for j in fresh if labels.join(q + int(i), int(j))]
    return out


def _compare(radius: int):
    def run(table: pa.Table, starts: np.ndarray, parts: np.ndarray) -> pa.Table:
        fps = table["fp"].to_numpy().view(np.uint64)
        sizes = np.diff(starts)
        a, b = [], []
        two = starts[:-1][sizes == 2]  # most buckets hold two rows: compare them all at once
        near = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= radius]
        a.append(near), b.append(near + 1)
        for s, e in zip(starts[:-1][sizes > 2], starts[1:][sizes > 2]):
            links = np.array(_links_of_cell(fps[s:e], parts[s:e], radius), np.int64).reshape(-1, 2) + s
            a.append(links[:, 0]), b.append(links[:, 1])
        signed = fps.view(np.int64)
        return pa.table({"a": signed[np.concatenate(a)], "b": signed[np.concatenate(b)]})

    return run


# -- groups --------------------------------------------------------------------------
def fingerprint_links(fingerprints: DataFrame, max_distance: int, cell_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``fp``) within the distance."""
    n_blocks = max_distance + 2
    bounds = [round(i * BITS / n_blocks) for i in range(n_blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    tables = []
    for i, (x, y) in enumerate(combinations(masks, 2)):
        signed = int(np.uint64(x | y).astype(np.int64))
        tables.append(F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(signed)).alias("key")))
    rows = fingerprints.select("fp", F.inline(F.array(*tables)))
    return compare_in_cells(rows, ["table", "key"], "fp", _compare(max_distance), "a long, b long", cell_rows)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``, the smallest id of its group."""
    spark = docs.sparkSession
    marked = docs.select(F.col(id_column).alias("_id"), fingerprint(F.col(text_column), shingle_words).alias("fp"))
    marked = materialize(marked, spark, "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    placed = distinct.join(groups, F.col("fp") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fp"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fp = placed.join(first, "component").select("fp", "component_id")
    return marked.join(of_fp, "fp").select(F.col("_id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id")
