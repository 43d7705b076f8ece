"""Near-duplicate vectors by iterative quantisation.

A rotation of the vectors' principal axes is learned so that the signs of the
rotated values form balanced binary codes that keep angles. Each code is cut
into substrings; vectors that agree in a whole substring meet in that
substring's table, and are then ranked by the cosine of the original vectors in
double precision. Several rotations give more tables, and so a higher recall;
short vectors, and vectors with much in common, need more of them.

The rotations are fitted on a bounded sample (``fit_rows``); every vector is
indexed. Equal vectors are joined first, so copies never meet one by one.

Edge cases: vectors of different lengths never link, and each length has its own
rotations; a vector that is null, zero, or holds a null or non-finite value links
with nothing, nor does one without a label; rows that repeat an id are separate
vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.cells import Labels, compare_in_cells
from churnkit.llm.components import connected_components
from churnkit.sources.workspace import materialize

BLOCK = 1024


# -- codes ---------------------------------------------------------------------------
def unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1, as only their angles count."""
    x = x.astype(np.float64)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), np.finfo(np.float64).tiny)


def pairs_at(x: np.ndarray, cosine: float, rng: np.random.Generator, n: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Vectors drawn from ``x``, and for each a partner at just this cosine: half of them off in any direction, half as the vectors differ."""
    i = rng.integers(len(x), size=n)
    off = x[i] - x[(i + rng.integers(1, len(x), size=n)) % len(x)]
    off[: n // 2] = rng.normal(size=(n // 2, x.shape[1]))
    off -= (off * x[i]).sum(axis=1, keepdims=True) * x[i]
    return x[i], unit(cosine * x[i] + np.sqrt(max(0.0, 1 - cosine**2)) * unit(off))


def fit_rotations(
    x: np.ndarray, min_cosine: float, bits: int, rotations: int, min_recall: float, max_rotations: int, seed: int = 42, rounds: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    """(mean, axes): ``axes[r]`` maps centred unit vectors to the values whose signs are code ``r``.

    Rotations are added until ``min_recall`` of made-up pairs at ``min_cosine`` meet in a table.
    There are none if the vectors are too few to tell their axes.
    """
    mean = x.mean(axis=0)
    if len(x) < 4 * x.shape[1]:
        return mean, np.zeros((0, x.shape[1], x.shape[1]))
    _, axes = np.linalg.eigh(np.cov((x - mean).T) + 1e-12 * np.eye(x.shape[1]))
    v = (x - mean) @ axes
    rng = np.random.default_rng(seed)
    one, other = pairs_at(x, min_cosine, np.random.default_rng(seed + 1))
    met = np.zeros(len(one), bool)
    out: list[np.ndarray] = []
    while len(out) < rotations or (met.reshape(2, -1).mean(axis=1).min() < min_recall and len(out) < max_rotations):
        r = np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0]
        for _ in range(rounds):  # the nearest corners for the rotation, then the nearest rotation for the corners
            u, _, w = np.linalg.svd(v.T @ np.where(v @ r >= 0, 1.0, -1.0))
            r = u @ w
        out.append(axes @ r)
        met |= (substrings(one, mean, out[-1:], bits) == substrings(other, mean, out[-1:], bits)).any(axis=1)
    return mean, np.stack(out)


def substrings(x: np.ndarray, mean: np.ndarray, axes: np.ndarray | list[np.ndarray], bits: int) -> np.ndarray:
    """The codes' substrings as integers, one column per table; without axes, one table in which all vectors meet."""
    if not len(axes):
        return np.zeros((len(x), 1), np.int32)
    cols = []
    for a in axes:
        code = (x - mean) @ a >= 0
        for s in range(0, max(1, code.shape[1] // bits) * bits, bits):
            part = code[:, s : s + bits]
            cols.append(part @ (1 << np.arange(part.shape[1])))
    return np.stack(cols, axis=1).astype(np.int32)


# -- comparison ------------------------------------------------------------------------
def _compare(min_cosine: float):
    """Count each vector's links in a cell, and keep as few links as connect the linked vectors."""

    def run(table: pa.Table, starts: np.ndarray, parts: np.ndarray) -> pa.Table:
        n = table.num_rows
        node, copies, no = (table[c].to_numpy() for c in ("node", "copies", "table"))
        vectors, tables = (table[c].combine_chunks() for c in ("embedding", "keys"))
        links = np.zeros(n, np.int64)
        a, b = [], []
        for s, e in zip(starts, starts[1:]):
            two_parts = parts[s] != parts[e - 1]
            split = s + int(np.searchsorted(parts[s:e], parts[s], side="right")) if two_parts else e
            labels = Labels(e - s)
            # All vectors of a cell have one length.
            x = unit(vectors[s:e].flatten().to_numpy().reshape(e - s, -1))
            keys = tables[s:e].flatten().to_numpy().reshape(e - s, -1)[:, : int(no[s])]
            for i in range(s, split, BLOCK):
                for j in range(split if two_parts else i, e, BLOCK):
                    p, q = np.nonzero(x[i - s : min(i + BLOCK, split) - s] @ x[j - s : min(j + BLOCK, e) - s].T >= min_cosine)
                    p, q = p + i, q + j
                    later = p < q
                    p, q = p[later], q[later]
                    # A pair that already met in an earlier table was counted there.
                    new = ~(keys[p - s] == keys[q - s]).any(axis=1)
                    p, q = p[new], q[new]
                    np.add.at(links, p, copies[q])
                    np.add.at(links, q, copies[p])
                    fresh = labels.parent[p - s] != labels.parent[q - s]
                    for u, v in zip(p[fresh], q[fresh]):
                        if labels.join(int(u - s), int(v - s)):
                            a.append(u), b.append(v)
        some = np.flatnonzero(links)
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return pa.table(
            {
                "node": np.concatenate([node[some], node[a]]),
                "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
                "other": pa.array(np.concatenate([node[some], node[b]])),
            }
        )

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    substring_bits: int = 12,
    rotations: int = 2,
    min_recall: float = 0.95,
    max_rotations: int = 64,
    fit_rows: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cell_rows: int = 4096,
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    ``rotations`` is the least number of rotations. More are added, up to ``max_rotations``,
    until the share of pairs at ``min_cosine`` that meet is estimated at ``min_recall``.
    """
    spark = vectors.sparkSession
    v = F.col(vector_column)
    rows = vectors.select(F.col(id_column).alias("_id"), F.col(label_column).alias("label"), v.alias("embedding"))
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    nonzero = F.exists("embedding", lambda e: e != 0)
    node = F.xxhash64("label", "embedding")
    rows = rows.withColumn("node", F.when(F.col("label").isNotNull() & finite & nonzero, node))
    classes = rows.where("node is not null").groupBy("node", "label", "embedding").agg(F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes, spark, "distinct-vectors")
    fitted = {}
    for (width,) in classes.groupBy(F.size("embedding").alias("width")).count().where("count > 1").select("width").collect():
        of_width = classes.where(F.size("embedding") == width).select("embedding")
        sample = of_width.orderBy(F.xxhash64(F.lit(7), "node")).limit(fit_rows).toPandas()
        fitted[width] = fit_rotations(unit(np.stack(sample["embedding"])), min_cosine, substring_bits, rotations, min_recall, max_rotations)
    if not fitted:
        found = spark.createDataFrame([], "node long, links long, other long")
    else:

        @F.pandas_udf("array<int>")
        def codes(x: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(x), dtype=object)
            widths = x.map(len).to_numpy()
            for width in set(widths) & set(fitted):
                at = np.flatnonzero(widths == width)
                out.iloc[at] = pd.Series(list(substrings(unit(np.stack(x.iloc[at])), *fitted[width], substring_bits)), index=at)
            return out

        coded = classes.withColumn("keys", codes("embedding"))
        tables = coded.select("node", "label", "copies", "embedding", "keys", F.posexplode("keys").alias("table", "key"))
        # The table's number is needed inside a cell as well as to form it.
        tables = tables.withColumn("bucket", F.xxhash64("label", F.size("embedding"), "table", "key"))
        tables = tables.drop("label", "key")
        found = compare_in_cells(tables, ["bucket"], "node", _compare(min_cosine), "node long, links long, other long", cell_rows)
        found = materialize(found, spark, "vector-links")
    groups = connected_components(found.where("node != other").select("node", "other"))
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    first = rows.where("node is not null").groupBy("node").agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    placed = first.join(direct, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("low"))
    placed = placed.join(lowest, "component").select("node", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    out = rows.select("_id", "node").join(placed, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("_id")).otherwise(F.col("low"))
    return out.select(
        F.col("_id").alias(id_column),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("_id").eqNullSafe(component).alias("kept"),
    )
