"""Scoring text with an interpolated modified Kneser-Ney model.

The model is a table of word pairs with their counts, and a table of words with
all that the smoothing needs. Both are counted over the whole training text in
Spark and stored as sorted arrays of 64-bit hashes, in shards by hash range.
Workers memory-map the shards, so a model may be far larger than their memory,
and look up a batch of text in hash order.

The smoothing needs, for each word, with how many different words it occurs, and
each pair has to be counted once for that. Instead of gathering the pairs again,
a second pass over the text gives each occurrence of a pair one n-th of a pair,
n being the pair's count.

The shards lie below ``spark.checkpoint.dir``, which has to be a folder that all
machines have mounted.

Words are cut at ASCII white space, with A-Z in lower case. Every text ends with
an end token, which is also what the first word of a text follows. Edge cases: a
null text counts as empty and has the end token alone; unknown words share one
place in the vocabulary; without any training text all words are unknown.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.sources.workspace import fresh_dir

END = b"\xff"  # no byte of UTF-8 text
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
PART_CHARS = 1_000_000
BATCH_TOKENS = 2_000_000


# -- tokens --------------------------------------------------------------------------
class Hasher:
    """Hashes of all words of many texts at once, as polynomials modulo 2**64 over their bytes."""

    def __init__(self) -> None:
        rng = np.random.default_rng(20)
        self.value = rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            steps = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
            for s in steps:
                s[0] = 1
            self.power, self.inverse = (np.cumprod(s) for s in steps)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all tokens, number of tokens of each text)."""
        data = np.frombuffer(b"".join((t or "").encode().lower() + b" " + END + b" " for t in texts), np.uint8)
        self._grow(len(data) + 1)
        space = self.space[data]
        edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
        start, end = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value[data] * self.power[: len(data)])])
        h = mixed((total[end] - total[start]) * self.inverse[start])
        last = np.flatnonzero(data[start] == END[0])
        return h, np.diff(last, prepend=-1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def token_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, token hashes, tokens per row) for runs of rows with up to about BATCH_TOKENS tokens."""
    hasher = Hasher()
    for batch in batches:
        texts = batch[column].to_pylist()
        first, hashes, counts, part, chars, tokens = 0, [], [], [], 0, 0
        for i, text in enumerate(texts):
            part.append(text)
            chars += len(text or "")
            if chars >= PART_CHARS or i == len(texts) - 1:
                h, n = hasher(part)
                hashes.append(h), counts.append(n)
                tokens, part, chars = tokens + len(h), [], 0
                if tokens >= BATCH_TOKENS or i == len(texts) - 1:
                    yield batch.slice(first, i + 1 - first), np.concatenate(hashes), np.concatenate(counts)
                    first, hashes, counts, tokens = i + 1, [], [], 0


def before(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The token before each token; the end token before the first of each text."""
    out = np.roll(tokens, 1)
    out[np.cumsum(counts) - counts] = tokens[-1]
    return out


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0xD6E8FEB86659FD93) + second)


# -- sorted arrays on shared storage ----------------------------------------------------
def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the sum of their rows of values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values[order], first, axis=0) if len(keys) else values


def shard_of(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


@dataclass
class SortedTable:
    """Rows of numbers by hash, in ``shards`` files pairs that together are in hash order."""

    folder: str
    shards: int
    width: int

    def open(self) -> None:
        load = lambda kind, s: np.load(f"{self.folder}/{s}.{kind}.npy", mmap_mode="r")
        self.files = [(load("keys", s), load("values", s)) if os.path.exists(f"{self.folder}/{s}.keys.npy") else None for s in range(self.shards)]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of sorted distinct keys; zeros for those the table does not hold."""
        out = np.zeros((len(keys), self.width), np.float64)
        bounds = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        for s, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            if lo == hi or self.files[s] is None:
                continue
            held, values = self.files[s]
            at = np.minimum(np.searchsorted(held, keys[lo:hi]), len(held) - 1)
            known = held[at] == keys[lo:hi]
            out[lo:hi][known] = values[at[known]]
        return out


def packed(keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    """A row per shard, with the bytes of equal weight of sorted keys side by side, which compresses well."""
    bounds = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    some = [(s, a, b) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
    bytes_of = lambda x: x.view(np.uint8).reshape(len(x), -1).T.tobytes()
    return pa.record_batch(
        [
            pa.array([s for s, _, _ in some], pa.int32()),
            pa.array([bytes_of(keys[a:b]) for _, a, b in some], pa.binary()),
            pa.array([bytes_of(np.ascontiguousarray(values[a:b])) for _, a, b in some], pa.binary()),
        ],
        names=["shard", "keys", "values"],
    )


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, n).T).view(kind)


PACKED = "shard int, keys binary, values binary"


def store(rows: DataFrame, folder: str, shards: int, width: int) -> tuple[SortedTable, np.ndarray]:
    """Sum up packed rows per key and write a shard per task; also counts of the values 0 to 4, and sums, per column.

    A shard appears under its name only when it is complete, so a task may run again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            for s, k, v in zip(*(batch[c].to_pylist() for c in ("shard", "keys", "values"))):
                n = len(k) // 8
                parts.setdefault(s, []).append((unpacked(k, n, np.uint64)[:, 0], unpacked(v, n, np.float32)))
        os.makedirs(folder, exist_ok=True)
        for s in list(parts):
            found = parts.pop(s)
            keys, values = summed(np.concatenate([k for k, _ in found]), np.concatenate([v for _, v in found]).astype(np.float64))
            values = np.rint(values).astype(np.int64)
            stats = np.concatenate([[(values == i).sum(axis=0) for i in range(5)], [values.sum(axis=0)]])
            for kind, array in (("keys", keys), ("values", values.astype(np.min_scalar_type(int(values.max()))))):
                draft = f"{folder}/{uuid.uuid4().hex}.npy"
                np.save(draft, array)
                os.replace(draft, f"{folder}/{s}.{kind}.npy")
            yield pa.record_batch([pa.array([len(keys)]), pa.array([stats.ravel().tolist()], pa.list_(pa.int64()))], names=["n", "stats"])

    done = rows.repartition(shards, "shard").mapInArrow(write, "n long, stats array<long>").collect()
    stats = sum((np.array(r["stats"]).reshape(6, width) for r in done), np.zeros((6, width), np.int64))
    return SortedTable(folder, shards, width), stats


# -- the model -------------------------------------------------------------------------
@dataclass
class KneserNey:
    """Counts and discounts. Word columns: count, different words before it, and words after it once, twice, more often."""

    pairs: SortedTable
    words: SortedTable
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray  # of counts 0, 1, 2 and more
    word_discounts: np.ndarray
    word_rest: float  # what the discounts leave for all words alike

    def score(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability, training count) of every token."""
        words, of_word = np.unique(tokens, return_inverse=True)
        stats = self.words.find(words)
        keys, of_pair = np.unique(pair(before(tokens, counts), tokens), return_inverse=True)
        seen = self.pairs.find(keys)[of_pair, 0]
        end = of_word[-1]
        context = np.roll(of_word, 1)
        context[np.cumsum(counts) - counts] = end
        followed = stats[:, 1]
        lower = (followed - discount(followed, self.word_discounts)) / max(1, self.n_pairs) + self.word_rest / (self.n_words + 1)
        total = stats[context, 0]
        rest = (stats[:, 2:] @ self.pair_discounts[1:])[context]
        with np.errstate(divide="ignore", invalid="ignore"):
            p = (seen - discount(seen, self.pair_discounts) + rest * lower[of_word]) / total
        return np.log10(np.where(total > 0, p, lower[of_word])), stats[of_word, 0]


def discount(n: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(n, 3).astype(np.int64)]


def discounts_from(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0 to 3 and more, from the numbers of counts 0 to 4."""
    n1, n2, n3, n4 = (max(1.0, float(x)) for x in n[1:5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 2, 3])])


def train(docs: DataFrame, text_column: str = "text") -> KneserNey:
    """Count the model over all texts."""
    spark = docs.sparkSession
    place = urlparse(fresh_dir(spark, "ngram-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("spark.checkpoint.dir has to be a folder that all machines have mounted, to map the model's files")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_column).alias("text"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list = []
        for _, tokens, counts in token_batches(batches):
            keys, n = np.unique(pair(before(tokens, counts), tokens), return_counts=True)
            kept.append((keys, n.astype(np.float32)))
            if sum(len(k) for k, _ in kept) > 2 * BATCH_TOKENS:
                yield flush(kept)
        if kept:
            yield flush(kept)

    def flush(kept: list) -> pa.RecordBatch:
        keys, values = summed(np.concatenate([k for k, _ in kept]), np.concatenate([v for _, v in kept]))
        kept.clear()
        return packed(keys, values.reshape(len(keys), -1), shards)

    pairs, pair_stats = store(texts.mapInArrow(count_pairs, PACKED), f"{place.path}/pairs", shards, 1)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs.open()
        kept: list = []
        for _, tokens, counts in token_batches(batches):
            first = before(tokens, counts)
            keys, index, n = np.unique(pair(first, tokens), return_index=True, return_counts=True)
            total = pairs.find(keys)[:, 0]
            share = n / total
            ahead = np.zeros((len(keys), 5))
            ahead[:, 0], ahead[:, 1] = n, share
            behind = np.zeros((len(keys), 5))
            behind[np.arange(len(keys)), 1 + np.minimum(total, 3).astype(np.int64)] = share
            kept.append(summed(np.concatenate([tokens[index], first[index]]), np.concatenate([ahead, behind]).astype(np.float32)))
            if sum(len(k) for k, _ in kept) > BATCH_TOKENS:
                yield flush(kept)
        if kept:
            yield flush(kept)

    words, word_stats = store(texts.mapInArrow(count_words, PACKED), f"{place.path}/words", shards, 5)
    n_pairs = int(word_stats[5, 1])
    word_discounts = discounts_from(word_stats[:5, 1])
    n_words = sum_of_rows(words)
    more = n_words - int(word_stats[:3, 1].sum())
    taken = word_discounts[1] * word_stats[1, 1] + word_discounts[2] * word_stats[2, 1] + word_discounts[3] * more
    rest = taken / n_pairs if n_pairs else 1.0
    return KneserNey(pairs, words, int(word_stats[5, 0]), n_words, n_pairs, discounts_from(pair_stats[:5, 0]), word_discounts, float(rest))


def sum_of_rows(table: SortedTable) -> int:
    """The number of keys of a table."""
    table.open()
    n = sum(len(f[0]) for f in table.files if f)
    del table.files
    return n


def score(docs: DataFrame, model: KneserNey, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document.

    Columns: id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by single words with half a count added)
    and ``score`` (log10 probability by the model). The perplexity of a text is
    10 to the power of -score / n_tokens.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.pairs.open()
        model.words.open()
        for rows, tokens, counts in token_batches(batches):
            log_p, seen = model.score(tokens, counts)
            base = np.log10((seen + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
            first = np.cumsum(counts) - counts
            sums = [np.add.reduceat(x, first) for x in ((seen > 0).astype(np.int64), base, log_p)]
            yield pa.record_batch([rows["id"], pa.array(counts), *map(pa.array, sums)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
