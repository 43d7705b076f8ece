"""Spelling variants: words that differ by one letter, found with a trie of letter counts.

Every word has a vector: how often each letter group occurs in it. One inserted,
deleted or replaced letter raises at most one count by one and lowers at most one
by one. A trie arranges the vectors by their successive counts. The depth-first
search for a word's neighbours follows the branches of the same count, and may
spend a surplus of one and a deficit of one on others. The words at the leaves
that it reaches are then compared letter by letter.

The top of the trie is spread over Spark: words meet in a cell for each prefix
of the vector, and visit the cells that the same budget reaches from there. Each
pair of cells is visited from one side only. Cells of any size are split exactly.

Edge cases: a null text has no word; equal words are one word with a count; a
word without near words has no form and is its own root; ties between forms go to
the smallest word in code-point order; an empty table has no word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.cells import compare_in_cells
from churnkit.llm.components import connected_components
from churnkit.sources.workspace import materialize

# Letter groups of the successive trie levels; letters that stand in none are the last level.
GROUPS = ["e", "a", "n", "i", "t", "o", "s", "h", "r", "d", "l", "u", "cm", "wfgypb", "vkjxqz"]
CELL_LEVELS = 4
LONG_WORD = 48
LETTERS = rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+"  # A-Z, a-z and U+00C0 to U+00FF, as UTF-8
HELD_WORDS = 1 << 17


# -- words -------------------------------------------------------------------------------
def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) of all runs of Latin letters, A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(LETTERS), Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(runs.findall(text.as_py().encode().lower()))
                if len(counts) > HELD_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


# -- the trie ------------------------------------------------------------------------------
def letter_counts(word: str) -> tuple[int, ...]:
    counts = [sum(map(word.count, group)) for group in GROUPS]
    return (*counts, len(word) - sum(counts))


def grown(vectors: dict[tuple[int, ...], list[int]]) -> dict:
    """Nested dicts by successive counts, with (vector, rows) at the leaves."""
    trie: dict = {}
    for vector, rows in vectors.items():
        node = trie
        for count in vector[:-1]:
            node = node.setdefault(count, {})
        node[vector[-1]] = (vector, rows)
    return trie


def reached(node, vector: tuple[int, ...], level: int, surplus: int, deficit: int, found: list) -> None:
    """Add the leaves whose vector is within the budget of ``vector`` from this level on."""
    if level == len(vector):
        found.append(node)
        return
    count = vector[level]
    if (child := node.get(count)) is not None:
        reached(child, vector, level + 1, surplus, deficit, found)
    if surplus and (child := node.get(count - 1)) is not None:
        reached(child, vector, level + 1, 0, deficit, found)
    if deficit and (child := node.get(count + 1)) is not None:
        reached(child, vector, level + 1, surplus, 0, found)


# -- verification ----------------------------------------------------------------------------
def one_edit(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


class Letters:
    """Words as rows of letters from the left and from the right, to compare many pairs at once."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.length = np.array([len(w) for w in words], np.int64)
        width = min(int(self.length.max(initial=1)), LONG_WORD) + 1
        self.left, self.right = (
            np.array([w[::step].encode("latin-1") if len(w) <= LONG_WORD else b"" for w in words], f"S{width}").view(np.uint8).reshape(-1, width) for step in (1, -1)
        )

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of different words are one edit apart: all letters but one are a common start or a common end."""
        longer = np.maximum(self.length[a], self.length[b])
        start = (self.left[a] != self.left[b]).argmax(axis=1)
        end = (self.right[a] != self.right[b]).argmax(axis=1)
        out = start + end >= longer - 1
        for i in np.flatnonzero(longer > LONG_WORD):
            out[i] = one_edit(self.words[a[i]], self.words[b[i]])
        return out


def _compare(at_once: int = 1 << 18):
    """Near words of each cell, every pair once. Visitors search the trie of the cell's own words, but are not in it."""

    def run(table: pa.Table, starts: np.ndarray, parts: np.ndarray) -> pa.Table:
        words, visits = table["word"].to_pylist(), table["visits"].to_numpy()
        letters = Letters(words)
        near: list[tuple[np.ndarray, np.ndarray]] = []

        def verify(candidates: list[tuple[np.ndarray, np.ndarray]]) -> None:
            a, b = (np.concatenate(x) for x in zip(*candidates))
            right = letters.near(a, b)
            near.append((a[right], b[right]))

        for s, e in zip(starts.tolist(), starts[1:].tolist()):
            own: dict[tuple[int, ...], list[int]] = {}
            every: dict[tuple[int, ...], list[int]] = {}
            for i in range(s, e):
                vector = letter_counts(words[i])
                every.setdefault(vector, []).append(i)
                if not visits[i]:
                    own.setdefault(vector, []).append(i)
            trie, waiting, n_waiting = grown(own), [], 0
            for vector, rows in every.items():
                leaves: list = []
                reached(trie, vector, 0, 1, 1, leaves)
                them = np.array([i for _, leaf in leaves for i in leaf], np.int64)
                step = max(1, at_once // max(1, len(them)))
                for i in range(0, len(rows), step):
                    some = np.array(rows[i : i + step])
                    a, b = np.repeat(some, len(them)), np.tile(them, len(some))
                    new = (a < b) | visits[a]
                    if parts[s] != parts[e - 1]:  # a cell of two parts of a large one
                        new &= parts[a] != parts[b]
                    waiting.append((a[new], b[new]))
                    n_waiting += len(a)
                    if n_waiting >= at_once:
                        verify(waiting)
                        waiting, n_waiting = [], 0
            if waiting:
                verify(waiting)
        a, b = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *near))
        columns = {"word": ("word", a), "n": ("n", a), "other": ("word", b), "other_n": ("n", b)}
        return pa.table({name: table[c].take(pa.array(rows)) for name, (c, rows) in columns.items()})

    return run


# -- variants ----------------------------------------------------------------------------------
def near_words(words: DataFrame, cell_rows: int = 1 << 15) -> DataFrame:
    """(word, n, other, other_n) for every pair of distinct ``words`` (word, n) that are one letter apart, once."""
    count = lambda group: F.length("word") - F.length(F.translate("word", group, ""))
    top = F.array(*[count(g) for g in GROUPS[:CELL_LEVELS]])
    # One of each two opposite steps: the other cell visits this one for the rest.
    steps = [[int(i == up) - int(i == down) for i in range(CELL_LEVELS)] for up, down in permutations(range(CELL_LEVELS + 1), 2)]
    visited = F.array(*[F.array(*map(F.lit, s)) for s in steps if s > [0] * CELL_LEVELS])
    own = words.select("word", "n", F.lit(False).alias("visits"), top.alias("cell"))
    guests = own.select("word", "n", F.lit(True).alias("visits"), "cell", F.explode(visited).alias("step"))
    guests = guests.withColumn("cell", F.zip_with("cell", "step", lambda c, s: c + s)).where(F.array_min("cell") >= 0)
    return compare_in_cells(own.unionByName(guests.drop("step")), ["cell"], "word", _compare(), "word string, n long, other string, other_n long", cell_rows)


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2.0, text_column: str = "text", cell_rows: int = 1 << 15) -> DataFrame:
    """One row per word with ``min_letters`` letters and ``min_count`` occurrences or more.

    Columns: ``word``; ``form``, its most frequent near word if that occurs ``ratio``
    times as often or more; ``root``, the last of the forms that follow from it;
    ``n``, ``n_near`` (near words) and ``form_n``.
    """
    spark = docs.sparkSession
    words = word_counts(docs, text_column).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = materialize(words, spark, "word-counts")
    pairs = materialize(near_words(words, cell_rows), spark, "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    rank = lambda word, n: F.struct((-F.col(n)).alias("rank"), F.col(word).alias("word"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(rank("other", "other_n")).alias("best"))
    found = words.join(best, "word", "left")
    follows = -F.col("best.rank") >= F.lit(ratio) * F.col("n")
    found = materialize(found.withColumn("form", F.when(follows, F.col("best"))).drop("best"), spark, "word-forms")
    # A form is more frequent than its word, so the last one is the most frequent of all that are linked by forms.
    roots = connected_components(found.where("form IS NOT NULL").select(rank("word", "n"), "form"))
    roots = roots.select(F.col("node.word").alias("word"), F.col("component.word").alias("root"))
    return found.join(roots, "word", "left").select(
        "word",
        F.col("form.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        (-F.col("form.rank")).alias("form_n"),
    )
