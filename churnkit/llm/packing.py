"""Packing tokenised documents into training sequences.

Documents are dealt into randomised groups by hash and every group is packed on
its own. A document that is longer than a sequence fills whole sequences first;
what remains of each document is placed by first-fit decreasing: longest first,
each into the first open sequence that still has room. A tournament tree over
the sequences' free space finds that one in logarithmic time.

Edge cases: a null or empty text is its end token alone; equal rows are packed
like any others; an empty table gives no piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.cells import whole_groups

# How byte-level vocabularies of this family cut a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUPS_PER_TASK = 32
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


# -- tokens --------------------------------------------------------------------------
def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level BPE from the JSON definition of a ``tokenizers`` model.

    Gives the ids that the ``tokenizers`` library gives, which knows the strings of
    added tokens wherever they stand. Very long runs of white space are one word,
    which is cut off before the word pattern would step through it.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        import tiktoken

        model, symbols = json.loads(definition), byte_symbols()
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(symbols[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.added}
        self.words, self.run = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for name, pattern in (("words", WORD_PATTERN), ("run", "(?s).+")))
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(longest_first)})") if longest_first else re.compile("(?!)")
        self.end_id = end_id

    def ids(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.parts.split(text):
            if part in self.added:
                out.append(self.added[part])
                continue
            done = 0
            for m in LONG_SPACE.finditer(part):
                end = m.end() - (m.end() < len(part))  # the last one belongs to the next word
                out += self.words.encode_ordinary(part[done : m.start()])
                out += self.run.encode_ordinary(part[m.start() : end])
                done = end
            out += self.words.encode_ordinary(part[done:])
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text and its end token, as little-endian unsigned 32-bit numbers."""
        return np.array([*self.ids(text), self.end_id], "<u4").tobytes()


# -- first-fit decreasing -------------------------------------------------------------
def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item. Inner nodes of the tree hold the most free space below them."""
    n = len(lengths)
    leaves = 1 << max(0, (n - 1).bit_length())
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:  # the winner to the left goes first
            node *= 2
            if tree[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


# -- packing ---------------------------------------------------------------------------
def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, group_docs: int = 4096, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document.

    Columns: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``doc_tokens`` (with the end token), ``sequence_id``, ``offset``
    in the sequence, and ``token_ids`` (little-endian unsigned 32-bit).
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n_groups = max(1, -(-docs.count() // group_docs))
    # A task packs up to GROUPS_PER_TASK groups, and fewer while the session's partitions are enough for them.
    n_parts = min(n_groups, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, -(-n_groups // GROUPS_PER_TASK)))
    group = F.pmod(F.xxhash64(F.lit(seed), id_column, text_column), F.lit(n_groups))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), group.alias("group"))
    rows = rows.repartition(n_parts, "group").sortWithinPartitions("group", F.xxhash64("id", "text"))
    id_type = docs.schema[id_column].dataType
    schema = T.StructType(
        [T.StructField("id", id_type), *[T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")], T.StructField("token_ids", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for table, starts in whole_groups(batches, "group"):
            tokenizer = tokenizer or ByteTokenizer(shipped.value, end_id)
            for s, e in zip(starts, starts[1:]):
                yield from _pack_group(table.slice(s, e - s), tokenizer, length)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _pack_group(table: pa.Table, tokenizer: ByteTokenizer, length: int, at_once: int = 256) -> Iterator[pa.RecordBatch]:
    """Whole sequences as soon as they are tokenised, then the packed rests."""
    first = int(table["group"][0].as_py()) << 32
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    ids_type = table["id"].type
    sequence, rests = first, []

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        cols = list(zip(*rows))
        types = [ids_type, *[pa.int64()] * 5, pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(cols, types)], names=names)

    for i in range(0, table.num_rows, at_once):
        part = table.slice(i, at_once)
        out = []
        for key, ids in zip(part["id"].to_pylist(), map(tokenizer.encode, part["text"].to_pylist())):
            n = len(ids) // 4
            for s in range(0, n - n % length, length):
                out.append((key, s, length, n, sequence, 0, ids[4 * s : 4 * (s + length)]))
                sequence += 1
            if n % length:
                rests.append((key, n - n % length, n % length, n, ids[4 * (n - n % length) :]))
        if out:
            yield batch(out)
    if rests:
        bins, offsets = first_fit_decreasing(np.array([r[2] for r in rests]), length)
        for i in range(0, len(rests), 1024):
            yield batch([(*r[:4], sequence + int(b), int(o), r[4]) for r, b, o in zip(rests[i : i + 1024], bins[i:], offsets[i:])])
