"""Language identification of mixed-language text.

Every word is scored for every language by the probabilities of its letter
trigrams, counted over labelled documents. The script of a word, known from code
point ranges, first narrows the candidates to the languages written in it. A
Viterbi search then labels the words of a document so that the sum of the scores
is highest, with a penalty for each switch. So single odd words do not switch
the language, but longer passages do.

The model is a table of hashed trigrams by languages, of fixed size. The
document's language is the one with most labelled letters, and its score is that
share of the letters.

Edge cases: a text that is null or has no letter is ``und`` with score 0; a
document of a script that no labelled document uses is scored for all languages;
without labelled documents everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
CODE_POINTS = 0x110000
# Scripts by the first code point of each range; everything from one start to the next has that script.
SCRIPT_STARTS = {
    0x0000: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "indic",
    0x0E00: "thai",
    0x0E80: "other",
    0x10A0: "georgian",
    0x1100: "hangul",
    0x1200: "ethiopic",
    0x1380: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "other",
    0x3400: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD7B0: "other",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, and the scripts in which each language is written."""

    languages: list[str]
    log_p: np.ndarray  # (BUCKETS, languages)
    scripts: np.ndarray  # (scripts, languages), True if the language uses the script


@dataclass
class Words:
    """The words of a batch of texts: where each starts among the letters, its text, and its letters' trigrams."""

    starts: np.ndarray
    doc: np.ndarray
    letters: np.ndarray
    trigrams: np.ndarray
    script: np.ndarray


def letter_table() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter (0 if it is no letter), and its script."""
    lower = np.zeros(CODE_POINTS, np.uint32)
    for i in range(CODE_POINTS):
        c = chr(i)
        if c.isalpha():
            lower[i] = ord(c.lower()[0])
    bounds = np.array(list(SCRIPT_STARTS))
    names = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()], np.int16)
    return lower, names[np.searchsorted(bounds, np.arange(CODE_POINTS), side="right") - 1]


def words_of(texts: list[str], tables: tuple[np.ndarray, np.ndarray]) -> Words:
    """Cut texts into words (runs of letters) and hash every letter with its two neighbours."""
    lower, scripts = tables
    points = np.frombuffer("\0".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.concatenate([[0], points, [0]]).astype(np.uint32)
    low = lower[points]
    is_letter = low > 0
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    at = np.flatnonzero(is_letter)
    mixed = (low[at - 1] * np.uint32(0x9E3779B1)) ^ (low[at] * np.uint32(0x85EBCA6B)) ^ (low[at + 1] * np.uint32(0xC2B2AE35))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths)
    first = np.searchsorted(at, starts)
    return Words(
        starts=first,
        doc=np.searchsorted(ends, starts - 1, side="right"),
        letters=np.diff(np.append(first, len(at))),
        trigrams=(mixed >> np.uint32(16)).astype(np.int64),
        script=scripts[points[starts]],
    )


def _parts(texts: list[str], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of successive runs of texts with about ``chars`` characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


# -- learning --------------------------------------------------------------------------
def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", smoothing: float = 0.5, script_share: float = 0.001) -> LanguageModel:
    """Count trigrams and scripts per language over all labelled documents (those with a language)."""
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    rows = rows.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = letter_table()
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), dtype=object)
            for s, e in _parts(texts):
                w = words_of(texts[s:e], tables)
                lang_of = np.repeat(langs[s:e][w.doc], w.letters)
                for lang in set(langs[s:e]):
                    c = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    c[:BUCKETS] += np.bincount(w.trigrams[lang_of == lang], minlength=BUCKETS)
                    c[BUCKETS:] += np.bincount(w.script[langs[s:e][w.doc] == lang], minlength=len(SCRIPTS))
        for lang, c in counts.items():
            some = np.flatnonzero(c)
            yield pa.record_batch([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(c[some])], names=["lang", "slot", "n"])

    totals = rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(totals["lang"]))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[totals["slot"], totals["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int)] = totals["n"]
    trigrams, scripts = table[:BUCKETS] + smoothing, table[BUCKETS:]
    used = scripts >= script_share * np.maximum(scripts.sum(axis=0), 1)
    used[~used.any(axis=1)] = True  # a script nobody uses tells nothing
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), used)


# -- labelling -------------------------------------------------------------------------
def label_words(words: Words, n_texts: int, model: LanguageModel, switch_penalty: float) -> np.ndarray:
    """The language number of every word, by one Viterbi search over all texts side by side."""
    scores = np.add.reduceat(model.log_p[words.trigrams], words.starts, axis=0)
    scores[~model.scripts[words.script]] = -1e9
    n = np.bincount(words.doc, minlength=n_texts)
    order = np.argsort(-n, kind="stable")  # long texts first, so that those still running are a prefix
    first = (np.cumsum(n) - n)[order]
    running = np.searchsorted(-n[order], -np.arange(n.max()), side="left")  # texts with more than t words
    best = np.zeros((n_texts, len(model.languages)), np.float32)
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(len(model.languages), dtype=np.int16)
    for t, r in enumerate(running):
        at = first[:r] + t
        if t:
            top = best[:r].argmax(axis=1)
            other = best[np.arange(r), top][:, None] - switch_penalty
            stay = best[:r] >= other
            came_from[at] = np.where(stay, own, top[:, None].astype(np.int16))
            best[:r] = np.where(stay, best[:r], other)
        best[:r] += scores[at]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        r = running[t]
        at = first[:r] + t
        labels[at] = state[:r]
        state[:r] = came_from[at, state[:r]]
    return labels


def predict(texts: list[str], model: LanguageModel, tables: tuple, switch_penalty: float) -> tuple[list[str], np.ndarray]:
    """The main language of each text and its share of the letters."""
    names, scores = ["und"] * len(texts), np.zeros(len(texts))
    w = words_of(texts, tables)
    if not len(w.starts) or not model.languages:
        return names, scores
    labels = label_words(w, len(texts), model, switch_penalty)
    k = len(model.languages)
    letters = np.bincount(w.doc * k + labels, weights=w.letters, minlength=len(texts) * k).reshape(-1, k)
    total = letters.sum(axis=1)
    some = total > 0
    scores[some] = letters[some].max(axis=1) / total[some]
    top = letters.argmax(axis=1)
    return [model.languages[t] if s else "und" for t, s in zip(top, some)], scores


def identify(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = letter_table()
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in _parts(texts):
                names, scores = predict(texts[s:e], model, tables, switch_penalty)
                yield pa.record_batch([batch["id"].slice(s, e - s), pa.array(names), pa.array(scores)], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def spans(text: str, model: LanguageModel, switch_penalty: float = 12.0) -> pd.DataFrame:
    """(lang, words) of each stretch of one language in a text, in order."""
    w = words_of([text], letter_table())
    if not len(w.starts):
        return pd.DataFrame({"lang": [], "words": []})
    labels = label_words(w, 1, model, switch_penalty)
    cuts = np.concatenate([[0], np.flatnonzero(labels[1:] != labels[:-1]) + 1, [len(labels)]])
    return pd.DataFrame({"lang": [model.languages[labels[i]] for i in cuts[:-1]], "words": np.diff(cuts)})
