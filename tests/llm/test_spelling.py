"""Spelling variants against a brute-force version, with made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from churnkit.llm import spelling as P


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def brute_force(texts, min_letters=5, min_count=3, ratio=2):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    letters = set("".join(counts))
    near = {w: {e for e in edits(w, letters) if e in counts and e != w} for w in counts}
    form = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("cell_rows", [1 << 15, 12])
def test_variants_equal_brute_force(spark, cell_rows):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeinrstéÿ") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    for w in words[:40]:  # misspelled ones
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1 :], w[:i] + "z" + w[i:], w[:i] + "e" + w[i + 1 :], w.upper()]
    words += ["m" * 90, "m" * 89, "m" * 40 + "n" + "m" * 49, "m" * 47, "m" * 48, "m" * 49]
    texts = [" ".join(rng.choices(words, weights=[1 + 200 // (i + 1) for i in range(len(words))], k=60)) for _ in range(120)]
    texts += [None, "", "12 34", "漢字 \U0001f600", " ".join(words[-6:] * 3)]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = [tuple(r) for r in P.spelling_variants(docs, cell_rows=cell_rows).collect()]
    want = brute_force(texts)
    assert len(found) == len(want) and set(found) == want
    assert sum(f is not None for _, f, *_ in want) > 20


def test_no_text_gives_no_word(spark):
    assert P.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_one_edit():
    assert P.one_edit("abc", "abd") and P.one_edit("abc", "ab") and P.one_edit("abc", "xabc")
    assert not P.one_edit("abcd", "abdc") and not P.one_edit("abc", "a")
