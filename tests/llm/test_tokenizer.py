"""Token ids against the tokenizers library, on texts that word patterns find hard."""

from __future__ import annotations

import random

import pytest

from churnkit.llm import jobs, packing

SPACES = [" ", "\n", "\r", "\t", "\xa0", "　", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def both():
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.default_tokenizer()
    with open(path, encoding="utf-8") as f:
        ours = packing.ByteTokenizer(f.read(), 0)
    library = tokenizers.Tokenizer.from_file(path)
    return ours.ids, lambda text: library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000, "a" + " " * 1_000_000 + "b", "x" * 100_000, "a <|endoftext|> b", "<|endoftext|>" * 3, "<|endoftext|", " " * 2000 + "<|endoftext|>" + " " * 2000 + "\n."])
def test_ids_of_hard_texts(both, text):
    ours, library = both
    assert ours(text) == library(text)


def test_ids_of_random_texts(both):
    ours, library = both
    rng = random.Random(4)
    pieces = [*SPACES, "word", "'ll", "é", "漢", "12", "!?", "<|endoftext|>", "\U0001f600", *(c * 1200 for c in SPACES)]
    for _ in range(400):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert ours(text) == library(text), text[:80]
