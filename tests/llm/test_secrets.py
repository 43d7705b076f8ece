"""Secrets that no fixed pattern finds, and texts with very many candidates. All credentials are made up for the test."""

from __future__ import annotations

import random
import time

from churnkit.llm import secret_scan

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def test_planted_random_strings_are_found_among_identifiers(spark):
    rng = random.Random(12)
    syllables = ["con", "ter", "ma", "ver", "tion", "in", "re", "state", "er", "al", "num", "is", "ment", "por", "le", "count"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(2, 4)))
    name = lambda: "_".join(word() for _ in range(4)) if rng.random() < 0.5 else "".join(word().title() for _ in range(4))
    planted = {i: "".join(rng.choices(LETTERS, k=rng.randint(20, 44))) for i in range(0, 400, 4)}
    rows = [(i, f"{word()} {word()} {planted.get(i, name())} {word()}") for i in range(400)] + [(400, None), (None, "no id")]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 402 and found[400] == []
    caught = sum([s["value"] for s in found[i]] == [value] for i, value in planted.items())
    alarms = sum(bool(found[i]) for i in range(400) if i not in planted)
    assert caught >= 95 and alarms <= 6, (caught, alarms)


def test_a_text_with_very_many_candidates_takes_seconds(spark):
    rng = random.Random(13)
    pieces = [x for _ in range(10_000) for x in ("".join(rng.choices("0123456789abcdef", k=32)), "an_ordinary_identifier", "token=abc1234567890123456")]
    docs = spark.createDataFrame([(1, " ".join(pieces))], "doc_id long, text string")
    start = time.time()
    spans = secret_scan.find_secrets(docs).first()["spans"]
    assert time.time() - start < 60
    assert [(s["kind"]) for s in spans] == [2, 0] * 10_000
