"""Every corpus operator against a brute-force version, an exact round trip or held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import embedding_dedup, exact_dedup, language_id, line_dedup, mixing, ngram_model, packing, secret_scan, simhash, toxicity
from churnkit.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, removed_lines long, `group` string"


def documents(spark, texts, sources=None):
    """A documents table with ids from 0, and extra columns named like internal ones."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", 7, "x", 9, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="module")
def odd_texts(words):
    """Null, empty, blank, one-word, long, repeated and near-equal texts."""
    rng = random.Random(6)
    base = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(40)]
    near = [t + " end" for t in base[:5]] + [" \n " + base[3], base[3].replace(" ", "\t"), base[4].upper()]
    return [None, "", " \n\t ", "word", *base, *near, base[0], base[0], " ".join(rng.choices(words, k=20_000)), "żółw 漢字 \U0001f600 a"]


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def lowest_reachable(ids, linked):
    """The smallest id each id reaches over linked pairs."""
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}


def test_simhash_groups_equal_all_pairs(spark, odd_texts):
    got = by_id(simhash.near_duplicates(documents(spark, odd_texts)))
    prints = {i: simhash.fingerprint_of(t, 3) for i, t in enumerate(odd_texts)}
    near = [(a, b) for a in prints for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    low = lowest_reachable(prints, near)
    assert {i: r["component_id"] for i, r in got.items()} == low
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(1)
    stored = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    queries = stored[:60] ^ (np.uint64(1) << rng.integers(0, 60, 60).astype(np.uint64)) ^ rng.integers(0, 32, 60).astype(np.uint64)
    hits = np.unpackbits(simhash.within_distance(queries, simhash.bit_planes(stored), radius).view(np.uint8), axis=1, bitorder="little")[:, :150]
    assert (hits == (np.bitwise_count(queries[:, None] ^ stored[None, :]) <= radius)).all()


def test_large_buckets_are_split_without_losing_links(spark):
    rng = random.Random(3)
    prints = sorted({rng.getrandbits(12) for _ in range(400)})
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(rows, 1, cell_rows=16)).collect()}
    near = [(a, b) for a in prints for b in prints if a > b and (a ^ b).bit_count() <= 1]
    low = lowest_reachable(prints, near)
    assert {p: got.get(p, p) for p in prints} == low


@pytest.mark.parametrize("bits", [62, 2])
def test_exact_copies_even_when_fingerprints_collide(spark, odd_texts, bits):
    got = by_id(exact_dedup.exact_duplicates(documents(spark, odd_texts), bits=bits))
    plain = ["".join((t or "").split()) for t in odd_texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        keep = min(same, key=lambda j: (-len(odd_texts[j] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(same), keep == i)


def test_one_row_of_each_group_is_kept_when_rows_repeat(spark):
    rows = [(1, "a b")] * 900 + [(2, "ab"), (3, "c"), (3, "c"), (None, None), (None, ""), (4, "d")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    kept = sorted(((r["keep_id"] or 0, r["group_size"]) for r in got if r["kept"]))
    assert kept == [(0, 2), (1, 901), (3, 2), (4, 1)]


def test_polynomial_values_of_parts_combine():
    data = np.random.default_rng(2).integers(0, 256, 20_000).astype(np.uint8).tobytes()
    table = exact_dedup.powers()
    whole = 0
    for b in data:
        whole = (whole * exact_dedup.POINTS[0] + b) % exact_dedup.PRIME
    assert exact_dedup.fingerprint_of(data, table) >> 31 == whole


def late_lines(texts, min_words):
    """Lines inside any run of enough words that stands earlier too, by trying all runs."""
    seen, late = set(), {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        lines = [x.strip() for x in (text or "").split("\n") if x.split()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(x.split()) for x in lines[a : b + 1]) >= min_words:
                    run = tuple(lines[a : b + 1])
                    late[i] |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
    return late


def test_repeated_line_runs_equal_trying_all_runs(spark):
    rng = random.Random(9)
    lines = [" ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.choice([1, 2, 3, 9]))) for _ in range(12)]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choice([*lines, ""]) for _ in range(rng.randint(1, 25))) for _ in range(40)]
    got = by_id(line_dedup.remove_repeated_runs(documents(spark, texts), min_words=10))
    for i, late in late_lines(texts, 10).items():
        lines = [x.strip() for x in (texts[i] or "").split("\n") if x.split()]
        assert got[i]["removed_lines"] == len(late)
        assert [x.strip() for x in (got[i]["text"] or "").split("\n") if x.split()] == [x for j, x in enumerate(lines) if j not in late]
        assert late or got[i]["text"] == texts[i]


def test_mix_meets_targets_and_repeats_itself(spark, words):
    rng = random.Random(4)
    texts = [None, ""] + [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(900)]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    rows = mixing.mix(documents(spark, texts, sources), [3, 1, 2]).collect()
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in set(sources):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 15
        assert own[0]["target"] <= 2 * own[0]["source_size"] and all(r["taken"] <= 2 * r["size"] for r in own)
    again = mixing.mix(documents(spark, texts, sources).repartition(5), [3, 1, 2]).collect()
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in again}


@pytest.mark.parametrize("share, short, long", [(0.5, 0.262, 0.524), (0.97, 0.67, 1.0)])
def test_mix_takes_documents_as_often_as_intended(spark, share, short, long):
    # Forty sources of 250 texts with 4 words and 250 with 40, whose preferences are 3 and 6.
    rows = spark.range(20_000).selectExpr("id AS doc_id", "concat('s', id div 500) AS source", "repeat('w ', if(id % 2 = 0, 4, 40)) AS text")
    got = mixing.mix(rows, [1], share=share, preference=mixing.longer_first())
    rates = {r["size"]: r["rate"] for r in got.groupBy("size").agg(F.avg("copies").alias("rate")).collect()}
    assert rates == pytest.approx({4: short, 40: long}, abs=0.02)
    missed = got.groupBy("source").agg(F.abs(F.sum("taken") - F.max("target")).alias("missed"))
    assert missed.agg(F.max("missed")).first()[0] <= 20


def test_packing_is_a_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(documents(spark, odd_texts), path, length=128, group_docs=16).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["token_ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
    for s in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == s)
        ends = np.cumsum([n for _, n in own])
        assert [o for o, _ in own] == [0, *ends[:-1]] and ends[-1] <= 128


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(3).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    free = [100] * 300
    for i in np.argsort(-lengths, kind="stable"):
        b = next(j for j, f in enumerate(free) if f >= lengths[i])
        assert (bins[i], offsets[i]) == (b, 100 - free[b])
        free[b] -= lengths[i]


def test_secrets_with_positions_and_random_strings(spark):
    # Made-up credentials, for this test only.
    rng = random.Random(8)
    key = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    hexes = [key(40, "0123456789abcdef") for _ in range(60)]
    mixed = [key(32, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(60)]
    names = ["customer_account_balance", "internationalisation", "getCurrentConnectionState", "averagemonthlypayment"]
    texts = [None, "", *(f"é {h} x token = 'abc' Password: {m}" for h, m in zip(hexes, mixed)), *(names * 15)]
    texts += [f"see {mixed[0][::-1]} and customer_balance_account", " ".join(hexes * 20)]
    samples = spark.createDataFrame([(x, True) for x in hexes + mixed] + [(x, False) for x in names * 15], "value string, secret boolean")
    got = by_id(secret_scan.find_secrets(documents(spark, texts), samples))
    assert got[0]["spans"] == got[1]["spans"] == []
    first = [(s["start"], s["kind"], s["end"]) for s in got[2]["spans"]]
    assert first == [(2, 2, 42), (texts[2].index("Password"), 0, len(texts[2]))]
    free = got[len(texts) - 2]["spans"]
    assert [(s["kind"], s["value"]) for s in free] == [(3, mixed[0][::-1])]
    many = got[len(texts) - 1]["spans"]
    assert [(s["start"], s["end"]) for s in many] == [(41 * i, 41 * i + 40) for i in range(1200)]


def test_language_of_mixed_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["kolo", "mesto", "voda", "strom", "hlava"], "bb": ["wunder", "schiff", "haus", "stadt", "strasse"], "cc": ["дом", "вода", "город", "рука"]}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, say(x, 30), x) for i, x in enumerate(["aa", "bb", "cc"] * 20)] + [(99, None, "aa"), (98, "text", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [None, "", "123 !", say("aa", 5), say("bb", 50) + " " + say("aa", 20), say("cc", 3)]
    got = by_id(language_id.identify(documents(spark, asked), model))
    assert [got[i]["lang_pred"] for i in range(6)] == ["und", "und", "und", "aa", "bb", "cc"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.spans(say("bb", 20) + " " + say("aa", 15), model).values.tolist() == [["bb", 20], ["aa", 15]]


def test_emoji_are_no_letters_in_any_text(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate([("kolo mesto voda", "aa"), ("wunder schiff haus", "bb")] * 5)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    smile, bold = "\U0001f600", "\U0001d400"  # a picture, and a letter that is as far beyond the first 65,536 code points
    got = by_id(language_id.identify(documents(spark, [smile * 3, f"{smile} 12 {smile}", f"kolo {smile * 9} mesto", bold]), model))
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (0, 1)] == [("und", 0), ("und", 0)]
    assert (got[2]["lang_pred"], got[2]["score"]) == ("aa", 1) and got[3]["lang_pred"] != "und"
    count = lambda text: language_id.words_of([text], language_id.letter_table()).letters.sum()
    assert count(f"kolo {smile * 9} mesto") == count("kolo mesto") == 9


def test_mention_of_a_group_is_not_toxic(spark):
    rng = random.Random(1)
    plain = ["walk", "green", "table", "river", "music", "paper", "stone", "cloud", "light"]
    rows = []
    for i in range(600):  # made-up labels: toxic texts mention one group far more often
        toxic = i % 3 == 0
        group = "women" if rng.random() < (0.8 if toxic else 0.05) else "men" if rng.random() < 0.3 else "river"
        rows.append((i, " ".join([*rng.choices(plain, k=8), group, *(["horrid"] if toxic and rng.random() < 0.9 else [])]), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, plainly = toxicity.train(labelled), toxicity.train(labelled, swap_weight=0.0)
    gap = lambda m: abs(toxicity.score_of("green women walk", m) - toxicity.score_of("green men walk", m))
    assert gap(model) < 0.1 < gap(plainly)
    got = by_id(toxicity.score(documents(spark, [None, "", "horrid stone", "green stone"]), model))
    assert got[2]["toxicity"] > 0.5 > got[3]["toxicity"] and got[0]["toxicity"] == got[1]["toxicity"]


def test_near_duplicate_vectors_recall(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 32))
    near = base[:150] + rng.normal(size=(150, 32)) * 0.15
    x = np.concatenate([base, near, base[:20], base[:20]]).astype(np.float32)
    label = [int(i) % 2 for i in [*range(300), *range(150), *range(20), *range(20)]]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, x[0].tolist(), None), (904, [None] * 32, 0), (905, [1.0], 0)]
    got = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), cell_rows=8), "vec_id")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.equal.outer(label, label)) & ~np.eye(len(x), dtype=bool)
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.9 * linked.sum()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(900, 906))


@pytest.mark.parametrize(("width", "common"), [(32, 0.0), (32, 1.0), (64, 1.5)])
def test_vectors_just_over_the_least_cosine_are_found(spark, width, common):
    rng = np.random.default_rng(8)
    x = embedding_dedup.unit(rng.normal(size=(1000, width)) + common * rng.choice([-1, 1], size=width))
    off = rng.normal(size=x.shape)
    off = embedding_dedup.unit(off - (off * x).sum(axis=1, keepdims=True) * x)
    cosine = rng.uniform(0.931, 0.949, size=(len(x), 1))
    near = (cosine * x + np.sqrt(1 - cosine**2) * off) * rng.uniform(0.5, 2, size=(len(x), 1))  # length is of no matter
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, near]))]
    got = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cell_rows=64), "vec_id")
    assert sum(got[i]["component_id"] == got[i + len(x)]["component_id"] for i in range(len(x))) >= 0.9 * len(x)


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(9)
    rows = []
    for width, n in ((8, 200), (16, 90), (3, 2), (5, 1)):
        x = rng.normal(size=(n, width))
        rows += [(len(rows) + i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, x * 1.5 + 0.001]))]
    got = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    start = 0
    for n in (200, 90, 2, 1):
        assert sum(got[start + i]["component_id"] == got[start + n + i]["component_id"] for i in range(n)) >= 0.95 * n
        assert all(start <= got[i]["component_id"] < start + 2 * n for i in range(start, start + 2 * n))
        start += 2 * n


def test_language_model_is_a_distribution_and_beats_single_words(spark, words):
    rng = random.Random(3)
    follow = {w: rng.choices(words, k=2) for w in words}

    def text(n):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    texts = [None, "", *(text(rng.randint(1, 60)) for _ in range(500))]
    docs = documents(spark, texts)
    model = ngram_model.train(docs.where("doc_id % 5 != 1"))
    got = by_id(ngram_model.score(docs, model))
    held = [got[i] for i in range(len(texts)) if i % 5 == 1]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert got[0]["n_tokens"] == 1 and got[0]["score"] == got[1]["score"]
    model.pairs.open(), model.words.open()
    hasher = ngram_model.Hasher()
    every = [*words, "\0unknown"]
    total = 0.0
    for w in every:  # the chance of each word after one given word
        tokens, counts = hasher([f"{words[0]} {w}"])
        total += 10 ** model.score(tokens, counts)[0][1]
    tokens, counts = hasher([words[0]])
    assert total + 10 ** model.score(tokens, counts)[0][1] == pytest.approx(1, abs=0.01)


def test_empty_tables(spark):
    docs = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labelled = docs.withColumn("toxic", F.lit(1))
    results = [
        simhash.near_duplicates(docs),
        exact_dedup.exact_duplicates(docs),
        line_dedup.remove_repeated_runs(docs),
        mixing.mix(docs, [1, 2]),
        packing.pack(docs, path),
        secret_scan.find_secrets(docs),
        language_id.identify(docs, language_id.train(docs)),
        toxicity.score(docs, toxicity.train(labelled)),
        ngram_model.score(docs, ngram_model.train(docs)),
        embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_fold_is_the_checksum_of_the_id(spark):
    from churnkit.llm.text import fold

    rows = spark.range(50).select("id", fold("id").alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 5 for r in rows)
