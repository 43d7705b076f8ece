"""Finding secrets: fixed patterns, and a Markov test for random-looking strings.

Three patterns find what has a known form: assigned passwords and keys, access
key ids, and long hexadecimal strings. For the rest, every long run of key-like
characters is scored by two character Markov models, one of random strings and
one of ordinary identifiers and words. The log-likelihood ratio per transition
tells which of the two more likely wrote the run.

The models are transition counts over labelled samples, so they are two small
tables, and a score is a sum of looked-up numbers. Everything is expressed in
DataFrame functions. Positions are in characters, ends excluded.

Edge cases: a null text counts as empty and has no span; matches of one kind
never overlap, matches of different kinds may; a model without samples of one
kind finds nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.text import text_or_empty
from churnkit.sources.workspace import materialize

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6
# The last one is the run of key-like characters that the Markov models judge.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}",
}
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
MIN_RATIO = 0.5  # natural log of the likelihood ratio per transition
RUN = 256


# -- matches and their positions -----------------------------------------------------------
def _matches(text: Column, kind: int) -> Column:
    """The matches of one kind and the lengths of the stretches between them; null if there is none."""
    pattern = PATTERNS[KINDS[kind]]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")))


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, n: a + n)


def _placed(hit: Column) -> Column:
    """Spans of one kind's matches: a match starts after all stretches and matches before it.

    ``hit.sums`` holds the lengths of whole runs of steps, so that texts with
    very many matches stay fast.
    """

    def span(value: Column, i: Column) -> Column:
        run = F.floor(i / RUN).cast("int")
        before = _total(F.slice(hit["sums"], F.lit(1), run)) + _total(F.slice(hit["steps"], run * RUN + 1, i % RUN))
        start = before + F.get(hit["gaps"], i)
        return F.struct(start.alias("start"), hit["kind"].alias("kind"), (start + F.length(value)).alias("end"), value.alias("value"))

    return F.transform(hit["values"], span)


def _spans(hits: DataFrame) -> DataFrame:
    """Replace ``hits`` by ``spans``, sorted by start and kind; assigned values that are too short are dropped."""

    def with_steps(h: Column) -> Column:
        steps = F.zip_with(F.slice(h["gaps"], F.lit(1), F.size(h["values"])), h["values"], lambda g, v: g + F.length(v))
        return F.struct(h["kind"].alias("kind"), h["values"].alias("values"), h["gaps"].alias("gaps"), steps.alias("steps"))

    def with_sums(h: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(h["steps"]) - 1) / RUN).cast("int"))
        sums = F.transform(runs, lambda r: _total(F.slice(h["steps"], r * RUN + 1, F.lit(RUN))))
        return F.struct(*[h[c].alias(c) for c in ("kind", "values", "gaps", "steps")], sums.alias("sums"))

    found = hits.withColumn("hits", F.transform("hits", with_steps)).withColumn("hits", F.transform("hits", with_sums))
    found = found.withColumn("spans", F.flatten(F.transform("hits", _placed))).drop("hits")
    long_enough = lambda s: (s["kind"] != 0) | (F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= SHORTEST_VALUE)
    return found.withColumn("spans", F.array_sort(F.filter("spans", long_enough)))


# -- Markov models -----------------------------------------------------------------------
def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every transition, from labelled samples (``value``, ``secret`` boolean).

    Only the transition counts, at most two per pair of characters, reach the driver.
    """
    pairs = samples.where(F.length("value") > 1).select(
        "secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair")
    )
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$"))
    for r in known.groupBy("secret", "pair").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["secret"]][r["pair"]] = r["n"]
    if not counts[True] or not counts[False]:
        return [0.0] * len(ALPHABET) ** 2

    tables = {k: _log_probabilities(c) for k, c in counts.items()}
    return [x - y for x, y in zip(tables[True], tables[False])]


def _log_probabilities(counts: dict[str, int], prior: float = 5.0) -> list[float]:
    """Log-probability of every transition; rare ones lean on how common the second character is."""
    total = sum(counts.values())
    second = {b: (sum(counts.get(a + b, 0) for a in ALPHABET) + 0.5) / (total + 0.5 * len(ALPHABET)) for b in ALPHABET}
    out = []
    for a in ALPHABET:
        first = sum(counts.get(a + b, 0) for b in ALPHABET)
        out += [math.log((counts.get(a + b, 0) + prior * second[b]) / (first + prior)) for b in ALPHABET]
    return out


def ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per transition of a run of key-like characters."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.length(value) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.get(table, place(i) * len(ALPHABET) + place(i + 1))) / F.size(steps)


def random_strings(spark: SparkSession, n: int = 4096) -> DataFrame:
    """Labelled samples of random strings: digests of numbers, in base 64 and in hexadecimal digits."""
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    text = F.when(F.col("id") % 4 == 0, digest).otherwise(F.translate(F.base64(F.unhex(digest)), "=", ""))
    return spark.range(n).select(text.alias("value"), F.lit(True).alias("secret"))


# -- the scan ------------------------------------------------------------------------------
def find_secrets(docs: DataFrame, samples: DataFrame | None = None, min_ratio: float = MIN_RATIO, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, kind number, end, value).

    The models learn from labelled ``samples``. Without them, random strings are the
    secrets, together with what the fixed patterns find, and the documents' other
    long runs that hold no digit are the ordinary strings.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    every = F.array_compact(F.array(*[_matches(F.col("text"), k) for k in range(len(KINDS))]))
    hits = docs.select(F.col(id_column).alias("_id"), text.alias("text")).select("_id", F.monotonically_increasing_id().alias("row"), every.alias("hits"))
    hits = materialize(hits, spark, "pattern-matches")
    last = len(KINDS) - 1
    spans = _spans(hits.where(F.size("hits") > 0)).select("row", F.inline("spans"))
    # Going through a text's spans once in each direction tells whether a fixed one reaches into a run.
    fixed = F.col("kind") != last
    forth = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.when(fixed, F.col("end"))).over(forth) > F.col("start"), F.lit(False))
    reaches = F.coalesce(F.min(F.when(fixed, F.col("start"))).over(back) < F.col("end"), F.lit(False))
    spans = spans.select("*", reached.alias("reached"), reaches.alias("reaches"))
    spans = spans.where(fixed | (~F.col("reached") & ~F.col("reaches") & F.col("value").rlike("[A-Za-z]")))  # digits alone are a number
    spans = materialize(spans.drop("reached", "reaches"), spark, "possible-secrets")
    if samples is None:
        bare = F.when(F.col("kind") == 0, F.regexp_extract("value", ASSIGN, 1)).otherwise(F.col("value"))
        ordinary = spans.where(~fixed & ~F.col("value").rlike("[0-9]")).select("value", F.lit(False).alias("secret"))
        samples = random_strings(spark).union(spans.where(fixed).select(bare, F.lit(True))).union(ordinary)
    model = train(samples)
    secret = spans.where(fixed | (ratio(F.col("value"), model) >= min_ratio))
    of_text = secret.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value"))).alias("spans"))
    return hits.select("_id", "row").join(of_text, "row", "left").select(F.col("_id").alias(id_column), F.coalesce("spans", F.array().cast(of_text.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
