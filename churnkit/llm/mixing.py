"""Mixing sources to target weights by Pareto order sampling.

Each source has a target, in words. On average a document is taken
target / source size times: the whole part of that number is taken for certain,
and the rest is left to chance, as one more copy. The chance of each document is in
proportion to its preference, and at most 1; together they make up what the
source still lacks. For that copy the documents of a source are ranked by their
random odds divided by their inclusion odds, and taken in this order until the
target is met; the last one is taken if this brings the source nearer to its
target. Random numbers come from a hash of the seed and the id, so reruns agree.

No source is ever sorted whole: ranks are dealt into narrow ranges, summed per
range, and only the range in which the target is met is put in order.

Everything is expressed in DataFrame functions. Edge cases: a null or empty text
has size 0 and is taken 0 times; a null source is a source; equal rows get the
same rank, and the rest is left to chance among them; an empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.text import text_or_empty, word_count
from churnkit.sources.workspace import materialize

RANGES = 1 << 12
SPREAD = 64  # parts into which every source is dealt to meet its target


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt to sources by weight.

    Sources take their weights from the list in order of their name (null last),
    again and again. A target stops at ``max_repeats`` times the source; what is
    cut off goes to the others by weight. With sources in the order in which
    they reach that bound, this is one running sum.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("no") % len(weights) + 1).cast("int"))
    named = totals.withColumn("no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    named = named.withColumn("bound", F.col("source_size") * F.lit(float(max_repeats)))
    full = Window.orderBy(F.col("bound") / F.col("weight"), "no")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy())
    left = F.lit(float(share)) * all_words - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    level = named.withColumn("level", left / F.sum("weight").over(after))
    # The first source whose own level stays below its bound fixes the level of all after it.
    open_level = F.when(F.col("level") * F.col("weight") < F.col("bound"), F.col("level"))
    fixed = level.withColumn("fixed", F.first(open_level, ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.least(F.col("fixed") * F.col("weight"), "bound"), F.col("bound"))
    return fixed.select("source", "source_size", target.alias("target"))


def inclusion_scales(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(of, scale): the number per source that turns preferences into chances, min(1, scale * preference).

    The chances times the sizes add up to the source's ``rest``. Documents reach a
    chance of 1 in the order of their preference, so this is one running sum over the
    words per preference. ``scale`` is null where all chances are 1.
    """
    words = sizes.groupBy("source", "preference").agg(F.sum("size").alias("words")).where("words > 0")
    words = words.join(targets.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
    falling = Window.partitionBy("of").orderBy(F.col("preference").desc())
    before, after = falling.rowsBetween(Window.unboundedPreceding, -1), falling.rowsBetween(0, Window.unboundedFollowing)
    left = F.greatest(F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)), F.lit(0.0))
    scaled = words.withColumn("scale", left / F.sum(F.col("words") * F.col("preference")).over(after))
    # The most preferred documents with a chance below 1 fix the scale of all after them.
    is_open = F.col("scale") * F.col("preference") < 1
    return scaled.groupBy("of").agg(F.max_by("scale", F.when(is_open, F.col("preference"))).alias("scale"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join columns per source (``of``) to its rows; a large source does so in many tasks, each with its own copy."""
    parts = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("own_part", (F.monotonically_increasing_id() % SPREAD).cast("int"))
    return dealt.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("own_part") == F.col("part"))).drop("of", "part", "own_part")


def longer_first(text_column: str = "text") -> Column:
    """A preference that grows with the digits of a text's binary word count: another copy of a short text adds little."""
    return F.length(F.bin(word_count(text_or_empty(text_column))))


def _uniform(seed: int, *columns: str) -> Column:
    """A number between 0 and 1, both excluded, from a hash."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 42,
    preference: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words).

    ``preference`` (positive) is what the chance of an extra copy is in proportion to,
    among the documents of a source; without it all chances are equal. It counts to the
    nearest eighth of a doubling, which keeps the number of different ones small.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        word_count(text_or_empty(text_column)).alias("size"),
        (F.lit(1.0) if preference is None else F.pow(F.lit(2.0), F.round(F.log2(preference) * 8) / 8)).alias("preference"),
    )
    sizes = materialize(sizes, spark, "document-sizes")
    targets = source_targets(sizes, weights, share, max_repeats)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Within rounding of the bound a source is taken whole.
    whole = F.floor(expected + 1e-9)
    rest = F.col("target") - whole * F.col("source_size")
    # Less than half a word is met best by taking nothing.
    rest = F.when(rest >= 0.5, rest).otherwise(0.0)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"), rest.alias("rest"))
    targets = materialize(targets, spark, "source-targets")
    scales = inclusion_scales(sizes, targets).select(F.col("of").alias("scaled"), "scale")
    ranked = _with_source(sizes, targets.select("of").join(scales, F.col("of").eqNullSafe(F.col("scaled")), "left").drop("scaled"))
    chance = F.least(F.coalesce(F.col("scale") * F.col("preference"), F.lit(1.0)), F.lit(1.0))
    # Random odds over inclusion odds, mapped back to between 0 and 1.
    u = _uniform(seed, "id", "size")
    odds = u / (1 - u) * (1 - chance) / F.greatest(chance, F.lit(1e-12))
    ranked = ranked.withColumn("rank", odds / (1 + odds)).withColumn("range", F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1)))
    ranked = materialize(ranked.select("id", "source", "size", "rank", "range"), spark, "ranked-documents")
    ranges = ranked.groupBy("source", "range").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    ranges = ranges.join(targets, F.col("source").eqNullSafe(F.col("of")))
    crossing = ranges.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    last = crossing.select(F.col("source").alias("last_of"), F.col("range").alias("last_range"), F.col("before").alias("last_before"))
    placed = _with_source(ranked, targets.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of"))
    here = F.col("range") == F.col("last_range")
    decided = placed.where(~F.coalesce(here, F.lit(False))).withColumn("extra", (F.col("range") < F.coalesce("last_range", F.lit(0))).cast("bigint"))
    in_order = Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.col("last_before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    nearer = so_far + F.col("size") / 2 <= F.col("rest")
    edge = placed.where(here).withColumn("extra", nearer.cast("bigint"))
    copies = F.col("whole") + F.col("extra")
    return decided.unionByName(edge).select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
