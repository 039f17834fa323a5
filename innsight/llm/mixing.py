"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target number of words. Dividing it by the source's words
gives the copies each document should have on average: the whole part is
allotted to every document, and the rest is drawn by Pareto sampling. The odds of
a document's inclusion grow with its size. Each document has a random number u
from its id; documents are ranked by the odds u / (1 - u) divided by the odds of
their inclusion, and taken in that order while they fit into the words the source
still needs. The one later document that fits best fills what is left.

The cut in that order is found from sums per source and slice of the order,
then within one slice, so no source is ever sorted in one task. What comes out
is one cut per source, which each document is compared with where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.shared import SPACES, broadcast_if_small, stored

#: Slices of the random order whose sums are gathered per source.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII whitespace; 0 for null."""
    parts = F.split(text, SPACES)
    blank = lambda part: F.when(part == "", 1).otherwise(0)
    return F.coalesce((F.size(parts) - blank(parts[0])
                       - F.when(F.size(parts) > 1, blank(F.element_at(parts, -1))).otherwise(0)
                       ).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, share: float = 1.0, most_copies: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    ``share`` times the words of all sources are dealt out by weight; no source
    gets over ``most_copies`` times its own words, and what it cannot take goes
    to the others by weight. With sources in order of the multiple at which they
    fill up, the common multiple of the weights is the largest of the running
    quotients of words left and weight left.
    """
    room = F.col("source_size") * most_copies
    order = Window.orderBy(room / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.least(F.sum("source_size").over(everything) * share, F.sum(room).over(everything))
    left = total - F.coalesce(F.sum(room).over(order), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    return (sources.withColumn("_level", left / weight_left)
            .withColumn("target", F.least(room, F.max("_level").over(everything) * F.col("weight"))
                        .cast("double"))
            .drop("_level"))


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give ``sources`` the ``weights`` in turn, by source name in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[(rank - 1) % len(weights)])


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
        weigh=repeating_weights, share: float = 1.0, most_copies: float = 3.0, seed: int = 7) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, copies.

    ``copies`` says how often the mix takes the document, at most
    ``most_copies`` times. A null source is a source of its own; null and empty
    texts have size 0 and are never taken. Rows that repeat id and text are
    drawn together. ``weigh`` adds a positive ``weight`` per source. All
    columns of ``docs`` are kept; a column called ``mix`` is replaced.
    """
    draw = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(seed))
    sized = docs.drop("mix").withColumn("_m", F.struct(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        ((F.shiftrightunsigned(draw, 12) + 0.5) / float(1 << 52)).alias("u")))
    drawn = stored(sized.select("_m.*"))
    totals = stored(drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("texts")))
    targets = stored(source_targets(weigh(totals.drop("texts")), share, most_copies))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = copies - F.floor(copies)
    plan = (targets.join(totals.select(F.col("source").alias("of"), "texts"), F.expr("source <=> of"))
            .select("of", "source_size", "target", F.floor(copies).alias("whole"), (part * F.col("source_size")).alias("needed"),
                    # Odds of inclusion for each word of a document; a text of average size has those of the part.
                    F.when(part > 0, part / (1 - part) * F.col("texts") / F.col("source_size")).alias("odds_by_word")))
    plan = broadcast_if_small(stored(plan))
    same_source = F.expr("source <=> of")

    ranked = (drawn.where("size > 0").join(plan, same_source).where("odds_by_word > 0")
              .select("source", "size", "needed", _rank(F.col("u"), F.col("size"), F.col("odds_by_word")).alias("rank"))
              .withColumn("slice", F.floor(F.col("rank") * SLICES)))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    slices = ranked.groupBy("source", "slice", "needed").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    cuts = broadcast_if_small(stored(
        slices.where("upto > needed").groupBy(F.col("source").alias("of"))
        .agg(F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))))
    # Rows of equal rank are taken together.
    running = Window.partitionBy("source").orderBy("rank")
    last = stored(ranked.join(cuts, same_source & F.expr("slice = cut.slice"))
                  .withColumn("upto", F.col("cut.before") + F.sum("size").over(running)).where("upto <= needed")
                  .groupBy("source").agg(F.max("rank").alias("last"), F.max("upto").alias("taken")))
    # Where no document of that slice fits, all earlier slices are taken; without a cut, all are.
    ends = (plan.join(cuts.withColumnRenamed("of", "source"), same_source, "left").drop("source")
            .join(last, same_source, "left").drop("source")
            .withColumn("last", F.when(F.col("cut").isNull(), 1.0).otherwise(F.coalesce("last", F.col("cut.slice") / SLICES - 1e-15)))
            .withColumn("left", F.when(F.col("cut").isNotNull(), F.col("needed") - F.coalesce("taken", "cut.before"))))
    ends = broadcast_if_small(stored(ends))
    # The document that brings the source closest to its target, if any does.
    later = (ranked.drop("needed").join(ends, same_source).where("rank > last and abs(size - left) < left")
             .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("left")).alias("off"), "rank")).alias("best")))
    ends = ends.join(later, same_source, "left").select(F.struct(
        "of", "source_size", "target", "whole", "odds_by_word", "last", F.col("best.rank").alias("extra")).alias("_s"))
    ends = broadcast_if_small(stored(ends))
    rank = _rank(F.col("_m.u"), F.col("_m.size"), F.col("_s.odds_by_word"))
    drawn_too = (F.col("_s.odds_by_word") > 0) & ((rank <= F.col("_s.last")) | rank.eqNullSafe(F.col("_s.extra")))
    taken = F.when(F.col("_m.size") > 0, F.col("_s.whole") + F.when(drawn_too, 1).otherwise(0)).otherwise(0)
    return (sized.join(ends, F.col("_m.source").eqNullSafe(F.col("_s.of")))
            .withColumn("mix", F.struct("_m.size", "_s.source_size", "_s.target", taken.cast("int").alias("copies")))
            .drop("_m", "_s"))


def _rank(u: Column, size: Column, odds_by_word: Column) -> Column:
    """Random odds divided by the odds of inclusion, brought between 0 and 1."""
    ratio = u / (1 - u) / (size * odds_by_word)
    return ratio / (1 + ratio)
