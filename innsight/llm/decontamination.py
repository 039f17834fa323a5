"""Benchmark decontamination by templates.

A benchmark question leaks just as well with other numbers or names in it. So
numbers, units and names are replaced by typed placeholders in benchmark and
documents alike, and windows of five words of the resulting templates are
joined by hash. Whether a word is a name is told from its capitals and, where
these say little, from how the benchmark uses it. Matching windows count only where the slots agree: one value of
the question always has to stand for one value of the document. Everything is
built from native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.shared import SPACES, broadcast_if_small, stored

#: Words in a window.
WINDOW = 5
UNITS = ("km|m|cm|mm|mi|miles?|ft|feet|inch(?:es)?|kg|g|mg|lbs?|pounds?|oz|l|ml|litres?|liters?|s|sec|seconds?|"
         "min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|km/h|m/s|dollars?|euros?|cents?|percent")
NUMBER, UNIT, NAME = "0", "1", "2"
#: Marks a capitalised word that may just begin a sentence.
INITIAL = "3"


def marked(text: Column) -> Column:
    """Lower-case words of a text, with placeholders for numbers and units and marks before capitalised words.

    ``text`` has single spaces. A capitalised word within a sentence is marked
    as a name, any other as ``INITIAL``. A word of nothing but punctuation
    becomes empty, so that places stay.
    """
    for pattern, replacement in (
            (r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER),
            (rf"(?i)(?<={NUMBER} ?)(?:{UNITS})(?![\p{{L}}])", UNIT),
            (rf"\p{{Lu}}(?<=[\p{{Ll}}{NUMBER}{UNIT},;] \p{{Lu}})", f"{NAME}$0"),
            (r"\p{Lu}(?<![\p{L}\p{N}'-]\p{Lu})", f"{INITIAL}$0")):
        text = F.regexp_replace(text, pattern, replacement)
    return F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N} ]+", ""), " ")


def _spaced(text_col: str) -> Column:
    return F.trim(F.regexp_replace(F.col(text_col), SPACES, " "))


def template_of(benchmark: DataFrame, text_col: str) -> Column:
    """Expression that turns a column ``marks`` of marked words into a template.

    Words that the benchmark mostly has in lower case are ordinary ones, also
    at the start of a sentence; its other capitalised words are names in lower
    case too. Any other word at the start of a sentence is a name: it could not
    match as it stands. The words of the benchmark have to fit into a plan.
    """
    word = F.regexp_replace("mark", f"^[{NAME}{INITIAL}]", "")
    uses = (benchmark.select(F.explode(marked(_spaced(text_col))).alias("mark")).groupBy(word.alias("word"))
            .agg(F.count_if(F.col("mark") == word).alias("lower"), F.count_if(F.col("mark").startswith(NAME)).alias("inside"),
                 F.count(F.lit(1)).alias("n")).where(F.col("word").rlike(r"^\p{L}")).collect())
    ordinary = {u.word for u in uses if u.lower > u.inside}
    names = {u.word for u in uses if u.n > u.lower} - ordinary
    # Words are letters and digits only, so they need no escapes.
    listed = lambda words: ", ".join(f"'{w}'" for w in sorted(words)) or "NULL"
    return F.expr(f"""transform(marks, w -> CASE
        WHEN startswith(w, '{NAME}') THEN '{NAME}'
        WHEN startswith(w, '{INITIAL}') THEN if(substring(w, 2) IN ({listed(ordinary)}), substring(w, 2), '{NAME}')
        WHEN w IN ({listed(names)}) THEN '{NAME}' ELSE w END)""")


def windows(rows: DataFrame, id_col: str, text_col: str, template: Column) -> DataFrame:
    """``(id, at, hash, words, masked, places)`` for every window.

    ``words`` are the text's. In ``masked``, the template, neighbouring names are
    one placeholder; ``places`` says at which word each of its parts begins.
    """
    masked, places = F.col("masked"), F.col("places")
    begins = lambda i: (F.get(masked, i) != NAME) | (i == 0) | (F.get(masked, i - 1) != NAME)
    hashed = F.when(F.size(masked) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(masked) - WINDOW),
        lambda i: F.xxhash64(*[F.get(masked, i + k) for k in range(WINDOW)])))
    return (rows.select(F.col(id_col).alias("id"), _spaced(text_col).alias("text"))
            .select("id", F.split("text", " ").alias("words"), marked(F.col("text")).alias("marks"))
            .select("id", "words", template.alias("masked"))
            .select("id", "words", "masked", F.filter(F.sequence(F.lit(0), F.size(masked) - 1), begins).alias("places"))
            .select("id", "words", "places", F.transform(places, lambda i: F.get(masked, i)).alias("masked"))
            .select("id", "words", "masked", "places", F.posexplode(hashed).alias("at", "hash")))


def _values() -> Column:
    """The words that stand for each part of a window's template."""
    begin = lambda k: F.coalesce(F.get("places", k), F.size("words"))
    return F.transform(F.sequence(F.col("at"), F.col("at") + WINDOW - 1), lambda k: F.array_join(
        F.slice("words", begin(k) + 1, begin(k + 1) - begin(k)), " "))


def _bare(word: Column) -> Column:
    """A word in lower case, without punctuation at its ends."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id)`` where a text holds all words of an item in a row.

    Both have columns ``id`` and ``text``. For items too short for a window; with
    placeholders, so few words would match anything. There is one pass over a
    text for each length among the items, and none without such items.
    """
    words = F.filter(F.transform(F.split(_spaced("text"), " "), _bare), lambda w: w != "")
    items = stored(items.select(F.col("id").alias("item_id"), words.alias("item")).where(F.size("item") > 0))
    lengths = [r.n for r in items.select(F.size("item").alias("n")).distinct().collect()]
    if not lengths:
        return items.select(F.col("item_id").alias("doc_id"), "item_id")
    runs = F.flatten(F.array(*[F.when(F.size("words") >= n, F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.slice("words", i, F.lit(n))))
        .otherwise(F.array().cast("array<array<string>>")) for n in lengths]))
    return (docs.select(F.col("id").alias("doc_id"), words.alias("words")).select("doc_id", F.explode(runs).alias("item"))
            .join(broadcast_if_small(items), "item").select("doc_id", "item_id").distinct())


def leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: ``(doc_id, item_id, share, exact)``.

    ``share`` is the part of the item's windows found in the document with
    consistent slots, at least ``similarity``; ``exact`` says that all slot
    values are the item's own. An item whose template has fewer than five parts has
    to occur word for word. Null texts, texts without words and rows without id
    match nothing. Rows that repeat an id count as one text.
    """
    template = template_of(benchmark, item_text_col)
    items = stored(windows(benchmark, item_col, item_text_col, template).where("id is not null").select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), "hash",
        _values().alias("item_words"), F.slice("masked", F.col("at") + 1, WINDOW).alias("masked")))
    wanted = broadcast_if_small(stored(items.select("hash").distinct()))
    found = (windows(docs.where(F.col(id_col).isNotNull()), id_col, text_col, template).join(wanted, "hash", "left_semi")
             .select(F.col("id").alias("doc_id"), "at", "hash", _values().alias("doc_words")))
    slots = F.filter(F.zip_with(
        F.col("masked"), F.arrays_zip("item_words", "doc_words"),
        lambda m, w: F.when(m.rlike("[0-9]"), F.struct(_bare(w["item_words"]).alias("item"), _bare(w["doc_words"]).alias("doc")))),
        lambda s: s.isNotNull())
    # Windows of one occurrence lie at the same distance from those of the item.
    occurrences = (found.join(items, "hash").withColumn("slots", slots)
                   .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                   .agg(F.collect_set("item_at").alias("places"),
                        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
                   .where(F.size("slots") == F.size(F.array_distinct(F.col("slots.item")))))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n"))
    # A window that also occurs elsewhere with other values does not make a copy less exact.
    covered = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    own = F.when(F.forall("slots", lambda s: s["item"] == s["doc"]), F.col("places"))
    matched = (occurrences.groupBy("doc_id", "item_id").agg(covered("places").alias("found"), covered(own).alias("own"))
               .withColumn("exact", F.col("own") == F.col("found")))
    long = (matched.join(sizes, "item_id").withColumn("share", F.col("found") / F.col("n"))
            .where(F.col("share") >= similarity).select("doc_id", "item_id", "share", "exact"))
    short = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null").join(sizes, F.col("id") == F.col("item_id"), "left_anti")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    return long.unionByName(short_leaks(texts, short).select(
        "doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(True).alias("exact")))
