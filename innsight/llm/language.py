"""Language identification: known words first, then ever shorter character n-grams.

A word the training texts know is scored by its log frequency in each
language. An unseen word is scored by its longest character n-grams that are
known, falling back from long ones to single letters. A document's language is
the one with the highest sum over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.shared import broadcast_if_small, stored

WORD = re.compile(r"[^\W\d_]+")
#: Longest n-gram for unseen words.
LONGEST = 5
#: Words whose scores a task remembers.
REMEMBERED = 500_000


def labelled_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` of ``rows``, chosen by a hash of the id, so that reruns agree."""
    chosen = stored(rows.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(size))
    return rows.join(broadcast_if_small(chosen.distinct()), id_col, "left_semi")


class Model:
    """Log frequencies per language: ``words`` and, by their length, character ``grams``."""

    def __init__(self, languages: list[str], grams: list[tuple[int, str]], counts: np.ndarray):
        self.languages = languages
        sizes = np.array([size for size, _ in grams], int)
        totals = np.zeros((LONGEST + 1, len(languages)))
        np.add.at(totals, sizes, counts)
        self.scores = np.log((counts + 0.1) / (totals[sizes] + 1))
        self.known = {gram: i for i, gram in enumerate(grams)}
        self.memory: dict[str, np.ndarray] = {}
        self.nothing = np.zeros(len(languages))

    def word(self, word: str) -> np.ndarray:
        """Scores of a lower-case word, relative to their mean."""
        place = self.known.get((0, word))
        if place is not None:
            score = self.scores[place]
        else:
            framed = f" {word} "
            for size in range(min(LONGEST, len(framed)), 0, -1):
                found = [x for i in range(len(framed) - size + 1)
                         if (x := self.known.get((size, framed[i:i + size]))) is not None]
                if found:
                    score = self.scores[found].mean(axis=0)
                    break
            else:
                return self.nothing
        return score - score.mean()

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 without a letter."""
        words = WORD.findall((text or "").lower())
        if not any(map(str.isalpha, words)) or not self.languages:
            return "und", 0.0
        total = np.zeros(len(self.languages))
        memory = self.memory
        for i in range(0, len(words), 10_000):
            part = words[i:i + 10_000]
            for w in set(part).difference(memory):
                memory[w] = self.word(w)
            total += np.sum([memory[w] for w in part], axis=0)
            if len(memory) > REMEMBERED:
                memory.clear()
        best = int(np.argmax(total))
        odds = np.exp(total - total[best])
        return self.languages[best], float(1 / odds.sum())


def fit(rows: DataFrame, id_col: str, text_col: str, language_col: str, *, sample: int = 5_000) -> Model:
    """Count words and n-grams in at most ``sample`` labelled rows.

    The model keeps all their words and n-grams; ``sample`` bounds its size. Rows
    without text or language are left out.
    """
    known = labelled_sample(rows.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()),
                            id_col, sample)
    token = stored(known.select(F.col(language_col).alias("language"), F.explode(F.regexp_extract_all(
        F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("language", "word").count())
    languages = sorted(r.language for r in token.select("language").distinct().collect())
    framed = F.concat(F.lit(" "), "word", F.lit(" "))
    pieces = token.select("language", "count", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST)), lambda n: F.when(F.length(framed) >= n, F.transform(
            F.sequence(F.lit(1), F.length(framed) - n + 1), lambda i: F.struct(
                n.alias("size"), F.substring(framed, i, n).alias("gram")))).otherwise(F.array().cast(
                    "array<struct<size:int,gram:string>>"))))).alias("g")).select("language", "count", "g.*")
    each = [F.sum(F.when(F.col("language") == x, F.col("count")).otherwise(0)).alias(f"n{i}")
            for i, x in enumerate(languages)]

    if not languages:
        return Model([], [], np.empty((0, 0)))
    words = token.select("language", "count", F.col("word").alias("gram"), F.lit(0).alias("size"))
    counts = words.unionByName(pieces).groupBy("size", "gram").agg(*each).toPandas()
    return Model(languages, list(zip(counts["size"].tolist(), counts["gram"])),
                 counts.drop(columns=["size", "gram"]).to_numpy(float))


def identify(docs: DataFrame, text_col: str, model: Model, to: str = "language") -> DataFrame:
    """``docs`` with a struct column ``to``: the predicted ``lang`` and its ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. All rows
    and other columns stay; a column already called ``to`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([sent.value.predict(t) for t in batch], columns=["lang", "score"])

    return docs.withColumn(to, predict(text_col))
