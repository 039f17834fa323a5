"""From crawled documents to a training corpus, in five stages.

Toxic documents go, then repeated lines, near-duplicate documents and documents
that hold benchmark items; what is left is mixed from its sources by weight.
Every stage takes the session, the documents left so far and the folder of
tables, and returns documents with the same columns (the last one adds ``copy``,
as the mix may take a document up to three times). Documents that a stage has
nothing against pass it unchanged. Null texts are not toxic, repeat no lines and
leak nothing; for near-duplicates they count as empty texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import decontamination, lines, mixing, simhash, toxicity
from innsight.llm.queries import TOXIC
from innsight.llm.shared import shared_folder, without


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity is below the threshold, by a lexicon learned from all labels."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("toxic").alias("_toxic"))
    lexicon = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "_toxic")
    return toxicity.score_toxicity(docs, "text", lexicon, "_score").where(F.col("_score") < TOXIC).drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that an earlier line repeats; those left without words go."""
    return lines.drop_similar_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with near SimHash fingerprints."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, decontamination.leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, numbered by ``copy``."""
    return (mixing.mix(docs).where("mix.copies > 0")
            .withColumn("copy", F.explode(F.expr("sequence(1, mix.copies)"))).drop("mix"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
