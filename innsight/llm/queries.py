"""The text operators applied to the standard tables, with the parameters used in production.

Every function takes the session and a folder of Parquet tables and returns a
DataFrame over all rows of its table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (bpe, chunks, decontamination, language, mixing, prefixes, secrets, simhash, topk, toxicity,
                          warc, whitening)
from innsight.llm.shared import shared_folder, stored


#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Owners that may hold a credential in use; an example that is widely copied has more.
MOST_OWNERS = 5


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is never learned from."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    labels = _table(spark, tables, "labels").select("doc_id", "toxic")
    lexicon = toxicity.learn(docs.join(labels, "doc_id").where(~held_out), "doc_id", "text", "toxic")
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, "text", lexicon).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        F.when(score >= TOXIC, 1).otherwise(0).alias("predicted"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document contributes to a mix of all sources weighing 1, 2, 3 in turn."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "mix.copies")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.simhash_components(_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product to every twentieth one."""
    found = topk.top_k(_table(spark, tables, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("match_id", "vec_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    model = language.fit(docs.where(~held_out), "doc_id", "text", "lang")
    return language.identify(docs.drop("lang"), "text", model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that documents share, by document and place."""
    return chunks.repeated_passages(_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, with a digest of the places found by pattern."""
    found = secrets.scan(_table(spark, tables, "documents"), most_owners=MOST_OWNERS)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_live", "n_shared", "repositories")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to new web archives in the shared folder, and read back from there."""
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, tables, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the numbers and names changed or not."""
    return decontamination.leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the 32 components of most variance, with its distance from the mean.

    Components are turned into whole numbers first. ``deviation`` is the squared
    distance times the squared number of vectors, so that it is a whole number.
    """
    rows = _table(spark, tables, "embeddings").where(whitening.sound(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    fitted = whitening.fit(rows, "x", components=32)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n = F.lit(fitted.n).cast("long")
    apart = F.zip_with("x", F.array(*map(F.lit, fitted.sums)), lambda x, total: n * x - total)
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return (whitening.whiten(rows, "x", fitted)
            .select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x).alias("deviation"),
                    F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))


def tokenised_documents(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as digests.

    ``ranks`` is a local file of merge ranks; without it, the one for many
    languages in the folder ``TOKENIZER_DIR`` names.
    """
    known = bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, "text", known), "tokens", known).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Beginnings that conversations share once each starts like the one its group of twenty is named after.

    How many turns are taken from there, up to three, follows from the CRC of the id.
    """
    own = stored(prefixes.pack(_table(spark, tables, "conversations")))
    spines = own.where("conv_id % 20 = 0").select(F.col("conv_id").alias("named"), F.col("path").alias("start"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4 * prefixes.RECORD).cast("int")
    start = F.coalesce(F.substring("start", F.lit(1), taken), F.lit(b""))
    rest = F.substring("path", taken + 1, F.length("path"))
    rebuilt = own.join(spines, F.expr("conv_id - conv_id % 20 = named"), "left").select(
        "conv_id", F.concat(start, rest).alias("path"))
    return prefixes.trie(rebuilt)
