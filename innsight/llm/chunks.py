"""Repeated passages found by content-defined chunking.

A gear hash rolls over the bytes of a text: each step doubles the hash and adds
a fixed random number for the next byte, so it depends on the last 32 bytes
only. A chunk ends where the hash is the smallest within a window around it.
Cuts follow the content, so text inserted earlier does not move them, and a
repeated passage gets the same chunks wherever it stands. Chunks are compared
by digest; runs of neighbouring chunks that also occur elsewhere are passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.shared import stored

#: A random number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
#: A cut is the smallest hash within so many bytes on either side: chunks are about twice as long.
REACH = 20


def cuts(data: bytes) -> np.ndarray:
    """Places at which ``data`` is cut, its start and end included."""
    hashes = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    n = hashes.size
    if n <= 2 * REACH:
        return np.unique([0, n])
    # Smallest hash of the REACH bytes from each place on, by doubling the span.
    least, span = hashes, 1
    while span < REACH:
        step = min(span, REACH - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    at = np.arange(REACH, n - REACH)
    lowest = (hashes[at] < least[at - REACH]) & (hashes[at] <= least[at + 1])
    return np.concatenate(([0], at[lowest] + 1, [n]))


def chunked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Chunks of every text: ``(doc_id, start, length, high, low)``.

    Places are bytes of the UTF-8 text, ``high`` and ``low`` the halves of a
    128-bit digest. Null and empty texts have none.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, starts, lengths, digests = [], [], [], []
            for i, text in zip(batch.doc_id, batch.text):
                data = text.encode("utf-8", "surrogatepass")
                if not data:
                    continue
                at = cuts(data)
                edges = at.tolist()
                digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(edges, edges[1:])]
                ids.append(np.full(at.size - 1, i))
                starts.append(at[:-1])
                lengths.append(np.diff(at))
            if ids:
                halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "start": np.concatenate(starts),
                                    "length": np.concatenate(lengths), "high": halves[:, 0], "low": halves[:, 1]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()
    return rows.mapInPandas(split, "doc_id long, start int, length int, high long, low long")


def _numbered(parts: DataFrame, same: Column) -> DataFrame:
    """``parts`` with ``run``, which grows where a part does not follow the one before or ``same`` changes."""
    in_doc = Window.partitionBy("doc_id").orderBy("start")
    follows = (F.col("start") == F.lag(F.col("start") + F.col("length")).over(in_doc)) & (same == F.lag(same).over(in_doc))
    return (parts.withColumn("begins", F.when(follows, 0).otherwise(1))
            .withColumn("run", F.sum("begins").over(in_doc)).drop("begins"))


def _merged(parts: DataFrame) -> DataFrame:
    """Neighbouring parts with the same first document as one."""
    return (_numbered(parts, F.col("first_doc_id")).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"),
                 F.min("first_doc_id").alias("first_doc_id")).drop("run"))


def _covered(parts: DataFrame, to: str, same: Column | None = None) -> DataFrame:
    """``parts`` with a column ``to``: bytes of its run of neighbours, those with the ``same`` value if given."""
    return _numbered(parts, F.lit(True) if same is None else same).withColumn(to, F.sum("length").over(Window.partitionBy("doc_id", "run"))).drop("run")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      shortest: int = 100) -> DataFrame:
    """Passages that occur in more than one document.

    One row per document and passage: ``doc_id``, ``start`` and ``length`` in
    bytes of the UTF-8 text, ``first_doc_id``, the smallest id with its chunks,
    and ``repeated``, whether that is another document, so that the passage may
    go. A stretch that several earlier documents hold in parts gives a passage
    for each part. ``shortest`` is the least number of bytes that whole
    repeated chunks of the stretch cover; less than that from earlier documents
    does not count as repeated and stays part of the passage around it. The
    chunks at either end of a stretch, some 40 bytes each, are not part of it.
    Rows without id or text have no passages, and rows with the same id count
    as one document.
    """
    chunks = stored(chunked(docs, id_col, text_col))
    digest = ["high", "low"]
    shared = (chunks.groupBy(*digest).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("first_doc_id < last").drop("last"))
    found = chunks.join(shared, digest).select("doc_id", "start", "length", "first_doc_id").distinct()
    parts = _merged(found)
    earlier = F.col("first_doc_id") < F.col("doc_id")
    parts = _covered(parts, "from_earlier", earlier)
    parts = _covered(parts.withColumn("first_doc_id", F.when(
        earlier & (F.col("from_earlier") >= shortest), F.col("first_doc_id")).otherwise(F.col("doc_id"))), "shared")
    return (_merged(parts.where(F.col("shared") >= shortest))
            .select("doc_id", "start", "length", "first_doc_id", earlier.alias("repeated")))
