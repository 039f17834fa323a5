"""Exact top-k inner-product search by the threshold algorithm.

Candidates lie in blocks. A block keeps, for every dimension, its vectors in
sorted order. A search reads all those lists from both ends at once: what it
meets is scored in full, and the values at the current depth bound the score
of everything not met yet. A query stops once that bound is below its k-th
best score; at the last depth the whole block has been met, so the result is
exact. Queries run in batches, and batches meet blocks by a join on the batch
number, so neither side has to fit into one task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.shared import stored

#: Vectors in a candidate block and in a query batch.
BLOCK, BATCH = 8192, 1024
#: Depth of the first reading of the sorted lists; it doubles from there.
FIRST_DEPTH = 16


def scaled(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of every component; null if the vector holds a null or non-finite one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double")))


def threshold_search(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                     own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of a block per query: ``(query index, candidate id, score)``.

    ``ids`` are in ascending order, so ties go to the smaller id. ``own`` holds
    each query's own id, which is not a candidate.
    """
    n = len(ids)
    order = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, order, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    met, active, depth = np.zeros(n, dtype=bool), np.arange(len(queries)), min(FIRST_DEPTH, n)
    found = [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    while active.size:
        new = np.zeros(n, dtype=bool)
        new[order[:depth]] = new[order[n - depth:]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores = queries[active] @ vectors[new].T
        scores[own[active][:, None] == ids[new][None, :]] = -np.inf
        keep = scores > -np.inf
        if new.size > k:
            kth = np.partition(scores, new.size - k, axis=1)[:, new.size - k, None]
            above, ties = scores > kth, scores == kth
            keep &= above | ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True))
        q, c = np.nonzero(keep)
        query, candidate, score = (np.concatenate(x) for x in zip(
            found, (active[q], ids[new[c]], scores[q, c])))
        best = np.lexsort([candidate, -score, query])
        query, candidate, score = query[best], candidate[best], score[best]
        rank = np.arange(query.size) - np.searchsorted(query, query)
        found = [x[rank < k] for x in (query, candidate, score)]
        if depth == n:
            break
        kth = np.full(len(queries), -np.inf)
        full = rank == k - 1
        kth[query[full]] = score[full]
        bound = up @ values[n - depth] + down @ values[depth - 1]
        active = active[bound[active] >= kth[active]]
        depth = min(2 * depth, n)
    return tuple(found)


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors(id, v)`` as blocks ``(size, ids, v)`` of up to ``rows`` vectors of one length, as bytes."""
    def block(size: int, part: list) -> pd.DataFrame:
        part.sort(key=lambda x: x[0])
        return pd.DataFrame({"size": [size], "ids": [np.array([i for i, _ in part], np.int64).tobytes()],
                             "v": [np.array([v for _, v in part], np.float64).tobytes()]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for i, v in zip(batch.id, batch.v):
                part = waiting.setdefault(len(v), [])
                part.append((i, v))
                if len(part) == rows:
                    yield block(len(v), waiting.pop(len(v)))
        for size, part in waiting.items():
            yield block(size, part)

    return vectors.mapInPandas(pack, "size int, ids binary, v binary")


def top_k(vectors: DataFrame, id_col: str, vector_col: str, queries: Column, *, k: int = 20,
          factor: int = 64) -> DataFrame:
    """For each row where ``queries`` holds, its ``k`` best other rows by integer inner product.

    Rows ``(query_id, rank, match_id, score)``, ranks from 1, ties to the
    smaller id. Components are turned into ``floor(factor * x)`` first. Null
    vectors, those with null or non-finite components, and rows without an id
    take no part. Vectors are compared with others of their length; a row that
    repeats the query's id counts as the query itself. Fewer than ``k``
    candidates give fewer rows. Scores are exact below 2^53.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), factor).alias("v"),
                           F.coalesce(queries, F.lit(False)).alias("asked"))
            .where("id is not null and v is not null"))
    asked = rows.where("asked").select("id", "v").distinct()
    n = max(1, -(-asked.count() // BATCH))
    batches = stored(_packed(asked.repartition(n), BATCH).select(
        F.spark_partition_id().alias("batch"), "size", F.col("ids").alias("q_ids"), F.col("v").alias("q_v")))
    blocks = _packed(rows.select("id", "v"), BLOCK).withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                ids, own = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                query, match, score = threshold_search(
                    np.frombuffer(row.q_v).reshape(own.size, -1), ids,
                    np.frombuffer(row.v).reshape(ids.size, -1), k, own)
                yield pd.DataFrame({"query_id": own[query], "match_id": match, "score": score.astype(np.int64)})

    found = blocks.join(batches, ["batch", "size"]).mapInPandas(
        search, "query_id long, match_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "match_id", "score"))
