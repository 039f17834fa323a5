"""SimHash near-duplicates: fingerprints linked by a binary-trie self-join.

A document's 64-bit fingerprint has a bit set where over half of its shingle
hashes have it. Two fingerprints are near when they differ in few bits.
Documents with equal fingerprints collapse to one node first. Two
fingerprints within ``max_bits`` agree in at least one of ``max_bits + 1``
bit blocks, so each is sent to one group per block; in a group the sorted
fingerprints form a binary trie that is joined with itself: pairs of nodes go
down together, each differing bit is counted, and a pair is dropped once it
exceeds ``max_bits``. A large group is cut into tiles, and every pair of tiles
is joined by a task of its own. Groups report links that connect what they
found, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.shared import columns_apart, components, stored, without

#: Fingerprints in one tile of a block's group.
TILE = 20_000
#: Node pairs walked at once; the rest wait on a stack.
STEP = 200_000
#: Node pairs with at most so many fingerprint pairs are compared directly.
DIRECT = 1024
#: Fingerprint pairs compared at once.
COMPARED = 4_000_000


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """Unsigned 64-bit fingerprint of a text; 0 for one without words.

    Words are lower-cased in A-Z and split at ASCII whitespace; a text shorter
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - n + 1].tolist()
    stops = (ends[n - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, stops)),
                         dtype=">u8", count=len(starts))
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text, words_per_shingle: int = 4):
    """Fingerprint of a text column as a (signed) long column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))
    return of(text)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``parent`` holds each one's smallest member."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while not np.array_equal(parent, above := parent[parent]):
            parent[:] = above


def _compare(keys: np.ndarray, nodes: np.ndarray, max_bits: int, parent: np.ndarray) -> None:
    """Compare all fingerprint pairs of small node pairs and join the near ones."""
    sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
    for part in np.split(nodes, np.flatnonzero(np.diff(np.cumsum(sizes) // COMPARED)) + 1, axis=1):
        a0, a1, b0, b1 = part[:4]
        width, count = b1 - b0, (a1 - a0) * (b1 - b0)
        node = np.repeat(np.arange(count.size), count)
        k = np.arange(node.size) - np.repeat(np.cumsum(count) - count, count)
        a, b = a0[node] + k // width[node], b0[node] + k % width[node]
        near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        _merge(parent, a[near], b[near])


def _first_set(keys: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    """Per node (a sorted range with equal leading bits) where the keys with bit ``level`` begin."""
    low, high, bit = low.copy(), high.copy(), np.uint64(1 << (63 - level))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        is_set = (keys[np.minimum(middle, keys.size - 1)] & bit) != 0
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low


def trie_links(keys: np.ndarray, roots: np.ndarray, max_bits: int) -> np.ndarray:
    """For each key the index of the smallest key it connects to by near pairs.

    ``keys`` are sorted within each trie. A trie node is a range of keys that
    share their leading bits; ``roots`` has one column ``(from, to, from, to)``
    per pair of tries to join, a trie with itself included.
    """
    parent = np.arange(keys.size)
    stack = [(0, np.concatenate([roots, np.zeros((1, roots.shape[1]), dtype=np.int64)]))]
    while stack:
        level, nodes = stack.pop()
        if nodes.shape[1] > STEP:
            stack.append((level, nodes[:, STEP:]))
            nodes = nodes[:, :STEP]
        small = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= DIRECT
        if small.any() or level == 64:
            _compare(keys, nodes[:, small | (level == 64)], max_bits, parent)
        a0, a1, b0, b1, bits = nodes = nodes[:, ~small & (level < 64)]
        if not nodes.shape[1]:
            continue
        a, b = _first_set(keys, a0, a1, level), _first_set(keys, b0, b1, level)
        below = np.concatenate([np.stack([a0, a, b0, b, bits]), np.stack([a, a1, b, b1, bits]),
                                np.stack([a0, a, b, b1, bits + 1]),
                                np.stack([a, a1, b0, b, bits + 1])[:, a0 != b0]], axis=1)
        stack.append((level + 1, below[:, (below[0] < below[1]) & (below[2] < below[3])
                                       & (below[4] <= max_bits)]))
    return parent


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes(id, fp)`` whose fingerprints are near.

    ``fp`` must be distinct. Only connecting links are returned: what is near
    one another in a group is linked to the smallest id of its set.
    """
    blocks = max_bits + 1
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keyed = nodes.select("id", "fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned(F.shiftleft("fp", lo), 64 - (hi - lo)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])).alias("k")).select("id", "fp", "k.*")
    # A group's size sets its number of tiles, so a group of any size is split.
    sizes = keyed.groupBy("block", "value").count().select(
        "block", "value", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tiled = (keyed.join(sizes, ["block", "value"])
             .withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select(F.xxhash64("block", "value", F.least("tile", "other"), F.greatest("tile", "other"))
                     .alias("pair"), "tile", "id", "fp"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"pair": [], "tile": [], "id": [], "fp": []}, dtype="int64"), *batches])
        fp = rows.fp.to_numpy().view(np.uint64)
        order = np.lexsort([fp, rows.tile, rows.pair])
        pair, tile, ids, fp = rows.pair.to_numpy()[order], rows.tile.to_numpy()[order], rows.id.to_numpy()[order], fp[order]
        if not ids.size:
            return
        starts = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        stops = np.append(starts[1:], ids.size)
        tiles = np.concatenate(([0], np.cumsum(tile[1:] != tile[:-1])))
        # Two tiles meet where the number changes; a tile alone is joined with itself.
        middle = np.searchsorted(tiles, tiles[starts], side="right")
        alone = middle >= stops
        root = trie_links(fp, np.stack([starts, np.where(alone, stops, middle), np.where(alone, starts, middle), stops]),
                          max_bits)
        apart = root != np.arange(ids.size)
        yield pd.DataFrame({"a": ids[apart], "b": ids[root[apart]]})

    return tiled.repartition("pair").mapInPandas(join, "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest id reachable over near fingerprints. Null
    and empty texts have fingerprint 0, which links like any other. Rows
    without an id take the component of their fingerprint but never name one
    (null if no row there has an id). Repeated rows are returned as often as
    they occur; an empty table gives an empty result.
    """
    prints = stored(columns_apart(docs, [id_col, text_col]).select(
        F.col(id_col).cast("long").alias("doc_id"),
        fingerprint_column(F.col(text_col), words_per_shingle).alias("fingerprint")))
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("id")))
    found = components(near_links(nodes.where("id is not null"), max_bits))
    named = nodes.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = stored(simhash_components(docs, id_col, text_col, words_per_shingle=words_per_shingle, max_bits=max_bits)
                    .where("doc_id is not null").groupBy("doc_id")
                    .agg(F.max(F.expr("doc_id = component_id")).alias("first"), F.count(F.lit(1)).alias("rows")))
    kept = without(docs, groups.where("not first"), id_col)
    repeated = groups.where("first and rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = stored(repeated).select(F.col("doc_id").alias("_again"))
    return without(kept, repeated, id_col).unionByName(
        kept.join(again, F.col(id_col) == F.col("_again"), "left_semi").dropDuplicates([id_col]))
