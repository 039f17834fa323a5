"""The prefix trie of conversations: which beginnings they share, and what storing those once saves.

A turn is a record of 24 bytes, a digest of role and text and the number of
words; a conversation is its records in order. Conversations are sorted by these
bytes, so that those with a common beginning are neighbours, and cut into shards.

A shard holds its part of the trie as balanced parentheses, one pair per node. The
excess of opened over closed pairs, with the least excess of every block and of
ever larger ranges, leads from an opening to its close, which ends the subtree.
What a subtree holds is then a difference of cumulative arrays: pairs without
content are leaves, and so on for members and savings. Only the nodes on the path
between neighbouring shards lie in several; each shard counts what is new in it, so
these spines merge by summing up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.mixing import word_count
from innsight.llm.shared import broadcast_if_small, stored

#: Bytes of a turn: digest, then number of words.
DIGEST, RECORD = 16, 24
#: Turns that a shard should hold at most, unless fewer conversations do.
SHARD = 1_000_000
#: Parentheses in a block with its own least excess.
BLOCK = 64


def pack(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
         text_col: str = "text") -> DataFrame:
    """``(conv_id, path)``: every conversation's turns in order, as records of RECORD bytes.

    A null turn number comes first; equal ones are ordered by digest. Null roles
    and texts are empty. Rows without a conversation id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    record = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                      F.lpad(F.hex(word_count(text)), 2 * (RECORD - DIGEST), "0"))
    return (turns.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), record.alias("record")).alias("t"))
            .groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("t"))["record"], "")).alias("path")))


def common(a: bytes, b: bytes) -> int:
    """Records that two paths share from their start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differ[0] if differ.size else n) // RECORD


class Parentheses:
    """Balanced parentheses, with the least excess of each block and of ever larger ranges of blocks."""

    def __init__(self, opens: np.ndarray):
        excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int64)
        self.excess = np.concatenate([excess, np.zeros(-excess.size % BLOCK, np.int64)])
        level = self.excess.reshape(-1, BLOCK).min(axis=1)
        self.levels = []
        while True:
            self.levels.append(np.append(level, [np.iinfo(np.int64).max] * (2 - level.size % 2)))
            if level.size == 1:
                break
            level = self.levels[-1][:level.size + level.size % 2].reshape(-1, 2).min(axis=1)

    def close(self, opened: np.ndarray) -> np.ndarray:
        """Where each of the opening parentheses is closed: the next place of lower excess."""
        excess = self.excess[opened]
        at = opened + 1
        self._scan(at, excess, np.flatnonzero(at % BLOCK))
        # Those not closed in their own block stand at the start of the next one.
        far = np.flatnonzero(at % BLOCK == 0)
        node, wanted, height = at[far] // BLOCK, excess[far], np.zeros(far.size, np.int64)
        up = np.arange(far.size)
        for h, least in enumerate(self.levels):
            up = up[least[node[up]] >= wanted[up]]
            node[up] |= 1  # the sibling to the right, if there is one
            up = up[least[node[up]] >= wanted[up]]
            if not up.size:
                break
            node[up] = node[up] // 2 + 1
            height[up] = h + 1
        for h in range(len(self.levels) - 1, 0, -1):
            down = np.flatnonzero(height == h)
            node[down] *= 2
            node[down] += self.levels[h - 1][node[down]] >= wanted[down]
            height[down] = h - 1
        at[far] = node * BLOCK
        self._scan(at, excess, far)
        return at

    def _scan(self, at: np.ndarray, excess: np.ndarray, open_: np.ndarray) -> None:
        """Move those of ``at`` that ``open_`` names to their close, or to the start of the next block."""
        while open_.size:
            open_ = open_[self.excess[at[open_]] >= excess[open_]]
            at[open_] += 1
            open_ = open_[at[open_] % BLOCK != 0]


def _lowest(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Minimum of ``size`` values from each ``start`` on, by minima of ranges of doubling length."""
    found, power = np.empty_like(values), np.frexp(size)[1] - 1
    for k in range(int(power.max()) + 1):
        now = np.flatnonzero(power == k)
        found[now] = np.minimum(values[start[now]], values[start[now] + size[now] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if values.size > 1 << k else values
    return found


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes on a path down to ``depth``, the same in every shard."""
    running, keys = hashlib.blake2b(digest_size=DIGEST), []
    for d in range(depth + 1):
        keys.append(running.copy().digest())
        running.update(path[d * RECORD:(d + 1) * RECORD])
    return keys


def shard_nodes(rows: list[tuple[bytes, int, int, str]], before: int, after: int) -> pa.RecordBatch:
    """Nodes of the trie of ``rows(path, members, lowest id, digest of ids)``, sorted by distinct path.

    ``before`` and ``after`` are the depths down to which the first path is
    shared with the shard before and the last one with the shard after; -1
    without one. Counts of shared nodes are what this shard adds to them.
    """
    fresh, depths, kept, parents, stack, last = [], [], [], [], [], b""
    for path, *_ in rows:
        same = common(last, path) if stack else -1
        depth, node = len(path) // RECORD, len(parents)
        del stack[same + 1:]
        parents.extend([stack[-1] if stack else -1, *range(node, node + depth - same - 1)])
        stack.extend(range(node, node + depth - same))
        fresh.append(path[max(same, 0) * RECORD:])
        depths.append(depth)
        kept.append(same)
        last = path
    n, depths, kept = len(parents), np.array(depths), np.array(kept)
    runs = np.empty(2 * len(rows) + 1, np.int64)  # closed and opened in turn
    runs[0], runs[1::2], runs[2:-1:2], runs[-1] = 0, depths - kept, depths[:-1] - kept[1:], depths[-1] + 1
    opens = np.repeat(np.arange(runs.size) % 2 == 1, runs)

    opened = np.flatnonzero(opens)
    tree = Parentheses(opens)
    closed = tree.close(opened)
    first, size = np.arange(n), (closed - opened + 1) // 2
    within = lambda per_node: (total := np.concatenate([[0], np.cumsum(per_node)]))[first + size] - total[first]
    pairs = opens & ~np.append(opens[1:], True)
    leaf = pairs[opened]
    if after == depths[-1]:
        leaf[stack[-1]] = False  # the next shard goes on from here
    known = first <= before  # the first path's nodes come first

    ends = np.cumsum(depths - kept) - 1
    members, low = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    members[ends], low[ends] = [r[1] for r in rows], [r[2] for r in rows]
    digests = np.full(n, None, object)
    digests[ends] = [r[3] for r in rows]
    words = np.concatenate([[0], np.frombuffer(b"".join(fresh), np.dtype([("", f"V{DIGEST}"), ("n", ">i8")]))["n"]]).astype(np.int64)
    members, low, parents = within(members), _lowest(low, first, size), np.array(parents)

    keys = np.full(n + 1, None, object)  # the last one is the root's missing parent
    keys[:before + 1] = _keys(rows[0][0], before)
    keys[stack[:after + 1]] = _keys(last, after)
    return pa.RecordBatch.from_pydict({
        "key": pa.array(keys[:-1], pa.binary()), "parent_key": pa.array(keys[parents], pa.binary()), "conv_id": low,
        "depth": tree.excess[opened] - 1, "parent_conv_id": pa.array(low[parents], mask=parents < 0), "n_convs": members,
        "n_children": np.bincount(parents[~known & (parents >= 0)], minlength=n), "n_leaves": within(leaf),
        "saved_tokens": within((members - ~known) * words), "ends_sha256": pa.array(digests, pa.string())})


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(path, members, low, ends)`` of rows ``(path, conv_id)`` sorted by both: digests run on from batch to batch."""
    path, n, low, digest = None, 0, 0, None
    for batch in batches:
        done = []
        for new, rows in groupby(zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()), lambda r: r[0]):
            ids = [i for _, i in rows]
            if new != path:
                if n:
                    done.append((path, n, low, digest.hexdigest()))
                path, n, low, digest = new, 0, ids[0], hashlib.sha256()
            digest.update((("," if n else "") + ",".join(map(str, ids))).encode())
            n += len(ids)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "members", "low", "ends"])
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, n, low, digest.hexdigest())],
                                         ["path", "members", "low", "ends"])


def trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations(conv_id, path)``, the empty one included.

    ``conv_id``: smallest member, that is conversation that begins so; ``depth``
    in turns; ``parent_conv_id``: the same for the node above, null for the root;
    ``n_convs``: members; ``n_children``; ``n_leaves``: childless nodes in the
    subtree, itself included; ``saved_tokens``: words that need not be stored
    again when each node of the subtree is stored once; ``ends_sha256``: SHA-256
    of the ids of the conversations that end here, in order, joined by commas.

    Conversations with equal turns share a node. Rows that repeat an id are
    members each. An empty table has no nodes, not even a root. Ids are whole
    numbers.
    """
    # A digest has to take its ids in order, so equal conversations pass through one task, but are never held there.
    distinct = stored(conversations.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
                      .mapInArrow(_members, "path binary, members long, low long, ends string"))
    turns = distinct.agg(F.sum(F.length("path")) / RECORD).first()[0] or 0
    shards = max(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(turns // SHARD) + 1)
    ordered = stored(distinct.repartitionByRange(shards, "path").sortWithinPartitions("path")
                     .withColumn("shard", F.spark_partition_id()))

    @F.arrow_udf("int")
    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([common(a, b) if b is not None else -1 for a, b in zip(one.to_pylist(), other.to_pylist())], pa.int32())

    # One row per shard.
    order = Window.orderBy("shard")
    borders = (ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select("shard", "last", F.lead("first").over(order).alias("next"), F.lag("shard").over(order).alias("previous"))
               .select("shard", "previous", shared("last", "next").alias("depth")).collect())
    after = {r.shard: r.depth for r in borders}
    before = {r.shard: after.get(r.previous, -1) for r in borders}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shard = [], None
        for batch in batches:
            if batch.num_rows:
                shard = batch["shard"][0].as_py()
                rows += zip(*(batch[c].to_pylist() for c in ("path", "members", "low", "ends")))
        if rows:
            yield shard_nodes(rows, before[shard], after[shard])

    found = stored(ordered.mapInArrow(nodes, (
        "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")))
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = stored(found.where("key is not null").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *added, F.max("ends_sha256").alias("ends_sha256")))
    above = broadcast_if_small(spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    return (found.where("key is null").unionByName(spines, allowMissingColumns=True).join(above, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
