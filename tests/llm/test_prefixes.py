"""The prefix trie of conversations against one built from all beginnings. All turns are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np

from innsight.llm import prefixes, queries

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
            found[conv].append(((turn is not None, turn or 0, digest), (role, text)))
    return {conv: tuple(turn for _, turn in sorted(turns)) for conv, turns in found.items()}


def _trie(conversations):
    members, above = defaultdict(list), lambda path: [path[:d] for d in range(len(path) + 1)]
    for conv, path in conversations.items():
        for start in above(path):
            members[start].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for start in above(path):
            leaves[start] += not children[path]
            saved[start] += (len(convs) - 1) * words
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path],
                   saved[path], hashlib.sha256(",".join(str(c) for c in sorted(convs) if conversations[c] == path).encode())
                   .hexdigest()) for path, convs in members.items())


def _rows(found):
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())


def _made_up(rng, n):
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 1, 2, 3, 6])):
            text = rng.choice(["hello there", "hello there", "yes", f"no {rng.randrange(4)} times", None, "", " é\t ü "])
            rows.append((conv, rng.choice([turn, turn, 0, None]), rng.choice(["user", "user", None]), text, "clash"))
    rows += [(n, i, "user", f"turn {i}", "") for i in range(700)] + [(n + 1, i, "user", f"turn {i}", "") for i in range(650)]
    return rows + rows[:20] + [(None, 1, "user", "lost", "")]


def test_closes_match_a_stack():
    rng = random.Random(1)
    for pairs in [1, 2, 31, 32, 33, 64, 500, 5_000]:
        opens, depth, left = [], 0, pairs
        while left or depth:
            go = left > 0 and (depth == 0 or rng.random() < 0.55)
            opens.append(go)
            depth, left = depth + (1 if go else -1), left - go
        opens = [True, *opens, False]
        stack, want = [], {}
        for i, go in enumerate(opens):
            if go:
                stack.append(i)
            else:
                want[stack.pop()] = i
        at = np.flatnonzero(opens)
        assert prefixes.Parentheses(np.array(opens)).close(at).tolist() == [want[i] for i in at.tolist()]


def test_nodes_match_brute_force_however_many_shards(spark):
    rows = _made_up(random.Random(2), 120)
    packed = prefixes.pack(spark.createDataFrame(rows, SCHEMA))
    want = _trie(_in_order(rows))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for shards in ("1", "5", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", shards)
            assert _rows(prefixes.trie(packed)) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert prefixes.trie(packed.limit(0)).count() == 0


def test_job_starts_conversations_like_the_one_of_their_twenty(spark, tmp_path):
    rows = [r[:4] for r in _made_up(random.Random(3), 90) if r[0] is not None and r[0] != 40]
    spark.createDataFrame(rows, SCHEMA.removesuffix(", path string")).write.parquet(str(tmp_path / "conversations.parquet"))
    own = _in_order(rows)
    start = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    rebuilt = {c: own.get(c - c % 20, ())[:start[c]] + path[start[c]:] for c, path in own.items()}
    assert () in rebuilt.values()
    assert _rows(queries.conversation_prefixes(spark, str(tmp_path))) == _trie(rebuilt)
