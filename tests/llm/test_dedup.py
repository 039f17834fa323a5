"""SimHash groups, repeated passages and similar lines against brute force."""

import random

import numpy as np
import xxhash

from innsight.llm import chunks, simhash

SCHEMA = "doc_id long, text string, source string, line string, id long"


def _docs(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "s", "clash", 1) for i, t in zip(ids, texts)], SCHEMA)


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprint_is_the_bit_majority():
    rng = random.Random(1)
    for text in [None, "", " \t", "One", "a b c", "A b C d", "É È x y", " ".join(_words(rng, 5_000))]:
        assert simhash.fingerprint(text) == _plain_fingerprint(text)


def test_trie_join_finds_the_components_of_brute_force(spark):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for _ in range(3):  # chains of neighbours up to five bits apart
        near = keys[rng.integers(0, keys.size, 200)].copy()
        for _ in range(5):
            near ^= np.where(rng.random(200) < 0.8, np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64), np.uint64(0))
        keys = np.unique(np.concatenate([keys, near]))
    keys = rng.permutation(keys)
    root = np.arange(keys.size)
    near = np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 4
    while True:
        low = np.where(near, root[None, :], keys.size).min(axis=1)
        if (low == root).all():
            break
        root = low
    nodes = spark.createDataFrame([(i, int(k)) for i, k in enumerate(keys.view(np.int64))], "id long, fp long")
    found = {r.node: r.component for r in simhash.components(simhash.near_links(nodes, 4)).collect()}
    assert [found.get(i, i) for i in range(keys.size)] == root.tolist()


def test_large_groups_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 10)
    nodes = spark.createDataFrame([(i, i << 40) for i in range(64)], "id long, fp long")
    found = simhash.components(simhash.near_links(nodes, 1)).collect()
    assert {r.component for r in found} == {0} and len(found) == 64


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    a, b = " ".join(_words(rng, 300)), " ".join(_words(rng, 300))
    docs = _docs(spark, [a, a + " end", b, None, "", b, "short", "x y", None], [5, 3, 8, 9, 10, 8, None, None, 12])
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [3, 8, 9]
    assert kept.where("doc_id is null").count() == 2 and kept.columns == docs.columns
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_cuts_follow_the_content():
    rng = random.Random(3)
    text = " ".join(_words(rng, 2_000)).encode()

    def pieces(data):
        at = chunks.cuts(data).tolist()
        return [data[a:b] for a, b in zip(at, at[1:])]

    assert b"".join(pieces(text)) == text
    assert len(set(pieces(text)) - set(pieces(b"inserted " + text))) <= 2


def test_shared_passages_are_found_and_others_not(spark):
    rng = random.Random(4)
    passage = " ".join(_words(rng, 60, 10_000))
    texts = [" ".join(_words(rng, 200, 10**6)) for _ in range(30)]
    for i in range(10):
        texts[i] = texts[i][:300 + 7 * i] + " " + passage + " " + texts[i][300:]
    found = chunks.repeated_passages(_docs(spark, [*texts, None, "", "é"])).collect()
    assert {r.doc_id for r in found} == set(range(10)) and {r.first_doc_id for r in found} == {0}
    for r in found:
        assert texts[r.doc_id].encode()[r.start:r.start + r.length].decode() in passage
    assert {r.doc_id for r in found if r.repeated} == set(range(1, 10))


def test_first_copy_stays_where_a_chunk_is_older(spark):
    rng = random.Random(7)
    text = " ".join(_words(rng, 200, 10**6))
    data = text.encode()
    at = chunks.cuts(data).tolist()
    a, b = at[len(at) // 2], at[len(at) // 2 + 1]
    other = " ".join(_words(rng, 100, 10**6))
    # The older document holds one whole chunk of the copied text and what decides its cuts.
    old = other + data[a - 55:b + 55].decode() + other[::-1]
    found = chunks.repeated_passages(_docs(spark, [old, text, text], [1, 5, 9]), shortest=200).collect()
    assert [(r.start, r.length, r.first_doc_id, r.repeated) for r in found if r.doc_id == 5] == [(0, len(data), 5, False)]
    copy = sorted((r.start, r.length, r.first_doc_id) for r in found if r.doc_id == 9)
    assert {f for _, _, f in copy} == {1, 5} and sum(n for _, n, _ in copy) == len(data)
    assert all(r.repeated for r in found if r.doc_id == 9) and not [r for r in found if r.doc_id == 1]
