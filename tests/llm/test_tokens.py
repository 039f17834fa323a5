"""Byte-level BPE against another implementation of it, and back to the text."""

import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken

from innsight.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def known(ranks):
    return tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice("aab  \n\t'sé漢1٣!😀́​\x85") for _ in range(rng.randrange(60))) for _ in range(300)]
    long = "".join(rng.choice("abcdeé漢") for _ in range(50_000))
    return [*mixed, "", " ", "<|endoftext|>", "it's we'll", long, "a" * 30_000, " " * 5_000, "x" * 300]


def test_ids_are_those_of_the_known_encoder(ranks, known):
    own, texts = bpe.Tokenizer(ranks), _texts()
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == known.encode_ordinary(text) and own.decode(ids.tolist()) == text.encode()


def test_memory_is_bounded_by_a_few_texts(ranks, known, monkeypatch):
    monkeypatch.setattr(bpe, "TEXTS", 1000)
    monkeypatch.setattr(bpe, "PIECES", 100)
    own, texts, sizes = bpe.Tokenizer(ranks), _texts()[:300], []
    merge = own.merge
    monkeypatch.setattr(own, "merge", lambda pieces, *a, **b: sizes.append(sum(map(len, pieces))) or merge(pieces, *a, **b))
    assert [ids.tolist() for ids in own.encode(texts)] == [known.encode_ordinary(text) for text in texts]
    assert len(sizes) > 1 and max(sizes) < 100 + max(len(text.encode()) for text in texts)
    groups = bpe._groups([400, 700, 0, 5000, 10, 10], 1000)
    assert [i for group in groups for i in range(6)[group]] == [*range(6)] and len(groups) == 3 and not bpe._groups([], 1000)


def test_memory_of_many_different_words(ranks):
    own, rng = bpe.Tokenizer(ranks), random.Random(4)
    # Made-up words, hardly one of them twice.
    text = " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(100_000))
    tracemalloc.start()
    own.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * len(text)


def test_words_are_split_as_the_whole_text(ranks, known):
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a", "é", "7", "'s", "'", ".", " ", " ", " ", "\n", "\t", "\xa0", "\x1c"]) for _ in range(rng.randrange(12)))
             for _ in range(5000)]
    assert [ids.tolist() for ids in bpe.Tokenizer(ranks).encode(texts)] == [known.encode_ordinary(text) for text in texts]


def test_any_order_of_ranks():
    rng = random.Random(5)
    for _ in range(20):
        tokens = {"".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))).encode() for _ in range(60)}
        order = [*(bytes([i]) for i in range(256)), *rng.sample(sorted(tokens), len(tokens))]
        ranks = {token: i for i, token in enumerate(order)}
        known = tiktoken.Encoding("mixed", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(rng.choice("abc") for _ in range(rng.choice([3, 10, 60]))) for _ in range(100)]
        assert [x.tolist() for x in bpe.Tokenizer(ranks).encode(texts)] == [known.encode_ordinary(x) for x in texts]


def test_queue_gives_the_lowest_rank_with_all_its_places():
    rng, queue, want = random.Random(1), bpe.RankQueue(70_000), {}
    for _ in range(20):
        ranks = [rng.choice([0, 5, 255, 256, 65_536, rng.randrange(70_000)]) for _ in range(30)]
        places = [rng.randrange(10**6) for _ in ranks]
        queue.push(np.array(ranks), np.array(places))
        for rank, place in zip(ranks, places):
            want.setdefault(rank, []).append(place)
        rank, found = queue.pop()
        assert rank == min(want) and sorted(found.tolist()) == sorted(want.pop(rank))
    assert set(queue.buckets) == set(want)


def test_rows_and_columns_stay(spark, ranks, known):
    texts = [None, *_texts()[:50], "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    back = bpe.decode(bpe.encode(docs, "text", ranks), "tokens", ranks)
    assert back.columns == ["doc_id", "text", "tokens", "decoded"]
    found = {r.doc_id: r for r in back.collect()}
    for i, text in enumerate(texts):
        assert found[i].tokens == known.encode_ordinary(text or "") and bytes(found[i].decoded) == (text or "").encode()
    assert bpe.encode(docs.limit(0), "text", ranks).count() == 0
