"""Source mixing, top-k search and web archives."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from innsight.llm import mixing, topk, warc


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(n)), s) for i, (n, s) in enumerate(zip(
        rng.integers(0, 60, 3_000), rng.choice(["a", "b", "c", None], 3_000, p=[0.7, 0.2, 0.05, 0.05])))]
    docs = spark.createDataFrame([*rows, (3_000, None, "a"), (3_001, "", "only empty")], "doc_id long, text string, source string")
    out = mixing.mix(docs).select("doc_id", "source", "mix.*").collect()
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ["a", "b", "c", None]}
    # Weights by name: a 1, b 2, c 3, "only empty" 1, null 2; what is over the limit goes to the others.
    want, left = {}, {"a": 1, "b": 2, "c": 3, None: 2}
    while True:
        rest = sum(size.values()) - sum(want.values())
        full = [s for s in left if rest * left[s] / sum(left.values()) > 3 * size[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * size[s]
            left.pop(s)
    want |= {s: rest * w / sum(left.values()) for s, w in left.items()}
    for s, target in want.items():
        mine = [r for r in out if r.source == s]
        assert abs(mine[0].target - target) < 1e-6 * target
        assert abs(sum(r.copies * r["size"] for r in mine) - target) <= 1
    assert max(r.copies for r in out) <= 3 and all(r.copies == 0 for r in out if r["size"] == 0)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs).select("doc_id", "source", "mix.*").collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_draw_matches_plain_pareto_sampling(spark):
    rng = np.random.default_rng(2)
    sizes = [int(n) for n in [*rng.integers(1, 40, 400), 900, 900, 2_000]]
    docs = spark.createDataFrame([(i, "w " * n, s, "clash") for s in ("a", "b") for i, n in enumerate(sizes)],
                                 "doc_id long, text string, source string, size string")
    rows = mixing.mix(docs.union(docs.where("doc_id = 5"))).select("doc_id", "source", "size", "mix.copies", F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("string"), F.lit(7)), 12).alias("draw"), F.col("mix.size").alias("n"), "mix.target").collect()
    assert len(rows) == 2 * len(sizes) + 2 and {r["size"] for r in rows} == {"clash"}
    for source in ("a", "b"):
        mine = [r for r in rows if r.source == source]
        whole, needed = divmod(mine[0].target, sum(r.n for r in mine))
        odds = lambda r: (r.draw + 0.5) / 2**52 / (1 - (r.draw + 0.5) / 2**52) / r.n
        taken, words, later = set(), 0, []
        for rank in sorted({odds(r) for r in mine}):
            group = [r for r in mine if odds(r) == rank]
            if not later and words + sum(r.n for r in group) <= needed:
                taken, words = taken | {r.doc_id for r in group}, words + sum(r.n for r in group)
            else:
                later.append(group[0])
        left = needed - words
        best = min(later, key=lambda r: (abs(r.n - left), odds(r)))
        if abs(best.n - left) < left:
            taken.add(best.doc_id)
        assert {r.doc_id for r in mine if r.copies > whole} == taken and {r.copies for r in mine} <= {whole, whole + 1}
    short, long = (np.mean([r.copies for r in rows if r.source == "a" and lo <= r.n < hi]) for lo, hi in ((1, 10), (30, 40)))
    assert long > short


def test_words_are_split_at_ascii_whitespace(spark):
    texts = ["", " ", "a", " a\t\x0bb\r\n", "a b c", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [0, 0, 1, 2, 2, 0]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    monkeypatch.setattr(topk, "BATCH", 8)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 4)), 1)
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0, None, 0.0, 0.0]), (1040, [float("nan")] * 4), (1060, [float("inf")] * 4), (None, [0.0] * 4)]
    found = topk.top_k(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v", F.col("id") % 20 == 0, k=7)
    whole = np.floor(vectors * 64).astype(int)
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found.collect())) == want


def test_archives_come_back_whole(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    big = "<p>é</p>" * 20
    htmls = {1: big, 2: None, 3: big, 4: inner * 3, 5: "", 6: "small", 7: "small", 8: inner * 3, 9: "WARC/1.1\r\n", 10: "x" * 300_000}
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nA: b", h) for i, h in htmls.items()], "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder, records_per_file=2)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(htmls)
    for i, html in htmls.items():
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 8: 4}


def test_chain_stops_at_a_cut_off_record():
    offsets, successors = np.array([0, 10, 15, 40]), np.array([10, 40, 20, 90])
    assert warc.chain(offsets, successors, 60).tolist() == [True, True, False, False]
    assert warc.chain(offsets, successors, 90).tolist() == [True, True, False, True]
