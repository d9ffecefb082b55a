"""Importance resampling against a plain count of words and word pairs."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from riverbed.llm.importance import documents_like_benchmark, draw_like, feature_buckets
from riverbed.sources.tables import read_table

BUCKETS = 10_000
LOWER = {code: code + 32 for code in range(65, 91)}


def plain_features(text: str | None) -> list[int]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return [zlib.crc32(x.encode()) % BUCKETS for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(docs: list, target: list) -> set:
    """Every document's doc_id, n_features, weight, score and rank, one at a time."""
    features = [(doc_id, plain_features(text)) for doc_id, text in docs]
    corpus, wanted = Counter(x for _, f in features for x in f), Counter(x for t in target for x in plain_features(t))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, found in features:
        gains = [math.floor(1000 * math.log((wanted[x] + 1) * (s_all + BUCKETS) / ((corpus[x] + 1) * (t_all + BUCKETS))))
                 for x in found]
        weight = sum(gains) // max(1, len(gains))
        share = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    eligible = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    ranks = {r: place for place, r in enumerate(eligible[:25 * len(eligible) // 100], 1)}
    return {(*r, ranks.get(r)) for r in rows}


def test_buckets_equal_those_of_written_out_pairs():
    rng = random.Random(2)
    # invented words; some are parts of others, one is very long
    words = ["a", "ab", "Abc", "ß", "中文", "É", "x1", "w" * 5000, "-", "\n", "  ", "\x00", "\x7f", "can't"]
    texts = ["", "...", *(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(300))]
    found, counts = feature_buckets(texts, BUCKETS)
    for text, got in zip(texts, np.split(found, np.cumsum(counts)[:-1])):
        assert sorted(got.tolist()) == sorted(plain_features(text))


def test_draw_equals_the_plain_one(spark, data_root):
    for scale in ("sf0.001", "odd"):
        base = f"{data_root}/{scale}"
        got = documents_like_benchmark(spark, base).collect()
        docs = [tuple(r) for r in read_table(spark, base, "documents").select("doc_id", "text").collect()]
        assert len(got) == len(docs)
        assert {tuple(r) for r in got} == plain_draw(docs, [r.text for r in read_table(spark, base, "benchmark").collect()])


def test_empty_tables_repeated_and_missing_ids(spark, scratch):
    target = spark.createDataFrame([("one two",), (None,)], "text string")
    rows = [(1, "one two " * 20, 5), (1, "one two " * 20, 5), (None, "three " * 40, 5), (3, None, 5), (4, "few words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = draw_like(docs, target, f"{scratch}/some", percent=100).collect()
    assert sorted((r["rank"] or 0, r.n_features) for r in got) == [(0, 0), (0, 3), (1, 79), (2, 79), (3, 79)]
    assert draw_like(docs.limit(0), target.limit(0), f"{scratch}/none").count() == 0
