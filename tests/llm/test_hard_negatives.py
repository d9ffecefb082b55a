"""Mined negatives against a search of all pairs."""

import numpy as np
import pytest

from riverbed.llm import hard_negatives as module
from riverbed.llm.hard_negatives import embedding_hard_negatives, hard_negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def all_pairs(rows: list[tuple], every: int = 1, positives: int = 5, negatives: int = 10) -> set:
    found = set()
    for anchor_id, label, anchor in rows:
        if anchor_id % every:
            continue
        ranked = sorted((-sum(int(a) * int(b) for a, b in zip(anchor, v)), i, l) for i, l, v in rows if i != anchor_id)
        for positive, positive_id, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [(i, -s) for s, i, l in ranked if l != label and -30 * positive <= -100 * s <= -90 * positive]
            found |= {(anchor_id, positive_id, place, i, -positive, score)
                      for place, (i, score) in enumerate(inside[:negatives], 1)}
    return found


def made_rows(n: int, width: int, size: float = 60) -> list[tuple]:
    """Made-up vectors around a few centres; one label holds half of them, and many rows are equal."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, size, (4, width))
    rows = [(i, min(i % 6, 3), np.floor(centres[i % 4] + rng.normal(0, size, width)).tolist()) for i in range(n)]
    return rows + [(n + i, 1 + i % 2, rows[7][2]) for i in range(30)]


@pytest.mark.parametrize("size", [60, 1e7, 2e8])
def test_blocks_find_what_all_pairs_give(spark, monkeypatch, size):
    rows = made_rows(400, 24, size)
    monkeypatch.setattr(module, "BLOCK_BYTES", 24 * 8 * 60)
    monkeypatch.setattr(module, "ANCHORS_PER_TASK", 50)
    vectors = spark.createDataFrame(rows, "vec_id long, label long, values array<double>")
    got = hard_negatives(vectors.where("vec_id % 3 = 0"), vectors).select(COLUMNS).collect()
    assert {tuple(r) for r in got} == all_pairs(rows, 3) and len(got) > 500


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0], 1), (100, [0.9, 1.0], 1), (3, [0.5, 0.6], 2), (4, [nan, 1.0], 2), (5, [inf, 1.0], 2),
            (6, None, 2), (7, [None, 1.0], 2), (8, [0.6, 0.6], None), (9, [0.5], 2), (None, [0.6, 0.6], 2), (3, [0.5, 0.6], 2),
            (10, [1e8, -1e8], 2), (11, [], 2)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    got = embedding_hard_negatives(table).select(COLUMNS).collect()
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in got) == [(0, 100, 1, 3), (100, 0, 1, 3)]
    assert embedding_hard_negatives(table.limit(0)).count() == 0
