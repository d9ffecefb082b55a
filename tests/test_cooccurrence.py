"""Shared members of items, against a plain count of sets."""

import itertools
import random
from collections import Counter

from riverbed.operators.cooccurrence import common_members


def shared(baskets):
    counts = Counter()
    for items in baskets.values():
        counts.update(itertools.permutations(items, 2))
    return {(a, b, n) for (a, b), n in counts.items()}


def test_small_blocks_and_tiles_count_every_pair(spark):
    # made-up baskets: one buyer of everything, repeated and null rows
    rng = random.Random(3)
    baskets = {f"u{i}": {f"c{rng.randint(1, 40)}" for _ in range(rng.randint(1, 6))} for i in range(300)}
    baskets["everything"] = {f"c{i}" for i in range(1, 41)}
    rows = [(user, item) for user, items in baskets.items() for item in items]
    table = spark.createDataFrame(rows + rows[:50] + [(None, "c1"), ("u1", None)], "u string, c string")
    got = {tuple(r) for r in common_members(table, "u", "c", 7, 16).collect()}
    assert got == shared(baskets)


def test_largest_counts_come_without_the_pairs_that_cannot_rank(spark):
    # made-up baskets: 60 buyers of every item, so that most counts are equal
    items = [f"c{i}" for i in range(200)]
    baskets = {f"u{i}": set(items) for i in range(60)} | {f"v{i}": {items[i], items[i + 1]} for i in range(100)}
    table = spark.createDataFrame([(user, item) for user, own in baskets.items() for item in own], "u string, c string")
    got = [tuple(r) for r in common_members(table, "u", "c", 16, 50, most=3).collect()]

    def first_three(pairs):
        ranked = sorted(pairs, key=lambda p: (p[0], -p[2], p[1]))
        return [p for _, own in itertools.groupby(ranked, key=lambda p: p[0]) for p in list(own)[:3]]

    assert first_three(got) == first_three(shared(baskets))
    assert len(got) < 200 * 199 / 2


def test_no_rows(spark):
    assert common_members(spark.createDataFrame([], "u string, c string"), "u", "c").count() == 0
