"""Fingerprints and near-duplicate components against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riverbed.llm.components import connected_components
from riverbed.llm.simhash import (document_near_duplicates, drop_near_duplicates, fingerprint, near_duplicates,
                                  near_links)


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    text = "The  quick\tBROWN fox É jumps\n over"
    words = ["the", "quick", "brown", "fox", "É", "jumps", "over"]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert fingerprint(text, 4) % (1 << 64) == expected
    assert fingerprint("One two", 4) % (1 << 64) == xxh64_intdigest("one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_components_of_chains_and_stars(spark, scratch):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(1, 60)] + [(500, i) for i in range(501, 900)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    expected = components_of({n for a, b in links if a != b for n in (a, b)}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("segments, distance", [(3, 4), (2, 4), (3, 1), (4, 3)])
def test_links_connect_what_brute_force_connects(spark, scratch, segments, distance):
    rng = random.Random(segments * 10 + distance)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for start in list(prints)[:12] + [0]:
        for _ in range(30):  # walks of small steps, so that links chain
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 2)))
            prints.add(start)
    prints = np.array(sorted(prints), np.uint64).view(np.int64)
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= distance
    pairs = [(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near)) if i < j]
    found = near_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), distance, segments).collect()
    nodes = prints.tolist()
    assert components_of(nodes, [(r.a, r.b) for r in found]) == components_of(nodes, pairs)
    assert {tuple(sorted((r.a, r.b))) for r in found if (r.a, r.b)} and len(found) < 50 * len(nodes)


def test_documents_with_odd_rows(spark, scratch):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base, 1), (3, base + " more", 2), (9, None, 3), (8, "", 4), (8, "", 4), (7, "alone here", 5),
            (7, "something else entirely", 6), (None, "no id at all", 7), (None, "nor has this one", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = near_duplicates(docs, f"{scratch}/a").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [
        (0, 0), (0, 0), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (8, 8), (9, 8)]
    kept = drop_near_duplicates(docs, f"{scratch}/b")
    assert kept.columns == docs.columns
    assert sorted(r.print for r in kept.collect()) == [2, 4, 5, 6, 7, 8]
    assert near_duplicates(docs.limit(0), f"{scratch}/c").count() == 0


def test_table_equals_brute_force(spark, data_root):
    got = document_near_duplicates(spark, f"{data_root}/odd").collect()
    prints = np.array([int(r.fingerprint, 16) for r in got], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    ids = [r.doc_id for r in got]
    expected = components_of(set(ids), [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near)) if i < j])
    assert {r.doc_id: r.component_id for r in got} == expected
