"""How many members two items share, such as the buyers of two products."""

from __future__ import annotations

import math
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from riverbed.session import checkpoint_root

PAIRS_SCHEMA = "item STRING, other STRING, common BIGINT"
# Together they bound what counting one item takes: members at a time, times the items each may have.
MEMBERS_PER_BLOCK, ITEMS_PER_TILE = 256, 65_536
PAIRS_PER_BATCH = 1_000_000


class ItemGroup:
    """The rows of one group of items, by item and by member.  Items are numbered in text order."""

    def __init__(self, members: np.ndarray, items: pa.Array, all_members: int):
        coded = items.dictionary_encode()
        order = pc.array_sort_indices(coded.dictionary)
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        numbers = rank[coded.indices.to_numpy()]
        self.names = coded.dictionary.take(order)
        self.members = members[np.argsort(numbers, kind="stable")]
        self.item_ends = np.cumsum(np.bincount(numbers, minlength=len(order)))
        self.items = numbers[np.argsort(members, kind="stable")]
        self.member_starts = np.r_[0, np.cumsum(np.bincount(members, minlength=all_members))]

    def of_members(self, members: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The items that some of ``members`` have, in order, and how many of them have each."""
        total = np.zeros(0, np.int64)
        for k in range(0, len(members), block):
            starts = self.member_starts[members[k:k + block]]
            sizes = self.member_starts[members[k:k + block] + 1] - starts
            ends = np.cumsum(sizes)
            found = self.items[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
            if len(members) <= block and len(found) * 8 < len(self.names):
                return np.unique(found, return_counts=True)
            counts = np.bincount(found, minlength=len(self.names))
            total = total + counts if len(total) else counts
        others = np.flatnonzero(total)
        return others, total[others]


def largest(others: np.ndarray, common: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest counts, of equal ones those of the first items."""
    if len(others) <= most:
        return others, common
    width = int(others[-1]) + 1
    best = np.partition(common * width + (width - 1 - others), len(others) - most)[-most:]
    return width - 1 - best % width, best // width


def pairs_between(left: ItemGroup, right: ItemGroup, block: int, most: int | None) -> Iterator[pa.RecordBatch]:
    """Shared members of every item of ``left`` with the items of ``right``."""
    held, size, start = [], 0, 0
    for item, end in enumerate(left.item_ends):
        others, common = right.of_members(left.members[start:end], block)
        start = end
        if left is right:
            others, common = others[others != item], common[others != item]
        if most is not None:
            others, common = largest(others, common, most)
        held.append((np.full(len(others), item), others, common))
        size += len(others)
        if size >= PAIRS_PER_BATCH or item == len(left.names) - 1:
            items, others, common = (np.concatenate(x) for x in zip(*held))
            yield pa.RecordBatch.from_arrays([left.names.take(pa.array(items)), right.names.take(pa.array(others)),
                                              pa.array(common, pa.int64())], ["item", "other", "common"])
            held, size = [], 0


def common_members(rows: DataFrame, member: str, item: str, members_per_block: int = MEMBERS_PER_BLOCK,
                   items_per_tile: int = ITEMS_PER_TILE, most: int | None = None) -> DataFrame:
    """``item``, ``other``, ``common``: for every two items with a shared member, how many members they share.

    Both directions are returned.  Repeated rows count once; nulls take no part.
    With ``most``, pairs that cannot be among an item's ``most`` largest counts
    (of equal ones, the first others as text) may be left out.

    Items are dealt into groups, and each two groups are counted by one task that
    has all their rows.  So a count is final where it is made, and neither the
    pairs of a member's items nor partial counts are shuffled.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    distinct = rows.select(F.col(member).cast("string").alias("member"), F.col(item).cast("string").alias("item")
                           ).where("member is not null and item is not null").distinct().checkpoint()
    items = distinct.select("item").distinct().count()
    # enough pairs of groups to keep every core busy
    groups = max(math.ceil(items / items_per_tile), math.ceil(math.sqrt(6 * spark.sparkContext.defaultParallelism)))
    own, other = F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    dealt = distinct.select("member", "item", own.alias("own"), other.alias("with")).select(
        "member", "item", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))

    def count(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        members = table["member"].combine_chunks().dictionary_encode()
        numbers, own = members.indices.to_numpy().astype(np.int64), table["own"].to_numpy()
        low, high = (ItemGroup(numbers[own == k.as_py()], table["item"].filter(pa.array(own == k.as_py())).combine_chunks(),
                               len(members.dictionary)) for k in key)
        if key[0].as_py() == key[1].as_py():
            yield from pairs_between(low, low, members_per_block, most)
        else:
            yield from pairs_between(low, high, members_per_block, most)
            yield from pairs_between(high, low, members_per_block, most)

    tiles = groups * (groups + 1) // 2
    return dealt.repartition(tiles, "low", "high").groupBy("low", "high").applyInArrow(count, PAIRS_SCHEMA)
