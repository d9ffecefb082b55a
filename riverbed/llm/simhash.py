"""Near copies by the distance of 64-bit fingerprints, found by multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints within the distance agree
on some segment up to that segment's radius, so each fingerprint looks up the
small Hamming ball around its own segment value among all segment values and
whole distances are verified there.  Links leave a bucket as a spanning forest,
never as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.chunks import small_batches, spans
from riverbed.llm.components import connected_components
from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table

SEED = 42
PAIRS_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 500_000
# Segments should hold about as many bits as there are bits in the number of
# fingerprints: two long segments beyond this many, three shorter ones up to it.
MANY = 1 << 27


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, letters A to Z in lower case; no words give 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


def fingerprints(shingle_words: int):
    """A column function: the fingerprint of each text as a long."""
    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64())
    return column.asNondeterministic()


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """First bit, width and flips to look up of each segment of a 64-bit fingerprint.

    With distance = q * segments + r, the first r + 1 segments are searched up
    to q flips and the others up to q - 1: more flips everywhere would exceed
    the distance.  A negative radius needs no search.
    """
    q, r = divmod(distance, segments)
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    balls = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = q if i <= r else q - 1
        if radius >= 0:
            balls.append((low, high - low, [sum(1 << b for b in bits) for k in range(1, radius + 1)
                                            for bits in combinations(range(high - low), k)]))
    return balls


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between numbers reduced to one link from each to the least of its component."""
    if not len(a):
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def bucket_links(keys: np.ndarray, probes: np.ndarray, prints: np.ndarray, distance: int):
    """A spanning forest of the pairs within ``distance`` in each run of equal keys.

    Rows are sorted by key with members before probes; members are compared
    with each other and with the probes.
    """
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    ends = np.repeat(np.append(starts[1:], len(keys)), np.diff(starts, append=len(keys)))
    members = np.flatnonzero(~probes)
    partners = ends[members] - members - 1
    members, partners = members[partners > 0], partners[partners > 0]
    a = b = np.empty(0, np.int64)
    done, total = 0, np.cumsum(partners)
    while done < len(members):
        upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + PAIRS_AT_ONCE)))
        first, counts = members[done:upto], partners[done:upto]
        left, right = prints[np.repeat(first, counts)], prints[spans(first + 1, counts)]
        near = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        near &= left != right
        a, b = forest(np.concatenate([a, left[near]]), np.concatenate([b, right[near]]))
        done = upto
    return a, b


def near_links(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``distance``."""
    rows = []
    for number, (low, width, flips) in enumerate(segment_balls(distance, segments)):
        value = F.shiftrightunsigned("print", low).bitwiseAND((1 << width) - 1)
        key = F.lit(number << 40).cast("long")
        rows.append(prints.select((key + value).alias("key"), F.lit(False).alias("probe"), "print"))
        if flips:
            # of two different values the larger one looks up the smaller
            flipped = F.col("value").bitwiseXOR(F.col("flip"))
            rows.append(prints.select("print", value.alias("value"), F.explode(
                F.array(*(F.lit(x).cast("long") for x in flips))).alias("flip")).where(flipped < F.col("value"))
                .select((key + flipped).alias("key"), F.lit(True).alias("probe"), "print"))
    looked_up = rows[0]
    for more in rows[1:]:
        looked_up = looked_up.unionByName(more)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: list[pa.RecordBatch], over: bool):
            table = pa.Table.from_batches(held)
            keys, probes, found = (table[i].to_numpy() for i in range(3))
            cut = len(keys) if over else int(np.searchsorted(keys, keys[-1]))
            a, b = bucket_links(keys[:cut], probes[:cut], found[:cut], distance) if cut else (keys[:0], keys[:0])
            return (pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]),
                    table.slice(cut).combine_chunks().to_batches())
        held, size, most = [], 0, ROWS_AT_ONCE
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= most:
                out, held = links(held, False)
                size = sum(x.num_rows for x in held)
                most = max(ROWS_AT_ONCE, 2 * size)  # a large bucket is not copied again and again
                yield out
        if size:
            yield links(held, True)[0]

    return looked_up.repartition("key").sortWithinPartitions("key", "probe").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, run_dir: str, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """For each row of ``docs``: doc_id, print (long), component_id, component and row_key.

    Rows whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id reachable.  Null, empty and blank texts
    have fingerprint 0 and link like any other.  Null ids count only where a
    component has no other.  component, a fingerprint, tells components apart
    where ids repeat or are null; row_key tells rows of one doc_id apart by text.
    Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    docs.select("doc_id", key.alias("row_key"), fingerprints(shingle_words)("text").alias("print")).write.parquet(
        f"{run_dir}/prints")
    rows = spark.read.schema("doc_id long, row_key long, print long").parquet(f"{run_dir}/prints")
    rows.groupBy("print").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{run_dir}/distinct")
    distinct = spark.read.schema("print long, first_id long").parquet(f"{run_dir}/distinct")
    segments = 3 if distinct.count() <= MANY else 2
    components = connected_components(near_links(distinct.select("print"), distance, segments), run_dir)
    classes = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(least, "component").select("print", "component_id", "component"), "print").select(
        "doc_id", "print", "component_id", "component", "row_key")


def drop_near_duplicates(docs: DataFrame, run_dir: str, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row of each component, that with the smallest doc_id, with all its columns."""
    rows = near_duplicates(docs, run_dir, shingle_words, distance)
    stays = rows.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")).select(
        F.col("first.row_key").alias("row_key"))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    keyed = docs.select(row, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key"))
    # a row that repeats as a whole still counts once
    once = Window.partitionBy("row_key").orderBy("row_key")
    return keyed.join(stays, "row_key", "left_semi").withColumn("copy", F.row_number().over(once)).where(
        "copy = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), new_run_dir(spark, "simhash")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
