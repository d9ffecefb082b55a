"""Hard negatives for contrastive training, mined by exact vertical scans.

Vectors are kept in blocks, one column for each dimension.  A scan reads the
columns in descending order of the anchor's own magnitudes.  What the columns
still to come can add lies between bounds from their smallest and largest values,
so rows that can no longer enter any wanted window of scores leave the candidate
bitmap.  Those that remain are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.neighbours import LARGEST_LONG, inner_products, usable
from riverbed.session import checkpoint_root

BLOCK_BYTES = 8 << 20
ANCHORS_PER_TASK = 65_536
COLUMNS_PER_STEP = 8
# Sums of whole numbers below this are exact in double precision.
EXACT_DOUBLE = float(1 << 53)


class ColumnBlock:
    """Vectors of whole numbers (as doubles) by column, with their ids and labels.

    Of rows that repeat an id, the least by label and vector counts.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        first = np.diff(ids[order], prepend=ids[order][:1] - 1) != 0
        self.ids, self.labels = ids[order][first], labels[order][first]
        self.columns = np.ascontiguousarray(vectors[order][first].T)
        self._low, self._high = self.columns.min(axis=1), self.columns.max(axis=1)
        self._largest = np.maximum(-self._low, self._high)

    def best(self, anchor: np.ndarray, possible: np.ndarray, windows: list[tuple[int, int]],
             most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (both ends included) the rows of its ``most`` highest scores, and these.

        ``possible`` marks the rows that take part; ties go to the smaller id.
        Scores beyond the range of a long count as its ends.
        """
        rows = np.flatnonzero(possible)
        largest = float(np.abs(anchor) @ self._largest)
        if largest < EXACT_DOUBLE:
            rows, scores = self._scan(anchor, rows, windows, most)
        else:
            scores = inner_products(self.columns[:, rows].T, anchor)
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > most:
                inside = inside[scores[inside] >= np.partition(scores[inside], -most)[-most]]
            chosen = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:most]
            found.append((rows[chosen], scores[chosen].astype(np.int64)))
        return found

    def _scan(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]],
              most: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that may belong to a window's highest scores, and their full scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self._low, anchor * self._high])[:, order]
        # the least and the most that all columns from each place on can add
        least, greatest = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows))
        for start in range(0, len(order), COLUMNS_PER_STEP):
            stop = min(start + COLUMNS_PER_STEP, len(order))
            for column in order[start:stop]:
                scores += anchor[column] * self.columns[column, rows]
            if stop == len(order) or not len(rows):
                break
            lowest, highest = scores + least[stop], scores + greatest[stop]
            keep = np.zeros(len(rows), bool)
            for low, high in windows:
                inside = lowest[(lowest >= low) & (highest <= high)]  # these rows are in the window for certain
                bound = np.partition(inside, -most)[-most] if len(inside) >= most else low
                keep |= (highest >= max(low, bound)) & (lowest <= high)
            rows, scores = rows[keep], scores[keep]
        return rows, scores


def _search(anchors: DataFrame, vectors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each anchor and window the ``most`` highest scores: anchor_id, window (its place), vec_id, score.

    ``anchors`` have vec_id, label, values and windows (low and high of each);
    ``vectors`` have vec_id, label and values.  Every block of vectors is read
    once for each 65,536 anchors, which stream past it.
    """
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("values")).alias("width")).first()
    blocks = max(1, -(-size.rows * 8 * (size.width or 1) // BLOCK_BYTES))
    groups = max(1, -(-anchors.count() // ANCHORS_PER_TASK))

    def number(count: int, seed: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["vec_id", "label", "values", "windows", F.size("values").alias("width")]
    dealt = vectors.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType)).select(
        *columns, number(blocks, 0).alias("block"), each(groups).alias("group")).unionByName(
        anchors.select(*columns, each(blocks).alias("block"), number(groups, 1).alias("group")))
    keys = ["width", "block", "group"]
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(blocks * groups, 100_000))
    # vectors first, then the anchors that search them
    dealt = dealt.repartition(tasks, *keys).sortWithinPartitions(*keys, F.col("windows").isNotNull())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept, block = None, [], None
        for batch in batches:
            places = np.stack([batch[key].to_numpy() for key in keys], axis=1)
            cuts = np.flatnonzero((np.diff(places, axis=0) != 0).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(places)]):
                if current != tuple(places[start]):
                    current, kept, block = tuple(places[start]), [], None
                part = batch.slice(start, stop - start)
                asked = part["windows"].is_valid().to_numpy(zero_copy_only=False)
                split = int((~asked).sum())
                if split:
                    kept.append(_arrays(part.slice(0, split), current[0]))
                if split == len(part) or not kept:
                    continue
                block = block or ColumnBlock(*map(np.concatenate, zip(*kept)))
                part = part.slice(split)
                out = [(np.empty(0, np.int64),) * 4]
                for anchor_id, label, anchor, windows in zip(*_arrays(part, current[0]), part["windows"].to_pylist()):
                    possible = (block.labels == label) == same_label
                    possible &= block.ids != anchor_id
                    bounds = [(x["low"], x["high"]) for x in windows]
                    for place, (rows, scores) in enumerate(block.best(anchor, possible, bounds, most)):
                        out.append((np.full(len(rows), anchor_id), np.full(len(rows), place), block.ids[rows], scores))
                yield pa.record_batch([np.concatenate(x).astype(np.int64) for x in zip(*out)],
                                      ["anchor_id", "window", "vec_id", "score"])

    found = dealt.mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _arrays(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (rows["vec_id"].to_numpy(), rows["label"].to_numpy(),
            rows["values"].flatten().to_numpy().reshape(len(rows), width))


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """The highest-scoring rows of other labels that score well below each positive of each anchor.

    Both tables have vec_id, label (long) and ``values`` (whole numbers as
    array<double>).  An anchor's positives are the other rows of its label with
    the highest inner products.  A negative scores between ``least_percent``
    and ``most_percent`` of the positive.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; ties go to the smaller id.

    Rows with a null id, label or vector take no part; of rows that repeat an id
    the least by label and vector counts; only vectors of equal length are compared.
    Scores beyond the range of a long count as its ends.  An anchor without a positive, or a positive without a negative, gives no row.
    """
    checkpoint_root(vectors.sparkSession)
    whole = "vec_id is not null and label is not null and values is not null"
    vectors = vectors.where(whole).select("vec_id", "label", "values")
    anchors = anchors.where(whole).groupBy("vec_id").agg(F.min(F.struct("label", "values")).alias("row")).select(
        "vec_id", "row.*")
    everything = F.array(F.struct(F.lit(-LARGEST_LONG).alias("low"), F.lit(LARGEST_LONG).alias("high")))
    best = _search(anchors.withColumn("windows", everything), vectors, True, positives)
    # a window for each positive: whole numbers from least_percent to most_percent of its score
    share = "score div 100 * {0} + (score % 100 * {0} + {1}) div 100"  # without overflow
    bounds = F.struct(F.expr(share.format(least_percent, 99)).alias("low"), F.expr(share.format(most_percent, 0)).alias("high"),
                      F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = best.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(bounds)).alias("windows")).checkpoint()
    found = _search(anchors.join(windows, "vec_id"), vectors, False, negatives)
    positive = F.element_at("windows", (F.col("window") + 1).cast("int"))
    return found.withColumnRenamed("vec_id", "negative_id").join(
        windows.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", "negative_id",
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of some labelled embeddings (vec_id, embedding, label), on a grid of 1/256.

    Rows whose label or vector is null, or whose vector holds a null or infinite component, take no part.
    """
    def floored(x):
        return F.when(F.abs(x) < EXACT_DOUBLE, F.floor(x).cast("double")).otherwise(x)  # larger ones are whole already

    vectors = embeddings.where(usable("embedding")).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: floored(256 * x.cast("double"))).alias("values"))
    return hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
