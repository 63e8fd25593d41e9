"""Hard negatives: rows of another label that score almost as high as a positive.

Exact search by inner product with the pruning of LEMP (Teflioudi, Gemulla,
2016).  Rows are sorted by length and cut into buckets; each bucket keeps, for
every coordinate, its rows in the order of that coordinate.  For a query and
the least score that still matters, the bucket's greatest length gives the
least cosine, and with it a range of feasible values for each coordinate.  The
query's largest coordinates are its focus: their ranges are intersected, and
only the rows left are scored exactly.  Where the ranges keep most of a bucket,
which is so for low thresholds, the bucket is scored as one matrix product.

Queries are taken in blocks of a fixed size, so what is sent to the executors
does not grow with the table; each block reads all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import materialize

BUCKET = 4096
FOCUS = 4
#: Probes whose scores against a bucket are in memory at once.
_AT_ONCE = 256


class Bucket:
    """Rows of similar length with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = float(lengths.max(initial=0.0))
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, values) in the order of one coordinate; built when a query first has its focus there."""
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate], kind="stable")
            self.lists[coordinate] = order, self.unit[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more; None if they are most of the bucket."""
        length = math.sqrt(float(query @ query))
        if length * self.longest < least * (1 - 1e-9):
            return np.zeros(0, np.int64)
        if least <= 0 or length == 0:
            return None
        cosine = least / (length * self.longest) * (1 - 1e-9)  # of any row that matters, at least
        unit = query / length
        focus = np.argpartition(-np.abs(unit), min(FOCUS, len(unit)) - 1)[:FOCUS]
        reach = np.sqrt(max(0.0, 1 - cosine**2) * np.maximum(0.0, 1 - unit[focus] ** 2))
        low = np.where(unit[focus] <= -cosine, -1.0, unit[focus] * cosine - reach) - 1e-9
        high = np.where(unit[focus] >= cosine, 1.0, unit[focus] * cosine + reach) + 1e-9
        ranges = []
        for coordinate, a, b in zip(focus.tolist(), low, high):
            _, values = self.sorted_list(coordinate)
            ranges.append((int(np.searchsorted(values, a)), int(np.searchsorted(values, b, side="right")), coordinate, a, b))
        ranges.sort(key=lambda r: r[1] - r[0])
        first, last, coordinate, *_ = ranges[0]
        if 2 * (last - first) > len(self.ids):
            return None
        rows = self.sorted_list(coordinate)[0][first:last]
        for _, _, coordinate, a, b in ranges[1:]:
            values = self.unit[rows, coordinate]
            rows = rows[(values >= a) & (values <= b)]
        return rows

    def search(self, wanted: Search) -> None:
        """Add the bucket's rows that are among the best of each probe."""
        whole = []
        for probe in range(len(wanted.place)):
            rows = self.candidates(wanted.queries[wanted.place[probe]], float(wanted.least[probe]))
            if rows is None:
                whole.append(probe)
            elif len(rows):
                self._score(wanted, np.array([probe]), rows)
        for at in range(0, len(whole), _AT_ONCE):
            self._score(wanted, np.array(whole[at : at + _AT_ONCE]), slice(None))

    def _score(self, wanted: Search, probes: np.ndarray, rows: np.ndarray | slice) -> None:
        query, back = np.unique(wanted.place[probes], return_inverse=True)
        scores = _products(wanted.queries[query], self.vectors[rows])[back]
        ids = self.ids[rows]
        fits = (self.labels[rows] == wanted.labels[probes, None]) == wanted.same_label
        fits &= (scores <= wanted.highest[probes, None]) & (scores >= wanted.least[probes, None]) & (ids != wanted.own[probes, None])
        if scores.shape[1] > wanted.count:  # of each bucket, only the best few can be among the best of all
            ranked = np.where(fits, scores, np.iinfo(np.int64).min)
            fits &= scores >= np.partition(ranked, -wanted.count, axis=1)[:, -wanted.count, None]
        probe, row = np.nonzero(fits)
        wanted.add(probes[probe], ids[row], scores[probe, row])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: doubles hold them up to 2**53, beyond that 64-bit integers do."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Search:
    """The best few rows for each of several probes, by score and then by id.

    A probe asks for rows that (don't) share its label, with scores between
    ``least`` and ``highest``; ``least`` rises as better rows are found.
    """

    def __init__(self, queries: np.ndarray, place: np.ndarray, own: np.ndarray, labels: np.ndarray, same_label: bool, count: int, least: np.ndarray | None = None, highest: np.ndarray | None = None) -> None:
        self.queries, self.place, self.own, self.labels, self.same_label, self.count = queries, place, own, labels, same_label, count
        self.least = np.full(len(place), np.iinfo(np.int64).min) if least is None else least
        self.highest = np.full(len(place), np.iinfo(np.int64).max) if highest is None else highest
        self.probe, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, probe: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(probe):
            return
        others = ~np.isin(self.probe, probe)
        kept = [x[others] for x in (self.probe, self.id, self.score)]
        probe, ids, scores = (np.concatenate((old[~others], new)) for old, new in ((self.probe, probe), (self.id, ids), (self.score, scores)))
        order = np.lexsort((ids, -scores, probe))
        nth = np.arange(len(order)) - np.searchsorted(probe[order], probe[order])
        last, order = order[nth == self.count - 1], order[nth < self.count]
        self.least[probe[last]] = scores[last]
        self.probe, self.id, self.score = (np.concatenate((old, new[order])) for old, new in zip(kept, (probe, ids, scores)))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, size)


def _buckets(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[Bucket]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield Bucket(part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part, size))


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> tuple[DataFrame, int]:
    """(id, label, vector, length) of the rows that take part, in the order of length, and the number of coordinates.

    Components are scaled to the whole number at or below 256 times their
    value.  Rows with a NULL key, label or vector, or with a component that is
    NULL or not finite, take no part.  Shorter vectors count as ending in
    zeros.  Of several rows with one key, the one with the least label, then
    the least vector, stands for all.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~bad)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * 256.0).cast("double"))
    rows = whole.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    rows = materialize(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.when(F.size("vector") < size, F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))).otherwise(F.col("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sized = rows.select("id", "label", padded.alias("vector"), length.alias("length"))
    return materialize(sized.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")), size


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 5, share: float = 0.8, block: int = 10_000, bucket: int = BUCKET) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` (a condition on ``key``) picks.

    An anchor's positives are its best ``positives`` other rows of the same
    label.  For each of them, the result lists the best ``negatives`` rows of
    other labels that score from ``share`` of the positive's score up to all of
    it: anchor_id, positive_id, rank, negative_id and both scores.  Ties go to
    the smaller id.  Pairs without such rows are absent, and so is everything
    of an empty table.  ``share`` is rounded to whole percents.  Executors get
    about ``block`` anchors at once and cut rows into buckets of ``bucket``.
    """
    spark = vectors.sparkSession
    percent = round(100 * share)
    rows, size = usable_vectors(vectors, key, vector, label)
    anchors = rows.withColumnRenamed("id", key).where(is_anchor).withColumnRenamed(key, "id").drop("length")
    count = anchors.count()
    kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined = spark.createDataFrame([], kinds)
    blocks = -(-count // block)
    for number in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)
        mined = mined.unionByName(_mine_block(rows, own, size, positives, negatives, percent, bucket))
    return mined


def _mine_block(rows: DataFrame, anchors: DataFrame, size: int, positives: int, negatives: int, percent: int, bucket: int) -> DataFrame:
    spark = rows.sparkSession
    table = anchors.toArrow().combine_chunks()
    batch = table.to_batches()[0] if table.num_rows else None
    if batch is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    order = np.argsort(batch.column("id").to_numpy())
    ids, labels, queries = batch.column("id").to_numpy()[order], batch.column("label").to_numpy()[order], _matrix(batch, size)[order]
    sent = spark.sparkContext.broadcast((ids, labels, queries))

    def best_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, queries = sent.value
        best = Search(queries, np.arange(len(ids)), ids, labels, True, positives)
        for part in _buckets(batches, size, bucket):
            part.search(best)
        yield pa.record_batch([ids[best.probe], best.id, best.score], names=["anchor_id", "positive_id", "positive_score"])

    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = rows.select("id", "label", "vector").mapInArrow(best_positives, "anchor_id long, positive_id long, positive_score long")
    pairs = found.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= positives).drop("n").toPandas()  # a few for each anchor of the block
    pairs = pairs[pairs["positive_score"] >= 0].sort_values(["anchor_id", "positive_id"])
    place = np.searchsorted(ids, pairs["anchor_id"].to_numpy(np.int64))
    probes = spark.sparkContext.broadcast((place, pairs["positive_id"].to_numpy(np.int64), pairs["positive_score"].to_numpy(np.int64)))

    def best_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, labels, queries), (place, positive, highest) = sent.value, probes.value
        best = Search(queries, place, ids[place], labels[place], False, negatives, -(-percent * highest // 100), highest)
        for part in _buckets(batches, size, bucket):
            part.search(best)
        yield pa.record_batch([ids[place[best.probe]], positive[best.probe], best.id, highest[best.probe], best.score], names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = rows.select("id", "label", "vector").mapInArrow(best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranks = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    return ranks.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
