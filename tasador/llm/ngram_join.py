"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-gram sets.

Two documents link when their sets of distinct n-grams reach the
threshold; a class is a connected component of links.  The join is exact:

* equal sets are one entry from the start, however many copies there are;
* an n-gram found in one set only cannot be part of an overlap.  Singles
  come first in the global rare-first order, so a document whose prefix is
  all singles drops out before any join;
* what remains joins on its prefix n-grams under length, positional and
  suffix filters, and each candidate pair is verified once.

A large group of near copies would have a quadratic number of links.  Each
n-gram's documents are therefore first compared with one leader, the
document with the fewest singles (nearest to the copied original).  Only
pairs that are still in different components after that are compared with
each other, so no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.arrow_batches import slices, texts_of
from tasador.llm.word_hashing import distinct_ngrams, mix
from tasador.operators.components import connected_components
from tasador.session import materialize, release

SUFFIX_RANGES = 16
NGRAMS_PER_RANGE = 2_000_000  # that are looked at together, in one task's memory
_TOKEN_BITS = np.uint64(16)  # dropped of an n-gram's hash
_TOKEN_BYTES = 6  # left of it


def ngram_sets(documents: DataFrame, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id) per document; equal n-gram sets have equal ids, an empty one has NULL."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            counts, ids = [], []
            for grams in distinct_ngrams(texts_of(batch.column(1)), size):
                counts.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.int64())], names=["doc_id", "n_shingles", "set_id"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _set_id(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def _tokens_of(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, set id, whether no other set of the batch has the token), by set and token."""
    sets = {_set_id(g): g for g in distinct_ngrams(texts_of(column), size) if len(g)}
    token = np.concatenate([np.zeros(0, np.uint64), *sets.values()]) >> _TOKEN_BITS
    owner = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(g) for g in sets.values()])
    order = np.argsort(token, kind="stable")
    ranked = token[order]
    new = np.ones(len(token) + 1, dtype=bool)
    new[1:-1] = ranked[1:] != ranked[:-1]
    single = np.zeros(len(token), dtype=bool)
    single[order[new[:-1] & new[1:]]] = True
    return token, owner, single


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _packed(token: np.ndarray, owner: np.ndarray | None, ranges: int) -> pa.RecordBatch:
    """One row per range of tokens: six bytes of each token, set after set, with the sets and how many each has.

    ``owner`` None: the tokens belong to no set.
    """
    part = (token >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(24)
    order = np.argsort(part, kind="stable")
    part, token = part[order], token[order]
    first = _starts(part)
    ends = np.append(first, len(token))
    data = np.ascontiguousarray(token.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES])
    tokens = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * _TOKEN_BYTES).astype(np.int32)), pa.py_buffer(data)])
    if owner is None:
        sets, sizes = pa.nulls(len(first), pa.list_(pa.int64())), pa.nulls(len(first), pa.list_(pa.int32()))
    else:
        owner = owner[order]
        runs = _starts(part, owner)
        offsets = pa.array(np.searchsorted(runs, ends).astype(np.int32))
        sets = pa.ListArray.from_arrays(offsets, pa.array(owner[runs]))
        sizes = pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(runs, len(token))).astype(np.int32)))
    return pa.record_batch([pa.array(part[first].astype(np.int32)), sets, sizes, tokens], names=["part", "sets", "sizes", "tokens"])


def _shared_in(table: pa.Table) -> pa.Table:
    """(token, set_id) of one range's tokens that several sets have, or one that another batch knows to be shared."""
    values = table["tokens"].to_pylist()
    token = np.zeros((sum(map(len, values)) // _TOKEN_BYTES, 8), np.uint8)
    token[:, :_TOKEN_BYTES] = np.frombuffer(b"".join(values), np.uint8).reshape(-1, _TOKEN_BYTES)
    token = token.view("<i8").ravel()
    told = np.repeat(table["sets"].is_null().to_numpy(), [len(v) // _TOKEN_BYTES for v in values])
    owner = np.zeros(len(token), np.int64)
    owner[~told] = np.repeat(pc.list_flatten(table["sets"]).to_numpy(), pc.list_flatten(table["sizes"]).to_numpy())
    order = np.argsort(token)
    token, owner, told = token[order], owner[order], told[order]
    first = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    several = np.maximum.reduceat(told, first) | (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first))
    chosen = np.repeat(several, np.diff(np.append(first, len(token)))) & ~told
    return pa.table({"token": token[chosen], "set_id": owner[chosen]})


def range_count(ngrams: int, partitions: int) -> int:
    """Number of token ranges that gives each partition one and keeps a range's size bounded."""
    return max(partitions, math.ceil(ngrams / NGRAMS_PER_RANGE))


def _shared_ngrams(documents: DataFrame, size: int, ranges: int) -> DataFrame:
    """Distinct (token, set_id) of the n-grams that at least two different sets hold.

    An n-gram that several sets of a batch have is known to be shared, and
    only the fact is sent on.  The others meet by token range, packed.  So
    a range gets one entry per batch at most of any n-gram, however
    frequent it is.
    """
    texts = documents.select("text")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            token, owner, single = _tokens_of(batch.column(0), size)
            yield pa.record_batch([pa.array(token[~single].view(np.int64)), pa.array(owner[~single])], names=["token", "set_id"])

    def open_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            token, owner, single = _tokens_of(batch.column(0), size)
            yield _packed(token[single], owner[single], ranges)
            yield _packed(np.unique(token[~single]), None, ranges)

    met = texts.mapInArrow(open_cases, "part int, sets array<long>, sizes array<int>, tokens binary").groupBy("part").applyInArrow(_shared_in, "token long, set_id long")
    return texts.mapInArrow(known, "token long, set_id long").unionByName(met).distinct()


def _required(n: Column, m: Column, threshold: float) -> Column:
    """Smallest overlap with which sets of n and m n-grams reach the threshold."""
    percent = round(threshold * 100)
    return F.ceil(percent * (n + m) / (100 + percent) - 1e-9)


def _candidates(left: DataFrame, right: DataFrame, threshold: float, *more: Column) -> DataFrame:
    """Distinct pairs of sets that share a prefix n-gram and pass the length, positional and suffix filters."""
    x, y = left.alias("x"), right.alias("y")
    need = _required(F.col("x.n"), F.col("y.n"), threshold)
    length = (F.col("x.n") >= need) & (F.col("y.n") >= need)
    # The first common n-gram of a linked pair leaves enough n-grams behind it on both sides.
    position = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= need
    # The overlap is at most what both hold of each hash range.
    overlap = F.aggregate(F.zip_with("x.ranges", "y.ranges", lambda a, b: F.least(a, b)), F.lit(0), lambda s, v: s + v)
    condition = (F.col("x.token") == F.col("y.token")) & (F.col("x.set_id") != F.col("y.set_id")) & length & position
    for c in more:
        condition &= c
    return x.join(y, condition).where(overlap >= need).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _verified(pairs: DataFrame, tokens: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sets do reach the threshold."""
    percent = round(threshold * 100)
    a = tokens.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("of_a"))
    b = tokens.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _links(documents: DataFrame, sets: DataFrame, size: int, threshold: float) -> DataFrame:
    """(set_id, root) of the sets that link with another."""
    percent = round(threshold * 100)
    ngrams = sets.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = range_count(ngrams, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = materialize(_shared_ngrams(documents, size, ranges))
    counts = sets.where("set_id is not null").groupBy("set_id").agg(F.max("n_shingles").alias("n"))
    # A set can link only if a shared n-gram lies within its prefix, behind its singles.
    prefix = F.col("n") - F.ceil(percent * F.col("n") / 100 - 1e-9) + 1
    linked = counts.join(shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_shared")), "set_id").withColumn("singles", F.col("n") - F.col("n_shared"))
    alive = shared.join(linked.where(F.col("singles") < prefix).select("set_id", "n", "singles"), "set_id")
    alive = materialize(alive)
    tokens = materialize(alive.groupBy("set_id", "n", "singles").agg(F.collect_list("token").alias("tokens")))
    frequency = alive.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    rare_first = Window.partitionBy("set_id").orderBy("df", "token")
    ranges = F.transform(F.sequence(F.lit(0), F.lit(SUFFIX_RANGES - 1)), lambda r: F.size(F.filter("tokens", lambda t: t % SUFFIX_RANGES == r)))
    index = (
        alive.join(frequency, "token")
        .withColumn("place", F.col("singles") + F.row_number().over(rare_first) - 1)
        .where(F.col("place") < prefix)
        .where("df > 1")
        .join(tokens.select("set_id", ranges.alias("ranges")), "set_id")
        .withColumn("band", F.floor(F.log(F.col("n").cast("double")) / math.log(1 / threshold)))
    )
    index = materialize(index)
    leader = index.groupBy("token", "band").agg(F.min_by(F.struct("set_id", "n", "place", "ranges"), F.struct("singles", "set_id")).alias("l")).select("token", "l.*")
    first = materialize(_candidates(index, leader, threshold))
    found = materialize(_verified(first, tokens, threshold))
    grouped = index.join(connected_components(found).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    grouped = materialize(grouped)
    main = grouped.groupBy("token", "root").agg(F.count(F.lit(1)).alias("size")).groupBy("token").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    split = main.where("roots > 1").select("token", "main")
    mixed = grouped.join(split, "token")
    rest = _candidates(mixed.where("root != main"), mixed, threshold, F.col("x.root") != F.col("y.root")).join(first, ["a", "b"], "left_anti")
    classes = connected_components(found.unionByName(_verified(rest, tokens, threshold)))
    classes = materialize(classes.select(F.col("node").alias("set_id"), "root"))
    release(shared, alive, tokens, index, first, found, grouped)
    return classes


def near_duplicate_classes(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``documents`` (doc_id, text).

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z; the set of a text with fewer than ``size`` words is its
    whole word sequence.  ``component_id`` is the smallest doc_id of the
    class.  A NULL or empty text has no n-grams and is a class of its own,
    as is a row with a NULL doc_id and no near duplicate.  Repeated rows
    are copies of each other.  Other columns are ignored.
    """
    sets = materialize(ngram_sets(documents, size))
    classes = _links(documents, sets, size, threshold)
    placed = sets.join(classes, "set_id", "left").withColumn("class", F.coalesce("root", "set_id"))
    smallest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    return placed.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def one_per_class(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``documents`` without its near duplicates: the smallest doc_id of each class stays, once.

    Rows without words, or with a NULL doc_id, all stay.  Different texts
    with one doc_id are documents of their own.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_id")))
    keyed = documents.withColumn("_key", key)
    classes = near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"), size, threshold).withColumnRenamed("doc_id", "_key")
    dropped = classes.where("_key != component_id").select("_key").distinct()
    repeated = classes.where("n_shingles > 0 and _key = component_id").groupBy("_key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("_key")
    kept = keyed.join(dropped, "_key", "left_anti")
    again = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.join(repeated, "_key", "left_anti").unionByName(again).select(*documents.columns)
