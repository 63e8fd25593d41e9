"""Toxic sentences, learned from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences, and only the
bag has a label.  Each sentence gets a probability by a logistic model over
the beginnings of its words; the document is toxic if any sentence is, so
its probability is the noisy-or ``1 - product(1 - p)``.  Training follows the
gradient of that formula, which gives the blame to the sentences that toxic
documents have and clean ones lack.  The same model then says where the
offending sentences stand.

A word counts by its first 3 to 7 bytes and as a whole (up to 8 bytes), in
lower case, so inflected forms share evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.arrow_batches import slices

SHORTEST, LONGEST = 3, 7
#: A sentence without an end mark is cut after so many words.
LONGEST_SENTENCE = 50
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_END = np.isin(np.arange(256), list(b".!?;\n"))
_SPANS = "array<struct<start: int, end: int, score: double>>"


def lower_case(text: str) -> str:
    """Lower case with as many characters as before, so that places stay right."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@dataclass
class Words:
    """The words of several texts: first eight bytes, length, and the sentence and text that each belongs to."""

    head: np.ndarray
    length: np.ndarray
    sentence: np.ndarray  # numbered over all texts
    start: np.ndarray  # first byte of each sentence in its text
    end: np.ndarray
    text: np.ndarray  # text of each sentence

    def features(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(feature, word) for every feature of the chosen words."""
        head, length = self.head[chosen], self.length[chosen]
        whole = np.where(length < 8, head | (np.uint64(32) << (np.minimum(length, 7).astype(np.uint64) * np.uint64(8))), head)
        found, words = [whole], [chosen]
        for size in range(SHORTEST, LONGEST + 1):
            long = length >= size
            found.append(head[long] & np.uint64((1 << 8 * size) - 1))
            words.append(chosen[long])
        return np.concatenate(found), np.concatenate(words)


def words_of(texts: list[bytes]) -> Words:
    """Cut lower-case UTF-8 texts into sentences and words."""
    data = np.frombuffer(b"\n".join(texts) + b"\n" * 9, dtype=np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letter = _LETTER[data]
    turns = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    if letter[0]:
        turns = np.concatenate(([0], turns))
    start, end = turns[::2], turns[1::2]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, none, none)
    head = np.zeros(len(start), np.uint64)
    length = end - start
    for i in range(8):
        head |= np.where(length > i, data[start + i], 0).astype(np.uint64) << np.uint64(8 * i)
    marks = np.flatnonzero(_END[data])
    part = np.searchsorted(marks, start)  # end marks before the word
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    nth = np.arange(len(start)) - np.repeat(first, np.diff(np.append(first, len(start))))
    opens = np.flatnonzero((nth % LONGEST_SENTENCE) == 0)
    text = np.searchsorted(begins, start[opens], side="right") - 1
    last = np.append(opens[1:], len(start)) - 1
    return Words(head, length, np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(start)))), start[opens] - begins[text], end[last] - begins[text], text)


@dataclass
class ToxicityModel:
    """Sorted features with their weights, and the log-odds of a sentence without any of them."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    base: float = -np.inf

    def __post_init__(self) -> None:
        self.openings = np.zeros(1 << 24, dtype=bool)  # all features of a word share its first three bytes
        self.openings[(self.features & np.uint64(0xFFFFFF)).astype(np.int64)] = True

    def known(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(number of the feature, sentence) for every feature that the model has; each counts once a sentence."""
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = words.head & np.uint64(0xFFFFFF)
        low = np.where(words.length == 1, low | np.uint64(32 << 8), np.where(words.length == 2, low | np.uint64(32 << 16), low))
        found, word = words.features(np.flatnonzero(self.openings[low.astype(np.int64)]))
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        hit = self.features[at] == found
        pairs = np.unique(words.sentence[word[hit]] * len(self.features) + at[hit])
        return pairs % len(self.features), pairs // len(self.features)

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """The score of each text, and its toxic sentences in code points."""
        lower = [lower_case(t) if t else "" for t in texts]
        encoded = [t.encode("utf-8", "replace") for t in lower]
        words = words_of(encoded)
        feature, sentence = self.known(words)
        odds = self.base + np.bincount(sentence, self.weights[feature], minlength=len(words.text))
        clean = np.bincount(words.text, -np.logaddexp(0, odds), minlength=len(texts))
        spans: list[list[dict]] = [[] for _ in texts]
        for n in np.flatnonzero(odds >= 0):
            own = encoded[words.text[n]]
            before = len(own[: words.start[n]].decode("utf-8", "replace"))
            inside = len(own[words.start[n] : words.end[n]].decode("utf-8", "replace"))
            spans[words.text[n]].append({"start": before, "end": before + inside, "score": float(1 / (1 + np.exp(-odds[n])))})
        return -np.expm1(clean), spans


def _fit(bags: list[tuple[int, int, np.ndarray, np.ndarray]], features: np.ndarray, steps: int = 300) -> ToxicityModel:
    """Weights from (label, sentences, features found, their sentences), by Adam on the noisy-or likelihood."""
    labels = np.array([b[0] for b in bags], dtype=float)
    plain, feature, sentence, owner, at = np.zeros(len(bags)), [], [], [], 0
    for n, (_, sentences, own, where) in enumerate(bags):
        kinds, where = np.unique(where, return_inverse=True)
        plain[n] = sentences - len(kinds)  # they are all alike
        feature.append(own)
        sentence.append(where + at)
        owner += [n] * len(kinds)
        at += len(kinds)
    feature, sentence, owner = np.concatenate(feature), np.concatenate(sentence), np.array(owner, dtype=np.int64)
    penalty = 0.1 / len(bags)  # few texts prove little
    x = np.zeros(len(features) + 1)
    x[-1] = -7.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        odds = x[-1] + np.bincount(sentence, x[feature], minlength=at)
        clean = np.bincount(owner, -np.logaddexp(0, odds), minlength=len(bags)) - plain * np.logaddexp(0, x[-1])
        toxic = np.maximum(-np.expm1(clean), 1e-4)  # a wrong label pulls only so much
        blame = np.where(labels == 1, -np.exp(clean) / toxic, 1.0) / len(bags)  # slope over the sum of p
        slope = blame[owner] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=len(features)) + x[:-1] * penalty, slope.sum() + (blame * plain).sum() / (1 + np.exp(-x[-1])))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(features, x[:-1], float(x[-1]))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", max_texts: int = 4000, max_features: int = 3000) -> ToxicityModel:
    """Fit the model to the texts of ``documents`` whose ``key`` has a label 0 or 1 in ``labels.toxic``.

    About ``max_texts`` texts of each label are used, drawn by a hash of the
    key, and up to ``max_features`` features that toxic texts have clearly more often.
    Rows with a NULL key, text or label are left out.  Without texts of both
    labels the model finds nothing toxic.
    """
    usable = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    chosen = usable.where(draw < F.when(F.col("toxic") == 1, min(1.0, max_texts / sizes[1])).otherwise(min(1.0, max_texts / sizes[0])))
    # The bound on the number of texts makes the chosen keys small enough to send to every executor.
    sample = documents.select(F.col(key).alias("key"), "text").where("text is not null").join(F.broadcast(chosen), "key").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of([lower_case(t).encode("utf-8", "replace") for t in part.column(0).to_pylist()])
                found, word = words.features(np.arange(len(words.head)))
                label = np.array(part.column(1).to_pylist(), dtype=np.int64)
                owner = words.text[words.sentence[word]]
                order = np.lexsort((found, owner))
                found, owner = found[order], owner[order]
                new = np.concatenate(([True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))) if len(found) else np.zeros(0, bool)
                kinds, at = np.unique(found[new], return_inverse=True)
                toxic = np.bincount(at, label[owner[new]], minlength=len(kinds)).astype(np.int64)
                yield pa.record_batch([pa.array(kinds.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(kinds)) - toxic)], names=["feature", "toxic", "clean"])

    counted = sample.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate = {label: min(n, max_texts) + 1.0 for label, n in sizes.items()}
    gap = F.col("toxic") / rate[1] - F.col("clean") / rate[0]
    spread = F.sqrt((F.col("toxic") + 1) / rate[1] ** 2 + (F.col("clean") + 1) / rate[0] ** 2)
    telling = counted.where(gap >= 2 * spread).orderBy(F.desc(gap / spread), "feature").limit(max_features)
    features = np.sort(telling.select("feature").toPandas()["feature"].to_numpy(dtype=np.int64).view(np.uint64))
    if not len(features):
        return ToxicityModel()
    shared = documents.sparkSession.sparkContext.broadcast(features)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(shared.value, np.zeros(len(shared.value)), 0.0)
        for batch in batches:
            for part in slices(batch):
                words = words_of([lower_case(t).encode("utf-8", "replace") for t in part.column(0).to_pylist()])
                feature, sentence = model.known(words)
                owner = words.text[sentence]
                rows, sentences = [], np.bincount(words.text, minlength=part.num_rows)
                for n, label in enumerate(part.column(1).to_pylist()):
                    own = slice(*np.searchsorted(owner, [n, n + 1]))
                    rows.append((label, int(sentences[n]), feature[own].astype("<i4").tobytes(), sentence[own].astype("<i4").tobytes()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["label", "sentences", "features", "places"])

    bags = [(r[0], r[1], np.frombuffer(r[2], "<i4"), np.frombuffer(r[3], "<i4")) for r in sample.mapInArrow(encode, "label int, sentences int, features binary, places binary").collect()]
    return _fit(bags, features) if len({b[0] for b in bags}) == 2 else ToxicityModel()


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1), predicted (1 from 0.5 on) and toxic_sentences; columns of these names are replaced.

    Each toxic sentence comes with its first and last place (the end is not
    included) in code points.  A NULL text, or one without a word, has score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    names = ["score", "predicted", "toxic_sentences"]
    kept = documents.select(*[c for c in documents.columns if c not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                scores, spans = known.judge(part.column(text).to_pylist())
                yield part.append_column("score", pa.array(scores)).append_column("toxic_sentences", pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))))

    schema = kept.select("*", F.lit(0.0).alias("score"), F.lit(None).cast(_SPANS).alias("toxic_sentences")).schema
    return kept.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(key: Column) -> Column:
    """True for the fifth of the rows, by checksum of their key, whose labels are not learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))
