"""Language identification with interpolated Kneser-Ney character models.

One model per language scores every character of a text given the three
before it; the language with the lowest cross-entropy per character wins.
All languages share sorted arrays of hashed n-grams, so one search finds
the probabilities of all of them.  A text that fits its best language much
worse than that language's own texts do is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.arrow_batches import slices
from tasador.llm.word_hashing import mix

ORDER = 4
UNDETERMINED = "und"
_BITS = 16  # per character in a packed n-gram
_SPACE = 32
#: Nats per character above the usual fit that are never a reason to reject.  Texts of the learned languages
#: stay up to 0.8 above it, also with little training data or half in another language; texts of 200
#: characters in a language that was not learned begin at about 0.9 and mostly lie between 1.1 and 1.9.
_LEAST_SLACK = 0.9


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def packed_ngrams(text: str) -> np.ndarray:
    """The text's character n-grams as integers, in lower case, everything between two words taken as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[codes]
    # Characters beyond 16 bits share codes of the surrogates, which no text has: 2048 of them tell scripts apart.
    small = np.where(codes >> _BITS, 0xD800 + (codes >> 5) % 2048, codes).astype(np.uint64)
    if not letter.any():
        return np.zeros(0, np.uint64)
    small = np.concatenate(([_SPACE], np.where(letter, small, _SPACE), [_SPACE])).astype(np.uint64)
    gap = small == _SPACE
    small = small[~(gap & np.concatenate(([False], gap[:-1])))]
    small = np.concatenate((np.full(ORDER - 2, _SPACE, np.uint64), small))
    grams = np.zeros(len(small) - ORDER + 1, dtype=np.uint64)
    for i in range(ORDER):
        grams = (grams << np.uint64(_BITS)) | small[i : i + len(grams)]
    return grams


class HashArray:
    """Rows of figures found by hash: the sorted hashes, and where those with each beginning start."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray) -> None:
        hashes = mix(keys)
        order = np.argsort(hashes)
        last = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.hashes = np.append(hashes[order], last)
        self.rows = np.vstack((rows[order], rows[:1])).astype(np.float32)
        self.shift = np.uint64(64 - _BITS)
        self.starts = np.searchsorted(self.hashes[:-1], np.arange(1 << _BITS, dtype=np.uint64) << self.shift)
        self.steps = int(np.diff(self.starts, append=len(keys)).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row number, whether it is the key's) for each key."""
        wanted = mix(keys)
        at = self.starts[wanted >> self.shift]
        for _ in range(self.steps):
            at += self.hashes[at] < wanted
        return at, self.hashes[at] == wanted


@dataclass
class Level:
    """n-grams of one length with log-probabilities, and their contexts with back-off weights."""

    scores: HashArray
    weights: HashArray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]  # the longest n-grams first
    floor: np.ndarray
    usual: np.ndarray  # cross-entropy of each language's own texts
    slack: np.ndarray = field(default_factory=lambda: np.zeros(0))  # by which a text may fit worse, per language

    def cross_entropy(self, grams: np.ndarray) -> np.ndarray:
        """Nats per character, one figure per language."""
        total = np.zeros(len(self.languages))
        left, weight = grams, np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        for size, level in zip(range(ORDER, 0, -1), self.levels):
            at, hit = level.scores.find(left)
            total += level.scores.rows[at[hit]].sum(axis=0, dtype=np.float64)
            if size < ORDER:
                total += weight[hit].sum(axis=0, dtype=np.float64)
            left, weight = left[~hit], weight[~hit]
            if not len(left):
                return -total / len(grams)
            if size > 1:
                at, known = level.weights.find(left >> np.uint64(_BITS))
                weight = weight + np.where(known[:, None], level.weights.rows[at], 0)
                left = left & np.uint64((1 << _BITS * (size - 1)) - 1)
        return -(total + (self.floor + weight).sum(axis=0)) / len(grams)

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """(language, confidence from 0 to 1, rejected)."""
        grams = packed_ngrams(text) if text and self.languages else ()
        if not len(grams):
            return UNDETERMINED, 0.0, True
        bits = self.cross_entropy(grams)
        best = int(np.argmin(bits))
        score = 1 / np.exp(np.maximum((bits[best] - bits) * min(len(grams), 50), -700)).sum()
        return self.languages[best], float(score), bool(self._excess(bits, best, len(grams)) > self.slack[best])

    def _excess(self, bits: np.ndarray, language: int, length: int) -> float:
        """How much worse than usual a text fits; short texts vary more, so theirs counts for less."""
        return float(bits[language] - self.usual[language]) * min(1.0, length / 200) ** 0.5


def _fit(counts: pd.DataFrame, discount: float = 0.75) -> LanguageModel:
    """Kneser-Ney estimates from (lang, gram, n): raw counts at full length, numbers of distinct predecessors below."""
    languages = sorted(counts["lang"].unique())
    place = {lang: i for i, lang in enumerate(languages)}
    tables = []
    current = pd.DataFrame({"lang": counts["lang"].map(place), "gram": counts["gram"].to_numpy().view(np.uint64), "n": counts["n"].astype(float)})
    for size in range(ORDER, 0, -1):
        tables.append(current)
        shorter = current.assign(gram=current["gram"] & np.uint64((1 << _BITS * (size - 1)) - 1))
        current = shorter.groupby(["lang", "gram"], as_index=False).agg(n=("n", "size")).astype({"n": float})
    # As many equally frequent characters would be as hard to guess; a few texts in another script hardly add to it.
    share = tables[0].groupby(tables[0]["gram"] & np.uint64((1 << _BITS) - 1))["n"].sum() / tables[0]["n"].sum()
    symbols = 1 + np.exp(-(share * np.log(share)).sum())
    floor = np.full(len(languages), np.log(1 / symbols))
    levels: list[Level] = []
    lower: dict[str, np.ndarray] = {}
    for size, table in zip(range(1, ORDER + 1), reversed(tables)):
        grams = np.unique(table["gram"].to_numpy())
        contexts = np.unique(grams >> np.uint64(_BITS))
        own = np.zeros((len(grams), len(languages)))
        own[np.searchsorted(grams, table["gram"]), table["lang"]] = table["n"]
        of = np.searchsorted(contexts, grams >> np.uint64(_BITS))
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, own)
        np.add.at(kinds, of, own > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if size == 1:
            below = np.full_like(own, 1 / symbols)
        else:
            below = np.exp(lower["scores"][np.searchsorted(lower["grams"], grams & np.uint64((1 << _BITS * (size - 1)) - 1))])
        scores = np.log(np.maximum(own - discount, 0) / np.maximum(total, 1)[of] + weight[of] * below)
        lower = {"grams": grams, "scores": scores}
        levels.insert(0, Level(HashArray(grams, scores), HashArray(contexts, np.log(weight))))
        if size == 1:
            floor = floor + np.log(weight[0])
    return LanguageModel(languages, levels, floor, np.zeros(len(languages)))


def train(labelled: DataFrame, max_texts: int = 4000) -> LanguageModel:
    """Fit the models to ``labelled`` (text, lang).

    A random choice of about ``max_texts`` texts per language is used, drawn
    by a hash of the text; every eighth of them sets the usual fit and the
    limit for rejection of the language that it fits best, whatever its label,
    instead of the n-gram counts.  Rows with a NULL in
    either column are left out; without any row the model knows no language.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros(0), np.zeros(0))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_texts / n))]), F.col("lang"))
    chosen = usable.where(draw < share).withColumn("part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(8)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(packed_ngrams(text))
            for lang, parts in found.items():
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counted = chosen.where("part > 0").select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModel([], [], np.zeros(0), np.zeros(0))
    model = _fit(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                grams = packed_ngrams(text)
                if len(grams):
                    bits = known.cross_entropy(grams)
                    best = int(np.argmin(bits))
                    rows.append((best, len(grams), float(bits[best])))
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "length", "fit"), r)) for r in rows], pa.schema([("lang", pa.int64()), ("length", pa.int64()), ("fit", pa.float64())]))

    fits = chosen.where("part = 0").select("text").mapInArrow(measure, "lang long, length long, fit double").toPandas()
    overall = fits["fit"].median() if len(fits) else 3.0
    model.usual = fits.groupby("lang")["fit"].median().reindex(range(len(model.languages)), fill_value=overall).to_numpy()
    # A tenth of a language's texts may be anything, so wrong labels do not widen its limit.
    fits["excess"] = [model._excess({r.lang: r.fit}, r.lang, r.length) for r in fits.itertuples()]
    tail = fits.groupby("lang")["excess"].quantile(0.9).reindex(range(len(model.languages)), fill_value=0.0).to_numpy(dtype=float)
    model.slack = np.maximum(_LEAST_SLACK, 4 * tail)
    return model


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected; columns of these names are replaced.

    A NULL text, or one without a letter, is ``und`` with score 0 and rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            yield pd.DataFrame([known.judge(t) for t in batch], columns=["lang_pred", "score", "rejected"])

    names = ["lang_pred", "score", "rejected"]
    judged = documents.withColumn("_judged", judge(text))
    return judged.select(*[c for c in documents.columns if c not in names], *[F.col(f"_judged.{n}").alias(n) for n in names])


def held_out(key: Column) -> Column:
    """True for the quarter of the rows, by checksum of their key, that no model is trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
