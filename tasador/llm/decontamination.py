"""Benchmark passages in documents, also when some of their words were changed.

Windows of a document that are as long as a benchmark item are compared
with the items by edit distance over words.  The CGK random walk (Chakraborty,
Goldenberg, Koucky, 2016) turns a window into a sequence in which few edits
mean few differing places.  Windows and items that agree at some randomly
sampled places, in any of several repetitions, are candidates; an alignment
then verifies each.  Before that, windows are skipped in which too many
word pairs occur in no item at all: they cannot be within the distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.alignment import best_fit
from tasador.llm.arrow_batches import slices
from tasador.llm.word_hashing import byte_codes, mix, ngrams, word_hashes

WALKS = 3
SAMPLINGS = 12  # per walk
PLACES = 4  # compared per sampling
_FILTER_BITS = 20
#: Benchmark text sent to the executors at once; a larger benchmark is searched for part by part.
MAX_PART_BYTES = 64 << 20
#: Words are runs of letters and digits; all bytes above ASCII belong to letters.
WORDS = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def folded(texts: list[str | None]) -> list[bytes]:
    return [t.lower().encode("utf-8", "replace") if t else b"" for t in texts]


def _pairs(words: np.ndarray) -> np.ndarray:
    """A slot of the word-pair filter for each two neighbouring words."""
    return ngrams(words, 2) >> np.uint64(64 - _FILTER_BITS) if len(words) > 1 else np.zeros(0, np.uint64)


class ItemIndex:
    """Benchmark items, searchable by the windows of a document."""

    def __init__(self, items: list[tuple], similarity: float) -> None:
        hashes, _, counts = word_hashes(folded([text for _, text in items]), WORDS)
        self.ids = [i for i, _ in items]
        self.words = np.split(hashes, np.cumsum(counts)[:-1]) if items else []
        self.edits = [int((1 - similarity) * len(w) + 1e-9) for w in self.words]
        self.distinct = [frozenset(w.tolist()) for w in self.words]
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        for words in self.words:
            self.known[_pairs(words)] = True
        r = np.random.default_rng(7)
        longest = max([1, *map(len, self.words)])
        self.coins = r.integers(0, 1 << 63, (WALKS, 5 * longest // 4 + 1), dtype=np.uint64)
        left = sorted((n for n, w in enumerate(self.words) if len(w)), key=lambda n: len(self.words[n]))
        self.groups = []
        while left:  # items of nearly one size share their windows
            size = len(self.words[left[0]])
            numbers = np.array([n for n in left if len(self.words[n]) <= 1.1 * size])
            left = left[len(numbers) :]
            # Times of the walk; it moves on by half a word per step, so they span most of the item.
            times = r.integers(0, max(1, 5 * size // 4), (WALKS, SAMPLINGS, PLACES))
            stop = np.cumsum([len(self.words[n]) for n in numbers])
            start = np.concatenate(([0], stop[:-1]))
            keys = self._keys(np.concatenate([self.words[n] for n in numbers]), start, stop, times)
            order = np.argsort(keys, axis=0, kind="stable")
            edits = max(self.edits[n] for n in numbers)
            width = min(len(self.words[n]) - self.edits[n] for n in numbers)
            self.groups.append((width, edits, int((stop - start).max()), times, np.take_along_axis(keys, order, axis=0), numbers[order]))

    def _keys(self, words: np.ndarray, start: np.ndarray, stop: np.ndarray, times: np.ndarray) -> np.ndarray:
        """One hash per sampling of the embedding of words[start:stop], for each start."""
        keys = np.zeros((len(start), WALKS * SAMPLINGS), dtype=np.uint64)
        padded = np.append(words, np.uint64(0))
        for walk in range(WALKS):
            at = start.copy()
            for time in range(int(times[walk].max()) + 1):
                symbol = np.where(at < stop, padded[np.minimum(at, len(words))], 0)
                for s, k in zip(*np.nonzero(times[walk] == time)):
                    keys[:, walk * SAMPLINGS + s] += mix(symbol + np.uint64(k + 1))
                # Whether a word moves the walk on is a random bit of the word and the time.
                at += (mix(symbol ^ self.coins[walk, time]) >> np.uint64(63)).astype(np.int64)
        return keys

    def _candidates(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, item numbers) whose embeddings agree in a sampling; ``ends``: where each word's document ends."""
        familiar = np.concatenate(([0], np.cumsum(self.known[_pairs(words)])))
        for width, edits, longest, times, tables, numbers in self.groups:
            # A match has at least ``width`` words, and an edit takes away two of the item's word pairs at most.
            pairs = width - 1
            if len(familiar) <= pairs:
                continue
            start = np.flatnonzero(familiar[pairs:] - familiar[: len(familiar) - pairs] >= pairs - 2 * edits)
            start = start[start < len(words)]
            start = start[start + width <= ends[start]]
            if not len(start):
                continue
            keys = self._keys(words, start, np.minimum(start + longest + edits, ends[start]), times)
            for i in range(keys.shape[1]):
                low = np.searchsorted(tables[:, i], keys[:, i])
                count = np.searchsorted(tables[:, i], keys[:, i], side="right") - low
                hit = np.flatnonzero(count)
                runs = np.repeat(low[hit] - np.concatenate(([0], np.cumsum(count[hit])[:-1])), count[hit])
                yield np.repeat(start[hit], count[hit]), numbers[runs + np.arange(len(runs)), i]

    def matches(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, item number, edits, first word, end) of each item within its distance, at its best place.

        ``words`` holds the documents one after another, ``counts`` words each.
        """
        stops = np.cumsum(counts)
        near = defaultdict(set)
        for places, numbers in self._candidates(words, np.repeat(stops, counts)):
            documents = np.searchsorted(stops, places, side="right")
            for document, number, place in zip(documents.tolist(), numbers.tolist(), places.tolist()):
                near[document, number].add(place)
        for (document, number), places in near.items():
            item, edits, distinct = self.words[number], self.edits[number], self.distinct[number]
            begin, end = int(stops[document] - counts[document]), int(stops[document])
            best = None
            for low, high in _stretches(sorted(places), len(item)):
                low, high = max(begin, low - edits), min(end, high + len(item) + edits)
                if len(distinct.intersection(words[low:high].tolist())) < len(distinct) - edits:
                    continue  # each edit takes away one word at most
                distance, first, last = best_fit(item, words[low:high])
                if distance <= edits and (best is None or distance < best[0]):
                    best = (distance, first + low - begin, last + low - begin)
            if best:
                yield document, number, *best


def _stretches(places: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of places that lie closer together than ``gap``, cut at four gaps."""
    first = last = places[0]
    for place in places[1:]:
        if place - last > gap or place - first > 4 * gap:
            yield first, last
            first = place
        last = place
    yield first, last


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items (item_id, text) that ``documents`` (doc_id, text) contain.

    One row per document and item within the distance, at its best place:
    doc_id, item_id, edits (words), similarity, start_word and end_word.
    Case and punctuation do not count.  NULL or empty texts and items match
    nothing; repeated rows each give their rows; other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    parts = 1 + int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MAX_PART_BYTES)
    found = [_search(documents, items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect(), benchmark, similarity) for part in range(parts)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(documents: DataFrame, items: list, benchmark: DataFrame, similarity: float) -> DataFrame:
    index = documents.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in items], similarity))
    kinds = [f"{n} {frame.schema[n].dataType.simpleString()}" for n, frame in (("doc_id", documents), ("item_id", benchmark))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, _, counts = word_hashes(folded(batch.column(1).to_pylist()), WORDS)
            rows = [
                (batch.column(0)[document].as_py(), known.ids[number], edits, 1 - edits / len(known.words[number]), start, end)
                for document, number, edits, start, end in known.matches(hashes, counts)
            ]
            if rows:
                columns = [list(c) for c in zip(*rows)]
                types = [batch.column(0).type, None, pa.int32(), pa.float64(), pa.int32(), pa.int32()]
                names = ["doc_id", "item_id", "edits", "similarity", "start_word", "end_word"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join([*kinds, "edits int, similarity double, start_word int, end_word int"]))


def without_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` without those that contain a benchmark item; rows without doc_id stay."""
    leaking = find_leaks(documents, benchmark, similarity).select("doc_id").distinct()
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)
