"""Licence texts in documents: winnowed fingerprints pick candidates, banded alignment measures them.

Of every few neighbouring word n-grams the one with the smallest hash is a
fingerprint (Schleimer, Wilkerson, Aiken, 2003), so a shared run of
``NGRAM + WINDOW - 1`` words always shares one.  The templates' fingerprints
form an inverted index; a hit also tells where the template would lie, and
the alignment only looks near there.  Words that tell related licences apart,
such as Lesser or the version, must agree in the place found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasador.llm.alignment import banded_matches
from tasador.llm.arrow_batches import slices
from tasador.llm.decontamination import WORDS, folded
from tasador.llm.license_texts import FOREIGN, REQUIRED, TEMPLATES
from tasador.llm.word_hashing import ngrams, word_hashes

NGRAM = 3
WINDOW = 2


def winnow(words: np.ndarray) -> np.ndarray:
    """Places of the n-grams that are the rightmost smallest of some window."""
    grams = ngrams(words, NGRAM)
    if len(grams) <= WINDOW:
        return np.array([int(np.argmin(grams))] if len(grams) else [], dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams[::-1], WINDOW)
    return np.unique(len(grams) - 1 - (np.argmin(windows, axis=1) + np.arange(len(windows))))


class TemplateIndex:
    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self.names = [name for name, texts in templates.items() for _ in texts]
        hashes, _, counts = word_hashes(folded([t for texts in templates.values() for t in texts]), WORDS)
        self.words = np.split(hashes, np.cumsum(counts)[:-1])
        required, foreign = (frozenset(word_hashes(folded([words]), WORDS)[0].tolist()) for words in (REQUIRED, FOREIGN))
        self.required = [required.intersection(words.tolist()) for words in self.words]
        self.foreign = [foreign.difference(words.tolist()) for words in self.words]
        entries = defaultdict(list)
        for number, words in enumerate(self.words):
            grams = ngrams(words, NGRAM)
            # All places, not only winnowed ones: a document's window may reach over the template's end.
            for place, gram in enumerate(grams.tolist()):
                entries[gram].append((number, place))
        self.entries = dict(entries)
        self.grams = np.sort(np.fromiter(entries, np.uint64, len(entries)))

    def matches(self, words: np.ndarray, coverage: float) -> list[tuple[int, float, int, int]]:
        """(template number, coverage, first word, end), one row per place."""
        places = winnow(words)
        grams = ngrams(words, NGRAM)[places]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        hit = self.grams[at] == grams
        diagonals = defaultdict(set)
        for place, gram in zip(places[hit].tolist(), grams[hit].tolist()):
            for number, inside in self.entries[gram]:
                diagonals[number].add(place - inside)
        found = []
        for number, shifts in diagonals.items():
            template = self.words[number]
            band, last = max(2, len(template) // 8), None
            for shift in sorted(shifts):
                if last is not None and shift - last <= band:
                    continue  # this place lies in the band just aligned
                near = words[max(0, shift - band) : max(0, shift + len(template) + band)].tolist()
                if not self.required[number].issubset(near):
                    continue
                last = shift
                common, start, end = banded_matches(template, words, shift, band)
                inside = words[start:end].tolist()
                if common >= coverage * len(template) and self.required[number].issubset(inside) and self.foreign[number].isdisjoint(inside):
                    found.append((number, common / len(template), start, end))
        return self._best(found)

    def _best(self, found: list[tuple[int, float, int, int]]) -> list[tuple[int, float, int, int]]:
        """Of overlapping matches the one that explains most words, then the fuller one."""
        kept = []
        for match in sorted(found, key=lambda m: (-m[1] * len(self.words[m[0]]), -m[1], m[0])):
            if all(match[3] <= k[2] or k[3] <= match[2] for k in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m[2])


def scan_licenses(documents: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """Licence notices in ``documents`` (doc_id, text).

    One row per notice: doc_id, license, coverage (share of the template's
    words found in order), start and last_word (where the notice's first and
    last word begin, in bytes of the lower-case text as UTF-8).  Case and punctuation do not count.  NULL and empty texts
    have none; repeated rows each give their rows; other columns are ignored.
    """
    index = documents.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, first_bytes, counts = word_hashes(folded(batch.column(1).to_pylist()), WORDS)
            at, rows = 0, []
            for doc_id, n in zip(batch.column(0).to_pylist(), counts.tolist()):
                for number, share, start, end in known.matches(hashes[at : at + n], coverage) if n else ():
                    rows.append((doc_id, known.names[number], share, int(first_bytes[at + start]), int(first_bytes[at + end - 1])))
                at += n
            if rows:
                types = [batch.column(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names=["doc_id", "license", "coverage", "start", "last_word"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, coverage double, start long, last_word long")
