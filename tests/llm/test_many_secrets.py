"""Texts with thousands of secrets: places against a plain search, and redaction."""

from __future__ import annotations

import random
import re

from tasador.llm import secret_scan
from tasador.session import materialize


def _text(r: random.Random, secrets: int) -> str:
    """Made-up keys and passwords between ordinary words, some of them inside one another."""
    shapes = (lambda: f"{r.getrandbits(128):032x}", lambda: f"password = {r.random()}", lambda: f"token: {r.getrandbits(128):032x}", lambda: "wörd 😀 house", lambda: "AKIA" + "Q7Z" * 6)
    return " ".join(r.choice(shapes)() for _ in range(secrets))


def test_places_and_redaction_of_many_secrets(spark):
    r = random.Random(5)
    texts = {n: _text(r, n) for n in (0, 1, 255, 256, 257, 3000)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    models = materialize(secret_scan.train_models(secret_scan.labelled_samples(rows)))
    found = secret_scan.scan(rows, models)
    cleaned = {row.doc_id: row.text for row in secret_scan.redact(found).collect()}
    for row in found.collect():
        text, expected = texts[row.doc_id], []
        for rank, (kind, (pattern, group, least)) in enumerate(secret_scan.BASE_PATTERNS.items()):
            expected += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        base = [(s.start, s.rank, s.end, s.kind) for s in row.secrets if s.kind != secret_scan.RANDOM]
        assert base == sorted(expected)
        added = [s for s in row.secrets if s.kind == secret_scan.RANDOM]
        assert not any(s.start < end and start < s.end for s in added[:50] for start, _, end, _ in base)
        at, clean = 0, ""
        for s in row.secrets:
            if s.start >= at:
                clean += text[at : s.start] + "[SECRET]"
            at = max(at, s.end)
        assert cleaned[row.doc_id] == clean + text[at:]
