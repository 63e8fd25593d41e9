"""Merkle manifests and hard negatives against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tasador.llm import merkle, negative_mining, queries


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _digest(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root and each leaf's path: [(before, after), ...]."""
    paths, owner = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(owner):
            first = i - i % 8
            for leaf in leaves:
                paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        owner = [sum(owner[i : i + 8], []) for i in range(0, len(owner), 8)]
    return nodes[0], paths


def _manifest(rows):
    """doc_id to (leaf, subroot, root, siblings) from rows of (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([_digest(r) for r in groups[lang]]) for lang in names}
    root, above = _tree([trees[lang][0] for lang in names])
    return {
        row[0]: (_digest(row), trees[lang][0], root, "".join(a + b for a, b in path + above[i]))
        for i, lang in enumerate(names)
        for row, path in zip(groups[lang], trees[lang][1])
    }


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_a_plain_tree(spark, sf001, odd_raw, monkeypatch, height):
    monkeypatch.setattr(merkle.manifest, "__defaults__", (height,))
    for folder in (sf001, odd_raw):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
        if len({r[0] for r in rows}) < len(rows):
            continue
        want = _manifest(rows)
        found = queries.document_manifest(spark, folder).collect()
        assert len(found) == len(rows)
        text = {r[0]: r[4] for r in rows}
        for r in found:
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (*want[r.doc_id][:3], _hash(want[r.doc_id][3]))
            changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text[r.doc_id] or "")
            assert r.verified == (not changed)


def test_manifest_of_odd_tables(spark):
    kinds = "id long, lang string, leaf string, root string, size long"
    assert merkle.manifest(spark.createDataFrame([], kinds), "leaf", ["id"], "lang").count() == 0
    alone = merkle.manifest(spark.createDataFrame([(1, None, "aa", "old", 5)], kinds), "leaf", ["id"], "lang").first()
    assert (alone.subroot, alone.root, alone.proof) == ("aa", "aa", [])
    rows = [(i % 7 or None, None if i % 5 == 0 else "", _hash(str(i % 11)), "old", 5) for i in range(200)]  # repeated rows, NULL keys
    proven = merkle.manifest(spark.createDataFrame(rows, kinds), "leaf", ["id"], "lang")
    assert proven.count() == 200 and proven.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proven.select("subroot").distinct().count() == 2


def _negatives(rows):
    """Brute force over (vec_id, label, whole-number vector)."""
    found = []
    for a, label, v in rows:
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, kind) for b, kind, w in rows if b != a)
        for score, b, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found += [(a, b, i + 1, n, -score, -s) for i, (s, n, _) in enumerate(fits)]
    return sorted(found)


def test_negatives_equal_brute_force(spark, sf001, odd_raw, monkeypatch):
    monkeypatch.setattr(negative_mining.mine, "__defaults__", (*negative_mining.mine.__defaults__[:-2], 2, 50))  # small blocks and buckets
    for folder in (sf001, odd_raw):
        rows = {}
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect():
            if None not in (r.vec_id, r.label, r.embedding) and all(x is not None and math.isfinite(x) for x in r.embedding):
                label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
                row = (label, [math.floor(256 * x) for x in r.embedding])
                rows[r.vec_id] = min(row, rows.get(r.vec_id, row))
        found = queries.hard_negatives(spark, folder).collect()
        assert found and sorted(map(tuple, found)) == _negatives([(i, *row) for i, row in rows.items()])


def test_negatives_of_vectors_of_any_length(spark):
    r = random.Random(5)
    rows = [(i, r.randrange(3), [r.gauss(0, 1) * 2 ** r.randrange(-3, 6) for _ in range(r.choice([3, 6]))]) for i in range(900)]
    rows += [(1000 + i, 1, v) for i, v in enumerate([[], [0.0] * 6, [float("nan")] * 6, None, [1.0, None], [float("inf")]])] + rows[:50]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, id string")
    whole = {i: (i, label, [int(x * 256 // 1) for x in v] + [0] * (6 - len(v))) for i, label, v in rows if v is not None and all(x is not None and abs(x) < 1e9 for x in v)}
    assert sorted(map(tuple, negative_mining.mine(table, F.col("vec_id") % 100 == 0).collect())) == _negatives(list(whole.values()))
    assert negative_mining.mine(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_pruning_keeps_all_rows_that_matter():
    import numpy as np

    r = np.random.default_rng(3)
    vectors = r.normal(size=(3000, 8))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1)[:, None] * r.uniform(250, 260, (3000, 1)))
    bucket = negative_mining.Bucket(np.arange(3000), np.zeros(3000, int), vectors)
    pruned = 0
    for query in vectors[:200]:
        for share in (0.5, 0.8, 0.95):
            least = share * float(query @ query)
            rows = bucket.candidates(query, least)
            pruned += rows is not None
            assert rows is None or set(np.flatnonzero(vectors @ query >= least)) <= set(rows.tolist())
    assert pruned > 300
