"""Vector codes and nearest neighbours against plain versions. All vectors are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import codebooks, neighbours, partitions

SCHEMA = "vec_id long, embedding array<float>, label int, part string, whole int, rank int"


def rows(n, width=8, seed=0):
    rng = np.random.default_rng(seed)
    made = [(i, [float(x) for x in rng.normal(0, 1, width).astype(np.float32)], int(i % 3) if i % 7 else None) for i in range(n)]
    return [made[k] for k in rng.permutation(n)]


ODD = [(9000, None, 1), (9001, [], 1), (9002, [1.0, None] * 4, 1), (9003, [math.nan] * 8, 1), (9004, [math.inf] * 8, None), (9005, [1.0] * 7, 2)]


def table(spark, given):
    return spark.createDataFrame([(i, v, label, "x", 1, 2) for i, v, label in given], SCHEMA)


def plain_codes(given, parts, size, rounds):
    given = sorted(given, key=lambda r: (r[0] is None, r[0] or 0))
    whole = [[[math.floor(1024 * x) for x in v[k * len(v) // parts: (k + 1) * len(v) // parts]] for k in range(parts)] for _, v, _ in given]
    books = [[w[p] for w in whole[:size]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for w in whole:
                groups.setdefault(near(w[p], books[p])[1], []).append(w[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])]
    found = [[near(w[p], books[p]) for p in range(parts)] for w in whole]
    return [(i, label, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _, label), f in zip(given, found)], books


@pytest.mark.parametrize("n, size", [(400, 32), (20, 256)])
def test_codes_equal_a_plain_search_of_all_entries(spark, monkeypatch, n, size):
    monkeypatch.setattr(codebooks, "ROWS_AT_ONCE", 50)
    given = rows(n) + [(5, [0.5] * 8, 1), (None, [0.25] * 8, 1), (7000, [0.5] * 8, None), (7001, [3e4] * 8, 0)]
    got, books = codebooks.compress_vectors(table(spark, given + ODD), size=size)
    wanted, entries = plain_codes(given, 4, size, 4)
    assert books.tolist() == entries
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, wanted))


def test_huge_components_and_empty_tables(spark):
    got, _ = codebooks.compress_vectors(table(spark, [(1, [3e38, -3e38] * 4, 1), (2, [0.0] * 8, 1)]))
    assert {(r.vec_id, r.error) for r in got.collect()} == {(1, 0), (2, 0)}
    assert codebooks.compress_vectors(table(spark, []))[0].count() == 0
    assert codebooks.compress_vectors(table(spark, [(1, [1.0] * 7, 1)]))[0].count() == 0


def plain_neighbours(given, k):
    given = [(i, np.array(v, float)) for i, v, _ in given if i is not None]
    found = {}
    for i, v in given:
        if i % 20 == 0:
            near = sorted((-float((v * w).sum()), j) for j, w in given if j != i)[:k]
            found[i] = [(r + 1, j, -s) for r, (s, j) in enumerate(near)]
    return found


def searched(spark, given, **options):
    got = {}
    for r in neighbours.nearest_neighbours(table(spark, given), F.col("vec_id") % 20 == 0, **options).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return {i: sorted(found) for i, found in got.items()}


def test_small_tables_are_searched_whole(spark):
    given = rows(90) + [(i, [1.0] * 8, 0) for i in range(200, 230)] + [(None, [9.0] * 8, 0)]
    assert searched(spark, given + ODD + [(9020, [0.0] * 8, 1)]) == plain_neighbours(given, 20)
    assert {i: len(found) for i, found in searched(spark, rows(5)).items()} == {0: 4}
    assert searched(spark, []) == searched(spark, rows(1)) == {}


def test_parts_hold_nine_tenths_of_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (30, 8))
    given = [(i, [float(x) for x in (centres[i % 30] + rng.normal(0, 0.3, 8)).astype(np.float32)], 0) for i in range(3000)]
    got, wanted = searched(spark, given, parts=16), plain_neighbours(given, 20)
    hits = [len({j for _, j, _ in got[i]} & {j for _, j, _ in found}) for i, found in wanted.items()]
    assert sum(hits) >= 0.9 * 20 * len(wanted) and all(len(found) == 20 for found in got.values())
    router = partitions.fit_router(np.array([v for _, v, _ in given], np.float32), 16, 0.93)
    assert router.probes < 12
