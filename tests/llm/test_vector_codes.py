"""Vector codes against a plain search of all entries, and awkward rows."""

import random

import numpy as np

from shelfwatch.llm import vector_codes
from shelfwatch.sources.tables import read_table


def plain(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = {v: [int(np.floor(256 * x)) for x in e] for v, e, _ in rows}
    ids = sorted(whole)
    width = len(whole[ids[0]]) // 16
    part = lambda v, p: whole[v][p * width:(p + 1) * width]
    books = [[part(v, p) for v in ids[:64]] for p in range(16)]
    near = lambda v, p: min((sum((a - b) ** 2 for a, b in zip(part(v, p), e)), n) for n, e in enumerate(books[p]))
    for _ in range(2):
        members = [{} for _ in range(16)]
        for v in ids:
            for p in range(16):
                members[p].setdefault(near(v, p)[1], []).append(part(v, p))
        for p in range(16):
            for n, mine in members[p].items():
                books[p][n] = [sum(column) // len(mine) for column in zip(*mine)]
    best = {v: [near(v, p) for p in range(16)] for v in ids}
    return {v: ("".join(f"{n:02x}" for _, n in b), sum(d for d, _ in b)) for v, b in best.items()}, books


def test_codes_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(n, [rng.choice([0.0, 0.01, 0.5, -0.3, rng.gauss(0, 1)]) for _ in range(32)], rng.choice([None, 1, 2])) for n in range(250)]
    rows += [(300 + n, rows[3][1], 1) for n in range(50)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    found = vector_codes.compress(vectors).collect()
    codes, books = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == codes
    labels = {v: label for v, _, label in rows}
    for r in found:
        assert r.label_error == sum(e for v, (_, e) in codes.items() if labels[v] == labels[r.vec_id])
    assert vector_codes.fit_codebooks(vector_codes.usable(vectors)).tolist() == books


def test_groups_are_ruled_out_only_strictly():
    rng = np.random.default_rng(1)
    for spread in (2, 5, 400, 1_000_000):
        entries = rng.integers(-spread, spread, (64, 3))
        vectors = np.concatenate([rng.integers(-spread, spread, (500, 3)), entries])
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        vector_codes.Gnat(entries).search(vectors, np.arange(len(vectors)), best)
        squares = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (best % 64 == squares.argmin(axis=1)).all() and (best // 64 == squares.min(axis=1)).all()


def test_awkward_rows(spark):
    good = [0.5] * 16
    rows = [(1, None), (2, []), (3, [None] * 16), (4, [float("nan")] * 16), (5, [float("inf")] * 16), (6, good), (6, good), (7, good[:15]),
            (8, good * 2), (9, [-0.001] * 16), (10, [1e30] * 16)]
    vectors = spark.createDataFrame([(*r, None, "z") for r in rows], "vec_id int, embedding array<double>, label string, code string")
    found = vector_codes.compress(vectors).collect()
    assert sorted(r.vec_id for r in found) == [6, 6, 9]
    assert vector_codes.compress(vectors.limit(0)).count() == 0


def test_the_stored_vectors_are_all_coded(spark, sf_dir):
    vectors = read_table(spark, sf_dir, "embeddings")
    assert vector_codes.compress(vectors).count() == vector_codes.usable(vectors).count() > 0
