"""Mixing sources: targets and tilts against plain calculations, and awkward rows."""

import math
import random

import pytest

from shelfwatch.llm import source_mix


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = []
    for source, count in [("a", 200), ("b", 40), ("c", 90), ("d", 3), (None, 60)]:
        rows += [(source, rng.choice([1, 7, 30, 200, rng.randint(1, 900)])) for _ in range(count)]
    rows += [("a", 12)] * 2500  # one group of equal lengths holds most documents
    return spark.createDataFrame([(n, " w\n" * size, source, 1) for n, (source, size) in enumerate(rows)],
                                 "doc_id long, text string, source string, copies int")


def plain_targets(totals):
    """The excess of full sources, passed on until none is left."""
    weights = {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    rest, open_, targets = 1.5 * sum(totals.values()), set(totals), {}
    while open_:
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * totals[s]}
        if not full:
            return targets | share
        targets |= {s: 2 * totals[s] for s in full}
        rest -= sum(2 * totals[s] for s in full)
        open_ -= full
    return targets


def test_sources_reach_their_targets(docs):
    rows = source_mix.mix(docs).collect()
    totals = {}
    for r in rows:
        totals[r.source] = totals.get(r.source, 0) + r.size
    targets = plain_targets(totals)
    assert len(rows) == docs.count() and len({r.doc_id for r in rows}) == len(rows)
    for source, total in totals.items():
        mine = [r for r in rows if r.source == source]
        assert all(r.source_size == total and math.isclose(r.target, targets[source]) for r in mine)
        assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in mine)
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 30
    assert sorted(source_mix.mix(docs).collect(), key=str) == sorted(rows, key=str)


def test_rates_follow_one_tilt_and_reach_the_target(spark):
    groups = spark.createDataFrame([(1, s, n) for s, n in [(1, 50), (10, 40), (100, 9), (5000, 2)]] + [(2, 8, 5), (2, 90, 5)],
                                   "number long, size long, n long")
    targets = spark.createDataFrame([(1, 11350, 4000.0), (2, 490, 930.0)], "number long, source_size long, target double")
    found = source_mix.tilted_rates(groups, targets).collect()
    for number, target in [(1, 4000), (2, 930)]:
        mine = [r for r in found if r.number == number]
        assert math.isclose(sum(r.rate * r.size * r.n for r in mine), target, rel_tol=1e-3)
        tilts = [math.log(r.rate / (2 - r.rate)) / r.size for r in mine if r.rate > 1e-9]
        assert max(tilts) - min(tilts) < 1e-6


def test_awkward_rows(spark):
    rows = [(1, None, "a"), (1, "", None), (None, "x y", "b"), (2, "x y", "b"), (2, "x y", "b"), (3, "word " * 40_000, "c")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id int, text string, source string, taken string")
    out = source_mix.mix(docs).collect()
    assert sorted(r.size for r in out) == [0, 0, 2, 2, 2, 40_000] and all(r.taken <= 2 * r.size for r in out)
    assert source_mix.mix(docs.limit(0)).count() == 0
    assert source_mix.mix(docs.where("doc_id = 1")).agg({"taken": "sum"}).first()[0] == 0


def test_mixed_documents_repeat_rows(docs):
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == source_mix.mix(docs).agg({"copies": "sum"}).first()[0]
