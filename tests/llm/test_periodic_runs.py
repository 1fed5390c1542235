"""Periodic runs against a search of every period, and awkward rows."""

import hashlib
import random

from shelfwatch.llm import periodic_runs


def every_run(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                part = words[start:start + length]
                if not any(part[d:] == part[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            start = end + 1 if end == start else end
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [str(rng.randrange(rng.choice([1, 2, 3, 20]))) for _ in range(rng.randint(1, 40))]
        words += unit * rng.choice([1, 1, 3, 4, 9])
    if words and rng.random() < 0.4:
        words[rng.randrange(len(words))] = "x"
    return words[:400]


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(2)
    texts = [made_up(rng) for _ in range(300)]
    docs = spark.createDataFrame([(n, "\t".join(t)) for n, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    reports = {r.doc_id: r for r in periodic_runs.report_runs(docs).collect()}
    assert sum(len(r.runs) for r in found.values()) > 100
    for n, words in enumerate(texts):
        runs = every_run(words)
        assert [tuple(r) for r in found[n].runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[n].collapsed == kept
        report = reports[n]
        assert report.n_runs == len(runs)
        assert report.runs_sha256 == hashlib.sha256("".join(f"{s},{l},{p}\n" for s, l, p in runs).encode()).hexdigest()
        assert report.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        best = None
        for run in runs:
            best = run if best is None or run[1] * best[2] > best[1] * run[2] else best
        assert (report.start, report.length, report.period) == (best or (None, None, None))
        assert report.exponent_milli == (1000 * best[1] // best[2] if best else None)


def test_awkward_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, " \n"), (3, "a " * 100_000), (4, "é b " * 24), (5, "a " * 23)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id int, text string, runs string")
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in found} == {1: [], 2: [], None: [], 3: [(0, 100_000, 1)], 4: [(0, 24, 1)], 5: []}
    assert {r.doc_id: r.collapsed for r in found if r.doc_id in (3, 4)} == {3: "a", 4: "é b"}
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0
