"""Corpus operators on small made-up tables: brute force, round trips, held-out accuracy and awkward rows."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import (contamination, html_paths, line_crf, line_edit_join, neighbour_quality, order_minhash, packing,
                            toxic_segments, url_lists)
from shelfwatch.llm.classes import connected
from shelfwatch.llm.rare_items import sharing_rare_items
from shelfwatch.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "x " * 30), (4, "\n\n"), (5, "word " * 40_000)]


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnopqrst") + rng.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, with columns named like the operators' own."""
    return spark.createDataFrame([(*r, 7, "s") for r in ODD], "doc_id int, text string, score int, _runs string")


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return lambda name: read_table(spark, sf_dir, name)


def test_every_operator_takes_odd_and_empty_tables(spark, odd, tables):
    labels, items = tables("labels"), tables("benchmark")
    one_each = [lambda d: toxic_segments.score_toxicity(d, labels), lambda d: neighbour_quality.score_quality(d, labels),
                lambda d: line_crf.apply_rules(d, labels), lambda d: contamination.find_contamination(d, items),
                order_minhash.near_copies, line_edit_join.dedup_lines]
    for apply in one_each:
        assert sorted(r.doc_id or 0 for r in apply(odd).collect()) == sorted(r[0] or 0 for r in ODD)
        assert apply(odd.limit(0)).count() == 0
    for apply in (lambda d: contamination.drop_contaminated(d, items), line_edit_join.without_repeated_lines, order_minhash.keep_one,
                  lambda d: neighbour_quality.keep_good(d, labels)):
        assert apply(odd).columns == odd.columns and apply(odd).count() <= len(ODD)
        assert apply(odd.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = words(rng, rng.choice([4, 30, 120, 300]))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())[2:6]
            texts.append(" ".join(copy))
    shingles = [{tuple(t.split()[n:n + 5]) for n in range(max(1, len(t.split()) - 4))} for t in texts]
    root = list(range(len(texts)))
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            root[max(find(a), find(b))] = min(find(a), find(b))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.class_id for r in order_minhash.near_copies(docs).collect()} == {n: find(n) for n in range(len(texts))}
    assert {r.doc_id for r in order_minhash.keep_one(docs).collect()} == {find(n) for n in range(len(texts))}


def test_classes_of_chains_stars_and_rings(spark):
    rng = random.Random(6)
    names = rng.sample(range(1000), 130)
    chain, star, ring = names[:80], names[80:110], names[110:]
    links = (list(zip(chain, chain[1:])) + [(star[0], n) for n in star[1:]] + list(zip(ring, ring[1:] + ring[:1])))
    rng.shuffle(links)
    expected = {n: min(group) for group in (chain, star, ring) for n in group}
    table = spark.createDataFrame(links, "a int, b int")
    assert {r.node: r.root for r in connected(table).collect()} == expected
    known = connected(spark.createDataFrame(links[:60], "a int, b int"))
    assert sorted(connected(table, known).collect()) == sorted(expected.items())


def test_a_crowd_of_different_near_copies_is_one_class(spark):
    rng = random.Random(8)
    base = words(rng, 200)
    texts = [" ".join(base[:n] + [f"changed{n}"] + base[n + 1:]) for n in range(3 * order_minhash.FEW)]
    docs = spark.createDataFrame([*enumerate(texts), (900, " ".join(words(rng, 200)))], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.near_copies(docs).collect()}
    assert found == {n: 0 for n in range(len(texts))} | {900: 900}


def test_matches_on_a_passage_that_many_texts_share(spark):
    """A series of revisions, each matching only the next, and pairs of near copies; all texts have most of their words in common."""
    rng = random.Random(13)
    passage = words(rng, 174)
    parts = [words(rng, 13) for _ in range(121)]
    texts = [passage + a + b for a, b in zip(parts, parts[1:])]
    for _ in range(60):
        same = words(rng, 12)
        texts += [passage + same + words(rng, 14), passage + same + words(rng, 14)]
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.near_copies(docs, exact=True).collect()}
    assert found == {n: 0 if n < 120 else n - n % 2 for n in range(240)}
    links = sorted(tuple(r) for r in order_minhash.near_links(docs, exact=True).collect())
    assert links == [(n, n + 1) for n in range(119)] + [(n, n + 1) for n in range(120, 240, 2)]


def test_crowds_keep_every_class_whole(spark):
    """Made-up revisions, each matching only the next, and pairs, all with most of their words in common: no comparison may be left out."""
    rng = random.Random(13)
    passage = words(rng, 174)
    parts = [words(rng, 13) for _ in range(121)]
    texts = [passage + a + b for a, b in zip(parts, parts[1:])]
    for _ in range(60):
        same = words(rng, 12)
        texts += [passage + same + words(rng, 14), passage + same + words(rng, 14)]
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id int, text string")
    expected = {n: 0 if n < 120 else n - n % 2 for n in range(240)}
    assert {r.doc_id: r.class_id for r in order_minhash.near_copies(docs).collect()} == expected
    assert {r.doc_id for r in order_minhash.keep_one(docs).collect()} == set(expected.values())


def test_sets_meet_by_rare_items_only_across_classes(spark):
    """Made-up sets with many common items: those that overlap by four fifths meet if their classes differ, and no others of a class do."""
    rng = random.Random(19)
    base = [rng.getrandbits(62) - (1 << 61) for _ in range(60)]
    sets = [base[:50 + n % 10] + [rng.getrandbits(62) for _ in range(n % 4 * 3)] for n in range(80)]
    rows = [(n, n // 70, len(items), items, len(items) - -(-8 * len(items) // 9) + 1, len(items) - -(-4 * len(items) // 5) + 1) for n, items in enumerate(sets)]
    found = sharing_rare_items(spark.createDataFrame(rows, "of int, class int, size int, items array<bigint>, lead int, lead_longer int"))
    met = {frozenset(pair) for pair in found.collect()}
    apart = {frozenset((a, b)) for a in range(70) for b in range(70, 80)}
    alike = {pair for pair in apart for a, b in [pair] if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert alike and alike <= met <= apart


def crowd_of_copies(rng, n_copies):
    """Copies of one text with every tenth to thirtieth word changed, and as many texts that share half of it."""
    base = words(rng, 200)
    copy = lambda: [f"new{rng.random()}" if rng.random() < 0.02 else w for w in base]
    return [copy() for _ in range(n_copies)], [base[:100] + words(rng, 100) for _ in range(n_copies)]


def test_copies_are_found_in_crowds_with_few_comparisons(spark):
    rng = random.Random(17)
    copies, others = crowd_of_copies(rng, 600)
    shingled = [order_minhash.numbered(order_minhash.shingles(order_minhash.word_codes([w.encode() for w in t]))) for t in copies]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(copies + others)], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.near_copies(docs).collect()}
    root = list(range(600))
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in itertools.combinations(range(600), 2):
        common = len(np.intersect1d(shingled[a], shingled[b], assume_unique=True))
        if common >= 0.8 * (len(shingled[a]) + len(shingled[b]) - common):
            root[max(find(a), find(b))] = min(find(a), find(b))
    classes = [[n for n in range(600) if find(n) == r] for r in range(600) if find(r) == r]
    linked = [c for c in classes if len(c) > 1]
    together = sum(Counter(found[n] for n in c).most_common(1)[0][1] for c in linked)
    assert sum(map(len, linked)) > 300 and together >= 0.9 * sum(map(len, linked))
    assert all(found[n] == n for n in range(600, 1200))
    sketched = docs.select(order_minhash._sketch("text").alias("s")).select("s.text_id", "s.sketches")
    assert order_minhash._candidates(sketched, exact=False).count() < 60 * 1200


def test_repeated_lines_go_from_later_documents(spark):
    rng = random.Random(4)
    own = [" ".join(words(rng, 12)) for _ in range(60)]
    edited = own[0][:20] + "#" + own[0][20:]
    rows = [(n, f"{line}\nshort\n{own[0] if n % 2 else edited}") for n, line in enumerate(own)]
    found = {r.doc_id: r for r in line_edit_join.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[0].text == f"{own[0]}\nshort" and found[0].removed == [2]
    assert all(found[n].text == f"{own[n]}\nshort" for n in range(1, 60))


def test_long_lines_go_up_to_a_few_changed_words_like_brute_force(spark):
    """Made-up lines of 15 to 90 words, each followed by one with words dropped, added or replaced."""
    rng = random.Random(12)
    lines = []
    for n in range(150):
        line = words(rng, rng.randint(15, 90))
        other = list(line)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(other))
            other[at:at + 1] = rng.choice([[], ["#"], ["#", other[at]]])
        lines += [line, other]

    def apart(a, b):
        row = list(range(len(b) + 1))
        for n, x in enumerate(a, 1):
            last, row = row, [n]
            for m, y in enumerate(b):
                row.append(min(last[m] + (x != y), last[m + 1] + 1, row[m] + 1))
        return row[-1]

    rows = [(n, " ".join(line)) for n, line in enumerate(lines)]
    found = {r.doc_id: r.text for r in line_edit_join.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    gone = {n for n in range(1, 300, 2) if apart(lines[n - 1], lines[n]) <= min(min(len(lines[n - 1]), len(lines[n])) // 20, 3)}
    assert 50 < len(gone) < 120 and {n for n, text in found.items() if text == ""} == gone


def test_a_crowd_of_copies_with_changed_words_leaves_one_line(spark):
    rng = random.Random(13)
    line = words(rng, 66)
    copies = [" ".join("#%d" % n if at == n % 66 else w for at, w in enumerate(line) if at != n % 61 + 3) for n in range(400)]
    found = line_edit_join.dedup_lines(spark.createDataFrame(list(enumerate([" ".join(line), *copies])), "doc_id int, text string")).collect()
    assert [r.doc_id for r in found if r.text] == [0]


def test_changed_words_are_found_where_every_part_of_a_line_is_common(spark):
    """Made-up lines of four parts, each part in many lines; any two differ in four words, and each has a copy with one changed."""
    rng = random.Random(14)
    parts = [words(rng, 13) for _ in range(4)]
    lines = [[w for part, n in zip(parts, (a, b, c, (a + b + c) % 4)) for w in [*part[:6], f"one{n}", f"two{n}", *part[6:]]]
             for a, b, c in itertools.product(range(4), repeat=3)]
    copies = [line[:at] + ["changed"] + line[at + 1:] for line in lines for at in [15 * rng.randrange(4) + rng.choice([4, 5, 8, 9])]]
    rows = [(n, " ".join(line)) for n, line in enumerate(lines + copies)]
    found = line_edit_join.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id for r in found if r.text} == set(range(len(lines)))


def test_one_edit_is_found_among_many_lines_with_a_common_half(spark):
    rng = random.Random(6)
    half = " ".join(words(rng, 12))
    lines = [f"{half} {' '.join(words(rng, 12))}" for _ in range(80)]
    pairs = [(line, line[:at] + rng.choice(["", "#", "#" + line[at]]) + line[at + 1:]) for line in lines for at in [rng.randrange(len(line))]]
    rows = [(n, a) for n, (a, _) in enumerate(pairs)] + [(n + 1000, b) for n, (_, b) in enumerate(pairs)]
    found = {r.doc_id: r.text for r in line_edit_join.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(found[n] == pairs[n][0] and found[n + 1000] == "" for n in range(80))


def test_crowds_of_lines_that_differ_in_one_part_equal_brute_force(spark):
    """Made-up lines that differ only in a few characters at one place, so that nearly all share every key."""
    rng = random.Random(9)
    head, tail = " ".join(words(rng, 10)), " ".join(words(rng, 10))
    lines = list(dict.fromkeys(head + "".join(rng.choices("abcdefgh", k=rng.choice([3, 4, 4, 5]))) + tail for _ in range(300)))

    def near(a, b):
        a, b = sorted((a, b), key=len)
        at = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
        return len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]

    found = line_edit_join.dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")).collect()
    kept = {n for n, line in enumerate(lines) if not any(near(line, other) for other in lines[:n])}
    assert 20 < len(kept) < len(lines) - 20
    assert {r.doc_id for r in found if r.text} == kept


def test_contamination_equals_brute_force(spark):
    rng = random.Random(1)
    items = [(n, [rng.choice("abc") for _ in range(rng.choice([0, 2, 12, 13, 30]))]) for n in range(12)]
    docs = [(n, [rng.choice("abc") for _ in range(rng.choice([0, 10, 60]))] + items[n % 12][1]) for n in range(60)]
    frame = lambda rows, name: spark.createDataFrame([(n, " ".join(w).upper()) for n, w in rows], f"{name} int, text string")
    for size in (10_000, 40):  # one automaton, then several passes
        for row in contamination.find_contamination(frame(docs, "doc_id"), frame(items, "item_id"), size).collect():
            text, hit, ids = docs[row.doc_id][1], set(), set()
            for item_id, w in items:
                n = min(13, len(w))
                windows = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if n else set()
                for a in range(len(text) - n + 1):
                    if tuple(text[a:a + n]) in windows:
                        hit |= set(range(a, a + n))
                        ids.add(item_id)
            assert (row.n_words, row.n_hit, row.n_items) == (len(text), len(hit), len(ids))
            assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(text))


def test_packing_loses_nothing(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé𝒳 \n", k=rng.choice([0, 3, 50, 400]))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    parts = {n: {} for n in range(200)}
    for row in packing.pack(docs, lengths=(64, 128, 256), buffer=3000).collect():
        assert row.length in (64, 128, 256) and row.used == len(row.text.encode()) <= row.length
        assert row.length == 64 or row.used > row.length // 2
        at = 0
        for part in row.parts:
            parts[part.doc_id][part.start] = row.text[at:at + part.end - part.start]
            at += part.end - part.start
    assert ["".join(v for _, v in sorted(parts[n].items())) for n in range(200)] == texts


def test_page_text_follows_the_host(spark):
    page = """<html><body><nav><a href=x>menu</a></nav><div class="cookie-notice">We use</div><main><h1>Title</h1>
    <div class="post-{n}"><p>One &amp; two<br>  three</p><div class=ad>buy</div><p>Four<form>mail <input></form></div>
    <section class="comments"><p>nice {n}</p></section></main><aside>side</aside><footer>end</footer></body></html>"""
    rows = [(n, "https://a.example/x", page.replace("{n}", str(n))) for n in range(5)]
    rows += [(8, None, None), (9, "https://a.example/y", "<p>only text"), (10, "odd", "")]
    found = {r.page_id: r.text for r in html_paths.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {**{n: "Title\nOne & two three\nFour" for n in range(5)}, 8: "", 9: "only text", 10: ""}


def test_page_text_keeps_what_stands_beside_the_longest_part(spark):
    """Introductions and endings beside a long container, list, table or section, and a page unlike the others of its host."""
    long = " ".join(["long"] * 100)
    parts = [f"<div class=body><p>{long}</div>", f"<ul><li>{long}</ul>", f"<table><tr><td>{long}</table>",
             f"<section><p>{long}</section><section><p>more</section>"]
    menu = "<div class=top><a href=x>first page</a> <a href=y>second page</a></div>"
    rows, expected = [], {}
    for outer in ("article", "div"):
        for part in parts:
            n = len(rows)
            rows.append((n, f"https://{n}.example/", f"<body>{menu}<{outer}><p>intro</p>{part}<p>end</p></{outer}></body>"))
            expected[n] = "\n".join(["intro", long, *["more"] * ("more" in part), "end"])
    same = f"<body>{menu}<article><p>{long}</article></body>"
    rows += [(n, "https://host.example/", same) for n in (20, 21, 22)]
    rows.append((23, "https://host.example/", f"<body>{menu}<article><p>{long}</article><div><p>{long} other</div></body>"))
    expected |= {20: long, 21: long, 22: long, 23: f"{long}\n{long} other"}
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in html_paths.extract_text(pages).collect()} == expected


def test_classifiers_on_held_out_documents(spark, tables):
    docs, labels = tables("documents"), tables("labels")
    for found, label, least in ((neighbour_quality.score_quality(docs, labels), "quality", 0.95),
                                (toxic_segments.score_toxicity(docs, labels), "toxic", 0.9)):
        held = found.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
        assert held.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_maximal_segments_and_line_labels_equal_brute_force():
    def split(v, a, b):
        best = max(((sum(v[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        return split(v, a, best[2]) + [(best[2], best[3] - 1)] + split(v, best[3], b) if best[0] > 0 else []

    rng = random.Random(7)
    for _ in range(500):
        v = [rng.uniform(-2, 2) for _ in range(rng.randint(0, 9))]
        assert [(a, b) for a, b, _ in toxic_segments.maximal_segments(v)] == split(v, 0, len(v))
        model = line_crf.Model(np.random.default_rng(len(v)).normal(size=(line_crf.FEATURES, 2)), np.array([[1.0, -1], [-0.5, 2]]))
        lines = [rng.choice([b"A b.", b"x | y", b"###", b"long " * 20]) for _ in v]
        score = line_crf.line_features(lines) @ model.weights
        total = lambda y: sum(score[n, k] for n, k in enumerate(y)) + sum(model.follow[a, b] for a, b in zip(y, y[1:]))
        assert abs(total(model.decode(lines)) - max(map(total, itertools.product((0, 1), repeat=len(v))))) < 1e-6


def test_lists_hold_at_fetch_time(spark):
    entries = spark.createDataFrame(
        [("bad.example", "spam", True, "2025-01-10"), ("bad.example", "spam", False, "2025-02-10"), ("bad.example", "spam", True, "2025-03-10"),
         ("ok.example/shop", "ads", True, "2025-01-01"), (None, "spam", True, "2025-01-01")],
        "value string, category string, listed boolean, dated string").withColumn("dated", F.col("dated").cast("timestamp_ntz"))
    rows = [(1, "http://www.Bad.example/a?b", "2025-01-09", []), (2, "http://www.bad.example/a", "2025-01-10", ["spam"]),
            (3, "https://bad.example", "2025-02-10", []), (4, "https://bad.example", "2025-06-01", ["spam"]),
            (5, "http://ok.example/shop/x", "2025-06-01", ["ads"]), (6, "http://ok.example/shops", "2025-06-01", []),
            (7, None, "2025-06-01", []), (8, "http://notbad.example/", None, []), (2, "http://www.bad.example/a", "2025-01-10", ["spam"])]
    captures = spark.createDataFrame([r[:3] for r in rows], "page_id int, url string, fetched_at string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    found = sorted((r.page_id, r.categories) for r in url_lists.check_captures(captures, entries).collect())
    assert found == sorted((r[0], r[3]) for r in rows)


def test_lists_change_within_a_day(spark):
    stamped = lambda rows, columns, name: spark.createDataFrame(rows, columns).withColumn(name, F.col(name).cast("timestamp_ntz"))
    entries = stamped([("a.example", "spam", on, f"2025-01-10 {at}") for on, at in (
        (True, "09:00"), (True, "10:00"), (False, "12:00"), (False, "13:00"), (True, "18:00"), (False, "18:00"), (True, "20:00"))],
        "value string, category string, listed boolean, dated string", "dated")
    expected = {"08:59": False, "09:00": True, "11:59": True, "12:00": False, "18:00": False, "19:59": False, "20:00": True}
    captures = stamped([(n, "http://a.example/", f"2025-01-10 {at}") for n, at in enumerate(expected)],
                       "page_id int, url string, fetched_at string", "fetched_at")
    assert {r.page_id: r.listed for r in url_lists.check_captures(captures, entries).collect()} == dict(enumerate(expected.values()))
    assert [len(r.periods) for r in url_lists.listed_periods(entries).collect()] == [2]


def test_other_columns_keep_their_values_whatever_their_names(spark, tables):
    names = ["_runs", "_words", "_found", "_text", "_text_hash", "_removed", "_id", "_hash", "rest", "row", "id", "hash", "_contaminated"]
    rng = random.Random(2)
    rows = [(n, " ".join(words(rng, 30)), *[f"{n}{c}" for c in names]) for n in range(4)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, " + ", ".join(f"`{c}` string" for c in names))
    for apply in (lambda d: contamination.drop_contaminated(d, tables("benchmark")), line_edit_join.without_repeated_lines, order_minhash.keep_one):
        out = apply(docs)
        assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == rows


def test_short_lines_go_where_they_repeat_exactly(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\nOf."), (2, "One.\nAll rights reserved.\nOf.")], "doc_id int, text string")
    assert {r.doc_id: r.text for r in line_edit_join.dedup_lines(docs).collect()} == {1: "All rights reserved.\nOf.", 2: "One.\nOf."}


def test_listed_paths_keep_their_case_and_may_end_in_a_slash(spark):
    captures = spark.sql("select id as page_id, url, timestamp_ntz'2025-01-02' as fetched_at from values "
                         "(1, 'https://OK.example/shop/x'), (2, 'https://ok.example/secret'), (3, 'https://ok.example/Secret?a') as t(id, url)")
    entries = spark.sql("select value, 'c' as category, true as listed, timestamp_ntz'2025-01-01' as dated from values "
                        "('ok.example/shop/'), ('OK.example/Secret') as t(value)")
    assert {r.page_id: r.listed for r in url_lists.check_captures(captures, entries).collect()} == {1: True, 2: False, 3: True}
