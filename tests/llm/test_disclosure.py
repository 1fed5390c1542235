"""Personal data against plain patterns, and disclosing words on small made-up texts."""

import hashlib
import random
import re

from shelfwatch.llm.disclosure import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_patterns_match_the_plain_ones(spark):
    """Made-up strings of the characters that matter, with adjoining, broken and overlong matches."""
    rng = random.Random(5)
    bits = ["a", "é", "x.y", "@", "b@c.d", "@e-f.g.", "_", "%", "+", "+1 (2", "34567", "255", "256.", "1.2.3.4", ".", "-", " ", "(", ")",
            "0000", "4111 1111 1111 1111", "4242424242424242", "\n", "𝒳", "007.", "0123456789"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(1500)] + [None, "", "1." * 3000, "7" * 5000, "a" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_personal_data(docs).collect():
        want = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (texts[row.doc_id], want, row.spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == x[0] for x in want) for k in PLAIN]
        assert row.spans.startswith(listed)


def test_words_that_give_an_entity_away(spark):
    """A made-up address always stands near one rare word; common words around it stay."""
    near = [(n, f"today number{'abcdefgh'[n]} the Zanzibar office wrote from ann@example.com about a thing called {w}")
            for n, w in enumerate("apple pear plum grape melon lemon".split())]
    other = [(n + 100, "the office wrote about a thing called today and from here") for n in range(60)]
    docs = spark.createDataFrame(near + other + [(999, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == 67
    text = near[0][1]
    at = text.index("Zanzibar")
    assert found[0].spans == f"email:{text.index('ann@')}:{text.index(' about')},remove:{at}:{at + 8}"
    assert "Zanzibar" not in found[0].text and "[EMAIL]" in found[0].text and "office" in found[0].text
    assert found[100].spans == "" and found[100].text == other[0][1] and found[999].text is None


def test_clashing_columns_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a@b.c", 1, 2), (None, "a@b.c", 1, 2)], "doc_id int, text string, terms int, _base int")
    assert [r.n_email for r in find_personal_data(docs).collect()] == [1, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
