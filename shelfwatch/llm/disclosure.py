"""Personal data, and the words around it that give it away.

Addresses, numbers and phones are found by pattern.  A word discloses such an
entity when seeing it tells which entity stands nearby: their pointwise mutual
information, over all documents, comes close to the entity's own information
content.  Words above one threshold are removed, words above a lower one are
replaced by a general label, in every document that holds the entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.classes import stored

#: Each match is what the plain pattern finds, leftmost first.  The look-behind and the unyielding
#: repeats only keep the search from trying every start inside a long run of characters; \G lets a
#: match begin where the last one ended.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A cheap test that every text with a match passes.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9 -]{14}", "phone": r"\+[0-9]"}
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
_IP = rf"^{_PART}(?:\.{_PART}){{3}}$"

#: Characters on either side of an entity in which words count as near it.
NEARBY = 80
#: Different surroundings in which a word must stand near an entity before anything is concluded.
LEAST_SEEN = 3
#: Share of an entity's information that a word must carry to be removed, or replaced by a label.
REMOVE, GENERALISE = 0.95, 0.8
#: Shorter words disclose nothing by themselves.
LEAST_LETTERS = 4
_TERM = r"[^\p{L}]+"


def _digits(found) -> F.Column:
    return F.regexp_replace(found, "[^0-9]", "")


_VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(_IP),
    "card": lambda found: F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found)),
    "phone": lambda found: F.length(_digits(found)).between(8, 15),
}


def _spans(kind, text, pattern) -> F.Column:
    """Array of (kind, start, end, value) for every match, from the matches and the text between them."""
    found = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda value, before: F.struct(value.alias("value"), F.length(before).alias("before")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(held, one):
        first = held.at + one.before
        last = first + F.length(one.value)
        span = F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind(one.value).alias("kind"),
                        first.alias("start"), last.alias("end"), one.value.alias("value"))
        return F.struct(last.alias("at"), F.concat(held.spans, F.array(span)).alias("spans"))

    return F.aggregate(F.filter(found, lambda one: one.value.isNotNull()), start, add, lambda held: held.spans)


def base_spans(text) -> dict[str, F.Column]:
    """For each kind, the array of its valid matches in ``text``; empty for null."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return {kind: F.when(text.rlike(_HINTS[kind]), F.filter(_spans(kind, text, F.lit(pattern)), lambda s: _VALID[kind](s.value)))
            .otherwise(none) for kind, pattern in KINDS.items()}


def _with_spans(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_base", F.struct(*[spans.alias(kind) for kind, spans in base_spans(F.col("text")).items()]))


def _all(base: str = "_base") -> F.Column:
    return F.concat(*[F.col(f"{base}.{kind}") for kind in KINDS])


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, terms) of documents with words that give their entities away.

    ``terms`` maps each such word, in lower case, to the share of the entity's
    information that it carries.
    """
    held = _with_spans(docs.select("doc_id", "text")).where(F.size(_all()) > 0)
    near = held.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.explode(_all()).alias("span")).select(
        "doc_id", "text_hash", F.lower("span.value").alias("entity"),
        F.lower(F.concat_ws(" ", F.expr(f"substring(text, greatest(1, span.start + 1 - {NEARBY}), least({NEARBY}, span.start))"),
                            F.expr(f"substring(text, span.end + 1, {NEARBY})"))).alias("around"))
    near = stored(near.select("doc_id", "text_hash", "entity", F.xxhash64("around").alias("context"),
                              F.explode(F.array_distinct(F.filter(F.split("around", _TERM), lambda t: F.length(t) >= LEAST_LETTERS))).alias("term"))
                  .distinct(), "near")
    document = F.struct("doc_id", "text_hash")
    pairs = (near.groupBy("entity", "term", "context").agg(F.count_distinct(document).alias("n"))
             .groupBy("entity", "term").agg(F.count("*").alias("seen"), F.sum("n").alias("together")).where(F.col("seen") >= LEAST_SEEN))
    pairs = stored(pairs, "pairs")
    entities = near.groupBy("entity").agg(F.count_distinct(document).alias("n_entity")).join(pairs.select("entity").distinct(), "entity")
    total = F.lit(docs.count())
    # Mutual information over the entity's own: 1 when the word stands nowhere but near the entity.
    share = lambda n: 1 + F.log(F.least(F.lit(1.0), F.col("together") / F.col(n))) / F.log((total + 1) / F.col("n_entity"))
    words = docs.select(F.explode(F.array_distinct(F.filter(F.split(F.lower("text"), _TERM), lambda t: F.length(t) >= LEAST_LETTERS)))
                        .alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    telling = (pairs.join(entities, "entity").join(words, "term").select("entity", "term", share("n_term").alias("share"))
               .where(F.col("share") >= GENERALISE))
    found = near.join(telling, ["entity", "term"]).groupBy("doc_id", "text_hash", "term").agg(F.max("share").alias("share"))
    return found.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("term", "share"))).alias("terms"))


def _replaced(text, spans) -> F.Column:
    """``text`` with a label in place of each span, or nothing for removed words; the earlier of two that overlap wins."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(held, span):
        label = F.when(span.kind == "remove", "").otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]")))
        out = F.concat(held.out, F.substring(text, held.at + 1, span.start - held.at), label)
        return F.when(span.start < held.at, held).otherwise(F.struct(span.end.alias("at"), out.alias("out")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end, s.kind)))
    return F.aggregate(ordered, start, add, lambda held: F.concat(held.out, F.substring(text, held.at + 1, F.length(text))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each document: its personal data, disclosing words and sanitised text.

    ``spans`` lists kind:start:end in code points, end exclusive: the pattern
    kinds in order, then words to generalise and to remove.  Null texts hold
    nothing and stay null.  Repeated rows are handled each on its own, and other
    columns of ``docs`` are left out, so their names can't clash.
    """
    docs = docs.select("doc_id", "text")
    terms = disclosing_terms(docs).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "terms")
    found = _with_spans(docs).join(
        terms, docs["doc_id"].eqNullSafe(terms["_id"]) & (F.xxhash64(docs["text"]) == terms["_hash"]), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(r")(?!\p{L})"))
    kind = lambda value: F.when(F.col("terms")[F.lower(value)] >= REMOVE, "remove").otherwise("generalise")
    added = F.when(F.col("terms").isNotNull(), _spans(kind, F.col("text"), pattern)).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))
    found = found.withColumn("_added", added)
    of_kind = lambda kind: F.filter("_added", lambda s: s.kind == kind)
    added = F.concat(of_kind("generalise"), of_kind("remove"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    every = F.concat(_all(), added)
    return found.select(
        "doc_id", *[F.size(f"_base.{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(_all()), 256).alias("base_sha256"), listed(every).alias("spans"),
        F.when(F.size(every) > 0, _replaced(F.col("text"), every)).otherwise(F.col("text")).alias("text"))
