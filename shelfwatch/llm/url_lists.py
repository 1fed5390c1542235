"""Checks captured URLs against lists as they stood when each page was fetched.

A list is a log of dated entries: a domain or the beginning of a URL is added
to or taken off a category.  The entries of each value become validity
intervals, and each capture looks up its host, the domains above it and the
beginnings of its path, and keeps what was listed at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _address(host, path) -> F.Column:
    """A host in lower case and the parts of a path as written, without empty ones, joined by slashes."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.array_join(F.concat(F.array(F.lower(host)), parts), "/")


def listed_value(value) -> F.Column:
    """A listed domain or URL beginning in the form that captures are looked up by."""
    return _address(F.regexp_extract(value, "^([^/:]*)", 1), F.regexp_extract(value, "^[^/]*/(.*)$", 1))


def listed_periods(entries: DataFrame) -> DataFrame:
    """(value, periods) of each listed domain or URL beginning.

    ``periods`` holds (category, since, until), until exclusive and null while
    still listed, both to the instant.  Entries that repeat what already holds
    start no new period; at equal times taking off wins.  Entries without a
    value, category or date are ignored.  Hosts are compared without regard to
    case, paths as written; a slash at the end doesn't count.
    """
    states = (entries.where(F.col("value").isNotNull() & F.col("category").isNotNull() & F.col("dated").isNotNull())
              .groupBy(listed_value(F.col("value")).alias("value"), "category", F.col("dated").alias("since"))
              .agg(F.min(F.coalesce("listed", F.lit(False))).alias("on")))
    each = Window.partitionBy("value", "category").orderBy("since")
    changes = states.withColumn("was", F.lag("on", 1, False).over(each)).where(F.col("on") != F.col("was"))
    periods = changes.withColumn("until", F.lead("since").over(each)).where("on")
    return periods.groupBy("value").agg(F.collect_list(F.struct("category", "since", "until")).alias("periods"))


def lookup_values(url) -> F.Column:
    """The host, its parent domains of two labels or more, and the URL's beginnings at each slash."""
    address = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.lower(F.regexp_extract(address, "^([^/:]*)", 1))
    path = F.filter(F.split(F.regexp_extract(address, "^[^/]*/(.*)$", 1), "/"), lambda part: part != "")
    labels = F.split(host, r"\.")
    last = F.greatest(F.size(labels) - 1, F.lit(1))
    domains = F.transform(F.sequence(F.lit(1), last), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    paths = F.when(F.size(path) > 0, F.transform(
        F.sequence(F.lit(1), F.size(path)), lambda n: F.concat_ws("/", host, F.array_join(F.slice(path, F.lit(1), n), "/"))))
    return F.when(host != "", F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row for each capture: the categories that listed it when it was fetched.

    ``captures`` has page_id, url and fetched_at; ``entries`` has value,
    category, listed and dated.  Captures without a URL, host or fetch time are
    listed nowhere.  Repeated captures give repeated rows, and other columns are
    left out, so their names can't clash.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    asked = captures.select("url", "fetched_at").distinct()
    found = (asked.select("url", "fetched_at", F.explode(lookup_values(F.col("url"))).alias("value")).join(listed_periods(entries), "value")
             .select("url", "fetched_at", "value", F.explode(F.filter("periods", lambda p: (p.since <= F.col("fetched_at")) & (
                 p.until.isNull() | (p.until > F.col("fetched_at"))))).alias("period")))
    hits = found.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).agg(
        F.array_sort(F.collect_set("period.category")).alias("categories"), F.array_sort(F.collect_set("value")).alias("matched"))
    joined = captures.join(hits, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
    none = F.array().cast("array<string>")
    return joined.select("page_id", "url", "fetched_at", F.col("categories").isNotNull().alias("listed"),
                         F.coalesce("categories", none).alias("categories"), F.coalesce("matched", none).alias("matched"))
