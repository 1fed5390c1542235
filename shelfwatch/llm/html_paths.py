"""Main text of web pages, with each host's pages voting on where it stands.

Pages of one host mostly share a template.  Each page scores its containers by
the text they hold outside links, and names the innermost one that holds nearly
all of it by its generalised path: tags and classes without numbers.  Spark
counts the votes of each host, and every page is then read again at its host's
winning path.  The path tells where the article is, not where it ends: text
beside it in the same ``article`` or ``main`` element belongs to it, and on
pages without such an element, or with more text than there, all but menus.
"""

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: An inner container is chosen while it holds this share of the outer one's text.
NEARLY_ALL = 0.8

#: Elements whose content isn't page text, or that never belong to an article.
UNREAD = frozenset("script style noscript template iframe svg object title head textarea select option button".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that name things beside the article.
ASIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments complementary
    consent contentinfo cookie cookies disclaimer discussion disqus feedback footer form gdpr login menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets
    """.split())
#: Elements that start and end a block of text but hold no others of interest.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th address summary hr".split())
CONTAINERS = frozenset("""html body main article section div header hgroup figure details table thead tbody tfoot tr ul ol dl
    fieldset center""".split()) | ASIDE
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+(?![a-z])")
_NUMBERS = re.compile(r"\d+")


def step_name(tag: str, attributes: dict) -> str:
    """The tag and its first classes, without numbers, so that like containers share a name."""
    classes = sorted({_NUMBERS.sub("", c) for c in (attributes.get("class") or "").split()} - {""})
    return ".".join([tag, *classes[:3]])


def is_aside(tag: str, attributes: dict, in_article: bool) -> bool:
    """Whether an element holds something beside the article: menus, adverts, comments, notices."""
    if tag in ASIDE or tag == "header" and not in_article or "hidden" in attributes:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    named = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
    return any(w.lower() in ASIDE_WORDS for w in _WORDS.findall(named)) or bool(
        not in_article and re.search(r"\b(?:header|masthead)\b", named))


class Page(HTMLParser):
    """Splits a page into blocks of text, each with the path of its container."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, int, str]] = []  # container path, text, characters in links, tag
        self.open: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, whether beside the article
        self.text: list[str] = []
        self.unread: str | None = None
        self.linked = self.in_link = 0
        self.leaf = ""
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1][2]:
            self.blocks.append((self.open[-1][1], text, self.linked, self.leaf))
        self.text, self.linked, self.leaf = [], 0, ""

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unread:
            return
        if tag == "br":
            self.text.append(" ")
        elif tag in UNREAD:
            self.unread = tag if tag != "head" else None
        elif tag == "a":
            self.in_link = 1
        elif tag in LEAVES or tag in CONTAINERS or any(k in ("class", "id", "role") for k, _ in attrs) and tag not in VOID:
            attributes = dict(attrs)
            _, path, aside = self.open[-1]
            if aside or is_aside(tag, attributes, "article" in path or "main" in path):
                if tag not in VOID:
                    self.end_block()
                    self.open.append((tag, path, True))
            elif tag in CONTAINERS:
                self.end_block()
                self.open.append((tag, f"{path}>{step_name(tag, attributes)}", False))
            elif tag in LEAVES:
                self.end_block()
        if tag in LEAVES:
            self.leaf, self.in_link = tag, 0

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID or tag in LEAVES:
            self.handle_starttag(tag, attrs)
        elif tag not in UNREAD:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            self.unread = None if tag == self.unread else self.unread
            return
        if tag == "a":
            self.in_link = 0
        opened = next((n for n in range(len(self.open) - 1, 0, -1) if self.open[n][0] == tag), 0)
        if tag in LEAVES or opened:
            self.end_block()
        if opened:
            del self.open[opened:]

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)
            self.linked += self.in_link * len(data)


def under(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + ">")


def best_path(blocks: list) -> tuple[str, int]:
    """The innermost container that holds nearly all text outside links, and how much it holds."""
    held, inner = defaultdict(int), defaultdict(set)
    for path, text, linked, _ in blocks:
        size = max(0, len(text) - 2 * linked)
        while path:
            held[path] += size
            outer = path.rpartition(">")[0]
            inner[outer].add(path)
            path = outer
        held[""] += size
    at = ""
    while inner[at]:
        most = max(sorted(inner[at]), key=held.__getitem__)
        if held[most] < NEARLY_ALL * held[at] or not held[most]:
            break
        at = most
    return at, held[at]


def article_blocks(blocks: list, path: str, beside: bool = False) -> list:
    """The blocks of the article that the container at ``path`` is a part of.

    That is all of the outermost ``article`` or ``main`` around it.  Without
    one, or with ``beside``, every block elsewhere that isn't mostly links is added.
    A main heading always belongs to the article.
    """
    steps = path.split(">")
    outer = next((n for n, step in enumerate(steps) if step.partition(".")[0] in ("article", "main")), None)
    if outer is not None:
        path = ">".join(steps[:outer + 1])
    beside = beside or outer is None
    return [b for b in blocks if under(b[0], path) or b[3] == "h1" or beside and 2 * b[2] < len(b[1])]


def text_at(blocks: list, path: str | None) -> str:
    """The article around ``path``, with the text beside it where the page's own best path gives more.

    A page without ``path`` is read at its own best path.
    """
    held = lambda found: sum(max(0, len(text) - 2 * linked) for _, text, linked, _ in found)
    found = article_blocks(blocks, best_path(blocks)[0])
    if path is not None and any(under(b[0], path) for b in blocks):
        shared = article_blocks(blocks, path)
        found = shared if held(shared) >= held(found) else article_blocks(blocks, path, beside=True)
    return "\n".join(text for _, text, _, _ in found)


_VOTE = T.StructType([T.StructField("path", T.StringType()), T.StructField("held", T.LongType())])


@F.pandas_udf(_VOTE)
def _vote(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_path(Page(html).blocks) for html in pages], columns=["path", "held"])


@F.pandas_udf(T.StringType())
def _read(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([text_at(Page(html).blocks, path) for html, path in zip(pages, paths)], dtype=object)


def host_of(url) -> F.Column:
    """Host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host: most votes, then most text, then the last by name."""
    votes = pages.select(host_of(F.col("url")).alias("host"), _vote("html").alias("vote")).where(F.col("vote.held") > 0)
    counted = votes.groupBy("host", "vote.path").agg(F.count("*").alias("votes"), F.sum("vote.held").alias("held"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "held", "path")).alias("best")).select("host", "best.path")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row for each page: its main text, one line for each block.

    Null, empty and textless pages give an empty text.  Pages without a host
    vote together.  Repeated rows are read each on its own, and other columns
    of ``pages`` are left out, so their names can't clash.
    """
    pages = pages.select("page_id", "url", "html")
    paths = host_paths(pages).withColumnRenamed("host", "_host")
    found = pages.join(paths, host_of(F.col("url")) == F.col("_host"), "left")
    read = found.select("page_id", "url", _read("html", "path").alias("text"), "path")
    return read.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")
