"""Main text of web pages, by deducing the template that pages of one host share.

The template's tokens are elements, told apart by their path of tag names, classes and roles, and
blocks of text at their path.  Over all pages of a host, each token has an occurrence vector: how
often it appears on every page.  Tokens with equal vectors form an equivalence class.  A class
belongs to the template if most pages of the host have it, or if it ties text to an element that
only one kind of page has.  Elements nest, and so do their classes; what they leave open are the
slots.  Everything inside the article is extracted, except for boilerplate such as forms, notices and
comments, which their tags and names tell.  Where a page has no article, all slots that are not
menus, footers or other boilerplate are; text of the template itself is left out there.

A vector is only ever held as a hash of its pages per host, token and count, so a host of any size
is counted like any other, without its pages meeting in one task.

Defined cases: null or empty html gives an empty text.  Pages without tags and further copies of a
page don't count towards the template.  Hosts of one or two pages have no template text; pages
without a url share the host "".  A page that holds nothing but template text keeps it.  Tags cut
off at the end of a page are closed there.  A form is kept if the article, or all text of the page, is
inside it.  Repeated rows are extracted each; other columns are
passed through.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.llm.storage import stored
from florum.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"(?<![\w-])(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
IDS = re.compile(r"(?<![\w-])id\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav footer aside button select dialog head menu".split())
# Elements whose id may name boilerplate; a heading's id names the section below it.
CONTAINERS = frozenset("div section ul ol dl table".split())
# Words that name boilerplate as the value of a class, role or id.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comments complementary consent contentinfo cookies disqus footer "
    "menubar nav navbar navigation newsletter popup promo related share sharing sidebar social sponsored subscribe".split())
# In compound names such as comment-list or cookie-notice, each part is one of those or of these.
NAME_PARTS = frozenset("comment cookie gdpr menu notice privacy reply signup".split())
LAYOUT_PARTS = frozenset(
    "area bar block bottom box buttons container content form group inner item left links list main outer page panel posts right "
    "section site text thread top widget wrap wrapper".split())

PAGE, ELEMENT, ARTICLE_ELEMENT, TEXT = range(4)  # kinds of tokens
SUPPORT = 0.8             # share of a host's pages that makes a class part of the template
LEAST_PAGES = 3           # pages that must share a text
KIND_PAGES, KIND_SHARE = 20, 0.1  # least number and share of a host's pages that are a kind of their own


class Block(NamedTuple):
    """Text between two tags that aren't inline, its token and the articles around it."""

    text: str
    token: int
    articles: tuple[int, ...]
    boilerplate: bool
    form: bool


def names_boilerplate(names: str) -> bool:
    """Whether one of the names (values of class, role or id) stands for boilerplate."""
    for name in names.split():
        parts = [part for part in re.split("[-_]+", name) if part and not part.isdigit()]
        telling = [part for part in parts if part in BOILERPLATE_NAMES or part in NAME_PARTS]
        if name in BOILERPLATE_NAMES or "-" in name.replace("_", "-") and telling and LAYOUT_PARTS.issuperset(set(parts) - set(telling)):
            return True
    return False


def hashed(token: str) -> int:
    return int.from_bytes(blake2b(token.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def parse(page: str) -> tuple[list[tuple[int, int]], list[Block]]:
    """The elements of a page as (kind, token), and its blocks of text."""
    elements: list[tuple[int, int]] = []
    blocks: list[Block] = []
    parts: list[str] = []
    # Of each open element: name, path, articles around it, whether it is boilerplate, and whether a form's.
    stack: list[tuple[str, str, tuple[int, ...], bool, bool]] = [("", "", (), False, False)]
    hidden = at = 0  # hidden: size of the stack at an inline element that is boilerplate

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, articles, boilerplate, form = stack[-1]
            blocks.append(Block(text, hashed(f"{path}\n{text}"), articles, boilerplate, form))

    for m in TOKEN.finditer(page):
        if m.start() > at and not hidden:
            parts.append(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_block()
        if m["close"]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), len(stack))
            del stack[k:]
        elif name not in VOID:
            if name in ("p", "li"):
                k = len(stack) - 1
                while stack[k][0] in INLINE:
                    k -= 1
                if stack[k][0] == name:
                    del stack[k:]
            parent, path, articles, boilerplate, form = stack[-1]
            names = " ".join(map("".join, NAMED.findall(m["rest"]))).lower() if "=" in m["rest"] else ""
            ids = " ".join(map("".join, IDS.findall(m["rest"]))).lower() if name in CONTAINERS and "=" in m["rest"] else ""
            named = (name in BOILERPLATE or name == "header" and parent in ("", "html", "body")
                     or name not in ("html", "body") and names_boilerplate(f"{names} {ids}"))
            if name in INLINE:
                if named and not hidden:
                    hidden = len(stack) + 1
            else:
                path = f"{path}/{name} {re.sub('[0-9]+', '0', names)}"  # numbers in names differ from page to page
                token = hashed(path)
                boilerplate = boilerplate or named
                main = name in ARTICLE and not boilerplate
                elements.append((ARTICLE_ELEMENT if main else ELEMENT, token))
                form = not main and (form or name == "form")
                if main:
                    articles = (*articles, token)
            stack.append((name, path, articles, boilerplate, form))
        if len(stack) < hidden:
            hidden = 0
    if not hidden:
        parts.append(page[at:])
    end_block()
    return elements, blocks


def extract(page: str, template: set[int]) -> str:
    """The text of the slots that count as content, one block after another."""
    elements, blocks = parse(page)
    inner = any(kind == ARTICLE_ELEMENT and token in template for kind, token in elements)
    found = [b for b in blocks if not b.boilerplate and (not inner or not template.isdisjoint(b.articles))]
    found = [b for b in found if not b.form] or found
    return "\n\n".join(b.text for b in [b for b in found if b.articles or b.token not in template] or found)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))


def templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``template``: the tokens of its articles and of the text that its pages share."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for where, page in zip(batch["host"], batch["html"]):
                elements, blocks = parse(page or "")
                if elements:
                    seen = Counter(elements)
                    seen.update((TEXT, b.token) for b in blocks if not b.boilerplate and not b.articles)
                    rows.append((where, hashed("\n".join(b.text for b in blocks)), [
                        {"kind": kind, "token": token, "n": n} for (kind, token), n in [((PAGE, 0), 1), *seen.items()]]))
            yield pd.DataFrame(rows, columns=["host", "page", "tokens"])

    counted = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).mapInPandas(
        count, "host string, page bigint, tokens array<struct<kind:int,token:bigint,n:int>>")
    tokens = counted.dropDuplicates(["host", "page"]).select("host", "page", F.inline("tokens"))
    # Pages hash to distinct numbers, so their exclusive or stands for the set of pages.
    vectors = stored(tokens.groupBy("host", "kind", "token", "n").agg(
        F.count("*").alias("pages"), F.bit_xor("page").alias("vector")).filter(
        F.col("kind").isin(PAGE, ARTICLE_ELEMENT) | (F.col("pages") >= LEAST_PAGES)), "tag-vectors")

    # Articles come once on a page; those that mostly come in numbers are teasers or comments.
    articles = vectors.filter(F.col("kind") == ARTICLE_ELEMENT).groupBy("host", "token").agg(
        F.sum("pages").alias("on"), F.sum(F.when(F.col("n") == 1, F.col("pages")).otherwise(0)).alias("once")).filter(
        "2 * once > on").select("host", "token")

    total = vectors.filter(F.col("kind") == PAGE).select("host", F.col("pages").alias("total"))
    is_text = F.col("kind") == TEXT
    classes = vectors.filter(is_text | (F.col("kind") == ELEMENT)).groupBy("host", "vector", "pages").agg(
        F.max((F.col("kind") == ELEMENT) & (F.col("n") == 1)).alias("tied"),
        F.collect_list(F.when(is_text, F.col("token"))).alias("texts")).filter(F.size("texts") > 0)
    shared = F.col("pages") >= SUPPORT * F.col("total")
    own_kind = F.col("tied") & (F.col("pages") >= F.greatest(F.lit(KIND_PAGES), KIND_SHARE * F.col("total")))
    texts = classes.join(total, "host").filter(shared | own_kind).select("host", F.explode("texts").alias("token"))
    return articles.union(texts).groupBy("host").agg(F.collect_list("token").alias("template"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the main text, its blocks in page order and separated by an empty line."""
    def run(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, known in columns:
            yield pd.Series([extract(t or "", set(k) if k is not None else set()) for t, k in zip(texts, known)], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c != "text"]
    # As a table of known size, templates are broadcast if they are small, and no page is shuffled.
    known = stored(templates(pages, url_col, html_col), "templates").withColumnsRenamed({"host": "_host", "template": "_template"})
    return pages.withColumn("_host", host(F.col(url_col))).join(known, "_host", "left").select(
        *others, F.pandas_udf(run, "string")(F.col(html_col), F.col("_template")).alias("text"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
