"""Main text of web pages, with a style tree for each site.

The element trees of a site's pages are merged by tag and class. A branch whose
layout and text hardly change from page to page is a template, not content: its
entropy over the pages is low next to that of the whole page, and it is removed.
Branches that name their purpose (menus, forms, adverts, ...) go on any site, and
so do lists of links outside the article. A class, id or role is a hint only: a
branch with an article or most of the page's text in it stays, whatever its name.
Reader comments are the exception; most of the text may well be theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import add_columns, written

#: Branches below this share of the page's own importance are removed.
LOW_IMPORTANCE = 0.2
#: Pages that have to show a branch before its entropy says anything.
MIN_PAGES = 8
#: A branch outside the article with so many links, and so much of its text in them, is a menu.
LINKS, LINK_SHARE = 3, 0.8
#: Branches of templates that may be sent to every task; more meet the pages in a shuffle.
MAX_TEMPLATES = 1_000_000
#: A site with more than one in so many of all pages is joined to its templates in parts of about that size.
SITE_PARTS = 1000

NEVER_TEXT = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "audio", "video"}
NOT_ARTICLE = {"nav", "menu", "aside", "footer", "form", "button", "select", "textarea", "dialog", "header"}
#: Classes, ids and roles that tell what a branch is for.
NOT_ARTICLE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notification", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
    "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: These tell it, too, as the first or last part of a longer name, such as site-nav.
NAME_PARTS = {"advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer", "gdpr", "menu", "modal",
              "nav", "navbar", "navigation", "newsletter", "popup", "sidebar"}
#: And these as any part.
COMMENTS = {"comment", "comments", "disqus"}
#: Headers and footers inside an article hold its title and notes.
ARTICLE_PARTS = {"header", "footer"}
ARTICLE = {"article", "main"}
#: The id of a heading is the target of links to it and says nothing of its purpose.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr", "img"}
#: These part words but do not end a block.
SPACES = {"br", "td", "th"}
#: A paragraph does not reach beyond these.
PARAGRAPH_ENDS = {"button", "table", *ARTICLE}
#: A start tag ends an open element of its row, unless one of the last column lies between.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
            "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "option": ({"option"}, {"select"})}


@lru_cache(10_000)
def purposes(names: str) -> tuple[frozenset[str], bool]:
    """What classes, ids and roles say of a branch other than being the article, and whether it holds reader comments."""
    found, comments = set(), False
    for name in names.lower().split():
        parts = re.split("[-_]+", name.strip("-_"))
        found |= {name} & NOT_ARTICLE_NAMES | {parts[0], parts[-1]} & NAME_PARTS
        comments |= not COMMENTS.isdisjoint(parts)
    return frozenset(found), comments


class Named:
    """A branch whose class, id or role tells a purpose other than the article."""

    __slots__ = ("around", "comments", "in_article", "chars", "has_article", "stays")

    def __init__(self, around: Named | None, comments: bool, in_article: bool):
        self.around, self.comments, self.in_article = around, comments, in_article
        self.chars, self.has_article, self.stays = 0, False, True


class Branch:
    """All elements of a page that are reached by the same tags and classes."""

    __slots__ = ("number", "around", "inner", "layout", "texts", "parts", "chars", "link_chars", "links", "inside", "menu", "at", "last")

    def __init__(self, number: int, around: Branch | None):
        self.number, self.around = number, around
        self.inner: dict[str, Branch] = {}
        self.layout: list[tuple[str, Named | None]] = []
        self.texts: list[str] = []
        self.parts: list[bytes] = []
        self.chars = self.link_chars = self.links = self.at = self.last = 0
        self.inside = self.menu = False


class Element:
    __slots__ = ("tag", "branch", "kept", "inside", "named", "linked", "paragraph")

    def __init__(self, tag: str, branch: Branch, kept: bool, inside: bool, named: Named | None, linked: bool, paragraph: bool):
        self.tag, self.branch, self.kept, self.inside, self.named, self.linked, self.paragraph = tag, branch, kept, inside, named, linked, paragraph


class PageReader(HTMLParser):
    """Text blocks of one page, each with the branch that it lies in. Time and
    memory grow with the page alone, however deep its elements lie."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Branch(0, None)
        self.open = [Element("", self.page, True, False, None, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.chars = 0
        self.words: list[tuple[str, Named | None]] = []
        self.blocks: list[tuple[Branch, list[tuple[str, Named | None]], bool]] = []
        self.named: list[Named] = []

    def end_block(self) -> None:
        if self.words:
            top = self.open[-1]
            self.blocks.append((top.branch, self.words, top.inside))
            self.words = []

    def close_to(self, place: int) -> None:
        closed = self.open[place:]
        if any(e.tag not in INLINE for e in closed):
            self.end_block()
        self.open_tags.subtract([e.tag for e in closed])
        del self.open[place:]

    def close_before(self, tag: str) -> None:
        """Close what the start of ``tag`` ends."""
        if tag in ENDED_BY:
            ended, barrier = ENDED_BY[tag]
            if not any(self.open_tags[t] > 0 for t in ended):
                return
        elif self.open[-1].paragraph:
            ended, barrier = {"p"}, PARAGRAPH_ENDS
        else:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in barrier:
                return
            if self.open[place].tag in ended:
                self.close_to(place)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in SPACES and self.open[-1].kept:
            self.words.append((" " if tag in SPACES else "", self.open[-1].named))
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        inline = tag in INLINE
        if not inline:
            self.close_before(tag)
            if tag not in SPACES:
                self.end_block()
        top = self.open[-1]
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")} if attrs else {}
        says = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        purpose, comments = purposes(" ".join([given.get(k, "") for k in says])) if given and tag not in ("html", "body") else ((), False)
        if tag in ARTICLE:
            purpose = ()
        elif top.inside and purpose:
            purpose = purpose - ARTICLE_PARTS
        kept = top.kept and tag not in NEVER_TEXT and "hidden" not in given and (tag not in NOT_ARTICLE or top.inside and tag in ARTICLE_PARTS)
        article = tag in ARTICLE and not comments
        named = top.named
        if kept and article and named:
            named.has_article = True
        if kept and (purpose or comments):
            named = Named(named, comments, top.inside)
            self.named.append(named)
        branch = top.branch
        if kept and not inline:
            name = ".".join([tag, *given.get("class", "").split()])
            branch.layout.append((name, named))
            inner = branch.inner.get(name)
            if inner is None:
                inner = branch.inner[name] = Branch(number(name, branch.number), branch)
            branch = inner
            branch.inside |= top.inside or article
        if kept and tag == "a":
            branch.links += 1
        self.open_tags[tag] += 1
        self.open.append(Element(tag, branch, kept, top.inside or article, named, top.linked or tag == "a",
                                 tag == "p" or top.paragraph and tag not in PARAGRAPH_ENDS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] > 0:
            place = len(self.open) - 1
            while self.open[place].tag != tag:
                place -= 1
            self.close_to(place)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.kept:
            self.words.append((data, top.named))
            chars = len(data.strip())
            self.chars += chars
            top.branch.chars += chars
            top.branch.link_chars += chars * top.linked
            if top.named:
                top.named.chars += chars

    def judge_names(self) -> None:
        """A named branch stays if it holds an article or most of the page's text.
        One with comments stays only around an article, or as all that the page has."""
        for branch in reversed(self.named):
            if branch.around:
                branch.around.chars += branch.chars
                branch.around.has_article |= branch.has_article
        for branch in self.named:
            article = branch.has_article and not (branch.comments and branch.in_article)
            stays = article or (branch.chars == self.chars if branch.comments else 2 * branch.chars > self.chars)
            branch.stays = stays and (branch.around is None or branch.around.stays)

    def in_order(self) -> list[Branch]:
        """All branches, each followed by those inside it, with their menus marked."""
        order, waiting = [], [self.page]
        while waiting:
            branch = waiting.pop()
            branch.at = branch.last = len(order)
            order.append(branch)
            waiting.extend(reversed(branch.inner.values()))
        for branch in reversed(order[1:]):
            around = branch.around
            around.last = max(around.last, branch.last)
            around.chars, around.link_chars, around.links = around.chars + branch.chars, around.link_chars + branch.link_chars, around.links + branch.links
        for branch in order[1:]:
            listed = branch.links >= LINKS and branch.link_chars >= LINK_SHARE * branch.chars and 2 * branch.chars <= self.chars
            branch.menu = not branch.inside and (branch.around.menu or listed)
        return order

    def result(self) -> dict:
        """``blocks`` (place of the branch, text, inside an article) and ``branches``
        (number, digests of layout and text, place of the last branch inside). The
        whole page is branch 0, and a branch without text has no digest of it."""
        self.end_block()
        self.judge_names()
        order = self.in_order()
        blocks = []
        for branch, words, inside in self.blocks:
            text = " ".join("".join([w for w, named in words if named is None or named.stays]).split())
            if text and not branch.menu:
                branch.texts.append(text)
                blocks.append({"at": branch.at, "text": text, "inside": inside})
        branches = []
        for branch in reversed(order):
            content = None
            if branch.texts or branch.parts:
                digest = xxhash.xxh64_digest("\n".join(branch.texts).encode("utf-8", "replace") + b"".join(branch.parts))
                content = int.from_bytes(digest, signed=True)
                if branch.around:
                    branch.around.parts.append(digest)
            layout = number(" ".join([name for name, named in branch.layout if named is None or named.stays]))
            branches.append({"branch": branch.number, "layout": layout, "content": content, "last": branch.last})
        return {"blocks": blocks, "branches": branches[::-1]}


def number(text: str, around: int = 0) -> int:
    """64-bit number of a text, or of a branch by its name and the branch around it."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), around & (1 << 64) - 1) - (1 << 63)


def read_page(html: str | None) -> dict:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.result()


LONG = T.LongType()
BLOCK = T.StructType().add("at", T.IntegerType()).add("text", T.StringType()).add("inside", T.BooleanType())
BRANCH = T.StructType().add("branch", LONG).add("layout", LONG).add("content", LONG).add("last", T.IntegerType())
PAGE = [T.StructField("blocks", T.ArrayType(BLOCK)), T.StructField("branches", T.ArrayType(BRANCH))]


def branch_importance(pages: DataFrame) -> DataFrame:
    """``site``, ``branch``, ``n_pages`` and ``importance``: the mean entropy of
    layout and text over the site's pages that show the branch. Pages with the
    same whole text are copies and count as one page."""
    whole = F.col("branches")[0]["content"]
    distinct = pages.groupBy("site", whole.alias("whole")).agg(F.min("branches").alias("branches"))
    shown = distinct.select("site", F.explode("branches").alias("b")).select("site", "b.*").filter("content is not null")
    parts = shown.select("site", "branch", F.explode(F.array(
        F.struct(F.lit("layout").alias("kind"), F.col("layout").alias("value")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")))).alias("p")).select("site", "branch", "p.*")
    counted = parts.groupBy("site", "branch", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    spread = counted.groupBy("site", "branch", "kind").agg(F.sum("n").alias("n_pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    each = F.when(F.col("n_pages") > 1, 1 - F.col("s") / F.col("n_pages") / F.log("n_pages")).otherwise(1.0)
    return spread.groupBy("site", "branch").agg(F.max("n_pages").alias("n_pages"), F.avg(each).alias("importance"))


def large_sites(pages: DataFrame) -> DataFrame:
    """``site`` and its number of ``parts``, for fewer than ``SITE_PARTS`` sites at any size of ``pages``."""
    share = F.col("n") * SITE_PARTS / F.lit(max(1, pages.count()))
    return pages.groupBy("site").agg(F.count(F.lit(1)).alias("n")).filter(share > 1).select("site", F.ceil(share).alias("parts"))


def join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the ``templates`` of their sites, and the ``part`` of the
    site that a page was joined in: no task gets all pages of a large site."""
    large, parts = F.broadcast(large_sites(pages)), F.coalesce("parts", F.lit(1))
    dealt = pages.join(large, "site", "left").withColumn("part", F.monotonically_increasing_id() % parts).drop("parts")
    repeated = templates.join(large, "site", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return dealt.join(repeated, ["site", "part"], "left")


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the ``templates`` of their sites, by a shuffle only if there are too many to send them to the pages."""
    templates = written(templates, "templates")
    if (templates.agg(F.sum(F.size("templates"))).first()[0] or 0) <= MAX_TEMPLATES:
        return pages.join(F.broadcast(templates), "site", "left")
    return join_templates(pages, templates)


def add_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` without ``html`` and with ``text``: blocks of the article in
    page order, parted by an empty line.

    A page whose article is marked as such gives only what lies in it. NULL and
    empty pages, and pages without an article, have an empty text. Pages without
    a host have no site to compare with and lose only what the page itself tells
    apart. The same holds for sites with fewer than ``MIN_PAGES`` different pages:
    slogans without a telling tag, class, id or role stay in their texts.
    """
    arrow = [pa.list_(pa.struct([("at", pa.int32()), ("text", pa.string()), ("inside", pa.bool_())])),
             pa.list_(pa.struct([("branch", pa.int64()), ("layout", pa.int64()), ("content", pa.int64()), ("last", pa.int32())]))]

    def compute(rows: pa.Array) -> list[pa.Array]:
        read = [read_page(r.as_py()) for r in rows]
        return [pa.array([r[f.name] for r in read], kind) for f, kind in zip(PAGE, arrow)]

    columns = [c for c in pages.columns if c not in (html, "text")]
    site = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = written(add_columns(pages.select(F.struct(F.lit(0).alias("__"), *columns).alias("page"), site.alias("site"), html), html, PAGE, compute).drop(html), "pages")
    importance = branch_importance(read.filter("site <> ''"))
    whole = importance.filter("branch = 0").select("site", F.col("importance").alias("page_importance"))
    templates = (importance.filter(F.col("n_pages") >= MIN_PAGES).join(whole, "site")
                 .filter(F.col("importance") < LOW_IMPORTANCE * F.col("page_importance"))
                 .groupBy("site").agg(F.collect_set("branch").alias("templates")))
    places = F.transform("branches", lambda b, at: F.struct(at.alias("at"), b["last"].alias("last"), F.array_contains("templates", b["branch"]).alias("gone")))
    content = F.filter("blocks", lambda b: ~F.exists("gone", lambda g: b["at"].between(g["at"], g["last"])))
    article = F.filter("content", lambda b: b["inside"])
    chosen = F.when(F.size(article) > 0, article).otherwise(F.col("content"))
    return (with_templates(read, templates)
            .withColumn("gone", F.when(F.col("templates").isNull(), F.array()).otherwise(F.filter(places, lambda p: p["gone"]))).withColumn("content", content)
            .select(*[F.col("page")[c].alias(c) for c in columns], F.array_join(F.transform(chosen, lambda b: b["text"]), "\n\n").alias("text")))
