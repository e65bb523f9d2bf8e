"""Extract the main text of web pages and remove the templates of their sites.

A site repeats its menus, notices and footers on many pages.  Every element's
subtree is hashed, Spark counts on how many different pages of a host each hash
occurs, and subtrees that recur are deleted.  Elements whose tag, role or class
names them as page furniture go as well, which covers hosts with few pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrforge.llm.tables import join_rows, stored

#: A subtree is a template if it occurs on this many different pages of a host, and on
#: this share of them: on a large host, ordinary content recurs now and then as well.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.2

#: Stands for the page itself among its subtrees, to count the different pages of a host.
WHOLE_PAGE = 0

#: As browsers read tags, a quote opens a value only after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|$)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

#: Elements without content, and elements whose content is not markup.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg math".split())

#: Elements that stand within a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "meter q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements that a new one of the same kind closes, and where that search ends.
CLOSED_BY_BLOCK = "p"
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"},
                  "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
CLOSES = {"td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

#: Elements that are never content, and the other tags, the roles and the words in
#: a class or id that name page furniture.
NEVER_CONTENT = set("head nav header footer aside button select dialog menu object embed".split()) | RAW
FURNITURE_TAGS = {"form"}
FURNITURE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe subscription signup login search share sharing social related recommended "
    "widget toolbar pagination pager hidden".split())

#: Classes and ids of reader comments, whatever element holds them and however long they are.
COMMENTS = re.compile(r"(comments?|commentlist|disqus|respond|repl(y|ies))"
                      r"([-_](list|body|area|section|thread|form|wrap(per)?|container|content|text|meta|author|item|box|block|\d+))*")

#: Articles and main elements are the page's own content if they hold this share of its text.
#: A teaser beside a story that stands in other elements is not.
ARTICLE_SHARE = 0.3

#: Elements that hold a page's own content; furniture words don't condemn them.
CONTENT_TAGS = set("html body main article".split())
WHOLE_PAGE_TAGS = set("html body main".split())

#: Paragraphs, lists and tables: inside an article, a text that other pages share
#: is still a part of the article.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th "
                "figure figcaption".split())

#: Their ids name a place in the text, such as "related-work".
ANCHORED = set("p h1 h2 h3 h4 h5 h6".split())

#: Elements whose subtrees are not worth counting: too small, or never shown.
NOT_COUNTED = INLINE | {"head"} | RAW


@dataclass
class Element:
    tag: str
    attributes: str = ""
    parts: list[Element | str] = field(default_factory=list)
    digest: int = 0
    size: int = 0  #: length of the text, without elements that are never content
    in_articles: int = 0  #: length of the text within articles and main elements
    plain: int = 0  #: length of the text that no name marks as page furniture
    comments: bool = False  #: whether it holds reader comments

    @cached_property
    def named(self) -> dict[str, str]:
        """The attributes by name, in lower case."""
        return {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(self.attributes)}

    def names(self, with_id: bool) -> list[str]:
        """The classes and, if wanted, the ids."""
        return [name for key in (("class", "id") if with_id else ("class",)) for name in self.named.get(key, "").split()]


class OpenElements:
    """The elements that are still open, and at which depths each tag stands."""

    def __init__(self, root: Element):
        self.stack, self.depths = [root], defaultdict(list)

    def push(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.stack))
        self.stack.append(element)

    def innermost(self, tags: Iterable[str]) -> int:
        """The greatest depth at which one of the tags stands; 0 if none does."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and all within it."""
        while len(self.stack) > depth:
            self.depths[self.stack.pop().tag].pop()


def parse(page: str) -> Element:
    """The element tree of a page; forgives unclosed and misplaced tags."""
    root = Element("#root")
    open_, at = OpenElements(root), 0
    for m in iter(lambda: TOKEN.search(page, at), None):
        if m.start() > at:
            open_.stack[-1].parts.append(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if depth := open_.innermost([tag]):
                open_.close(depth)
            continue
        if tag not in INLINE and tag not in VOID and open_.depths.get(CLOSED_BY_BLOCK):
            open_.close(open_.depths[CLOSED_BY_BLOCK][0])
        elif tag in CLOSED_BY_SAME:
            depth = open_.innermost(CLOSES.get(tag, {tag}))
            if depth > open_.innermost(CLOSED_BY_SAME[tag]):
                open_.close(depth)
        element = Element(tag, m[3].strip())
        open_.stack[-1].parts.append(element)
        if tag in RAW and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            element.parts.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            open_.push(element)
    if at < len(page):
        open_.stack[-1].parts.append(page[at:])
    measure(root)
    return root


def measure(root: Element) -> None:
    """Find the reader comments, and how much text each element and its articles hold without them."""
    for e in children_first(root):
        for p in e.parts:
            if isinstance(p, str):
                e.size += len(p.strip())
                e.plain += len(p.strip())
            elif not p.comments and p.tag not in NEVER_CONTENT:
                e.size += p.size
                e.plain += p.plain
                e.in_articles += p.in_articles
            elif not p.comments:
                e.in_articles += p.in_articles
        if e.attributes and e.tag not in WHOLE_PAGE_TAGS and not e.in_articles:
            e.comments = any(COMMENTS.fullmatch(name) for name in e.names(e.tag not in ANCHORED))
            if e.tag not in CONTENT_TAGS and named_furniture(e, False):
                e.plain = 0
        if e.tag in ("article", "main"):
            e.in_articles = max(e.size, 1)
    if root.in_articles < ARTICLE_SHARE * root.plain:
        for e in children_first(root):
            e.in_articles = 0


def children_first(element: Element) -> Iterator[Element]:
    order = [element]
    for e in order:
        order.extend(p for p in e.parts if isinstance(p, Element))
    return reversed(order)


def digest(element: Element) -> None:
    """Set the hash of each subtree."""
    for e in children_first(element):
        h = xxhash.xxh64(f"{e.tag} {e.attributes}")
        for p in e.parts:
            h.update(p.digest.to_bytes(8, "little", signed=True) if isinstance(p, Element) else " ".join(p.split()))
        e.digest = h.intdigest() - (1 << 63)


def holds_most(element: Element, root: Element) -> bool:
    """Whether most of the page's text is in the element; if it has articles, most of theirs."""
    return 2 * element.size > (root.in_articles or root.size)


def furniture(element: Element, root: Element, in_article: bool) -> bool:
    """Whether tag, role, class or id name the element as page furniture.

    Names are no proof: what holds an article or most of the page's text stays.
    """
    if element.comments:
        return True
    if element.tag in NEVER_CONTENT:
        return element.tag in RAW or 2 * element.in_articles <= root.in_articles
    if element.tag in CONTENT_TAGS or not (element.attributes or element.tag in FURNITURE_TAGS):
        return False
    return named_furniture(element, in_article) and not element.in_articles and not holds_most(element, root)


def named_furniture(element: Element, in_article: bool) -> bool:
    if element.tag in FURNITURE_TAGS:
        return True
    found = element.named
    if found.get("role") in FURNITURE_ROLES or found.get("aria-hidden") == "true" \
            or re.search(r"display\s*:\s*none", found.get("style", "")) \
            or re.search(r"(^|\s)hidden(\s|$)", re.sub(ATTRIBUTE, " ", element.attributes)):
        return True
    text = element.tag in ANCHORED or in_article and (element.tag in TEXT_TAGS or element.tag == "section")
    return any(name in FURNITURE_WORDS or any(w in FURNITURE_WORDS for w in re.split(r"[-_]+", name))
               for name in element.names(not text))


def removable(root: Element) -> Iterator[tuple[int, Element]]:
    """(hash, subtree) of what counts as a template if other pages of the host have it.

    Not those with most of the page's text: copies of a page repeat it.  A heading, a
    paragraph, a list or a table counts together with its neighbours, and their parts
    don't count alone: "Introduction" and "Yes" stand on many pages that share nothing else.
    """
    open_ = [(root, False)]
    for e, in_article in open_:
        inner = [p for p in e.parts if isinstance(p, Element)]
        for i, p in enumerate(inner):
            if p.tag in NOT_COUNTED:
                continue
            inside = in_article or p.tag in ("article", "main")
            open_.append((p, inside))
            if p.tag in CONTENT_TAGS or holds_most(p, root):
                continue
            if p.tag not in TEXT_TAGS:
                yield p.digest, p
            elif not inside and e.tag not in TEXT_TAGS and len(inner) > 1:
                around = "".join(f"{n.digest} " for n in inner[max(i - 1, 0):i + 2])
                yield xxhash.xxh64_intdigest(f"{i == 0} {around}") - (1 << 63), p


def main_text(root: Element, templates: set[int]) -> str:
    """The blocks of the page without furniture and templates, one a line.

    If articles or a main element hold a good part of the page's text, only what stands in
    them.  An article's own header goes like the page's: it holds bylines, dates and tags.
    """
    doomed = {id(e) for key, e in removable(root) if key in templates} if templates else set()
    blocks: list[list[str]] = [[]]
    anchors: list[Element] = []
    queue = [root]
    for e in queue:
        inner = [p for p in e.parts if isinstance(p, Element) and id(p) not in doomed and not furniture(p, root, False)]
        anchors += [p for p in inner if p.tag in ("article", "main") and p.in_articles]
        queue += [p for p in inner if p.tag not in ("article", "main")]
    in_article = bool(anchors)
    anchors = anchors or [root]
    stack: list[Element | str | None] = list(reversed(anchors))
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif id(part) in doomed or furniture(part, root, in_article):
            if part.tag not in INLINE:
                blocks.append([])
        elif part.tag in ("br", "img", "wbr"):
            blocks[-1].append(" " if part.tag == "br" else "")
        else:
            edge = [] if part.tag in INLINE else [None]
            stack += [*edge, *reversed(part.parts), *edge]
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def host() -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def recurring_subtrees(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(``page_id``, ``host``, ``templates``): the hashes of a page's subtrees that its host repeats.

    Pages with the same article text count once, so copies of an article do not
    make its parts look like a template.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, name, html in batch.itertuples(index=False):
                digest(root := parse(html))
                text = xxhash.xxh64_intdigest(main_text(root, set())) - (1 << 63)
                rows += [(page_id, name, d, text) for d in {WHOLE_PAGE, *(key for key, _ in removable(root))}]
            yield pd.DataFrame(rows, columns=["page_id", "host", "subtree", "content"])

    found = stored(pages.select("page_id", host().alias("host"), F.coalesce("html", F.lit("")).alias("html"))
                   .mapInPandas(run, "page_id long, host string, subtree long, content long"), "subtrees")
    counts = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count()
    hosts = counts.filter(F.col("subtree") == WHOLE_PAGE).select("host", F.col("count").alias("pages"))
    templates = counts.filter((F.col("subtree") != WHOLE_PAGE) & (F.col("count") >= template_pages)) \
        .join(hosts, "host").filter(F.col("count") >= TEMPLATE_SHARE * F.col("pages")).select("host", "subtree")
    return found.join(templates, ["host", "subtree"]).groupBy("page_id", "host") \
        .agg(F.collect_set("subtree").alias("templates"))


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(``page_id``, ``url``, ``text``) of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A
    null page has an empty text, and pages without a usable url form one host.
    Repeated rows are kept.
    """

    def compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            yield batch.assign(html=[packer.compress((h or "").encode()) for h in batch["html"]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            texts = []
            for packed, templates in zip(batch.pop("html"), batch.pop("templates"), strict=True):
                root = parse(unpacker.decompress(packed).decode())
                if templates is not None:
                    digest(root)
                texts.append(main_text(root, set() if templates is None else set(templates)))
            yield batch.assign(text=texts)

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    # The pages meet their templates in a shuffle: compressed, that moves half as much.
    packed = pages.mapInPandas(compressed, "page_id long, url string, html binary").withColumn("host", host())
    return join_rows(packed, recurring_subtrees(pages, template_pages), ["page_id", "host"], "left") \
        .select("page_id", "url", "html", "templates").mapInPandas(run, "page_id long, url string, text string")
