"""Main text of web pages, by the container that the pages of a host agree on.

Each page scores its containers: paragraphs count for them, link lists, short loose lines and parts
named as menus, notices or comments against them.  Pages then vote for paths of tags and classes,
with digits left out, so that the same part of different pages has one path.  The host's winning
path tells where the text is, also on pages whose own score would mislead.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored
from tripstar.operators.bounded import bounded_broadcast

RAW = "script|style|textarea|title|noscript|iframe|template|xmp|noembed|noframes"
INLINE = frozenset(
    "a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd label link mark meta nobr param q s samp small source "
    "span strike strong sub sup time track tt u var wbr".split()
)
FURNITURE = frozenset("aside button dialog fieldset footer form head header menu nav object select svg".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXTUAL = HEADINGS | frozenset("p li pre blockquote td th dd dt figcaption".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promoted promotion related replies respond responses share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
CLOSES = {  # an opening tag ends an open element of these kinds, up to the nearest of the others
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
SHORT = 25  # letters under which a loose line looks like page furniture
FURNITURE_COST = 20  # letters that a container must hold to make up for a menu or notice inside
_NEGATED = ("has", "no", "with", "without")  # "has-sidebar" names what holds the article, too

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[a-z!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_NAME_PART = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    parent: Element | None
    furniture: bool


@dataclass
class Block:
    """Text without a block boundary inside, the element around it, and how many of its characters are links."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): html.unescape(value.strip("\"'")) for name, value in _ATTRIBUTE.findall(text)} if text.strip(" /") else {}


def _words(name: str) -> list[str]:
    words = _NAME_PART.findall(name)
    return [] if words and words[0] in _NEGATED else words


def _opened(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    names = attributes.get("class", "").lower().split()
    words = {word for name in [*names, attributes.get("id", "").lower()] for word in _words(name)}
    out = tag in FURNITURE or bool(words & FURNITURE_NAMES) and tag not in ("html", "body", "article", "main")
    out |= attributes.get("role", "").lower() in FURNITURE_ROLES or "hidden" in attributes or bool(_HIDDEN.search(attributes.get("style", "")))
    label = ".".join([tag, *sorted({re.sub(r"\d+", "", name) for name in names})])
    # The header of an article, unlike that of a page, holds its title.
    title = tag in HEADINGS and "header" in parent.path.rpartition("/")[2] and "/article" in parent.path
    return Element(tag, f"{parent.path}/{label}", parent, out or parent.furniture and not title)


def _closed(here: Element, tag: str) -> Element:
    """Where an opening ``tag`` belongs: outside of elements that it ends without an end tag."""
    kinds, limits = CLOSES.get(tag, ({"p"}, None))
    element = here
    while limits and element.parent and element.tag not in kinds | limits:
        element = element.parent
    return element.parent if element.tag in kinds else here


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, also of one with unclosed, misplaced or cut-off tags."""
    here = Element("", "", None, False)
    blocks, in_link, at = [Block(here)], False, 0

    def add(piece: str) -> None:
        if piece:
            blocks[-1].pieces.append(piece)
            blocks[-1].linked += len(piece) * in_link

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            add("\n")
        elif tag == "a":
            in_link = not token["end"]
        elif tag and tag not in INLINE:
            if token["end"]:
                element, in_link = here, False
                while element.parent and element.tag != tag:
                    element = element.parent
                here = element.parent or here
            else:
                here = _closed(here, tag)
                if tag != "hr":
                    here = _opened(tag, _attributes(token["attributes"]), here)
            blocks.append(Block(here))
    add(page[at:])
    return [block for block in blocks if block.pieces]


def container_scores(blocks: list[Block]) -> dict[str, int]:
    """Letters of running text below each path, less what looks like page furniture."""
    scores, seen = defaultdict(int), set()
    for block in blocks:
        element, letters = block.element, len("".join(block.pieces).strip())
        if element.furniture:
            while element.parent.furniture:
                element = element.parent
            worth = 0 if element in seen else -FURNITURE_COST
            seen.add(element)
            element = element.parent
        else:
            worth = letters - 3 * block.linked
            if element.tag not in TEXTUAL and letters < SHORT:
                worth = -letters
        paths = set()
        while element:
            if element.tag not in TEXTUAL:
                paths.add(element.path)
            element = element.parent
        for path in paths:
            scores[path] += worth
    return scores


def _best(scores: dict[str, int]) -> str:
    return max(scores, key=lambda path: (scores[path], path.count("/"), path), default="")


def text_below(blocks: list[Block], path: str) -> str:
    """The text of all blocks in containers of a path, without page furniture, each block's blanks made one."""
    found = []
    for block in blocks:
        element = block.element
        if not element.furniture:
            while element and element.path != path:
                element = element.parent
            if element:
                found += "".join(map(html.unescape, block.pieces)).split()
    return " ".join(found)


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of its source.

    The host's winning container is used where a page has it, else the page's own best one.  Pages
    with a null or unreadable url have no host and stand alone.  A null or empty source, or one
    with nothing but page furniture, gives an empty text.  An earlier ``text`` column is replaced.
    Repeated rows are treated one by one and the other columns are kept.
    """
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = Counter()
            for name, page in zip(*batch.columns):
                scores = container_scores(blocks_of(page.as_py()))
                highest = max(scores.values(), default=0)
                if highest > 0:
                    votes.update({(name.as_py(), path): 1000 * score // highest for path, score in scores.items() if score > 0})
            rows = [(*key, n) for key, n in votes.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.string(), pa.string(), pa.int64()))], names=["host", "path", "votes"])

    known = pages.select(host.alias("host"), html_col).filter(F.col("host").isNotNull() & F.col(html_col).isNotNull())
    totals = known.mapInArrow(vote, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    # Of equal votes the innermost container wins.
    strength = F.struct("votes", F.length(F.regexp_replace("path", "[^/]", "")), "path")
    winners = stored(totals.groupBy("host").agg(F.max_by("path", strength).alias("path")), "host-paths")

    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        texts = []
        for page, path in zip(pages, paths):
            blocks = blocks_of(page or "")
            scores = container_scores(blocks)
            texts.append(text_below(blocks, path if path in scores else _best(scores)))
        return pd.Series(texts, dtype="str")

    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in (html_col, "text")]
    whole = pages.select(F.struct("*").alias("page"), host.alias("host"))
    return whole.join(bounded_broadcast(winners), "host", "left").select(*kept, extract(F.col(f"page.`{html_col}`"), "path").alias("text"))
