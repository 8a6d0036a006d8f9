"""Main text of web pages by template deduction over the pages of each host.

The tokens are elements and the texts of blocks. Those with the same occurrence
vector, the same number of times on every page of a host, form an equivalence
class. A class that holds elements and recurs on enough pages is part of the
host's template, and its elements' places in the page nest it inside the others;
a host may have several kinds of pages, each with classes of its own. Texts in
such a class are the template's. Blocks whose text varies are its slots, and the
slots make up the article. Where the pages mark one ``article`` or ``main``
element, only its slots count. Names of tags and classes supplement the template
for menus and notices that vary.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.storage import cut_lineage

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span "
                    "strong sub sup time tt u var wbr".split())
_RAW = frozenset(("script", "style", "textarea", "noscript", "template"))
#: Elements closed by the start of another of the same group.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
             "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements, and words of a class, id or role, that never hold the article's text.
_ASIDE = frozenset("nav header footer aside form button select script style noscript template "
                   "textarea iframe svg head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer login menu modal nav navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe widget".split())
#: Elements that hold or structure an article. Their names say nothing about their text.
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_STRUCTURE = _HEADINGS | {"html", "body", "article", "main", "p"}
#: A class such as ``no-sidebar`` describes the layout around the text, not the text.
_LAYOUT = re.compile(r"(?:no|has|with|without)[-_]")
_CONTAINERS = ("article", "main", "section", "div", "td", "body")
#: Elements whose own text, with its headings, paragraphs and items, is one token.
_BLOCKS = frozenset("html body article main section div ul ol dl table".split())


def segments(page: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Elements and texts of a page in order: (path, None) for an element that begins,
    (path, text) for text, where a line feed alone marks the edge of a block."""
    stack: list[str] = []
    at = 0
    while match := _TAG.search(page, at):
        if match.start() > at:
            yield tuple(stack), page[at:match.start()]
        at = match.end()
        closing, name, rest = match.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in _INLINE:
            yield tuple(stack), "\n"
        if closing:
            if any(e.partition(".")[0] == name for e in stack):
                while stack.pop().partition(".")[0] != name:
                    pass
            continue
        closes = _SIBLINGS.get(name, () if name in _INLINE or name in _VOID else ("p",))
        for i in range(len(stack) - 1, -1, -1):
            tag = stack[i].partition(".")[0]
            if tag in closes:
                del stack[i:]
                break
            if tag in _CONTAINERS or tag in ("ul", "ol", "dl", "table", "select"):
                break
        named = rest and name not in ("html", "body")  # theirs often differ from page to page
        own = " ".join(x.strip("\"'") for x in _NAMES.findall(rest)) if named else ""
        element = f"{name}.{'.'.join(own.lower().split())}" if own else name
        yield (*stack, element), None
        if name in _RAW and not rest.endswith("/"):
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
            stack.append(element)
        elif name not in _VOID and not rest.endswith("/"):
            stack.append(element)
    if at < len(page):
        yield tuple(stack), page[at:]


@lru_cache(maxsize=10_000)
def is_aside(path: tuple[str, ...], by_words: bool = True) -> bool:
    """Whether an element of the path is a menu, header, notice or the like."""
    in_article = False
    for element in path:
        name, _, rest = element.partition(".")
        if name in _ASIDE and not (name == "header" and in_article):
            return True
        if by_words and rest and name not in _STRUCTURE and any(
                not _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", own))
                for own in rest.split(".") if not _LAYOUT.match(own)):
            return True
        in_article |= name in ("article", "main")
    return False


@lru_cache(maxsize=10_000)
def _tags(path: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(element.partition(".")[0] for element in path)


@lru_cache(maxsize=10_000)
def _block_depth(path: tuple[str, ...]) -> int:
    """Length of the path to the innermost block."""
    return max((i for i, tag in enumerate(_tags(path), 1) if tag in _BLOCKS), default=0)


def _fingerprint(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(),
                          "big", signed=True)


@lru_cache(maxsize=10_000)
def _element(path: tuple[str, ...]) -> int:
    return _fingerprint("<" + ">".join(path))


class Page(NamedTuple):
    """Texts of a page as (path, text, number of its block), the block around each block,
    how often each element occurs, and the fingerprints of the blocks' own texts."""

    texts: list[tuple[tuple[str, ...], str, int]]
    around: list[int]
    times: Counter
    prints: dict[int, int]


def read_page(page: str | None) -> Page:
    """Cut a page into blocks. The own text of ``article`` and ``main`` has no fingerprint."""
    texts, around, times = [], [-1], Counter({(): 1})
    latest = {(): 0}
    own = defaultdict(list)
    for path, text in segments(page or ""):
        if text is None:
            times[path] += 1
            if _block_depth(path) == len(path):
                around.append(latest[path[:_block_depth(path[:-1])]])
                latest[path] = len(around) - 1
            continue
        place = path[:_block_depth(path)]
        texts.append((path, text, latest[place]))
        if _tags(place)[-1:] not in (("article",), ("main",)) and not is_aside(path, False):
            own[latest[place]].append(text)
    joined = ((block, " ".join("".join(parts).split())) for block, parts in own.items())
    return Page(texts, around, times, {block: _fingerprint(t) for block, t in joined if t})


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each token occurs on each page, and how much text outside menus it holds.

    Rows with ``main`` are for ``article`` and ``main`` elements that a page has once:
    the text they hold, and ``total``, that of the page.
    """
    for batch in batches:
        rows = []
        for host, content, html in zip(batch["host"], batch["content"], batch["html"],
                                       strict=True):
            page = read_page(html)
            rows += [(host, content, _element(p), False, None, n, 0, 0)
                     for p, n in page.times.items()]
            held, total = Counter(), 0
            mains = _single_mains(page)
            inside = dict.fromkeys(mains, 0)
            for path, text, block in page.texts:
                size = len(text.strip())
                if size and not is_aside(path):
                    held[block] += size
                    total += size
                for main in mains if size else ():
                    if _tags(path)[:len(main)] == main and not is_aside(path[len(main) - 1:]):
                        inside[main] += size
            sizes = Counter()
            for block, mark in page.prints.items():
                sizes[mark] += held[block]
            rows += [(host, content, mark, True, None, n, sizes[mark], 0)
                     for mark, n in Counter(page.prints.values()).items()]
            rows += [(host, content, 0, False, ">".join(main), 1, n, max(n, total))
                     for main, n in inside.items()]
        yield pd.DataFrame(rows, columns=["host", "content", "token", "is_text", "main", "times",
                                          "held", "total"])


def _single_mains(page: Page) -> list[tuple[str, ...]]:
    """Tags on the way to each ``article`` or ``main`` element that has no equal on the page,
    those outside menus and notices first, then the outermost."""
    found = defaultdict(list)
    for path, n in page.times.items():
        if _tags(path)[-1:] in (("article",), ("main",)) and not is_aside(path, False):
            found[_tags(path)] += [path] * n
    return sorted((tags for tags, paths in found.items() if len(paths) == 1),
                  key=lambda tags: (is_aside(found[tags][0]), len(tags), tags))


#: A class belongs to the template from so many pages, and from this share of its host's pages.
LEAST_PAGES = 3
LEAST_SHARE = 0.1


def templates(pages: DataFrame) -> DataFrame:
    """The template of each ``host``: ``fixed``, fingerprints of the texts that belong to it,
    and ``mains``, the elements that hold the article, as tags.

    Occurrence vectors are compared by fingerprint, summed over all pages
    before the shuffle, so a host may have any number of them. Copies of one
    page show no template, and neither does a host on which no text varies.
    """
    found = pages.select("host", F.xxhash64("html").alias("content"), "html").mapInPandas(
        _occurrences, "host string, content long, token long, is_text boolean, main string, "
                      "times long, held long, total long")
    tokens = cut_lineage(found.groupBy("host", "token", "is_text", "main").agg(
        F.count("*").alias("pages"), F.sum("times").alias("times"), F.sum("held").alias("held"),
        F.sum("total").alias("total"), F.min("content").alias("low"),
        F.max("content").alias("high"), F.bit_xor(F.xxhash64("content", "times")).alias("vector")))
    hosts = tokens.groupBy("host").agg(
        F.max("pages").alias("all"), F.sum(F.when(F.col("is_text"), F.col("held"))).alias("text"),
        F.collect_list(F.when(2 * F.col("held") >= F.col("total"), F.col("main"))).alias("mains"))
    classes = (tokens.filter(F.col("main").isNull() & (F.col("pages") >= LEAST_PAGES)
                             & (F.col("low") < F.col("high")))
               .groupBy("host", "pages", "times", "vector").agg(
                   F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
                   F.count_if(~F.col("is_text")).alias("elements"), F.sum("held").alias("held"))
               .filter((F.col("elements") > 0) & (F.size("texts") > 0)))
    fixed = (classes.join(hosts.select("host", "all", "text"), "host")
             .filter(F.col("pages") >= LEAST_SHARE * F.col("all")).groupBy("host").agg(
                 F.flatten(F.collect_list("texts")).alias("fixed"), F.sum("held").alias("held"),
                 F.first("text").alias("text"))
             .filter(F.col("held") < F.col("text")).select("host", "fixed"))
    return hosts.select("host", "mains").join(fixed, "host", "left")


def article_text(html: str | None, mains: Collection[str] = (),
                 fixed: Collection[int] = ()) -> str:
    """Text of a page's slots, one space between and inside blocks.

    Only the slots inside the page's first element of ``mains`` count, if it has
    one. A heading above a slot is kept even if all pages have it.
    """
    page = read_page(html)
    inside = next((m for m in _single_mains(page) if ">".join(m) in mains), ()) if len(mains) else ()
    own = [x for x in page.texts if _tags(x[0])[:len(inside)] == inside]
    start = max(len(inside) - 1, 0)
    for by_words in (True, False):  # names that leave nothing are those of the whole layout
        kept = [x for x in own if not is_aside(x[0][start:], by_words)]
        if any(text.strip() for _, text, _ in kept):
            break
    fixed = set(fixed)
    template = {block for block, mark in page.prints.items() if mark in fixed}
    around_slots = {-1}
    for _, text, block in kept:
        if block not in template and text.strip():
            while block not in around_slots:
                around_slots.add(block)
                block = page.around[block]
    return " ".join(entities.unescape("".join(
        text for path, text, block in kept
        if text == "\n" or block not in template
        or (block in around_slots and not _HEADINGS.isdisjoint(_tags(path))))).split())


#: Hosts up to which the templates are sent to every task instead of shuffling the pages.
BROADCAST_HOSTS = 100_000


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``) as ``text``.

    Character references are decoded. White space inside a block becomes one
    space, and blocks are joined in page order by one space. A null page has an
    empty text; a null url belongs to one common host. Repeated rows give
    repeated results. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)),
                      F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        host.alias("host"))
    found = cut_lineage(templates(rows))
    if found.count() <= BROADCAST_HOSTS:
        found = F.broadcast(found)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [article_text(page, mains, () if fixed is None else fixed) for page, mains, fixed
                    in zip(batch["html"], batch["mains"], batch["fixed"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=text)

    return (rows.join(found, "host", "left").select("page_id", "url", "html", "mains", "fixed")
            .mapInPandas(read, "page_id long, url string, text string"))
