"""Main text of web pages, with the templates of their sites removed.

The subtrees of all block elements are hashed by their tags and text, and Spark counts per host under how many different
contents each one stands. A subtree that recurs is part of the site's template and is deleted, wherever it stands.
Articles of a site may well share headings, ingredients or a closing phrase. So a heading goes only if the section under
it goes too, a single paragraph only if nearly all contents of the host have it, and list items and table cells only as a
whole list or table.
Elements that say by name what they are, such as menus and footers, are left out on every page, which also covers sites
with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from learnlytics.config import new_run_dir
from learnlytics.llm.documents import full_text, read_table

#: A container or heading is a template if it stands under so many different contents of its host.
LEAST_PAGES = 5
#: A single paragraph is one if it stands under so many, and under this share of all contents of its host.
LEAST_PAGES_SINGLE = 10
LEAST_SHARE_SINGLE = 0.9

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of the page.
SILENT = frozenset("title noscript template svg math iframe object canvas audio video select datalist button".split())
#: Elements that aren't the article.
ASIDE = frozenset("nav aside footer menu dialog".split())
CONTAINERS = frozenset("article aside details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("address blockquote body br caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li option p pre summary tbody td tfoot th thead tr".split())
HEADINGS = {f"h{level}": level for level in range(1, 7)}
PARAGRAPHS = frozenset("address blockquote center p pre".split())
#: Starts the line of a heading, once per level. It counts as white space, so no text has it.
HEADING_MARK = "\x1f"
#: An opening tag closes an open element of these, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
          **dict.fromkeys((CONTAINERS | set("address blockquote h1 h2 h3 h4 h5 h6 hr p pre".split())), {"p"})}
#: Classes, ids and roles of menus, footers and comments, which may well have more text than the article.
ASIDE_NAMES = frozenset("""breadcrumb breadcrumbs comment comments comment-list comments-area contentinfo discussion disqus disqus_thread footer main-menu
    main-navigation menu nav navbar navigation pager pagination replies respond site-footer site-navigation skip skip-link toolbar topbar""".split())
#: Classes, ids and roles of headers, sidebars, notices, adverts and forms.
NAMES = frozenset("""ad ads adsense advert advertisement adverts alert banner complementary consent cookie cookies cookie-banner cookie-consent cookie-notice
    dialog disclaimer gdpr masthead modal newsletter notice notices notification popup promo promoted promotion recommended related related-articles
    related-posts search search-form share share-buttons sharing sidebar signup site-header social social-links sponsor sponsored subscribe subscription
    widget widgets widget-area""".split())

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
#: How surely an element isn't the article: it may be one, unless it holds the main heading or most of the text, unless it holds both, surely.
NO, LIKELY, NAMED_SO, HIDES = range(4)


class Element:
    __slots__ = ("tag", "parent", "aside", "hash", "text", "titles", "silent", "ended", "out", "kept", "first", "last")

    def __init__(self, tag: str, parent: Element | None, aside: int = NO, silent: bool = False, ended: bool = True):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.hash, self.text = blake2b(tag.encode(), digest_size=8), 0
        #: The main headings inside, by number.
        self.titles = range(0)
        #: Whether its text is none of the page's, and whether it has an end tag.
        self.silent, self.ended = silent, ended
        #: Whether it is left out, the length of its text that isn't, and its first and last block in the page's text.
        self.out, self.kept, self.first, self.last = False, 0, -1, -1

    def key(self) -> int:
        return int.from_bytes(self.hash.digest(), "little", signed=True)


def _aside(tag: str, attributes: str) -> int:
    if tag in ("body", "html", "main"):
        return NO
    if attributes and HIDDEN.search(QUOTED.sub("", attributes)):
        return HIDES
    names = {name for value in NAMED.findall(attributes) for name in value.strip("\"'").lower().split()} if attributes else set()
    if tag in ASIDE or not ASIDE_NAMES.isdisjoint(names):
        return NAMED_SO
    return LIKELY if tag in ("form", "header") or not NAMES.isdisjoint(names) else NO


def _with_end_tag(tokens: list[re.Match]) -> set[int]:
    """Where the silent elements start that have an end tag of their own."""
    starts, ended = {}, set()
    for token in tokens:
        tag = (token[3] or "").lower()
        if tag in SILENT:
            if not token[2]:
                starts.setdefault(tag, []).append(token.start())
            elif starts.get(tag):
                ended.add(starts[tag].pop())
    return ended


def _read(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All block elements, parents first, and all blocks of text with the elements they stand in."""
    top = Element("html", None)
    open_, elements, blocks, part = [top], [top], [], []
    at = silent = titles = 0
    tokens = list(TOKEN.finditer(html))
    ended = _with_end_tag(tokens)

    def flush() -> None:
        text = " ".join("".join(part).split())
        part.clear()
        if text:
            element = next(e.parent for e in open_ if e.silent) if silent else open_[-1]
            blocks.append((element, text))
            element.text += len(text)
            element.hash.update(text.encode())

    def close() -> None:
        nonlocal silent
        element = open_.pop()
        silent -= element.silent
        parent = open_[-1]
        if element.text:
            parent.text += element.text
            parent.hash.update(element.hash.digest())
        if element.titles:
            parent.titles = range(parent.titles.start if parent.titles else element.titles.start, element.titles.stop)

    def close_to(depth: int) -> None:
        # A silent element and what is in it don't part the text around them.
        if not silent or not any(e.silent for e in open_[:depth + 1]):
            flush()
        while len(open_) > depth:
            close()

    for token in tokens:
        if not silent and token.start() > at:
            part.append(unescape(html[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        # Without an end tag, a silent element ends where the next block begins or the one around it ends.
        while not open_[-1].ended and tag in BLOCKS and tag != "option":
            close()
        if not open_[-1].ended and tag not in SILENT:
            continue
        if tag in SILENT:
            if token[2]:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
                if depth:
                    close_to(depth)
            elif not token[4].endswith("/"):
                open_.append(Element(tag, open_[-1], silent=True, ended=token.start() in ended))
                silent += 1
            continue
        if tag in BLOCKS and not silent:
            flush()
        aside = NO if token[2] else _aside(tag, token[4])
        if tag in VOID or tag in ("html", "body", "head") or tag not in BLOCKS and aside == NO and not token[2]:
            continue
        if token[2]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                close_to(depth)
            continue
        if not silent:
            flush()
        shut = CLOSES.get(tag, ())
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag in shut:
                close_to(k)
                break
            if open_[k].tag in CONTAINERS or open_[k].silent:
                break
        open_.append(Element(tag, open_[-1], aside))
        elements.append(open_[-1])
        if tag == "h1" and not silent:
            titles += 1
            open_[-1].titles = range(titles, titles + 1)
    if not silent and at < len(html):
        part.append(unescape(html[at:]))
    close_to(1)
    return elements, blocks


def _line(element: Element | None) -> Iterator[Element]:
    """The element and what it stands in."""
    while element is not None:
        yield element
        element = element.parent


def _site_header(element: Element) -> bool:
    """Whether it stands in a header that is neither an article's nor the main part's."""
    tags = [e.tag for e in _line(element)]
    return "header" in tags and "article" not in tags and "main" not in tags


def _main_heading(elements: list[Element], blocks: list[tuple[Element, str]]) -> Element | None:
    """Of the first-level headings, the one followed by most text; the site's name and those of menus only if there is no other."""
    found = [e for e in elements if e.tag == "h1" and e.titles and e.text]
    found = [e for e in found if all(x.aside < NAMED_SO for x in _line(e))] or found
    found = [e for e in found if not _site_header(e)] or found
    if len(found) < 2:
        return found[0] if found else None
    lengths, at = dict.fromkeys(found, 0), None
    for element, text in blocks:
        if element in lengths:
            at = element
        elif at and not any(e.aside for e in _line(element)):
            lengths[at] += len(text)
    return max(reversed(found), key=lengths.get)


def parse_page(html: str) -> tuple[int, list[tuple[int, bool, int, int]], list[str]]:
    """Hash of the page's main content, its subtrees, and its blocks of text, those of headings with their marks.

    A subtree is given by its hash, whether it is a single paragraph, and its first and last block, which are -1 if none
    of its blocks is in the text. An element whose only content is another one of its kind isn't listed, since the inner one
    recurs as often. Those with the main heading aren't either.

    The heading and the longest block stand for the content, so that it is the same for all copies of an article.
    Without a heading of its own, a page's whole text does: its longest block may be a notice of the site.
    """
    elements, blocks = _read(html)
    top, heading = elements[0], _main_heading(elements, blocks)

    def holds_heading(element: Element) -> bool:
        return heading is not None and heading.titles.start in element.titles

    for e in elements[1:]:
        signs = holds_heading(e) + (2 * e.text > top.text)
        own_header = e.tag == "header" and e.titles and not _site_header(e)
        e.out = e.tag != "main" and (e.parent.out or e.aside > signs and not own_header)
    for element, text in blocks:
        if not element.out:
            for e in _line(element):
                e.kept += len(text)
    articles = [e for e in elements if e.tag == "article" and e.kept and not e.out]
    if not any(holds_heading(e) or 2 * e.kept >= top.kept for e in articles):
        articles = []
    holders = set(articles or [e for e in elements if e.tag == "main" and e.kept] or [top])
    texts = []
    for element, text in blocks:
        line = list(_line(element))
        if not element.out and not holders.isdisjoint(line):
            for e in line:
                e.first, e.last = len(texts) if e.first < 0 else e.first, len(texts)
            texts.append(HEADING_MARK * next((HEADINGS[e.tag] for e in line if e.tag in HEADINGS), 0) + text)
    wrappers = {e.parent for e in elements[1:] if e.text and e.text == e.parent.text and (e.tag in CONTAINERS or e.parent.tag not in CONTAINERS)}
    subtrees = [(e.key(), e.tag in PARAGRAPHS, e.first, e.last) for e in elements[1:]
                if e.text and (e.tag in CONTAINERS or e.tag in HEADINGS or e.tag in PARAGRAPHS) and e not in wrappers and not holds_heading(e)]
    if heading and heading.first >= 0 and not _site_header(heading):
        content = [" ".join(texts[heading.first:heading.last + 1]), max(texts, key=len)]
    else:
        content = ["", *texts]
    return int.from_bytes(blake2b("\n".join(content).encode(), digest_size=8).digest(), "little", signed=True), subtrees, texts


RANGES = pa.list_(pa.struct([("hash", pa.int64()), ("single", pa.bool_()), ("first", pa.int32()), ("last", pa.int32())]))
HASHED = pa.struct([("content", pa.int64()), ("subtrees", RANGES)])


@F.arrow_udf(from_arrow_type(HASHED))
def _hashed(pages: pa.Array) -> pa.Array:
    out = []
    for html in pages.to_pylist():
        content, subtrees, _ = parse_page(html)
        out.append({"content": content, "subtrees": [{"hash": h, "single": s, "first": a, "last": b} for h, s, a, b in subtrees]})
    return pa.array(out, HASHED)


@F.arrow_udf(StringType())
def _lines(pages: pa.Array) -> pa.Array:
    """The blocks of text, one a line."""
    return pa.array(["\n".join(parse_page(html)[2]) for html in pages.to_pylist()], pa.string())


def without_templates(lines: list[str], ranges: list[tuple[int, int]]) -> str:
    """The lines outside the ranges, joined by spaces. Ranges of headings alone go only if nothing of their sections stays."""
    kept, at, loose, gone = [], 0, set(), set()
    for first, last in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if last >= at:
            inside = range(first, last + 1)
            (loose if all(lines[k].startswith(HEADING_MARK) for k in inside) else gone).update(inside)
            at = last + 1
    #: For each level, whether a line stays between here and the next heading of that level or above.
    stays = [False] * (len(HEADINGS) + 1)
    for k in range(len(lines) - 1, -1, -1):
        if k in gone:
            continue
        text = lines[k].lstrip(HEADING_MARK)
        level = len(lines[k]) - len(text)
        keep = k not in loose or stays[level]
        if keep:
            kept.append(text)
        stays = [(x or keep) and not 0 < level <= other for other, x in enumerate(stays)]
    return " ".join(reversed(kept))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    return pa.array([without_templates(text.split("\n"), [(r["first"], r["last"]) for r in ranges or []])
                     for text, ranges in zip(texts.to_pylist(), dropped.to_pylist())], pa.string())


def site_templates(subtrees: DataFrame, least_pages: int = LEAST_PAGES, least_single: int = LEAST_PAGES_SINGLE,
                   least_share: float = LEAST_SHARE_SINGLE) -> DataFrame:
    """(subtree): those that stand under enough different contents, from rows of ``subtree``, ``host`` and ``content``.

    ``host`` is null but for single paragraphs, and for a row of each page without a subtree, which counts the host's contents.
    Pages with the same main content count once, so that copies of an article don't turn its parts into a template.
    The counts that matter, a row per host and per recurring subtree, are stored, so that pages aren't parsed again for them.
    """
    counts = subtrees.select("subtree", "host", "content").distinct().groupBy("subtree", "host").count()
    path = f"{new_run_dir(subtrees.sparkSession, 'templates')}/counts"
    least = F.when(F.col("host").isNull(), least_pages).otherwise(least_single)
    counts.filter(F.col("subtree").isNull() | (F.col("count") >= least)).write.parquet(path)
    counts = subtrees.sparkSession.read.schema(counts.schema).parquet(path)
    contents = counts.filter("subtree is null").select("host", F.col("count").alias("contents"))
    singles = counts.filter("subtree is not null").join(contents, "host").filter(F.col("count") >= least_share * F.col("contents"))
    return counts.filter("host is null").select("subtree").union(singles.select("subtree"))


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_single: int = LEAST_PAGES_SINGLE,
                      least_share: float = LEAST_SHARE_SINGLE) -> DataFrame:
    """page_id, url and the main text of every page: its blocks in order, joined by one space.

    Null or empty pages, and pages without an article, have an empty text. Pages without a host form one site.
    Pages are parsed anew for the counts and for the texts, which takes less room than to keep what was parsed.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    page = F.xxhash64("page_id", "url", full_text("html"))
    hashed = pages.select(page.alias("page"), F.xxhash64(host).alias("host"), _hashed(full_text("html")).alias("p"))
    subtree = F.when(F.col("s.hash").isNotNull(), F.xxhash64("host", "s.hash"))
    # The null stands for the page as a whole.
    counted = (hashed.select("host", "p.content", F.explode(F.concat("p.subtrees", F.array(F.lit(None)))).alias("s"))
               .select(subtree.alias("subtree"), F.when(F.col("s").isNull() | F.col("s.single"), F.col("host")).alias("host"), "content"))
    found = hashed.select("page", "host", F.explode("p.subtrees").alias("s")).select("page", subtree.alias("subtree"), "s.first", "s.last")
    dropped = (found.filter("first >= 0").join(site_templates(counted, least_pages, least_single, least_share), "subtree", "left_semi")
               .groupBy("page").agg(F.collect_set(F.struct("first", "last")).alias("dropped")))
    texts = pages.select("page_id", "url", page.alias("page"), _lines(full_text("html")).alias("lines"))
    return texts.join(dropped, "page", "left").select("page_id", "url", _without("lines", "dropped").alias("text"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    texts = extract_main_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
