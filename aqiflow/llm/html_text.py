"""Main text of web pages, with page furniture found by comparing neighbouring URLs.

Pages of a host that follow each other by URL path share menus, banners and
footers.  The lines of every such pair are aligned by their longest common
subsequence and shared lines are deleted.  Lines within an element that the
page itself marks as its article are checked afterwards: they are the page's
own, even where two articles quote or copy each other, so they stay.  Markup
that names itself furniture (navigation, adverts, comments) never yields lines.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package, stored

# Comments, raw-text elements with their content, complete tags, and a tag cut off by the page's end.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
                     r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*\Z""",
                     re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd mark q s samp small span strong "
                    "sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE = frozenset("nav footer aside form button select dialog menu".split())
_CLOSED_BY_BLOCKS = frozenset("p li dt dd".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Whole names only: an element called "with-sidebar" or "post-nav" may hold the article.
_FURNITURE_NAMES = re.compile(
    r"(?:(?:site|page|top|bottom|left|right|main)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|"
    r"footer|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|widget)(?:[_-](?:area|bar|box|container|links|list|section|wrapper))?", re.I)


def page_lines(page: str | None) -> list[tuple[str, bool]]:
    """A page's lines of text and whether each stands in an element marked as the article.

    Every block is one line, its white space single spaces.
    """
    page = page or ""
    lines, words, at = [], [], 0
    open_articles, skipped, depth = 0, "", 0
    seen_article, skipped_by_name = False, False

    def close_line():
        line = " ".join(html.unescape("".join(words)).split())
        if line:
            lines.append((line, open_articles > 0))
        words.clear()

    for m in _MARKUP.finditer(page):
        if not skipped:
            words.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if skipped_by_name and not seen_article and tag in ("article", "main"):
            skipped = ""  # whatever its name, an element that holds the page's article is none of the furniture
        if skipped:
            if skipped in _CLOSED_BY_BLOCKS and tag not in _INLINE:
                skipped = ""  # such an element ends where the next block begins
            elif tag == skipped:
                depth += -1 if m[2] else 1
                skipped = skipped if depth else ""
                continue
            else:
                continue
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            if tag in _VOID or m[2] or not _is_furniture(tag, m[4], open_articles):
                continue
        close_line()
        if tag in ("article", "main"):
            open_articles = max(0, open_articles + (-1 if m[2] else 1))
            if not seen_article:
                seen_article = True
                continue
        if not m[2] and tag not in _VOID and _is_furniture(tag, m[4], open_articles):
            skipped, depth = tag, 1
            skipped_by_name = tag not in _FURNITURE and tag != "header"
            open_articles -= tag in ("article", "main")
    if not skipped:
        words.append(page[at:])
    close_line()
    return lines


def _is_furniture(tag: str, attributes: str, open_articles: int) -> bool:
    if tag in _FURNITURE or tag == "header" and not open_articles:
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    return any(_FURNITURE_NAMES.fullmatch(name) for x in _NAMES.findall(attributes) for name in "".join(x).split())


def shared_lines(a: list, b: list) -> set[int]:
    """Indexes of ``a`` on a longest common subsequence with ``b``.

    Equal ends are matched directly.  Between them, only pairs of equal lines cost
    anything, so long pages fit in memory whatever their order.
    """
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    places: dict[object, list[int]] = {}
    for j in range(len(b) - tail - 1, head - 1, -1):
        places.setdefault(b[j], []).append(j)
    # For each length, the earliest end in b of a common subsequence so long, and its lines of a, last first.
    ends, chains = [], []
    for i in range(head, len(a) - tail):
        for j in places.get(a[i], ()):
            k = bisect_left(ends, j)
            chain = i, chains[k - 1] if k else None
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    shared = {*range(head), *range(len(a) - tail, len(a))}
    chain = chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def kept_lines(lines: list[int], own: list[bool], neighbour: list[int]) -> list[bool]:
    """For each line whether it belongs to the page's text: its neighbour lacks it, or it stands in the marked article.

    A copy of its neighbour without a marked article keeps all.
    """
    shared = shared_lines(lines, neighbour)
    copied = len(shared) == len(lines) and not any(own)
    return [copied or mine or i not in shared for i, mine in enumerate(own)]


def neighbours(pages: DataFrame) -> DataFrame:
    """page_id and other_id: the page before it by URL path on its host, or else the one after.

    Pages are sorted in ranges, so a host of any size spreads over many tasks;
    only the first and last page of each range meet in one.
    """
    order = ["host", "path", "page_id"]
    ranges = stored(pages.select(*order).repartitionByRange(*order)
                    .withColumn("part", F.spark_partition_id()), "url-order")
    page = F.struct(*order)
    edges = ranges.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    across = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(across).alias("before"), F.lead("first").over(across).alias("after"))
    within = Window.partitionBy("part").orderBy(*order)
    near = (ranges.withColumns({"previous": F.lag(page).over(within), "next": F.lead(page).over(within)})
            .join(edges, "part")
            .withColumns({"previous": F.coalesce("previous", "before"), "next": F.coalesce("next", "after")}))
    return near.select("page_id", F.when(F.col("previous.host") == F.col("host"), F.col("previous.page_id"))
                       .when(F.col("next.host") == F.col("host"), F.col("next.page_id")).alias("other_id"))


def _parsed(pages: DataFrame) -> DataFrame:
    """page_id, url and lines of every page; ``own`` tells which of them its markup puts into the article."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.string()), ("own", pa.bool_())]))
        for b in batches:
            lines = [[{"line": t, "own": o} for t, o in page_lines(p)] for p in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(lines, kind)],
                                             names=["page_id", "url", "lines"])

    return pages.select("page_id", "url", "html").mapInArrow(
        parse, "page_id long, url string, lines array<struct<line:string,own:boolean>>")


def differences(parsed: DataFrame) -> DataFrame:
    """page_id and, for each line, whether to keep it, of all pages where comparing with the neighbour tells more than markup.

    Lines are compared by 64-bit hashes, so no text moves.
    """
    url = F.coalesce("url", F.lit(""))
    hashed = stored(parsed.select(
        "page_id", F.lower(F.regexp_extract(url, r"^(?:\w+:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:\w+:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.transform("lines.line", lambda x: F.xxhash64(x)).alias("hashes"), F.col("lines.own").alias("own")), "page-line-hashes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, *columns = (c.to_pylist() for c in b.columns)
            kept = [(i, k) for i, lines, own, other in zip(ids, *columns) if (k := kept_lines(lines, own, other)) != _by_markup(own)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.int64()),
                                              pa.array([k for _, k in kept], pa.list_(pa.bool_()))], names=["page_id", "kept"])

    others = hashed.select(F.col("page_id").alias("other_id"), F.col("hashes").alias("other"))
    return (hashed.select("page_id", "hashes", "own").join(neighbours(hashed), "page_id").join(others, "other_id")
            .select("page_id", "hashes", "own", "other").mapInArrow(compare, "page_id long, kept array<boolean>"))


def _by_markup(own: list[bool]) -> list[bool]:
    return own if any(own) else [True] * len(own)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; pages without text have an empty one.

    Null URLs stand for one host without paths.  page_id must be unique.  Pages
    are parsed twice: to compare them, and for the text, which then need not be
    stored in between.  A page alone on its host has its article, or else all lines.
    """
    ship_package(pages.sparkSession)
    parsed = _parsed(pages)
    compared = stored(differences(parsed), "page-differences")
    marked = F.exists("lines", lambda x: x["own"])
    lines = (parsed.withColumn("marked", marked).join(compared, "page_id", "left")
             .select("page_id", "url", F.filter("lines", lambda x, i: F.coalesce(
                 F.get("kept", i), x["own"] | ~F.col("marked")))["line"].alias("lines")))
    return lines.select("page_id", "url", F.array_join("lines", "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
