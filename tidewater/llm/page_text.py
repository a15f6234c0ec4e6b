"""Main text of web pages by comparison with neighbouring pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import schema_with, stage
from tidewater.llm.words import pieces
from tidewater.session import ship_package

#: The rest of a tag after its name.  As in browsers, a quote counts only right
#: after "=".  A tag that never ends is matched up to the end of the page, so
#: that a malformed page isn't read again from each of its tags.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b" + _ATTRIBUTES + r"(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)(" + _ATTRIBUTES + r")(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
#: Elements that a page puts around its text, and names it gives such parts.
_AROUND = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
_AROUND_WORDS = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|reply|share|sharing|sidebar|signup|social|"
    r"sponsor(?:ed)?|subscribe|widget)")
_AROUND_NAMES = re.compile(rf"(?:^|[^a-z]){_AROUND_WORDS}(?:[^a-z]|$)", re.IGNORECASE)
#: Within an article a whole name must match: a ``page-header`` there is a heading.
_WITHIN_NAMES = re.compile(rf"(?:^|[\s\"']){_AROUND_WORDS}(?:[\s\"']|$)", re.IGNORECASE)
#: Names of parts that may be longer than the text they go with.
_REPLIES = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|related|replies|reply)(?:[^a-z]|$)", re.IGNORECASE)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SPACE = " \t\n\r\f\v "
_SPACES = re.compile(f"[{_SPACE}]+")

OUTSIDE, ARTICLE = 0, 1


@dataclass
class _Block:
    """A form or named element, and how much text it holds."""

    at: int
    before: int  # characters of text before it
    replies: bool
    size: int | None = None
    main: bool = False
    article: bool = False


def text_lines(page: str) -> list[tuple[str, int]]:
    """The lines of text of a page, each with its place.

    A line is the text of a block, with character references decoded and white
    space turned into single spaces.  Text that the markup declares to be a
    menu, header, footer, sidebar, notice, advert, form, comment or the like is
    left out.  The place is ARTICLE inside an article or main element.

    Forms and names such as ``no-sidebar`` also stand around whole pages.  So a
    form or named block stays if it holds the main element, most of the page's
    text (comments and the like only if no article is outside such blocks), or
    an article when there is none outside.
    """
    lines, blocks, size = _read_lines(page, frozenset())
    spoken = any(place == ARTICLE for _, place in lines)
    kept = frozenset(x.at for x in blocks if x.main or x.article and not spoken
                     or 2 * x.size > size and not (x.replies and spoken))
    return _read_lines(page, kept)[0] if kept else lines


def _read_lines(page: str, kept: frozenset[int]) -> tuple[list[tuple[str, int]], list[_Block], int]:
    """The lines of a page without the parts around its text, the forms and
    named blocks among those parts, and the characters of text in all.  Blocks
    that begin at a place in ``kept`` aren't such parts."""
    lines: list[tuple[str, int]] = []
    words: list[str] = []
    open_tags: list[tuple[str, bool, bool, _Block | None]] = []  # name, around the text, within an article
    blocks: list[_Block] = []
    unclosed: Counter[str] = Counter()  # how many open tags have a name
    around = article = 0
    at = size = 0

    def close_line():
        if words:
            line = _SPACES.sub(" ", html.unescape("".join(words))).strip(_SPACE)
            words.clear()
            if line:
                lines.append((line, ARTICLE if article else OUTSIDE))

    for mark in _MARKUP.finditer(page):
        if mark[3] and page[mark.end() - 1] != ">":
            break  # a tag that never ends is text
        if mark.start() > at:
            text = page[at:mark.start()]
            size += len(text.strip(_SPACE))
            if not around:
                words.append(text)
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_line()
        if mark[2]:
            if unclosed[name]:
                place = next(k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name)
                close_line() if any(x[1] or x[2] for x in open_tags[place:]) else None
                around -= sum(x[1] for x in open_tags[place:])
                article -= sum(x[2] for x in open_tags[place:])
                for tag, *_, block in open_tags[place:]:
                    unclosed[tag] -= 1
                    if block:
                        block.size = size - block.before
                del open_tags[place:]
        elif name not in _VOID and not mark[4].endswith("/"):
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
                *_, block = last = open_tags.pop()
                around -= last[1]
                unclosed[name] -= 1
                if block:
                    block.size = size - block.before
            main = name in ("article", "main")
            named = " ".join(_NAMES.findall(mark[4]))
            around_tag = name in _AROUND and not (name == "header" and article)
            hidden = bool(_HIDDEN.search(mark[4]))
            out = (name not in ("html", "body") and not main and mark.start() not in kept
                   and (around_tag or hidden or bool((_WITHIN_NAMES if article else _AROUND_NAMES).search(named))))
            block = None
            if out:
                close_line()
                if not hidden and (name == "form" or not around_tag):
                    block = _Block(mark.start(), size, bool(_REPLIES.search(named)))
                    blocks.append(block)
            elif main and around and all(x[3] for x in open_tags if x[1]):
                for *_, outer in open_tags:
                    if outer:
                        outer.main |= name == "main"
                        outer.article = True
            open_tags.append((name, out, main, block))
            unclosed[name] += 1
            around += out
            article += main
    size += len(page[at:].strip(_SPACE))
    if not around:
        words.append(page[at:])
    close_line()
    for block in blocks:
        if block.size is None:
            block.size = size - block.before
    return lines, blocks, size


def shared_lines(left: list[str], right: list[str]) -> set[int]:
    """Places in ``left`` of a longest common subsequence with ``right``.

    Bit-parallel: each row of the usual table is one integer whose unset bits
    mark where the length grows.  Equal ends are cut off first.
    """
    start = 0
    while start < min(len(left), len(right)) and left[start] == right[start]:
        start += 1
    end = 0
    while end < min(len(left), len(right)) - start and left[-1 - end] == right[-1 - end]:
        end += 1
    found = {*range(start), *range(len(left) - end, len(left))}
    other = right[start:len(right) - end]
    places: dict[str, int] = {}
    for k, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << k
    own = [k for k in range(start, len(left) - end) if left[k] in places]
    full = (1 << len(other)) - 1
    rows, row = [], full
    for k in own:
        rows.append(row)
        both = row & places[left[k]]
        row = ((row + both) | (row - both)) & full
    length = lambda bits, upto: upto - (bits & ((1 << upto) - 1)).bit_count()
    upto = len(other)
    for k, before in zip(reversed(own), reversed(rows), strict=True):
        if length(before, upto) < length(row, upto):  # the line is needed for this length
            found.add(k)
            while upto and length(row, upto - 1) == length(row, upto):
                upto -= 1
            upto -= 1
        row = before
    return found


def _in_order(pages: DataFrame) -> DataFrame:
    """Number the pages of all hosts by host and path, in ``_place``."""
    order = ["_host", "_path", "url", "_row"]
    ranked = stage(pages.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "page_order")
    part = F.shiftright("_place", 33)
    sizes = {r.part: r.n for r in ranked.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before = [0]
    for k in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(k, 0))
    starts = F.array(*(F.lit(n).cast("long") for n in before))
    return ranked.withColumn("_place", starts[part.cast("int")] + F.col("_place").bitwiseAND(F.lit(2**33 - 1)))


def extract_text(pages: DataFrame, block: int = 200, reach: int = 3) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``).

    The pages of a host are ordered by path, and each is paired with the nearest
    one in that order, of up to ``reach`` on either side, that shares lines with
    it.  Pages of equal text count as one there, and both pages of a pair must
    have text besides the shared lines, so a copy doesn't lose its whole text to
    the other.  The text lines of both are aligned by a longest common subsequence, and
    the lines that they share are deleted as part of the site's frame.  Lines within an article or
    main element stay even if shared, since pages also quote and copy each
    other; parts that the markup declares to be menus, adverts, comments and
    the like go in any case (see :func:`text_lines`).  A page without a
    neighbour keeps its other lines.  Only pages with lines outside an article
    have something to compare, so only those are paired and shuffled.  They are
    compared in ranges of ``block`` pages, which overlap by ``reach``, so neither
    a large host nor the edge of a range changes a page's partner.

    Returns the columns of ``pages`` but for ``html``, with ``text`` (lines
    joined by a line feed, empty if none) and ``n_chars``, which replace columns
    of these names.  A null html is an empty page; null urls share a host.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    address = lambda part: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^(?:[^/?#]*://)?([^/?#]*)([^?#]*?)/?(?:[?#].*)?$", part)
    pages = pages.select(*keep, "html", F.lower(address(1)).alias("_host"), address(2).alias("_path"))
    line_type = "array<struct<line:string,place:int>>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "html"):
                lines = [[{"line": a, "place": b} for a, b in text_lines(page or "")] for page in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in [*keep, "_host", "_path"]),
                     pa.array(lines, pa.list_(pa.struct([("line", pa.string()), ("place", pa.int32())])))],
                    [*keep, "_host", "_path", "_lines"])

    def parsed(rows: DataFrame) -> DataFrame:
        schema = rows.select(*keep, "_host", "_path").schema
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        return rows.mapInArrow(parse, f"{fields}, _lines {line_type}")

    comparable = F.exists("_lines", lambda x: x["place"] == OUTSIDE)
    placed = F.transform("_lines", lambda x: F.concat_ws("\t", x["line"], x["place"].cast("string")))
    text_key = F.sha2(F.concat_ws("\n", "_host", placed), 256)
    rest = stage(parsed(pages).where(comparable).withColumn("_row", F.monotonically_increasing_id())
                 .withColumn("_key", text_key), "page_lines")
    outside = F.transform(F.filter("_lines", lambda x: x["place"] == OUTSIDE), lambda x: x["line"])
    texts = rest.groupBy("_key").agg(F.min(F.struct("_host", "_path", "url", "_row")).alias("first")).select("first.*")
    near = _in_order(texts).select("_row", "_place")
    ranges = F.array_distinct(F.array(*(F.floor((F.col("_place") + k) / block) for k in (-reach, 0, reach))))
    article = F.exists("_lines", lambda x: x["place"] == ARTICLE)
    dealt = (rest.select("_row", "_key", "_host", outside.alias("_outside"), article.alias("_article")).join(near, "_row")
             .withColumn("_range", F.explode(ranges)))

    def compare(table: pa.Table) -> pa.Table:
        """Find the lines that each page of a range shares with its partner."""
        rows, found = sorted(table.to_pylist(), key=lambda x: x["_place"]), []
        for k, page in enumerate(rows):
            if page["_place"] // block != page["_range"]:
                continue
            for at in (k + side * step for step in range(1, reach + 1) for side in (-1, 1)):
                if 0 <= at < len(rows) and rows[at]["_host"] == page["_host"]:
                    shared = shared_lines(page["_outside"], rows[at]["_outside"])
                    if shared and all(x["_article"] or len(x["_outside"]) > len(shared) for x in (page, rows[at])):
                        found.append({"_key": page["_key"], "_shared": sorted(shared)})
                        break
        return pa.Table.from_pylist(found, pa.schema([("_key", pa.string()), ("_shared", pa.list_(pa.int32()))]))

    shared = dealt.groupBy("_range").applyInArrow(compare, "_key string, _shared array<int>")
    paired = rest.join(shared, "_key", "left").select(*keep, "_lines", "_shared")

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lines, shared_places in zip(batch.column("_lines"), batch.column("_shared"), strict=True):
                lines = lines.as_py()
                outer = [k for k, x in enumerate(lines) if x["place"] == OUTSIDE]
                gone = {outer[k] for k in shared_places.as_py() or ()}
                texts.append("\n".join(x["line"] for k, x in enumerate(lines) if k not in gone))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*keep, "text", "n_chars"])

    compared = paired.mapInArrow(difference, schema_with(pages.select(*keep), text="string", n_chars="long"))
    text = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    complete = parsed(pages).where(~comparable).select(*keep, text.alias("text"))
    return complete.withColumn("n_chars", F.length("text").cast("long")).unionByName(compared)
