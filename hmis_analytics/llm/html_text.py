"""Main text of web pages, by structure and by comparing neighbouring pages.

A page is cut into lines at its block elements; menus, forms, scripts and
other furniture that says what it is goes with its element. Where a page
marks its article, only lines in it count.

What pages hold beside their own text they share with pages close by: within
each host pages are ordered by URL path, each one's lines are aligned with
those of the nearest URL by their longest common subsequence, and the shared
lines are deleted. Copies and near copies share their own text too, so a page
is compared with the nearest URL that is neither. A marked article loses only
short lines at its very start or end this way, such as calls to share it: a
passage that several articles quote is text of each of them.

Pages are compared by fingerprints of their lines, a small part of their
size. All pages stand in one order, cut into runs of equal length that
overlap, so no host is too large for a task and the result does not depend on
how pages are dealt to tasks.

Defined results: NULL and empty pages give an empty text; pages without a URL
are neighbours of each other; repeated rows get the same text; a page with
nothing but copies and near copies close by keeps all its lines. Very long
pages take memory in proportion to their length, and time to align in
proportion to the square of the lines they share. Columns named like a result
are replaced.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import takewhile
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hmis_analytics.llm.frames import counted, with_fields
from hmis_analytics.session import ensure_checkpoint_dir

#: Pages on either side that a page may be compared with, and pages that are compared in one go.
NEAR, RUN = 4, 512
#: Characters from which a line reads as text, not as a label.
PROSE = 40
#: Shares of a page's characters that a near copy has in common lines of text, or in common lines of any length.
ALIKE, COPIED = 0.5, 0.8

#: Elements that never hold main text, and those that do only inside an article.
FURNITURE = frozenset("nav footer aside form button select textarea iframe object svg noscript template dialog menu head".split())
OUTSIDE_ONLY = frozenset(["header"])
#: Classes, ids and roles that mark furniture, as whole names.
MARKED = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner sidebar cookie cookies cookie-banner cookie-notice notice consent popup"
    " modal comment comments comment-list menu nav navbar navigation breadcrumb breadcrumbs footer site-footer site-header masthead"
    " share share-buttons social related related-posts newsletter subscribe login search contentinfo complementary".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


#: Elements whose end tag may be left out, and the start tags that then end them; so does the end of their parent.
_CELLS, _TERMS, _OPTIONS = frozenset(["td", "th", "tr", "tbody", "tfoot"]), frozenset(["dt", "dd"]), frozenset(["option", "optgroup"])
ENDED_BY = {"li": frozenset(["li"]), "td": _CELLS, "th": _CELLS, "tr": _CELLS - {"td", "th"}, "dt": _TERMS, "dd": _TERMS, "option": _OPTIONS}


class _Skipped:
    """An element of furniture that is being skipped."""

    def __init__(self, name: str):
        self.name, self._same, self._inner = name, 1, 0

    def ends_before(self, name: str, closes: bool) -> bool:
        """Whether a tag shows that the element has ended without an end tag of its own."""
        if self.name != "p" and self.name not in ENDED_BY:
            return False
        if name in INLINE or name in VOID and self.name != "p" or name == self.name and closes:
            return False
        if closes:
            self._inner -= 1
            return self._inner < 0
        if self._inner == 0 and (self.name == "p" or name in ENDED_BY[self.name]):
            return True
        self._inner += name not in ENDED_BY and name != "p"
        return False

    def ends_with(self, name: str, closes: bool) -> bool:
        """Whether a tag is the element's own end."""
        if name == self.name and not self._inner:
            self._same += -1 if closes else 1
        return self._same == 0


def page_lines(page: str) -> tuple[list[str], bool]:
    """The lines of a page without furniture, and whether they are those of a marked article."""
    inside: list[str] = []
    outside: list[str] = []
    held: list[str] = []
    skipped: _Skipped | None = None
    articles, seen = 0, False

    def end_line() -> None:
        line = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if line:
            (inside if articles else outside).append(line)

    at = 0
    for token in _TOKEN.finditer(page):
        if not skipped:
            held.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closes, empty = bool(token["close"]), (token["rest"] or "").endswith("/")
        if skipped:
            # What holds the page's article, or was never closed before it, is no furniture.
            holds_article = not closes and not seen and name in ARTICLE or skipped.name == "head" and name == "body"
            if not holds_article and not skipped.ends_before(name, closes):
                if not empty and skipped.ends_with(name, closes):
                    skipped = None
                continue
            skipped = None
        if name not in INLINE:
            end_line()
        if closes:
            articles -= name in ARTICLE and articles > 0
            continue
        marks = {mark.lower() for found in _MARKS.findall(token["rest"]) for value in found for mark in value.split()}
        furniture = name in FURNITURE or name in OUTSIDE_ONLY and not articles or not MARKED.isdisjoint(marks)
        if name in ARTICLE and (not furniture or not seen):
            articles, seen = articles + 1, True
        elif furniture and name not in VOID and name not in ("html", "body") and not empty:
            end_line()
            skipped = _Skipped(name)
    if not skipped:
        held.append(page[at:])
    end_line()
    return (inside, True) if inside else (outside, False)


def _reach(lines: list[int], other: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``other`` and each prefix of ``lines``."""
    places: dict[int, int] = {}
    for i, line in enumerate(lines):
        places[line] = places.get(line, 0) | 1 << i
    # Bit i of the row is 0 where line i makes the subsequence with the other's lines so far longer.
    row = full = (1 << len(lines)) - 1
    for line in other:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & full
    bits = np.frombuffer((row ^ full).to_bytes(len(lines) // 8 + 1, "little"), "u1")
    return np.append(0, np.cumsum(np.unpackbits(bits, count=len(lines), bitorder="little"), dtype="i8"))


def common_lines(lines: list[int], other: list[int], start: int = 0) -> list[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``, counted from ``start``.

    The other's lines are halved, and ``lines`` cut where both halves share
    most with it, so memory stays linear.
    """
    head = len(list(takewhile(lambda pair: pair[0] == pair[1], zip(lines, other, strict=False))))
    tail = len(list(takewhile(lambda pair: pair[0] == pair[1], zip(lines[head:][::-1], other[head:][::-1], strict=False))))
    found = [*range(start, start + head)]
    middle, rest = lines[head : len(lines) - tail], other[head : len(other) - tail]
    known = set(middle)
    rest = [line for line in rest if line in known]
    if len(rest) == 1:
        found.append(start + head + middle.index(rest[0]))
    elif rest:
        half = len(rest) // 2
        cut = int(np.argmax(_reach(middle, rest[:half]) + _reach(middle[::-1], rest[half:][::-1])[::-1]))
        found += common_lines(middle[:cut], rest[:half], start + head)
        found += common_lines(middle[cut:], rest[half:], start + head + cut)
    return found + [*range(start + len(lines) - tail, start + len(lines))]


def furniture_lines(lines: list[int], sizes: list[int], article: bool, neighbours: list[list[int]]) -> list[int]:
    """Places of the lines shared with the first neighbour that is no copy or near copy."""
    size = sum(sizes)
    for other in neighbours:
        shared = common_lines(lines, other)
        common = [sizes[i] for i in shared]
        if sum(common) < COPIED * size and sum(n for n in common if n >= PROSE) < ALIKE * size:
            if article:
                labels = {i for i in shared if sizes[i] < PROSE}
                first = takewhile(labels.__contains__, range(len(lines)))
                shared = sorted({*first, *takewhile(labels.__contains__, range(len(lines) - 1, -1, -1))})
            return shared
    return []


def _in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Add ``place``, each row's number in the order of ``keys``; only one count per partition reaches the driver."""
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("id", 33)
    counts = sorted(dealt.groupBy(partition.alias("p")).count().collect())
    starts = np.cumsum([0, *(c["count"] for c in counts)]).tolist()
    offsets = rows.sparkSession.createDataFrame([(c["p"], at) for c, at in zip(counts, starts, strict=False)], "p long, start long")
    in_partition = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.join(F.broadcast(offsets), partition == F.col("p")).withColumn("place", F.col("start") + in_partition).drop("id", "p", "start")


def shared_lines(pages: DataFrame) -> DataFrame:
    """(url, page, furniture): the places of lines that a page shares with its nearest URL, where there are any.

    ``pages`` has the url, a fingerprint of the page, those of its lines, their
    sizes, and whether they are an article's.
    """
    path = [F.regexp_extract("url", r"^[a-z]*:?//([^/?#]*)", 1), F.regexp_extract("url", r"^[a-z]*:?//[^/?#]*([^?#]*)", 1)]
    ordered = _in_order(pages.select("*", path[0].alias("host"), path[1].alias("path")), "host", "path", "url", "page")
    # Each run of pages also holds its neighbours' nearest ones.
    runs = F.array_distinct(F.array(*(F.floor((F.col("place") + by) / RUN) for by in (-NEAR, 0, NEAR))))

    def compare(run: pa.Table) -> pa.Table:
        rows = sorted(run.to_pylist(), key=lambda r: r["place"])
        found = []
        for i, row in enumerate(rows):
            if row["place"] // RUN != row["run"]:
                continue
            near = [r for r in rows[max(i - NEAR, 0) : i][::-1] + rows[i + 1 : i + 1 + NEAR] if r["host"] == row["host"]]
            near.sort(key=lambda r: -len(commonprefix([r["url"], row["url"]])))
            places = furniture_lines(row["lines"], row["sizes"], row["article"], [r["lines"] for r in near])
            if places:
                found.append((row["url"], row["page"], places))
        urls, keys, places = zip(*found, strict=True) if found else ((), (), ())
        arrays = [pa.array(urls, pa.string()), pa.array(keys, pa.int64()), pa.array(places, pa.list_(pa.int32()))]
        return pa.table(arrays, ["url", "page", "furniture"])

    return ordered.withColumn("run", F.explode(runs)).groupBy("run").applyInArrow(compare, "url string, page long, furniture array<int>")


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``, the main text with its blocks joined by line ends."""
    ensure_checkpoint_dir(pages.sparkSession)
    url, page = F.coalesce(url_col, F.lit("")), F.xxhash64(html_col)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(page or "") for page in batch.column("html").to_pylist()]
            lines = [[int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little", signed=True) for x in f[0]] for f in found]
            arrays = [
                batch.column("url"),
                batch.column("page"),
                pa.array(lines, pa.list_(pa.int64())),
                pa.array([[*map(len, f[0])] for f in found], pa.list_(pa.int32())),
                pa.array([f[1] for f in found]),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["url", "page", "lines", "sizes", "article"])

    layout = "url string, page long, lines array<long>, sizes array<int>, article boolean"
    prints = pages.select(url.alias("url"), page.alias("page"), F.col(html_col).alias("html")).mapInArrow(fingerprint, layout)
    once = prints.groupBy("url", "page").agg(*(F.first(c).alias(c) for c in ("lines", "sizes", "article")))
    furniture = counted(shared_lines(once)).select(F.col("url").alias("_url"), F.col("page").alias("_page"), F.col("furniture").alias("_furniture"))
    marked = pages.join(furniture, (url == F.col("_url")) & (page == F.col("_page")), "left").drop("_url", "_page")

    def text(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for page, places in zip(batch.column(html_col).to_pylist(), batch.column("_furniture").to_pylist(), strict=True):
            gone = set(places or ())
            texts.append("\n".join(line for i, line in enumerate(page_lines(page or "")[0]) if i not in gone))
        return [pa.array(texts, pa.string())]

    found = with_fields(marked, {text_col: StringType()}, text, html_col)
    return found.select(*(c for c in found.columns if c not in (html_col, "_furniture") or c == text_col))
