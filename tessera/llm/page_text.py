"""Main text of web pages, by comparison with the nearest page of the same host and by markup.

A page is cut into lines, one for each block of text.  Menus, footers, forms,
adverts and the like are left out by their element or class.  Every page is then
paired with the page of the same host whose URL path shares the longest beginning
with its own, and the lines of both are aligned by their longest common
subsequence.  Lines that both have are site furniture and are deleted.  A check by
markup follows: a line that one of the two pages marks as part of its article
stays, as two articles may quote the same passage or be copies of each other.

Defined results for odd rows: a null page has the empty text; a page without URL
shares a host with no other; repeated rows each give a row, and are not compared
with each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ordering import ranked
from tessera.session import store

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that flow within a block; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
FURNITURE = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark an element as no article text.
FURNITURE_LABELS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu nav navbar navigation newsletter notice popup promo related share sharing"
    " sidebar social sponsored subscribe toolbar widget contentinfo complementary search".split()
)

#: Those that also stand in class names of article text, such as ``section-header``; inside an article only the whole name counts.
AMBIGUOUS_LABELS = frozenset(
    "banner complementary footer header masthead menu nav navigation notice promo related search share sharing social toolbar widget".split()
)
#: Cells of an alignment table that is kept whole.
TABLE_CELLS = 1 << 26


def _furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _LABELS.findall(attributes)).lower()
    words = FURNITURE_LABELS.intersection(re.split(r"[^a-z]+", names))
    return bool(words - AMBIGUOUS_LABELS if in_article else words) or not FURNITURE_LABELS.isdisjoint(names.split())


def page_lines(page: str | None) -> tuple[list[str], list[bool]]:
    """Text blocks of the page without furniture, and which of them lie inside an article."""
    tags = []
    closed_by: dict[int, int] = {}
    open_tags: dict[str, list[int]] = {}
    for m in _TAG.finditer(page or ""):
        name = (m[3] or "").lower()
        if name and name not in VOID:
            if not m[2]:
                open_tags.setdefault(name, []).append(len(tags))
            elif open_tags.get(name):
                closed_by[open_tags[name].pop()] = len(tags)
        tags.append((m.start(), m.end(), name, m[2], m[4]))
    lines: list[str] = []
    in_article: list[bool] = []
    parts: list[str] = []
    article_end = skip_to = -1
    at = 0

    def finish() -> None:
        words = html.unescape("".join(parts)).split()
        parts.clear()
        if words:
            lines.append(" ".join(words))
            in_article.append(article_end >= 0)

    for i, (begin, end, name, closing, attributes) in enumerate(tags):
        if i > skip_to:
            parts.append(page[at:begin])
        at = end
        if i <= skip_to or not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            finish()
        if closing:
            if i == article_end:
                article_end = -1
        elif i in closed_by:
            if _furniture(name, attributes or "", article_end >= 0):
                skip_to = closed_by[i]
            elif name in ("article", "main") and article_end < 0:
                article_end = closed_by[i]
    parts.append((page or "")[at:])
    finish()
    return lines, in_article


def blocks(page: str | None) -> tuple[list[str], list[str]]:
    """Text blocks inside the page's articles and outside them, without furniture."""
    found = list(zip(*page_lines(page)))
    return [line for line, inside in found if inside], [line for line, inside in found if not inside]


def _alignment_rows(a: list[str], b: list[str]) -> Iterator[int]:
    """Rows of the usual table of common lengths, each as the bits of one integer.

    A zero bit marks a column at which the common length grows.
    """
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    repeated = {line: sum(1 << j for j in at) for line, at in places.items() if len(at) > 64}  # few lines can be so frequent
    full = v = (1 << len(b)) - 1
    yield v
    for line in a:
        if line in places:
            u = v & (repeated.get(line) or sum(1 << j for j in places[line]))
            v = (v + u | v - u) & full
        yield v


def _common_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    *_, last = _alignment_rows(a, b)
    bits = np.frombuffer(last.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate(([0], np.cumsum(1 - np.unpackbits(bits, bitorder="little", count=len(b)).astype(np.int64))))


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    A table too large to keep is halved where the best alignment crosses its
    middle row (Hirschberg, 1975), so memory follows the lines, not their product.
    """
    if len(a) > 1 and len(a) * len(b) > TABLE_CELLS:
        half = len(a) // 2
        both = _common_lengths(a[:half], b) + _common_lengths(a[:half - 1:-1], b[::-1])[::-1]
        cut = int(both.argmax())
        return common_lines(a[:half], b[:cut]) + [half + i for i in common_lines(a[half:], b[cut:])]
    rows = list(_alignment_rows(a, b))
    found = []
    i, j = len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [page_lines(page) for page in batch["html"]]
        yield batch[["page_id", "url"]].assign(
            text=["\n".join(lines) for lines, _ in found],
            lines=[b"".join(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest() for line in lines) for lines, _ in found],
            in_article=[bytes(inside) for _, inside in found],
        )


def furniture_lines(own: list[int], in_article: bytes, other: list[int], other_in_article: bytes) -> list[int]:
    """Positions of the lines that a page shares with another, but for those in the article of either."""
    elsewhere = {line for line, inside in zip(other, other_in_article) if not inside}
    return [i for i in common_lines(own, other) if not in_article[i] and own[i] in elsewhere]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["lines", "in_article", "other_lines", "other_in_article"]
    for batch in batches:
        shared = [
            furniture_lines(np.frombuffer(a, np.int64).tolist(), x, np.frombuffer(b, np.int64).tolist(), y)
            for a, x, b, y in batch[names].itertuples(index=False)
        ]
        found = pd.DataFrame({"row": batch["row"], "shared": shared})
        yield found[found["shared"].map(len) > 0]


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``row, other``: for each row, the row of the same host with the nearest URL path.

    In path order, the path that shares the longest beginning with a page's own
    is next to it, before or after.
    """
    host, path = (F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", part) for part in (1, 2))
    keys = pages.where("url is not null").select("row", F.lower(host).alias("host"), path.alias("path"))
    order = ranked(keys, "host", "path", "row", label="page_order")
    sides = [
        order.select(
            (F.col("rank") + step).alias("rank"), F.col("host").alias("near_host"),
            F.struct(F.lit(step).alias("step"), F.col("row"), F.col("path")).alias("near"),
        )
        for step in (1, -1)
    ]
    near = order.join(sides[0].unionByName(sides[1]), "rank").where("host = near_host and path <> near.path")
    common = F.expr(
        "aggregate(sequence(1, greatest(1, least(length(path), length(near.path)))), 0,"
        " (n, i) -> if(n = i - 1 and substr(path, i, 1) = substr(near.path, i, 1), i, n))"
    )
    best = F.max_by("near.row", F.struct(common, F.col("near.step")))
    return near.groupBy("row").agg(best.alias("other"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``."""
    ident = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"
    parsed = pages.select("page_id", "url", "html").mapInPandas(_parse, f"{ident}, text string, lines binary, in_article binary")
    parsed = store(parsed.withColumn("row", F.monotonically_increasing_id()), "page_lines")
    lines = parsed.where("text <> ''").select("row", "lines", "in_article")
    others = lines.withColumnsRenamed({"row": "other", "lines": "other_lines", "in_article": "other_in_article"})
    # Lines are compared by their hashes, so no text is shuffled for it.
    compared = nearest_pages(parsed).join(lines, "row").join(others, "other").mapInPandas(_compare, "row long, shared array<int>")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("shared", i))
    return (
        parsed.join(store(compared, "shared_lines"), "row", "left")
        .select("page_id", "url", F.when(F.col("shared").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
