"""Main text of web pages, without what a site repeats around it."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import Scratch, map_batches

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+>", re.S | re.I)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table "
    "tbody tfoot thead tr ul".split())
#: Elements that hold blocks, which a site may repeat from page to page.
HOLDERS = frozenset("aside center details dialog div dl fieldset figure header menu ol section table ul".split())
SPACED = frozenset("br td th hr img option".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold a page's own text, and first parts of class, id and role names that say so.
ASIDE = frozenset("aside button dialog footer form head menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination pager popup promo promotion related replies respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Further parts of such names. Inside an article, "search-form" is an aside and "search-methods" is not.
ASIDE_PARTS = ASIDE_NAMES | frozenset(
    "area articles bar block body bottom box button buttons center container content count form group header icon icons "
    "inner item items label left link links list message outer panel posts primary right row secondary section signup "
    "slot thread title top unit wrap wrapper".split())


def _is_aside(tag: str, rest: str, in_article: bool) -> bool:
    if tag in ASIDE:
        return True
    if not rest or tag in ("article", "main", "body", "html"):
        return False
    if HIDDEN.search(rest):
        return True
    names = " ".join(a or b or c for a, b, c in NAMED.findall(rest)).lower().split()
    for first, *others in (re.split(r"[-_]+", name) for name in names):
        if first in ASIDE_NAMES and (not in_article or all(part in ASIDE_PARTS or part.isdigit() for part in others)):
            return True
    return False


def article(blocks: list[str], homes: list[int]) -> str:
    """The blocks of a page that are its article, one a line.

    They are those in ``article`` elements if these hold at least half of the text; smaller ones are
    teasers or comments. Of the rest, they are those in ``main`` by the same measure, or else all.
    """
    for home in (2, 1):
        inside = sum(len(b) for b, h in zip(blocks, homes) if h == home)
        if inside and 2 * inside >= sum(len(b) for b, h in zip(blocks, homes) if h <= home):
            return "\n".join(b for b, h in zip(blocks, homes) if h == home)
    return "\n".join(b for b, h in zip(blocks, homes) if h < 2)


def blocks_of(html: str) -> tuple[list[str], list[int], list[tuple[int, int, int]]]:
    """Text blocks of a page, the home of each, and (first, end, hash) of each subtree that holds some of them.

    A home is 2 in an ``article`` element, 1 in ``main`` and 0 elsewhere. Menus, footers, forms and
    the like are left out. An element that is never closed ends with the element around it.
    """
    blocks: list[str] = []
    homes: list[int] = []
    held: list[tuple[int, int, str]] = []
    now: list[str] = []
    stack: list[tuple[str, bool, int, int]] = []  # tag, left out, home, blocks before it
    out, home, at = False, 0, 0

    def flush() -> None:
        text = " ".join("".join(now).split())
        now.clear()
        if text:
            blocks.append(text)
            homes.append(home)

    def close(depth: int) -> None:
        nonlocal out, home
        flush()
        while len(stack) > depth:
            tag, _, _, before = stack.pop()
            if tag in HOLDERS and before < len(blocks):
                held.append((before, len(blocks), tag))
        out, home = (stack[-1][1], stack[-1][2]) if stack else (False, 0)

    for m in TOKEN.finditer(html):
        if not out and at < m.start():
            text = html[at:m.start()]
            now.append(unescape(text) if "&" in text else text)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in SPACED:
            now.append(" ")
        if tag in VOID:
            continue
        aside = not out and _is_aside(tag, m["rest"], home > 0)
        if tag in BLOCKS or aside:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "tr", "dd", "dt") or stack and stack[-1][0] == "p":
                close(len(stack) - 1)
            flush()
            out = out or aside
            home = max(home, 2 if tag == "article" else 1 if tag == "main" else 0)
            stack.append((tag, out, home, len(blocks)))
    if not out and at < len(html):
        now.append(unescape(html[at:]))
    close(0)
    subtrees = {(first, end): xxh3_64_intdigest("\n".join([tag, *blocks[first:end]]).encode(errors="replace")) - (1 << 63)
                for first, end, tag in held}
    return blocks, homes, [(*span, digest) for span, digest in subtrees.items()]


def main_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """(page_id, url, text): the article of every page, one line a block.

    Each page is parsed once. Subtrees that hold text are hashed and counted per host;
    one that recurs among at least ``min_pages`` different texts of its host belongs to
    the site and is deleted. Single paragraphs and headings never are, and copies of one
    page count once, so quoted passages and copied articles stay whole. What is left
    decides where the article stands (``article``). White space in a block becomes one space.

    Null and empty pages have an empty text. Pages without a url are on no host and
    lose no subtree. Repeated rows each give a row; other columns are not read. An
    empty table gives no rows.
    """
    scratch = Scratch(pages.sparkSession, "web-text")
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("bigint").alias("page_id"),
                        F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    held = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())]))

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, homes, subtrees = [], [], []
        for html in batch.column(3).to_pylist():
            blocks, places, spans = blocks_of(html)
            texts.append("\n".join(blocks) if spans else article(blocks, places))
            homes.append(bytes(places) if spans else None)
            subtrees.append([dict(zip(("first", "end", "hash"), s)) for s in spans])
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(homes, pa.binary()), pa.array(subtrees, held)],
            ["row", "page_id", "url", "text", "homes", "subtrees"])

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for text, homes, spans in zip(*(c.to_pylist() for c in batch.columns[2:])):
            gone = bytearray(len(homes))
            for span in spans or ():
                gone[span["first"]:span["end"]] = b"\1" * (span["end"] - span["first"])
            kept = [(b, h) for b, h, g in zip(text.split("\n"), homes, gone) if not g]
            texts.append(article([b for b, _ in kept], [h for _, h in kept]))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    parsed = scratch.write(map_batches(rows, parse, "row bigint, page_id bigint, url string, text string, homes binary, "
                                       "subtrees array<struct<first:int,end:int,hash:bigint>>"), compression="zstd")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    subtrees = parsed.where(F.size("subtrees") > 0).select(
        "row", host.alias("host"), F.xxhash64("text").alias("page"), F.explode("subtrees").alias("s")).where("host <> ''")
    subtrees = subtrees.select("row", "host", "page", "s.*")
    repeated = (subtrees.select("host", "hash", "page").distinct().groupBy("host", "hash").count()
                .where(F.col("count") >= min_pages).select("host", "hash", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("part")))
    # a large site repeats a subtree on all of its pages, which are dealt to many tasks
    spans = (subtrees.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(32)).cast("int"))
             .join(repeated, ["host", "hash", "part"]).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("gone")))
    plain = parsed.where(F.size("subtrees") == 0).select("page_id", "url", "text")
    checked = parsed.where(F.size("subtrees") > 0).join(spans, "row", "left").select("page_id", "url", "text", "homes", "gone")
    return plain.union(map_batches(checked, choose, "page_id bigint, url string, text string"))
