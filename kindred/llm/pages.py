"""Main text of web pages: by their markup, and by what repeats on their host.

Menus, adverts, forms and the like are recognised by their elements and class
names.  If a page marks its article, the rest of the page is left out.  The text
left out of articles, and all text of pages that mark none, goes to its host, a
large one in groups of pages: the words of a group are joined to one stream, a
suffix array brings equal stretches together, and their page counts are summed
over the groups.  Stretches found on several pages belong to the host.

Pages without a marked article lose these stretches; what is left are their own
runs.  A marked article loses the blocks that consist of such stretches only, if
they are no paragraphs, headings and the like: a notice that the host shows
elsewhere, pasted between two paragraphs.  Paragraphs stay whatever repeats them,
as adverts and footers may quote an article, and articles each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.hashing import MIX
from kindred.settings import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|lang)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = frozenset("nav header footer aside form button select dialog menu head".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer comment comments disqus respond replies "
    "related recommended share sharing social popup modal login search widget complementary contentinfo pagination toolbar skip".split())
#: Words that say where or how an element stands, not what it is.
NEUTRAL_NAMES = frozenset("site page main global top bottom left right inner outer area bar block box container wrapper section list item items form links buttons text".split())
MAIN_NAMES = frozenset("main articlebody".split())
#: Elements whose names never make them unwanted: an article's headings are named after what they are about.
NEVER_NAMED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: Elements whose id tells what they are; other ids are targets of links.
CONTAINERS = frozenset("div section ul ol dl table".split())
#: Elements whose text is the article's own; other blocks of an article may be its host's.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre".split())
#: Words a stretch needs to count as repeated; the end of a block counts as a word.
REPEATED_WORDS = 8
#: Pages a stretch must be on.
REPEATED_PAGES = 3
#: Pages of one host whose stretches are counted at once, about.
HOST_PAGES = 512
#: Bits of the filter that tells which articles may have a block of their host's.
FILTER_BITS = 1 << 24


@dataclass
class PageText:
    """Blocks inside the marked article, or all blocks if nothing is marked; the numbers of those in a marked article
    that are no prose; what is left out beside a marked article; the language the page declares."""

    blocks: list[str] = field(default_factory=list)
    doubtful: list[int] = field(default_factory=list)
    left_out: list[str] = field(default_factory=list)
    marked: bool = False
    language: str | None = None


def is_unwanted(name: str, found: dict[str, str]) -> bool:
    """Whether an element's class, role, item property or id names a part that is no article.

    A name of several words counts only if each of them does or is neutral:
    ``cookie-notice`` and ``site-header``, but not ``related-work`` or ``share-price``.
    """
    if name in NEVER_NAMED:
        return name == "article" and not {"comment", "comments"}.isdisjoint(found.get("class", "").split())
    for value in (v for k, v in found.items() if k != "lang" and (k != "id" or name in CONTAINERS)):
        for words in (set(re.findall(r"[a-z]{2,}", part)) for part in value.split()):
            if words & NOT_TEXT_NAMES and words <= NOT_TEXT_NAMES | NEUTRAL_NAMES:
                return True
    return False


def read_page(html: str) -> PageText:
    """Text blocks of a page without markup, scripts and the parts that are no article."""
    inside, outside, unwanted_text, page = [], [], [], PageText()
    run: list[str] = []
    skipped_run: list[str] = []
    depth = 0  # open main elements
    skipped, nested = "", 0  # the element being skipped, and how many of its name are open
    holder = ""  # the element that the current block began in

    def close() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            if depth and holder not in PROSE:
                page.doubtful.append(len(inside))
            (inside if depth else outside).append(text)

    def close_skipped() -> None:
        text = " ".join(unescape("".join(skipped_run)).split())
        skipped_run.clear()
        if text:
            unwanted_text.append(text)

    at = 0
    for tag in MARKUP.finditer(html):
        (skipped_run if skipped else run).append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if skipped and name and name not in INLINE:
            close_skipped()
        if not name:
            continue
        closing, void = bool(tag[2]), name in VOID or tag[4].endswith("/")
        found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(tag[4])} if tag[4] and not closing else {}
        if name == "html" and found.get("lang"):
            page.language = found["lang"]
        names = set(re.split(r"[^a-z0-9]+", " ".join(v for k, v in found.items() if k != "lang")))
        main = name in ("article", "main") or bool(names & MAIN_NAMES)
        unwanted = name in NOT_TEXT or bool(found) and is_unwanted(name, found)
        if skipped:
            if name == skipped and not void:
                nested += -1 if closing else 1
            # an article is no part of a menu or header that was never closed, nor any block part of an open paragraph
            if nested <= 0 or main and not closing and not unwanted and skipped in ("nav", "header", "head", "footer") or skipped == "p" and name not in INLINE and name != "br":
                skipped = ""
                if closing:
                    continue
            else:
                continue
        if name not in INLINE:
            if name == "br":
                run.append(" ")
            else:
                close()
                holder = "" if closing else name
        if unwanted and not closing and not void:
            close()
            skipped, nested = name, 1
        elif name in ("article", "main"):
            depth = max(depth + (-1 if closing else 1), 0)
    (skipped_run if skipped else run).append(html[at:])
    close()
    close_skipped()
    page.marked = bool(inside)
    page.blocks = inside or outside
    page.left_out = outside + unwanted_text if inside else []
    return page


def host_of(url: str) -> object:
    """The host of an address column in lower case, without port; empty for null."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def count_stretches(tokens: np.ndarray, page: np.ndarray, words: int = REPEATED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different stretch of ``words`` tokens, and how many pages have the stretch.

    ``tokens`` are positive; ``page`` never falls.  The suffixes are ranked by
    prefix doubling, and equal ranks are equal stretches.
    """
    rank, depth = np.append(tokens, np.zeros(words, np.int64)), 1
    ends = np.searchsorted(page, page, "right")
    while depth < words and len(tokens):
        step = min(depth, words - depth)
        follow = np.where(np.arange(len(tokens)) + step < ends, rank[np.arange(len(tokens)) + step], 0)
        rank[: len(tokens)] = np.unique(rank[: len(tokens)] * (int(rank.max()) + 1) + follow, return_inverse=True)[1] + 1
        depth += step
    whole = np.flatnonzero(np.arange(len(tokens)) + words <= ends)
    array = whole[np.lexsort((page[whole], rank[whole]))]
    new = np.diff(rank[array], prepend=0) != 0
    new_page = new | (np.diff(page[array], prepend=-1) != 0)
    return array[new], np.bincount(np.cumsum(new)[new_page] - 1, minlength=int(new.sum()))


def words_of(pages: list[list[str]]) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """The words of each page with a mark after each block, a hash of every word, and the page of every word."""
    words = [[w for block in blocks for w in (*block.split(), "\n")] for blocks in pages]
    known = {w: xxhash.xxh64_intdigest(w) for w in set().union(*words)}
    return words, np.array([known[w] for own in words for w in own], np.uint64), np.repeat(np.arange(len(pages)), [len(w) for w in words])


def stretch_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of the ``REPEATED_WORDS`` words from each place on; the last places count as if zeros followed."""
    padded, out = np.append(hashes, np.zeros(REPEATED_WORDS, np.uint64)), np.zeros(len(hashes), np.uint64)
    for k in range(REPEATED_WORDS):
        out = (out ^ out >> np.uint64(29)) * MIX + padded[k : k + len(hashes)]
    return out.view(np.int64)


def own_runs(pages: list[list[str]], repeated: np.ndarray) -> list[str]:
    """Each page's blocks without the stretches whose hashes are ``repeated``; a page that would be left empty keeps everything."""
    words, hashes, page = words_of(pages)
    whole = np.arange(len(page)) + REPEATED_WORDS <= np.searchsorted(page, page, "right")
    starts = np.flatnonzero(whole & np.isin(stretch_hashes(hashes), repeated))
    edges = np.zeros(len(page) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEATED_WORDS, -1)
    covered, at, out = np.cumsum(edges[:-1]) > 0, 0, []
    for own in words:
        kept = " ".join(w for w, gone in zip(own, covered[at : at + len(own)]) if not gone and w != "\n")
        out.append(kept or " ".join(w for w in own if w != "\n"))
        at += len(own)
    return out


def end_to_end(block: str) -> np.ndarray:
    """Hashes of the stretches that make up a block, the last one overlapping; none for a block of fewer words."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in block.split()], np.uint64)
    last = len(hashes) - REPEATED_WORDS
    return stretch_hashes(hashes)[[*range(0, last, REPEATED_WORDS), last]] if last >= 0 else np.zeros(0, np.int64)


def without_host_blocks(blocks: list[str], doubtful: list[int], repeated: np.ndarray) -> str:
    """An article without the ``doubtful`` blocks that consist of ``repeated`` stretches; one that would be left empty keeps everything."""
    made_of = {i: end_to_end(blocks[i]) for i in doubtful}
    gone = {i for i, own in made_of.items() if len(own) and np.isin(own, repeated).all()}
    return " ".join([b for i, b in enumerate(blocks) if i not in gone] or blocks)


def may_be_of_host(pages: list[list[str]], bits: np.ndarray) -> np.ndarray:
    """Which pages have a block whose first and last stretch are both in the filter ``bits``."""
    split = [(i, words) for i, blocks in enumerate(pages) for words in (b.split() for b in blocks) if len(words) >= REPEATED_WORDS]
    found = np.zeros(len(pages), bool)
    if split:
        edges = [xxhash.xxh64_intdigest(w) for _, words in split for w in (*words[:REPEATED_WORDS], *words[-REPEATED_WORDS:])]
        at = stretch_hashes(np.array(edges, np.uint64))[::REPEATED_WORDS] & (FILTER_BITS - 1)
        known = (bits[at >> 6] >> (at & 63) & 1).reshape(-1, 2).all(axis=1)
        found[np.array([i for i, _ in split])[known]] = True
    return found


def filter_of(stretches: DataFrame) -> np.ndarray:
    """A filter of fixed size with one bit for each stretch; the bits are combined by Spark."""
    bit = F.expr("shiftleft(1L, cast(stretch_ & 63 as int))").alias("bit")
    words = stretches.select(F.shiftright(F.col("stretch_").bitwiseAND(F.lit(FILTER_BITS - 1)), 6).alias("word"), bit)
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text, language)`` for every page: its article as one line of text, and the language it declares.

    Null html gives an empty text.  A null address belongs to the empty host.
    Repeated rows stay repeated; other columns are ignored.
    """
    fields = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("html_"))
    schema = fields.select(*fields.columns[:2], F.lit("").alias("text"), F.lit(None).cast("string").alias("language")).schema
    blocks = fields.select(*fields.columns[:2], F.lit(None).cast("array<string>").alias("text"))
    around_schema = blocks.schema
    open_schema = blocks.select("*", F.lit(None).cast("string").alias("language"), *[F.lit(None).cast("array<bigint>").alias(c) for c in ("doubtful_", "asked_")]).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[PageText]]]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield part, [read_page(h or "") for h in part.column("html_").to_pylist()]

    def host_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in read(batches):
            texts = pa.array([f.left_out if f.marked else f.blocks for f in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], names=around_schema.names)

    def parse(batches: Iterator[pa.RecordBatch], settled: bool) -> Iterator[pa.RecordBatch]:
        for part, found in read(batches):
            doubtful = [[f.blocks[i] for i in f.doubtful] if f.marked else [] for f in found]
            suspect = may_be_of_host(doubtful, bits)
            want = pa.array([(f.marked and not s or not f.blocks) == settled for f, s in zip(found, suspect)], pa.bool_())
            languages = pa.array([f.language for f in found], pa.string())
            if settled:
                columns = [pa.array([" ".join(f.blocks) for f in found], pa.string()), languages]
            else:
                # Both are null for pages without a marked article, whose stretches are known from counting.
                numbers = [f.doubtful if s else None for f, s in zip(found, suspect)]
                asked = [np.concatenate([end_to_end(b) for b in own]) if s else None for own, s in zip(doubtful, suspect)]
                columns = [pa.array([f.blocks for f in found], pa.list_(pa.string())), languages, *(pa.array(c, pa.list_(pa.int64())) for c in (numbers, asked))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=(schema if settled else open_schema).names).filter(want)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        _, hashes, page = words_of([list(b) for b in group["text"]])
        places, times = count_stretches(np.unique(hashes, return_inverse=True)[1] + 1, page)
        found = pd.DataFrame({"stretch_": stretch_hashes(hashes)[places], "pages_": times})
        if group["parts_"].iat[0] == 1:  # nothing to add from other groups
            found = found[found["pages_"] >= REPEATED_PAGES]
        return found.assign(host_=group["host_"].iat[0], part_=group["part_"].iat[0])

    def compare(group: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        stretches, article = repeated["stretch_"].to_numpy(np.int64), group["doubtful_"].notna().to_numpy()
        blocks = [list(b) for b in group["text"]]
        runs = iter(own_runs([b for b, a in zip(blocks, article) if not a], stretches))
        return group.assign(text=[without_host_blocks(b, d, stretches) if a else next(runs) for b, d, a in zip(blocks, group["doubtful_"], article)])[schema.names]

    def dealt(rows: DataFrame) -> DataFrame:
        """Rows with their host and its group of pages."""
        return (rows.withColumn("host_", host_of(url_col)).join(F.broadcast(large), "host_", "left").fillna(1, ["parts_"])
                .withColumn("part_", F.pmod(F.xxhash64(id_col, url_col), F.col("parts_"))))

    # At most one row for every HOST_PAGES pages.
    large = fields.groupBy(host_of(url_col).alias("host_")).agg(F.ceil(F.count("*") / HOST_PAGES).alias("parts_")).where("parts_ > 1")
    around = dealt(fields.mapInArrow(host_text, around_schema)).where(F.size("text") > 0)
    counted = materialize(around.groupBy("host_", "part_").applyInPandas(count, "host_ string, part_ bigint, stretch_ bigint, pages_ bigint"))
    often = counted.groupBy("host_", "stretch_").agg(F.sum("pages_").alias("all_")).where(F.col("all_") >= REPEATED_PAGES)
    bits = filter_of(often)
    settled = fields.mapInArrow(lambda batches: parse(batches, True), schema)
    open_ = materialize(dealt(fields.mapInArrow(lambda batches: parse(batches, False), open_schema)))
    unmarked = open_.where(F.col("asked_").isNull()).select("host_", "part_").distinct()
    own = counted.join(unmarked, ["host_", "part_"], "left_semi").select("host_", "part_", "stretch_")
    asked = own.union(open_.select("host_", "part_", F.explode("asked_"))).distinct()
    repeated = asked.join(often, ["host_", "stretch_"], "left_semi").groupBy("host_", "part_")
    return settled.union(open_.groupBy("host_", "part_").cogroup(repeated).applyInPandas(compare, schema))
