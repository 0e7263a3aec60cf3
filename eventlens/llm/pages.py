"""Main text of web pages.

Markup settles most of a page: what stands in the article or main element is
text, and menus, notices, adverts, forms and the like are not. On pages
without such an element the pages of the same host decide: runs of tokens that
stand in several different texts of the host are boilerplate, and blocks they
cover are left out.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.staging import prepare_workers, staged
from eventlens.sources.tables import read_table

# Elements that hold no text of the page, and those read up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
DROPPED = {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "menu"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Words in class, id or role that mark parts around the text.
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|sidebar|comments?|respond|disqus|cookies?|consent|notice"
    r"|banner|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|footer|related|share|sharing|social"
    r"|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
# Class names that say what an element has beside it, not what it is.
LAYOUT = re.compile(r"(?:has|with|without|no)[_-]", re.I)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
# A run of this many tokens in several texts of a host is boilerplate.
REPEATED_TOKENS = 5


@dataclass
class _Open:
    """An open element and what holds inside it.

    ``beside`` marks elements named like parts around the text. A main element
    inside one is ``enclosed``: it may be the article all the same.
    """

    name: str
    dropped: bool = False
    beside: bool = False
    main: bool = False
    enclosed: bool = False


@dataclass
class PageText:
    """Blocks inside main elements, and all others that markup doesn't rule out."""

    main: list[str] = field(default_factory=list)
    other: list[str] = field(default_factory=list)
    has_main: bool = False


def attributes(source: str) -> dict[str, str]:
    """The attributes of a tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def is_hidden(tag: dict[str, str]) -> bool:
    hidden = tag.get("hidden", "false").strip().lower() != "false"
    return hidden or tag.get("aria-hidden", "").strip().lower() == "true" or bool(UNSEEN.search(tag.get("style", "")))


def read_page(source: str) -> PageText:
    """The text blocks of one page; unclosed and stray tags are tolerated.

    A main element inside a part named like a sidebar or a notice is the
    article if the page has no other and it holds more text than the rest.
    """
    page, pieces = PageText(), []
    blocks: list[tuple[str, bool]] = []  # of main elements, and whether enclosed
    has_article = False
    stack = [_Open("")]
    at, end = 0, len(source)

    def close_block():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            if stack[-1].main:
                blocks.append((text, stack[-1].enclosed))
            else:
                page.other.append(text)

    while at < end:
        match = TAG.search(source, at)
        stop = match.start() if match else end
        if stop > at and not (stack[-1].dropped or stack[-1].beside):
            pieces.append(source[at:stop])
        if not match:
            break
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if name not in INLINE:
            close_block()
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name in RAW:
            closing = re.compile(rf"</{name}\s*>", re.I).search(source, at)
            at = closing.end() if closing else end
        elif name not in VOID and not match[3].endswith("/"):
            above, tag = stack[-1], attributes(match[3])
            named = " ".join(tag[key] for key in ("class", "id", "role") if key in tag)
            is_main = name in MAIN or bool(re.search(r"(?:^|\s)main(?:\s|$)", named))
            noise = name not in ("html", "body") and bool(NOISE.search(" ".join(word for word in named.split() if not LAYOUT.match(word))))
            dropped = above.dropped or name in DROPPED or name == "header" and not above.main or is_hidden(tag)
            beside = noise or above.beside and not is_main
            inner = _Open(name, dropped, beside, above.main or is_main, above.enclosed or above.beside and not beside)
            if inner.main and not (dropped or beside or inner.enclosed):
                page.has_main = True
                has_article = has_article or name == "article"
            if name == "p" and above.name == "p":
                stack.pop()
            if name not in INLINE or (dropped, beside) != (above.dropped, above.beside):
                stack.append(inner)
    close_block()
    rest = [text for text, enclosed in blocks if not enclosed] if page.has_main else page.other
    inside = sum(len(text) for text, enclosed in blocks if enclosed)
    use_enclosed = not has_article and inside > sum(map(len, rest))
    page.main = [text for text, enclosed in blocks if use_enclosed or not enclosed]
    page.has_main = page.has_main or use_enclosed
    return page


def unique_blocks(blocks: list[str], places: list[int]) -> list[str]:
    """The blocks of a page of which at most half the tokens are boilerplate.

    ``places`` has the first token of each repeated run, and -1 - i for a
    repeated block i that is shorter than a run.
    """
    lengths = np.array([len(block.split()) for block in blocks], np.int64)
    ends = np.cumsum(lengths)
    covered = np.zeros(int(lengths.sum()), bool)
    starts = np.array([place for place in places if place >= 0], np.int64)
    for i in range(REPEATED_TOKENS):
        covered[starts + i] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    shares = (total[ends] - total[ends - lengths]) / np.maximum(lengths, 1)
    short = {-1 - place for place in places if place < 0}
    return [block for i, block in enumerate(blocks) if shares[i] <= 0.5 and i not in short]


def repeated_places(texts: DataFrame) -> DataFrame:
    """``host``, ``text_id`` and ``places`` of what other texts of the host have too.

    Pages with equal ``blocks`` have one ``text_id`` and count as one text.
    """
    tokens = F.flatten(F.transform("blocks", lambda block: F.split(block, " ")))
    worded = texts.select("host", "text_id", "blocks", tokens.alias("tokens"))
    starts = F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - (REPEATED_TOKENS - 1), F.lit(0)))
    runs = F.transform(starts, lambda word, i: F.struct(i.alias("place"), F.xxhash64(word, *(F.get("tokens", i + k) for k in range(1, REPEATED_TOKENS))).alias("run")))
    whole = F.transform("blocks", lambda block, i: F.struct((-1 - i).alias("place"), F.xxhash64(block).alias("run"), F.size(F.split(block, " ")).alias("size")))
    short = F.transform(F.filter(whole, lambda one: one["size"] < REPEATED_TOKENS), lambda one: F.struct(one["place"].alias("place"), one["run"].alias("run")))
    entries = worded.select("host", "text_id", F.inline(F.concat(runs, short)))
    several = entries.groupBy("host", "run").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).filter("low < high")
    again = entries.join(staged(several.select("host", "run"), "repeated-runs"), ["host", "run"])
    return again.groupBy("host", "text_id").agg(F.collect_set("place").alias("places"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line. Null and empty pages give empty text.
    """
    prepare_workers(pages.sparkSession)
    kinds = {field.name: field for field in pages.schema}
    schema = T.StructType([kinds["page_id"], kinds["url"], T.StructField("text", T.StringType()), T.StructField("blocks", T.ArrayType(T.StringType()))])

    def read(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = [read_page(source or "") for source in part.column(2).to_pylist()]
                texts = pa.array(["\n\n".join(page.main) if page.has_main else None for page in found], pa.string())
                blocks = pa.array([None if page.has_main else page.other for page in found], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts, blocks], schema.names)

    def judge(batches):
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            texts = ["\n\n".join(unique_blocks(blocks, places or [])) for blocks, places in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    parsed = staged(pages.select("page_id", "url", "html").mapInArrow(read, schema), "page-blocks")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    open_pages = parsed.filter("blocks is not null").withColumn("host", host).withColumn("text_id", F.xxhash64("blocks"))
    placed = open_pages.join(staged(repeated_places(open_pages), "repeated-places"), ["host", "text_id"], "left")
    judged = placed.select(F.col("page_id").cast("long"), "url", "blocks", "places").mapInArrow(judge, "page_id long, url string, text string")
    every = parsed.filter("blocks is null").select(F.col("page_id").cast("long"), "url", "text").unionByName(judged)
    return every.withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, tables_dir, "pages"))
