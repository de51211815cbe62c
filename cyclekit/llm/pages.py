"""Extract the main text of web pages with wrappers inferred per host.

A page is read as blocks of text, each at a place: the elements around it.
Elements of one name that follow each other share a place, so pages of a host
align however often a part repeats or whether it is there at all.  The
wrapper of a host holds the blocks whose text stays the same wherever their
place occurs (menus, notices, adverts) and the places at which its pages mark
their main text.  Every block is judged by the elements around it and by the
wrapper.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT = "#"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # a value's quotes belong to it only after an equals sign; every character is read in one way
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|</?[a-z].*\Z"  # a tag that the end of the page cuts off
    r"|<[!?][^>]*>"
    r"|(?P<text>(?:[^<]|<(?![a-z/!?]))+|<)", re.S | re.I)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
MAIN_MARK = re.compile(r"\b(?:id|role)\s*=\s*[\"']?main(?:[\"'\s]|$)", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "small", "span", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
# elements and names of classes, ids and roles that hold no main text
CHROME = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
CHROME_MARK = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|header|login|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|notification|popup|promo\w*|related|respond|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# names of parts that often hold article elements of their own: comments and links to other pages
FOREIGN_MARK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|respond)(?:$|[\s_-])", re.I)
MAIN = {"article", "main"}
WHOLE = {"html", "body", *MAIN}  # never frame, whatever their class says
# elements that end where the next of their name begins, unless a list or table lies between
UNCLOSED = {"li", "dt", "dd", "tr", "td", "th", "option"}
LISTS = {"ul", "ol", "dl", "menu", "table", "select"}
FEWEST_PAGES = 3  # different pages that show what is fixed on a host
LEAST_SHARE = 0.01  # of a host's pages on which a part of its wrapper occurs; bounds the wrapper's size
SLICES = 8  # parts in which a host's pages meet its wrapper, so that a large host is no single task


def page_tokens(page: str) -> tuple[list[str], list[str]]:
    """The page's tags and text slots, and the text of each slot ("" for tags)."""
    tokens, texts = [], []
    for m in TOKEN.finditer(page):
        if m["text"]:
            if m["text"].isspace():
                if texts and texts[-1]:
                    texts[-1] += " "
                continue
            tokens.append(TEXT)
            texts.append(m["text"])
        elif m["name"]:
            name = m["name"].lower()
            if not m["end"] and m["attributes"]:
                marks = " ".join(x.strip("\"'") for x in MARKS.findall(m["attributes"]))
                if marks == "main" or MAIN_MARK.search(m["attributes"]):
                    name += "+"
                elif name not in WHOLE:
                    name += "!" * (bool(CHROME_MARK.search(marks)) + bool(FOREIGN_MARK.search(marks)))
            tokens.append(("/" if m["end"] else "") + name)
            texts.append("")
    return tokens, texts


def parents(tokens: list[str]) -> list[int]:
    """The place of the element around each token, -1 for none."""
    open_: list[int] = []
    found = []
    for i, token in enumerate(tokens):
        name = token.strip("/!+")
        if token[0] == "/":
            for k in range(len(open_) - 1, -1, -1):
                if tokens[open_[k]].rstrip("!+") == name:
                    del open_[k:]
                    break
        elif token != TEXT and (name in UNCLOSED or name not in INLINE):
            ended = name if name in UNCLOSED else "p"
            for k in range(len(open_) - 1, -1, -1):
                other = tokens[open_[k]].rstrip("!+")
                if other == ended:
                    del open_[k:]
                if other == ended or other in LISTS or ended == "p" and other not in INLINE:
                    break
        found.append(open_[-1] if open_ else -1)
        if token != TEXT and token[0] != "/" and name not in VOID:
            open_.append(i)
    return found


def main_slots(tokens: list[str], around: list[int]) -> tuple[list[bool], bool]:
    """Which text slots of a page are main text, by the elements ``around`` them.

    If any lies in an article or main element, only such slots count; the
    second value says whether that is so.  A class name does not make frame
    of an element around an article, except for comments and related pages
    after the first one.
    """
    is_main = [token[0] != "/" and (token.rstrip("!+") in MAIN or token.endswith("+")) for token in tokens]
    holds_main = [False] * len(tokens)
    for i in range(len(tokens)):
        at = around[i] if is_main[i] else -1
        while at >= 0 and not holds_main[at]:
            holds_main[at] = True
            at = around[at]
    chrome, main = [False] * (len(tokens) + 1), [False] * (len(tokens) + 1)  # the last is what lies in no element
    seen = False  # an article or main element without another in it
    for i, token in enumerate(tokens):
        chrome[i], main[i] = chrome[around[i]], main[around[i]]
        if token == TEXT or token[0] == "/":
            continue
        name = token.rstrip("!+")
        by_class = "!" in token and (not holds_main[i] or "!!" in token and seen)
        # an article's own header holds its title
        chrome[i] |= by_class or name in CHROME and not (name == "header" and main[i])
        main[i] |= is_main[i]
        seen |= is_main[i] and not holds_main[i] and not chrome[i]
    free = [token == TEXT and not chrome[i] for i, token in enumerate(tokens)]
    inside = [found and main[i] for i, found in enumerate(free)]
    return (inside, True) if any(inside) else (free, False)


def main_blocks(page: str) -> tuple[list[tuple[str, str]], bool]:
    """(place, text) of the blocks that are main text by their elements, and whether the page marks it as such.

    Article and main elements are left out of places, so pages with and without them align.
    """
    tokens, texts = page_tokens(page)
    around = parents(tokens)
    slots, marked = main_slots(tokens, around)
    places: list[str] = []
    blocks: list[tuple[str, str]] = []
    block: list[str] = []
    place = ""

    def end() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            blocks.append((place, text))
        block.clear()

    for i, (token, text) in enumerate(zip(tokens, texts, strict=True)):
        outer = places[around[i]] if around[i] >= 0 else ""
        name = token.lstrip("/").rstrip("!+")
        places.append(outer if name in INLINE or name in MAIN or token == TEXT else f"{outer} {name}")
        if token == TEXT:
            if slots[i]:
                place = place if block else outer
                block.append(text)
        elif name not in INLINE:
            end()
        elif block and name in ("br", "td", "th"):
            block.append(" ")
    end()
    return blocks, marked


def text_key(*parts: str) -> int:
    """A 64-bit key of the texts, equal in every process."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def likeness(text: str) -> int:
    """The least hash of the text's word pairs: mostly equal for texts that differ in a few words."""
    words = text.encode("utf-8", "replace").split()
    return min(map(crc32, map(b" ".join, zip(words, words[1:], strict=False))), default=crc32(b"".join(words)))


def judge_blocks(blocks: list[tuple[str, str]], marked: bool, wrapper: list[dict]) -> list[str]:
    """The texts of the blocks that are main text by their host's wrapper too.

    Where the page marks its main text, that is kept as it is.  Elsewhere fixed
    blocks go if the page has text of its own besides.  A changed copy of fixed
    text is not that: such pages are copies of each other, and what they share
    is their text.
    """
    if marked:
        return [text for _, text in blocks]
    size = lambda chosen: sum(len(text) for _, text in chosen)
    main = {part["place"] for part in wrapper if part["text"] is None}
    if main:
        placed = [block for block in blocks if text_key(block[0]) in main]
        if 2 * size(placed) > size(blocks):
            blocks = placed
    fixed = {(part["place"], part["text"]): part["likeness"] for part in wrapper if part["text"] is not None}
    if fixed:
        own = [block for block in blocks if (text_key(block[0]), text_key(block[1])) not in fixed]
        known = set(fixed.values())
        new = size(block for block in own if likeness(block[1]) not in known)
        if new > 0:
            blocks = own
    return [text for _, text in blocks]


PARTS = "array<struct<place: long, text: long, likeness: long, main: int>>"
PART_TYPE = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.int64()), ("likeness", pa.int64()), ("main", pa.int32())]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: a key of its text, and its different places (without text) and blocks."""
    for batch in batches:
        keys, parts = [], []
        for page in batch.column("html"):
            blocks, marked = main_blocks(page.as_py() or "")
            found = {}
            for place, text in blocks:
                at = text_key(place)
                found[at, None] = None
                found[at, text_key(text)] = likeness(text)
            keys.append(text_key(*(text for _, text in blocks)))
            parts.append([{"place": at, "text": text, "likeness": like, "main": int(marked)} for (at, text), like in found.items()])
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(keys, pa.int64()), pa.array(parts, PART_TYPE)],
                                         names=["host", "page", "parts"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for pages (host, html); hosts without a fixed block or marked place are left out.

    Pages of equal text count once.  Blocks are counted by host, place and
    text, so no task holds all pages of a host.
    """
    counts = (pages.select("host", "html").mapInArrow(_parts, f"host string, page long, parts {PARTS}")
              .groupBy("host", "page").agg(F.first("parts").alias("parts"))
              .select("host", F.inline("parts"))
              .groupBy("host", "place", "text")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("main").alias("n_main"), F.min("likeness").alias("likeness"))
              .where(F.col("n") >= FEWEST_PAGES))
    at_place = F.max(F.when(F.col("text").isNull(), F.col("n"))).over(Window.partitionBy("host", "place"))
    is_part = F.when(F.col("text").isNull(), F.col("n_main") >= FEWEST_PAGES).otherwise(2 * F.col("n") > F.col("n_place"))
    return (counts.withColumn("n_place", at_place).where(is_part)
            .join(pages.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")), "host")
            .where(F.col("n") >= LEAST_SHARE * F.col("n_pages"))
            .groupBy("host").agg(F.collect_list(F.struct("place", "text", "likeness")).alias("wrapper")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n\n".join(judge_blocks(*main_blocks(page.as_py() or ""), wrapper.as_py() or []))
                 for page, wrapper in zip(batch.column("html"), batch.column("wrapper"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for pages (page_id, url, html); null or empty html gives an empty text.

    Pages without a host are one group.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    page_slice = F.pmod(F.xxhash64("page_id", "url"), F.lit(SLICES)).cast("int")
    hosted = pages.select("page_id", "url", "html", host.alias("host"), page_slice.alias("slice"))
    wrappers = host_wrappers(hosted).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return (hosted.join(wrappers, ["host", "slice"], "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(_extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"))


def page_texts(spark, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
