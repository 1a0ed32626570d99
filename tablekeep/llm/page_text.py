"""Main text of web pages by template deduction: markup tokens that occur alike
across the pages of a host form equivalence classes, which make up the host's
template. Template places with the same text on all pages are no part of an
article; all other text is, but for menus, notices and the like."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.llm.common import written

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe".split())  # what they hold is no markup
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# Elements and names of classes, ids and roles that mark what is not the article.
OTHER_TAGS = set("nav footer aside script style noscript iframe template button select label textarea svg head title dialog".split())
OTHER_NAMES = set("ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice popup modal "
                  "nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar aside widget related share social "
                  "newsletter subscribe comment comments disqus complementary contentinfo search".split())
# What such names are put together with: site-footer is a footer, but has-sidebar is no sidebar.
PLACE_NAMES = set("site main top bottom left right primary secondary global list area box bar section block wrapper container inner "
                  "links buttons form thread posts signup".split())
WHOLE = set("html body main article".split())  # never left out for their names
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
FORM_PARAGRAPHS = 3  # in a form, for it to be a page in a form and no form in a page
LEAST_PAGES = 3  # with the same text in a place, for that text to be the template's


@lru_cache(1 << 14)
def _names(attributes: str) -> tuple[str, frozenset[str]]:
    """An element's class, id and role names for its token, and which of
    OTHER_NAMES they are. A name counts as a whole, with its place or number."""
    parts, other = set(), set()
    for m in NAMES.finditer(attributes):
        for name in "".join(filter(None, m.groups())).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            parts |= words
            if words <= OTHER_NAMES | PLACE_NAMES:
                other |= words & OTHER_NAMES
    return "".join(f".{part}" for part in sorted(parts)), frozenset(other)


class Page:
    """A page read once: its `parts` in order, each a place, the number of its
    block and a text, or None where an element opens. Menus, notices and the
    like are left out.

    A place is an element's path of markup tokens from the root, each a tag with
    its class, id and role names. Places are numbered, parents before children:
    `parents` and `marks` hold each one's parent and a hash of its path. Marks
    are odd for places whose text is the article's even where pages share it:
    headings, and all inside an article.

    Names leave out no element that holds the main part or the first article of
    the page; later articles may be comments or teasers. Forms are left out,
    unless they hold the main part, a headline or several paragraphs."""

    def __init__(self, page: str):
        self.parents, self.marks, self._numbers = [0], [0], {}
        self._inside = [False]  # an article or the main part
        # Elements that may be left out: whether they still are, the next one around each, and the nearest form.
        self._out, self._around, self._form = [False], [0], [0]
        self._paragraphs: dict[int, int] = defaultdict(int)
        parts = self._read(page)
        for i in range(1, len(self._out)):
            self._out[i] = self._out[i] or self._out[self._around[i]]
        self.parts = [part for out, *part in parts if not self._out[out]]

    def _place(self, parent: int, tag: str, names: str) -> int:
        number = self._numbers.setdefault((parent, tag + names), len(self.marks))
        if number == len(self.marks):
            self.parents.append(parent)
            self._inside.append(self._inside[parent] or tag in ("article", "main"))
            own = self._inside[number] or tag in HEADINGS
            self.marks.append(xxhash.xxh64_intdigest(f"{self.marks[parent]} {tag}{names}") >> 2 << 1 | own)
        return number

    def _leave_out(self, around: int, form: bool) -> int:
        self._out.append(True)
        self._around.append(around)
        self._form.append(len(self._out) - 1 if form else self._form[around])
        return len(self._out) - 1

    def _keep(self, out: int) -> None:
        """Of the elements around, none is left out. Those around one that was kept before are kept already."""
        while self._out[out]:
            self._out[out] = False
            out = self._around[out]

    def _read(self, page: str) -> list[tuple[int, int, int, str | None]]:
        parts: list[tuple[int, int, int, str | None]] = []
        open_: list[tuple[str, int | None, int]] = []
        number_open: dict[str, int] = defaultdict(int)
        out: int | None = 0  # the innermost element that may be left out; None below tags that always are
        place, at, end, block, seen_article = 0, 0, len(page), 0, False
        last_tag = page.rfind(">") + 1  # what follows is text, whatever it looks like

        def close(depth: int) -> tuple[int | None, int]:
            _, *before = open_[depth]
            for tag, *_ in open_[depth:]:
                number_open[tag] -= 1
            del open_[depth:]
            return before
        while at < end:
            found = MARKUP.search(page, at, last_tag) if at < last_tag else None
            stop = found.start() if found else end
            if stop > at and out is not None:
                parts.append((out, place, block, page[at:stop]))
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag not in INLINE:
                block += 1
            elif tag == "br" and out is not None:
                parts.append((out, place, block, " "))
            if found[1]:
                if number_open[tag]:
                    out, place = close(next(d for d in range(len(open_) - 1, -1, -1) if open_[d][0] == tag))
                continue
            if tag in VOID:
                continue
            if tag in RAW:
                closing = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
                at = closing.end() if closing else end
                continue
            ends = ("p", tag) if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else ("p",)
            if tag not in INLINE and any(number_open[t] for t in ends):  # a new block ends an open paragraph
                for depth in range(len(open_) - 1, -1, -1):
                    if open_[depth][0] in ends:
                        out, place = close(depth)
                        break
                    if open_[depth][0] not in INLINE:
                        break
            open_.append((tag, out, place))
            number_open[tag] += 1
            names, other = _names(found[3])
            if out is not None:
                if tag == "main" or tag == "article" and not seen_article:
                    seen_article = seen_article or tag == "article"
                    self._keep(out)
                elif form := self._form[out]:
                    self._paragraphs[form] += tag == "p"
                    if tag == "h1" or self._paragraphs[form] >= FORM_PARAGRAPHS:
                        self._out[form] = False
                if tag in OTHER_TAGS or tag == "header" and not self._inside[place]:
                    out = None
                else:
                    if tag == "form":
                        out = self._leave_out(out, True)
                    if tag not in WHOLE and (other - {"header"} if self._inside[place] else other):
                        out = self._leave_out(out, False)
            if tag not in INLINE or other:
                place = self._place(place, tag, names)
                if out is not None:
                    parts.append((out, place, block, None))
        return parts


def page_tokens(page: str) -> dict[int, tuple[int, int, int]]:
    """Per markup token, as the mark of a place, how often the page has it, and how
    many characters of possible article text lie below it, with a hash of them.
    The whole page has mark 0."""
    read = Page(page)
    counts, chars, texts = ([0] * len(read.marks) for _ in range(3))
    counts[0] = 1
    for place, _, piece in read.parts:
        if piece is None:
            counts[place] += 1
        elif piece := piece.strip():
            chars[place] += len(piece) - piece.count(" ")
            texts[place] += xxhash.xxh64_intdigest(piece)
    for place in range(len(read.marks) - 1, 0, -1):
        chars[read.parents[place]] += chars[place]
        texts[read.parents[place]] += texts[place]
    return {mark: (n, c, t % 2**63) for mark, n, c, t in zip(read.marks, counts, chars, texts) if n}


def article_text(page: str | None, fixed: Iterable[int]) -> str:
    """All text of the page that may be the article's and lies in none of the
    listed places: one line per block, single-spaced."""
    blocks: dict[int, list[str]] = defaultdict(list)
    places, read = set(fixed), Page(page or "")
    out = [False] * len(read.marks)
    for place in range(1, len(out)):
        out[place] = out[read.parents[place]] or read.marks[place] in places
    for place, block, piece in read.parts:
        if piece is not None and not out[place]:
            blocks[block].append(piece)
    return "\n".join(filter(None, (" ".join(html.unescape("".join(pieces)).split()) for pieces in blocks.values())))


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host with `fixed`, the template places whose text is no article's.

    A token's occurrence vector (how often each page has it) is summed up as a
    hash, so tokens with equal vectors meet without any page list. A class is
    valid if its tokens occur once a page. Of valid classes on most pages of
    the host, those places are fixed that have the same text on all their pages
    while the pages differ. Headings, places inside an article and places with
    over half of the text never are: there pages agree because they are near
    copies. A host with fewer than LEAST_PAGES pages has no fixed places, so its
    pages leave out only what their tags and names tell."""
    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0] * 5)
        ranges: dict[tuple, tuple[int, ...]] = {}
        for batch in batches:
            for host, key, page in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = page_tokens(page or "")
                mark = xxhash.xxh32_intdigest(str(key))
                _, page_chars, page_text = found[0]
                for token, (n, chars, text) in found.items():
                    total = sums[host, token]
                    for i, value in enumerate((1, n, n * mark, chars, page_chars)):
                        total[i] += value
                    low, high, page_low, page_high = ranges.get((host, token), (text, text, page_text, page_text))
                    ranges[host, token] = min(low, text), max(high, text), min(page_low, page_text), max(page_high, page_text)
        rows = [(*key, *values, *ranges[key]) for key, values in sums.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(zip(*rows))],
                                             ["host", "token", *counts, *lows_and_highs])
    counts = ["pages", "n", "vector", "chars", "page_chars"]
    lows_and_highs = ["low", "high", "page_low", "page_high"]
    counted = pages.select("host", "page_id", "html").mapInArrow(
        tokens, "host string, token long, " + ", ".join(f"{c} long" for c in counts + lows_and_highs))
    total = counted.groupBy("host", "token").agg(
        *[F.sum(c).alias(c) for c in counts], *[(F.min if "low" in c else F.max)(c).alias(c) for c in lows_and_highs])
    alike = Window.partitionBy("host", "pages", "vector")
    fixed = ((F.col("n") == F.col("pages")) & (F.col("class_size") > 1) & (F.col("pages") >= LEAST_PAGES) & (F.col("chars") > 0)
             & (F.col("low") == F.col("high")) & (F.col("page_low") < F.col("page_high"))
             & (2 * F.col("chars") <= F.col("page_chars")) & (F.col("token") % 2 == 0))
    return (total.withColumn("class_size", F.count("*").over(alike)).groupBy("host")
            .agg(F.max("pages").alias("host_pages"), F.collect_list(F.when(fixed, F.struct("token", "pages"))).alias("places"))
            .select("host", F.expr("transform(filter(places, p -> 2 * p.pages > host_pages), p -> p.token)").alias("fixed")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page its id, url, main text and number of characters. Null or empty
    html gives empty text; pages without a url count as one host. Repeated rows
    each keep their row. The time grows with the length of a page, whatever
    its markup."""
    hosted = pages.select("page_id", "url", "html", F.coalesce(
        F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit("")).alias("host"))
    templates = written(host_templates(hosted), "host-templates").withColumnRenamed("host", "template_host")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py(), fixed.as_py() or ()) for page, fixed in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(templates, F.col("host") == F.col("template_host"), "left").select("page_id", "url", "html", "fixed").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return extract_pages(spark.read.parquet(f"{root}/pages.parquet"))
