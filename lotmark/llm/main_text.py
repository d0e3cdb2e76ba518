"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element becomes a line.  Lines of menus,
headers, footers, forms, adverts, notices, comments and the like, and lines that
are mostly links, count as empty.  The text lengths are summed over a sliding
window of lines: the article begins where the sum surges and ends where it dives
to nothing, and the lines between are kept.  An advert or the like inside it only
pauses the reading.  A page that marks its article is read inside that mark
only, where any text makes a surge: an article may begin with several short lines.

Null pages count as empty and give an empty text; so do pages without text.
Broken or cut markup never fails: an element is closed with its parent, and
what is open at the end is closed there.  Repeated rows give repeated results,
an empty table none; other columns stay, and one named like the result is
replaced.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import slices

WINDOW_LINES = 3
# Characters in a window at which an unmarked article begins.
SURGE = 80
# Share of link text from which a line counts as navigation.
LINKED = 0.6

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    # Quotes count only where a value begins.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

# Elements that begin a new line.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose end closes whatever is still open inside them.
HOLDERS = frozenset("article body div html main section table td".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that hold no article text.
ASIDE = frozenset("aside button dialog footer form nav select".split())
# Names in a class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words that such names are combined with, as in ``cookie-box`` and ``site_footer``.
PARTS = frozenset(
    "area bar block bottom box button buttons container content global group inner item items left link links list "
    "main outer page panel primary right secondary section site slot sticky top unit wrap wrapper".split()
)
# These hold the title inside an article, and the site's name outside.
HEADERS = frozenset(("header", "masthead"))


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    wanted = ASIDE_NAMES if in_article else ASIDE_NAMES | HEADERS
    names = [re.findall(r"[a-z]+", name) for found in NAMED.findall(attributes) for name in found.lower().split()]
    return any(wanted & {*name} and wanted | PARTS >= {*name} for name in names) or bool(UNSEEN.search(attributes))


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Text, characters outside links and article mark of each line; asides are gaps."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = article = link = at = 0
    skipped = ""
    holders: list[str] = []
    inside: Counter[str] = Counter()

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, 0 if linked > LINKED * len(text) else len(text), article > 0))
        parts.clear()
        linked = 0

    for found in TAG.finditer(page):
        if not skipped:
            piece = page[at : found.start()]
            parts.append(piece)
            linked += len(piece) if link else 0
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if skipped:
            if not closing:
                inside[tag] += 1
                continue
            ends = tag == skipped and inside[tag] == 1
            if not ends and (inside[tag] > 0 or tag not in holders):
                inside[tag] -= inside[tag] > 0
                continue
            skipped = ""
            if ends:
                continue
        if tag in HOLDERS:
            if not closing:
                holders.append(tag)
            elif tag in holders:
                while holders.pop() != tag:
                    pass
        if tag in BLOCKS:
            end_line()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag == "a":
            link = not closing
        elif tag in ("article", "main") and (closing or not is_aside(tag, attributes, article > 0)):
            article = max(0, article + (-1 if closing else 1))
        elif not closing and tag not in VOID and is_aside(tag, attributes, article > 0):
            end_line()
            skipped, inside = tag, Counter([tag])
            if tag in HOLDERS:
                holders.pop()
            lines += [("", 0, article > 0)] * WINDOW_LINES
    if not skipped:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str) -> str:
    """The article's lines, joined by line ends."""
    lines = page_lines(page)
    marked = any(text and inside for text, _, inside in lines)
    if marked:
        lines = [(text, len(text), True) if inside else ("", 0, False) for text, _, inside in lines]
    lengths = [length for _, length, _ in lines] + [0] * WINDOW_LINES
    sums = [sum(lengths[i : i + WINDOW_LINES]) for i in range(len(lines))]
    surge = 1 if marked else min(SURGE, max(sums, default=0))
    kept, reading = [], False
    for (text, length, _), total in zip(lines, sums, strict=True):
        if not text:
            continue
        reading = total > 0 and (reading or (total >= surge and length > 0))
        if reading and length:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns but the page itself, and its main text as ``text_col``."""
    columns = [name for name in pages.columns if name not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            found = [main_text(page or "") for page in batch.column(html_col).to_pylist()]
            kept = batch.select(columns).columns
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string())], [*columns, text_col])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*columns).schema)
    return pages.select(*columns, F.col(html_col)).mapInArrow(run, f"{kinds}`{text_col}` string")


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
