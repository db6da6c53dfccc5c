"""Main text of web pages.

Pages are cut into blocks (paragraphs, headings, list items, table rows).  Markup decides
where it speaks: blocks inside `article` or `main` are text; menus, page headers, footers,
side bars, notices, adverts, forms and comments, by element or by class, are not.

Blocks that markup leaves open are judged by their host.  The token streams of a host's
pages form one suffix array, kept as a table that Spark sorts out by key instead of an
array in one task's memory.  Suffixes are cut to the shortest run that counts, which is
all that is needed to see that a run of that length or more occurs on different pages.
Open blocks that such runs cover are boilerplate; those with unique text stay.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitables.llm.frames import broadcast_if_small, free_name, kept
from epitables.llm.hashing import NON_BLANK, Words, shingles, text_chunks
from epitables.llm.url_filter import url_parts

BROADCAST_ROWS = 200_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)                                     # comment
    |<(script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
    |<[!?][^>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_TEXT_ELEMENTS = {"article", "main"}
_OTHER_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
_NO_CONTENT = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
# Parts of class and id names that mark what isn't the page's own text.
_OTHER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Parts that leave such a name what it is: "related-posts", but not "related-work".
_FILLERS = {
    "area", "articles", "bar", "block", "box", "buttons", "container", "form", "icons", "inner", "links", "list", "posts", "section", "signup", "slot", "stories", "thread", "unit", "wrapper",
}
_HEADING = re.compile(r"\s*+<h[1-6]\b[^>]*+>(.*?)</h[1-6]", re.IGNORECASE | re.DOTALL)


@dataclass(frozen=True)
class Settings:
    """`run_words` consecutive words that two different pages of a host share are a repeated
    run; an open block is dropped when such runs cover at least `covered` of its words."""

    run_words: int = 8
    covered: float = 0.6


def _words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower().replace("_", " "))


def _is_other(name: str, attributes: str, inside_text: bool, page: str, end: int) -> bool:
    """Whether the element whose start tag ends at `end` holds something else than text.

    Inside text a name counts as a whole only, and not if it is an id or a label that repeats
    the element's heading: there it names the topic."""
    if name in _OTHER_ELEMENTS or (name == "header" and not inside_text):
        return True
    if not attributes or name in ("body", "html", "main"):
        return False
    for match in _NAMES.finditer(attributes):
        value = (match[2] or match[3] or match[4] or "").lower()
        topic = match[1].lower() in ("id", "aria-label")
        if inside_text and topic:
            names = [_words(value)]
        else:
            names = [re.split(r"[-_:]+", one) for one in value.split()]
        for parts in names:
            # "has-sidebar" says something about the page, not about this element.
            if not parts or parts[0] in ("has", "with", "no", "without") or _OTHER_NAMES.isdisjoint(parts):
                continue
            if not inside_text:
                return True
            if not all(part in _OTHER_NAMES or part in _FILLERS for part in parts):
                continue
            if topic:
                heading = _HEADING.match(page, end)
                if re.fullmatch("h[1-6]", name) or (heading and _words(re.sub(r"<[^>]*+>", "", heading[1])) == parts):
                    continue
            return True
    return False


def page_blocks(page: str) -> list[tuple[bool, str]]:
    """The page's blocks in order, those that markup excludes left out: whether markup says
    that it is text, and the text with references decoded and white space made single."""
    blocks: list[tuple[bool, str]] = []
    pieces: list[str] = []
    # Open elements: name, state before it.  State: None excluded, True text, False open.
    stack: list[tuple[str, bool | None]] = []
    state: bool | None = False

    def finish() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((bool(state), text))
            pieces.clear()

    done = 0
    for tag in _MARKUP.finditer(page):
        if state is not None and tag.start() > done:
            pieces.append(page[done : tag.start()])
        done = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            finish()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                if stack[depth][1] != state:
                    finish()
                state = stack[depth][1]
                del stack[depth:]
        elif name not in _NO_CONTENT and not tag[4].endswith("/"):
            if name in _BLOCKS and stack and stack[-1][0] == "p" or name == "li" and stack and stack[-1][0] == "li":
                state = stack.pop()[1]
            enters = state
            if state is not None:
                if _is_other(name, tag[4], state or name == "article", page, done):
                    enters = None
                elif name in _TEXT_ELEMENTS:
                    enters = True
            if enters != state:
                finish()
            stack.append((name, state))
            state = enters
    if state is not None:
        pieces.append(page[done:])
    finish()
    return blocks


def _open_blocks(page: str | None) -> list[str]:
    """Blocks to be judged by the host: those of pages without any `article` or `main`."""
    blocks = page_blocks(page or "")
    return [] if any(sure for sure, _ in blocks) else [text for _, text in blocks]


def repeated_blocks(pages: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """`host`, `html_hash` and `starts` (first words of runs that another page of the host
    has too) of pages that markup leaves open.  Equal pages count as one page."""

    @F.arrow_udf("array<long>")
    def runs(column: pa.Array) -> pa.Array:
        out = []
        for page in column.to_pylist():
            blocks = _open_blocks(page)
            found = [np.empty(0, dtype=np.int64)]
            for _, _, data, offsets in text_chunks(pa.array([" ".join(blocks)])):
                words = Words(data, offsets, NON_BLANK)
                found.append(shingles(words.hashes(), words.bounds, settings.run_words)[0].view(np.int64))
            out.append(np.concatenate(found))
        return pa.array(out, type=pa.list_(pa.int64()))

    host, _ = url_parts(F.col("url"))
    suffixes = pages.select(host.alias("host"), F.xxhash64("html").alias("html_hash"), F.posexplode(runs("html")).alias("at", "gram"))
    suffixes = kept(suffixes.distinct())
    if suffixes.isEmpty():
        return suffixes.select("host", "html_hash", F.array("at").alias("starts"))
    shared = suffixes.groupBy("host", "gram").agg(F.min("html_hash").alias("a"), F.max("html_hash").alias("b")).where("a <> b").select("host", "gram")
    return suffixes.join(shared, ["host", "gram"]).groupBy("host", "html_hash").agg(F.sort_array(F.collect_set("at")).alias("starts"))


def _kept_blocks(blocks: list[str], starts: list[int], settings: Settings) -> list[str]:
    """The open blocks of a page that repeated runs, starting at the words `starts`, don't cover."""
    sizes = np.array([len(b.split()) for b in blocks])
    change = np.zeros(sizes.sum() + 1, dtype=np.int64)
    starts_ = np.array(starts, dtype=np.int64)
    np.add.at(change, starts_, 1)
    np.add.at(change, np.minimum(starts_ + settings.run_words, len(change) - 1), -1)
    covered = np.add.reduceat((np.cumsum(change)[:-1] > 0).astype(np.int64), np.cumsum(sizes) - sizes)
    return [b for b, n, c in zip(blocks, sizes, covered) if c < settings.covered * n]


def extract_text(pages: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """`pages` with the column `text`: the page's main text, blocks joined by line ends.

    NULL and empty pages, and pages that hold nothing but boilerplate, have an empty text.
    A column `text` of `pages` is replaced.  Repeated rows are all returned."""
    of_host, of_html, starts = (free_name(pages, name) for name in ("of_host", "of_html", "repeated_starts"))
    repeated = broadcast_if_small(kept(repeated_blocks(pages, settings)), BROADCAST_ROWS).withColumnsRenamed({"host": of_host, "html_hash": of_html, "starts": starts})

    @F.arrow_udf("string")
    def main_text(column: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for page, repeats in zip(column.to_pylist(), starts.to_pylist()):
            blocks = page_blocks(page or "")
            if any(sure for sure, _ in blocks):
                texts = [text for sure, text in blocks if sure]
            else:
                texts = [text for _, text in blocks]
                texts = _kept_blocks(texts, repeats, settings) if repeats else texts
            out.append("\n".join(texts))
        return pa.array(out, type=pa.string())

    host, _ = url_parts(F.col("url"))
    same = (host == F.col(of_host)) & (F.xxhash64("html") == F.col(of_html))
    return pages.join(repeated, same, "left").withColumn("text", main_text("html", starts)).drop(of_host, of_html, starts)
