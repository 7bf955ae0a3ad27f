"""Main text of web pages, located by a vote of all pages of a host.

Each page scores its containers by the text that they hold outside links. A container is
known by its generalised path: the tags and classes from the page's root, without digits. The
scores are summed by host and path; every page is then read again at its host's best path, or
around it if the article goes on there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import samples

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that end a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("article body div main section td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WHOLE = frozenset("html body article main".split())  # never left out for their names
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What an opening tag ends although its own end tag is missing.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Parts of a page that never belong to its article, by tag and by words of class, id or role.
_ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notification pager pagination popup promo "
    "promoted replies respond signup sponsor sponsored subscribe toolbar".split()
)
# Words that also name layouts and topics. Inside the article such an element is left out only if it is
# mostly links or a reader's comment, elsewhere also if it is short.
_DOUBTFUL_WORDS = frozenset("comment notice related search share sharing sidebar sidebars social widget".split())
_SHORT = 0.05  # of the page's text
# A header with such a name, or in an article element, belongs to the article and has its title.
_OF_ARTICLE = frozenset("article content entry post story".split())
# Class names that tell which parts a page has or lacks, not what the element is.
_LAYOUTS = re.compile(r"(?<![\w-])(?:no|has|hide|with|without)[-_][\w-]+", re.I)


def _blocks(html: str, short: float = _SHORT) -> list[tuple[str, int, list[tuple[str, int]]]]:
    """(text, link characters, path) of each block of text outside the parts to leave out.

    The path holds a pair for each open element: its generalised path, and its number if its
    names leave in doubt whether it belongs to the article, else 0. Doubtful elements go if they are mostly links
    or hold less than the share ``short`` of the page's text.
    """
    blocks = list(_all_blocks(html))
    doubtful: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for text, links, path in blocks:
        for _, number in path:
            if number:
                doubtful[number][0] += len(text)
                doubtful[number][1] += links
    least = short * sum(len(text) for text, _, _ in blocks)
    gone = {number for number, (length, links) in doubtful.items() if length < least or 2 * links > length}
    return [block for block in blocks if not any(number in gone for _, number in block[2])] if gone else blocks


def _all_blocks(html: str):
    """The blocks of ``_blocks`` and those of doubtful elements, whatever these hold."""
    open_: list[tuple[str, bool, tuple[str, int]]] = [("", False, ("", 0))]
    parts: list[str] = []
    links = in_link = at = number = 0

    def block():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        return text

    for m in _MARKUP.finditer(html):
        if m.start() > at and not open_[-1][1]:
            parts.append(html[at : m.start()])
            links += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not m[2]
        if tag not in _BLOCKS:
            continue
        if text := block():
            yield text, links, [x[2] for x in open_]
        links = in_link = 0
        if m[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if open_[-1][0] == "p" or open_[-1][0] in _ENDS.get(tag, ()):
            open_.pop()
        if tag in _EMPTY:
            continue
        names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(m[4])} if m[4] else {}
        kinds = sorted({x.lower() for x in _NAME_PARTS.findall(names.get("class", ""))})
        if tag in _HEADINGS:
            names.pop("id", None)  # made from the heading's own words
        words = {x.lower() for v in names.values() for x in _NAME_PARTS.findall(_LAYOUTS.sub("", v))} if tag not in _WHOLE else set()
        if (tag == "header" or "header" in words) and (words & _OF_ARTICLE or any(x[0] == "article" for x in open_)):
            words -= {"header"}
            left_out = False
        else:
            left_out = tag in _ASIDE_TAGS
        aside = open_[-1][1] or left_out or bool(words & _ASIDE_WORDS)
        number += 1
        open_.append((tag, aside, (f"{open_[-1][2][0]}/{'.'.join([tag, *kinds])}", number if words & _DOUBTFUL_WORDS else 0)))
    if not open_[-1][1]:
        parts.append(html[at:])
    if text := block():
        yield text, links, [x[2] for x in open_]


def container_scores(html: str | None) -> dict[str, float]:
    """The share of a page's text that each container path holds, less for what lies deeper.

    A block counts in full for its nearest container, and by half for each one further out. Text
    in a doubtful element counts by half.
    """
    scores: dict[str, float] = defaultdict(float)
    for text, links, path in _blocks(html or ""):
        worth = max(0, len(text) - 2 * links) / (2 if any(number for _, number in path) else 1)
        for name, _ in reversed(path):
            if name.rpartition("/")[2].split(".")[0] in _CONTAINERS:
                scores[name] += worth
                worth /= 2
    total = sum(scores.values())
    return {name: score / total for name, score in scores.items()} if total else {}


def _around(blocks: list, path: str) -> str:
    """The outermost container around ``path`` that adds mostly text outside links, or ``path`` itself.

    Nothing outside an article or main element belongs to what is in it.
    """
    best, around = path, path
    size = {name: [0, 0] for _, _, names in blocks for name, _ in names}
    for text, links, names in blocks:
        for name in {name for name, _ in names}:
            size[name][0] += len(text)
            size[name][1] += links
    while around.rpartition("/")[2].split(".")[0] not in ("article", "main") and (around := around.rpartition("/")[0]):
        length, links = (size[around][n] - size[path][n] for n in (0, 1))
        if length > 2 * links:
            best = around
    return best


def text_at(html: str | None, path: str | None) -> str:
    """The blocks of the article at ``path``, or at the page's own best path if it has none."""
    blocks = _blocks(html or "", short=0)
    if not any(name == path for _, _, names in blocks for name, _ in names):
        own = container_scores(html)
        path = max(own, key=lambda name: (own[name], name)) if own else ""
    if not path:
        blocks = _blocks(html or "")
    else:
        # Only what lies at the path itself, or in no doubtful element beside it, is sure to be of the article.
        holders = {number for _, _, names in blocks if any(name == path for name, _ in names) for _, number in names}
        remark = lambda name: name.startswith(f"{path}/") and "comment" in name.rpartition("/")[2].split(".")[1:]
        blocks = [block for block in blocks if all(not number or number in holders and not remark(name) for name, number in block[2])]
        path = _around(blocks, path)
    return "\n".join(text for text, _, names in blocks if not path or any(name == path for name, _ in names))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with text, the main text of each page.

    Whole pages are read. Blocks of text are joined by a line feed, white space inside them is
    one space, and character references are decoded. A null or empty page, and one without text
    outside menus, notices and the like, gives an empty text. Pages without a host vote among
    themselves. Ties go to the first path in order. A column named text is replaced; all others
    stay.

    Votes are summed before they are shuffled, so a host may hold any share of the pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    @F.arrow_udf("map<string,double>")
    def scores(pages_: pa.Array) -> pa.Array:
        return pa.array([list(container_scores(page.as_py()).items()) for page in pages_], pa.map_(pa.string(), pa.float64()))

    @F.arrow_udf("string")
    def text(pages_: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array((text_at(page.as_py(), path.as_py()) for page, path in zip(pages_, paths)), pa.string())

    votes = pages.select(host.alias("__host"), F.explode(scores("html")).alias("path", "score"))
    votes = votes.groupBy("__host", "path").agg(F.sum("score").alias("score"))
    best = votes.groupBy("__host").agg(F.max_by("path", F.struct(F.round("score", 6), "path")).alias("__path"))
    # Once written, the winners have a known size, by which Spark chooses how to join them.
    folder = run_dir(pages.sparkSession, "host-paths")
    best.write.parquet(folder)
    found = pages.withColumn("__host", host).join(pages.sparkSession.read.parquet(folder), "__host", "left")
    return found.withColumn("text", text("html", "__path")).drop("__host", "__path")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(samples.table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
