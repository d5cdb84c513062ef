"""Main text of web pages, by the text and punctuation that gather under each tag path.

A page is read as a row of text blocks, each with the path of block elements
from the root down to it. Articles are written in few paths that hold long,
punctuated text; menus and notices lie in paths with short, linked scraps. So
text length and punctuation are summed up over all blocks of a path, smoothed
over neighbouring blocks, fused into one value and held against a threshold of
the page itself. All blocks that pass are the article's text, wherever they
are, save links and those in elements that name themselves as something else.
Other blocks join them if they lie in the same article or section, if they aren't
links and lie in the element around most of the text, or if they are the
heading of what follows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log1p, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.llm.words import small_batches

THRESHOLD = 0.5
MOST_OF_IT = 0.9

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*+)>""", re.S)
# Elements that a browser doesn't show as text of the page, or that hold controls.
_UNREAD = {"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "canvas",
           "title", "math", "audio", "video", "datalist"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = {"nav", "footer", "aside", "dialog", "menu", "head"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption".split())
# An opening tag ends an open element of these kinds, unless one of the bounding elements lies between.
_BLOCKS = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
              "pre section table ul".split())
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
         **{name: ({"p"}, {"td", "th", "table", "button"}) for name in _BLOCKS}}
# What class, id and role say about elements that aren't the article. A name counts if it has one of the first words and
# otherwise only the second ones, which say where or of what kind; so has-sidebar and comments-open don't count.
_ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|adsense|banner|breadcrumbs?|captcha|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|hidden|login|"
    r"masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|pager|popup|promo\w*|recommended|related|"
    r"replies|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|teasers?|toc|toolbar|widgets?")
_PLAIN_WORDS = re.compile(
    r"\d*|[a-z]|the|to|and|top|bottom|left|right|main|site|page|global|primary|secondary|header|head|foot|body|inner|outer|wrap|"
    r"wrapper|container|content|area|block|box|bar|panel|section|list|item|items|row|col|column|group|form|links?|buttons?|icons?|"
    r"post|posts|article|articles|blog|entry|story|news|reader|user|recent|latest|popular|more|mobile|desktop|sticky|fixed|slot|"
    r"unit|thread|template|policy|message|text|title|us|on")
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_COMMENTS = re.compile(r"(\d+ |reader |all )?(comments?|kommentare?|commentaires?|comentarios?)\s*(\(\d+\))?:?", re.I)
_CONCEALED = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_STOPS = re.compile(r"[.,;:!?。，、；：！？…]")


@dataclass
class Element:
    """An open element; ``outside`` the article for sure, or ``called`` so by its names, which can be wrong."""

    name: str
    number: int
    outside: bool
    called: bool
    article: bool


@dataclass
class Block:
    """Text between two borders of block elements; ``above`` are the elements around it."""

    above: list[Element]
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _called_aside(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it isn't the article; a form does so by its kind."""
    if name in ("html", "body", "main", "article"):
        return False
    if name == "form" or attributes and _CONCEALED.search(attributes):
        return True
    for label in (a or b or c for _, a, b, c in _ATTRIBUTE.findall(attributes or "")):
        for own in label.split():
            words = re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", own).lower())
            aside = [bool(_ASIDE_WORDS.fullmatch(word)) for word in words]
            if any(aside) and all(known or _PLAIN_WORDS.fullmatch(word) for known, word in zip(aside, words, strict=True)):
                return True
    return False


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and misplaced tags are read as browsers do, as far as blocks need it."""
    root = Element("", 0, False, False, False)
    stack, made, at, links = [root], 1, 0, 0
    found = [Block([root])]
    end = len(html)
    while at < end:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else end]
        if text:
            found[-1].text.append(text)
            found[-1].linked += len(text) * bool(links)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _UNREAD and not tag[1]:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
            continue
        if name == "br":
            found[-1].text.append(" ")
            continue
        if tag[1]:
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if open_at:
                del stack[open_at:]
        else:
            ended, bounds = _ENDS.get(name, ((), ()))
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name in ended:
                    del stack[k:]
                    break
                if stack[k].name in bounds:
                    break
            if name not in _VOID:
                within = stack[-1]
                outside = within.outside or name in _ASIDE or name == "header" and not within.article
                stack.append(Element(name, made, outside, not outside and _called_aside(name, tag[3]),
                                     within.article or name in ("article", "main")))
                made += 1
            links = 0 if name in _BLOCKS else links
        found.append(Block(list(stack)))
    return found


def _readable(html: str) -> list[tuple[Block, str]]:
    """The blocks with text that aren't menus, notices and the like. An element around nearly all of it counts as none."""
    blocks = [(block, " ".join(unescape("".join(block.text)).split())) for block in blocks_of(html) if not block.above[-1].outside]
    blocks = [(block, text) for block, text in blocks if text]
    held: dict[int, int] = defaultdict(int)
    for block, text in blocks:
        for element in block.above:
            if element.called or not element.number:
                held[element.number] += max(0, len(text) - block.linked)
    return [(block, text) for block, text in blocks
            if not any(e.called and held[e.number] <= MOST_OF_IT * held[0] for e in block.above)]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order with an empty line between them, or nothing if there is none."""
    blocks = _readable(html or "")
    if not blocks:
        return ""
    sums: dict[tuple, list[float]] = defaultdict(lambda: [0, 0, 0])
    paths = [tuple(element.name for element in block.above) for block, _ in blocks]
    for path, (block, text) in zip(paths, blocks, strict=True):
        own = sums[path]
        own[0] += 1
        own[1] += max(0, len(text) - block.linked)
        own[2] += len(_STOPS.findall(text)) * (block.linked < len(text) / 2)
    ratio = {path: log1p(size / count) * log1p(stops) for path, (count, size, stops) in sums.items()}
    values = [ratio[path] for path in paths]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip([values[0], *values], values, [*values[1:], values[-1]], strict=False)]
    fused = [sqrt(a * b) for a, b in zip(values, smooth, strict=True)]
    sizes = [len(text) for _, text in blocks]
    limit = THRESHOLD * sum(a * b for a, b in zip(fused, sizes, strict=True)) / sum(sizes)
    passed = [value >= limit for value in fused]
    chosen = [good and block.linked < len(text) / 2 for good, (block, text) in zip(passed, blocks, strict=True)]
    chosen = chosen if any(chosen) else passed
    held: dict[int, int] = defaultdict(int)
    for (block, _), size, good in zip(blocks, sizes, chosen, strict=True):
        for element in block.above:
            held[element.number] += size * good
    around, marked = _around(blocks, held)
    whole = {around} if marked else set()
    for (block, _), good in zip(blocks, chosen, strict=True):
        holders = [e.number for e in block.above if e.name == "article" or not marked and e.name not in _LEAVES]
        whole.update(holders[-1:] if good else [])
    kept = []
    for (block, text), good in zip(blocks, chosen, strict=True):
        above = {e.number for e in block.above}
        kept.append(good or bool(above & whole) or around in above and block.linked < len(text) / 2)
    for k, (block, text) in enumerate(blocks):
        if any(kept[:k]) and block.above[-1].name in _HEADINGS and _COMMENTS.fullmatch(text):
            kept[k:] = [False] * (len(blocks) - k)
            break
    for k in range(len(blocks) - 2, -1, -1):
        block, text = blocks[k]
        kept[k] |= kept[k + 1] and block.above[-1].name in _HEADINGS and block.linked < len(text) / 2
    return "\n\n".join(text for (_, text), good in zip(blocks, kept, strict=True) if good)


def _around(blocks: list[tuple[Block, str]], held: dict[int, int]) -> tuple[int, bool]:
    """The element whose short blocks belong to the text, and whether it is marked as an article.

    That is the fullest one marked so, else the innermost around most chosen text.
    """
    total = held[0]
    marked = {e.number: held[e.number] for block, _ in blocks for e in block.above if e.name in ("article", "main")}
    best = max(marked, key=lambda number: (marked[number], number), default=0)
    if best and marked[best] >= total / 2:
        return best, True
    inner = {e.number for block, _ in blocks for e in block.above
             if e.name not in _LEAVES and held[e.number] >= MOST_OF_IT * total}
    return max(inner, default=0), False


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the article of each page, to its rows, in place of the column ``html``; null counts as empty.

    A column already named ``text`` is replaced.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    others = [F.col(f"`{name}`") for name in pages.columns if name.lower() not in (html.lower(), "text")]
    slim = pages.select(F.struct(*others).alias("page"), F.col(html).cast("string").alias("html"))
    schema = slim.select("page", F.lit("").alias("text")).schema
    return slim.mapInArrow(extract, schema).select("page.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages`` with its length."""
    texts = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
