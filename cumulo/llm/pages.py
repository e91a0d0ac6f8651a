"""Main text of web pages by the ratios of their tag paths."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Markup in the order in which it must be recognised: comments, elements without readable text, tags.
#: A quote opens a value only after an equals sign, and what is never closed ends with the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that never hold the article.
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "iframe", "menu", "dialog"}
#: Words in class, id or role that mark what stands around an article.
_ASIDE_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|sidebar|widget|footer|header|masthead|comments?|replies|disqus|share|sharing|social|related|"
    r"recommended|pagination|complementary|contentinfo|search)")
_ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE_WORD}(?:$|[\s_-])", re.I)
#: A paragraph's name may tell of its subject, as in "social-history", so that all its words must be of that kind.
_ASIDE_PARAGRAPH = re.compile(rf"(?:^|\s){_ASIDE_WORD}(?:[_-]{_ASIDE_WORD})*(?:$|\s)", re.I)
#: The part of an article that holds its title.
_TITLE_NAMES = re.compile(r"\b(?:article|entry|post|story)[_-]+header\b", re.I)
#: Elements without an end tag, and elements that stand inside a line of text.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "br", "img", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end where another of their group begins.
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                   "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


def _named_aside(tag: str, names: str) -> bool:
    """Whether an element's names tell that it stands beside the article; a heading's only repeat its words."""
    if tag in _HEADINGS or tag in ("html", "body"):
        return False
    return bool((_ASIDE_PARAGRAPH if tag == "p" else _ASIDE_NAMES).search(_TITLE_NAMES.sub("", names)))


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's blocks of text in order: tag path, text, and how many of its characters are links.

    Blocks inside elements that cannot belong to an article are left out.  A
    form, or an element whose names tell of a sidebar or the like, is no such
    element if it wraps the page: over nine tenths of the text, or over half of
    it and an article.
    """
    blocks, parts, stack = [], [], []  # stack: tag, label in the path, and the numbers of the aside elements around
    wraps: list[bool | None] = []  # per aside element: whether it has an article; None if it can never wrap a page
    links = in_link = at = 0

    def end_block():
        nonlocal links
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append((tuple(label for _, label, _ in stack), text, links, stack[-1][2] if stack else ()))
        parts.clear()
        links = 0

    def add(raw: str):
        nonlocal links
        text = unescape(raw)
        parts.append(text)
        links += len(text) if in_link else 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = int(not found[2]) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = 0
        open_tags = [name for name, _, _ in stack]
        if found[2]:
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
        elif tag not in _VOID:
            if stack and stack[-1][0] in _CLOSED_BY_NEXT.get(tag, ()) or tag not in _CLOSED_BY_NEXT and stack and stack[-1][0] == "p":
                stack.pop()
            names = " ".join("".join(groups) for groups in _NAMES.findall(found[4])) if found[4] else ""
            aside = stack[-1][2] if stack else ()
            if tag in ("article", "main"):
                for i in aside:
                    wraps[i] = None if wraps[i] is None else True
            elif tag in _ASIDE_TAGS or _named_aside(tag, names):
                aside = (*aside, len(wraps))
                wraps.append(None if tag in _ASIDE_TAGS - {"form"} else False)
            stack.append((tag, f"{tag}.{names}" if names else tag, aside))
    add(html[at:])
    end_block()
    held = [0] * len(wraps)
    for _, text, links, aside in blocks:
        for i in aside:
            held[i] += max(len(text) - links, 0)
    total = sum(max(len(text) - links, 0) for _, text, links, _ in blocks)
    wrapper = [article is not None and chars > (0.5 if article else 0.9) * total for article, chars in zip(wraps, held, strict=True)]
    return [(path, text, links) for path, text, links, aside in blocks if all(wrapper[i] for i in aside)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if it has none.

    Each tag path gets two ratios: its characters outside links per block and
    its punctuation marks per block.  They are smoothed with those of the paths
    beside it and multiplied.  Paths that reach a tenth of the page's best hold
    its content.  The article is the <article> or <main> with most of that content,
    else the innermost element around all of it, with the headings beside that
    element.  Short lines inside it, such as headings and list items, belong to it,
    but not lists of links.
    """
    blocks = text_blocks(html or "")
    ratios: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, links in blocks:
        for key in (path, (*path[:-1], "")):
            for i, value in enumerate((max(len(text) - links, 0), len(_PUNCTUATION.findall(text)), 1)):
                ratios[key][i] += value

    def smoothed(path: tuple[str, ...], i: int) -> float:
        return sum(ratios[key][i] / ratios[key][2] for key in (path, (*path[:-1], ""))) / 2

    scores = {path: smoothed(path, 0) * (1 + smoothed(path, 1)) for path, _, _ in blocks}
    content = {path: ratios[path][0] for path in scores if scores[path] >= max(scores.values()) / 10}
    marked: dict[tuple[str, ...], int] = defaultdict(int)
    for path, chars in content.items():
        depth = next((i for i, label in enumerate(path, 1) if label.split(".")[0] in ("article", "main")), 0)
        marked[path[:depth]] += chars
    around = max(marked, key=marked.__getitem__, default=())
    if around:
        return "\n".join(text for path, text, _ in blocks if path[:len(around)] == around)

    parents = [path[:-1] for path in content]
    around = tuple(commonprefix(parents)) if parents else ()

    def belongs(path: tuple[str, ...], text: str, links: int) -> bool:
        if path[:len(around)] == around:
            return path in content or 2 * links <= len(text)
        return path[:-1] == around[:-1] and path[-1].split(".")[0] in _HEADINGS

    return "\n".join(block[1] for block in blocks if belongs(*block))


def extract_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The main text of every page: the id columns, ``text`` and ``n_chars``; '' and 0 for a null or empty page."""
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in html.to_pylist()], pa.string())

    return pages.select(*id_cols, extract(F.col(html_col)).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
