"""Main text of web pages by the distribution of text over their lines.

A page without its markup is a series of lines, one for each block. Articles are
where lines are long and close together; menus and notices leave few characters,
or only links. Summed over a sliding window, text lengths surge where the
article begins and dive to nothing where it ends.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed at a time; as many empty lines end an article.
WINDOW = 3
#: Characters a window must hold for a surge, on pages that don't mark their article.
SURGE = 80

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
#: A block of the first kind ends an open one of the second, but not beyond one of the third.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that never hold the article's text.
ASIDES = set("head nav aside footer form button select noscript template svg object canvas dialog menu".split())
#: Words in the class, id or role of such elements.
ASIDE_NAMES = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo promotion related replies respond share sharing sidebar social sponsor sponsored subscribe
    toolbar""".split())
#: "has-sidebar" and the like describe the layout of what isn't one.
LAYOUT_NAMES = {"has", "no", "with", "without"}


@dataclass
class Line:
    """Text of one block, how much of it stands outside links, and the article it belongs to."""

    text: str
    free: int
    article: int


@dataclass
class Open:
    """An element that isn't closed yet."""

    tag: str
    aside: bool
    article: int


def is_aside(tag: str, attributes: str, within_article: bool) -> bool:
    if tag in ASIDES or tag == "header" and not within_article:
        return True
    if tag in ("html", "body", "main", "h1") or not attributes:
        return False
    parts = {p.lower() for names in NAMES.findall(attributes) for p in NAME_PARTS.findall(names)}
    return not parts.isdisjoint(ASIDE_NAMES) and parts.isdisjoint(LAYOUT_NAMES)


def page_lines(page: str) -> list[Line]:
    """The lines of a page. Each element that can't be part of an article leaves ``WINDOW`` empty lines."""
    lines: list[Line] = []
    text: list[str] = []
    stack: list[Open] = []
    links = free = articles = at = 0
    tag_pattern = TAG

    def end_line() -> None:
        nonlocal free
        if words := "".join(text).split():
            lines.append(Line(" ".join(words), free, stack[-1].article if stack else 0))
        text.clear()
        free = 0

    def close(depth: int) -> None:
        """End all elements from a depth on."""
        if any(e.tag in BLOCKS or e.aside for e in stack[depth:]):
            end_line()
        was_aside = bool(stack) and stack[-1].aside
        del stack[depth:]
        if was_aside and not (stack and stack[-1].aside):
            lines.extend(Line("", 0, 0) for _ in range(WINDOW))

    def close_one(tags: set[str], limits: set[str] | frozenset = frozenset()) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in tags:
                return close(depth)
            if stack[depth].tag in limits:
                return

    while at < len(page):
        sign = page.find("<", at)
        end = len(page) if sign < 0 else sign
        if end > at and not (stack and stack[-1].aside):
            found = references.unescape(page[at:end])
            text.append(found)
            free += 0 if links else len(found.strip())
        if sign < 0:
            break
        if page.startswith("<!--", sign):
            stop = page.find("-->", sign + 4)
            at = len(page) if stop < 0 else stop + 3
            continue
        if page.startswith(("<!", "<?"), sign):
            stop = page.find(">", sign)
            at = len(page) if stop < 0 else stop + 1
            continue
        found = tag_pattern.match(page, sign)
        if not found and tag_pattern is TAG and (found := LOOSE_TAG.match(page, sign)):
            # A quote is never closed; from here on quotes can't be relied on.
            tag_pattern = LOOSE_TAG
        if not found:
            if not (stack and stack[-1].aside):
                text.append("<")
                free += not links
            at = sign + 1
            continue
        tag, attributes, at = found[2].lower(), found[3], found.end()
        if found[1]:
            if tag == "a":
                links = 0
            close_one({tag})
        elif tag in RAW:
            stop = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif tag in VOID:
            if tag == "hr":
                end_line()
            text.append(" " if tag == "br" else "")
        else:
            if tag in BLOCKS:
                # A paragraph ends where the next block begins, with all that is open in it.
                close_one({"p", "h1", "h2", "h3", "h4", "h5", "h6"}, BLOCKS)
                close_one(*CLOSES.get(tag, (set(), BLOCKS)))
                end_line()
                links = 0
            links = 1 if tag == "a" else links
            outer = stack[-1] if stack else Open("", False, 0)
            own = outer.article
            if tag == "article" and own <= 0:
                own = articles = articles + 1
            elif tag == "main" and not own:
                own = -1
            aside = outer.aside or is_aside(tag, attributes, outer.article != 0)
            if aside and not outer.aside:
                end_line()
            stack.append(Open(tag, aside, own))
    end_line()
    return lines


def spans(sizes: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Runs of lines between a surge and a dive.

    A run begins with the first text that a window meets and ends before
    ``WINDOW`` lines without any; one window in it must hold ``least`` characters.
    """
    filled = [i for i, size in enumerate(sizes) if size]
    breaks = [0, *(k for k in range(1, len(filled)) if filled[k] - filled[k - 1] > WINDOW), len(filled)]
    for first, last in zip(breaks, breaks[1:]):
        if first < last:
            start, stop = filled[first], filled[last - 1] + 1
            if max(sum(sizes[i : i + WINDOW]) for i in range(start, stop)) >= least:
                yield start, stop


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    On pages that mark articles, or else a main part, only the one with the most
    text counts, links and short lines included. On other pages text outside
    links counts, and a span of lines needs ``SURGE`` characters in one window,
    or half of the fullest window if that is less.
    """
    lines = page_lines(page or "")
    totals: dict[int, int] = {}
    for line in lines:
        totals[line.article] = totals.get(line.article, 0) + line.free
    marked = [a for a in totals if a > 0] or [a for a in totals if a < 0]
    if marked:
        article = max(marked, key=lambda a: (totals[a], -a))
        sizes, least = [len(line.text) if line.article == article else 0 for line in lines], 1
    else:
        sizes = [line.free for line in lines]
        fullest = max((sum(sizes[i : i + WINDOW]) for i in range(len(sizes))), default=0)
        least = max(1, min(SURGE, fullest // 2))
    return "\n".join(line.text for start, stop in spans(sizes, least) for line in lines[start:stop]
                     if line.text and (not marked or line.article == article))


def extract(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``, its length in characters.

    Whole pages are read; pages without html or without an article have an empty
    text. All other columns stay, except that ``text`` and ``n_chars`` are replaced.
    """
    rest = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), found], [*rest, "text"])

    schema = pages.select(*rest, F.lit("").alias("text")).schema
    return pages.select(*rest, "html").mapInArrow(run, schema).withColumn("n_chars", F.char_length("text").cast("long"))
