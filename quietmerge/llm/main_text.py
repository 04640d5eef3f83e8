"""Extract the main content of a web page using text density.

Uses the composite text density from Sun, Song and Liao, "DOM Based Content Extraction via Text
Density" (2011): characters per tag, with a penalty for links. The element with the largest sum of
child densities is the main content node. The minimum density on the path from the body to that node
sets the threshold for additional content, which must either have the same DOM structure or be
adjacent and contain only prose.

Density cannot distinguish user comments or cookie notices from article text, so elements that the
markup identifies as boilerplate are removed first. Pages are processed independently, with no
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.llm.corpus import unpack_row, text_or_empty, with_packed_row
from quietmerge.llm.html_tree import BLOCK_TAGS, PROSE_TAGS, Element, parse_body
from quietmerge.llm.workers import prepare_workers

BLOCK_SEPARATOR = "\n\n"

# A list is treated as a menu if link text exceeds this fraction of its characters.
MAX_LINK_DENSITY = 0.7

MIN_LOG_BASE = 2

# Boost the density sum of elements with a headline so that comment sections do not outscore them.
HEADLINE_WEIGHT = 4

# After boilerplate removal the body is about as dense as the article, so additional content only
# needs to reach this fraction of the minimum density on the path.
THRESHOLD_RATIO = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each full ``html`` page into ``text`` and add its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Length is measured in code points. Null or empty pages and
    pages without an article produce an empty string. Duplicate rows get identical results, and
    density ties go to the outermost, earliest element. Both output columns overwrite input columns
    with the same name. Empty input returns no rows.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py()) for html in html_batch), pa.string())

    extracted_df = with_packed_row(pages, text=extract_text_udf(text_or_empty("html")))
    return unpack_row(
        extracted_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return the article text of a single HTML page."""
    body = parse_body(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    _remove_boilerplate(body)
    stats = compute_element_stats(body)
    parts = _find_article_parts(body, stats)
    return BLOCK_SEPARATOR.join(
        block for part in parts for block in _iter_text_blocks(part, stats)
    )


@dataclass(slots=True)
class ElementStats:
    """Statistics for a subtree. ``best`` is its block container with the largest density sum."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_blocks: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    best: Element | None = None

    def composite_density(self, page_stats: ElementStats) -> float:
        """Return characters per tag, penalised by link density relative to the whole page."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        link_penalty = (
            self.chars / max(self.chars - self.link_chars, 1) * self.link_chars
        )
        expected_link_chars = page_stats.link_chars / page_stats.chars * self.chars
        inverse_link_ratio = (
            self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        # Clamp the log base, or short fragments would get huge densities on pages with few links.
        base = max(math.log(link_penalty + expected_link_chars + math.e), MIN_LOG_BASE)
        return self.chars / tags * math.log(inverse_link_ratio, base)

    def is_menu(self) -> bool:
        """Return whether this is a group of blocks or links that consists mostly of link text."""
        is_list = self.has_blocks or self.link_tags > 2
        return is_list and self.link_chars > MAX_LINK_DENSITY * self.chars


def compute_element_stats(body: Element) -> dict[Element, ElementStats]:
    """Compute counts and text densities for every element of a page."""
    bottom_up = [(element, element.children()) for element in reversed(body.subtree())]
    stats: dict[Element, ElementStats] = {}
    for element, children in bottom_up:
        node_stats = stats[element] = ElementStats(chars=_count_direct_chars(element))
        for child in children:
            child_stats = stats[child]
            node_stats.chars += child_stats.chars
            node_stats.tags += child_stats.tags + 1
            node_stats.link_chars += child_stats.link_chars
            node_stats.link_tags += child_stats.link_tags + child.is_link
            node_stats.has_blocks |= child_stats.has_blocks or child.tag in BLOCK_TAGS
        if element.is_link:
            node_stats.link_chars = node_stats.chars

    page_stats = stats[body]
    for element, children in bottom_up:
        node_stats = stats[element]
        node_stats.density = node_stats.composite_density(page_stats)
        # Treat the element's direct text as one additional child.
        direct_density = ElementStats(
            chars=_count_direct_chars(element)
        ).composite_density(page_stats)
        node_stats.density_sum = direct_density + sum(
            stats[child].density for child in children
        )
        node_stats.density_sum *= HEADLINE_WEIGHT if element.has_headline() else 1
        candidates = (
            [element]
            if node_stats.has_blocks or element.is_article or element is body
            else []
        )
        candidates += filter(None, (stats[child].best for child in children))
        node_stats.best = max(
            candidates, key=lambda node: stats[node].density_sum, default=None
        )
    return stats


def _count_direct_chars(element: Element) -> int:
    return sum(len(item.strip()) for item in element.content if isinstance(item, str))


def _remove_boilerplate(body: Element) -> None:
    """Remove boilerplate elements in place, except those that wrap the main content."""
    elements = body.subtree()
    wrappers: set[Element] = set()
    for element in elements:
        if (
            element.tag == "main"
            or element.tag == "h1"
            and _is_article_headline(element)
        ):
            wrappers.update(element.path()[1:])
            break
    for element in elements:
        element.content = [
            item
            for item in element.content
            if isinstance(item, str)
            or not item.is_furniture
            or item in wrappers
            or _clear_element(item)
        ]


def _is_article_headline(headline: Element) -> bool:
    siblings = headline.parent.children()
    return (
        headline.parent.is_article
        or sum(sibling.tag == "p" for sibling in siblings) > 1
    )


def _clear_element(element: Element) -> bool:
    """Clear an element and return whether it must be kept to separate the surrounding text."""
    element.content, element.is_article = [], False
    return element.tag in BLOCK_TAGS


def _find_article_parts(
    body: Element, stats: dict[Element, ElementStats]
) -> Iterator[Element]:
    """Yield the densest subtree, its continuations and the prose between them in document order."""
    path = stats[body].best.path()
    if article := next((element for element in path if element.tag == "article"), None):
        yield article
        return
    threshold = THRESHOLD_RATIO * min(stats[element].density for element in path)
    stack = [(body, len(path) - 1)]
    adjacent_prose: set[Element] = set()
    while stack:
        element, height = stack.pop()
        reference = path[height]
        if (
            _has_same_selector(element, reference)
            and stats[element].density >= threshold
        ):
            if height and stats[element].has_blocks:
                adjacent_prose.update(
                    _find_adjacent_prose(element, path[height - 1], stats, threshold)
                )
                stack += [(child, height - 1) for child in reversed(element.children())]
            else:
                yield element
        elif element in adjacent_prose:
            yield element
        elif element.tag in PROSE_TAGS or element.has_headline():
            if (
                element.parent is not body
                or reference.tag in PROSE_TAGS
                or element.tag == "h1"
            ):
                yield element


def _find_adjacent_prose(
    parent: Element,
    reference: Element,
    stats: dict[Element, ElementStats],
    threshold: float,
) -> Iterator[Element]:
    """Yield dense paragraph containers next to a child that matches ``reference``.

    Only prose may appear between a container and the matching child.
    """
    children = [child for child in parent.children() if stats[child].chars]
    dense_children = [child for child in children if stats[child].density >= threshold]
    matches = {
        child for child in dense_children if _has_same_selector(child, reference)
    }
    candidates = [
        child
        for child in dense_children
        if child not in matches and _has_distinctive_selector(child)
    ]
    containers = {
        child for child in candidates if _is_paragraph_container(child, stats)
    }
    parts = matches | containers
    for _, siblings in groupby(
        children, lambda child: child in parts or child.tag in PROSE_TAGS
    ):
        if (group := set(siblings)) & matches:
            yield from group & containers


def _is_paragraph_container(
    element: Element, stats: dict[Element, ElementStats]
) -> bool:
    """Return whether a container, ignoring wrappers, has paragraphs and only prose children."""
    while element.tag not in PROSE_TAGS and not element.is_furniture:
        children = [child for child in element.children() if stats[child].chars]
        tags = {child.tag for child in children}
        if len(children) != 1 or tags <= PROSE_TAGS:
            return "p" in tags and tags <= PROSE_TAGS
        (element,) = children
    return False


def _has_distinctive_selector(element: Element) -> bool:
    """Return whether the tag and classes are distinctive, i.e. not a classless top-level div."""
    return (
        bool(element.classes)
        or element.tag != "div"
        or element.parent.parent is not None
    )


def _has_same_selector(element: Element, reference: Element) -> bool:
    """Return whether two elements are the same node or share a distinctive tag and classes."""
    is_match = (element.tag, element.classes) == (reference.tag, reference.classes)
    return element is reference or _has_distinctive_selector(reference) and is_match


def _iter_text_blocks(
    element: Element, stats: dict[Element, ElementStats]
) -> Iterator[str]:
    """Yield an element's non-empty text blocks. ``None`` on the stack marks a block boundary."""
    fragments: list[str] = []
    stack: list[Element | str | None] = [None, element]
    while stack:
        item = stack.pop()
        if item is None:
            if block := " ".join("".join(fragments).split()):
                yield block
            fragments.clear()
        elif isinstance(item, str):
            fragments.append(item)
        elif item.tag == "br":
            fragments.append(" ")
        elif stats[item].is_menu():
            stack.append(None)
        else:
            boundary = [None] if item.tag in BLOCK_TAGS else []
            stack += [*boundary, *reversed(item.content), *boundary]
