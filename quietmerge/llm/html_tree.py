"""Parse possibly malformed HTML into an element tree, dropping hidden and non-content elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag names grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# For tags with an implied end tag: (open tags they close, tags that act as a scope boundary).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# ARIA roles, and words in class names and ids, that mark an element as boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that mark a class name as a modifier rather than the element's role, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())
# Words that mark a header as part of the article, as in "entry-header".
ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """An HTML element. ``content`` holds its text nodes and child elements in document order."""

    tag: str
    parent: Element | None = None
    content: list[Element | str] = field(default_factory=list)
    classes: str = ""
    is_link: bool = False
    is_article: bool = False
    is_furniture: bool = False

    def children(self) -> list[Element]:
        """Return the direct child elements."""
        return [item for item in self.content if isinstance(item, Element)]

    def has_headline(self) -> bool:
        """Check whether this element has an ``h1`` as a direct child."""
        return any(child.tag == "h1" for child in self.children())

    def subtree(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += element.children()
        return elements

    def path(self) -> list[Element]:
        """Return this element and its ancestors, innermost first."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


def parse_body(html: str) -> Element:
    """Parse a page and return its body. Handles any nesting depth and unclosed or unmatched tags."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment, whereas Python's parser may reject it.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = Element("body")
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end({"p", *HEADING_TAGS}, IGNORED_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag,
            self._open[-1],
            classes=attributes.get("class", ""),
            is_link=tag == "a" and "href" in attributes,
            is_article=tag in ARTICLE_TAGS or attributes.get("role") in ARTICLE_TAGS,
            is_furniture=self._is_furniture(tag, attributes),
        )
        if tag not in IGNORED_TAGS and not _is_hidden(attributes):
            element.parent.content.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def _depth(self, tags: set[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element among ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags & self._depths.keys()), default=0
        )

    def _end(
        self, tags: set[str] | frozenset[str], scope_tags: frozenset[str] = frozenset()
    ) -> None:
        depth = self._depth(tags)
        if depth and depth > self._depth(scope_tags):
            while len(self._open) > depth:
                tag = self._open.pop().tag
                self._depths[tag].pop()
                if not self._depths[tag]:
                    del self._depths[tag]

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        labels = {tag} & BOILERPLATE_TAGS | {attributes.get("role")} & BOILERPLATE_ROLES
        is_in_article = self._depth(ARTICLE_TAGS) > 0
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            is_in_article = is_in_article or bool(words & ARTICLE_WORDS)
            if tag not in HEADING_TAGS and not words & QUALIFIERS:
                labels |= words & BOILERPLATE_WORDS
        # An article's own header contains the headline, so it is not boilerplate.
        return bool(labels) and not (labels == {"header"} and is_in_article)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
