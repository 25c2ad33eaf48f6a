"""A lenient HTML parser that builds an element tree and flags boilerplate."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th"
    " figure figcaption details summary hgroup hr"
)
CONTAINER_TAGS = _name_set("body main article section div center td form")

_BOILERPLATE_TAGS = _name_set("nav menu header footer aside form dialog")
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    "title script style noscript template svg iframe object audio video canvas"
    " select textarea button"
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# ARIA roles and class/id keywords that identify boilerplate around an article.
_BOILERPLATE_ROLES = _name_set(
    "navigation menu menubar banner contentinfo complementary search form dialog alert alertdialog"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar"
    " aside related share social notice cookie cookies consent gdpr banner popup modal newsletter"
    " subscribe signup login ad ads advert adverts advertisement advertising sponsor sponsored"
    " promo comment comments reply replies respond"
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
_MODIFIER_KEYWORDS = _name_set("has with without no is tag category")
# Keywords that identify a header as part of the article, as in "entry-header".
_ARTICLE_KEYWORDS = _name_set("article entry post story")
# An element with an h1 and this fraction of the page's text is a layout wrapper, whatever its name.
_WRAPPER_SHARE = 0.8

_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[a-zA-Z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    ``block`` is the element itself if it is block-level, otherwise its nearest block ancestor.
    ``number`` is its index in document order.
    """

    tag: str
    number: int
    parent: "Element | None" = None
    block: "Element | None" = None
    classes: str = ""
    is_link: bool = False
    in_article: bool = False
    unseen: bool = False
    marked: bool = False


def _has_boilerplate_marker(
    tag: str, attributes: dict[str, str], in_article: bool
) -> bool:
    """Return whether the tag, role, class or id indicates boilerplate. Article headers are exempt."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag != "main":
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
        names = (
            attributes.get("class", "")
            + " "
            + attributes.get("id", "") * (tag not in HEADING_TAGS)
        )
        for name in names.split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if _MODIFIER_KEYWORDS.isdisjoint(parts):
                markers |= _BOILERPLATE_KEYWORDS.intersection(parts)
                in_article = in_article or not _ARTICLE_KEYWORDS.isdisjoint(parts)
    return bool(markers - {"header"} if in_article else markers)


class Page(HTMLParser):
    """A parsed page: its ``elements``, rooted at the body, and visible text ``pieces``, in order.

    Each piece is a (parent element, text) pair, or None at a block boundary. The parser tolerates
    unclosed and unmatched tags and supports arbitrary nesting depth.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self._current = Element("body", 0)
        self._current.block = self._current
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._after_line_break = False
        self.elements = [self._current]
        self.pieces: list[tuple[Element, str] | None] = []
        truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(
            _OVERLONG_CHAR_REF.sub(
                "\ufffd", html[: truncated_tag.start()] if truncated_tag else html
            )
        )
        self.close()
        self._unmark_bulk_around_headline()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` sections as browsers do; the inherited method raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate flag on forms and divs wrapping the article, e.g. "sidebar-layout"."""
        for element in self._open["form"] + self._open["div"]:
            element.marked = False

    def _unmark_bulk_around_headline(self) -> None:
        """Clear the boilerplate flag on containers that hold an h1 and most of the page's text.

        This is a fallback for pages with no ``<article>`` or ``<main>`` element.
        """
        h1_ancestors = set()
        for element in reversed(self.elements[1:]):
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
        candidates = [
            ancestor
            for ancestor in h1_ancestors
            if ancestor.marked and ancestor.tag in CONTAINER_TAGS
        ]
        if not candidates or any(element.in_article for element in self.elements):
            return
        char_counts = Counter()
        for element, text in filter(None, self.pieces):
            char_counts[element] += 0 if element.is_link else len(text.strip())
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
        for element in candidates:
            element.marked = (
                char_counts[element] < _WRAPPER_SHARE * char_counts[self.elements[0]]
            )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body", "meta", "link"):
            return
        if tag in _BLOCK_TAGS and not (
            self._current.unseen and not self._current.block.unseen
        ):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in tags_to_close
            ):
                self._close(self._current.block)
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append(None if self._after_line_break else (self._current, " "))
            self._after_line_break = True

        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        if tag == "main" or tag == "h1" and parent.in_article:
            self._unmark_wrappers()
        element = Element(tag, len(self.elements), parent)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.classes = attributes.get("class", "")
        element.is_link = tag == "a" and "href" in attributes
        element.in_article = parent.in_article or tag in ("article", "main")
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        element.unseen = parent.unseen or tag in _IGNORED_TAGS or bool(hidden)
        in_code = self._open["pre"] or self._open["code"]
        element.marked = not in_code and _has_boilerplate_marker(
            tag, attributes, parent.in_article
        )
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open[tag].append(element)
            self._current = element

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.pieces.append(None)
        if self._open[tag]:
            element = self._open[tag][-1]
            is_formatting = not (
                tag in _BLOCK_TAGS or element.is_link or element.unseen
            )
            if not is_formatting or element.block is self._current.block:
                self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self.pieces.append((self._current, data))
            self._after_line_break &= data.isspace()
