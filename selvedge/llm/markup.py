"""Streaming HTML parser that extracts lines of text and their tag counts from a web page."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count

# HTML tag names grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = set("base link meta noscript script style template title".split())
_INVISIBLE_TAGS = set(
    "audio canvas head iframe noscript object script style svg template title video".split()
)
_CONTROL_TAGS = set("button label select textarea".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set("article body center div main section td".split())
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_OTHER_BLOCK_TAGS = set(
    "address br details dl fieldset figure hgroup hr html ol summary table tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
# Elements that are implicitly closed by another start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Labels such as "has-sidebar" and "tag-social" describe the content rather than identify a page region.
_DESCRIPTIVE_LABEL = re.compile(r"(?<!\S)(?:has|with|no|category|tag)-\S+")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_PARSER_CHUNK_CHARS = 1 << 16
# High enough that a site's tagline is not mistaken for an article.
_MIN_ARTICLE_CHARS = 200


@dataclass(slots=True)
class Element:
    """An HTML element and its inherited state. ``first`` and ``end`` delimit the page lines it contains.

    ``furniture`` is the ID of the innermost enclosing boilerplate region (menu, sidebar, form, etc.), or 0 if none.
    """

    tag: str
    path: int = 0
    first: int = 0
    end: int = 0
    block: str = ""
    container: Element | None = None
    article: Element | None = None
    invisible: bool = False
    furniture: int = 0
    linked: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries. ``tags`` counts all tags since the previous line."""

    text: str
    tags: int
    link_chars: int
    element: Element

    @property
    def home(self) -> Element:
        """The line's enclosing article, falling back to its innermost container."""
        return self.element.article or self.element.container

    @property
    def unlinked_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_title(self) -> bool:
        return self.element.block == "h1" and not self.element.furniture

    @property
    def is_prose(self) -> bool:
        return self.element.block in _PROSE_TAGS


def extract_page_lines(html: str) -> list[Line]:
    """Return the visible lines of a page, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # HTMLParser raises on marked sections, which browsers treat as comments, and on very long numeric references.
    html = _NUMERIC_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-["))
    for start in range(0, len(html), _PARSER_CHUNK_CHARS):
        parser.feed(html[start : start + _PARSER_CHUNK_CHARS])
    parser.close()
    _unmark_article_wrapper(parser.lines)
    return parser.lines


def _unmark_article_wrapper(lines: list[Line]) -> None:
    """Reclassify a boilerplate region as content if it wraps the article.

    Some pages put their article in a form, or under a class such as "sidebar-right" or "comments-open". If every
    title is inside boilerplate, the largest titled region becomes content, provided its non-link text is longer than
    both the existing content and ``_MIN_ARTICLE_CHARS``.
    """
    titled_regions = {
        line.element.furniture for line in lines if line.element.block == "h1"
    }
    if not titled_regions or 0 in titled_regions:
        return
    chars_by_region: Counter[int] = Counter()
    for line in lines:
        chars_by_region[line.element.furniture] += line.unlinked_chars
    wrapper_region = max(titled_regions, key=chars_by_region.get)
    if chars_by_region[wrapper_region] > max(chars_by_region[0], _MIN_ARTICLE_CHARS):
        for line in lines:
            if line.element.furniture == wrapper_region:
                line.element.furniture = 0


class _LineParser(HTMLParser):
    """Tracks the stack of open elements and the current line without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        root = Element("")
        root.container = root
        self._open = [root]
        self._open_counts: Counter[str] = Counter()
        self._chunks: list[str] = []
        self._owner = root
        self._tags = self._link_chars = 0
        self._furniture_numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_TAGS and self._open[-1].tag == "head":
            self._leave("head")
        if tag in _BLOCK_TAGS and not self._open[-1].invisible:
            self._end_line()
            if tag != "br":
                self._leave("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._leave(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].invisible:
            self._end_line()
        self._tags += 1
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.invisible:
            self._chunks.append(data)
            self._owner = element
            self._link_chars += element.linked and len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        has_boilerplate_attr = tag not in (
            "html",
            "body",
            "main",
        ) and _has_boilerplate_label(attributes)
        # An article's <header> contains its title, and <main> is content regardless of its ancestors.
        is_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and parent.article
        )
        inherited_region = 0 if tag == "main" else parent.furniture
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        skip_text = (
            is_hidden
            or tag in _INVISIBLE_TAGS
            or tag in _CONTROL_TAGS
            or (has_boilerplate_attr and tag not in _BLOCK_TAGS)
        )
        element = Element(
            tag,
            path=hash((parent.path, tag, attributes.get("class"))),
            first=len(self.lines),
            block=tag if tag in _BLOCK_TAGS else parent.block,
            invisible=parent.invisible or skip_text,
            furniture=(
                next(self._furniture_numbers)
                if has_boilerplate_attr or is_boilerplate_tag
                else inherited_region
            ),
            linked=parent.linked or (tag == "a" and "href" in attributes),
        )
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = parent.article or (element if tag == "article" else None)
        self._open.append(element)
        self._open_counts[tag] += 1

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        while self._open_counts[tag]:
            element = self._open.pop()
            element.end = len(self.lines)
            self._open_counts[element.tag] -= 1
            if element.tag == tag:
                break

    def _end_line(self) -> None:
        if text := " ".join("".join(self._chunks).split()):
            self.lines.append(Line(text, self._tags, self._link_chars, self._owner))
            self._tags = 0
        self._chunks, self._link_chars = [], 0


def _has_boilerplate_label(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    labels = _DESCRIPTIVE_LABEL.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _LABEL_WORD.findall(labels))
    )
