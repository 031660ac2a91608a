"""Tokenizes an HTML page into the block-level tags and text blocks used for template inference."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that end a text block. All others are treated as inline and contribute only their text.
_CONTAINER_TAGS = frozenset("body main article div td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "section header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tr th caption figure figcaption "
    "address details summary center fieldset".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BOILERPLATE_BLOCK_TAGS = frozenset("nav footer aside form menu dialog".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "button select svg template object canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(.*?)(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_STRIP_DIGITS = str.maketrans("", "", "0123456789")

_WORD = re.compile("(?<![a-z])(?<!has-)(?<!with-)(?<!no-)[a-z]+")

# Words in class, id and role attributes that indicate boilerplate. Ambiguous ones may also be an article's topic.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement popup newsletter subscribe comment comments sidebar nav navbar breadcrumb "
    "breadcrumbs disqus replies footer masthead contentinfo complementary".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising sponsor sponsors sponsored promo banner cookie cookies consent notice menu navigation share social "
    "related".split()
)

# Generic layout words. They are not evidence that an ambiguous word next to them refers to a topic.
_LAYOUT_WORDS = frozenset(
    "area bar block box buttons container content inline item links list section unit widget wrap wrapper "
    "top bottom left right main page site articles posts stories".split()
)

# A marked ancestor of the headline is just a wrapper if it has more prose than this, or than the rest of the page.
_MIN_WRAPPED_CHARS = 100

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_NESTING_DEPTH = 512


class Element:
    """A block-level element spanning token positions ``start`` to ``end``.

    ``container`` is the enclosing article or other container, which may be the element itself. ``is_marked``
    is set when the markup identifies the element as boilerplate, such as a menu, ad or form. ``is_furniture``
    is set on marked elements and all of their descendants.
    """

    def __init__(
        self,
        tag: str = "",
        role: int = 0,
        parent: Element | None = None,
        start: int = 0,
    ):
        if parent is not None and parent.depth == _MAX_NESTING_DEPTH:
            parent = parent.parent
        self.depth: int = 0 if parent is None else parent.depth + 1
        self.tag = tag
        self.role = role
        self.parent = parent
        self.start = start
        self.end = start
        self.heading_level = _HEADING_LEVELS.get(tag, 0)
        self.is_page = tag in ("", "body")
        self.in_article: bool = (
            tag == "article" or parent is not None and parent.in_article
        )
        is_container = (
            parent is None
            or tag == "article"
            or tag in _CONTAINER_TAGS
            and not self.in_article
        )
        self.container: Element = self if is_container else parent.container
        self.is_marked = self.is_furniture = False

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then its ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.end <= self.end


class Token(NamedTuple):
    """A start or end tag of ``element``, or a text block directly inside it.

    ``role`` is a hash of the token and its path from the root, which distinguishes identical tokens in different
    contexts. ``place`` is the token's position in the page. ``plain_chars`` counts the characters outside links.
    ``opens_title`` is set for a heading that is a prefix of the page title.
    """

    role: int
    place: int
    element: Element
    text: str = ""
    plain_chars: int = 0
    is_bold: bool = False
    opens_title: bool = False

    @property
    def prose_chars(self) -> int:
        return 0 if self.element.is_furniture else self.plain_chars


class _Scanner:
    """Maintains the stack of open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        self.title = ""
        self.tokens: list[Token] = []
        self.elements = [Element()]
        # (element, attribute names) for marked elements whose names may refer to a topic instead of boilerplate.
        self.doubtful: list[tuple[Element, str]] = []
        self._block = self.elements[0]
        self._outer_blocks = []
        # One stack entry per open element: (tag, is block-level, is inside inline boilerplate).
        self._stack = [("", False, False)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._is_bold = False
        self._after_break = False

    def add_text(self, text: str) -> None:
        self._after_break = self._after_break and text.isspace()
        if not self._stack[-1][2]:
            self._pieces.append(text)
            self._link_chars += len(text) if self._open["a"] else 0
            self._is_bold = self._is_bold or self._stack[-1][0] in ("b", "strong")

    def start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_text()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _BOILERPLATE_TAGS and attributes.endswith("/"):
            return
        is_block = tag in _BLOCK_TAGS or tag in _BOILERPLATE_BLOCK_TAGS
        while is_block and (
            (open_tag := self._block.tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end(open_tag)

        names = (
            _CAMEL_CASE_BOUNDARY.sub(
                "-", " ".join(_NAME_ATTRIBUTES.findall(attributes))
            ).lower()
            if attributes
            else ""
        )
        is_marked = tag in _BOILERPLATE_TAGS
        is_ambiguous = False
        if names and not is_marked:
            words = set(_WORD.findall(names))
            has_boilerplate_word = bool(words & _BOILERPLATE_WORDS)
            has_ambiguous_word = bool(words & _AMBIGUOUS_WORDS)
            is_marked = has_boilerplate_word or has_ambiguous_word
            is_ambiguous = (
                has_ambiguous_word
                and not has_boilerplate_word
                and bool(words - _AMBIGUOUS_WORDS - _LAYOUT_WORDS)
            )
        self._stack.append(
            (
                tag,
                is_block,
                tag not in ("body", "main")
                and self._stack[-1][2]
                or is_marked > is_block,
            )
        )
        self._open[tag] += 1
        if is_block:
            self._end_text()
            role = _hash_role(
                f"<{tag} {names.translate(_STRIP_DIGITS)}", self._block.role
            )
            self._outer_blocks.append(self._block)
            self._block = element = Element(tag, role, self._block, len(self.tokens))
            is_site_header = tag == "header" and element.container.tag not in (
                "article",
                "main",
            )
            element.is_marked = (is_marked or is_site_header) and tag not in (
                "body",
                "main",
            )
            self.elements.append(element)
            self.doubtful += [(element, names)] * is_ambiguous
            self.tokens.append(Token(role, element.start, element))

    def end(self, tag: str) -> None:
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            self._pop()

    def finish(self) -> None:
        while len(self._stack) > 1:
            self._pop()
        self._end_text()
        self._block.end = len(self.tokens)

    def _pop(self) -> None:
        tag, is_block, _ = self._stack.pop()
        self._open[tag] -= 1
        if is_block:
            self._end_text()
            element, self._block = self._block, self._outer_blocks.pop()
            element.end = len(self.tokens)
            self.tokens.append(Token(-element.role, element.end, element))

    def _end_text(self) -> None:
        if self._pieces:
            element = self._block
            text = " ".join("".join(self._pieces).split())
            if text:
                plain_chars = max(len(text) - self._link_chars, 0)
                is_title_prefix = element.heading_level > 0 and self.title.startswith(
                    text
                )
                position = len(self.tokens)
                role = _hash_role(text, element.role)
                self.tokens.append(
                    Token(
                        role,
                        position,
                        element,
                        text,
                        plain_chars,
                        self._is_bold,
                        is_title_prefix,
                    )
                )
            self._pieces, self._link_chars, self._is_bold = [], 0, False


def _hash_role(content: str, parent: int) -> int:
    return xxh3_64_intdigest(content.encode(), parent) >> 1 | 1


def tokenize(html: str) -> list[Token]:
    """Return the tokens of a page in document order. An end tag has the negated role of its start tag.

    Tag and attribute names are only hints that an element is boilerplate. An ambiguous hint is overridden if the
    element looks like prose. Any hint can be overridden on an ancestor of the headline, because some pages wrap
    all their content in a form or in a layout element named after its sidebar.
    """
    scanner = _scan(_OVERLONG_REFERENCE.sub("\ufffd", html))
    tokens = scanner.tokens
    for element, names in scanner.doubtful:
        element.is_marked = element.is_marked and not _is_likely_content(
            element, names, tokens
        )
    _propagate_boilerplate_flags(scanner.elements)
    if wrappers := _find_content_wrappers(scanner.elements, tokens):
        for element in wrappers:
            element.is_marked = False
        _propagate_boilerplate_flags(scanner.elements)
    return tokens


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    for element in elements[1:]:
        element.is_furniture = element.is_marked or element.parent.is_furniture


def _is_likely_content(element: Element, names: str, tokens: list[Token]) -> bool:
    """Check whether the element is named after its own heading, or is a text section with no link-heavy blocks."""
    blocks = [token for token in tokens[element.start : element.end] if token.text]
    if (
        blocks
        and blocks[0].element.heading_level
        and _WORD.findall(blocks[0].text.lower()) == _WORD.findall(names)
    ):
        return any(block.plain_chars for block in blocks[1:]) or len(blocks) == 1
    is_text_section = (
        len(blocks) > 1
        or element.heading_level > 0
        or element.tag in ("article", "section")
    )
    return is_text_section and all(
        2 * block.plain_chars > len(block.text) for block in blocks
    )


def _find_content_wrappers(
    elements: list[Element], tokens: list[Token]
) -> set[Element]:
    """Return the elements that are marked as boilerplate but actually wrap the main content.

    These are the marked ancestors of the first top-level heading, provided they also contain its prose and no
    such heading exists outside boilerplate. The page's only article also qualifies if it has a heading and is
    not nested in boilerplate.
    """
    articles = [
        element
        for element in elements
        if element.tag == "article" and not element.parent.is_furniture
    ]
    if (
        len(articles) == 1
        and articles[0].is_marked
        and _has_main_heading(articles[0], tokens)
    ):
        return set(articles)
    top_level = min(
        (element.heading_level for element in elements if element.heading_level),
        default=0,
    )
    headings = [
        e
        for e in elements
        if (e.heading_level == top_level if top_level else e.tag == "article")
    ]
    if not all(heading.is_furniture for heading in headings):
        return set()
    content_chars = sum(token.prose_chars for token in tokens)
    for heading in headings if top_level == 1 or not content_chars else []:
        marked = {ancestor for ancestor in heading.lineage() if ancestor.is_marked}
        headers = {ancestor for ancestor in marked if ancestor.tag == "header"}
        if any(
            ancestor.tag in ("nav", "aside", "footer") for ancestor in marked
        ) or any(h.parent.is_page for h in headers):
            continue
        outermost = min(marked, key=lambda ancestor: ancestor.start)
        wrapped_chars = sum(
            t.plain_chars
            for t in tokens[outermost.start : outermost.end]
            if not t.element.heading_level
        )
        if marked == headers or wrapped_chars > min(content_chars, _MIN_WRAPPED_CHARS):
            return marked
    return set()


def _has_main_heading(article: Element, tokens: list[Token]) -> bool:
    """Check whether the article has a heading that outranks every non-boilerplate heading accompanied by text."""
    levels = [
        token.element.heading_level for token in tokens[article.start : article.end]
    ]
    content_elements = [token.element for token in tokens if token.prose_chars]
    text_containers = {
        element.container for element in content_elements if not element.heading_level
    }
    competing_levels = (
        e.heading_level
        for e in content_elements
        if e.heading_level and e.container in text_containers
    )
    top_level = min(filter(None, levels), default=None)
    not_outranked_by_h1 = top_level == 1 or all(
        element.tag != "h1" for element in content_elements
    )
    return (
        top_level is not None
        and not_outranked_by_h1
        and all(level > top_level for level in competing_levels)
    )


def _scan(html: str) -> _Scanner:
    scanner, position = _Scanner(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            scanner.add_text(unescape(html[position : markup.start()]))
        raw_text_tag, content, closing_slash, tag, attributes = markup.groups()
        position = markup.end()
        if closing_slash:
            scanner.end(tag.lower())
        elif tag:
            scanner.start(tag.lower(), attributes)
        elif raw_text_tag and raw_text_tag.lower() == "title" and not scanner.title:
            scanner.title = " ".join(unescape(content.partition(">")[2]).split())
    scanner.add_text(unescape(html[position:]))
    scanner.finish()
    return scanner
