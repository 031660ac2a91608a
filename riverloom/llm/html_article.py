"""Selects the text blocks that form a page's article, using the template of its host.

The template identifies which blocks are page-specific and how much prose each container holds on
average. The article spans from the headline through the nearby container with the most prose. All
non-boilerplate blocks in that range are kept, including subheadings shared by every article.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Container, Mapping
from itertools import accumulate

from riverloom.llm.html_tokens import Element, Token

# A container with the headline and two paragraphs of this length is the full article, not just its header.
_MIN_PARAGRAPH_CHARS = 80

# Template text with at most this many words and no trailing punctuation is a label, such as "Print this page".
_MAX_LABEL_WORDS = 4


def select_article_blocks(
    blocks: list[Token],
    template_roles: Container[int],
    mean_prose_chars: Mapping[int, float],
) -> set[int]:
    """Return the token positions of the text ``blocks`` that make up the article.

    ``template_roles`` holds the roles of the host's template tokens, and ``mean_prose_chars`` the mean prose
    length of each template container. Without a template, every block is treated as page-specific.
    """
    content_blocks = [
        block
        for block in blocks
        if not block.element.is_furniture and block.role not in template_roles
    ]
    if not content_blocks:
        return set()
    prose_chars: Counter[Element] = Counter()
    for block in content_blocks:
        prose_chars[block.element.container] += (
            0 if block.element.tag == "h1" else block.prose_chars
        )
    prose_chars = Counter(
        {
            container: mean_prose_chars.get(container.role, chars)
            for container, chars in prose_chars.items()
        }
    )

    headline = _find_headline(blocks, content_blocks, template_roles, prose_chars)
    is_whole_article = headline is not None and _is_whole_article(
        headline.element.container, content_blocks, prose_chars
    )
    main_container = _find_main_container(
        headline, prose_chars, is_whole_article, has_template=bool(template_roles)
    )
    has_headline = headline is not None and main_container.end > headline.place
    headline_container = headline.element.container if has_headline else main_container
    # Without a template, a container with the same role as the headline's could be site boilerplate.
    may_continue = (
        main_container is not headline_container
        or template_roles
        and not is_whole_article
    )
    first, last = _bounds(
        content_blocks,
        headline_container,
        main_container,
        (
            0
            if not has_headline
            else headline_container.start if may_continue else blocks[-1].place
        ),
    )
    candidates = [
        block
        for block in blocks
        if first <= block.place <= last
        and not block.element.is_furniture
        and not _is_teaser(block, headline_container, main_container)
    ]
    return {block.place for block in _drop_boilerplate(candidates, template_roles)} | (
        {headline.place} if has_headline else set()
    )


def _find_headline(
    blocks: list[Token],
    content_blocks: list[Token],
    template_roles: Container[int],
    prose_chars: Counter[Element],
) -> Token | None:
    """Return the highest-level heading that may be page-specific, breaking ties by page title and nearby prose."""
    positions = [block.place for block in content_blocks]
    cumulative_chars = [0, *accumulate(block.prose_chars for block in content_blocks)]

    def is_candidate(block: Token) -> bool:
        if block.element.is_furniture:
            # A template is needed to tell whether a heading in the site header varies between pages.
            in_header = all(
                ancestor.tag == "header"
                for ancestor in block.element.lineage()
                if ancestor.is_marked
            )
            return (
                block.element.tag == "h1"
                and in_header
                and bool(template_roles)
                and block.role not in template_roles
            )
        return (
            block.role not in template_roles
            or block.element.container in prose_chars
            and not block.element.container.is_page
        )

    def score(block: Token) -> tuple:
        container = block.element.container
        container_chars = (
            cumulative_chars[bisect(positions, container.end)]
            - cumulative_chars[bisect(positions, container.start)]
        )
        return (
            -block.element.heading_level,
            block.role not in template_roles,
            block.opens_title,
            not container.is_page,
            container_chars,
        )

    return max(
        (b for b in blocks if 0 < b.element.heading_level <= 3 and is_candidate(b)),
        key=score,
        default=None,
    )


def _is_whole_article(
    container: Element, content_blocks: list[Token], prose_chars: Counter[Element]
) -> bool:
    num_paragraphs = sum(
        block.element.container is container
        and block.prose_chars >= _MIN_PARAGRAPH_CHARS
        for block in content_blocks
    )
    return (
        num_paragraphs >= 2 or container.tag == "article" and prose_chars[container] > 0
    )


def _find_main_container(
    headline: Token | None,
    prose_chars: Counter[Element],
    is_whole_article: bool,
    has_template: bool,
) -> Element:
    """Return the container with the most prose, halving its score for each tree level between it and the headline."""
    if headline is None:
        return max(prose_chars, key=prose_chars.get)
    headline_container = headline.element.container
    if is_whole_article:
        nested_articles = (
            inner
            for inner in prose_chars
            if inner.tag == "article" != headline_container.tag
            and headline_container.holds(inner)
        )
        return max([headline_container, *nested_articles], key=prose_chars.__getitem__)
    ancestor_levels = {
        ancestor: level for level, ancestor in enumerate(headline_container.lineage())
    }

    def score(container: Element) -> float:
        distance = next(
            ancestor_levels[ancestor]
            for ancestor in container.lineage()
            if ancestor in ancestor_levels
        )
        # With a template, boilerplate text is already excluded, so sibling containers are not penalized.
        return prose_chars[container] * 0.5 ** max(distance - has_template, 0)

    # A heading other than h1 may belong to a widget below the article.
    allow_preceding = has_template and headline.element.heading_level > 1
    return max(
        [
            headline_container,
            *(
                container
                for container in prose_chars
                if allow_preceding or container.end > headline.place
            ),
        ],
        key=score,
    )


def _bounds(
    content_blocks: list[Token],
    headline_container: Element,
    main_container: Element,
    continuation_start: int,
) -> tuple[int, int]:
    """Return the first and last token position of the article.

    The range covers the headline container, the main container, and containers with the same role as the main
    one from ``continuation_start`` onward. A page-level container contributes only the text directly in it.
    """

    def is_article_body(container: Element) -> bool:
        outer_container = container.parent.container if container.tag == "td" else None
        is_continuation = (
            container.role == main_container.role
            and container.tag != "article"
            and container.start >= continuation_start
        )
        return (
            is_continuation
            or container in (headline_container, main_container)
            or outer_container in (headline_container, main_container)
        )

    positions = [
        block.place
        for block in content_blocks
        if is_article_body(block.element.container)
    ]
    positions += [
        position
        for element in (headline_container, main_container)
        if not element.is_page
        for position in (element.start, element.end)
    ]
    return min(positions, default=0), max(positions, default=-1)


def _is_teaser(
    block: Token, headline_container: Element, main_container: Element
) -> bool:
    container = block.element.container
    return container.tag == "article" and not (
        container.holds(headline_container) or container.holds(main_container)
    )


def _drop_boilerplate(
    blocks: list[Token], template_roles: Container[int]
) -> list[Token]:
    """Drop template text that is a label, sits in a separate ``div``, or comes before or after the page's content."""
    content_blocks = [block for block in blocks if block.role not in template_roles]
    if len(content_blocks) in (0, len(blocks)):
        return content_blocks
    content_ancestors: set[Element] = set()
    for block in content_blocks:
        for ancestor in block.element.lineage():
            if ancestor in content_ancestors:
                break
            content_ancestors.add(ancestor)
    content_roles = {block.element.role for block in content_blocks}

    def is_boilerplate(block: Token) -> bool:
        element = block.element
        if element.heading_level:
            return block.place > content_blocks[-1].place
        is_label = (
            len(block.text.split()) <= _MAX_LABEL_WORDS
            and block.text[-1].isalnum()
            and not block.is_bold
        )
        if not block.plain_chars or is_label and element.tag in ("p", "div"):
            return True
        in_separate_div = any(
            ancestor.tag == "div" and ancestor not in content_ancestors
            for ancestor in element.lineage()
        )
        return element.role not in content_roles and (
            in_separate_div
            or not content_blocks[0].place < block.place < content_blocks[-1].place
        )

    return [
        block
        for block in blocks
        if block.role not in template_roles or not is_boilerplate(block)
    ]
