"""Locate a page's main article from its HTML structure."""

from collections import Counter
from typing import NamedTuple

from touchline.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    PLAIN,
    Block,
    Element,
)

_WRAPPER_TAGS = frozenset({"article", "div", "form", "main", "section"})


class Layout(NamedTuple):
    """Indices of the candidate content blocks, and of the subset that the markup explicitly declares as content."""

    candidates: list[int]
    declared: set[int]


def analyse_layout(blocks: list[Block], elements: list[Element]) -> Layout:
    """Select the non-boilerplate blocks inside the article. Only headings are kept from the article's own header."""
    text_len, with_h1 = _score_elements(blocks, elements)
    roles = {}
    for element in elements:
        roles[element] = max(element.role, roles.get(element.parent, PLAIN))
    candidates = [element for element in elements if roles[element] < HEADER]
    sibling_text_len = Counter()
    for block in blocks:
        sibling_text_len[block.element.parent] += _non_link_text_length(block) * (
            roles[block.element] < HEADER
        )
    article = _find_article(
        candidates,
        text_len,
        with_h1,
        longest_run=max(sibling_text_len.values(), default=0),
    )

    layout = Layout([], set())
    for index in range(article.first, article.end):
        role = roles[blocks[index].element]
        tag = blocks[index].element.tag
        if role < HEADER or (
            role == HEADER and roles[article] == CONTENT and tag in HEADING_TAGS
        ):
            layout.candidates.append(index)
            if role != PLAIN:
                layout.declared.add(index)
    return layout


def _non_link_text_length(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_density))


def _score_elements(
    blocks: list[Block], elements: list[Element]
) -> tuple[Counter, set[Element]]:
    """Return each element's text length, excluding links and boilerplate, and the elements that contain an h1.

    A boilerplate element that only wraps the article and most of the text, such as a form or a "sidebar-layout"
    container, is reclassified in place.
    """
    text_len = Counter()
    with_h1 = {block.element for block in blocks if block.element.tag == "h1"}
    for block in blocks:
        text_len[block.element] += _non_link_text_length(block)
    total_text_len = text_len.total()
    content_ancestors = set()
    for element in reversed(elements[1:]):
        contains_article = element in with_h1 or (
            element.tag == "form" and element in content_ancestors
        )
        if (
            element.role == FURNITURE
            and element.tag in _WRAPPER_TAGS
            and contains_article
        ):
            if text_len[element] > total_text_len / 2 or element.tag in (
                "article",
                "main",
            ):
                element.role = CONTENT if element.tag in ("article", "main") else PLAIN
        if element.role < HEADER:
            text_len[element.parent] += text_len[element]
            if element.role == CONTENT or element in content_ancestors:
                content_ancestors.add(element.parent)
        # Treat an h1 inside a header as the site title, unless the header's parent is a content element.
        if element in with_h1 and (
            element.role < HEADER
            or (element.role, element.parent.role) == (HEADER, CONTENT)
        ):
            with_h1.add(element.parent)
    return text_len, with_h1


def _find_article(
    candidates: list[Element],
    text_len: Counter,
    with_h1: set[Element],
    longest_run: int,
) -> Element:
    """Return the article's container, trying heuristics in priority order and falling back to the root element.

    User comments may have more text in total than the article, but each has its own container. The article is
    therefore taken to be the innermost element that contains the h1 and has as much text as the page's longest run
    of sibling paragraphs.
    """
    root = candidates[0]
    articles = [
        element
        for element in candidates
        if element.tag == "article" and text_len[element]
    ]
    # Elements with more than half of the text are necessarily nested, so this list is ordered innermost first.
    dominant = [
        element
        for element in reversed(candidates)
        if text_len[element] > text_len[root] / 2
    ]
    min_len = min(longest_run, text_len[root] // 2 + 1)
    h1_containers = [
        element
        for element in reversed(candidates)
        if element in with_h1 and text_len[element] >= min_len
    ]
    matches_by_priority = (
        sorted(
            (element for element in articles if element in with_h1),
            key=text_len.get,
            reverse=True,
        ),
        [
            element
            for element in h1_containers
            if element.tag not in ("h1", "html", "body")
        ],
        [element for element in dominant if element.tag == "article"],
        [element for element in reversed(dominant) if element.role == CONTENT],
        articles if len(articles) == 1 and root not in with_h1 else [],
    )
    return next((matches[0] for matches in matches_by_priority if matches), root)
