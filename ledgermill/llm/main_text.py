"""Extract a page's article text, given the subtrees that its site's style tree classifies as noise.

Entropy only detects repeated content. It misses rotating adverts, reader comments and the layout of
single-page sites, so elements that the markup itself identifies as boilerplate are removed as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container

from ledgermill.llm.html_blocks import CONTROL_TAGS, HEADINGS, TEXT_TAGS, Element, Page

# Tags, and words in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = CONTROL_TAGS | {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply search share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_PROSE_TAGS = TEXT_TAGS | {"dl", "figure", "ol", "ul"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]")
_MAX_LINK_DENSITY = 0.5
_MIN_PROSE_CHARS = 60
_MIN_WRAPPER_SHARE = 0.9

Blocks = list[tuple[int, str]]


def _get_ancestor_chain(page: Page, index: int) -> list[int]:
    chain = []
    while index >= 0:
        chain.append(index)
        index = page.elements[index].parent
    return chain


def _mark_subtrees(page: Page, predicate: Callable[[int, Element], bool]) -> list[bool]:
    """Flag each element that satisfies ``predicate`` or has an ancestor that does."""
    flags = [predicate(0, page.elements[0])]
    for index, element in enumerate(page.elements[1:], 1):
        flags.append(flags[element.parent] or predicate(index, element))
    return flags


def _drop_subtree_blocks(
    page: Page, blocks: Blocks, should_drop: Callable[[int, Element], bool]
) -> Blocks:
    is_dropped = _mark_subtrees(page, should_drop)
    return [block for block in blocks if not is_dropped[block[0]]]


def _name_words(element: Element) -> set[str]:
    """Return the words in an element's names.

    Modifiers like ``has-sidebar`` are skipped, as they do not say what the element itself is.
    """
    if not element.names:
        return set()
    names = " ".join(
        name for name in element.names.split() if not _MODIFIER.search(name)
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in _name_words(element)


def _looks_like_boilerplate(element: Element, in_article: bool) -> bool:
    """Check whether an element's tag, names or link density indicate boilerplate.

    Inside the article, a nested article is treated as a comment, and a header as article content.
    """
    is_mostly_links = element.link_chars > _MAX_LINK_DENSITY * element.chars
    allows_links = element.tag in HEADINGS or (in_article and element.tag in TEXT_TAGS)
    return (
        element.tag == "form"
        or not _BOILERPLATE_WORDS.isdisjoint(_name_words(element))
        or (element.tag == "article" if in_article else _is_header(element))
        or (
            is_mostly_links
            and element.prose_chars < _MIN_PROSE_CHARS
            and not allows_links
        )
    )


def _mark_data_tables(page: Page) -> list[bool]:
    """Flag each element that is inside a data table, as opposed to a layout table.

    A data table has a header cell or no prose.
    """
    enclosing_tables, data_tables = [0], set()
    for index, element in enumerate(page.elements[1:], 1):
        parent = element.parent
        enclosing_tables.append(
            parent if page.elements[parent].tag == "table" else enclosing_tables[parent]
        )
        if element.tag == "th":
            data_tables.add(enclosing_tables[index])
        elif element.tag == "table" and element.prose_chars < _MIN_PROSE_CHARS:
            data_tables.add(index)
    return [table > 0 and table in data_tables for table in enclosing_tables]


def _find_article(page: Page, blocks: Blocks) -> int:
    """Return the index of the element most likely to contain the article, based on ``blocks``.

    In order of preference: the ``<article>`` around a title, the largest ``<article>``, the smallest
    element around the last title, ``<main>``, then the page root. The middle three must reach a
    minimum size: a third of the longest run of paragraphs, which many short comments cannot inflate.
    """
    elements = page.elements
    char_counts = [0] * len(elements)
    run_lengths = [0] * len(elements)
    for index, text in blocks:
        char_counts[index] += len(text)
        run_lengths[elements[index].parent] += len(text)
    for index in range(len(elements) - 1, 0, -1):
        char_counts[elements[index].parent] += char_counts[index]
    min_chars = max(run_lengths) / 3

    def find_by_tag(tag: str) -> list[int]:
        return [
            n
            for n, element in enumerate(elements)
            if element.tag == tag and char_counts[n]
        ]

    titles = find_by_tag("h1")
    in_article = _mark_subtrees(page, lambda _, element: element.tag == "article")
    for title in filter(in_article.__getitem__, titles):
        return next(
            n for n in _get_ancestor_chain(page, title) if elements[n].tag == "article"
        )
    candidates = [
        (n, char_counts[n])
        for n in sorted(find_by_tag("article"), key=lambda n: -char_counts[n])
    ]
    if titles:
        ancestors = (
            n
            for n in _get_ancestor_chain(page, titles[-1])
            if not _is_header(elements[n])
        )
        candidates += [
            (n, char_counts[n] - char_counts[titles[-1]]) for n in ancestors if n
        ]
    candidates += [(n, char_counts[n]) for n in find_by_tag("main")]
    return next((n for n, size in candidates if size >= min_chars), 0)


def _is_article_part(article: Element, element: Element) -> bool:
    """Check whether an element is a sibling of the article that is its title or a continuation."""
    has_same_markup = (element.tag, element.names) == (article.tag, article.names)
    is_continuation = has_same_markup and (
        article.tag == "section" or article.tag == "div" and article.names
    )
    return element.parent == article.parent and bool(
        is_continuation or element.tag == "h1"
    )


def get_main_text(page: Page, noise_keys: Container[int]) -> str:
    """Return the article's blocks in page order, joined by spaces.

    ``noise_keys`` identifies the elements classified as noise. They are kept if removing them would
    leave nothing, as on a site whose pages are all identical.
    """

    def is_boilerplate(index: int, element: Element) -> bool:
        return index not in wrappers and _looks_like_boilerplate(
            element, in_article[index]
        )

    def is_noise(index: int, element: Element) -> bool:
        # A plain paragraph or heading is only dropped with its container, and a cell with its table.
        is_plain = (
            element.tag in _PROSE_TAGS and not element.names and element.parent > 0
        )
        return element.key in noise_keys and not (
            is_plain or in_data_table[index] or index in wrappers
        )

    in_data_table = _mark_data_tables(page)
    blocks = _drop_subtree_blocks(
        page, page.blocks, lambda _, e: e.is_hidden or e.tag in _BOILERPLATE_TAGS
    )

    # Keep elements that wrap a titled article or nearly all of the text, regardless of their names.
    candidate_index = _find_article(page, blocks)
    in_article = _mark_subtrees(
        page, lambda _, element: 0 < candidate_index == element.parent
    )
    has_title = any(
        in_article[index] and page.elements[index].tag == "h1" for index, _ in blocks
    )
    min_wrapper_chars = _MIN_WRAPPER_SHARE * page.elements[0].chars
    innermost_wrapper = max(
        n
        for n, element in enumerate(page.elements)
        if element.chars >= min_wrapper_chars
    )
    wrappers = set(
        _get_ancestor_chain(page, candidate_index if has_title else innermost_wrapper)
    )

    blocks = _drop_subtree_blocks(page, blocks, is_boilerplate)
    blocks = _drop_subtree_blocks(page, blocks, is_noise) or blocks
    article = page.elements[_find_article(page, blocks)]
    in_article = _mark_subtrees(
        page, lambda _, e: e is article or _is_article_part(article, e)
    )
    return " ".join(text for index, text in blocks if in_article[index])
