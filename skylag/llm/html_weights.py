"""Markup-based element weights for scoring the main content of a page.

Explicit boilerplate markup, such as ``<nav>``, and user comments get zero weight. A class name or id is only a
hint: it scales the scores in the element's subtree, and the final scores determine what is kept.
"""

import re
from collections import Counter
from functools import lru_cache

from skylag.llm.html_tree import HEADING_TAGS, Block, Element, Page

# Tags, ARIA roles and class/id tokens that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_WIDGET_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter pager pagination popup promo sidebar signup sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_BOILERPLATE_WORDS = _WIDGET_WORDS | frozenset(
    "discussion foot notice recommended related share sharing side social".split()
)
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Tokens for position or container type. A name with any other token may describe a topic, e.g. ``side-effects``.
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block bottom box button buttons col column container form global icons inline inner item items "
    "left link links list module outer page panel posts primary rail reader right secondary section site slot sticky "
    "stories thread tools top unit user wrap wrapper".split()
)
_MODIFIER_WORDS = frozenset("category closed has no open tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Comment section headings, such as "3 comments" or "Leave a reply", in English, French, German and Spanish.
_COMMENT_TERMS_PATTERN = (
    "(comments?|replies|reply|responses?|commentaires?|kommentare?|comentarios?)"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"((\d+|readers?'?|user|leave a) {_COMMENT_TERMS_PATTERN}|{_COMMENT_TERMS_PATTERN} ?\(\d+\)|comments|commentaires|kommentare|comentarios):?",
    re.IGNORECASE,
)

# Weights for a class or id that clearly indicates boilerplate, and for one that only contains a boilerplate token.
_FURNITURE_WEIGHT, _DOUBTFUL_WEIGHT = 0.03, 0.5
_CONTENT_BONUS = 2.0


def drop_comment_sections(page: Page) -> list[Block]:
    """Return the page's blocks, excluding those from a comments heading to the end of its section."""
    kept_blocks, section, heading_tag = [], set(), ""
    for block in page.blocks:
        tag = block.holder.tag
        if section and (
            not _is_in_section(block.holder, section)
            or (tag in HEADING_TAGS and tag <= heading_tag)
        ):
            section = set()
        if (
            not section
            and kept_blocks
            and tag in HEADING_TAGS
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            container = block.holder.parent
            section = {
                container.parent if container.tag in ("header", "hgroup") else container
            }
            heading_tag = tag
        if not section:
            kept_blocks.append(block)
    return kept_blocks


def compute_element_weights(page: Page, char_counts: Counter) -> dict[Element, float]:
    """Return each element's weight, capped at its parent's. ``char_counts`` holds the text length of each subtree.

    Elements that look like boilerplate but only wrap the content or its title are exempt from the penalty.
    Class names and ids are weaker evidence than a title, so their wrappers are exempt only if every element
    marked as content would otherwise be weighted as boilerplate.
    """
    local_weights = {element: _local_weight(element) for element in page.elements}
    title = next((element for element in page.elements if element.tag == "h1"), None)
    landmarks = [element for element in page.elements if element.tag in ("main", "h1")]
    main_wrappers = _find_layout_wrappers(
        [element for element in landmarks if element.tag == "main" or element is title]
    )
    comment_elements = {
        element
        for element in local_weights
        if not _name_weight(element) and element not in main_wrappers
    }

    def propagate_weights(content_elements: list[Element]) -> dict[Element, float]:
        wrappers = _find_layout_wrappers(content_elements) - comment_elements
        weights = {page.elements[0]: 1.0}
        in_content = set()
        for element in page.elements[1:]:
            if element.tag in _CONTENT_TAGS or element.parent in in_content:
                in_content.add(element)
            has_most_text = (
                char_counts[element] * 2 > char_counts[page.elements[0]]
                and element.tag != "header"
            )
            is_exempt = element in wrappers and (has_most_text or element in in_content)
            weights[element] = min(
                weights[element.parent], 1.0 if is_exempt else local_weights[element]
            )
        return weights

    weights = propagate_weights(landmarks)
    content_candidates = [
        element
        for element in page.elements
        if char_counts[element] and content_bonus(element) > 1
    ]
    all_penalised = content_candidates and all(
        weights[element] < _DOUBTFUL_WEIGHT for element in content_candidates
    )
    return (
        propagate_weights(landmarks + content_candidates) if all_penalised else weights
    )


def content_bonus(element: Element) -> float:
    if element.tag in _CONTENT_TAGS or element.attributes.get("role") in _CONTENT_TAGS:
        return _CONTENT_BONUS
    has_content_token = element.tag != "body" and any(
        tokens & _CONTENT_WORDS
        for tokens in _tokenise_attributes(element, "class", "id")
    )
    return _CONTENT_BONUS if has_content_token else 1.0


def _is_in_section(element: Element, section: set[Element]) -> bool:
    """Return whether the element or an ancestor is in ``section``, adding the visited elements to that set."""
    path = []
    while element is not None and element not in section:
        path.append(element)
        element = element.parent
    section.update(path)
    return element is not None


def _local_weight(element: Element) -> float:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return 0.0
    if element.tag in ("body", "main", "pre", *HEADING_TAGS):
        return 1.0
    return _name_weight(element)


def _name_weight(element: Element) -> float:
    """Return the weight implied by the element's class names and id.

    Ids are weaker evidence than classes because they are often generated from headings, especially on sections.
    """
    weights = [1.0]
    for attribute in ("class", "id") if element.attributes else ():
        for tokens in (
            tokens
            for tokens in _tokenise_attributes(element, attribute)
            if tokens & _BOILERPLATE_WORDS
        ):
            is_boilerplate = not tokens - _BOILERPLATE_WORDS - _LAYOUT_WORDS or (
                attribute == "class" and tokens & _WIDGET_WORDS
            )
            if is_boilerplate and tokens & _COMMENT_WORDS:
                return 0.0
            may_be_topic = not is_boilerplate or (
                attribute == "id" and element.tag in ("article", "section")
            )
            weights.append(_DOUBTFUL_WEIGHT if may_be_topic else _FURNITURE_WEIGHT)
    return min(weights)


def _tokenise_attributes(element: Element, *attributes: str) -> list[set[str]]:
    return [
        tokens
        for attribute in attributes
        for tokens in _tokenise_names(element.attributes.get(attribute) or "")
    ]


@lru_cache(maxsize=4096)
def _tokenise_names(names: str) -> list[set[str]]:
    """Split each name into lowercase tokens, skipping modifier names such as ``has-sidebar`` and ``tag-social``."""
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        for name in names.split()
    )
    return [tokens for tokens in token_sets if not tokens & _MODIFIER_WORDS]


def _find_layout_wrappers(content_elements: list[Element]) -> set[Element]:
    """Return the ancestors of these elements, stopping before the first ``aside``, ``footer`` or ``nav``."""
    wrappers = set()
    for element in content_elements:
        while (
            (element := element.parent)
            and element not in wrappers
            and element.tag not in ("aside", "footer", "nav")
        ):
            wrappers.add(element)
    return wrappers
