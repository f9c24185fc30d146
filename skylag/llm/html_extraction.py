"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by its length and comma count, and its score is propagated to its nearest ancestors.
A container's score is discounted by its link density and by the weights from :mod:`html_weights`. The
highest-scoring container is kept, along with any siblings that appear to be part of the same content.
Regions whose paragraphs have a very low mean score are dropped.
"""

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import map_texts
from skylag.llm.documents import text_bytes
from skylag.llm.html_tree import HEADING_TAGS, Block, Element, Page, parse_page
from skylag.llm.html_weights import (
    content_bonus,
    compute_element_weights,
    drop_comment_sections,
)

# Text-bearing elements that are not treated as containers, and so only propagate their scores to ancestors.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre tbody th tr ul".split()
)
_ANCESTOR_WEIGHTS = (1.0, 0.5, 0.25)
# Elements that can be dropped as link lists. A single linked item, cell or paragraph among others does not qualify.
_GROUP_TAGS = frozenset("div dl ol section ul".split())
# Minimum mean weighted paragraph score for a region to be kept. Any text scores at least 1 before weighting.
_MIN_MEAN_SCORE = 0.44
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5
_PARAGRAPH_CHARS = 80


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    passthrough_cols: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols``, the main ``text`` and its ``n_chars`` for every row; see :func:`main_text`.

    Each row is processed independently and in full, so null and duplicate ids pass through and there is no length
    limit. A null or empty page gives an empty text. Other columns are not read, and empty input gives an empty result.
    """
    text = map_texts(
        pages.sparkSession, text_bytes(html_col), _extract_text_batch, "string"
    )
    return pages.select(*passthrough_cols, text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return a page's main content, one block per line, with HTML entities decoded and whitespace collapsed."""
    page = parse_page(html)
    blocks = drop_comment_sections(page)
    weights = compute_element_weights(
        page, _sum_by_element(page, blocks, _block_length)
    )
    blocks = _drop_low_scoring_blocks(page, blocks, weights)
    if not blocks:
        return ""
    char_counts = _sum_by_element(page, blocks, _block_length)
    link_char_counts = _sum_by_element(page, blocks, lambda block: block.link_chars)
    link_density = {
        element: link_char_counts[element] / n_chars
        for element, n_chars in char_counts.items()
        if n_chars
    }
    scores = {
        element: score * (1 - link_density[element])
        for element, score in _score_containers(blocks, weights).items()
    }
    best = max(scores, key=scores.get)
    if not scores[best]:
        return ""
    content_roots = {
        best,
        *_expand_to_siblings(page, best, scores, char_counts, link_density),
    }

    content_elements = set()
    for element in page.elements:
        is_link_list = (
            element.tag in _GROUP_TAGS
            and link_density.get(element, 0) > _MAX_LINK_DENSITY
        )
        if element in content_roots or (
            element.parent in content_elements and not is_link_list
        ):
            content_elements.add(element)
    return "\n".join(block.text for block in blocks if block.holder in content_elements)


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [main_text(html.decode(errors="replace")) for html in pages.to_pylist()],
        pa.string(),
    )


def _block_length(block: Block) -> int:
    return len(block.text)


def _score_block(block: Block) -> float:
    return 1 + block.text.count(",") + min(len(block.text) / 100, 3)


def _sum_by_element(
    page: Page, blocks: list[Block], value_fn: Callable[[Block], float]
) -> Counter:
    """Sum ``value_fn`` over the blocks in each element's subtree."""
    totals = Counter()
    for block in blocks:
        totals[block.holder] += value_fn(block)
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _drop_low_scoring_blocks(
    page: Page, blocks: list[Block], weights: dict[Element, float]
) -> list[Block]:
    """Drop blocks in regions with a low mean weighted score. A down-weighted region is kept if it scores enough."""
    region_roots, score_margins = {}, Counter()
    for element in page.elements:
        region_roots[element] = (
            region_roots[element.parent]
            if weights[element] == weights.get(element.parent)
            else element
        )
    for block in blocks:
        score_margins[region_roots[block.holder]] += (
            _score_block(block) * weights[block.holder] - _MIN_MEAN_SCORE
        )
    return [block for block in blocks if score_margins[region_roots[block.holder]] >= 0]


def _score_containers(
    blocks: list[Block], weights: dict[Element, float]
) -> dict[Element, float]:
    """Score containers by propagating paragraph scores to their nearest ancestors."""
    scores = Counter()
    for block in blocks:
        block_score, container = (
            _score_block(block) * weights[block.holder],
            block.holder,
        )
        while container.tag in _PARAGRAPH_TAGS:
            container = container.parent
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            scores[container] += block_score * ancestor_weight
            if (container := container.parent) is None:
                break
    return {
        container: total * content_bonus(container)
        for container, total in scores.items()
    }


def _expand_to_siblings(
    page: Page, best: Element, scores: dict, char_counts: Counter, link_density: dict
) -> set[Element]:
    """Return the best container's enclosing ``article``, or else the container and its related siblings."""
    enclosing = best
    while enclosing is not None and enclosing.tag != "article":
        enclosing = enclosing.parent
    if enclosing is not None:
        return {enclosing}
    best_score = scores[best]
    tag_and_class = (best.tag, best.attributes.get("class"))
    heading_chars = Counter()
    for element in page.elements[1:]:
        if element.tag in HEADING_TAGS and element.parent.tag == "section":
            heading_chars[element.parent] += char_counts[element]
    while best.parent is not None and char_counts[best.parent] in (
        char_counts[best],
        char_counts[best] + heading_chars[best.parent],
    ):
        best = best.parent
    min_chars = (
        1
        if best.parent is not None and content_bonus(best.parent) > 1
        else _PARAGRAPH_CHARS
    )

    def is_related(sibling: Element) -> bool:
        if sibling.tag in (*HEADING_TAGS, "header") or (
            heading_chars[sibling] and heading_chars[best]
        ):
            return True
        if (
            tag_and_class[1]
            and (sibling.tag, sibling.attributes.get("class")) == tag_and_class
        ):
            return True
        if sibling.tag in _PARAGRAPH_TAGS:
            return (
                char_counts[sibling] >= min_chars
                and link_density[sibling] < _MAX_LINK_DENSITY / 2
            )
        return scores.get(sibling, 0) >= _SIBLING_SCORE_RATIO * best_score

    return {
        best,
        *(
            element
            for element in page.elements
            if element.parent is best.parent and is_related(element)
        ),
    }
