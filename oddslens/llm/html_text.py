"""Extract the main text of web pages by text-to-tag ratio (Weninger et al., 2010).

Body text has many characters per tag, while menus have few. Per-line ratios are smoothed with a
Gaussian kernel and split into two clusters, and the lines in the upper cluster determine the
content regions. A selected region is kept in full, since articles also contain short lines.

Reader comments are as dense as article text, so each ratio is weighted using markup hints. Only
elements that are boilerplate by definition, such as `nav`, get a weight of zero.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddslens.llm.arrays import lengths_to_offsets
from oddslens.llm.batches import make_text_udf
from oddslens.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Line,
    parse_lines,
)

_SIGMA_LINES = 1.0
_RADIUS_LINES = 3
_GAUSSIAN = np.exp(
    -0.5 * (np.arange(-_RADIUS_LINES, _RADIUS_LINES + 1) / _SIGMA_LINES) ** 2
)

# Any higher ratio is clearly prose. Capping keeps one huge paragraph from forming its own cluster.
_PROSE_RATIO = 200

_MENU_LINK_SHARE = 0.6
_MENU_LINES = 3
_MENU_LABEL_CHARS = 25
# A region starting within this many lines of a headline is boosted to outrank longer regions.
_HEADLINE_REACH = 3
_HEADLINE_WEIGHT = 10

# Ratio weights for a container with a boilerplate name (`comment-list`), for one whose name only
# mentions a boilerplate word (`has-comments`), and for lines outside the page's declared article.
_NAMED_TRUST = 0.005
_MENTIONED_TRUST = 0.75
_UNDECLARED_TRUST = 0.01

# Elements and ARIA roles that mark boilerplate.
_FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_FURNITURE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search toolbar".split()
)
# Class or id words that suggest boilerplate, and generic layout words that carry no signal.
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content global inner item "
    "items left links list main outer page panel post posts primary reader right section site slot "
    "stories text thread top unit user wrap wrapper".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column by applying `main_text` to the full `html`, treating null as empty.

    Rows are processed independently, so duplicates are preserved and empty input gives no rows.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(main_text, htmls.to_pylist()), pa.string())

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))


def main_text(html: str) -> str:
    """Return a page's main content, one block per line, or an empty string if there is none.

    Character references are decoded and whitespace within a block is collapsed. Malformed or
    truncated markup is parsed on a best-effort basis, and a page without tags is a single block.
    """
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    n_chars, n_link_chars, n_tags = np.array(
        [(len(line.text), line.n_link_chars, line.n_tags) for line in lines]
    ).T
    weights, penalty_block_ids = _compute_line_weights(lines, blocks, n_chars)
    n_plain_chars = np.maximum(n_chars - n_link_chars, 0)
    ratios = weights * np.minimum(n_plain_chars / np.maximum(n_tags, 1), _PROSE_RATIO)

    # Pad between regions so that smoothing does not boost text that merely borders the article.
    containers = _find_line_containers(lines, blocks)
    segment_keys = list(zip(map(_get_region_key, containers), penalty_block_ids))
    positions = lengths_to_offsets(
        [1 + _RADIUS_LINES * (a != b) for a, b in pairwise(segment_keys)]
    )
    is_dense = dense_lines(np.bincount(positions, ratios))[positions]
    if not is_dense.any():
        return ""

    is_link = n_link_chars > _MENU_LINK_SHARE * n_chars
    selected = _select_content_regions(
        lines, containers, weights, is_dense, n_plain_chars, is_link
    )
    selected &= (penalty_block_ids == 0) | (
        np.bincount(penalty_block_ids, is_dense) > 0
    )[penalty_block_ids]
    selected &= ~_detect_navigation_lines(lines, containers, is_link, selected)
    return "\n".join(line.text for line, keep in zip(lines, selected) if keep)


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the lines with text whose smoothed ratio is in the upper of two clusters."""
    smoothed = np.convolve(ratios, _GAUSSIAN)[_RADIUS_LINES:-_RADIUS_LINES]
    has_text = ratios > 0
    return has_text & (
        has_text.any() and smoothed >= _two_means_threshold(smoothed[has_text])
    )


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the best split, with the lower centroid fixed at 0."""
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


def _compute_block_weight(block: Block, starts_with_heading: bool) -> float:
    """Return the weight for a block's ratios, based on its own tag, role, class and id."""
    if block.tag in _FURNITURE_TAGS or block.attributes.get("role") in _FURNITURE_ROLES:
        return 0.0
    if (
        not block.attributes
        or block.tag in HEADING_TAGS
        or block.tag in ("html", "body", "main")
    ):
        return 1.0
    names = " ".join(
        block.attributes.get(name) or "" for name in ("class", "id")
    ).split()
    word_sets = [set(map(str.lower, _NAME_WORD.findall(name))) for name in names]
    remainders = [
        words - _FURNITURE_WORDS for words in word_sets if words & _FURNITURE_WORDS
    ]
    if any(remainder <= _LAYOUT_WORDS for remainder in remainders):
        return _NAMED_TRUST
    # Content sections are usually named after their topic, which may include a boilerplate word.
    is_content_section = starts_with_heading or block.tag in ("article", "section")
    return _MENTIONED_TRUST if remainders and not is_content_section else 1.0


def _compute_line_weights(
    lines: list[Line], blocks: list[Block], n_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's weight and the index of the innermost block penalizing it (0 if none)."""
    chars_before = lengths_to_offsets(n_chars)
    headlines_before = lengths_to_offsets([line.block.tag == "h1" for line in lines])
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines])
    main_ancestors = set()
    block = next(filter(_is_main, blocks), None)
    while block:
        main_ancestors.add(block)
        block = block.parent

    weights = np.ones(len(lines))
    penalty_block_ids = np.zeros(len(lines), int)
    is_declared_content = np.zeros(len(lines), bool)
    article_blocks = set()
    for block_id, block in enumerate(blocks):
        block_weight = _compute_block_weight(block, is_heading[block.first])
        has_headline = headlines_before[block.end] > headlines_before[block.first]
        has_most_text = (
            2 * (chars_before[block.end] - chars_before[block.first]) > chars_before[-1]
        )
        # An element that wraps the whole page, such as a form, is not itself boilerplate.
        wraps_page = block in main_ancestors or has_headline and has_most_text
        if block.tag == "header" and block.parent in article_blocks:
            bylines = block.first + np.flatnonzero(~is_heading[block.span])
            weights[bylines], penalty_block_ids[bylines] = 0, block_id
        elif _is_main(block) or block.tag == "article" and has_headline:
            is_declared_content[block.span] = weights[block.first] > _NAMED_TRUST
        elif block_weight < 1 and not wraps_page:
            weights[block.span] = np.minimum(weights[block.span], block_weight)
            penalty_block_ids[block.span] = block_id
        if block.tag == "article" or _is_main(block) or block.parent in article_blocks:
            article_blocks.add(block)
    return (
        weights
        * np.where(
            is_declared_content | ~is_declared_content.any(), 1, _UNDECLARED_TRUST
        ),
        penalty_block_ids,
    )


def _is_main(block: Block) -> bool:
    return block.tag == "main" or block.attributes.get("role") == "main"


def _find_line_containers(lines: list[Line], blocks: list[Block]) -> list[Block]:
    """Return each line's enclosing `article`, or else the container it is a paragraph of."""
    container_by_block = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        parent_container = container_by_block[block.parent]
        is_single_line = (
            block.end == block.first + 1 and lines[block.first].block is block
        )
        is_container = (
            block.tag == "article" or block.tag in CONTAINER_TAGS and not is_single_line
        )
        container_by_block[block] = (
            block
            if is_container and parent_container.tag != "article"
            else parent_container
        )
    return [container_by_block[line.block] for line in lines]


def _get_region_key(box: Block) -> Block | tuple:
    """Return a container's region key, shared by sibling sections or containers of one class."""
    class_name = box.attributes.get("class")
    groups_with_siblings = box.tag == "section" or class_name and box.tag != "article"
    return (box.parent, box.tag, class_name) if groups_with_siblings else box


def _get_parent_container(box: Block) -> Block:
    """Return the enclosing element whose other children may continue this container's text."""
    ancestor = box
    while ancestor.span == box.span and ancestor.tag not in ("html", "body"):
        ancestor = ancestor.parent
    return ancestor


def _select_content_regions(
    lines: list[Line],
    containers: list[Block],
    weights: np.ndarray,
    is_dense: np.ndarray,
    n_plain_chars: np.ndarray,
    is_link: np.ndarray,
) -> np.ndarray:
    """Return a mask spanning the headline, the region with most dense text and dense siblings."""
    regions = [_get_region_key(container) for container in containers]
    scores: Counter = Counter()
    for idx in np.flatnonzero(is_dense):
        scores[regions[idx]] += weights[idx] * n_plain_chars[idx]
    headlines = [i for i, line in enumerate(lines) if line.block.tag == "h1"]
    headlines = [idx for idx in headlines if weights[idx] > _UNDECLARED_TRUST]
    headline_windows = [regions[idx : idx + _HEADLINE_REACH + 1] for idx in headlines]
    for region in {
        next(filter(scores.get, window), None) for window in headline_windows
    } - {None}:
        scores[region] *= _HEADLINE_WEIGHT
    best_region = max(scores, key=scores.get)
    in_best_region = np.array([region == best_region for region in regions])
    first_container, last_container = (
        containers[idx] for idx in np.flatnonzero(in_best_region)[[0, -1]]
    )

    selected = np.zeros(len(lines), bool)
    if first_container.tag in ("html", "body"):
        # No element delimits the content, so infer its bounds from paragraphs and dense lines.
        selected = (
            in_best_region
            & ~is_link
            & (is_dense | [line.block.tag not in CONTAINER_TAGS for line in lines])
        )
    else:
        selected[first_container.first : last_container.end] = True

    # Skip deeper containers (likely unmarked comments) and other articles (separate stories).
    parent = _get_parent_container(first_container)
    for idx in np.flatnonzero(is_dense & ~is_link & ~selected):
        container = containers[idx]
        if container is parent:
            selected[idx] = True
        elif container.parent is parent and container.tag != "article":
            selected[container.span] = True
    if not selected[headlines].any():
        start = selected.argmax()
        selected[[idx for idx in headlines if 0 < start - idx <= _HEADLINE_REACH]] = (
            True
        )
    selected_indices = np.flatnonzero(selected)
    selected[
        selected_indices.min(initial=len(lines)) : selected_indices.max(initial=0)
    ] = True
    return selected


def _detect_navigation_lines(
    lines: list[Line],
    containers: list[Block],
    is_link: np.ndarray,
    selected: np.ndarray,
) -> np.ndarray:
    """Return a mask of link lines outside paragraphs and runs of short links at the text's ends.

    A list of links inside an `article`, or between paragraphs of the text, counts as content.
    """
    run_ids = np.cumsum(~is_link)
    n_links = np.bincount(run_ids, is_link)[run_ids]
    n_chars = np.bincount(run_ids, is_link * [len(line.text) for line in lines])[
        run_ids
    ]
    n_content_before = np.cumsum(selected & ~is_link)
    at_boundary = (n_content_before == 0) | (n_content_before == n_content_before[-1])
    is_menu = (
        (n_links >= _MENU_LINES)
        & (n_chars <= _MENU_LABEL_CHARS * n_links)
        & at_boundary
    )
    is_menu &= [container.tag != "article" for container in containers]
    return is_link & (is_menu | [line.block.tag in CONTAINER_TAGS for line in lines])
