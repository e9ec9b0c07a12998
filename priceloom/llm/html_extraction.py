"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Body text has many
characters per tag, while menus have few. Per-line ratios are smoothed and thresholded into dense
and sparse clusters. The dense lines identify the content regions, which are extracted in full
so that an article keeps its headings and short paragraphs.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from priceloom.llm.arrays import apply_text_udf
from priceloom.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_page_lines,
)

# Weight for text outside the article or main content, on pages that declare either.
OUTSIDE_ARTICLE_WEIGHT = 0.1
# Lines above this link density are navigation, except for article headings and paragraphs.
MAX_LINK_DENSITY = 0.8

# Layout wrappers are often named after the boilerplate they place next to the content.
_LAYOUT_WORD = re.compile("side|widget|nav|menu", re.IGNORECASE)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column extracted from ``html``, with one line per block in document order.

    ``sigma`` is the standard deviation of the smoothing kernel, in lines. No shuffle is required.
    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis. If several regions are equally dense, the first is the main region.
    Duplicate rows are preserved, and an existing ``text`` column is overwritten.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in documents.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_text_udf(extract_batch, make_valid_utf8("html"), "string")
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines = parse_page_lines(html)
    ratios = compute_tag_ratios(lines)
    if not ratios.any():
        return ""
    smoothed = gaussian_smoothing(ratios, sigma)
    threshold = min(find_cluster_threshold(smoothed), smoothed[ratios.argmax()])
    is_content = _find_content_regions(lines, ratios * (smoothed >= threshold)) & (
        ratios > 0
    )
    return "\n".join(line.text for line, keep in zip(lines, is_content) if keep)


def compute_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Compute the characters per tag for each line, using 0 for boilerplate and navigation."""
    content_wrappers = {None, *_find_content_wrappers(lines)}
    is_text = [
        line.block.furniture in content_wrappers and not _is_navigation(line)
        for line in lines
    ]
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines]) * is_text
    in_main = np.array([line.block.in_main for line in lines], bool)
    in_article = np.array([line.block.article is not None for line in lines], bool)
    for content_mask in (in_main, in_article):
        if ratios[content_mask].any():
            ratios[~content_mask] *= OUTSIDE_ARTICLE_WEIGHT
    return ratios


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(sigma, 1e-9)) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Split ``values`` into two clusters by Otsu's method and return the upper one's minimum."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    cumulative_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    between_variance = cumulative_deviation**2 / (lower_sizes * lower_sizes[::-1])
    return (
        sorted_values[between_variance.argmax() + 1]
        if len(between_variance)
        else sorted_values[0]
    )


def _find_content_wrappers(lines: list[Line]) -> list[Element]:
    """Find elements flagged as boilerplate that actually wrap the main content.

    A wrapper either spans the whole page, including other boilerplate, or contains an ``h1`` when
    the non-boilerplate content has none, and has more text than that content.
    """
    elements_with_h1 = {
        line.block.furniture for line in lines if line.block.tag == "h1"
    }
    text_lengths = Counter(dict.fromkeys((line.block.furniture for line in lines), 0))
    for line in lines:
        if line.block.tag not in HEADING_TAGS and not _is_navigation(line):
            text_lengths[line.block.furniture] += len(line.text)

    def is_wrapper(element: Element) -> bool:
        if element.end - element.first == len(lines) and len(text_lengths) > 1:
            return True
        is_candidate = element.tag in ("form", "article") or bool(
            _LAYOUT_WORD.search(element.names)
        )
        return (
            is_candidate
            and element in elements_with_h1
            and None not in elements_with_h1
            and text_lengths[element] > text_lengths[None]
        )

    return [element for element in text_lengths if element and is_wrapper(element)]


def _is_navigation(line: Line) -> bool:
    is_article_text = line.block.article and (
        line.block.tag in HEADING_TAGS or line.block.tag == "p"
    )
    return line.linked > MAX_LINK_DENSITY * len(line.text) and not is_article_text


def _find_content_regions(lines: list[Line], dense_ratios: np.ndarray) -> np.ndarray:
    """Return a line mask for the element with the most dense text and siblings that continue it."""
    scores: Counter[Element] = Counter()
    for line_idx in np.flatnonzero(dense_ratios):
        line = lines[line_idx]
        scores[_find_enclosing_region(line.block)] += dense_ratios[line_idx] * max(
            line.tags, 1
        )
    main_region = max(scores, key=scores.get)

    def is_continuation(region: Element) -> bool:
        is_sibling = (region.parent, region.tag) == (
            main_region.parent,
            main_region.tag,
        )
        is_similar = region.names == main_region.names or (
            region.tag == "section" and region.in_main
        )
        is_part = (
            region.names
            or region.tag == "section"
            or main_region.end - main_region.first == 1
        )
        return (
            is_sibling
            and is_similar
            and (is_part or 2 * scores[region] >= scores[main_region])
        )

    regions = list(filter(is_continuation, scores))
    is_content = np.zeros(len(lines), bool)
    is_content[regions[0].first : regions[-1].end] = True
    if not main_region.article:
        _trim_edges(lines, is_content, dense_ratios > 0, main_region)
    return is_content


def _find_enclosing_region(block: Element) -> Element:
    """Return the enclosing article, or else the nearest container, skipping one-line wrappers."""
    region = block.article or block.container
    while not region.article and region.end - region.first == 1 and region.parent:
        parent_container = region.parent.container
        if parent_container.tag in ("", "html", "body"):
            break
        region = parent_container
    return region


def _trim_edges(
    lines: list[Line],
    is_content: np.ndarray,
    is_dense: np.ndarray,
    main_region: Element,
) -> None:
    """Update ``is_content`` in place to drop sparse edge blocks and include a preceding ``h1``."""
    first_dense, *_, last_dense = np.flatnonzero(is_content & is_dense).repeat(2)
    for line_idx in (*range(first_dense), *range(last_dense + 1, len(lines))):
        block = lines[line_idx].block
        is_content[line_idx] &= block.tag in PROSE_TAGS and (
            block.container is main_region or line_idx < first_dense
        )
    start = is_content.argmax()
    if start and lines[start - 1].block.tag == "h1" and lines[start].block.tag != "h1":
        is_content[start - 1] = True
