"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame

from selvedge.llm.batches import make_text_udf
from selvedge.llm.markup import Element, Line, extract_page_lines

_MAX_CLUSTERING_STEPS = 50
# Multipliers for the dense text in a container that holds the title, and in an <article> that holds it.
_TITLE_BONUS = 5
_TITLED_ARTICLE_BONUS = 100
# Shorter lines are treated as names, labels or sign-offs rather than paragraphs.
_MIN_PARAGRAPH_CHARS = 25
_MIN_MENU_LINKS = 3
# Up to this length, even several paragraphs may be just the lead of an article.
_MAX_LEAD_CHARS = 800


def with_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one block per line, with boilerplate removed.

    Computes the text-to-tag ratio of each line, smooths the ratios with a Gaussian kernel whose standard deviation is
    ``smoothing`` lines, and clusters them into dense and sparse. The dense lines determine the content region, which
    is then extended to surrounding dense lines regardless of their container.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    pages are never truncated, and each row is processed independently.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive.")
    extract_udf = make_text_udf(
        lambda html: main_text(html.decode(errors="replace"), smoothing), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def main_text(html: str, smoothing: float = 1.0) -> str:
    lines = extract_page_lines(html)
    ratios = np.array([_text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph does not make all others look sparse.
    smoothed = _smooth(np.log1p(ratios), smoothing) * (ratios > 0)
    threshold = _cluster_threshold(smoothed)
    is_dense = smoothed >= threshold
    region = _find_content_region(
        lines, is_dense, solid=is_dense & (np.log1p(ratios) >= threshold)
    )
    return "\n".join(
        lines[index].text
        for index in region
        if _is_content(lines[index], is_dense[index])
    )


def _text_to_tag_ratio(line: Line) -> float:
    """Return non-link characters per tag, or 0 for lines marked up as boilerplate (menus, adverts, comments, etc.)."""
    return 0.0 if line.element.furniture else line.unlinked_chars / max(line.tags, 1)


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, weights / weights.sum())[radius:-radius]


def _cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters. One centroid is fixed at 0 so a page can be all content."""
    threshold = values.mean()
    for _ in range(_MAX_CLUSTERING_STEPS):
        threshold, previous = values[values >= threshold].mean() / 2, threshold
        if threshold == previous:
            break
    return threshold


def _find_content_region(
    lines: list[Line], is_dense: np.ndarray, solid: np.ndarray
) -> range:
    """Return the main containers' line range, extended over ``solid`` lines (dense even without smoothing)."""
    containers = _find_main_containers(lines, list(compress(lines, is_dense)))
    start, end = containers[0].first, containers[-1].end
    # An <article> element defines the end of the region, and also the start unless the title precedes it.
    is_article = containers[0].tag == "article"
    title_indices = [index for index in range(end) if lines[index].is_title]
    if not is_article or (title_indices and title_indices[-1] < start):
        start = _find_article_start(lines, solid, start, end)
    if not is_article:
        end = _find_article_end(lines, solid, start, end)
    return range(start - 1 if start and lines[start - 1].is_title else start, end)


def _find_main_containers(lines: list[Line], dense_lines: list[Line]) -> list[Element]:
    """Return the article or containers with the most dense text, grouping containers by markup path."""
    weights: Counter[int] = Counter()
    for line in dense_lines:
        weights[line.home.path] += 0 if line.is_title else line.unlinked_chars
    # Prefer the text under the page title, even if it is shorter than the comment thread below it.
    title_containers = [line.home for line in lines if line.is_title]
    bonus = {
        elem.path: _TITLED_ARTICLE_BONUS if elem.tag == "article" else _TITLE_BONUS
        for elem in title_containers
    }
    best_path = max(weights, key=lambda path: weights[path] * bonus.get(path, 1))
    return [line.home for line in dense_lines if line.home.path == best_path]


def _find_article_start(
    lines: list[Line], solid: np.ndarray, start: int, end: int
) -> int:
    """Scan backwards for the article's first line, stopping at a menu or at boilerplate above the title."""
    title_paths = {line.home.path for line in lines if line.is_title}
    has_title = any(line.is_title for line in lines[start:end])
    for index in reversed(range(start)):
        line = lines[index]
        if (
            solid[index]
            or (line.is_title and not has_title)
            or (index == start - 1 and _is_attached_to_neighbour(line, lines[start]))
        ):
            gap = lines[index + 1 : start]
            # Treat links between the lead and the body as a table of contents, not a menu.
            is_lead = (
                not has_title and not line.is_title and line.home.path in title_paths
            )
            if (_has_menu(gap) and not is_lead) or (
                has_title and any(gap_line.element.furniture for gap_line in gap)
            ):
                break
            start, has_title = index, has_title or line.is_title
    return start


def _find_article_end(
    lines: list[Line], solid: np.ndarray, start: int, end: int
) -> int:
    """Scan forwards for the article's end. Once past the lead, stop at a menu, posts, a sign-off or another article."""
    content_paths = {
        line.home.path for line in compress(lines[start:end], solid[start:end])
    }
    paragraph_count = sum(map(_is_paragraph, lines[start:end]))
    chars_before = np.cumsum([0, *(solid * [line.unlinked_chars for line in lines])])
    post_paths = _find_post_paths(lines)
    for index in range(end, len(lines)):
        line, last_line = lines[index], lines[end - 1]
        if not (
            solid[index]
            or (index == end and _is_attached_to_neighbour(line, last_line))
        ):
            continue
        if line.home.path not in content_paths:
            region_chars = chars_before[end] - chars_before[start]
            chars_after = chars_before[-1] - chars_before[end]
            may_be_lead = paragraph_count <= 1 or region_chars <= _MAX_LEAD_CHARS
            follows_sign_off = (
                index == end and _is_sign_off(last_line) and line.element.block == "p"
            )
            if (follows_sign_off or line.element.article) and not may_be_lead:
                break
            if (line.home.path in post_paths or _has_menu(lines[end:index])) and not (
                may_be_lead and chars_after > region_chars
            ):
                break
        content_paths.add(line.home.path)
        paragraph_count += _is_paragraph(line)
        end = index + 1
    return end


def _find_post_paths(lines: list[Line]) -> set[int]:
    """Return the paths of repeated containers whose text always follows a short label, such as an author name."""
    label_flags: dict[int, dict[int, bool]] = defaultdict(dict)
    for previous, line in pairwise(lines):
        if _is_paragraph(line):
            is_label = not (
                previous.is_prose
                or previous.element.furniture
                or _is_paragraph(previous)
            )
            label_flags[line.home.path].setdefault(line.home.first, is_label)
    return {
        path
        for path, flags in label_flags.items()
        if len(flags) > 1 and all(flags.values())
    }


def _is_paragraph(line: Line) -> bool:
    return line.unlinked_chars >= _MIN_PARAGRAPH_CHARS and not (
        line.is_title or line.element.furniture
    )


def _is_sign_off(line: Line) -> bool:
    return (
        line.element.block == "p"
        and len(line.text) < _MIN_PARAGRAPH_CHARS
        and line.text.endswith(".")
    )


def _is_link(line: Line) -> bool:
    return line.link_chars > line.unlinked_chars


def _has_menu(lines: list[Line]) -> bool:
    """Check for a menu of links. Ignore marked boilerplate, since adverts and share buttons also appear mid-article."""
    return (
        sum(_is_link(line) and not line.element.furniture for line in lines)
        >= _MIN_MENU_LINKS
    )


def _is_attached_to_neighbour(line: Line, neighbour: Line) -> bool:
    """Check whether a line, such as a heading or short paragraph, belongs with adjacent text in the same container."""
    return line.home is neighbour.home and not (
        line.element.furniture or _is_link(line)
    )


def _is_content(line: Line, is_dense: bool) -> bool:
    """Check whether to keep a line in the region. Sparse headings and short paragraphs are kept unless mostly links."""
    if line.element.furniture:
        return False
    link_density = line.link_chars / len(line.text)
    return (
        (is_dense and link_density < 0.8)
        or (line.is_prose and link_density <= 0.5)
        or line.is_title
    )
