"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering finds the threshold between
content and boilerplate. The content region is then expanded to its enclosing element, so that an article keeps its
headings and short paragraphs. Elements marked up as boilerplate, and those structured like comment threads, are
treated as having no text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from funnelcast.llm.batches import make_text_udf
from funnelcast.llm.page_lines import HEADING_TAGS, Element, Line, LineParser

# Gaussian kernel with a standard deviation of one line, truncated at three lines.
KERNEL_RADIUS = 3
KERNEL = np.exp(-0.5 * np.arange(-KERNEL_RADIUS, KERNEL_RADIUS + 1) ** 2.0)

# Weights for lines outside the content element identified by a landmark or by the headline.
OUTSIDE_LANDMARK, OUTSIDE_HEADLINE = 0.0, 0.1

# An element with less than this share of the content among its siblings is treated as one part of a larger article.
DOMINANT_SHARE = 2 / 3

PAGE_LEVEL_TAGS = ("", "html", "body")

# Headings that start a comments or related-links section, which extends to the end of its container.
TRAILING_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|responses|replies)( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)
# Labels that mark the start of an advert.
ADVERT_LABEL = re.compile(
    r"\W*(advertisement|sponsored( content| links?)?)\W*", re.IGNORECASE
)

# A user comment is one of these elements, starting with a byline (name and date) of at most BYLINE_WORDS words.
POST_TAGS = ("article", "blockquote", "div", "li")
BYLINE_WORDS = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the extracted article ``text`` and its length in code points, ``n_chars``.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with a space in document
    order. If two separate regions have the same amount of text, the first is selected.

    A null or empty page, or one without an article, produces empty text. Other columns are passed through and may
    contain nulls or duplicates. Pages are never truncated and no shuffle is needed. Empty input produces an empty
    result, and input columns with the same names as the added columns are overwritten.
    """
    extracted = pages.withColumn(
        "text",
        make_text_udf(lambda batch: list(map(main_text, batch)), "STRING")("html"),
    )
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def main_text(html: bytes) -> str:
    """Extract the article text from a single UTF-8 encoded page."""
    parser = LineParser()
    parser.feed(html.decode("utf-8-sig", "replace"))
    parser.close()
    lines = parser.lines
    char_counts = np.array([len(line.text) - line.link_chars for line in lines], float)
    h1_indices = [idx for idx, line in enumerate(lines) if line.block.tag == "h1"]
    non_boilerplate = _non_boilerplate_mask(
        lines, char_counts, h1_indices, parser.landmarks
    )
    char_counts *= non_boilerplate
    if not char_counts.any():
        return ""

    weighted = char_counts * _compute_prior_weights(
        lines, char_counts, h1_indices, parser.landmarks
    )
    ratios = weighted / np.array([max(line.tags, 1) for line in lines])
    smoothed = np.convolve(ratios, KERNEL / KERNEL.sum())[
        KERNEL_RADIUS:-KERNEL_RADIUS
    ] * (ratios > 0)
    content_mask = smoothed >= two_means_threshold(smoothed)
    keep_mask = (
        _grow_region(lines, weighted * content_mask)
        & non_boilerplate
        & ~_menu_mask(lines, char_counts)
    )

    first_idx = int(keep_mask.argmax())
    preceding_h1s = [idx for idx in h1_indices if idx < first_idx and char_counts[idx]]
    if preceding_h1s and not keep_mask[h1_indices].any():
        keep_mask[preceding_h1s[-1]] = True
    return " ".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def two_means_threshold(values: np.ndarray) -> float:
    """Return the threshold between two clusters of non-negative values, with one centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _non_boilerplate_mask(
    lines: list[Line],
    char_counts: np.ndarray,
    h1_indices: list[int],
    landmarks: list[Element],
) -> np.ndarray:
    """Return a mask of the lines that are not boilerplate.

    Boilerplate markup is ignored on elements that wrap ``main``, or a headline and most of the page's text.
    """
    wrappers = {
        element
        for landmark in landmarks
        if landmark.tag == "main"
        for element in landmark.lineage()
    }
    offsets = _prefix_sums(char_counts)
    for idx in h1_indices[:1] + h1_indices[-1:]:
        ancestors = lines[idx].block.lineage()
        wrappers.update(
            element
            for element in ancestors
            if offsets[element.end] - offsets[element.first] > offsets[-1] / 2
        )
    mask = np.array(
        [
            line.block.furniture is None or line.block.furniture in wrappers
            for line in lines
        ],
        bool,
    )
    for idx, line in enumerate(lines):
        boilerplate = line.block.furniture
        if line.block.tag == "h1" and boilerplate and boilerplate.header:
            # An h1 in a page-level header is the site name; in a nested header it is the article title.
            mask[idx] |= boilerplate.parent.container.tag not in PAGE_LEVEL_TAGS
        elif (
            line.block.tag in HEADING_TAGS
            and line.block.tag != "h1"
            and TRAILING_HEADING.fullmatch(line.text)
        ):
            mask[idx : line.block.container.end] = False
        elif (label := ADVERT_LABEL.match(line.text)) and char_counts[
            idx
        ] <= label.end():
            container = line.block.container
            is_advert = (
                container.first == idx
                and offsets[container.end] - offsets[container.first] < offsets[-1] / 4
            )
            mask[container.lines if is_advert else idx] = False
    prose_indices = [
        idx for idx, line in enumerate(lines) if mask[idx] and not _is_non_prose(line)
    ]
    last_prose_by_container = {lines[idx].block.container: idx for idx in prose_indices}
    for thread in _find_comment_threads(lines):
        # Comments appear only after the preceding text has ended. Similar blocks within it, such as recipe steps,
        # are content.
        n_preceding = bisect_left(prose_indices, thread.start)
        if (
            n_preceding
            and last_prose_by_container[
                lines[prose_indices[n_preceding - 1]].block.container
            ]
            < thread.stop
        ):
            mask[thread] = False
    return mask


def _is_non_prose(line: Line) -> bool:
    """Return whether a line is a heading, has only a few words, or is mostly link text."""
    return (
        line.block.tag in HEADING_TAGS
        or line.text.count(" ") < BYLINE_WORDS
        or 2 * line.link_chars > len(line.text)
    )


def _find_comment_threads(lines: list[Line]) -> Iterator[slice]:
    """Yield a line slice for each run of two or more sibling posts with the same tag, including any heading above."""
    posts = filter(
        None,
        (_find_post_element(idx, *pair) for idx, pair in enumerate(pairwise(lines))),
    )
    for (parent, _), group in groupby(posts, lambda post: (post.parent, post.tag)):
        thread = list(group)
        if len(thread) > 1 and all(
            previous.end == current.first for previous, current in pairwise(thread)
        ):
            has_heading = thread[0].first > parent.first and lines[
                thread[0].first - 1
            ].block.tag in HEADING_TAGS - {"h1"}
            yield slice(thread[0].first - has_heading, thread[-1].end)


def _find_post_element(byline_idx: int, byline: Line, body: Line) -> Element | None:
    """Return the post element that starts with these two lines, if any.

    The byline must be non-prose, must not be a heading or a sentence, and must differ from the body in markup.
    """
    same_markup = (byline.block.tag, byline.block.classes) == (
        body.block.tag,
        body.block.classes,
    )
    if (
        same_markup
        or byline.block.tag in HEADING_TAGS
        or not _is_non_prose(byline)
        or byline.text.endswith((".", "?", "!"))
    ):
        return None
    ancestor = next(
        (element for element in byline.block.lineage() if element.end > byline_idx + 1),
        None,
    )
    return (
        ancestor
        if ancestor and ancestor.first == byline_idx and ancestor.tag in POST_TAGS
        else None
    )


def _compute_prior_weights(
    lines: list[Line],
    char_counts: np.ndarray,
    h1_indices: list[int],
    landmarks: list[Element],
) -> np.ndarray:
    """Return a prior weight for each line.

    Lines are downweighted outside a sole ``article`` or ``main`` landmark, and outside the element that contains the
    headline and its body text.
    """
    offsets = _prefix_sums(char_counts)
    prior = np.ones(len(lines))

    def count_chars(element: Element) -> float:
        return offsets[element.end] - offsets[element.first]

    def downweight_outside(element: Element, weight: float) -> None:
        prior[: element.first] *= weight
        prior[element.end :] *= weight

    nonempty_h1s = [idx for idx in h1_indices if char_counts[idx]]
    for tag in ("article", "main"):
        nonempty_landmarks = [
            element
            for element in landmarks
            if element.tag == tag and count_chars(element)
        ]
        if len(nonempty_landmarks) != 1:
            continue
        (landmark,) = nonempty_landmarks
        # A short article without the headline may be a teaser.
        if (
            tag == "main"
            or any(landmark.first <= idx < landmark.end for idx in nonempty_h1s)
            or 5 * count_chars(landmark) > offsets[-1]
        ):
            downweight_outside(landmark, OUTSIDE_LANDMARK)
            break
    for idx in nonempty_h1s[-1:]:
        ancestors = (
            element
            for element in lines[idx].block.lineage()
            if count_chars(element) > 3 * char_counts[idx]
        )
        if article := next(ancestors, None):
            downweight_outside(article, OUTSIDE_HEADLINE)
    return prior


def _grow_region(lines: list[Line], content_chars: np.ndarray) -> np.ndarray:
    """Return a line mask for the top-scoring element, expanded to its enclosing article or its content siblings.

    An element's score is its content length, discounted by link density. If the element is the whole page, the region
    spans only the first to the last line it directly contains, which excludes nested containers before and after.
    """
    lines_by_container: dict[Element, list[int]] = {}
    for idx, line in enumerate(lines):
        lines_by_container.setdefault(line.block.container, []).append(idx)
    sizes = np.array([(len(line.text), line.link_chars) for line in lines])
    scores: dict[Element, float] = {}
    for element, indices in lines_by_container.items():
        total_chars, link_chars = sizes[indices].sum(axis=0)
        scores[element] = content_chars[indices].sum() * (1 - link_chars / total_chars)

    def is_page(element: Element) -> bool:
        return element.tag in PAGE_LEVEL_TAGS or element.end - element.first == len(
            lines
        )

    best = max(scores, key=scores.get)
    mask = np.zeros(len(lines), bool)
    if article := next(
        (element for element in best.lineage() if element.tag == "article"), None
    ):
        mask[article.lines] = True
    elif is_page(best):
        mask[lines_by_container[best][0] : lines_by_container[best][-1] + 1] = True
    else:
        has_wrapper = not is_page(best.parent.container)
        siblings = _find_content_siblings(best, scores, has_wrapper)
        for sibling in siblings:
            mask[sibling.lines] = True
        if len(siblings) > 1 and best.parent.container.tag not in PAGE_LEVEL_TAGS:
            mask[lines_by_container.get(best.parent.container, [])] = True
    return mask


def _find_content_siblings(
    best: Element, scores: dict[Element, float], has_wrapper: bool
) -> list[Element]:
    """Return the siblings an article spans: those with matching markup, or all with content if none dominates.

    Sibling divs with different classes are combined only if they share a container below page level (``has_wrapper``).
    """
    if best.tag not in ("div", "section"):
        return [best]
    siblings = [
        element
        for element in scores
        if (element.parent, element.tag) == (best.parent, best.tag)
    ]
    matching_siblings = [
        element for element in siblings if element.classes == best.classes
    ]
    if not has_wrapper and best.tag == "div":
        siblings = matching_siblings
    if scores[best] < DOMINANT_SHARE * sum(map(scores.get, siblings)):
        content_indices = [
            idx for idx, element in enumerate(siblings) if scores[element]
        ]
        paragraphs = [
            element
            for element in matching_siblings
            if has_wrapper and element.end - element.first == 1
        ]
        return siblings[content_indices[0] : content_indices[-1] + 1] + paragraphs
    return matching_siblings if best.classes or best.tag == "section" else [best]


def _menu_mask(lines: list[Line], char_counts: np.ndarray) -> np.ndarray:
    """Return a mask of non-heading lines where both the line and its list or container have high link density."""
    text_offsets = _prefix_sums(char_counts)
    link_offsets = _prefix_sums([line.link_chars for line in lines])
    mask = np.zeros(len(lines), bool)
    for idx in np.flatnonzero(np.diff(link_offsets) > char_counts):
        block = lines[idx].block
        container = block.parent if block.tag == "li" else block.container
        mostly_links = link_offsets[container.end] - link_offsets[
            container.first
        ] > 2 * (text_offsets[container.end] - text_offsets[container.first])
        mask[idx] = mostly_links and block.tag not in HEADING_TAGS
    return mask


def _prefix_sums(values: Sequence[float]) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(values)])
