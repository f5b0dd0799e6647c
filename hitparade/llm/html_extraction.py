"""Main text extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's
text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering gives the threshold
above which lines form content regions. The highest-weight region is expanded to its enclosing
elements, so that an article keeps its headings and short paragraphs, and is then merged with the
regions that continue it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hitparade.llm.batches import offsets, with_text_fields
from hitparade.llm.html_lines import HEADINGS, Element, Line, parse_lines

SMOOTHING_LINES = 1.0

_GAUSSIAN_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)
_LINK_SHARE = 0.7
_TITLE_BONUS = 8
_BYLINE_CHARS = 80
_PAGE_TAGS = frozenset({"", "html", "body"})
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dl dt figure li ol p pre ul".split())
_BOX_TAGS = HEADINGS - {"h1"} | {"div", "p", "section"}
_CELL_AND_CAPTION_TAGS = frozenset({"caption", "figcaption", "td", "th"})


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Whitespace within a block is collapsed and character references are decoded. Malformed markup is
    parsed on a best-effort basis, and a null or textless page yields an empty string. Rows are
    processed independently, without a shuffle. An existing ``text`` column is replaced, and all
    other columns are preserved.
    """

    def extract_batch(html_pages: pa.Array) -> list:
        return [[main_text(html) for html in html_pages.to_pylist()]]

    return with_text_fields(pages, html_column, extract_batch, "text STRING")


def main_text(html: str) -> str:
    lines, elements, page_title = parse_lines(html)
    prose_chars = np.array([_count_prose_chars(line) for line in lines], np.int64)
    is_title = _titles(lines, page_title)
    is_boilerplate = _boilerplate_mask(
        lines, elements, prose_chars, is_title
    ) | _link_list_mask(lines, prose_chars)
    prose_chars[is_boilerplate] = 0
    if not prose_chars.any():
        return ""
    smoothed = np.log1p(
        smooth(prose_chars / np.array([max(1, line.tags) for line in lines]))
    )
    dense_chars = np.where(
        smoothed >= cluster_threshold(smoothed[prose_chars > 0]), prose_chars, 0
    )
    is_content = (
        _PageLayout(lines, elements, prose_chars, is_title).article_around(dense_chars)
        & ~is_boilerplate
    )
    return "\n".join(line.text for line, keep in zip(lines, is_content) if keep)


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the ratios, renormalized at the edges."""
    inner = slice(len(_GAUSSIAN_KERNEL) // 2, len(_GAUSSIAN_KERNEL) // 2 + len(ratios))
    return (
        np.convolve(ratios, _GAUSSIAN_KERNEL)[inner]
        / np.convolve(ratios >= 0, _GAUSSIAN_KERNEL)[inner]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary, with the lower centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _count_prose_chars(line: Line) -> int:
    """Count a line's non-link characters. Headings count in full, as titles are often links."""
    link_chars = 0 if line.element.tag in HEADINGS else line.link_chars
    return max(0, len(line.text) - link_chars)


def _titles(lines: list[Line], page_title: str) -> np.ndarray:
    """Return a mask of the title lines, which are the ``h1`` headings by default.

    If a lower-level heading best matches the ``<title>``, it is used instead, since the ``h1`` then
    only holds the site name.
    """
    is_title = np.array([line.element.tag == "h1" for line in lines], bool)
    candidates = [
        (len(line.text), is_title[line_idx], -line_idx)
        for line_idx, line in enumerate(lines)
        if line.element.tag in HEADINGS and 3 * len(line.text) >= len(page_title)
        if line.text in page_title
    ]
    if candidates and not is_title[best_idx := -max(candidates)[2]]:
        return np.arange(len(lines)) == best_idx
    return is_title


def _boilerplate_mask(
    lines: list[Line],
    elements: list[Element],
    prose_chars: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines in elements flagged as boilerplate by name or leading label.

    An element containing the title and most of the remaining prose is a page wrapper and is kept
    regardless of its name. A form qualifies without the title if it contains other boilerplate.
    """
    blocks = [element for element in elements if element.tag not in _PAGE_TAGS]
    flagged = [
        block
        for block in blocks
        if block.is_furniture or _has_boilerplate_label(block, lines)
    ]
    title_cumsum = offsets(is_title)
    boilerplate_cumsum = offsets(
        _covered_lines_mask(
            [block for block in flagged if block.tag != "form"], len(lines)
        )
    )

    def range_sum(cumsum: np.ndarray, block: Element) -> int:
        return cumsum[block.stop] - cumsum[block.first]

    def may_be_wrapper(block: Element) -> bool:
        return (
            range_sum(title_cumsum, block) > 0
            or block.tag == "form"
            and range_sum(boilerplate_cumsum, block) > 0
        )

    is_boilerplate = _covered_lines_mask(
        [block for block in flagged if not may_be_wrapper(block)], len(lines)
    )
    char_cumsum = offsets(prose_chars * ~is_boilerplate)
    non_wrappers = [
        block
        for block in flagged
        if 2 * range_sum(char_cumsum, block) <= char_cumsum[-1]
    ]
    return is_boilerplate | _covered_lines_mask(non_wrappers, len(lines))


def _has_boilerplate_label(element: Element, lines: list[Line]) -> bool:
    """Check for a leading boilerplate label. In lists, tables and titles it is ordinary text."""
    if element.tag not in _BOX_TAGS or element.first == element.stop:
        return False
    first_line = lines[element.first]
    if not first_line.is_label or first_line.element.tag not in _BOX_TAGS:
        return False
    # Only a heading label applies to its parent, since a plain label may be an ad's entire text.
    label = first_line.element
    return label is element or label.tag in HEADINGS and label.parent is element


def _covered_lines_mask(elements: list[Element], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, np.int64)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return np.cumsum(depth_deltas)[:-1] > 0


def _link_list_mask(lines: list[Line], prose_chars: np.ndarray) -> np.ndarray:
    """Return a mask of link-heavy lines with multiple links, counting link-heavy neighbours."""
    is_link_heavy = prose_chars <= (1 - _LINK_SHARE) * np.array(
        [len(line.text) for line in lines]
    )
    link_counts = np.array(
        [
            0,
            *(
                line.links * link_heavy
                for line, link_heavy in zip(lines, is_link_heavy)
            ),
            0,
        ]
    )
    return is_link_heavy & (link_counts[:-2] + link_counts[1:-1] + link_counts[2:] > 1)


class _PageLayout:
    """Maps a page's lines to its element tree in order to locate the article.

    ``_holder`` maps each element to its nearest container with more than one line of prose.
    ``_kind`` maps it to an id for its DOM path, the sequence of tags and classes from the root.
    """

    def __init__(
        self,
        lines: list[Line],
        elements: list[Element],
        prose_chars: np.ndarray,
        is_title: np.ndarray,
    ):
        self._lines = lines
        self._has_prose = prose_chars > 0
        self._holder = {}
        self._kind = {}
        prose_line_cumsum = offsets(self._has_prose)
        path_ids = {}
        for element in elements:
            has_few_lines = (
                prose_line_cumsum[element.stop] - prose_line_cumsum[element.first] < 2
            )
            inherits_container = element.tag in _PROSE_TAGS or (
                has_few_lines and element.tag != "article"
            )
            parent_container = self._holder.get(element.parent, element)
            self._holder[element] = parent_container if inherits_container else element
            path = (self._kind.get(element.parent), element.tag, element.style_class)
            self._kind[element] = path_ids.setdefault(path, len(path_ids))
        subtitles = np.flatnonzero(
            self._has_prose & [line.element.tag == "h2" for line in lines]
        )
        self._headlines = [*np.flatnonzero(self._has_prose & is_title)]
        self._titles = self._headlines or [*subtitles[:1]]

    def article_around(self, dense_chars: np.ndarray) -> np.ndarray:
        """Return the article's line mask, expanded from the container with the most dense text.

        Containers of a title, or of the line after one, get extra weight.
        """
        title_lines = (
            line
            for title_idx in self._titles
            for line in self._lines[title_idx : title_idx + 2]
        )
        title_containers = {self._holder[line.element] for line in title_lines}
        weights = self._mass_by(self._holder, dense_chars)
        body = max(
            weights,
            key=lambda element: weights[element]
            * _TITLE_BONUS ** (element in title_containers),
        )
        is_selected = np.zeros(len(self._lines), bool)
        if article := next(
            (
                ancestor
                for ancestor in _iter_self_and_ancestors(body)
                if ancestor.tag == "article"
            ),
            None,
        ):
            is_selected[article.first : article.stop] = True
            starts_with_heading = self._lines[article.first].element.tag in HEADINGS
            if (
                starts_with_heading
                or is_selected[self._headlines].any()
                or not self._headlines
            ):
                return is_selected
            return is_selected | self._continuation(article, is_selected, dense_chars)

        match_by_path = body.style_class or body.tag == "section"
        for block, path_id in self._kind.items():
            if block is body or match_by_path and path_id == self._kind[body]:
                is_selected[block.first : block.stop] = True
        start = int(is_selected.argmax())
        if not is_selected[self._titles].any() and (
            prior_titles := [i for i in self._titles if i < start]
        ):
            wrapper = next(
                ancestor
                for ancestor in _iter_self_and_ancestors(body)
                if ancestor.first <= prior_titles[-1]
            )
            is_selected[
                prior_titles[-1] : (
                    prior_titles[-1] + 1 if wrapper.tag in _PAGE_TAGS else start
                )
            ] = True
        return self._without_boxes(is_selected, dense_chars) | self._continuation(
            body, is_selected, dense_chars
        )

    def _continuation(
        self, body: Element, is_selected: np.ndarray, dense_chars: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the lines that continue the article outside ``body``.

        Regardless of CSS class, this covers the other content regions and standalone paragraphs in
        the enclosing container, plus the headings and short blocks between them.
        """
        is_candidate = ~is_selected & ~self._posts(body)
        is_candidate &= self._frame(
            body, dense_chars * is_selected, dense_chars * is_candidate
        )
        longest_blocks = {}
        ancestors = set(_iter_self_and_ancestors(body))
        for line_idx in np.argsort(dense_chars, kind="stable").tolist():
            if is_candidate[line_idx] and dense_chars[line_idx]:
                block = self._lines[line_idx].element
                longest_blocks[self._holder[block]] = block
        reference_idx = body.first + int(dense_chars[body.first : body.stop].argmax())
        content_tags = _PROSE_TAGS | _CELL_AND_CAPTION_TAGS
        has_content_tag = np.array(
            [line.element.tag in content_tags for line in self._lines]
        )

        def continues_article(line_idx: int) -> bool:
            block = self._lines[line_idx].element
            if (container := self._holder[block]) not in longest_blocks:
                return False
            if container not in ancestors:
                return (
                    has_content_tag[line_idx]
                    or block.tag == longest_blocks[container].tag
                )
            # A single paragraph in an adjacent table column, or below a menu, is an aside.
            wrapper = (
                block
                if block in ancestors or block.parent in ancestors
                else block.parent
            )
            is_aside = (
                wrapper not in ancestors
                and self._has_prose[wrapper.first : wrapper.stop].mean() < 0.5
            )
            if is_aside or container.tag == "tr" or not dense_chars[line_idx]:
                return False
            has_matching_tag = (
                block.tag in _PROSE_TAGS
                or block.tag == self._lines[reference_idx].element.tag
            )
            return (
                has_matching_tag or dense_chars[line_idx] >= dense_chars[reference_idx]
            )

        is_continuation = np.zeros(len(self._lines), bool)
        is_continuation[is_candidate] = [
            continues_article(line_idx)
            for line_idx in np.flatnonzero(is_candidate).tolist()
        ]
        line_cumsum = np.cumsum(
            is_continuation | _covered_lines_mask([body], len(is_continuation))
        )
        return is_continuation | is_candidate & has_content_tag & (0 < line_cumsum) & (
            line_cumsum < line_cumsum[-1]
        )

    def _frame(
        self, body: Element, selected_chars: np.ndarray, candidate_chars: np.ndarray
    ) -> np.ndarray:
        """Return the line mask of the container enclosing ``body``, from the headline onward.

        This is the nearest ancestor with the headline and additional prose. An ancestor followed by
        more text than it contains is skipped, as it only holds the article's introduction.
        """
        body_headlines = [i for i in self._headlines if body.first <= i < body.stop]
        prior_headlines = [i for i in self._headlines if i < body.first]
        headline = body_headlines[:1] or prior_headlines[-1:]
        prose_line_cumsum = offsets(self._has_prose)
        char_cumsum = offsets(selected_chars + candidate_chars)
        candidate_cumsum = offsets(candidate_chars)
        n_body_lines = prose_line_cumsum[body.stop] - prose_line_cumsum[body.first]
        for ancestor in _iter_self_and_ancestors(body):
            has_more_prose = (
                prose_line_cumsum[ancestor.stop] - prose_line_cumsum[ancestor.first]
                > n_body_lines
            )
            has_most_text = (
                char_cumsum[ancestor.stop] - char_cumsum[ancestor.first]
                > candidate_cumsum[-1] - candidate_cumsum[ancestor.stop]
            )
            covers_headline = all(ancestor.first <= i for i in headline)
            if (
                ancestor.tag == "main"
                or has_more_prose
                and has_most_text
                and covers_headline
            ):
                break
        line_indices = np.arange(len(self._lines))
        return (max([ancestor.first, *headline]) <= line_indices) & (
            line_indices < ancestor.stop
        )

    def _posts(self, body: Element) -> np.ndarray:
        """Return a line mask of unlabelled comments: repeated containers led by a short byline."""
        byline_containers = [
            container
            for container in {self._holder[line.element] for line in self._lines}
            if len((first_line := self._lines[container.first]).text) < _BYLINE_CHARS
            if first_line.element.tag not in _PROSE_TAGS | _CELL_AND_CAPTION_TAGS
        ]
        path_counts = Counter(self._kind[container] for container in byline_containers)
        for ancestor in set(_iter_self_and_ancestors(body)).intersection(
            byline_containers
        ):
            del path_counts[self._kind[ancestor]]
        return _covered_lines_mask(
            [post for post in byline_containers if path_counts[self._kind[post]] > 1],
            len(self._lines),
        )

    def _without_boxes(
        self, is_selected: np.ndarray, dense_chars: np.ndarray
    ) -> np.ndarray:
        """Deselect non-paragraph blocks that precede or follow the paragraphs, or contain links."""
        ((dominant_path_id, _),) = self._mass_by(
            self._kind, dense_chars * is_selected
        ).most_common(1)
        content_tags = _PROSE_TAGS | _CELL_AND_CAPTION_TAGS
        blocks = (line.element for line in self._lines)
        is_paragraph = is_selected & [
            block.tag in content_tags or self._kind[block] == dominant_path_id
            for block in blocks
        ]
        paragraph_cumsum = np.cumsum(is_paragraph & self._has_prose)
        is_interior = (0 < paragraph_cumsum) & (paragraph_cumsum < paragraph_cumsum[-1])
        return is_paragraph | is_selected & is_interior & [
            not line.links for line in self._lines
        ]

    def _mass_by(self, key_by_element: dict, char_counts: np.ndarray) -> Counter:
        totals = Counter()
        for line, count in zip(self._lines, char_counts.tolist()):
            totals[key_by_element[line.element]] += count
        return totals


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
