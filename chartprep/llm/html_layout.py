"""Analyze page layout from HTML markup: assign lines to layout columns and detect boilerplate."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, takewhile

from chartprep.llm.html_lines import (
    ADVERT_WORDS,
    AMBIGUOUS_WORDS,
    Element,
    Line,
    Page,
    tokenize_name,
)

_MENU_LINKS = 3
# Boilerplate hints that can also appear on a page-level wrapper, e.g. ``content-sidebar-wrap``.
_LAYOUT_HINTS = frozenset("form header menu nav side sidebar widget".split())
# Hints for elements that contain full sentences but are not part of the article.
_NOTICE_HINTS = frozenset("alert banner consent dialog modal notice".split())
# Article content that is often wrapped in its own container.
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure pre table".split())
_TABLE_PARTS = frozenset("caption table td th tr".split())
# Headings of sections that follow an article. Some include a comment count and the title: 3 thoughts on "Title".
_COMMENT_COUNT_HEADING = re.compile(
    r"""(?i)(?:\d+|one) \w+ (?:on|to) ["“]?(.*?)["”]?"""
)
_TRAILING_SECTION_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(comments|replies|related (articles|posts|stories))( \(\d+\))?:?"
)


def flag_lines_within(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Flag each line that falls inside any of the given elements."""
    depth_deltas = [0] * (len(page.lines) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_content_wrappers(page: Page) -> set[Element]:
    """Find elements that look like boilerplate, or were left unclosed, but wrap the page's marked content."""
    main = next((element for element in page.elements if element.name == "main"), None)
    wrappers = (
        {
            ancestor
            for ancestor in main.surroundings()
            if ancestor.signs <= _LAYOUT_HINTS
        }
        if main
        else set()
    )
    hints = {None: frozenset()}
    for element in page.elements:
        hints[element] = hints.get(element.outer, frozenset()) | (
            frozenset() if element in wrappers else element.signs
        )

    char_counts = Counter()
    title_areas = set()
    heading_areas = set()
    for line in page.lines:
        if line.area is None or (
            line.area.is_content
            and line.area in hints
            and hints[line.area] <= _LAYOUT_HINTS
        ):
            char_counts[line.area] += 0 if line.is_mostly_links else len(line.text)
            if line.rank:
                (title_areas if line.is_title else heading_areas).add(line.area)
    has_clean_article = any(
        element.is_article and not hints[element] for element in page.elements
    )

    def score_area(area: Element | None) -> tuple[bool, int]:
        is_plausible = not hints[area] or (
            (area in title_areas or area in heading_areas) and not has_clean_article
        )
        return is_plausible and area in title_areas, char_counts[area] * (
            is_plausible if hints[area] else 3
        )

    best_area = max([None, *char_counts], key=score_area)
    return wrappers.union(best_area.surroundings()) if best_area else wrappers


def _flag_trailing_headings(page: Page) -> list[bool]:
    """Flag each line that introduces a comments or related-articles section."""
    titles = {line.text for line in page.lines if line.is_title}

    def is_trailing_heading(text: str) -> bool:
        count_match = _COMMENT_COUNT_HEADING.fullmatch(text)
        return bool(
            _TRAILING_SECTION_HEADING.fullmatch(text)
            or (count_match and count_match[1] in titles)
        )

    return [
        not line.is_mostly_links and is_trailing_heading(line.text)
        for line in page.lines
    ]


def _flag_trailing_sections(
    page: Page, is_trailing_heading: list[bool]
) -> Iterator[bool]:
    """Flag each line from a heading such as "Comments" up to the next heading of equal or higher rank."""
    rank = stop = 0
    for idx, line in enumerate(page.lines):
        if line.rank and (idx >= stop or line.rank <= rank):
            rank, stop = line.rank, 0
            if is_trailing_heading[idx] and not line.is_title:
                stop = line.parent.stop if line.parent else len(page.lines)
        yield idx < stop


def _title_lines(lines: list[Line]) -> list[int]:
    """Return the indices of title lines, ignoring the last line of the page.

    A lower-level heading also counts as a title if it outranks every other heading outside boilerplate.
    """
    headings = {idx: line for idx, line in enumerate(lines[:-1]) if line.rank}
    ranks = {
        idx: line.rank
        for idx, line in headings.items()
        if not (line.is_mostly_links or (line.area and line.area.is_furniture))
    }
    top_rank = min(ranks.values(), default=0)
    top_indices = [idx for idx, rank in ranks.items() if rank == top_rank]
    return [
        idx for idx, line in headings.items() if line.is_title or [idx] == top_indices
    ]


def _empty_headings(page: Page, is_stripped: list[bool]) -> Iterator[int]:
    """Yield the indices of headings whose section contains only a form or stripped lines."""
    lines, next_kept_idx = page.lines, len(page.lines)
    form_starts = {element.first for element in page.elements if element.name == "form"}
    for idx in reversed(range(len(lines))):
        line = lines[idx]
        if is_stripped[idx]:
            continue
        stop = line.parent.stop if line.parent else len(lines)
        is_empty_section = (
            next_kept_idx >= stop or 0 < lines[next_kept_idx].rank <= line.rank
        )
        precedes_boilerplate = (
            min(next_kept_idx, stop) > idx + 1 or idx + 1 in form_starts
        )
        if (
            line.rank > 1
            and precedes_boilerplate
            and is_empty_section
            and not (line.area and line.area.is_furniture)
        ):
            yield idx
        else:
            next_kept_idx = idx


class _LineCounter:
    """Counts the flagged lines in an element in constant time using prefix sums."""

    def __init__(self, line_flags: Iterable[bool]):
        self._before = list(accumulate(line_flags, initial=0))

    def __call__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]


class Layout:
    """Per-line page layout: the line's column, whether that column ``is_body``, and whether the line ``is_stripped``.

    A column is the innermost multi-line container. A body is either marked content or a container in which a title is
    followed by prose. Containers nested in a body are treated as its sections unless they are separate articles.
    """

    def __init__(self, page: Page):
        self._page = page
        self._announces = _flag_trailing_headings(page)
        self._running = _LineCounter(line.is_running_text for line in page.lines)
        self._titles = _LineCounter(line.is_title for line in page.lines)
        self._links = _LineCounter(line.is_mostly_links for line in page.lines)
        self._cores = self._title_cores()
        self._anchored_ranks = {
            self._anchored_rank(elem)
            for elem in page.elements
            if elem.anchor and not elem.signs
        }
        self.columns = self._columns()
        self.is_body = list(map(self._is_body, self.columns))
        self.is_stripped = self._stripped(self._inside_article())
        unwrapped_indices = [idx for group in self._loose_article() for idx in group]
        for idx in unwrapped_indices:
            self.columns[idx] = self.columns[unwrapped_indices[0]]

    def _title_cores(self) -> set[Element]:
        """Find the smallest element that contains each title along with some prose, skipping menu titles."""
        lines, innermost_by_title = self._page.lines, {}
        title_indices = _title_lines(lines)
        for element in self._page.elements:
            pos = bisect_left(title_indices, element.first)
            if (
                pos < len(title_indices)
                and title_indices[pos] < element.stop
                and self._running(element)
            ):
                innermost_by_title[title_indices[pos]] = element
        return {
            element
            for title_idx, element in innermost_by_title.items()
            if lines[title_idx + 1].is_running_text
            or element.is_content
            or (
                lines[title_idx].parent is element
                and not lines[title_idx + 1].is_mostly_links
            )
        }

    def _is_body(self, column: Element | None) -> bool:
        return column is not None and (column.is_content or column in self._cores)

    def _columns(self) -> list[Element | None]:
        page = self._page
        embed_spans = {
            (element.first, element.stop)
            for element in page.elements
            if element.name in _EMBEDDED_CONTENT_TAGS
        }
        title_areas = {line.area for line in page.lines if line.is_title}

        def is_container(element: Element) -> bool:
            if element.is_content:
                return element.name in ("article", "main", "section", "div", "td")
            if element.name == "div" and (element.first, element.stop) in embed_spans:
                return False
            is_candidate = element.name in ("div", "td") or (
                element.name == "section" and element in self._cores
            )
            return (
                is_candidate
                and element.stop - element.first > 1
                and not element.is_furniture
            )

        def starts_column(element: Element, parent: Element | None) -> bool:
            if element.name == "main" or not self._is_body(parent):
                return True
            if not parent.is_content:
                return element.is_content or element in self._cores
            if parent.is_article:
                return element.name == "article"
            if parent not in title_areas or self._titles(element):
                return element.is_article
            # An untitled article under the page title is a teaser, unless it holds most of the parent's prose.
            return element.name == "article" and 2 * self._running(
                element
            ) <= self._running(parent)

        containers = list(filter(is_container, reversed(page.elements)))
        columns, stack = [], []
        for idx in range(len(page.lines)):
            while stack and stack[-1].stop <= idx:
                stack.pop()
            while containers and containers[-1].first <= idx:
                element = containers.pop()
                if element.stop > idx and starts_column(
                    element, stack[-1] if stack else None
                ):
                    stack.append(element)
            columns.append(stack[-1] if stack else None)
        return columns

    def _loose_article(self) -> list[list[int]]:
        """Return the line indices, grouped by column, of an article with no container around both title and text.

        Text in the title's column continues across any nested container with less prose. Text in a separate container
        continues into subsequent containers that start with a heading of the same rank, or that have no heading and
        more prose than the text so far (e.g. the body after a lead paragraph).
        """
        lines, columns = self._page.lines, self.columns

        def has_title(group: list[int]) -> bool:
            return any(
                lines[idx].is_title and not lines[idx].is_mostly_links for idx in group
            )

        def count_prose_chars(group: list[int]) -> int:
            return sum(
                len(lines[idx].text) for idx in group if lines[idx].is_running_text
            )

        kept_indices = (
            idx for idx, is_stripped in enumerate(self.is_stripped) if not is_stripped
        )
        groups = (
            list(group) for _, group in groupby(kept_indices, columns.__getitem__)
        )
        title_group = next(filter(has_title, groups), None)
        if title_group is None or self.is_body[title_group[0]]:
            return []
        candidates = list(
            takewhile(
                lambda group: not (has_title(group) or self.is_body[group[0]]), groups
            )
        )
        if count_prose_chars(title_group):
            same_column_chars = {
                pos: count_prose_chars(group)
                for pos, group in enumerate(candidates)
                if columns[group[0]] is columns[title_group[0]]
            }
            total_chars = count_prose_chars(title_group) + sum(
                same_column_chars.values()
            )
            enclosed_groups = candidates[
                : max(
                    (pos for pos, n_chars in same_column_chars.items() if n_chars),
                    default=0,
                )
            ]
            return [
                title_group,
                *takewhile(
                    lambda group: count_prose_chars(group) < total_chars,
                    enclosed_groups,
                ),
            ]

        article_groups, total_chars = candidates[:1], sum(
            map(count_prose_chars, candidates[:1])
        )
        for group in candidates[1:]:
            rank, n_chars = lines[group[0]].rank, count_prose_chars(group)
            is_next_section = n_chars and 0 < rank == lines[candidates[0][0]].rank
            follows_lead = not rank and n_chars > total_chars
            if not (is_next_section or follows_lead):
                break
            article_groups.append(group)
            total_chars += n_chars
        return article_groups

    def _inside_article(self) -> list[bool]:
        """Flag body lines that are in a marked article or a title's container, or whose body contains neither."""
        count_article_lines = _LineCounter(
            bool(column and column.is_article) for column in self.columns
        )
        title_container_flags = flag_lines_within(self._page, self._cores)
        return [
            is_body
            and (
                column.is_article
                or in_title_container
                or not (count_article_lines(column) or self._titles(column))
            )
            for column, is_body, in_title_container in zip(
                self.columns, self.is_body, title_container_flags, strict=True
            )
        ]

    def _anchored_rank(self, element: Element) -> int:
        """Return the rank of the element's leading heading if its id has the same words as that heading, else 0."""
        if element.stop <= element.first or not element.anchor:
            return 0
        heading = self._page.lines[element.first]
        return (
            heading.rank
            if heading.rank
            and tokenize_name(element.anchor) == tokenize_name(heading.text)
            else 0
        )

    def _is_misnamed(self, element: Element) -> bool:
        """Check whether an element in the article is real content despite a class or id that suggests boilerplate."""
        rank = self._anchored_rank(element)
        has_prose = self._running(element) > self._links(element)
        if not element.signs <= AMBIGUOUS_WORDS:
            # If other sections also derive their ids from their headings, the id only describes the topic.
            return bool(
                rank
                and has_prose
                and (element.is_doubtful or rank in self._anchored_ranks)
            )
        if (
            rank
            or element.name in _TABLE_PARTS
            or (element.is_doubtful and element.name == "section")
        ):
            return True
        if element.signs <= _LAYOUT_HINTS:
            return self._running(element) > 0
        return element.is_doubtful and has_prose and not element.signs & _NOTICE_HINTS

    def _furniture(self, article_flags: list[bool]) -> set[Element]:
        page = self._page
        in_boilerplate = flag_lines_within(
            page, (element for element in page.elements if element.signs - {"header"})
        )
        has_clean_title = any(
            line.is_title and not in_boilerplate[idx]
            for idx, line in enumerate(page.lines)
        )

        def is_boilerplate(elem: Element) -> bool:
            if (
                elem.stop - elem.first > 1
                and self._announces[elem.first]
                and (elem.is_furniture or not self._titles(elem))
            ):
                return True
            if (
                not elem.is_furniture
                or elem.name in elem.signs - {"form"}
                or "hidden" in elem.signs
            ):
                return elem.is_furniture
            if self._titles(elem) and self._running(elem) and not has_clean_title:
                return False
            return not (article_flags[elem.first] and self._is_misnamed(elem))

        return {
            elem
            for elem in page.elements
            if elem.stop > elem.first and is_boilerplate(elem)
        } - _find_content_wrappers(page)

    def _stripped(self, article_flags: list[bool]) -> list[bool]:
        """Flag boilerplate, menus and headings of empty sections. An article's header keeps its headings and lead."""
        page = self._page
        boilerplate = self._furniture(article_flags)
        headers = {element for element in boilerplate if element.signs == {"header"}}
        region_flags = (
            flag_lines_within(page, boilerplate - headers),
            _flag_trailing_sections(page, self._announces),
            flag_lines_within(page, headers),
        )
        is_stripped = [
            in_boilerplate
            or in_trailing_section
            or (in_header and not (in_article and (line.rank or line.is_long)))
            or (
                not (line.rank or line.is_item)
                and line.text.strip("-–—:[] ").lower() in ADVERT_WORDS
            )
            for line, in_article, in_boilerplate, in_trailing_section, in_header in zip(
                page.lines, article_flags, *region_flags, strict=True
            )
        ]
        for is_link_group, group in groupby(
            enumerate(page.lines), lambda indexed_line: indexed_line[1].is_mostly_links
        ):
            indices, lines = zip(*group, strict=True)
            if is_link_group and sum(line.n_links for line in lines) >= _MENU_LINKS:
                is_stripped[indices[0] : indices[-1] + 1] = [True] * len(indices)
        count_stripped = _LineCounter(is_stripped)
        for idx, line in enumerate(page.lines):
            if line.is_title:
                is_stripped[idx] = is_stripped[idx] and not article_flags[idx]
            elif (
                (parent := line.parent)
                and parent not in headers
                and 0 < count_stripped(parent) == parent.stop - parent.first - 1
            ):
                is_stripped[idx] = True
        for idx in _empty_headings(page, is_stripped):
            is_stripped[idx] = True
        return is_stripped
