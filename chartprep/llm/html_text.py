"""Extract the main text of web pages using the line-block distribution algorithm.

After markup is stripped, a page is a list of text lines separated by blank lines: one after a paragraph, two after a
section or a removed element, and three at a layout column boundary. A block is a sliding window of lines, and its size
is their total text length. A candidate segment is a run of non-empty blocks in which the size reaches the ``surge``
threshold; it ends where a whole window is blank. The highest-scoring segment identifies the article.

Tags and class names do not select the article directly. They determine what is stripped along with the markup and how
wide the gaps are, and they boost the score of segments in marked content.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from chartprep.llm.batches import map_texts, to_python_strings
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text
from chartprep.llm.html_layout import Layout, flag_lines_within
from chartprep.llm.html_lines import Line, Page

# Number of blank lines inserted between text blocks, article sections and layout columns, respectively.
_BLOCK_GAP, _SECTION_GAP, _COLUMN_GAP = 1, 2, 3
_COPYRIGHT_LINE = re.compile(r"(?i)©|copyright (?:©|\(c\)|\d{4}\b)")


def _filter_lines(lines: list[Line], layout: Layout) -> list[int | None]:
    """Return the indices of the retained lines, with None for each blank separator line."""
    padded_indices = []
    for idx, line in enumerate(lines):
        if layout.is_stripped[idx]:
            continue
        prev_idx = padded_indices[-1] if padded_indices else idx
        n_stripped = idx - prev_idx - 1
        follows_title = lines[prev_idx].is_title and not lines[prev_idx].is_mostly_links
        if follows_title and not line.is_title and n_stripped < _COLUMN_GAP:
            gap = _BLOCK_GAP
        elif layout.columns[idx] is not layout.columns[prev_idx]:
            gap = _COLUMN_GAP
        elif n_stripped > 0:
            resumes_prose = line.is_running_text and not any(
                skipped.is_mostly_links for skipped in lines[prev_idx + 1 : idx]
            )
            is_inner_gap = layout.is_body[idx] or (
                resumes_prose
                and lines[prev_idx].is_running_text
                and layout.columns[idx]
            )
            gap = _SECTION_GAP if is_inner_gap else max(_SECTION_GAP, n_stripped)
        else:
            gap = _SECTION_GAP if line.rank else _BLOCK_GAP
        padded_indices += [*[None] * gap, idx]
    return padded_indices


def block_sizes(line_sizes: list[int], window: int) -> list[int]:
    """Return the size of the block starting at each line, followed by a 0 sentinel."""
    prefix_sums = list(accumulate(line_sizes, initial=0))
    return [
        prefix_sums[min(idx + window, len(line_sizes))] - prefix_sum
        for idx, prefix_sum in enumerate(prefix_sums)
    ]


def stretches(line_sizes: list[int], window: int, surge: int) -> Iterator[range]:
    """Yield the line range of each run of non-empty blocks in which some block size reaches ``surge``."""
    start, reached_threshold = 0, False
    for idx, block_size in enumerate(block_sizes(line_sizes, window)):
        if block_size:
            reached_threshold = reached_threshold or block_size >= surge
        else:
            if reached_threshold:
                yield range(start, idx)
            start, reached_threshold = idx + 1, False


def extract_article(html: str, window: int = 3, surge: int = 80) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    layout = Layout(page)
    lines = page.lines
    columns = layout.columns
    padded_indices = _filter_lines(page.lines, layout)
    # Give link lines a size of 1 so that they count as neither prose nor a gap.
    line_sizes = [1 if line.is_mostly_links else len(line.text) for line in lines]
    padded_sizes = [0 if idx is None else line_sizes[idx] for idx in padded_indices]
    in_content = flag_lines_within(
        page, (element for element in page.elements if element.is_content)
    )
    in_article = [column is not None and column.is_article for column in columns]

    # Cap the threshold at the largest block size, preferring marked content, so that short articles still qualify.
    candidate_blocks = [
        (in_content[idx], block_size)
        for idx, block_size in zip(
            padded_indices, block_sizes(padded_sizes, window), strict=False
        )
        if idx is not None and not lines[idx].is_mostly_links
    ]
    if not candidate_blocks:
        return ""
    spans = stretches(padded_sizes, window, min(surge, max(candidate_blocks)[1]))
    segments = [
        [idx for idx in padded_indices[span.start : span.stop] if idx is not None]
        for span in spans
    ]

    def score_segment(segment: list[int]) -> tuple[bool, int]:
        has_title = any(lines[idx].is_title for idx in segment)
        weighted_chars = sum(
            line_sizes[idx] * (1 + 2 * in_content[idx] + 2 * in_article[idx])
            for idx in segment
        )
        return has_title and in_article[segment[-1]], weighted_chars * (
            1 + 2 * has_title
        )

    def get_group_key(segment: list[int]) -> object:
        longest_idx = max(segment, key=line_sizes.__getitem__)
        column = columns[longest_idx]
        if column is None or column.name == "article":
            return column
        return (
            column.classes
            or (not layout.is_body[longest_idx] and lines[column.first].rank)
            or column
        )

    def should_trim(idx: int) -> bool:
        """Check whether a leading or trailing line is a standalone link (e.g. "Back to top") or a copyright notice."""
        line = lines[idx]
        if in_content[idx] or line.rank:
            return False
        return (line.is_mostly_links and not line.is_item) or bool(
            _COPYRIGHT_LINE.match(line.text)
        )

    # An article can span several segments, in the same column or in columns with the same class or heading rank.
    article_key = get_group_key(max(segments, key=score_segment))
    article_indices = list(
        dropwhile(
            should_trim,
            (
                idx
                for segment in segments
                if get_group_key(segment) == article_key
                for idx in segment
            ),
        )
    )
    while article_indices and should_trim(article_indices[-1]):
        article_indices.pop()
    return " ".join(lines[idx].text for idx in article_indices)


def _extract_batch(window: int, surge: int, pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_article(html, window, surge) for html in to_python_strings(pages)],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Extract the main text from the ``html`` column and return ``page_id``, ``url`` and ``text``.

    ``window`` is the number of lines per block, and ``surge`` is the block size threshold in characters. Character
    references are decoded, whitespace is collapsed, and lines are joined with a single space.

    Null, empty and boilerplate-only pages produce an empty string; long or truncated pages are processed in full. Ties
    between segments go to the first. Each input row produces one output row, regardless of its id or any duplicates.
    Other columns are ignored, and empty input returns an empty DataFrame. Does not trigger a shuffle.
    """
    if window < 1:
        raise ValueError("a block needs at least one line")
    text_col = map_texts(
        partial(_extract_batch, window, surge), pa.string(), sanitize_text("html")
    )
    return alias_passthrough_columns(pages, "page_id", "url", "html").select(
        "page_id", "url", text_col.alias("text")
    )
