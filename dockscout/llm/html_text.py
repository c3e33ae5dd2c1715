"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Markup is stripped, and the lengths of the remaining lines are summed over a sliding window. The sum rises to an upper
threshold (``surge``) where an article starts and falls to a lower one (``dive``) where it ends; the text in between is
extracted. Both thresholds are fitted per page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.llm.batches import map_batches
from dockscout.llm.html_lines import LayoutBox, Line, extract_lines
from dockscout.llm.text import sanitize_text
from dockscout.operators.frames import with_columns_evaluated_once

WINDOW = 3

# Weight multiplier for a span that contains a headline.
_HEADLINE_EMPHASIS = 3
# Minimum weighted length for a single line in a boilerplate box to be accepted as the article.
_LEAST_DISCOUNTED = 16
# Number of lines in an article header: the headline and the lead paragraph.
_HEAD_LINES = 2
_BATCH_BYTES = 4 << 20


def extract_main_text(pages: DataFrame, window: int = WINDOW) -> DataFrame:
    """Apply ``main_text`` to the full ``html`` of each row and add it as a ``text`` column, replacing any existing one.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis.
    Duplicate rows are preserved, and empty input gives empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, window) for page in batch.to_pylist()], pa.string()
        )

    return with_columns_evaluated_once(
        pages.drop("text"),
        text=map_batches(
            sanitize_text(F.col("html")), extract_batch, "string", _BATCH_BYTES
        ),
    )


def main_text(page: str, window: int = WINDOW) -> str:
    """Return the text of a page's article in document order, with whitespace collapsed to single spaces.

    The candidate span with the highest weight is selected and kept in full; ties go to the first. The selection is
    extended across gaps, such as ads, to further text in the same box, and to a headline or body in a separate box.
    """
    lines = extract_lines(page, max_gap=window)
    lengths = [line.length for line in lines]
    spans = surges(lengths, window, *fit_thresholds(block_sums(lengths, window)))
    if not spans:
        return ""
    best_span = max(spans, key=lambda span: _weight(lines[span]))
    main_box = _find_dominant_box(lines[best_span])
    is_notice = (
        main_box.discounts
        and _count(lines[best_span]) == 1
        and _total_length(lines[best_span]) < _LEAST_DISCOUNTED
    )
    if main_box.is_aside or is_notice:
        return ""

    selected = [best_span, *_find_missing_headline_or_body(lines, spans, best_span)]
    if main_box.parent:
        selected.append(slice(main_box.start, main_box.stop))
    else:
        selected += [
            span for span in spans if _find_dominant_box(lines[span]) is main_box
        ]
    start = min(span.start for span in selected)
    stop = max(span.stop for span in selected)
    before, after = (
        [
            line
            for line in side
            if line.length and line.box.discounts <= main_box.discounts
        ]
        for side in (lines[start : best_span.start], lines[best_span.stop : stop])
    )
    return " ".join(
        line.text for line in (*before, *lines[best_span], *after) if line.text
    )


def block_sums(lengths: Sequence[float], window: int) -> list[float]:
    """Return the sliding-window sums of ``lengths``, including the partial windows at both ends."""
    return [
        sum(lengths[max(last - window + 1, 0) : last + 1])
        for last in range(len(lengths) + window - 1)
    ]


def fit_thresholds(sums: Sequence[float]) -> tuple[float, float]:
    """Fit the ``(surge, dive)`` thresholds by splitting the log-scaled sums into two classes (Otsu, 1979).

    ``surge`` is the minimum of the upper class. ``dive`` is the median of the lower class, the page's background level.
    """
    sorted_sums = sorted([0, *sums])
    log_cumsum = list(accumulate(map(math.log1p, sorted_sums)))

    def between_class_variance(n_lower: int) -> float:
        n_upper = len(sorted_sums) - n_lower
        return (
            n_lower
            * n_upper
            * (
                (log_cumsum[-1] - log_cumsum[n_lower - 1]) / n_upper
                - log_cumsum[n_lower - 1] / n_lower
            )
            ** 2
        )

    if not log_cumsum[-1]:
        return math.inf, 0
    n_lower = max(range(1, len(sorted_sums)), key=between_class_variance)
    return sorted_sums[n_lower], sorted_sums[n_lower // 2]


def surges(
    lengths: Sequence[float], window: int, surge: float, dive: float = 0
) -> list[slice]:
    """Return the line span of each run of block sums that reaches ``surge`` and stays above ``dive``.

    Spans are extended to the nearest blank lines, and spans with no blank line between them are merged. If no block
    reaches ``surge``, the maximum block sum is used as the threshold instead.
    """
    sums, spans = block_sums(lengths, window), []
    surge = min(surge, max(sums, default=0))
    for is_above, run in groupby(range(len(sums)), key=lambda last: sums[last] > dive):
        blocks = list(run)
        if is_above and any(sums[last] >= surge for last in blocks):
            start = min(blocks[0], len(lengths) - 1)
            stop = max(blocks[-1] - window + 2, start + 1)
            prev_stop = spans[-1].stop if spans else 0
            while start > prev_stop and lengths[start - 1]:
                start -= 1
            if spans and start <= prev_stop:
                start = spans.pop().start
                stop = max(stop, prev_stop)
            while stop < len(lengths) and lengths[stop]:
                stop += 1
            spans.append(slice(start, stop))
    return spans


def _find_missing_headline_or_body(
    lines: Sequence[Line], spans: list[slice], best_span: slice
) -> list[slice]:
    """Return the span, if any, of the headline or body that ``best_span`` is missing.

    If it has no headline, this is the last headline before it. If it has one and is outside any article, this is the
    next span. A single shorter paragraph after a headline and lead could just be a notice, so it only counts as the
    body if the headline and lead are in a site header or its own box is marked as an article.
    """
    if not any(line.is_headline for line in lines[best_span]):
        headline_indices = [
            i for i, line in enumerate(lines[: best_span.start]) if line.is_headline
        ]
        return [slice(i, i + 1) for i in headline_indices[-1:]]
    if _find_dominant_box(lines[best_span]).in_article:
        return []
    following = spans[spans.index(best_span) + 1 :][:1]
    head = lines[best_span]
    body = [line for span in following for line in lines[span]]
    if not body or _total_length(body) > _total_length(head):
        return following
    has_body_hint = not _find_dominant_box(body).discounts and (
        _find_dominant_box(head).is_site_header or _find_dominant_box(body).is_story
    )
    return (
        following
        if _count(head) <= _HEAD_LINES
        and (has_body_hint or _count(body) >= _HEAD_LINES)
        else []
    )


def _find_dominant_box(lines: Sequence[Line]) -> LayoutBox:
    """Return the box with the largest total weighted length among ``lines``."""
    length_by_box = Counter()
    for line in lines:
        length_by_box[line.box] += line.length
    return max(length_by_box, key=length_by_box.get)


def _count(lines: Sequence[Line]) -> int:
    return sum(line.length > 0 for line in lines)


def _total_length(lines: Sequence[Line]) -> float:
    return sum(line.length for line in lines)


def _weight(lines: Sequence[Line]) -> float:
    return _total_length(lines) * (
        _HEADLINE_EMPHASIS if any(line.is_headline for line in lines) else 1
    )
