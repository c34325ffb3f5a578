"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (WWW 2010). Ratios are
smoothed across neighbouring lines, and the lines are split into a dense and a sparse cluster. The
dense lines determine the content region, whose text is kept in full, including one-word paragraphs.
Pages are processed independently, so there is no shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.types import StringType, StructField, StructType

from threadtiers.llm.batches import Columns, map_batches, sizes_to_offsets
from threadtiers.llm.corpus import text_or_empty
from threadtiers.llm.html_lines import Line, Region, parse_lines
from threadtiers.llm.html_marks import Mark

# Minimum share of dense text in the content region; the second applies if it has the headline.
_REGION_SHARE = 0.8
_HEADLINED_SHARE = 0.4
# Minimum share of dense text needed to prefer an <article> or <main> that lacks the headline.
_LANDMARK_SHARE = 1 / 3
# A sparse line above this link density is treated as a link list.
_MAX_LINK_DENSITY = 0.8
# Text shorter than this next to a headline may be a site tagline.
_MAX_TAGLINE_CHARS = 200


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), sigma: float = 1.0
) -> DataFrame:
    """Return each page's ``keep`` columns, the main ``text`` of its ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. ``sigma`` is the standard deviation of the Gaussian kernel, in lines.

    Null, empty and content-free pages produce empty text. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently, so duplicates are preserved. Columns not
    in ``keep`` are dropped, and output columns replace retained columns with the same name.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    passthrough = [name for name in keep if name.lower() not in ("text", "n_chars")]
    schema = StructType(
        [*pages.select(*passthrough).schema, StructField("text", StringType())]
    )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_page_text(html, sigma) for html in batch["text"].to_pylist()]
        return {name: batch[name] for name in passthrough} | {"text": texts}

    extracted = map_batches(
        pages.select(*passthrough, text_or_empty("html").alias("text")),
        extract_batch,
        schema,
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = parse_lines(html)
    allowed_marks = {None, *_find_article_wrappers(lines)}
    is_boilerplate = np.array([line.mark not in allowed_marks for line in lines], bool)
    chars = (
        np.array([line.unlinked_chars for line in lines], np.int64) * ~is_boilerplate
    )
    if not chars.any():
        return ""
    ratios = gaussian_smooth(
        chars / np.maximum([line.tags for line in lines], 1), sigma
    )
    # Ratios span orders of magnitude; without log scaling, one long paragraph would form its own
    # cluster.
    log_ratios = np.log1p(ratios) * (chars > 0)
    is_dense = log_ratios > two_means_threshold(np.append(log_ratios, 0))
    keep_mask = ~is_boilerplate & (
        is_dense | [not _is_link_list(line) for line in lines]
    )
    region = _find_content_region(lines, chars, is_dense)
    return "\n".join(
        line.text for line, keep in zip(lines[region], keep_mask[region]) if keep
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, padding each end with its edge value."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def two_means_threshold(values: np.ndarray) -> float:
    """Return the lower cluster's maximum in the optimal 2-means split of two or more values."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    centred_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[np.argmax(centred_sums**2 / (lower_sizes * lower_sizes[::-1]))]


def _is_link_list(line: Line) -> bool:
    """Check whether a line is nearly all links, exempting article headlines as they may self-link."""
    is_link_heavy = line.link_chars > _MAX_LINK_DENSITY * len(line.text)
    return is_link_heavy and not (line.is_headline and line.in_article)


def _find_article_wrappers(lines: Sequence[Line]) -> list[Mark]:
    """Find boilerplate marks that actually wrap the article, if the page has no unmarked article."""

    def is_unmarked_text(line: Line) -> bool:
        return line.mark is None and line.unlinked_chars > 0

    headline_checks = (
        a.is_headline and is_unmarked_text(a) and is_unmarked_text(b)
        for a, b in pairwise(lines)
    )
    if any(line.in_article and is_unmarked_text(line) for line in lines) or any(
        headline_checks
    ):
        return []
    chars_by_mark = Counter()
    for line in lines:
        chars_by_mark[line.mark] += line.unlinked_chars
    candidates = (
        mark
        for mark, n_chars in chars_by_mark.items()
        if mark
        and not mark.is_firm
        and len(mark.signs) + (n_chars >= _MAX_TAGLINE_CHARS) > 1
    )
    best = max(candidates, key=chars_by_mark.get, default=None)
    return list(best.outward()) if chars_by_mark[best] > chars_by_mark[None] else []


def _find_content_region(
    lines: Sequence[Line], chars: np.ndarray, is_dense: np.ndarray
) -> slice:
    """Return the line range of the smallest container with enough dense text, or of its landmark."""
    anchor, landmarks = _find_content_hints(lines, chars, is_dense)
    if landmarks:
        chars = chars * _region_mask(landmarks, len(lines))
    weights = chars * is_dense if chars @ is_dense else chars
    cumulative_share = sizes_to_offsets(weights) / weights.sum()
    if anchor is not None and chars[anchor]:
        anchor_share = cumulative_share[anchor + 1] - cumulative_share[anchor]
        min_share = min(anchor_share + _HEADLINED_SHARE * (1 - anchor_share), 1)
    else:
        anchor, min_share = np.searchsorted(cumulative_share, 0.5) - 1, _REGION_SHARE
    regions = lines[anchor].region.outward()
    region = next(
        region for region in regions if _held(region, cumulative_share) >= min_share
    )
    return (region.landmark or region).lines


def _find_content_hints(
    lines: Sequence[Line], chars: np.ndarray, is_dense: np.ndarray
) -> tuple[int | None, set[Region]]:
    """Return the headline's line index and the landmarks to prefer over the surrounding text.

    Landmarks are preferred if one contains the headline and is not a teaser, or if one holds a
    significant share of the dense text and there is no competing headline and body outside them.
    """
    text_offsets = sizes_to_offsets(chars)
    dense_offsets = sizes_to_offsets(chars * is_dense)
    line_landmarks = [
        line.region.landmark if n else None for line, n in zip(lines, chars)
    ]
    landmarks = set(line_landmarks) - {None}
    major_landmarks = {
        r
        for r in landmarks
        if _held(r, dense_offsets) >= _LANDMARK_SHARE * dense_offsets[-1]
    }
    has_text_outside = (chars * is_dense) @ ~_region_mask(
        landmarks, len(lines)
    ) >= _MAX_TAGLINE_CHARS
    teasers = set()
    if major_landmarks or has_text_outside:
        teasers = {
            r
            for r in landmarks - major_landmarks
            if _held(r, text_offsets) < _MAX_TAGLINE_CHARS
        }

    headlines = [i for i, line in enumerate(lines) if line.is_headline and chars[i]]
    headlines = [
        i for i in headlines if not _is_site_title(lines, chars, i, major_landmarks)
    ]
    anchor = min(headlines, key=lambda i: line_landmarks[i] in teasers, default=None)
    if anchor is not None and line_landmarks[anchor] in landmarks - teasers:
        return anchor, {line_landmarks[i] for i in headlines} - {None}
    has_competing_text = anchor is not None and has_text_outside
    return anchor, landmarks if major_landmarks and not has_competing_text else set()


def _held(region: Region, prefix_sums: np.ndarray) -> float:
    """Sum a per-line quantity over a region, given its exclusive prefix sums."""
    start, end, _ = region.lines.indices(len(prefix_sums) - 1)
    return prefix_sums[end] - prefix_sums[start]


def _region_mask(regions: set[Region], n_lines: int) -> np.ndarray:
    mask = np.zeros(n_lines, bool)
    for region in regions:
        mask[region.lines] = True
    return mask


def _is_site_title(
    lines: Sequence[Line],
    chars: np.ndarray,
    headline_index: int,
    major_landmarks: set[Region],
) -> bool:
    """Check whether a headline is the site title rather than the article's.

    A site title is followed by at most a tagline, then either another headline or a menu and the
    content. Content starts with a heading or with one of ``major_landmarks``.
    """
    if lines[headline_index].region.landmark:
        return False
    tagline_chars, has_menu = 0, False
    for i in range(headline_index + 1, len(lines)):
        if not chars[i] or _is_link_list(lines[i]):
            has_menu = True
        elif lines[i].is_heading or (
            has_menu and lines[i].region.landmark in major_landmarks
        ):
            return has_menu or lines[i].is_headline
        elif (tagline_chars := tagline_chars + chars[i]) >= _MAX_TAGLINE_CHARS:
            break
    return False
