"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

With markup removed, an article is a dense run of long lines and the surrounding boilerplate is sparse. Line lengths are
summed over a sliding window. An article starts where that sum rises sharply and ends where it drops to zero.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stocklight.llm.arrays import map_texts
from stocklight.llm.html_lines import Line, extract_lines

_TEASER_SHARE = 0.05
_MAX_REMARK_CHARS = 500


@dataclass(frozen=True)
class LineBlocks:
    """Main text extractor based on text density over a sliding window of ``window`` lines.

    A span is a run of non-empty windows. It is dense if one of its windows reaches ``surge`` characters, or the page's
    maximum if that is lower. The main span is the largest one that is dense or has a headline, with the size of the
    latter multiplied by ``headline_weight``. From its headline on, all sections under the same parent are included,
    regardless of their relative size. So is any other span that has at least ``rival_share`` of the main span's weight
    or is in the same container.
    """

    window: int = 2
    surge: int = 80
    rival_share: float = 0.5
    headline_weight: float = 4.0

    def main_text(self, page: str) -> str:
        lines = extract_lines(page)
        lengths = _content_lengths(lines)
        spans = list(self.stretches(lengths))
        if not spans:
            return ""
        density_threshold = min(self.surge, max(peak for _, peak in spans))
        line_groups = [
            _trim_before_headline([line for line in lines[span] if line.text])
            for span, _ in spans
        ]
        headline_indices = {
            index
            for index, group in enumerate(line_groups)
            if any(line.is_headline for line in group)
        }
        sizes = [
            sum(lengths[span]) if peak >= density_threshold else 0
            for span, peak in spans
        ]
        weights = [
            (
                sum(lengths[span]) * self.headline_weight
                if index in headline_indices
                else sizes[index]
            )
            for index, (span, _) in enumerate(spans)
        ]
        containers = [_longest_line(group).container for group in line_groups]
        main_index = weights.index(max(weights))
        title_index = max(
            (index for index in headline_indices if index <= main_index),
            default=main_index,
        )
        selected = self._sections(
            line_groups, sizes, headline_indices, title_index, main_index
        ) | {
            index
            for index, weight in enumerate(weights)
            if index == title_index
            or weight >= self.rival_share * weights[main_index]
            or containers[index] == containers[main_index]
        }
        subheadings = {
            index - 1
            for index in selected - {min(selected)}
            if all(line.heading for line in line_groups[index - 1])
        }
        return "\n\n".join(
            line.text
            for index in sorted(selected | subheadings)
            for line in line_groups[index]
        )

    def stretches(self, lengths: Sequence[int]) -> Iterator[tuple[slice, int]]:
        """Yield the line slice and peak window sum for each run of non-empty windows.

        A span starts at the first non-zero sum, so that it includes a short heading before the dense text.
        """
        prefix_sums = [0] * self.window + list(
            accumulate([*lengths, *[0] * (self.window - 1)])
        )
        window_sums = [
            end_sum - start_sum
            for start_sum, end_sum in zip(prefix_sums, prefix_sums[self.window :])
        ]
        start = 0
        for has_text, run in groupby(window_sums, bool):
            run = list(run)
            if has_text:
                yield slice(start, start + len(run) - self.window + 1), max(run)
            start += len(run)

    def _sections(
        self,
        line_groups: list[list[Line]],
        sizes: list[int],
        headline_indices: set[int],
        title_index: int,
        main_index: int,
    ) -> set[int]:
        """Return the indices of spans under the same parent as the main span, starting at the first headline.

        The parent is the main span's region if that is marked as content or has several sections; another region is
        then included only if its total size reaches ``rival_share`` of the main region's. Otherwise the parent is the
        whole page, excluding side columns and a single short, untitled span. ``sizes`` is 0 for spans below the density
        threshold.
        """
        longest_lines = [_longest_line(group) for group in line_groups]
        main_line = longest_lines[main_index]
        region_sizes = Counter()
        if main_line.rank == 2:
            return set()
        for longest_line, size in zip(longest_lines, sizes):
            region_sizes[longest_line.region] += size
        has_wrapper = (
            main_line.rank or region_sizes[main_line.region] > sizes[main_index]
        )
        min_region_size = (
            self.rival_share * region_sizes[main_line.region] if has_wrapper else 0
        )

        internal, external = set(), set()
        for index, (group, longest_line) in enumerate(zip(line_groups, longest_lines)):
            in_same_row = longest_line.row and longest_line.row == main_line.row
            if longest_line.region == main_line.region:
                if sizes[index] or (group[0].heading > 1 and not group[-1].heading):
                    internal.add(index)
            elif sizes[index] and not in_same_row:
                if title_index <= index < main_index:
                    internal.add(index)
                elif region_sizes[longest_line.region] >= min_region_size:
                    external.add(index)
        start = (
            min(headline_indices & {title_index, *internal, *external})
            if title_index in headline_indices
            else 0
        )
        internal, external = (
            {index for index in indices if index >= start}
            for indices in (internal, external)
        )
        if len(external) == 1 and sizes[external_index := min(external)] < min(
            sizes[main_index], _MAX_REMARK_CHARS
        ):
            has_heading = line_groups[external_index][0].heading or (
                external_index
                and all(line.heading for line in line_groups[external_index - 1])
            )
            return internal | external if has_heading else internal
        return internal | external


def main_text(html: Column | str, extractor: LineBlocks = LineBlocks()) -> Column:
    """Return each page's article blocks in order, separated by blank lines. Empty for a null page or no article."""
    return map_texts(
        html,
        lambda pages: pa.array(
            map(extractor.main_text, pages.to_pylist()), pa.string()
        ),
        "string",
    )


def extract_main_text(
    pages_df: DataFrame, extractor: LineBlocks = LineBlocks()
) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text``, row by row and without a shuffle.

    Pages of any length are parsed in full, in linear time, even with malformed markup. A null or empty page produces
    empty text. Duplicate rows and all other columns are preserved, except that an existing ``text`` is overwritten.
    """
    return pages_df.withColumn("text", main_text("html", extractor)).drop("html")


def _content_lengths(lines: Sequence[Line]) -> list[int]:
    """Return each line's length, or 0 for link-only lines outside an article and lines ranked below the headline.

    Without a headline, ``<article>`` or ``<main>`` content with only a small share of the text is treated as a teaser
    and gets no preference.
    """
    chars_by_rank = [
        sum(len(line.text) for line in lines if line.rank >= rank) for rank in range(3)
    ]
    headline_ranks = [line.rank for line in lines if line.is_headline]
    min_rank = max(
        headline_ranks
        or [
            rank
            for rank, size in enumerate(chars_by_rank)
            if size >= _TEASER_SHARE * chars_by_rank[0]
        ]
    )
    return [
        (
            len(line.text)
            if line.rank >= min_rank and (line.rank == 2 or not line.bare_links)
            else 0
        )
        for line in lines
    ]


def _longest_line(lines: list[Line]) -> Line:
    return max(lines, key=lambda line: len(line.text))


def _trim_before_headline(lines: list[Line]) -> list[Line]:
    """Drop lines that precede the headline and belong to a different container."""
    headline_index = next(
        (index for index, line in enumerate(lines) if line.is_headline), 0
    )
    return [
        line
        for line in lines[:headline_index]
        if line.container == lines[headline_index].container
    ] + lines[headline_index:]
