"""Extract the main text of web pages with a two-pass block classifier (after Pomikalek, 2011).

The first pass classifies each block independently by link density, length and stop word density:
prose is long, has few links and contains many stop words. Markup labels are then checked against
that classification. A boilerplate class or id alone does not discard the page's main prose, and an
`article` element with little of that prose is not treated as the main article.

The second pass resolves short or ambiguous blocks from their nearest classified neighbours. A page
boundary counts as a bad neighbour, and an article boundary as a good one. Both passes are
vectorised over all blocks in a batch of pages and need no shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from mailwinnow.llm import html_blocks as markup
from mailwinnow.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)
from mailwinnow.llm.support.batches import (
    to_list_array,
    sanitise_text,
    with_computed_columns,
)

# _LINKED (high link density) and _KEYWORDS (low stop word density) are the bad classes.
_LINKED, _KEYWORDS, _GOOD, _SHORT, _NEAR_GOOD = range(5)
_LANGUAGES = (
    "english",
    "french",
    "german",
    "spanish",
    "italian",
    "portuguese",
    "dutch",
    "russian",
)


def default_stop_words(languages: Sequence[str] = _LANGUAGES) -> frozenset[str]:
    """Return Spark's default stop words for the given languages."""
    stop_lists = (
        StopWordsRemover.loadDefaultStopWords(language) for language in languages
    )
    return frozenset(word for words in stop_lists for word in words)


class _Blocks(NamedTuple):
    """The blocks of a batch of pages, in columnar form."""

    text: pa.Array
    page: np.ndarray
    length: np.ndarray
    n_link_chars: np.ndarray
    n_links: np.ndarray
    kind: np.ndarray
    container: np.ndarray

    @classmethod
    def of(cls, pages: list[markup.ParsedPage]) -> "_Blocks":
        blocks = [block for page in pages for block in page.blocks]
        features = np.array([block[1:] for block in blocks], np.int64).reshape(-1, 4)
        texts = pa.array([block.text for block in blocks], pa.string())
        page_ids = lengths_to_segment_ids(
            np.array([len(page.blocks) for page in pages])
        )
        return cls(texts, page_ids, pc.utf8_length(texts).to_numpy(), *features.T)

    def where(self, mask: np.ndarray) -> "_Blocks":
        return _Blocks(self.text.filter(mask), *(column[mask] for column in self[1:]))

    def page_sums(self, values: np.ndarray) -> np.ndarray:
        """Return, for each block, the sum of `values` over its page."""
        return np.bincount(self.page, values)[self.page]


class _Regions(NamedTuple):
    """The non-empty regions of a batch of pages, in columnar form."""

    claim: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    n_blocks: int

    @classmethod
    def of(cls, pages: list[markup.ParsedPage]) -> "_Regions":
        offsets = lengths_to_offsets([len(page.blocks) for page in pages])
        rows = [
            (label, offset + first, offset + stop)
            for page, offset in zip(pages, offsets)
            for label, first, stop in page.regions
            if first < stop
        ]
        return cls(*np.array(rows, np.int64).reshape(-1, 3).T, offsets[-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return, for each region, the sum of `values` over its blocks."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.stop] - prefix_sums[self.first]

    def cover(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks inside any region selected by `mask`."""
        n_opened, n_closed = (
            np.bincount(bounds[mask], minlength=self.n_blocks + 1)
            for bounds in self[1:3]
        )
        return np.cumsum(n_opened - n_closed)[:-1] > 0


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters, and densities are ratios from 0 to 1."""

    stop_words: Collection[str]
    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.35
    max_article_link_density: float = 0.75

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add or replace a `text` column holding each page's main content.

        Good blocks are joined in document order with single spaces, with character references
        decoded and whitespace normalised. Null pages and pages with no good block yield an empty
        string. Pages are never truncated and rows are neither dropped nor merged, so empty input
        gives empty output. A value exactly at a threshold counts in the block's favour.
        """
        stop_words = pa.array(sorted(self.stop_words), pa.string())

        def extract_batch(batch: pa.Array) -> dict:
            parsed = list(map(markup.ParsedPage, batch.to_pylist()))
            blocks = _Blocks.of(parsed)
            regions = _Regions.of(parsed)
            classes = self._classify(blocks, stop_words)
            eligible = ~_boilerplate_mask(blocks, regions, classes)
            in_article = _article_mask(blocks, regions, classes, eligible)
            eligible &= in_article | (blocks.page_sums(in_article) == 0)
            blocks = blocks.where(eligible)
            in_article = in_article[eligible]
            good = _classify_by_context(
                blocks, self._reopen(blocks, classes[eligible], in_article), in_article
            )
            n_good = np.bincount(blocks.page[good], minlength=len(batch))
            return {
                "text": pc.binary_join(
                    to_list_array(blocks.text.filter(good), n_good), " "
                )
            }

        return with_computed_columns(
            pages, extract_batch, "text string", sanitise_text(html)
        )

    def _classify(self, blocks: _Blocks, stop_words: pa.Array) -> np.ndarray:
        """Run the first pass, classifying each block without regard to surrounding markup."""
        words = pc.split_pattern(pc.utf8_lower(blocks.text), " ")
        is_stop_word = pc.is_in(
            pc.ascii_trim(words.flatten(), "\"'(),.:;!?"), stop_words
        )
        n_words = pc.list_value_length(words).to_numpy()
        stop_word_mask = is_stop_word.to_numpy(zero_copy_only=False)
        stop_density = (
            segment_sums(stop_word_mask, lengths_to_offsets(n_words)) / n_words
        )
        rules = [
            (blocks.n_link_chars > self.max_link_density * blocks.length, _LINKED),
            (blocks.length < self.short_length, _SHORT),
            (stop_density < self.low_stop_density, _KEYWORDS),
            (
                (blocks.length >= self.long_length)
                & (stop_density >= self.high_stop_density),
                _GOOD,
            ),
        ]
        return np.select(*zip(*rules), _NEAR_GOOD)

    def _reopen(
        self, blocks: _Blocks, classes: np.ndarray, in_article: np.ndarray
    ) -> np.ndarray:
        """Defer bad blocks typical of an article (code, tables, single links) to the second pass.

        A page with neither an article nor prose may be in a language without a stop word list.
        Its title then becomes the only good block, and low stop word density rejects no blocks.
        """
        is_reference = (blocks.kind >= markup.PARAGRAPH) & (blocks.n_links == 1)
        is_menu = blocks.n_link_chars > self.max_article_link_density * blocks.length
        is_ambiguous = in_article & (classes < _GOOD) & (is_reference | ~is_menu)
        is_title = (blocks.kind == markup.TITLE) & (classes != _LINKED)
        needs_fallback = blocks.page_sums(in_article | (classes == _GOOD)) == 0
        is_ambiguous |= needs_fallback & (classes == _KEYWORDS)
        return np.select(
            [is_ambiguous, is_title & needs_fallback], [_SHORT, _GOOD], classes
        )


def _boilerplate_mask(
    blocks: _Blocks, regions: _Regions, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks inside confirmed boilerplate regions.

    HINTED_FURNITURE is overridden if the region contains prose or most of the page's text.
    NAMED_FURNITURE is overridden if the region is a wrapper: it contains most of the page's text,
    and either the title or all main content candidates.
    """
    is_definite = regions.claim == markup.FURNITURE
    is_named = regions.claim == markup.NAMED_FURNITURE
    is_hinted = regions.claim == markup.HINTED_FURNITURE
    text_lengths = blocks.length * (classes != _LINKED)
    is_title = blocks.kind == markup.TITLE
    is_main = (
        is_title | (classes == _GOOD) | regions.cover(regions.claim == markup.ARTICLE)
    )
    has_main_outside = (
        blocks.page_sums(is_main & ~regions.cover(is_definite | is_named))[
            regions.first
        ]
        > 0
    )
    has_most_text = (
        2 * regions.sums(text_lengths) > blocks.page_sums(text_lengths)[regions.first]
    )
    has_main = (regions.sums(is_title) > 0) | ~has_main_outside & (
        regions.sums(is_main) > 0
    )
    is_wrapper = has_most_text & has_main
    has_prose = regions.sums(classes == _GOOD) > 0
    return regions.cover(
        is_definite | is_named & ~is_wrapper | is_hinted & ~has_prose & ~has_most_text
    )


def _article_mask(
    blocks: _Blocks, regions: _Regions, classes: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks inside each page's article, if the markup identifies one.

    An article is accepted only if its text is at least half as long as the prose outside it.
    """
    text_lengths = blocks.length * (eligible & (classes != _LINKED))
    in_article = np.zeros(len(classes), bool)
    for label in (markup.MAIN, markup.ARTICLE):
        inside = regions.cover(regions.claim == label) & eligible
        inside_len = blocks.page_sums(
            (blocks.length - blocks.n_link_chars).clip(0) * inside
        )
        outside_len = blocks.page_sums(text_lengths * (~inside & (classes == _GOOD)))
        in_article = np.where(
            (inside_len > 0) & (2 * inside_len >= outside_len), inside, in_article
        )
    return in_article


def _classify_by_context(
    blocks: _Blocks, classes: np.ndarray, in_article: np.ndarray
) -> np.ndarray:
    """Run the second pass and return a mask of the main content blocks.

    Near-good blocks and undecided blocks in an article need one good neighbour. Elsewhere a short
    block needs two, or one in the same container, or, if it is a heading, one following it.
    """
    indices = np.arange(len(classes))
    decided = classes <= _GOOD
    before = np.maximum.accumulate(np.where(decided, indices, 0))
    after = np.minimum.accumulate(np.where(decided, indices, len(indices) - 1)[::-1])[
        ::-1
    ]

    def is_good(neighbours: np.ndarray) -> np.ndarray:
        has_neighbour = decided[neighbours] & (blocks.page[neighbours] == blocks.page)
        return np.where(has_neighbour, classes[neighbours] == _GOOD, in_article)

    good_before = is_good(before)
    good_after = is_good(after)
    good_sibling = good_before & (
        in_article | (blocks.container[before] == blocks.container)
    )
    good_sibling |= good_after & (
        in_article | (blocks.container[after] == blocks.container)
    )
    keep_short = (
        good_after & (good_before | (blocks.kind >= markup.HEADING)) | good_sibling
    )
    keep_by_class = [False, False, True, keep_short, good_before | good_after]
    return np.choose(classes, keep_by_class).astype(bool)
