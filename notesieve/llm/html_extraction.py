"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently, by its length, link density and stop-word density. The second
resolves the undecided blocks, mostly short ones, from their nearest good or bad neighbours.
Boilerplate that tags, class names or subheadings identify as a menu, advert, form or comment is filtered out
first. All other blocks are classified, with more lenient rules inside articles. Good blocks outside the articles
are dropped only if one article contains both a headline and most of the page's good text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesieve.llm.html_blocks import HEADINGS, Block, Element, split_page
from notesieve.llm.rows import text_or_empty
from notesieve.llm.stop_words import STOP_WORDS


class Label(Enum):
    """First-pass classification of a block; ``NEAR_GOOD`` and ``SHORT`` are undecided."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> Label:
        """Classify a block independently of its neighbours.

        Inside an article, low stop-word density does not make a block bad: it may be a table, code or another language.
        """
        if block.link_density > self.max_link_density and not (
            in_article and block.element.tag == "h1"
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT if in_article or not block.link_density else Label.BAD
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density >= self.high_stop_density and (
            in_article or len(block.text) >= self.long_length
        ):
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if in_article or stop_density >= self.low_stop_density
            else Label.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the :func:`main_text` of its ``html`` as ``text``, without a shuffle.

    Other columns are dropped and duplicate rows are kept. A null page, or one without main text, gives an empty string.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py(), rules) for html in batch), pa.string())

    return pages.select(
        "page_id", "url", extract_text_udf(text_or_empty("html")).alias("text")
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the good blocks in document order, separated by blank lines, with character references decoded."""
    blocks, articles = split_page(html)
    articles = _find_articles(blocks, articles)
    wrapper_depths = _nesting_depths(
        _boilerplate_ancestors(articles[0]) if articles else (), len(blocks)
    )
    candidates = {
        i: block
        for i, block in enumerate(blocks)
        if _is_content_candidate(block, wrapper_depths[i])
    }
    in_article = [depth > 0 for depth in _nesting_depths(articles, len(blocks))]
    good_indices = _find_good_block_indices(candidates, in_article, rules)

    cum_sizes = [
        *accumulate(
            (len(block.text) * (i in good_indices) for i, block in enumerate(blocks)),
            initial=0,
        )
    ]
    cum_headlines = _cumulative_headline_counts(blocks)
    headlined_articles = (
        article
        for article in articles
        if cum_headlines[article.stop] > cum_headlines[article.first]
    )
    if any(
        cum_sizes[article.stop] - cum_sizes[article.first] > cum_sizes[-1] / 2
        for article in headlined_articles
    ):
        good_indices = {i for i in good_indices if in_article[i]}
    return "\n\n".join(blocks[i].text for i in sorted(good_indices))


def _find_good_block_indices(
    blocks: dict[int, Block], in_article: list[bool], rules: BlockRules
) -> set[int]:
    """Run both passes over ``blocks``, keyed by their index in the page, and return the indices of the good ones."""
    labels = {i: rules.label(block, in_article[i]) for i, block in blocks.items()}
    good_indices: set[int] = set()
    for is_article in (True, False):
        group_labels = {
            i: label for i, label in labels.items() if in_article[i] == is_article
        }
        near_good_indices = [
            i for i, label in group_labels.items() if label is Label.NEAR_GOOD
        ]
        # With no good block a short text would be lost, so promote near-good blocks if they exceed the text kept so far.
        near_good_chars, good_chars = (
            sum(len(blocks[i].text) for i in indices)
            for indices in (near_good_indices, good_indices)
        )
        if Label.GOOD not in group_labels.values() and near_good_chars > good_chars:
            group_labels |= dict.fromkeys(near_good_indices, Label.GOOD)
        for run in (
            list(indices)
            for in_group, indices in groupby(blocks, group_labels.__contains__)
            if in_group
        ):
            tags = [blocks[i].element.tag for i in run]
            good_flags = propagate_labels(
                [group_labels[i] for i in run],
                tags,
                Label.GOOD if is_article else Label.BAD,
            )
            good_indices.update(i for i, is_good in zip(run, good_flags) if is_good)
    return good_indices


def propagate_labels(
    labels: list[Label], tags: list[str], boundary: Label
) -> Iterator[bool]:
    """Run the second pass, yielding whether each block is good. ``boundary`` pads both ends and is good for an article.

    A near-good block needs one good neighbour. A short block needs two, or one inside an article.
    An undecided subheading takes the next good or bad label.
    """
    prev_labels = _forward_fill_labels(labels, boundary)
    next_labels = _forward_fill_labels(reversed(labels), boundary)[::-1]
    for label, tag, prev_label, next_label in zip(
        labels, tags, prev_labels, next_labels
    ):
        if label in (Label.GOOD, Label.BAD):
            yield label is Label.GOOD
        elif tag in HEADINGS and not (tag == "h1" and boundary is Label.GOOD):
            yield next_label is Label.GOOD
        elif label is Label.NEAR_GOOD or boundary is Label.GOOD:
            yield Label.GOOD in (prev_label, next_label)
        else:
            yield prev_label is next_label is Label.GOOD


def _forward_fill_labels(labels: Iterable[Label], boundary: Label) -> list[Label]:
    return [
        *accumulate(
            labels,
            lambda prev, label: label if label in (Label.GOOD, Label.BAD) else prev,
            initial=boundary,
        )
    ][:-1]


def _is_content_candidate(block: Block, max_boilerplate_depth: int = 0) -> bool:
    element = block.element
    is_boilerplate = element.sidelined > max_boilerplate_depth or block.in_side_section
    return not is_boilerplate and (not element.in_title_area or element.tag in HEADINGS)


def _nesting_depths(elements: Iterable[Element], n_blocks: int) -> list[int]:
    """Count how many of the elements contain each block."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return [*accumulate(deltas)]


def _boilerplate_ancestors(element: Element) -> Iterator[Element]:
    """Yield the elements marked as boilerplate among ``element`` and its ancestors."""
    while element.sidelined:
        if element.sidelined > element.parent.sidelined:
            yield element
        element = element.parent


def _cumulative_headline_counts(blocks: list[Block]) -> list[int]:
    """Return the number of ``h1`` headlines before each block index."""
    return [*accumulate((block.element.tag == "h1" for block in blocks), initial=0)]


def _find_articles(blocks: list[Block], articles: list[Element]) -> list[Element]:
    """Return the marked-up articles, primary first, plus the element enclosing a headline outside it and its text.

    A nested article takes precedence over a main element if it has the headline or most of the text. Articles inside
    boilerplate, such as comments, count only if they contain the page's headline, as when a form wraps the page.
    """
    sizes = (
        (
            len(block.text) * (1 - block.link_density)
            if _is_content_candidate(block)
            else 0
        )
        for block in blocks
    )
    cum_sizes = [*accumulate(sizes, initial=0)]
    cum_headlines = _cumulative_headline_counts(blocks)

    def text_size(element: Element) -> float:
        return cum_sizes[element.stop] - cum_sizes[element.first]

    def has_headline(element: Element) -> bool:
        return cum_headlines[element.stop] > cum_headlines[element.first]

    def is_disjoint(element: Element, other: Element) -> bool:
        return element.stop <= other.first or other.stop <= element.first

    selected = []
    if candidates := [
        element for element in articles if text_size(element) or has_headline(element)
    ]:
        outer = max(
            candidates, key=lambda element: (has_headline(element), text_size(element))
        )
        nested = (
            el
            for el in candidates
            if el is not outer and outer.first <= el.first <= el.stop <= outer.stop
        )
        preferred = [
            el
            for el in nested
            if el.tag == "article"
            and (has_headline(el) or text_size(el) > text_size(outer) / 2)
        ]
        primary = (
            preferred[0] if len(preferred) == 1 and outer.tag != "article" else outer
        )
        selected = [primary, *(el for el in articles if is_disjoint(el, primary))]

    for block in blocks:
        if (
            block.element.tag == "h1"
            and _is_content_candidate(block)
            and not block.link_density
        ):
            element = block.element
            while (
                element.parent
                and text_size(element) - len(block.text)
                <= (cum_sizes[-1] - len(block.text)) / 4
            ):
                element = element.parent
            if element.tag not in ("html", "body") and (
                not selected or is_disjoint(element, selected[0])
            ):
                selected.append(element)
            break
    return selected
