"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek 2011).

The first pass classifies each block independently: blocks with high link density are boilerplate, and long blocks
with many stop words are main text. The second pass labels the remaining blocks from their nearest labelled neighbours.
Semantic markup takes precedence where present: menus, adverts and similar elements are boilerplate, as is anything
outside a declared article. The article's boundaries count as main text when labelling adjacent blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from spinmart.llm.documents import with_text_columns
from spinmart.llm.html_blocks import HEADING_TAGS, Element, TextBlock, parse_blocks
from spinmart.llm.texts import Texts

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von wir zu
    au avec ce dans de du elle en est et il la le les ne nous par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())
_PUNCTUATION = ".,;:!?\"'()«»“”„¿¡"


class _Neighbour(NamedTuple):
    """A block's nearest labelled neighbour. A page boundary is represented as boilerplate with no element."""

    label: bool
    element: Element | None
    shared_depth: int


def _find_labelled_neighbours(
    blocks: Sequence[TextBlock], labels: Sequence[bool | None], step: int
) -> list[_Neighbour]:
    """Return the nearest labelled block before each block, or after it if ``step`` is -1."""
    neighbours = []
    nearest = _Neighbour(False, None, -1)
    for index in range(len(blocks))[::step]:
        if nearest.element:
            shared_depth = blocks[max(index, index - step)].shared_depth
            nearest = _Neighbour(
                nearest.label, nearest.element, min(nearest.shared_depth, shared_depth)
            )
        neighbours.append(nearest)
        if labels[index] is not None:
            nearest = _Neighbour(
                labels[index], blocks[index].element, blocks[index].element.depth
            )
    return neighbours[::step]


def _infer_label_from_neighbours(
    element: Element, before: _Neighbour, after: _Neighbour
) -> bool:
    if element.region == "article":
        return element.tag == "p" or any(
            neighbour.label or not neighbour.element for neighbour in (before, after)
        )
    if before.label == after.label:
        return before.label
    # When the neighbours disagree, use the label of the one that is closer in the DOM tree.
    content, boilerplate = (before, after) if before.label else (after, before)
    if element.tag == content.element.tag and element.parent is content.element.parent:
        return True
    if element.tag in HEADING_TAGS and content is after:
        return content.shared_depth >= boilerplate.shared_depth
    return content.shared_depth > (
        boilerplate.shared_depth if boilerplate.element else content.element.depth - 1
    )


def _find_isolated_blocks(
    blocks: Sequence[TextBlock], labels: Sequence[bool | None]
) -> Iterator[int]:
    """Return the indices of minor content blocks, such as notices, outside the element holding most of the text."""
    content_elements = {
        index: blocks[index].element for index, label in enumerate(labels) if label
    }
    chars_by_path = Counter()
    for index, element in content_elements.items():
        chars_by_path[element.path] += len(blocks[index].text)
    ((main_path, max_chars),) = chars_by_path.most_common(1)
    main_indices = [
        index
        for index, element in content_elements.items()
        if element.path == main_path
    ]
    first, last = main_indices[0], main_indices[-1]
    depth = min(
        [
            content_elements[first].depth - 1,
            *[block.shared_depth for block in blocks[first + 1 : last + 1]],
        ]
    )
    while first > 0 and blocks[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    return (
        i
        for i, element in content_elements.items()
        if not first <= i <= last and 2 * chars_by_path[element.path] <= max_chars
    )


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules. Labels are True for main text, False for boilerplate and None if undecided."""

    max_link_density: float = 0.5
    min_length: int = 140
    min_stop_word_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def stop_word_density(self, text: str) -> float:
        words = text.lower().split(" ")
        return sum(word.strip(_PUNCTUATION) in self.stop_words for word in words) / len(
            words
        )

    def first_pass(self, block: TextBlock) -> bool | None:
        if block.element.furniture or block.link_density > self.max_link_density:
            return False
        if len(block.text) < self.min_length:
            return None
        return self.stop_word_density(block.text) >= self.min_stop_word_density or None

    def second_pass(
        self, blocks: Sequence[TextBlock], labels: Sequence[bool | None]
    ) -> list[bool]:
        neighbour_pairs = zip(
            *[_find_labelled_neighbours(blocks, labels, step) for step in (1, -1)]
        )
        return [
            (
                _infer_label_from_neighbours(block.element, *neighbours)
                if label is None
                else label
            )
            for block, label, neighbours in zip(blocks, labels, neighbour_pairs)
        ]

    def main_text(self, html: str) -> str:
        """Return the page's main text blocks, joined by single spaces."""
        blocks = parse_blocks(html)
        labels = [self.first_pass(block) for block in blocks]
        candidates = [index for index, label in enumerate(labels) if label is not False]
        if not candidates:
            return ""
        # Fall back to the longest block for short pages and languages with no known stop words.
        best_index = max(
            candidates,
            key=lambda i: (
                bool(blocks[i].element.region),
                bool(labels[i]),
                len(blocks[i].text),
            ),
        )
        labels[best_index] = True
        if blocks[best_index].element.region != "article":
            for index in _find_isolated_blocks(blocks, labels):
                labels[index] = True if index == best_index else None
        if region := blocks[best_index].element.region:
            region_indices = [
                i
                for i, block in enumerate(blocks)
                if block.element.region in (region, "article")
            ]
            blocks, labels = [blocks[i] for i in region_indices], [
                labels[i] for i in region_indices
            ]
        return " ".join(
            block.text
            for block, label in zip(blocks, self.second_pass(blocks, labels))
            if label
        )


def extract_main_text(
    pages: DataFrame, html: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty text. Malformed markup is accepted, and pages are
    never truncated. Rows are processed independently, and existing columns with those two names are overwritten.
    """

    def extract_batch(texts: Texts) -> list[list]:
        main_texts = [rules.main_text(page) for page in texts.to_strings().to_pylist()]
        return [main_texts, [len(text) for text in main_texts]]

    return with_text_columns(
        pages, extract_batch, "text string, n_chars long", text=html
    )
