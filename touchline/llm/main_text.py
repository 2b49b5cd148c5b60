"""Main text extraction from web pages using two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently: long blocks with a high stop-word density are content, blocks
with a high link density are boilerplate, and the rest are undecided. The second pass resolves undecided blocks from
their nearest classified neighbours. Blocks marked up as menus, adverts, comments and so on are filtered out first.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.expressions import text_or_empty
from touchline.llm.html_blocks import HEADING_TAGS, Block, parse_page
from touchline.llm.html_layout import analyse_layout

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    she so that the their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch
    sich sie sind und von war wie wir zu
    au aux avec ce dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa se son
    sont sur un une vous à
    al como con del el ella esta ha las lo los más no para pero por su sus una y
    """.split())

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
AMBIGUOUS = "ambiguous"


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules. Lengths are in characters; densities are fractions of words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5

    def extract(self, html: str) -> str:
        """Return the page's content blocks, joined by newlines."""
        blocks, elements = parse_page(html)
        layout = analyse_layout(blocks, elements)
        labels = {i: self.classify(blocks[i]) for i in layout.candidates}
        if GOOD not in labels.values():
            self._promote_longest(blocks, labels)
        before = _nearest_classified_blocks(labels, labels)
        after = _nearest_classified_blocks(labels, reversed(labels))

        def is_good_in_context(i: int) -> bool:
            block = blocks[i]
            neighbours = (before[i], after[i])
            if i in layout.declared:
                # Inside explicit article markup, drop only short blocks between two BAD neighbours.
                return len(block.text) >= self.short_length or any(
                    labels.get(j) != BAD for j in neighbours
                )
            good_idxs = [j for j in neighbours if labels.get(j) == GOOD]
            if len(good_idxs) != 1 or labels[i] == NEAR_GOOD:
                return bool(good_idxs)
            return (
                block.element.tag in HEADING_TAGS and good_idxs[0] > i
            ) or _share_container(blocks, good_idxs[0], i)

        content_idxs = (
            i
            for i, label in labels.items()
            if label == GOOD or (label != BAD and is_good_in_context(i))
        )
        return "\n".join(blocks[i].text for i in content_idxs)

    def classify(self, block: Block) -> str:
        """Return a block's first-pass label, based on link density, length and stop-word density."""
        if block.link_density > self.max_link_density and block.element.tag != "h1":
            return BAD
        if len(block.text) < self.short_length:
            return AMBIGUOUS
        words = block.text.lower().split(" ")
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            NEAR_GOOD
            if stop_density >= self.low_stop_density and "©" not in block.text
            else AMBIGUOUS
        )

    def _promote_longest(self, blocks: list[Block], labels: dict[int, str]) -> None:
        """Label the longest candidate GOOD, as a fallback for short articles or languages with no stop-word list."""
        has_title = any(blocks[i].element.tag == "h1" for i in labels)
        candidates = [
            i
            for i, label in labels.items()
            if label == NEAR_GOOD
            or (label != BAD and (has_title or len(blocks[i].text) >= self.long_length))
        ]
        if candidates:
            labels[max(candidates, key=lambda i: len(blocks[i].text))] = GOOD


def _nearest_classified_blocks(
    labels: dict[int, str], scan_order: Iterable[int]
) -> dict[int, int | None]:
    nearest, last_classified = {}, None
    for i in scan_order:
        nearest[i] = last_classified
        if labels[i] in (GOOD, BAD):
            last_classified = i
    return nearest


def _share_container(blocks: list[Block], good_idx: int, other_idx: int) -> bool:
    """Check whether a block is in a GOOD block's container, or is a same-tag sibling if there is no container."""
    element = blocks[good_idx].element
    container = element if element.end - element.first > 1 else element.parent
    if container.tag in ("html", "body"):
        return (
            blocks[other_idx].element.tag == element.tag
            and blocks[other_idx].element.parent is element.parent
        )
    return container.first <= other_idx < container.end


def with_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's main content, one block per line, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to a single space. Pages that are
    null, empty or have no main content produce an empty string.
    """

    @arrow_udf("string")
    def extract_main_text(batch: pa.Array) -> pa.Array:
        return pa.array(
            (rules.extract(html.as_py()) for html in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn("text", extract_main_text(text_or_empty(html_col)))
