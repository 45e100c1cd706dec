"""Main text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently. Long blocks with enough stop words are content;
link-heavy blocks and long blocks with few stop words are boilerplate. The second pass labels the
remaining blocks from their nearest classified neighbours. Blocks that the markup places outside the
article are excluded; see :mod:`postloom.llm.page_layout`.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from postloom.llm import page_layout
from postloom.llm.batches import (
    sliced_udf,
    struct_array,
    encode_utf8,
    with_struct_fields,
)
from postloom.llm.html_blocks import HEADINGS, Block, parse_page

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all also an and are as at be been but by can for from had has have he her his i if in
    is it its more not of on or our she so than that the their there they this to was we were what
    when which who will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist
    mit nach nicht noch oder sich sie sind um und von war wie wir wird zu
    au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas plus pour
    que qui sa se son sont sur un une vous à
    al como con del el esta las lo los más no o para pero por su sus una y
    """.split())

_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. A block is long if it has at least ``long_chars`` code points."""

    long_chars: int = 140
    min_stop_word_share: float = 0.1
    max_link_share: float = 0.5
    stop_words: Collection[str] = STOP_WORDS

    def is_prose(self, text: str) -> bool:
        words = _WORD_PATTERN.findall(text.lower())
        n_stop_words = sum(map(self.stop_words.__contains__, words))
        return n_stop_words >= self.min_stop_word_share * max(len(words), 1)


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all of each page's content blocks, in page order, one per line.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis. Pages are processed independently, so duplicate rows get the same result and
    no shuffle is required. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.StructArray:
        texts = [
            main_text(html.decode("utf-8-sig"), rules) for html in batch.to_pylist()
        ]
        return struct_array(text=pa.array(texts, pa.string()))

    return with_struct_fields(
        pages, sliced_udf(extract_batch, "text string")(encode_utf8(html_col))
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page; see :func:`extract_main_text`."""
    page = parse_page(html)
    blocks = page.blocks
    eligible = page_layout.exclude_comment_sections(
        page, page_layout.non_boilerplate_mask(page)
    )
    low_link_mask = [
        ok and block.link_share <= rules.max_link_share
        for block, ok in zip(blocks, eligible)
    ]
    title = page_layout.find_title(page, eligible)
    if article := page_layout.find_article(page, low_link_mask, title):
        eligible = [ok and i in article for i, ok in enumerate(eligible)]

    labels = _classify_blocks(blocks, eligible, rules, within_article=bool(article))
    for i in page_layout.find_replies(page, article, low_link_mask) if article else ():
        labels[i] = False
    content_mask = _propagate_labels(
        blocks, labels, eligible, within_article=bool(article)
    )
    if article and page_layout.is_title_of(article, title):
        content_mask[title] = True
    return "\n".join(block.text for block, keep in zip(blocks, content_mask) if keep)


def _classify_blocks(
    blocks: list[Block], eligible: list[bool], rules: BlockRules, within_article: bool
) -> list[bool | None]:
    """First pass: label blocks content (``True``), boilerplate (``False``) or unknown (``None``)."""

    def classify(block: Block) -> bool | None:
        if block.link_share > rules.max_link_share:
            return False
        if len(block.text) < length_threshold:
            return None
        if rules.is_prose(block.text):
            return True
        # Tables, code and other languages lack stop words, so don't reject them inside the article.
        return (block.tag == "p" or None) if within_article else False

    # If the page has only short blocks, lower the threshold so that the longest counts as long.
    texts = (
        b.text
        for b in compress(blocks, eligible)
        if b.link_share <= rules.max_link_share
    )
    length_threshold = min(rules.long_chars, max(map(len, texts), default=0))
    return [classify(block) if ok else None for block, ok in zip(blocks, eligible)]


class _Neighbour(NamedTuple):
    """A classified block and the depth of its lowest common ancestor with the current block."""

    good: bool
    tag: str | None
    closeness: int


def _propagate_labels(
    blocks: list[Block],
    labels: list[bool | None],
    eligible: list[bool],
    within_article: bool,
) -> list[bool]:
    """Second pass: label the remaining blocks from their nearest classified neighbours.

    An article boundary counts as a content neighbour, and a page boundary as boilerplate.
    """
    ancestor_depths = [block.joint for block in blocks[1:]]
    indices = [i for i, ok in enumerate(eligible) if ok]
    span_depths = (
        ancestor_depths[indices[0] : indices[-1]]
        if within_article and indices
        else ancestor_depths
    )
    boundary = _Neighbour(within_article, None, min(span_depths, default=0))

    def iter_neighbours(order: range, depths: list[int]) -> Iterable[_Neighbour]:
        neighbour = boundary
        for i, depth in zip(order, [*depths, 0]):
            yield neighbour
            if labels[i] is not None:
                neighbour = _Neighbour(labels[i], blocks[i].tag, depth)
            elif neighbour is not boundary and depth < neighbour.closeness:
                neighbour = neighbour._replace(closeness=depth)

    page_order = range(len(blocks))
    preceding = iter_neighbours(page_order, ancestor_depths)
    following = list(iter_neighbours(page_order[::-1], ancestor_depths[::-1]))[::-1]
    return [
        ok
        and (
            _label_from_neighbours(block, before, after, within_article)
            if label is None
            else label
        )
        for block, label, ok, before, after in zip(
            blocks, labels, eligible, preceding, following
        )
    ]


def _label_from_neighbours(
    block: Block, before: _Neighbour, after: _Neighbour, within_article: bool
) -> bool:
    if before.good == after.good:
        return before.good
    if before.closeness != after.closeness:
        return max(before, after, key=lambda neighbour: neighbour.closeness).good
    if block.tag in HEADINGS:
        return after.good
    return within_article or block.tag == (before if before.good else after).tag
