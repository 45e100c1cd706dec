"""Use a page's markup to identify boilerplate blocks and locate the article.

Adverts, notices and comments are prose, so text-based heuristics cannot distinguish them from the
article. They are identified by their position in the DOM instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate

from postloom.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADINGS,
    MAIN,
    Block,
    Page,
    Region,
)

NO_TITLE = -1

# A title may precede its article by this many blocks, to allow for a byline or a date.
_MAX_TITLE_DISTANCE = 4
_MIN_BODY_PARAGRAPHS = 3
_MAX_REPLY_BLOCKS = 4
# Before this much text, a heading like "3 comments" is a counter, not the comment section itself.
_CHARS_BEFORE_COMMENTS = 200
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""(\d+\ )? (reader\ |user\ )?
        (comments?|replies|responses|kommentare|commentaires|comentarios) (\ \(\d+\))? :?
        | leave\ a\ (comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)


def non_boilerplate_mask(page: Page) -> list[bool]:
    """Flag blocks outside menus, headers, footers, sidebars, notices, ads, forms and comments."""
    h1_counts = _PrefixSums(block.tag == "h1" for block in page.blocks)
    title_counts = _PrefixSums(
        block.tag == "h1" and _matches_page_title(block, page) for block in page.blocks
    )
    text_lengths = _PrefixSums(
        len(block.text) * (1 - block.link_share) for block in page.blocks
    )
    content_regions = [
        region for region in page.regions if region.kind in (ARTICLE, MAIN)
    ]
    main_region = max(
        (
            region
            for region in content_regions
            if region.kind == MAIN or h1_counts.of(region.blocks)
        ),
        key=lambda region: text_lengths.of(region.blocks),
        default=None,
    )

    def wraps_main_content(region: Region) -> bool:
        """Check if the element wraps the main content, as layout or unclosed elements can."""
        if main_region:
            return (
                region.depth < main_region.depth
                and main_region.blocks.start in region.blocks
            )
        has_most_text = text_lengths.of(region.blocks) > 0.7 * text_lengths.of(
            range(len(page.blocks))
        )
        return (
            region.kind == FURNITURE
            and (h1_counts if has_most_text else title_counts).of(region.blocks) > 0
        )

    def count_enclosing(*kinds: str) -> list[int]:
        deltas = [0] * (len(page.blocks) + 1)
        for region in page.regions:
            if region.kind in kinds and (
                region.kind in (ARTICLE, MAIN) or not wraps_main_content(region)
            ):
                deltas[region.blocks.start] += 1
                deltas[region.blocks.stop] -= 1
        return list(accumulate(deltas))

    coverage = zip(
        page.blocks,
        count_enclosing(FURNITURE),
        count_enclosing(HEADER),
        count_enclosing(ARTICLE, MAIN),
    )
    return [
        not in_boilerplate
        and (not in_header or (in_content > 0 and block.tag in HEADINGS))
        for block, in_boilerplate, in_header, in_content in coverage
    ]


def exclude_comment_sections(page: Page, eligible: list[bool]) -> list[bool]:
    """Return the ``eligible`` mask with blocks under a heading such as "Comments" excluded.

    A comment section ends with its enclosing element, or at a heading of the same or higher rank.
    """
    mask = []
    section_tag = None
    section_depth = None
    n_chars = 0
    for block, is_eligible in zip(page.blocks, eligible):
        if section_tag:
            section_depth = block.joint if section_depth is None else section_depth
            if block.joint < section_depth or (
                block.tag in HEADINGS and block.tag <= section_tag
            ):
                section_tag = None
        can_start_section = (
            is_eligible
            and not section_tag
            and n_chars >= _CHARS_BEFORE_COMMENTS
            and block.tag != "h1"
        )
        if (
            can_start_section
            and block.tag in HEADINGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            section_tag, section_depth = block.tag, None
        mask.append(is_eligible and not section_tag)
        n_chars = 0 if block.tag == "h1" else n_chars + mask[-1] * len(block.text)
    return mask


def find_title(page: Page, eligible: list[bool]) -> int:
    """Return the index of the longest heading matching the page title, else the longest ``h1``."""
    candidates = [
        (matches_title, len(block.text), -index)
        for index, block in enumerate(page.blocks)
        if eligible[index] and block.tag in HEADINGS
        if (matches_title := _matches_page_title(block, page)) or block.tag == "h1"
    ]
    return -max(candidates)[2] if candidates else NO_TITLE


def find_article(page: Page, text_mask: list[bool], title_index: int) -> range | None:
    """Return the article's block range given a plain-text mask, or ``None`` if none qualifies."""
    text_lengths = _PrefixSums(
        len(block.text) * is_text for block, is_text in zip(page.blocks, text_mask)
    )
    all_blocks = range(len(page.blocks))

    def score_candidate(blocks: range) -> tuple[bool, bool, float]:
        return (
            title_index in blocks,
            is_title_of(blocks, title_index),
            text_lengths.of(blocks),
        )

    for kind in (ARTICLE, MAIN):
        candidates = [region.blocks for region in page.regions if region.kind == kind]
        best = max(
            filter(text_lengths.of, candidates), key=score_candidate, default=None
        )
        if best and (
            is_title_of(best, title_index)
            or 3 * text_lengths.of(best) >= text_lengths.of(all_blocks)
        ):
            return (
                best
                if kind == ARTICLE
                else _find_unmarked_article(
                    page, best, text_mask, text_lengths, title_index
                )
                or best
            )
    return _find_unmarked_article(
        page, all_blocks, text_mask, text_lengths, title_index
    )


def find_replies(page: Page, article: range, text_mask: list[bool]) -> list[int]:
    """Return the block indices of reader replies.

    A reply is a small element after the article's first paragraph that starts with an author link.
    """
    paragraph_indices = (
        i for i in article if text_mask[i] and page.blocks[i].tag not in HEADINGS
    )
    search_range = range(next(paragraph_indices, article.stop) + 1, article.stop)

    def is_reply(blocks: range) -> bool:
        first = page.blocks[blocks.start]
        has_author_link = first.link_share >= 1 and first.tag not in (
            *HEADINGS,
            "li",
            "td",
            "th",
        )
        return (
            has_author_link
            and blocks.start in search_range
            and len(blocks) <= _MAX_REPLY_BLOCKS
        )

    return [
        i for region in page.regions if is_reply(region.blocks) for i in region.blocks
    ]


def is_title_of(article: range, title_index: int) -> bool:
    return (
        title_index != NO_TITLE
        and article.start - _MAX_TITLE_DISTANCE <= title_index < article.stop
    )


def _matches_page_title(heading: Block, page: Page) -> bool:
    return 3 * len(heading.text) >= len(page.title) and heading.text in page.title


def _find_unmarked_article(
    page: Page,
    scope: range,
    text_mask: list[bool],
    text_lengths: _PrefixSums,
    title_index: int,
) -> range | None:
    """Find the element with the title and first paragraph, or the one with most paragraph text."""

    def paragraph_lengths(region: Region) -> list[int]:
        text_blocks = (
            page.blocks[index] for index in region.own_blocks if text_mask[index]
        )
        return [len(block.text) for block in text_blocks if block.tag not in HEADINGS]

    regions = [
        r
        for r in page.regions
        if r.blocks.start in scope and r.blocks.stop <= scope.stop
    ]
    body = max(regions, key=lambda region: sum(paragraph_lengths(region)), default=None)
    if body is None:
        return None
    after_title = range(title_index + 1, scope.stop) if title_index in scope else ()
    first_paragraph = next((index for index in after_title if text_mask[index]), -1)
    # Regions are listed in closing order, so the first match is the innermost.
    title_range = next(
        (
            r.blocks
            for r in regions
            if first_paragraph in r.blocks and title_index in r.blocks
        ),
        scope,
    )
    if title_range == scope:
        is_dominant = body.blocks != scope and 3 * text_lengths.of(
            body.blocks
        ) >= text_lengths.of(scope)
        return body.blocks if is_dominant else None
    if (
        body.blocks.start in title_range
        or len(paragraph_lengths(body)) < _MIN_BODY_PARAGRAPHS
    ):
        return title_range
    is_continuation = (
        title_range.start in body.blocks
        or 0 <= body.blocks.start - title_range.stop < _MAX_TITLE_DISTANCE
    )
    article = range(
        title_range.start if is_continuation else body.blocks.start, body.blocks.stop
    )
    return None if body.blocks == scope else article


class _PrefixSums:
    """Prefix sums of a per-block value, for summing over block ranges."""

    def __init__(self, values: Iterable[float]):
        self._running = [0, *accumulate(values)]

    def of(self, blocks: range) -> float:
        return self._running[blocks.stop] - self._running[blocks.start]
