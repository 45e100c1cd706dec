"""Find repeats in integer sequences using suffix and longest common prefix (LCP) arrays.

Multiple sequences can be concatenated and processed together. They must not share any symbols, and
each must end in a unique sentinel so that comparisons never cross a sequence boundary.
"""

import numpy as np

from postloom.llm.batches import run_start_mask

_COMPARISONS_PER_BATCH = 1 << 21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix, in lexicographic order.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied (Larsson and
    Sadakane, 2007). Typical prose has almost no ties left after two passes.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    rank = np.empty(size, np.int64)
    slots = np.arange(size)
    keys = symbols[order]
    prefix_length = 1
    while len(slots):
        is_group_start = run_start_mask(keys)
        rank[order[slots]] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        slots = slots[~(is_group_start & np.roll(is_group_start, -1))]
        tied = order[slots]
        keys = rank[tied] * size + rank[tied + prefix_length]
        by_key = np.argsort(keys)
        order[slots], keys, prefix_length = (
            tied[by_key],
            keys[by_key],
            2 * prefix_length,
        )
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in the suffix array.

    If both are preceded by the same symbol, their LCP is one less than that of the pair one
    position earlier, so only the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini
    and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    prev_symbols = np.roll(symbols, 1)
    irreducible = np.flatnonzero(
        (symbols == symbols[predecessor]) & (prev_symbols != prev_symbols[predecessor])
    )
    ends = positions.copy()
    ends[irreducible] += _match_lengths(symbols, irreducible, predecessor[irreducible])
    return (np.maximum.accumulate(ends) - positions)[order]


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of every repeated span not contained in a longer repeated span.

    The longest repeat starting at a suffix is the depth of its innermost LCP interval, which is the
    larger of its two adjacent LCP values. It cannot be extended to the left if it ends after the
    previous repeat. Starts and ends are both in ascending order.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    ends = np.arange(len(symbols)) + repeat_lengths
    starts = np.flatnonzero((repeat_lengths > 0) & run_start_mask(ends))
    return starts, ends[starts]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 1
    while len(active):
        width = max(1, min(2 * width, _COMPARISONS_PER_BATCH // len(active)))
        offsets = lengths[active, None] + np.arange(width)
        left_symbols = symbols.take(left[active, None] + offsets, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
    return lengths
