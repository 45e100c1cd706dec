"""Partition-based signatures for a Jaccard similarity join (Deng et al., 2015).

Sets are grouped into bands by size, and each band hashes tokens into its own number of segments.
Two similar sets differ in at most d tokens. If each segment gets a budget of 0, 1 or 2, summing to
d + 1, then by the pigeonhole principle some segment differs in fewer tokens than its budget. In
that segment the two subsets are equal, or differ by a single deleted token.

A pair is found in the band of its smaller set. Each set is therefore indexed in its own band, and
also probes the band below if it could have a match there. These probe-only entries are flagged
``guest`` and are not indexed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from postloom.llm.batches import (
    list_array,
    run_offsets,
    run_indices,
    concat_ranges,
    iter_batch_slices,
)
from postloom.llm.shingles import ShingleSets
from postloom.llm.words import splitmix64_mix

SIGNATURE_SCHEMA = (
    "key long, doc_id long, size int, guest boolean, segment int, deleted boolean"
)
PROBE_SCHEMA = "doc_id long, home long, lists array<long>"

Sizes = TypeVar("Sizes", np.ndarray, Column)

_BAND_GROWTH = 1.5
# Use more segments than the pigeonhole principle requires, so allocation can pick the cheapest.
_SEGMENT_HEADROOM_FACTOR = 1.1


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def allows(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        return 100 * intersection_size >= self.percent * union_size

    def rules_out(self, n_differences: Sizes, smaller_size: Sizes) -> Sizes:
        """Check if a pair differs in too many tokens to match, whatever the larger set's size."""
        return n_differences * self.percent > (100 - self.percent) * smaller_size

    def band_tops(self) -> list[int]:
        """Return each band's maximum set size. Similar sets are at most one band apart."""
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(_BAND_GROWTH, 100 / self.percent)) + 1
            )
        return upper_bounds

    def n_segments(self, max_size: np.ndarray) -> np.ndarray:
        return (
            _SEGMENT_HEADROOM_FACTOR * max_size * (100 - self.percent) / self.percent
        ).astype(np.int64) + 2


def signatures(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, with_deletions: bool
) -> Iterator[pa.RecordBatch]:
    """Yield segment signatures, and optionally one-token deletions, for ``doc_id, text`` rows.

    A key is the sum of a segment hash and its token hashes, so deleting a token is a subtraction.
    """
    upper_bounds = np.array(similarity.band_tops())
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        sets = ShingleSets.hashed(rows["text"], similarity.shingle_words)
        own_band = np.searchsorted(upper_bounds, sets.sizes)
        indexed_rows = np.flatnonzero(sets.sizes)
        probe_only_rows = indexed_rows[
            similarity.allows(upper_bounds[own_band - 1], sets.sizes)[indexed_rows]
        ]
        row_indices = np.concatenate([indexed_rows, probe_only_rows])
        is_probe_only = np.arange(len(row_indices)) >= len(indexed_rows)
        band = own_band[row_indices] - is_probe_only
        n_segments = similarity.n_segments(upper_bounds[band])

        entry = run_indices(n_segments)
        segment = concat_ranges(np.zeros_like(row_indices), n_segments)
        tokens = splitmix64_mix(sets.of_texts(row_indices))
        token_entry = run_indices(sets.sizes[row_indices])
        token_segment = (tokens >> 33).astype(np.int64) * n_segments[token_entry] >> 31
        flat_segment = run_offsets(n_segments)[token_entry] + token_segment
        token_hashes = splitmix64_mix(tokens)
        keys = splitmix64_mix(band[entry] << 40 | segment)
        np.add.at(keys, flat_segment, token_hashes)

        variants = [(False, keys, entry, segment)]
        if with_deletions:
            variants.append(
                (True, keys[flat_segment] - token_hashes, token_entry, token_segment)
            )
        for is_deletion, key, entry_indices, segment_indices in variants:
            yield pa.record_batch(
                {
                    "key": key.view(np.int64),
                    "doc_id": rows["doc_id"].to_numpy()[row_indices][entry_indices],
                    "size": sets.sizes[row_indices].astype(np.int32)[entry_indices],
                    "guest": is_probe_only[entry_indices],
                    "segment": segment_indices.astype(np.int32),
                    "deleted": np.full(len(key), is_deletion),
                }
            )


def allocate(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Select the cheapest posting lists that cover all of a set's matches of equal or smaller size.

    Each input row holds the ``shared`` signatures of one set in one band. A signature carries the
    number of indexed sets that have its key as a subset and as a deletion, and the minimum hash of
    their ids (``least``). Subset posting lists are identified by the key, deletion lists by its
    bitwise complement. Sets with nothing to probe are dropped. Sets that probe mostly the same
    documents get the same locality key, ``home``.
    """
    upper_bounds = np.array(similarity.band_tops())
    for batch in batches:
        fields = [
            f.to_numpy(zero_copy_only=False)
            for f in batch["shared"].flatten().flatten()
        ]
        key, segment, is_deletion, n_subsets, n_deletions, min_hash = fields
        entry = run_indices(batch["shared"].value_lengths().to_numpy())
        size = batch["size"].to_numpy().astype(np.int64)
        is_probe_only = batch["guest"].to_numpy(zero_copy_only=False)
        max_size = upper_bounds[np.searchsorted(upper_bounds, size) - is_probe_only]
        n_segments = similarity.n_segments(max_size)
        percent = similarity.percent
        max_distance = (
            (100 - percent) * (size + np.minimum(size, max_size)) // (100 + percent)
        )

        # The first budget unit probes equal subsets, the second those that differ by one token.
        flat_segment = run_offsets(n_segments)[entry] + segment
        n_exact = np.where(is_deletion, 0, n_subsets - ~is_probe_only[entry])
        n_near = np.where(is_deletion, n_subsets, n_deletions)
        costs = [
            np.bincount(flat_segment, lengths, n_segments.sum())
            for lengths in (n_exact, n_near)
        ]
        budget = _allocate_segment_budgets(*costs, n_segments, max_distance + 1)[
            flat_segment
        ]

        probe_mask = (
            np.column_stack([n_exact * (budget >= 1), n_near * (budget == 2)]) > 0
        )
        list_keys = np.column_stack([key, np.where(is_deletion, key, ~key)])[probe_mask]
        signature_indices = np.nonzero(probe_mask)[0]
        probe_rows, starts, n_lists = np.unique(
            entry[signature_indices], return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(probe_rows),
                "home": np.minimum.reduceat(min_hash[signature_indices], starts),
                "lists": list_array(n_lists, list_keys),
            }
        )


def _allocate_segment_budgets(
    first_cost: np.ndarray,
    second_cost: np.ndarray,
    n_segments: np.ndarray,
    total_budget: np.ndarray,
) -> np.ndarray:
    """Allocate each set's budget greedily by cost. A segment's second unit requires its first."""
    costs = np.column_stack([first_cost, np.maximum(first_cost, second_cost)]).ravel()
    by_cost = np.lexsort((costs, run_indices(2 * n_segments)))
    selected_units = by_cost[
        concat_ranges(run_offsets(2 * n_segments)[:-1], total_budget)
    ]
    return np.bincount(selected_units // 2, minlength=len(first_cost))
