"""Exact verification of one tile: a block of probe documents against a block of candidates.

A tile has columns ``doc_id, probes, lists, text``. Shingles are compared by their words rather
than their hashes, and candidate pairs are generated and verified within the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from postloom.llm.batches import run_offsets, run_indices, concat_ranges, reduce_runs
from postloom.llm.segments import Similarity
from postloom.llm.shingles import ShingleSets

LINK_SCHEMA = "source long, target long"


def verify_candidate_pairs(
    tile: pa.Table, similarity: Similarity, spanning: bool
) -> pa.Table:
    """Return the tile's similar pairs, with the smaller id as ``target``.

    With ``spanning``, pairs that are already connected are skipped, and the result instead links
    each document to the smallest id in its connected component.
    """
    ids, nodes = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)
    shingles = ShingleSets.numbered(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = shingles.sizes
    offsets = run_offsets(shingles.sizes)
    sort_key = sizes * len(ids) + nodes
    in_probe = np.zeros(shingles.tokens.max(initial=0) + 1, bool)
    components = np.arange(len(ids))
    pairs = [np.empty((0, 2), np.int64)]

    for row, candidates in _iter_candidates(tile, np.argsort(-sort_key)):
        candidates = candidates[
            (sort_key[candidates] < sort_key[row])
            & similarity.allows(sizes[candidates], sizes[row])
        ]
        candidates = candidates[components[nodes[candidates]] != components[nodes[row]]]
        if not len(candidates):
            continue
        probe_tokens = shingles.tokens[offsets[row] : offsets[row + 1]]
        in_probe[probe_tokens] = True
        overlap = reduce_runs(
            in_probe[shingles.of_texts(candidates)], sizes[candidates]
        )
        in_probe[probe_tokens] = False
        matches = nodes[
            candidates[
                similarity.allows(overlap, sizes[row] + sizes[candidates] - overlap)
            ]
        ]
        if spanning:
            to_merge = components[np.append(matches, nodes[row])]
            components[np.isin(components, to_merge)] = to_merge.min()
        else:
            pairs.append(
                np.sort(np.column_stack([matches, np.full_like(matches, nodes[row])]))
            )

    non_roots = np.flatnonzero(components != np.arange(len(ids)))
    target, source = ids[
        np.concatenate([*pairs, np.column_stack([components[non_roots], non_roots])])
    ].T
    return pa.table({"source": source, "target": target})


def _iter_candidates(
    tile: pa.Table, order: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row's index with the indices of the rows in its posting lists."""
    is_probe = tile["probes"].to_numpy()
    lists = tile["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    n_lists = lists.value_lengths().to_numpy()
    row_indices = run_indices(n_lists)
    offsets = run_offsets(n_lists)
    postings = np.flatnonzero(~is_probe[row_indices])
    postings = postings[np.argsort(list_ids[postings])]
    sorted_ids = list_ids[postings]
    member_rows = row_indices[postings]
    for row in order[is_probe[order]].tolist():
        probed_ids = list_ids[offsets[row] : offsets[row + 1]]
        starts = np.searchsorted(sorted_ids, probed_ids)
        candidates = member_rows[
            concat_ranges(
                starts, np.searchsorted(sorted_ids, probed_ids, "right") - starts
            )
        ]
        yield row, np.flatnonzero(np.bincount(candidates))
