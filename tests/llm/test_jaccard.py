import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm import jaccard
from postloom.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from postloom.llm.segments import Similarity, _allocate_segment_budgets, signatures
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string"


def build_shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list, similarity: Similarity
) -> list[tuple[int, int]]:
    shingle_sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    return [
        (j, i)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= similarity.percent * (len(a) + len(b) - overlap)
    ]


def brute_force_duplicate_groups(
    texts: list, similarity: Similarity
) -> list[tuple[int, int, int]]:
    group_ids = list(range(len(texts)))
    for pair in brute_force_similar_pairs(texts, similarity):
        min_id, max_id = sorted(group_ids[doc_id] for doc_id in pair)
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    return [
        (n, len(build_shingles(t, similarity.shingle_words)), group_ids[n])
        for n, t in enumerate(texts)
    ]


def generate_near_duplicates(seed: int) -> list:
    """Generate short texts of varied length, with edited copies above and below any threshold."""
    rng = random.Random(seed)
    shared_prefix = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "école ÉCOLE İi 😀 😀 😀 漢字 漢字",
    ]
    for length in [*range(1, 40), 60, 90, 140, 200, 320]:
        text = generate_prose(rng, length)
        texts += [
            text,
            *(
                apply_random_edits(rng, text, rng.randrange(2 + length // 40))
                for _ in "abc"
            ),
        ]
        texts += [
            f"{text} {generate_prose(rng, n)}"
            for n in (1, 1 + length // 6, 2 + length // 5)
        ]
        texts.append(f"{shared_prefix} {text}")
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(1, 50), Similarity(2, 100)]
)
def test_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.percent)
    docs_df = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    members_df, pairs_df = find_similar_pairs(docs_df, similarity, tile_bytes=30_000)
    representatives = [
        texts.index(text) if split_words(text) else n for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    expected = [
        (a, b)
        for a, b in brute_force_similar_pairs(texts, similarity)
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_groups_match_brute_force_with_large_near_duplicate_cluster(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard, "_MOST_IDS_TO_BROADCAST", 0)
    rng = random.Random(1)
    similarity = Similarity(4, 85)
    original = generate_prose(rng, 150)
    long_text = generate_prose(rng, 30_000)
    chain_words = generate_prose(rng, 200).split()
    texts = [
        *generate_near_duplicates(1),
        *(apply_random_edits(rng, original, rng.randrange(7)) for _ in range(220)),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)]
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    rng.shuffle(texts)
    docs_df = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    groups_df = find_near_duplicate_groups(docs_df, similarity, tile_bytes=20_000)
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(
        texts, similarity
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    at_threshold = [" ".join(map(str, range(length))) for length in (24, 20)]
    rows = [
        (5, at_threshold[0]),
        (3, at_threshold[1]),
        (3, at_threshold[1]),
        (7, "b"),
        (7, "a"),
    ]
    rows += [(8, "A"), (1, None), (2, None), (None, "a")]
    docs_df = make_df(
        spark,
        [(*row, "x", 0) for row in rows],
        f"{DOCS_SCHEMA}, row string, component_id int",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, None), (2, None), (3, at_threshold[1]), (7, "a"), (None, "a")]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (*row, "x", 0) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_deletion_key_matches_key_of_smaller_subset():
    compute_signatures = partial(
        signatures, similarity=Similarity(1, 80), with_deletions=True
    )

    def compute_keys(n_words: int) -> list[set]:
        text = " ".join(map(str, range(n_words))).encode()
        batches = compute_signatures([pa.record_batch({"doc_id": [1], "text": [text]})])
        return [set(batch["key"].to_pylist()) for batch in batches]

    (subset_keys, _), (larger_subset_keys, deletion_keys) = compute_keys(
        100
    ), compute_keys(101)
    assert subset_keys != larger_subset_keys
    assert subset_keys - larger_subset_keys <= deletion_keys


def test_budget_allocation_prefers_two_cheap_units_over_long_posting_list():
    first_unit_costs = np.array([0, 900, 1, 5, 7])
    second_unit_costs = np.array([0, 0, 50, 0, 0])
    budgets = _allocate_segment_budgets(
        first_unit_costs, second_unit_costs, np.array([3, 2]), np.array([3, 1])
    )
    assert budgets.tolist() == [2, 0, 1, 1, 0]
