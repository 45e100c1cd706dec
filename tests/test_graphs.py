import itertools
import random
from collections import Counter

import numpy as np
import pytest

from postloom.graphs.components import connected_components
from postloom.graphs.mentions import author_communities, author_rank, mention_links
from postloom.graphs.pagerank import pagerank
from tests.builders import make_df, post, posts, collect_sorted_rows

EDGES_SCHEMA = "source string, target string, weight long"


def test_mention_links_count_distinct_posts_ignoring_case_and_self_mentions(spark):
    duplicate_post = post(1, "RT @Bob: hi @bob @ANN", name="Ann")
    rows = [
        duplicate_post,
        duplicate_post,
        post(2, "x@BOB", name="ann"),
        post(3, "@bob"),
        post(4, None, name="eve"),
    ]
    assert collect_sorted_rows(mention_links(posts(spark, rows))) == [("ann", "bob", 2)]


def test_pagerank_matches_linear_system_solution(spark):
    rng = random.Random(2)
    weights = {(0, target): 1 for target in range(1, 30)}
    weights |= {(rng.randrange(1, 20), rng.randrange(30)): i % 4 + 1 for i in range(60)}
    edges = make_df(
        spark,
        [(f"{a:02}", f"{b:02}", w) for (a, b), w in weights.items()],
        EDGES_SCHEMA,
    )

    adjacency = np.zeros((30, 30))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    transition_weights = np.where(adjacency.any(axis=0), adjacency, 1)
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * transition_weights / transition_weights.sum(axis=0),
        np.full(30, 0.005),
    )

    _, scores, in_degrees, out_degrees = zip(
        *collect_sorted_rows(pagerank(edges, links_per_task=4)), strict=True
    )
    assert scores == pytest.approx(expected, rel=1e-9)
    assert list(in_degrees) == np.count_nonzero(adjacency, axis=1).tolist()
    assert list(out_degrees) == np.count_nonzero(adjacency, axis=0).tolist()


def test_author_rank_is_empty_without_mentions(spark):
    assert author_rank(posts(spark, [post(1, "hello", name="ann")])).count() == 0


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = (
        [(i, i + 1) for i in range(59)] + [(60, i) for i in range(61, 90)] + [(60, 61)]
    )
    labels = connected_components(
        make_df(spark, [(node,) for node in range(91)], "node int"),
        make_df(spark, edges, "source int, target int"),
    )
    groups = itertools.groupby(
        collect_sorted_rows(labels, "component", "node"), key=lambda row: row[0]
    )
    members = sorted([node for _, node in rows] for _, rows in groups)
    assert members == [list(range(60)), list(range(60, 90)), [90]]


def test_detects_planted_communities_despite_hub_node(spark):
    rng = random.Random(3)
    communities = [[f"{letter}{number}" for number in range(12)] for letter in "abcd"]
    edges = [rng.sample(members, 2) for members in communities for _ in range(70)]
    edges += [(name, "star") for members in communities for name in members]
    edges += [("a0", "b0"), ("b1", "c1"), ("c2", "d2")]
    rows = [
        post(i, f"hello @{mentioned}", name=name)
        for i, (name, mentioned) in enumerate(edges)
    ]

    by_account = {
        row.account: row for row in author_communities(posts(spark, rows)).collect()
    }
    labels = [
        {by_account[name].community for name in members} for members in communities
    ]
    assert [len(label) for label in labels] == [1, 1, 1, 1]
    assert len(set.union(*labels)) == 4
    sizes = Counter(row.community for row in by_account.values())
    assert all(
        row.community_size == sizes[row.community] for row in by_account.values()
    )
    assert by_account["star"].inside_share <= 0.25 < by_account["a5"].inside_share
