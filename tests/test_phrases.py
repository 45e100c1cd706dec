import random
from collections import Counter

import pytest

from postloom.analysis.phrases import frequent_phrases
from tests.builders import post, posts, collect_sorted_rows


def brute_force_frequent_phrases(texts, least_posts):
    counts = Counter()
    for text in texts:
        sentences = [tuple(sentence.split()) for sentence in text.split(".")]
        counts.update(
            {
                s[i:j]
                for s in sentences
                for i in range(len(s))
                for j in range(i + 3, len(s) + 1)
            }
        )
    frequent = {phrase: n for phrase, n in counts.items() if n >= least_posts}
    subsumed = {
        (part, n)
        for phrase, n in frequent.items()
        for part in (phrase[1:], phrase[:-1])
    }
    return sorted(
        (" ".join(p), len(p), n) for p, n in frequent.items() if (p, n) not in subsumed
    )


def generate_small_vocabulary_texts():
    rng = random.Random(5)
    return [
        " ".join(rng.choices("aaaaaaaabb.", k=rng.randrange(45))) for _ in range(150)
    ]


def generate_overlapping_phrases():
    words = [f"w{number}" for number in range(400)]
    spans = [(0, 400), (0, 75), (20, 35), (60, 135), (100, 114), (385, 400)]
    return [" ".join(words[start:stop]) for start, stop in spans for _ in range(5)]


@pytest.mark.parametrize(
    "texts",
    [
        generate_small_vocabulary_texts(),
        generate_overlapping_phrases(),
        ["too few of them"] * 4,
    ],
)
def test_frequent_phrases_match_brute_force(spark, texts):
    rows = [post(i, text) for i, text in enumerate(texts)]
    raw = posts(spark, [*rows, *rows[:3], post("no text")])
    assert collect_sorted_rows(frequent_phrases(raw)) == brute_force_frequent_phrases(
        texts, least_posts=5
    )
