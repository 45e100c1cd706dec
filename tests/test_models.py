"""Models must outperform a naive baseline on held-out data and recover synthetic structure."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postloom.models.hashtags import suggest_hashtags
from postloom.models.neighbours import nearest_neighbours
from postloom.models.next_word import predict_next_word
from postloom.models.parts_of_speech import predict_parts_of_speech
from postloom.models.reposts import predict_reposts
from postloom.models.splits import hold_out_latest_day, split_train_test
from postloom.models.topics import post_topics
from postloom.models.word_vectors import similar_words
from postloom.operators.posts import post_tags
from postloom.operators.text import explode_words, sentence_table
from postloom.schemas import LEXICON
from postloom.sources.dataset import load
from tests.builders import make_df, post, posts, collect_sorted_rows

LATEST_DAY = "20130109"


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return load(spark, str(data_root / "sf0.01"), "raw_posts")


@pytest.fixture(scope="module")
def themed_posts(spark):
    """Posts on three topics with disjoint vocabularies. Topic c appears only on the second day."""
    rng = random.Random(4)
    rows = [post("empty", ""), post("null")]
    for i in range(1_500):
        day, topic = (
            ("20130102", "ab"[i % 2]) if i < 600 else (LATEST_DAY, "abc"[i % 3])
        )
        words = [f"{topic}{number}" for number in rng.sample(range(80), 6)]
        rows.append(post(i, f"the {' '.join(words)}", day))
    return posts(spark, rows)


def test_next_word_beats_most_frequent_word_baseline(raw):
    words = explode_words(sentence_table(hold_out_latest_day(raw)[0]))
    top_word = words.groupBy("word").count().orderBy(F.desc("count")).first().word
    rows = predict_next_word(raw).collect()
    baseline = sum(row.cnt for row in rows if row.last == top_word)
    assert sum(row.cnt for row in rows if row.correct) > 2 * baseline
    assert all(row.correct == (row.predicted == row.last) for row in rows)
    assert len({row[:2] for row in rows}) == len(
        {(*row[:2], row.predicted) for row in rows}
    )


def test_next_word_backs_off_without_test_data_leakage(spark):
    test_rows = [post(2, "a b new. x b new. x y new", LATEST_DAY)]
    result = predict_next_word(posts(spark, [post(1, "a b c. z. z"), *test_rows]))
    assert collect_sorted_rows(result, "first", "second", "predicted") == [
        ("a", "b", "c"),
        ("x", "b", "c"),
        ("x", "y", "z"),
    ]
    untrained = predict_next_word(posts(spark, test_rows))
    assert set(collect_sorted_rows(untrained, "predicted", "correct")) == {
        (None, False)
    }


def test_hashtag_suggestions_beat_top_three_baseline(raw):
    train_df, test_df = split_train_test(raw)
    top_tags = dict(
        Counter(row.tag for row in post_tags(train_df).collect()).most_common(3)
    )
    suggestions = defaultdict(list)
    for row in suggest_hashtags(raw).orderBy("rank").collect():
        suggestions[row.yymmdd, row.id].append(row)

    baseline_hits = {
        (row.yymmdd, row.id)
        for row in post_tags(test_df).collect()
        if row.tag in top_tags
    }
    n_hits = sum(any(row.hit for row in rows) for rows in suggestions.values())
    assert n_hits > 1.1 * len(baseline_hits & suggestions.keys())
    for first, second, third in suggestions.values():
        assert len({first.tag, second.tag, third.tag}) == 3
        assert math.inf > first.score >= second.score >= third.score > -math.inf


def test_suggestions_use_only_training_tags(spark):
    rows = [
        post(1, "big data", hash="known", id="f" * 32),
        post(2, "big", hash="own known", id="0" * 32),
        post(3, "unseen", id="1" * 32),
        post(4, "#wordless", hash="known", id="2" * 32),
    ]
    assert collect_sorted_rows(
        suggest_hashtags(posts(spark, rows)), "id", "rank", "tag", "hit"
    ) == [
        ("0" * 32, 1, "known", True),
        ("1" * 32, 1, "known", False),
    ]
    assert suggest_hashtags(posts(spark, rows[1:])).collect() == []


def test_repost_log_loss_beats_base_rate_baseline(raw):
    train_df = hold_out_latest_day(raw)[0].distinct()
    base_rate = train_df.agg(F.avg((F.col("rtcnt") > 0).cast("int"))).first()[0]
    rows = predict_reposts(raw).collect()
    assert all(0 < row.probability < 1 for row in rows)

    labelled = [row for row in rows if row.reposted is not None]
    loss = -sum(
        math.log(r.probability if r.reposted else 1 - r.probability) for r in labelled
    )
    baseline = -sum(
        math.log(base_rate if row.reposted else 1 - base_rate) for row in labelled
    )
    assert loss < 0.8 * baseline


def test_repost_probability_with_zero_or_one_label(spark):
    test_post = post(1, day=LATEST_DAY)
    assert collect_sorted_rows(
        predict_reposts(posts(spark, [test_post, post(2)])), "probability"
    ) == [(None,)]
    ((probability,),) = collect_sorted_rows(
        predict_reposts(posts(spark, [test_post, post(2, rtcnt=0)])), "probability"
    )
    assert 0 < probability < 0.5


def test_pos_predictions_beat_majority_class_baseline(spark, data_root, raw):
    lexicon = load(spark, str(data_root / "sf0.01"), "lexicon")
    entries = set(collect_sorted_rows(lexicon))
    rows = predict_parts_of_speech(raw, lexicon).collect()
    held_out = {row.word for row in rows if row.held_out}
    ((_, baseline),) = Counter(
        pos for word, pos in entries if word in held_out
    ).most_common(1)
    assert sum(bool(row.correct) for row in rows) > 1.1 * baseline
    for row in rows:
        assert row.correct == (
            (row.word, row.guess) in entries if row.held_out else None
        )


def test_held_out_words_are_excluded_from_training(spark):
    # The digest of "a" starts with 0, so that word is held out.
    lexicon = make_df(spark, [("a", "noun")], LEXICON)
    result = predict_parts_of_speech(posts(spark, [post(1, "a b")]), lexicon)
    assert collect_sorted_rows(result) == [
        ("a", True, None, False),
        ("b", False, None, None),
    ]


def test_topic_model_recovers_topics_and_daily_shares(themed_posts):
    shares = Counter()
    for row in post_topics(themed_posts, n_topics=6).collect():
        (topic,) = {word[0] for word in row.top_words.split()}
        shares[row.yymmdd, topic] += row.share
    expected = {("20130102", topic): 1 / 2 for topic in "ab"}
    assert shares == pytest.approx(
        expected | {(LATEST_DAY, topic): 1 / 3 for topic in "abc"}
    )


def test_every_post_with_a_word_has_a_topic(raw):
    expected = (
        sentence_table(raw).select("yymmdd", "id").distinct().groupBy("yymmdd").count()
    )
    assert collect_sorted_rows(
        post_topics(raw).groupBy("yymmdd").sum("n_posts")
    ) == collect_sorted_rows(expected)


def test_words_with_only_rare_context_words_have_neighbours(spark):
    pairs = [
        f"{word} r{n}{word[0]}" for word in ("ab", "ac", "xy", "xz") for n in range(5)
    ]
    result = similar_words(
        sentence_table(posts(spark, [post(1, ". ".join(pairs))])), n=1
    )
    nearest = dict(collect_sorted_rows(result, "word", "neighbour"))
    assert nearest == {"ab": "ac", "ac": "ab", "xy": "xz", "xz": "xy"}


def test_similar_words_belong_to_same_topic(themed_posts):
    rows = similar_words(sentence_table(themed_posts)).filter("word != 'the'").collect()
    assert len(rows) == 3 * 80 * 5
    assert sum(row.word[0] == row.neighbour[0] for row in rows) > 0.98 * len(rows)


def test_posts_without_words_have_no_topics_or_neighbours(spark):
    raw = posts(spark, [post(1, "#tag"), post(2)])
    assert post_topics(raw).collect() == []
    assert similar_words(sentence_table(raw)).collect() == []


@pytest.mark.parametrize(
    ("dimensions", "centre", "asked_recall", "least_recall"),
    [(8, 1, 0.9999, 1.0), (16, 0, 0.95, 0.9)],
)
def test_neighbour_recall_against_brute_force(
    spark, dimensions, centre, asked_recall, least_recall
):
    points = (
        np.random.default_rng(6)
        .normal(centre, size=(2_000, dimensions))
        .astype(np.float32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = (points.astype(float) @ points.T.astype(float)).round(6) - 2 * np.eye(
        len(points)
    )
    nearest_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :3]
    expected = {
        (f"{i:04}", f"{j:04}") for i, row in enumerate(nearest_indices) for j in row
    }

    rows = [(f"{i:04}", point.tolist()) for i, point in enumerate(points)]
    vectors = make_df(spark, rows, "word string, vector array<float>")
    actual = collect_sorted_rows(
        nearest_neighbours(vectors, 3, 100, asked_recall), "word", "neighbour"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= least_recall * len(expected)
