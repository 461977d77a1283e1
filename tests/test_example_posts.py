"""The posts shown for a topic, against a plain version."""

from __future__ import annotations

import random
from datetime import date

from wordtide.operators.topics import example_posts
from wordtide.plans import common, report_jobs


def test_plainest_posts_equal_a_plain_version(spark):
    rng = random.Random(3)
    posts = [(i, date(2020, 7, 1 + i % 9), sorted(rng.sample("abcdef", rng.randint(1, 5)))) for i in rng.sample(range(900), 90)]
    topics = [["a", "b"], ["c", "d", "e"], ["a", "z"]]
    found = example_posts(spark.createDataFrame(posts, "post_id long, day date, tokens array<string>"),
                          spark.createDataFrame([(t,) for t in topics], "items array<string>")).collect()
    want = set()
    for topic in topics:
        first = {}
        for i, day, words in sorted(posts):
            if set(topic) <= set(words):
                first.setdefault(tuple(words), (len(words), i, day))
        want |= {(tuple(topic), k, i, day) for k, (_, i, day) in enumerate(sorted(first.values())[:3], 1)}
    assert {(tuple(r["items"]), r.position, r.post_id, r.day) for r in found} == want and len(found) == len(want)


def test_examples_hold_their_topics(spark, small_dir):
    rows = report_jobs.topic_example_posts(spark, small_dir).collect()
    assert all(r.text is not None and 1 <= r.position <= 3 for r in rows)
    assert len({(tuple(r["items"]), r.position) for r in rows}) == len(rows) > 0
    # Cleaning takes some characters out of words, so the words are those of the cleaned post.
    words = {(r.post_id, r.text): set(r.tokens) for r in common.cleaned_posts(spark, small_dir, ("post_id", "text")).collect()}
    assert all(words[r.post_id, r.text] >= set(r["items"]) for r in rows)


def test_scores_of_raw_posts_add_up(spark, small_dir):
    rows = report_jobs.account_influence(spark, small_dir).collect()
    assert rows and abs(sum(r.score for r in rows) - 1) < 1e-9
