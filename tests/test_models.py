"""Checks for the jobs without a fixed output: near-duplicate groups and the topic model."""

from __future__ import annotations

import math

from wordtide.operators.approx import near_duplicate_groups


def test_near_duplicates_group_copies_and_close_sets(spark):
    base = [f"w{i}" for i in range(12)]
    rows = [
        (1, base), (2, list(reversed(base))),          # the same set twice
        (3, base[:11] + ["x1"]),                       # one word changed: Jaccard 11/13
        (4, base + ["x2"]),                            # one word added: Jaccard 12/13
        (5, ["far", "away", "words", "only"]),         # unrelated
        (6, ["other", "set", "entirely"]),
    ]
    df = spark.createDataFrame(rows, "post_id BIGINT, tokens ARRAY<STRING>")
    groups = {r.post_id: r.group for r in near_duplicate_groups(df).collect()}
    assert groups[1] == groups[2] == groups[4]
    assert 5 not in groups and 6 not in groups
    sizes = {r.post_id: r.group_posts for r in near_duplicate_groups(df).collect()}
    assert sizes[1] >= 3


def test_near_duplicate_groups_of_given_posts(spark, sf_dir):
    """Every grouped post is similar to another of its group, and deliveries of one post form no group."""
    from wordtide.plans import common
    posts = common.cleaned_posts(spark, sf_dir)
    words = {}
    for r in posts.collect():
        words.setdefault(r.post_id, set()).add(frozenset(r.tokens))
    groups = {}
    for r in near_duplicate_groups(posts).collect():
        groups.setdefault(r.group, set()).add(r.post_id)
    assert groups and all(len(members) > 1 for members in groups.values())
    alike = lambda a, b: len(a & b) >= 0.7 * len(a | b)
    for members in groups.values():
        sets = {s for m in members for s in words[m]}
        assert len(sets) == 1 or all(any(alike(s, t) for t in sets if t is not s) for s in sets)
