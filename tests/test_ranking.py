"""The distributed global rank equals a plain sort-and-number on the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wordtide.operators.ranking import rank_itemsets, top_k_per_group


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(4)
    rows = [([rnd.choice("abcdef") for _ in range(rnd.randint(1, 3))], rnd.randint(1, 20)) for _ in range(400)]
    rows = [(sorted(set(items)), f) for items, f in rows]
    uniq = {tuple(i): f for i, f in rows}  # one freq per set: ranks need a total order
    df = spark.createDataFrame([(list(k), v) for k, v in uniq.items()], "items ARRAY<STRING>, freq BIGINT").repartition(7)
    got = [(r.rank, tuple(r.items)) for r in rank_itemsets(df, "freq").orderBy("rank").collect()]
    want = sorted(uniq.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [r for r, _ in got] == list(range(len(want)))
    assert [k for _, k in got] == [k for k, _ in want]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, w, n) for g in range(3) for w, n in zip("abcde", [5, 9, 9, 1, 7])],
                               "g INT, word STRING, n BIGINT")
    out = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("word").asc()], 3)
    for g in range(3):
        assert [r.word for r in out.where(F.col("g") == g).orderBy("rank").collect()] == ["b", "c", "e"]
