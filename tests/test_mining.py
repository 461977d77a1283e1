"""Mining: a hand-worked windowed case, and brute-force counts over small built baskets."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

from wordtide.operators.mining import frequent_itemsets, mine_itemsets
from wordtide.operators.rules import association_rules, closed_itemsets, maximal_itemsets, rule_predictions
from wordtide.operators.topics import persistent_from_windowed, topic_series, windowed_frequent_itemsets
from wordtide.operators.windows import window_calendar

D = dt.date
NINE = [
    (D(2020, 7, 1), "mask wear"), (D(2020, 7, 1), "mask"), (D(2020, 7, 1), "help mask"),
    (D(2020, 7, 2), "help mask wear"), (D(2020, 7, 4), "mask wear"),
    (D(2020, 7, 5), "wear"), (D(2020, 7, 5), "help wear"), (D(2020, 7, 5), "help mask wear"),
    (D(2020, 7, 6), "help wear"),
]


def _baskets(spark, rows):
    return spark.createDataFrame([(d, t.split()) for d, t in rows], "day DATE, tokens ARRAY<STRING>")


def test_nine_basket_windows(spark):
    baskets = _baskets(spark, NINE)
    cal = window_calendar(baskets, min_support=0.4)
    assert [(r.window_start, r.n_baskets, r.min_count) for r in cal.orderBy("window_start").collect()] == [
        (D(2020, 7, d), 5, 2) for d in (1, 2, 3, 4)]
    windowed = windowed_frequent_itemsets(baskets, 0.4, calendar=cal)
    watch = spark.createDataFrame([("mask wear", ["mask", "wear"], True), ("help wear", ["wear", "help"], True),
                                   ("help mask", ["help", "mask"], True), ("all", ["help", "mask", "wear"], True),
                                   ("cases new", ["new", "cases"], True)], "topic STRING, terms ARRAY<STRING>, exact BOOLEAN")
    series = {}
    for r in topic_series(windowed, cal, watch).orderBy("window_start").collect():
        series.setdefault(r.topic, []).append(r.freq)
    assert series == {"mask wear": [3, 3, 2, 2], "help wear": [0, 3, 3, 3], "help mask": [2, 2, 0, 0],
                      "all": [0, 2, 0, 0], "cases new": [0, 0, 0, 0]}
    counts = {tuple(r.items): r.n_windows for r in persistent_from_windowed(windowed, 2, 3).collect()}
    assert counts == {("help", "wear"): 3, ("help", "mask"): 2}


def test_short_spans_give_no_windows(spark):
    two_days = _baskets(spark, [(D(2020, 7, 1), "a b"), (D(2020, 7, 2), "a b")])
    assert window_calendar(two_days).count() == 0
    gap = _baskets(spark, [(D(2020, 7, 1), "a b"), (D(2020, 7, 10), "a b")])
    cal = {r.window_start: r.n_baskets for r in window_calendar(gap).collect()}
    assert len(cal) == 8 and cal[D(2020, 7, 5)] == 0 and cal[D(2020, 7, 7)] == 1


def _brute(baskets, min_count):
    counts = Counter()
    for b in baskets:
        words = sorted(set(b))
        for k in range(1, len(words) + 1):
            for sub in itertools.combinations(words, k):
                counts[sub] += 1
    return {s: c for s, c in counts.items() if c >= min_count}


def _random_baskets(seed, n):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(12)] + ["é", "東", "Z"]
    rows = []
    for _ in range(n):
        k = rnd.choice([0, 1, 2, 3, 4, 5, 6])
        words = [rnd.choice(vocab[: rnd.choice([4, 8, 15])]) for _ in range(k)]
        rows.append(words)
    rows += [["w1", "w2", "w3", "w4", "w5"]] * 7 + [["w1", "w1", "w2"]] + [[]]  # repeats, a doubled word, an empty row
    return rows


def test_mining_matches_brute_force(spark):
    rows = _random_baskets(3, 150)
    df = spark.createDataFrame([(r,) for r in rows], "tokens ARRAY<STRING>").repartition(5)
    for min_count in (3, 9):
        got = {tuple(r.items): r.freq for r in mine_itemsets(df, min_count=min_count).collect()}
        assert got == _brute(rows, min_count)


def test_grouped_thresholds_match_brute_force(spark):
    groups = {g: _random_baskets(10 + g, 60 + 20 * g) for g in range(3)}
    thresholds = {0: 4, 1: 6, 2: None}
    df = spark.createDataFrame([(g, r) for g, rs in groups.items() for r in rs], "g INT, tokens ARRAY<STRING>")
    thr = spark.createDataFrame(list(thresholds.items()), "g INT, min_count BIGINT")
    got = {}
    for r in mine_itemsets(df, ["g"], thresholds=thr).collect():
        got.setdefault(r.g, {})[tuple(r.items)] = r.freq
    for g, rs in groups.items():
        want = _brute(rs, thresholds[g]) if thresholds[g] else {}
        assert got.get(g, {}) == want


def test_support_threshold_uses_every_row(spark):
    rows = [["a", "b"]] * 3 + [[]] * 497
    df = spark.createDataFrame([(r,) for r in rows], "tokens ARRAY<STRING>")
    # ceil(0.006 * 500) = 3
    assert {tuple(r.items) for r in frequent_itemsets(df, 0.006).collect()} == {("a",), ("b",), ("a", "b")}
    assert frequent_itemsets(df, 0.0062).count() == 0


def test_rules_closed_and_maximal_brute_force(spark):
    rows = _random_baskets(5, 120)
    n = len(rows)
    df = spark.createDataFrame([(r,) for r in rows], "tokens ARRAY<STRING>")
    sets = frequent_itemsets(df, 0.05)
    want = _brute(rows, math.ceil(0.05 * n))
    rules = {(tuple(r.antecedent), r.consequent): r for r in association_rules(sets, n, 0.3).collect()}
    expect = {}
    for s, f in want.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = tuple(w for w in s if w != y)
            conf = f / want[ante]
            if conf >= 0.3:
                expect[(ante, y)] = (conf, conf / (want[(y,)] / n), f / n)
    assert set(rules) == set(expect)
    for k, (conf, lift, sup) in expect.items():
        assert math.isclose(rules[k].confidence, conf) and math.isclose(rules[k].lift, lift)
        assert math.isclose(rules[k].support, sup)
    closed = {tuple(r.items) for r in closed_itemsets(sets).collect()}
    maximal = {tuple(r.items) for r in maximal_itemsets(sets).collect()}
    big = {s for s in want if len(s) >= 2}
    assert closed == {s for s in big if not any(set(s) < set(t) and want[t] == want[s] for t in want)}
    assert maximal == {s for s in big if not any(set(s) < set(t) for t in want)}


def test_threshold_is_computed_in_doubles(spark):
    # 0.07 * 100 is 7.000000000000001 in doubles, so the threshold is 8, not 7.
    rows = [["a", "b"]] * 7 + [["c"]] * 93
    df = spark.createDataFrame([(r,) for r in rows], "tokens ARRAY<STRING>")
    assert {tuple(r.items) for r in frequent_itemsets(df, 0.07).collect()} == {("c",)}
    rows8 = [["a", "b"]] * 8 + [["c"]] * 92
    df8 = spark.createDataFrame([(r,) for r in rows8], "tokens ARRAY<STRING>")
    assert ("a", "b") in {tuple(r.items) for r in frequent_itemsets(df8, 0.07).collect()}


def test_overlapping_groups_count_each_basket_once(spark):
    rng = random.Random(12)
    baskets = [(day, sorted(rng.sample("abcdefg", rng.randint(0, 5)))) for day in range(6) for _ in range(25)]
    members = [(first, day) for first in range(4) for day in range(first, first + 3)]
    limits = {0: 9, 1: 12, 2: None, 3: 7}
    found = mine_itemsets(
        spark.createDataFrame(baskets, "day int, tokens array<string>"), ["first"],
        thresholds=spark.createDataFrame(list(limits.items()), "first int, min_count int"),
        members=spark.createDataFrame(members, "first int, day int"))
    expected = {}
    for first, least in limits.items():
        held = [set(t) for day, t in baskets if (first, day) in members]
        for size in range(1, 6):
            for items in itertools.combinations("abcdefg", size):
                if least and (n := sum(t.issuperset(items) for t in held)) >= least:
                    expected[first, items] = n
    assert {(r["first"], tuple(r["items"])): r["freq"] for r in found.collect()} == expected


def test_predictions_shuffle_the_baskets_once(spark):
    """Baskets and what is found in them are partitioned by key alone, in one shuffle that both sides of the join read."""
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["c"]), (3, []), (None, ["a"])], "row_index LONG, tokens ARRAY<STRING>")
    rules = spark.createDataFrame([(["a"], "b"), (["a"], "d"), (["a", "b"], "e"), (["c"], "a")],
                                  "antecedent ARRAY<STRING>, consequent STRING")
    found = rule_predictions(baskets, rules)
    assert {r.row_index: r.prediction for r in found.collect()} == {1: ["d", "e"], 2: ["a"], 3: [], None: []}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The rules' own small tables are computed before and stand below a cached relation.
    shuffles, cached = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        cached = None if cached is not None and depth <= cached else cached
        if cached is None and "InMemoryRelation" in line:
            cached = depth
        if cached is None and "Exchange hashpartitioning" in line and "ReusedExchange" not in line:
            shuffles.append(line)
    assert len(shuffles) == 1 and "row_index" in shuffles[0]
