"""Account scores against a direct solution of their equations."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from wordtide.operators.influence import account_influence, share_counts


def solved(shares: dict[tuple[str, str], int]) -> dict[str, float]:
    names = sorted({name for pair in shares for name in pair})
    passed = np.zeros((len(names), len(names)))
    for (sharer, account), n in shares.items():
        passed[names.index(account), names.index(sharer)] = n
    totals = passed.sum(0)
    passed = np.where(totals > 0, passed / np.where(totals > 0, totals, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


@pytest.mark.parametrize("shares", [
    {(f"u{a}", f"u{b}"): 1 + a % 3 for a, b in {(random.Random(i).randrange(60), random.Random(-i - 1).randrange(1 + i % 40))
                                                for i in range(150)} if a != b},
    {("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 5},  # Gains go back and forth between two accounts.
])
def test_scores_equal_a_direct_solution(spark, shares):
    rows = account_influence(spark.createDataFrame([(*pair, n) for pair, n in shares.items()],
                                                   "sharer string, account string, n long")).collect()
    want = solved(shares)
    assert {r.account for r in rows} == set(want) and sum(r.score for r in rows) == pytest.approx(1)
    assert all(r.score == pytest.approx(want[r.account], rel=1e-3) for r in rows)
    assert all(r.n_shares == sum(n for (_, b), n in shares.items() if b == r.account) for r in rows)
    assert all(r.n_sharers == sum(b == r.account for _, b in shares) for r in rows)


def test_only_shares_of_others_by_named_accounts_count(spark):
    # Made-up posts: id, hour of delivery, account, text.
    posts = [(1, 1, "ann", "  RT @bob: hi"), (1, 2, "ann", "RT @eve: hi"), (2, 1, "ann", "RT @bob:"), (3, 1, None, "RT @bob: x"),
             (4, 1, "bob", "RT @bob: me"), (5, 1, "cat", "rt @bob: x"), (6, 1, "cat", "RT @b b: x"), (7, 1, "cat", None)]
    raw = spark.createDataFrame([(i, datetime(2020, 7, 1, h), u, t) for i, h, u, t in posts],
                                "post_id long, ingest_ts timestamp, user_name string, text string")
    assert [tuple(r) for r in share_counts(raw).collect()] == [("ann", "bob", 2)]
    assert account_influence(share_counts(raw.where("post_id > 2"))).count() == 0
