"""Which accounts drive a conversation: scores that flow from sharing accounts to those they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.posts import first_deliveries
from wordtide.session import Scratch, materialize

# The part of its score that an account passes on.
PASSED_ON = 0.85


def share_counts(raw: DataFrame) -> DataFrame:
    """How many posts of an account share another one: sharer, account, n.

    A share is a post whose text begins, after any spaces, with ``RT @name:``. Each post counts once, from its
    earliest delivery. Shares by unnamed accounts and of oneself don't count.
    """
    name = F.regexp_extract("text", "^ *RT @([^: ]+):", 1)
    return (first_deliveries(raw, ("user_name", "text")).select(F.col("user_name").alias("sharer"), name.alias("account"))
            .where("sharer is not null and account <> '' and sharer <> account")
            .groupBy("sharer", "account").agg(F.count(F.lit(1)).alias("n")))


def account_influence(shares: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Score every account that shares or is shared: account, n_shares, n_sharers, score.

    An account passes 85% of its score to those it shares, by how often it shares each; accounts that share nobody
    pass it to all alike, and the rest is dealt evenly. Scores add up to 1, and each is within ``tolerance`` (a
    share of itself) of the exact solution. ``shares`` has one row per pair: sharer, account, n.

    What all accounts get alike only scales the scores. So each starts at 1, and each step adds what the last
    step's gains pass on. If every account's gain is between ``low`` and ``high`` times its last one, so are all
    later gains, as no weight is negative: what is still to come is known within bounds long before it is small.
    """
    shares = materialize(shares)
    total = shares.groupBy("sharer").agg(F.sum("n").alias("total"))
    weights = materialize(shares.join(total, "sharer").select(
        "sharer", "account", (PASSED_ON * F.col("n") / F.col("total")).alias("weight")))
    shared = shares.groupBy("account").agg(F.sum("n").alias("n_shares"), F.count(F.lit(1)).alias("n_sharers"))
    names = shares.select("account").union(shares.select("sharer")).distinct()
    one = F.lit(1.0)
    scores = Scratch(names.select("account", one.alias("sum"), one.alias("gain"), one.alias("last")), "scores")
    while True:
        state = scores.table
        gains = (weights.join(state.where("gain > 0").select(F.col("account").alias("sharer"), "gain"), "sharer")
                 .groupBy("account").agg(F.sum(F.col("weight") * F.col("gain")).alias("new")))
        new = F.coalesce("new", F.lit(0.0))
        scores = scores.replace(state.join(gains, "account", "left").select(
            "account", (F.col("sum") + new).alias("sum"), new.alias("gain"), F.col("gain").alias("last")))
        ratio = F.when(F.col("last") > 0, F.col("gain") / F.col("last"))
        low, high, most, part = scores.table.agg(
            F.min(ratio), F.max(ratio), F.max("gain"), F.max(F.col("gain") / F.col("sum"))).first()
        # Half the tolerance for each score, half for their total.
        if most is None or most <= tolerance / 2:
            to_come = 0.0
            break
        if high < 1:
            least, greatest = low / (1 - low), high / (1 - high)
            to_come = (least + greatest) / 2
            if (greatest - least) / 2 * part <= tolerance / 2:
                break
    final = scores.table.select("account", (F.col("sum") + to_come * F.col("gain")).alias("score"))
    whole = final.agg(F.sum("score")).first()[0]
    zero = F.lit(0).cast("long")
    return final.join(shared, "account", "left").select(
        "account", F.coalesce("n_shares", zero).alias("n_shares"), F.coalesce("n_sharers", zero).alias("n_sharers"),
        (F.col("score") / F.lit(whole)).alias("score"))
