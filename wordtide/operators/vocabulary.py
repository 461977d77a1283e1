"""Word-level profiles of baskets: counts per word, per day and per window.

Every function explodes baskets into (basket, word) rows and aggregates them; aggregations
combine partially before the shuffle, so a word used by a third of all posts costs no more
than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.ranking import top_k_per_group


def _words(baskets: DataFrame, *keep: str) -> DataFrame:
    return baskets.select(*keep, F.explode(F.array_distinct("tokens")).alias("word"))


def word_profile(baskets: DataFrame) -> DataFrame:
    """Per word: baskets containing it (all rows), distinct valid days, first and last day."""
    return _words(baskets, "day").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def daily_word_counts(baskets: DataFrame) -> DataFrame:
    """Per day and word: baskets of the day containing it, and its share of the day's baskets."""
    dated = baskets.where(F.col("day").isNotNull())
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("_n_day"))
    counts = _words(dated, "day").groupBy("day", "word").agg(F.count(F.lit(1)).alias("n_baskets"))
    # One row per day: adaptive execution broadcasts it from its measured size.
    return (counts.join(per_day, "day")
            .select("day", "word", "n_baskets", (F.col("n_baskets") / F.col("_n_day")).alias("share")))


def new_words_per_day(baskets: DataFrame) -> DataFrame:
    """Per day: baskets, distinct words, and words first seen that day."""
    dated = baskets.where(F.col("day").isNotNull())
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_baskets"))
    word_days = _words(dated, "day").distinct()
    n_words = word_days.groupBy("day").agg(F.count(F.lit(1)).alias("n_words"))
    firsts = (word_days.groupBy("word").agg(F.min("day").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n_new_words")))
    z = F.lit(0).cast("long")
    return (per_day.join(n_words, "day", "left").join(firsts, "day", "left")
            .select("day", "n_baskets", F.coalesce("n_words", z).alias("n_words"),
                    F.coalesce("n_new_words", z).alias("n_new_words")))


def bursty_words(baskets: DataFrame, ratio: float = 5.0, min_count: int = 20) -> DataFrame:
    """Word-days whose count is at least ``min_count`` and ``ratio`` times the word's daily mean.

    The mean is over every day from the first to the last basket day, zeros included: the
    word's total divided by the span, so the zero days never need to be materialized.
    """
    dated = baskets.where(F.col("day").isNotNull())
    span = dated.select((F.datediff(F.max("day"), F.min("day")) + 1).alias("span")).scalar()
    daily = _words(dated, "day").groupBy("word", "day").agg(F.count(F.lit(1)).alias("n_baskets"))
    w = Window.partitionBy("word")
    mean = F.sum("n_baskets").over(w) / span
    return (daily.withColumn("mean_daily", mean)
            .where((F.col("n_baskets") >= min_count) & (F.col("n_baskets") >= F.lit(ratio) * F.col("mean_daily")))
            .select("word", "day", "n_baskets", "mean_daily",
                    (F.col("n_baskets") / F.col("mean_daily")).alias("burst_ratio")))


def top_words_per_window(assigned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used words of each window (ties by word), ranked from 1."""
    counts = (_words(assigned, "window_start").groupBy("window_start", "word")
              .agg(F.count(F.lit(1)).alias("n_baskets")))
    ranked = top_k_per_group(counts, ["window_start"], [F.col("n_baskets").desc(), F.col("word").asc()], k)
    return ranked.select("window_start", "rank", "word", "n_baskets")


def repeated_baskets(baskets: DataFrame) -> DataFrame:
    """Word sets held by two or more rows, with how many rows and days hold them."""
    keyed = baskets.select(F.array_sort(F.array_distinct("tokens")).alias("items"), "day")
    return (keyed.groupBy("items").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .where(F.col("n_rows") >= 2))


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Per day and basket size: the number of baskets."""
    return (baskets.where(F.col("day").isNotNull())
            .groupBy("day", F.size(F.array_distinct("tokens")).cast("long").alias("n_words"))
            .agg(F.count(F.lit(1)).alias("n_baskets")))
