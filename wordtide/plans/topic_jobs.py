"""Cleaning, baseline and windowed-mining jobs over the project's tables.

Defaults are the project's settings: whole-corpus support 0.006, window support 0.004,
four-day windows starting every day, and a persistence band of 8 to 13 windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import cleaning
from wordtide.operators.mining import frequent_itemsets as mine_corpus
from wordtide.operators.mining import match_itemsets, mine_itemsets, support_threshold
from wordtide.operators.ranking import rank_itemsets
from wordtide.operators.topics import (
    itemset_window_counts as window_counts, persistent_from_windowed, topic_series,
    windowed_frequent_itemsets as mine_windows,
)
from wordtide.operators.windows import calendar_from_daily, day_bounds as bounds_of, window_calendar as calendar_of
from wordtide.plans import common
from wordtide.session import keep
from wordtide.sources.baskets import daily_counts, merged_baskets

GLOBAL_SUPPORT = 0.006
WINDOW_SUPPORT = 0.004
WINDOW_DAYS = 4
MIN_WINDOWS, MAX_WINDOWS = 8, 13


# ---------------------------------------------------------------- cleaning

def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts to dated sets of distinct content words: post_id, day, tokens."""
    return common.cleaned_posts(spark, data_dir)


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in total and after each check of the cleaning job, in one pass."""
    return cleaning.extraction_funnel(common.posts_raw(spark, data_dir), common.stop_list(spark, data_dir))


def quarantine_bad_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the cleaning drops: post_id, ingest_ts, reason."""
    return cleaning.quarantine_posts(common.posts_raw(spark, data_dir), common.stop_list(spark, data_dir))


def read_baskets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baskets back into word arrays (stored order) and dates: row_index, tokens, day."""
    return common.stored_baskets(spark, data_dir)


# ---------------------------------------------------------------- whole corpus

def corpus_topics(baskets: DataFrame, min_support: float = GLOBAL_SUPPORT) -> DataFrame:
    """Ranked sets of two or more words over all baskets: rank, items, freq."""
    sets = mine_corpus(baskets.select("tokens"), min_support, min_size=2)
    return rank_itemsets(sets, "freq").select("rank", "items", "freq")


def global_topics(spark: SparkSession, data_dir: str, min_support: float = GLOBAL_SUPPORT) -> DataFrame:
    """The baseline job: sets of two or more words in at least 0.6% of stored posts, ranked."""
    return corpus_topics(common.baskets_for_mining(spark, data_dir), min_support)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = GLOBAL_SUPPORT) -> DataFrame:
    """Every frequent set, single words included: items, freq."""
    return mine_corpus(common.baskets_for_mining(spark, data_dir).select("tokens"), min_support)


def top_global_topics_preview(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The first ``k`` rows of the ranked whole-corpus topics."""
    return global_topics(spark, data_dir).where(F.col("rank") < k)


def watched_global_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched topics among the whole-corpus frequent sets: topic, items, freq."""
    sets = mine_corpus(common.baskets_for_mining(spark, data_dir).select("tokens"), GLOBAL_SUPPORT, min_size=2)
    return match_itemsets(sets, common.watch_topics(spark, data_dir)).select("topic", "items", "freq")


def raw_to_global_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning and the baseline end to end: raw posts to ranked whole-corpus topics."""
    return corpus_topics(common.cleaned_posts(spark, data_dir))


# ---------------------------------------------------------------- windows

def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last basket day, days and baskets with a valid day, and the window count."""
    return bounds_of(common.baskets_for_mining(spark, data_dir))


def window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every four-day window: window_start, window_end, n_baskets, min_count."""
    return calendar_of(common.baskets_for_mining(spark, data_dir), min_support=WINDOW_SUPPORT)


def windows_of(baskets: DataFrame, min_support: float = WINDOW_SUPPORT) -> tuple[DataFrame, DataFrame]:
    """(calendar, windowed frequent sets of two or more words) for dated baskets."""
    cal = calendar_of(baskets, days=WINDOW_DAYS, min_support=min_support)
    return cal, mine_windows(baskets, min_support, WINDOW_DAYS, calendar=cal)


def stored_windows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The same for the stored baskets, of which equal ones are merged before they are parsed."""
    stored = common.read_stored(spark, data_dir)
    cal = keep(calendar_from_daily(daily_counts(stored), WINDOW_DAYS, min_support=WINDOW_SUPPORT))
    return cal, mine_windows(merged_baskets(stored), WINDOW_SUPPORT, WINDOW_DAYS, weight_col="n_rows", calendar=cal)


def windowed_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, every set of two or more words frequent in it: window_start, items, freq, support."""
    return stored_windows(spark, data_dir)[1]


def itemset_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set: n_windows, first_window, last_window, max_freq."""
    return window_counts(windowed_frequent_itemsets(spark, data_dir))


def persistent_of(baskets: DataFrame, min_support: float = WINDOW_SUPPORT,
                  min_windows: int = MIN_WINDOWS, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Ranked sets frequent in ``min_windows`` to ``max_windows`` windows: rank, items, n_windows."""
    return ranked_band(windows_of(baskets, min_support)[1], min_windows, max_windows)


def ranked_band(windowed: DataFrame, min_windows: int = MIN_WINDOWS, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Ranked sets of windowed mining that are frequent in so many windows: rank, items, n_windows."""
    band = persistent_from_windowed(windowed, min_windows, max_windows)
    return rank_itemsets(band, "n_windows").select("rank", "items", "n_windows")


def persistent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: sets frequent in 8 to 13 sliding four-day windows, ranked."""
    return ranked_band(stored_windows(spark, data_dir)[1])


def raw_to_persistent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning and windowed mining end to end: raw posts to ranked persistent topics."""
    return persistent_of(common.cleaned_posts(spark, data_dir))


def track_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched topic's freq in every window, 0 where it is not frequent."""
    cal, windowed = stored_windows(spark, data_dir)
    return topic_series(windowed, cal, common.watch_topics(spark, data_dir))


def topics_in_range(baskets: DataFrame, start=None, days: int = WINDOW_DAYS,
                    min_support: float = WINDOW_SUPPORT) -> DataFrame:
    """Sets of two or more words frequent among baskets of ``start`` .. ``start + days - 1``.

    ``start`` defaults to the first basket day.
    """
    dated = baskets.where(F.col("day").isNotNull())
    first = dated.select(F.min("day")).scalar() if start is None else F.to_date(F.lit(str(start)))
    chosen = dated.where(F.col("day").between(first, F.date_add(first, days - 1))).select("tokens")
    n = chosen.count()
    if n == 0:
        return mine_itemsets(chosen, (), min_count=1, min_size=2).select("items", "freq").where(F.lit(False))
    min_count = int(baskets.sparkSession.range(1).select(support_threshold(min_support, F.lit(n))).first()[0])
    return mine_itemsets(chosen, (), min_count=min_count, min_size=2).select("items", "freq")


def topics_in_date_range(spark: SparkSession, data_dir: str, start=None, days: int = WINDOW_DAYS,
                         min_support: float = WINDOW_SUPPORT) -> DataFrame:
    """Frequent sets among stored posts of a chosen run of days (default: the first four)."""
    return topics_in_range(common.baskets_for_mining(spark, data_dir), start, days, min_support)

