"""Topics over time: windowed mining, persistence, tracking and the reports built on them.

A topic is a set of two or more words that occur together in enough baskets. Windowed mining
gives ``(window_start, items, freq, support)``; every report here is a grouping, a join or a
window function over that table and the window calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.containment import contained_sets
from wordtide.operators.mining import match_itemsets, mine_itemsets
from wordtide.operators.ranking import top_k_per_group
from wordtide.operators.windows import window_calendar, window_days
from wordtide.session import keep


def windowed_frequent_itemsets(baskets: DataFrame, min_support: float = 0.004, days: int = 4,
                               slide: int = 1, min_days: int = 3, min_size: int = 2,
                               max_size: int | None = None, day_col: str = "day",
                               items_col: str = "tokens", weight_col: str | None = None,
                               calendar: DataFrame | None = None) -> DataFrame:
    """Sets of ``min_size`` or more words frequent in each window, with the window's own n.

    Columns: window_start, items, freq, support (= freq / n_baskets of the window). Baskets merged by the
    caller, with their number in ``weight_col``, need a ``calendar`` that counts them all.
    """
    if calendar is None:
        calendar = window_calendar(baskets, day_col, days, slide, min_days, min_support)
    cal = keep(calendar)
    mined = mine_itemsets(baskets.select(day_col, items_col, *([weight_col] if weight_col else [])), ["window_start"],
                          thresholds=cal.select("window_start", "min_count"), members=window_days(cal, day_col, days),
                          items_col=items_col, weight_col=weight_col, min_size=min_size, max_size=max_size)
    sizes = cal.select("window_start", "n_baskets")
    return (mined.join(sizes, "window_start")
            .select("window_start", "items", "freq",
                    (F.col("freq") / F.col("n_baskets")).alias("support")))


def itemset_window_counts(windowed: DataFrame) -> DataFrame:
    """Per set: windows where it is frequent (consecutive or not), first/last window, max freq."""
    return windowed.groupBy("items").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max("freq").alias("max_freq"))


def filter_persistence_band(counts: DataFrame, min_windows: int = 8, max_windows: int = 13) -> DataFrame:
    """Drop short bursts and ever-present topics."""
    return counts.where(F.col("n_windows").between(min_windows, max_windows))


def persistence_class(n_windows, min_windows: int = 8, max_windows: int = 13):
    """'burst' below the band, 'persistent' inside it, 'evergreen' above it."""
    n = F.col(n_windows) if isinstance(n_windows, str) else n_windows
    return (F.when(n < min_windows, F.lit("burst"))
            .when(n <= max_windows, F.lit("persistent"))
            .otherwise(F.lit("evergreen")))


def window_runs(windowed: DataFrame, slide: int = 1) -> DataFrame:
    """Per set: consecutive runs of frequent windows (gaps-and-islands over window starts)."""
    w = Window.partitionBy("items").orderBy("window_start")
    island = (windowed.select("items", "window_start")
              .withColumn("_idx", F.row_number().over(w))
              .withColumn("_key", F.date_sub("window_start", (F.col("_idx") * slide).cast("int"))))
    runs = island.groupBy("items", "_key").agg(F.count(F.lit(1)).alias("_len"))
    per_set = runs.groupBy("items").agg(F.count(F.lit(1)).alias("n_runs"),
                                        F.max("_len").alias("longest_run"))
    return itemset_window_counts(windowed).join(per_set, "items").select(
        "items", "n_windows", "n_runs", "longest_run", "first_window", "last_window")


def topic_series(windowed: DataFrame, calendar: DataFrame, watchlist: DataFrame,
                 slide: int = 1) -> DataFrame:
    """Each watched topic's freq in every calendar window; 0 where no matching set is frequent.

    Among matching sets the highest freq is taken; for an exact topic there is at most one.
    """
    matches = (match_itemsets(windowed, watchlist)
               .groupBy("topic", "window_start").agg(F.max("freq").alias("_freq")))
    grid = topic_window_grid(watchlist.select("topic"), calendar, slide)
    return (grid.join(matches, ["topic", "window_start"], "left")
            .select("topic", "window_start", F.coalesce("_freq", F.lit(0)).cast("long").alias("freq")))


def topic_window_grid(keys: DataFrame, calendar: DataFrame, slide: int = 1) -> DataFrame:
    """Every row of ``keys`` paired with every window start of the calendar.

    Window starts are equally spaced days, so each key row expands its own ``sequence`` from
    the calendar's first and last start (scalar subqueries, evaluated once) instead of joining
    the two tables.
    """
    first = calendar.select(F.min("window_start")).scalar()
    last = calendar.select(F.max("window_start")).scalar()
    starts = F.when(first.isNotNull(),
                    F.sequence(first, last, F.expr(f"INTERVAL {int(slide)} DAY")))
    return keys.select("*", F.explode(starts).alias("window_start"))


def window_drift(windowed: DataFrame, calendar: DataFrame, slide: int = 1) -> DataFrame:
    """Per window after the first: sets frequent, new, gone, and Jaccard with the previous window."""
    cur = windowed.select("window_start", "items").withColumn("_in", F.lit(1))
    # Each set is paired with the next window start, so "previous" becomes an equi-join key.
    prev = windowed.select(F.date_add("window_start", slide).alias("window_start"), "items")
    both = (cur.join(prev.withColumn("_was", F.lit(1)), ["window_start", "items"], "full_outer"))
    per = both.groupBy("window_start").agg(
        F.count_if(F.col("_in").isNotNull()).alias("n_frequent"),
        F.count_if(F.col("_in").isNotNull() & F.col("_was").isNull()).alias("n_new"),
        F.count_if(F.col("_in").isNull() & F.col("_was").isNotNull()).alias("n_gone"),
        F.count_if(F.col("_in").isNotNull() & F.col("_was").isNotNull()).alias("_both"),
        F.count(F.lit(1)).alias("_either"))
    first = calendar.select(F.min("window_start")).scalar()
    cal = calendar.select("window_start").where(F.col("window_start") > first)
    out = cal.join(per, "window_start", "left")
    z = F.lit(0).cast("long")
    either = F.coalesce("_either", z)
    return out.select(
        "window_start",
        F.coalesce("n_frequent", z).cast("long").alias("n_frequent"),
        F.coalesce("n_new", z).cast("long").alias("n_new"),
        F.coalesce("n_gone", z).cast("long").alias("n_gone"),
        F.when(either > 0, F.coalesce("_both", z) / either).alias("jaccard"))


def topic_frequency_series(topics: DataFrame, windowed: DataFrame, calendar: DataFrame,
                           slide: int = 1) -> DataFrame:
    """Each given set's freq in every calendar window, 0 where it is not frequent."""
    grid = topic_window_grid(topics.select("items"), calendar, slide)
    return (grid.join(windowed.select("items", "window_start", "freq"), ["items", "window_start"], "left")
            .select("items", "window_start", F.coalesce("freq", F.lit(0)).cast("long").alias("freq")))


def persistent_from_windowed(windowed: DataFrame, min_windows: int = 8, max_windows: int = 13) -> DataFrame:
    """Sets frequent in ``min_windows`` to ``max_windows`` windows: items, n_windows."""
    counts = windowed.groupBy("items").agg(F.count(F.lit(1)).alias("n_windows"))
    return filter_persistence_band(counts, min_windows, max_windows)



def example_posts(posts: DataFrame, topics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` posts that hold each topic among the fewest words: items, position from 1, post_id, day.

    ``posts`` has one row per post: post_id, day and tokens (distinct, sorted). Posts with the same words count as
    one, the one with the smallest post_id; ties go to the smaller post_id too.
    """
    plainest = posts.groupBy("tokens").agg(F.min(F.struct("post_id", "day")).alias("post")).select("post.*", "tokens")
    held = contained_sets(plainest.withColumn("n_words", F.size("tokens")), ["post_id", "day", "n_words"], topics, ["items"])
    order = [F.col("n_words"), F.col("post_id")]
    return top_k_per_group(held, ["items"], order, k, "position").select("items", "position", "post_id", "day")
