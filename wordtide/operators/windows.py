"""Day windows over baskets: bounds, the window calendar and window assignment.

Windows are plain DATE arithmetic (``date_add``/``sequence``), never ``F.window``, whose
buckets align to UTC epochs and shift with the session time zone. Window ``s`` covers days
``s`` to ``s + days - 1`` inclusive; starts run every ``slide`` days from the first basket day
to the last basket day minus ``min_days - 1``. A span shorter than ``min_days`` gives no window.

The calendar has one row per window start, so it is bounded by the span of days and is built
without collecting anything: the bounds are scalar subqueries of a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.mining import support_threshold


def day_bounds(baskets: DataFrame, day_col: str = "day", min_days: int = 3) -> DataFrame:
    """One row: first_day, last_day, n_days, n_baskets, n_windows (rows without a day ignored)."""
    valid = baskets.where(F.col(day_col).isNotNull())
    agg = valid.agg(F.min(day_col).alias("first_day"), F.max(day_col).alias("last_day"),
                    F.count_distinct(day_col).alias("n_days"), F.count(F.lit(1)).alias("n_baskets"))
    span = F.datediff("last_day", "first_day") + 1
    return agg.select(
        "first_day", "last_day", "n_days", "n_baskets",
        F.coalesce(F.greatest(span - F.lit(min_days - 1), F.lit(0)), F.lit(0)).cast("long").alias("n_windows"))


def window_starts(baskets: DataFrame, day_col: str = "day", slide: int = 1,
                  min_days: int = 3) -> DataFrame:
    """One row per window start; none when the span is under ``min_days`` days."""
    valid = baskets.where(F.col(day_col).isNotNull())
    bounds = valid.agg(F.min(day_col).alias("f"), F.max(day_col).alias("l"))
    last_start = F.date_sub("l", min_days - 1)
    return (bounds.where(F.col("f").isNotNull() & (last_start >= F.col("f")))
            .select(F.explode(F.sequence("f", last_start, F.expr(f"INTERVAL {int(slide)} DAY")))
                    .alias("window_start")))


def window_calendar(baskets: DataFrame, day_col: str = "day", days: int = 4, slide: int = 1,
                    min_days: int = 3, min_support: float = 0.004) -> DataFrame:
    """Every window with its bounds, basket count and frequency threshold.

    Columns: window_start, window_end, n_baskets (0 for empty windows), min_count
    (``ceil(min_support * n_baskets)``, NULL when the window is empty).
    """
    daily = (baskets.where(F.col(day_col).isNotNull())
             .groupBy(F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    return calendar_from_daily(daily, days, slide, min_days, min_support)


def calendar_from_daily(daily: DataFrame, days: int = 4, slide: int = 1, min_days: int = 3,
                        min_support: float = 0.004) -> DataFrame:
    """The window calendar from per-day basket counts ``(day, n)``, one row per day with baskets.

    Incremental jobs keep such counts per batch, so the calendar never needs the baskets.
    """
    starts = window_starts(daily.where(F.col("n") > 0), "day", slide, min_days)
    daily = daily.groupBy(F.col("day").alias("_day")).agg(F.sum("n").alias("_n"))
    per_start = (daily.select(F.explode(F.sequence(F.date_sub("_day", days - 1), F.col("_day")))
                              .alias("window_start"), "_n")
                 .groupBy("window_start").agg(F.sum("_n").alias("_n")))
    cal = starts.join(per_start, "window_start", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return cal.select(
        "window_start", F.date_add("window_start", days - 1).alias("window_end"),
        n.alias("n_baskets"), support_threshold(min_support, n).alias("min_count"))


def assign_windows(baskets: DataFrame, calendar: DataFrame, day_col: str = "day",
                   days: int = 4) -> DataFrame:
    """Each basket once per window covering its day (``days`` windows at most)."""
    return (baskets.where(F.col(day_col).isNotNull())
            .withColumn("window_start", F.explode(F.sequence(F.date_sub(day_col, days - 1), F.col(day_col))))
            .join(calendar.select("window_start"), "window_start", "left_semi"))


def window_days(calendar: DataFrame, day_col: str = "day", days: int = 4) -> DataFrame:
    """Each window of the calendar with each of its days: window_start and the day column."""
    last = F.date_add("window_start", days - 1)
    return calendar.select("window_start", F.explode(F.sequence("window_start", last)).alias(day_col))
