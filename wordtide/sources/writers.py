"""Writers of baskets, ranked reports and topic series as CSV folders.

Each writer is a distributed ``DataFrame.write``; nothing is collected to the driver. Arrays
are turned into text first, as the CSV writer takes no array columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_baskets_csv(baskets: DataFrame, path: str, keep: tuple[str, ...] = (),
                      mode: str = "overwrite") -> None:
    """Store baskets: ``keep`` columns, words joined by single spaces, the day as yyyy-MM-dd."""
    (baskets.select(*keep, F.array_join("tokens", " ").alias("tokens"),
                    F.date_format("day", "yyyy-MM-dd").alias("date"))
     .write.mode(mode).option("header", True).csv(path))


def itemset_text(items: str = "items"):
    """A word set as the report shows it: ``['a', 'b']``."""
    return F.concat(F.lit("['"), F.array_join(F.col(items), "', '"), F.lit("']"))


def write_itemsets_csv(ranked: DataFrame, path: str, value_col: str = "freq",
                       out_name: str | None = None, mode: str = "overwrite") -> None:
    """Store a ranked report: rank, items written as ``['a', 'b']``, then the value column."""
    (ranked.select("rank", itemset_text("items").alias("items"),
                   F.col(value_col).alias(out_name or value_col))
     .write.mode(mode).option("header", True).csv(path))


def topic_series_lines(series: DataFrame, key: str = "topic") -> DataFrame:
    """One text line per topic: its label, then its freq in each window in time order.

    A topic's values are gathered into one row; there is one value per window, so the row is
    bounded by the calendar.
    """
    per = series.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("window_start", "freq"))).alias("_pts"))
    values = F.transform("_pts", lambda p: p["freq"].cast("string"))
    return per.select(F.concat_ws(",", F.col(key).cast("string"), F.array_join(values, ",")).alias("value"))


def write_topic_series_csv(series: DataFrame, path: str, key: str = "topic",
                           mode: str = "overwrite") -> None:
    """Store one headerless line per topic: label, then one frequency per window."""
    topic_series_lines(series, key).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store any result as Parquet."""
    df.write.mode(mode).parquet(path)
