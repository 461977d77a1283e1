"""Stored baskets: words joined by single spaces and a day text, read back into arrays and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.dates import parse_basket_day
from wordtide.functions.text import distinct_tokens, split_stored_tokens


def parse_baskets(stored: DataFrame) -> DataFrame:
    """row_index, tokens (split at single spaces, empty pieces dropped, stored order), day."""
    return stored.select(
        "row_index",
        split_stored_tokens("tokens").alias("tokens"),
        parse_basket_day("date").alias("day"))


def read_baskets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read baskets stored as CSV with a header, by column name.

    All columns are read as strings (no inference). A ``row_index`` column, when present, is
    read as BIGINT; other columns than tokens and date are kept as they are.
    """
    raw = spark.read.option("header", True).csv(path)
    extra = [c for c in raw.columns if c not in ("row_index", "tokens", "date", "_c0")]
    index = (F.col("row_index") if "row_index" in raw.columns
             else F.col("_c0") if "_c0" in raw.columns else F.lit(None))
    return raw.select(
        index.try_cast("long").alias("row_index"), *extra,
        split_stored_tokens("tokens").alias("tokens"),
        parse_basket_day("date").alias("day"))


def merged_baskets(stored: DataFrame) -> DataFrame:
    """Stored rows of one day with the same words as one row: tokens, day, n_rows.

    Posts are shared and templates repeated, so equal texts are merged before they are parsed.
    """
    return stored.groupBy("tokens", "date").agg(F.count(F.lit(1)).alias("n_rows")).select(
        split_stored_tokens("tokens").alias("tokens"), parse_basket_day("date").alias("day"), "n_rows")


def daily_counts(stored: DataFrame) -> DataFrame:
    """Stored rows per valid day: day, n. Reads the day texts only."""
    by_text = stored.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    return by_text.select(parse_basket_day("date").alias("day"), "n").where("day is not null")


def mining_baskets(stored: DataFrame) -> DataFrame:
    """The form the miners use: row_index, distinct sorted words, day (NULL when invalid)."""
    return stored.select(
        "row_index",
        distinct_tokens(split_stored_tokens("tokens")).alias("tokens"),
        parse_basket_day("date").alias("day"))
