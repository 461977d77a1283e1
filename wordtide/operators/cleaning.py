"""The cleaning job: raw posts to baskets, its row funnel and its quarantine.

Every rule is a per-row expression, so cleaning is one narrow stage: no shuffle, no Python
worker. The checks run in a fixed order and the first failing one names the reason a row is
dropped; ``clean_posts``, ``quarantine_posts`` and ``extraction_funnel`` all read the same
annotated rows, so their counts always agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.dates import has_three_parts, in_period, parse_post_day
from wordtide.functions.text import clean_tokens

REASONS = ("missing_text", "missing_date", "bad_date", "out_of_period", "no_words")


def annotate_posts(raw: DataFrame, stopwords: Iterable[str], text_col: str = "text",
                   date_col: str = "date", year: int = 2020,
                   months: tuple[int, int] = (7, 8)) -> DataFrame:
    """Add ``day``, ``tokens`` and ``reason`` (NULL for rows the cleaning keeps)."""
    stops = list(stopwords)
    text, date = F.col(text_col), F.col(date_col)
    day = parse_post_day(date)
    out = raw.withColumn("day", day).withColumn("tokens", clean_tokens(text, stops))
    reason = (
        F.when(text.isNull(), F.lit(REASONS[0]))
        .when(date.isNull(), F.lit(REASONS[1]))
        .when(F.col("day").isNull(), F.lit(REASONS[2]))
        .when(~in_period("day", year, months), F.lit(REASONS[3]))
        .when(F.size("tokens") == 0, F.lit(REASONS[4]))
    )
    return computed_once(out.withColumn("reason", reason))


def computed_once(df: DataFrame) -> DataFrame:
    """Make later filters read ``df``'s computed columns instead of recomputing them.

    The optimizer pushes a filter on a computed column below the projection that computes it,
    inlining the expression: the word pipeline would run twice (filter and output) and inside
    the scan, before any repartition. Passing the row through a one-row generator (``inline``
    of a one-element array) fixes the evaluation point: filters on its output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def clean_posts(raw: DataFrame, stopwords: Iterable[str], keep: Sequence[str] = ("post_id",),
                text_col: str = "text", date_col: str = "date", year: int = 2020,
                months: tuple[int, int] = (7, 8)) -> DataFrame:
    """Raw posts to baskets: ``keep`` columns, ``day`` and ``tokens`` (distinct, sorted).

    Every kept input row gives one basket; copies are not merged.
    """
    needed = list(dict.fromkeys([*keep, text_col, date_col]))
    ann = annotate_posts(raw.select(*needed), stopwords, text_col, date_col, year, months)
    return ann.where(F.col("reason").isNull()).select(*keep, "day", "tokens")


def quarantine_posts(raw: DataFrame, stopwords: Iterable[str],
                     keep: Sequence[str] = ("post_id", "ingest_ts"), text_col: str = "text",
                     date_col: str = "date", year: int = 2020,
                     months: tuple[int, int] = (7, 8)) -> DataFrame:
    """Every row the cleaning drops, with the first rule it fails."""
    needed = list(dict.fromkeys([*keep, text_col, date_col]))
    ann = annotate_posts(raw.select(*needed), stopwords, text_col, date_col, year, months)
    return ann.where(F.col("reason").isNotNull()).select(*keep, "reason")


def funnel_counts(text: Column, date: Column, day: Column, tokens: Column,
                  year: int = 2020, months: tuple[int, int] = (7, 8)) -> list[Column]:
    """The five funnel counts as aggregate expressions, for use in any ``agg``."""
    complete = text.isNotNull() & date.isNotNull()
    three = complete & has_three_parts(date)
    period = three & day.isNotNull() & in_period(day, year, months)
    baskets = period & (F.size(tokens) > 0)
    return [
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(three).alias("n_three_part"),
        F.count_if(period).alias("n_in_period"),
        F.count_if(baskets).alias("n_baskets"),
    ]


def extraction_funnel(raw: DataFrame, stopwords: Iterable[str], text_col: str = "text",
                      date_col: str = "date", year: int = 2020,
                      months: tuple[int, int] = (7, 8), by: Sequence[Column | str] = ()) -> DataFrame:
    """Rows in total and after each check, in one pass (optionally per ``by`` group)."""
    text, date = F.col(text_col), F.col(date_col)
    counts = funnel_counts(text, date, parse_post_day(date), clean_tokens(text, list(stopwords)),
                           year, months)
    if by:
        return raw.groupBy(*by).agg(*counts)
    return raw.agg(*counts)
