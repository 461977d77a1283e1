"""Command-line entry points: ``python -m wordtide.cli <job> ...``.

Jobs:

- ``clean``: raw posts (Parquet, or CSV exports with a header each) and a stop-word table to stored baskets (CSV: words joined by single
  spaces, day as yyyy-MM-dd), plus the quarantined rows and the funnel counts (Parquet).
- ``baseline``: stored baskets to the ranked whole-corpus topics (CSV report).
- ``mine``: stored baskets to the ranked persistent topics (CSV report) and, with a watch list,
  the per-window series of each watched topic (one text line per topic).
- ``raw-to-topics``: both steps at once, from raw posts.

Inputs are Parquet datasets; stored baskets may also be a CSV folder written by ``clean``.
The Spark session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.cleaning import annotate_posts, extraction_funnel
from wordtide.operators.topics import topic_series
from wordtide.plans.topic_jobs import (
    GLOBAL_SUPPORT, MAX_WINDOWS, MIN_WINDOWS, WINDOW_SUPPORT, corpus_topics, persistent_of, windows_of,
)
from wordtide.session import materialize
from wordtide.sources.baskets import mining_baskets, read_baskets_csv
from wordtide.sources.csv_files import read_posts_csv_files
from wordtide.sources.tables import (
    load_stop_list, read_posts_raw, read_stop_words, read_stored_baskets, read_watch_topics,
)
from wordtide.sources.writers import write_baskets_csv, write_itemsets_csv, write_table, write_topic_series_csv


def _stored_baskets(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return mining_baskets(read_stored_baskets(spark, path))
    parsed = read_baskets_csv(spark, path)
    return parsed.withColumn("tokens", F.array_sort(F.array_distinct("tokens")))


def _clean(spark: SparkSession, posts: str, stop_words: str, out: str, multiline: bool = False) -> DataFrame:
    """Write baskets, quarantine and funnel; return the baskets as written, so they are cleaned once."""
    if posts.rstrip("/").endswith(".parquet"):
        raw = read_posts_raw(spark, posts)
    else:
        raw = read_posts_csv_files(spark, posts, multiline)
    ids = [c for c in ("post_id", "ingest_ts") if c in raw.columns]
    stops = load_stop_list(read_stop_words(spark, stop_words))
    annotated = materialize(annotate_posts(raw, stops))
    baskets = annotated.where(F.col("reason").isNull()).select(*ids[:1], "day", "tokens")
    write_baskets_csv(baskets, f"{out}/baskets", keep=tuple(ids[:1]))
    write_table(annotated.where(F.col("reason").isNotNull()).select(*(ids or ("text", "date")), "reason"),
                f"{out}/quarantine")
    write_table(extraction_funnel(raw, stops), f"{out}/funnel")
    return baskets


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordtide")
    sub = parser.add_subparsers(dest="job", required=True)
    c = sub.add_parser("clean")
    c.add_argument("--posts", required=True)
    c.add_argument("--stop-words", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--multiline", action="store_true", help="CSV posts: honour quoted line breaks and quotes")
    b = sub.add_parser("baseline")
    b.add_argument("--baskets", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--min-support", type=float, default=GLOBAL_SUPPORT)
    m = sub.add_parser("mine")
    m.add_argument("--baskets", required=True)
    m.add_argument("--out", required=True)
    m.add_argument("--min-support", type=float, default=WINDOW_SUPPORT)
    m.add_argument("--min-windows", type=int, default=MIN_WINDOWS)
    m.add_argument("--max-windows", type=int, default=MAX_WINDOWS)
    m.add_argument("--watch-topics")
    r = sub.add_parser("raw-to-topics")
    r.add_argument("--posts", required=True)
    r.add_argument("--stop-words", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--multiline", action="store_true", help="CSV posts: honour quoted line breaks and quotes")
    r.add_argument("--global-support", type=float, default=GLOBAL_SUPPORT)
    r.add_argument("--window-support", type=float, default=WINDOW_SUPPORT)
    r.add_argument("--min-windows", type=int, default=MIN_WINDOWS)
    r.add_argument("--max-windows", type=int, default=MAX_WINDOWS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wordtide-{args.job}").getOrCreate()
    if args.job == "clean":
        _clean(spark, args.posts, args.stop_words, args.out, args.multiline)
    elif args.job == "baseline":
        write_itemsets_csv(corpus_topics(_stored_baskets(spark, args.baskets), args.min_support), args.out)
    elif args.job == "mine":
        baskets = materialize(_stored_baskets(spark, args.baskets))
        ranked = persistent_of(baskets, args.min_support, args.min_windows, args.max_windows)
        write_itemsets_csv(ranked, f"{args.out}/persistent", value_col="n_windows", out_name="count")
        if args.watch_topics:
            cal, windowed = windows_of(baskets, args.min_support)
            series = topic_series(windowed, cal, read_watch_topics(spark, args.watch_topics))
            write_topic_series_csv(series, f"{args.out}/series")
    else:
        baskets = _clean(spark, args.posts, args.stop_words, args.out, args.multiline)
        write_itemsets_csv(corpus_topics(baskets, args.global_support), f"{args.out}/global")
        write_itemsets_csv(persistent_of(baskets, args.window_support, args.min_windows, args.max_windows),
                           f"{args.out}/persistent", value_col="n_windows", out_name="count")


if __name__ == "__main__":
    main()
