"""Profiles of raw posts: accounts, hashtags, arrival lag, topic spread over users, and the
merge of repeated deliveries into one row per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.dates import parse_post_day, parse_post_time, in_period
from wordtide.operators.containment import contained_sets

POST_COLUMNS = ("user_name", "user_location", "user_followers", "date", "text", "hashtags",
                "source", "is_retweet")

# Lag buckets: name and lower bound in seconds, each closed below and open above.
LAG_BUCKETS = (("under_1m", 0), ("1m_1h", 60), ("1h_1d", 3600), ("1d_7d", 86400), ("over_7d", 604800))


def first_deliveries(raw: DataFrame, cols=POST_COLUMNS) -> DataFrame:
    """One row per post_id: ``cols`` from its earliest delivery, with that delivery's ingest_ts.

    Rows equal in post_id and ingest_ts are copies, so the earliest one is well defined.
    """
    first = F.min_by(F.struct(*cols), "ingest_ts")
    return (raw.groupBy("post_id").agg(first.alias("_first"), F.min("ingest_ts").alias("ingest_ts"))
            .select("post_id", *[F.col("_first")[c].alias(c) for c in cols], "ingest_ts"))


def merge_post_versions(raw: DataFrame) -> DataFrame:
    """One row per post: its first delivery's columns, first/last ingest and distinct deliveries."""
    first = F.min_by(F.struct(*POST_COLUMNS), "ingest_ts")
    return (raw.groupBy("post_id").agg(
        first.alias("_first"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.count_distinct("ingest_ts").alias("n_deliveries"))
        .select("post_id", *[F.col("_first")[c].alias(c) for c in POST_COLUMNS],
                "first_ingest_ts", "last_ingest_ts", "n_deliveries"))


def user_activity(raw: DataFrame) -> DataFrame:
    """Per account: distinct posts, rows, distinct shares, first/last ingest, share of all posts."""
    total = raw.select(F.count_distinct("post_id")).scalar()
    return (raw.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.count_distinct("post_id").alias("n_posts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("is_retweet"), F.col("post_id"))).alias("n_retweets"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"))
        .withColumn("share", F.col("n_posts") / total))


def hashtag_list(hashtags: Column | str) -> Column:
    """Tags of a quoted list text such as "['Mask', 'covid19']", lower-cased."""
    c = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.transform(F.regexp_extract_all(c, F.lit(r"'([^']*)'"), 1), lambda t: F.lower(t))


def hashtag_counts(raw: DataFrame, year: int = 2020, months: tuple[int, int] = (7, 8)) -> DataFrame:
    """Per valid day and tag: distinct posts and distinct named users carrying it."""
    day = parse_post_day("date")
    tagged = (raw.where(F.col("date").isNotNull())
              .select("post_id", "user_name", day.alias("day"), F.explode(hashtag_list("hashtags")).alias("tag"))
              .where(F.col("day").isNotNull() & in_period("day", year, months)))
    return tagged.groupBy("day", "tag").agg(F.count_distinct("post_id").alias("n_posts"),
                                            F.count_distinct("user_name").alias("n_users"))


def arrival_lag_profile(raw: DataFrame) -> DataFrame:
    """First deliveries bucketed by lag (ingest time minus post time): posts and largest lag."""
    first = first_deliveries(raw, ("date",))
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros(parse_post_time("date"))
    bucket = F.when(F.col("_lag") < 0, F.lit("negative"))
    for (name, lo), nxt in zip(LAG_BUCKETS, list(LAG_BUCKETS[1:]) + [None]):
        cond = F.col("_lag") >= lo * 1_000_000
        if nxt is not None:
            cond = cond & (F.col("_lag") < nxt[1] * 1_000_000)
        bucket = bucket.when(cond, F.lit(name))
    return (first.select(lag_us.alias("_lag")).where(F.col("_lag").isNotNull())
            .withColumn("bucket", bucket)
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_posts"),
                                   F.floor(F.max("_lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds")))


def topic_user_spread(baskets: DataFrame, sets: DataFrame, exact: bool = True) -> DataFrame:
    """Per set: freq, distinct named users behind it, and its top user (ties to the smallest name).

    ``baskets`` holds ``user_name`` and ``tokens``; ``sets`` holds
    ``items`` and ``freq``. With ``exact`` false, ``n_users_estimate`` (HyperLogLog++, 1% relative
    standard deviation) replaces the exact distinct count and top-user columns.
    """
    with_user = contained_sets(baskets, ["user_name"], sets.select("items"), ["items"])
    if not exact:
        est = with_user.groupBy("items").agg(F.approx_count_distinct("user_name", 0.01).cast("double")
                                             .alias("n_users_estimate"))
        return sets.select("items", "freq").join(est, "items", "left").select(
            "items", "freq", F.coalesce("n_users_estimate", F.lit(0.0)).alias("n_users_estimate"))
    per_user = (with_user.where(F.col("user_name").isNotNull())
                .groupBy("items", "user_name").agg(F.count(F.lit(1)).alias("_n")))
    top = F.min_by(F.struct(F.col("user_name"), F.col("_n")), F.struct(-F.col("_n"), F.col("user_name")))
    per_set = per_user.groupBy("items").agg(F.count(F.lit(1)).alias("n_users"), top.alias("_top"))
    return (sets.select("items", "freq").join(per_set, "items", "left")
            .select("items", "freq", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
                    F.col("_top")["user_name"].alias("top_user"),
                    F.col("_top")["_n"].alias("top_user_freq")))
