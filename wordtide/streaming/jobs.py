"""Streaming versions of the cleaning, funnel, word-count, volume and window-mining jobs.

Raw posts are read as a stream of Parquet files. Each job keeps its progress in a checkpoint
folder and writes its output so that a stop and restart at any point neither loses nor repeats
rows (see ``state``). The functions taking ``(spark, data_dir)`` run the stream over everything
available under ``data_dir``, end the input (which closes every open window), and return the
final table. They keep their progress in ``folder``; called again with the same folder, a job goes on
where it stopped. Without one they begin anew under the session's shared checkpoint folder.

Lateness rules are per row, from the post's own day or hour and its first delivery's ingest
time, so the results do not depend on how the input is cut into files and micro-batches, nor on their
order: an hour or window that gets posts after its result was written is written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.functions.dates import parse_post_time, utc_day, utc_hour_start, utc_midnight
from wordtide.operators.cleaning import annotate_posts, extraction_funnel
from wordtide.operators.mining import match_itemsets
from wordtide.operators.topics import windowed_frequent_itemsets
from wordtide.operators.windows import calendar_from_daily, window_days
from wordtide.plans import common
from wordtide.session import keep, scratch_path
from wordtide.streaming.state import (
    BatchTable, FirstDeliveries, latest, newly_on_time, pending, posts_stream, run_available,
)

# A post of day d is late from midnight UTC starting day d + 4; a post of hour h from h + 7 hours.
DAY_LATENESS_DAYS = 4
HOUR_LATENESS_HOURS = 7
WINDOW_DAYS = 4
# The raw posts files among the tables of a data folder.
POSTS_FILES = "posts_raw*.parquet"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_stream(spark, f"{data_dir}/{POSTS_FILES}")


def _cleaned_firsts(spark: SparkSession, data_dir: str, base: str) -> FirstDeliveries:
    """First deliveries with their day and words, and why the cleaning drops them, if it does."""
    stops = common.stop_list(spark, data_dir)
    return FirstDeliveries(f"{base}/firsts", ("date", "text"), lambda firsts: annotate_posts(firsts, stops).select(
        "post_id", "ingest_ts", "replaced_ts", "day", "tokens", "reason"))


def _day_limit() -> Column:
    """When a post becomes too late for its day."""
    return utc_midnight("day", DAY_LATENESS_DAYS)


# ---------------------------------------------------------------- clean posts

_CLEAN_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("tokens", T.ArrayType(T.StringType())), T.StructField("ingest_ts", T.TimestampType())])


def stream_clean_posts(spark: SparkSession, data_dir: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Clean raw posts as they arrive into an append-only baskets table; returns one row per post, its first delivery."""
    base = scratch_path(spark, "stream-clean")
    out = out or f"{base}/baskets"
    checkpoint = checkpoint or f"{base}/checkpoint"
    firsts, baskets = _cleaned_firsts(spark, data_dir, checkpoint), BatchTable(out)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        kept = firsts.take(spark, batch, batch_id).where(F.col("reason").isNull())
        baskets.write(kept.select("post_id", "day", "tokens", "ingest_ts"), batch_id)

    run_available(_posts(spark, data_dir).writeStream.foreachBatch(on_batch), checkpoint)
    # A row for every post; a second one only where an earlier delivery was read after a later one.
    return (baskets.read(spark, _CLEAN_SCHEMA).groupBy("post_id")
            .agg(F.min_by(F.struct("day", "tokens", "ingest_ts"), "ingest_ts").alias("first")).select("post_id", "first.*"))


# ---------------------------------------------------------------- funnel per ingest day

_FUNNEL_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in (
    "n_total", "n_complete", "n_three_part", "n_in_period", "n_baskets")] + [T.StructField("ingest_day", T.DateType())])


def stream_ingest_funnel(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The cleaning funnel per UTC ingest day, updated as rows arrive (every row counts)."""
    base = folder or scratch_path(spark, "stream-funnel")
    partials = BatchTable(f"{base}/partials")
    stops = common.stop_list(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partials.write(extraction_funnel(batch, stops, by=[utc_day("ingest_ts").alias("ingest_day")]), batch_id)

    run_available(_posts(spark, data_dir).writeStream.foreachBatch(on_batch), f"{base}/checkpoint")
    counts = [c for c in _FUNNEL_SCHEMA.fieldNames() if c != "ingest_day"]
    return (partials.read(spark, _FUNNEL_SCHEMA).groupBy("ingest_day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in counts]))


# ---------------------------------------------------------------- daily word counts

_WORDS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("word", T.StringType()),
                              T.StructField("n_posts", T.LongType())])
_LATE_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_late", T.LongType())])


def _daily_word_stream(spark: SparkSession, data_dir: str, folder: str | None) -> tuple[BatchTable, BatchTable]:
    """Run the per-day word counting stream; returns its (word counts, late posts) tables."""
    base = folder or scratch_path(spark, "stream-words")
    words, late = BatchTable(f"{base}/words"), BatchTable(f"{base}/late")
    firsts = _cleaned_firsts(spark, data_dir, base)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        kept = firsts.take(spark, batch, batch_id).where(F.col("reason").isNull())
        counted, limit = newly_on_time(_day_limit()), _day_limit()
        words.write(kept.where(counted).select("day", F.explode("tokens").alias("word"))
                    .groupBy("day", "word").agg(F.count(F.lit(1)).alias("n_posts")), batch_id)
        # An on-time delivery read after a late one takes the post back from the late ones.
        change = (F.when((F.col("ingest_ts") >= limit) & F.col("replaced_ts").isNull(), 1)
                  .when(counted & F.col("replaced_ts").isNotNull(), -1))
        late.write(kept.withColumn("change", change).where("change is not null").groupBy("day")
                   .agg(F.sum("change").alias("n_late")), batch_id)

    run_available(_posts(spark, data_dir).writeStream.foreachBatch(on_batch), f"{base}/checkpoint")
    return words, late


def stream_daily_word_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running per-day word counts of on-time cleaned posts; late posts are counted apart."""
    words, _ = _daily_word_stream(spark, data_dir, folder)
    return (words.read(spark, _WORDS_SCHEMA).groupBy("day", "word")
            .agg(F.sum("n_posts").cast("long").alias("n_posts")))


def stream_late_posts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per day, the cleaned posts the word-count stream left out as late."""
    _, late = _daily_word_stream(spark, data_dir, folder)
    return late.read(spark, _LATE_SCHEMA).groupBy("day").agg(F.sum("n_late").cast("long").alias("n_late")).where("n_late > 0")


# ---------------------------------------------------------------- hourly volume

_HOUR_POSTS_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()),
                                   T.StructField("user_name", T.StringType()),
                                   T.StructField("is_retweet", T.BooleanType())])
_HOUR_POSTS_STORED = T.StructType(_HOUR_POSTS_SCHEMA.fields + [T.StructField("_hour_day", T.DateType())])
_PROGRESS_SCHEMA = T.StructType([T.StructField("max_ingest", T.TimestampType())])
_HOURS_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType())])


def _hour_volume(posts: DataFrame) -> DataFrame:
    return posts.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_name").alias("n_users"),
        F.count_if(F.coalesce(F.col("is_retweet"), F.lit(False))).alias("n_retweets"))


def stream_hourly_post_volume(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Posts per hour of posting; each hour is written once it closes (7 hours after it starts).

    On-time posts are kept partitioned by the day of their hour, and the hours seen per batch
    apart, so closing an hour reads only the posts of the days being closed. Hours still open at the end of the
    input are part of the returned table, but are not recorded: a resumed job goes on counting them.
    """
    base = folder or scratch_path(spark, "stream-hourly")
    posts, hours_seen = BatchTable(f"{base}/posts"), BatchTable(f"{base}/hours")
    progress, written, output = BatchTable(f"{base}/progress"), BatchTable(f"{base}/written"), BatchTable(f"{base}/volume")
    firsts = FirstDeliveries(f"{base}/firsts", ("date", "user_name", "is_retweet"), lambda posts: posts.withColumn(
        "hour_start", utc_hour_start(parse_post_time("date"))).drop("date"))
    lateness = F.expr(f"INTERVAL {HOUR_LATENESS_HOURS} HOURS")

    def due(upto: int | None = None, done_upto: int | None = None) -> DataFrame:
        return pending(hours_seen.read(spark, _HOURS_SCHEMA, upto, batch=True),
                       written.read(spark, _HOURS_SCHEMA, done_upto, batch=True), "hour_start")

    def volume(hours: DataFrame, upto: int | None = None) -> DataFrame:
        lo, hi = (hours.select(utc_day(of("hour_start"))).scalar() for of in (F.min, F.max))
        seen = (posts.read(spark, _HOUR_POSTS_STORED, upto)
                .where(F.col("_hour_day").cast("date").between(lo, hi)).drop("_hour_day"))
        return _hour_volume(seen.join(hours, "hour_start", "left_semi"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        read = firsts.take(spark, batch, batch_id)
        on_time = (read.where(F.col("hour_start").isNotNull() & newly_on_time(F.col("hour_start") + lateness))
                   .select("hour_start", "user_name", "is_retweet", utc_day("hour_start").alias("_hour_day")))
        posts.write(on_time, batch_id, by=("_hour_day",))
        hours_seen.write(on_time.select("hour_start").distinct(), batch_id)
        progress.write(read.agg(F.max("ingest_ts").alias("max_ingest")), batch_id)
        now = progress.read(spark, _PROGRESS_SCHEMA, batch_id).select(F.max("max_ingest")).scalar()
        closed = keep(due(batch_id, batch_id - 1).where(F.col("hour_start") + lateness <= now))
        output.write(volume(closed, batch_id), batch_id)
        # Written last: a batch that breaks off before this is done again as a whole.
        written.write(closed, batch_id)
        closed.unpersist()

    run_available(_posts(spark, data_dir).writeStream.foreachBatch(on_batch), f"{base}/checkpoint")
    schema = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("n_posts", T.LongType()),
                           T.StructField("n_users", T.LongType()), T.StructField("n_retweets", T.LongType())])
    still_open = keep(due())
    closed = latest(output.read(spark, schema, batch=True), written.read(spark, _HOURS_SCHEMA, batch=True), "hour_start")
    return closed.join(still_open, "hour_start", "left_anti").unionByName(volume(still_open))


# ---------------------------------------------------------------- window topics and onsets

_BASKET_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                               T.StructField("tokens", T.ArrayType(T.StringType()))])
_WINDOWS_SCHEMA = T.StructType([T.StructField("window_start", T.DateType())])
_DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.LongType())])
_TOPICS_SCHEMA = T.StructType([T.StructField("window_start", T.DateType()),
                               T.StructField("items", T.ArrayType(T.StringType())),
                               T.StructField("freq", T.LongType()), T.StructField("support", T.DoubleType())])


def _window_stream(spark: SparkSession, data_dir: str, folder: str | None,
                   min_support: float = 0.004) -> tuple[DataFrame, DataFrame]:
    """Run the windowed miner over the post stream; returns (window calendar, frequent sets).

    Window s covers days s .. s+3; its last day stops taking posts at midnight UTC starting
    s + 7, so the window is mined and written once the largest first-delivery ingest time seen
    reaches that instant. Windows still open at the end of the input are mined for the returned table only.
    """
    base = folder or scratch_path(spark, "stream-windows")
    baskets, progress, daily = BatchTable(f"{base}/baskets"), BatchTable(f"{base}/progress"), BatchTable(f"{base}/daily")
    written, topics_out = BatchTable(f"{base}/written"), BatchTable(f"{base}/topics")
    firsts = _cleaned_firsts(spark, data_dir, base)

    def calendar(upto: int | None = None) -> DataFrame:
        return keep(calendar_from_daily(daily.read(spark, _DAILY_SCHEMA, upto), WINDOW_DAYS, min_support=min_support))

    def due(cal: DataFrame, upto: int | None = None, done_upto: int | None = None) -> DataFrame:
        seen = window_days(cal, "day", WINDOW_DAYS).join(daily.read(spark, _DAILY_SCHEMA, upto, batch=True), "day")
        return pending(seen, written.read(spark, _WINDOWS_SCHEMA, done_upto, batch=True), "window_start")

    def mined(windows: DataFrame, cal: DataFrame, upto: int | None = None) -> DataFrame:
        # Only the days of these windows are read (baskets are partitioned by day).
        lo = windows.select(F.min("window_start")).scalar()
        hi = windows.select(F.date_add(F.max("window_start"), WINDOW_DAYS - 1)).scalar()
        seen = (baskets.read(spark, _BASKET_SCHEMA, upto)
                .withColumn("day", F.col("day").cast("date")).where(F.col("day").between(lo, hi)))
        return windowed_frequent_itemsets(seen, min_support, WINDOW_DAYS, calendar=cal.join(windows, "window_start", "left_semi"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        read = firsts.take(spark, batch, batch_id)
        kept = read.where(F.col("reason").isNull() & newly_on_time(_day_limit()))
        baskets.write(kept.select("day", "tokens"), batch_id, by=("day",))
        daily.write(kept.groupBy("day").agg(F.count(F.lit(1)).alias("n")), batch_id)
        progress.write(read.agg(F.max("ingest_ts").alias("max_ingest")), batch_id)
        now = progress.read(spark, _PROGRESS_SCHEMA, batch_id).select(F.max("max_ingest")).scalar()
        cal = calendar(batch_id)
        closed = keep(due(cal, batch_id, batch_id - 1)
                      .where(utc_midnight("window_start", WINDOW_DAYS - 1 + DAY_LATENESS_DAYS) <= now))
        topics_out.write(mined(closed, cal, batch_id), batch_id)
        # Written last: a batch that breaks off before this is done again as a whole.
        written.write(closed, batch_id)

    run_available(_posts(spark, data_dir).writeStream.foreachBatch(on_batch), f"{base}/checkpoint")
    cal = calendar()
    still_open = keep(due(cal))
    closed = latest(topics_out.read(spark, _TOPICS_SCHEMA, batch=True),
                    written.read(spark, _WINDOWS_SCHEMA, batch=True), "window_start")
    return cal, closed.join(still_open, "window_start", "left_anti").unionByName(mined(still_open, cal))


def stream_window_topics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Frequent word sets per four-day window of on-time streamed posts, written as windows close."""
    return _window_stream(spark, data_dir, folder)[1]


def stream_topic_onsets(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts when a watched topic becomes frequent in a window after not being so the day before."""
    _, windowed = _window_stream(spark, data_dir, folder)
    present = keep(match_itemsets(windowed, common.watch_topics(spark, data_dir))
                   .groupBy("topic", "window_start").agg(F.max("freq").alias("freq")))
    day_before = present.select("topic", F.date_add("window_start", 1).alias("window_start"))
    return present.join(day_before, ["topic", "window_start"], "left_anti")


# ---------------------------------------------------------------- incremental batches

# Deliveries are replayed in batches of this many days, in arrival order.
BATCH_DAYS = 14
# The batch of rows without a valid day, which come last.
UNDATED_BATCH = 2**30


def _batch_numbers(df: DataFrame, key) -> list[int]:
    """The replay's batches in order: one number for each stretch of days."""
    return sorted(r["_b"] for r in df.select(key.alias("_b")).distinct().collect())


def incremental_window_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed frequent sets kept current while stored baskets arrive in day-range batches.

    Batches follow the baskets' days (rows without a valid day come last); after each batch
    only the touched and newly added windows are recomputed.
    """
    from wordtide.functions.dates import parse_basket_day
    from wordtide.streaming.incremental import WindowTopicsTable

    stored = common.read_stored(spark, data_dir)
    day = parse_basket_day("date")
    first = stored.select(F.min(day)).scalar()
    batch_of = F.coalesce(F.floor(F.datediff(day, first) / BATCH_DAYS).cast("int"), F.lit(UNDATED_BATCH))
    keyed = keep(stored.withColumn("_b", batch_of))
    table = WindowTopicsTable(spark, scratch_path(spark, "incremental-windows"))
    for b in _batch_numbers(keyed, F.col("_b")):
        table.apply(b, keyed.where(F.col("_b") == b).drop("_b"))
    return table.result().select(F.col("window_start").cast("date").alias("window_start"), "items", "freq", "support")


def merge_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw deliveries into a posts table keyed by post id, in ingest-day batches."""
    from wordtide.streaming.incremental import PostsTable

    raw = common.posts_raw(spark, data_dir)
    first = raw.select(F.min(utc_day("ingest_ts"))).scalar()
    keyed = keep(raw.withColumn("_b", F.floor(F.datediff(utc_day("ingest_ts"), first) / BATCH_DAYS).cast("int")))
    table = PostsTable(spark, scratch_path(spark, "posts-table"))
    for b in _batch_numbers(keyed, F.col("_b")):
        table.merge(keyed.where(F.col("_b") == b).drop("_b"))
    return table.posts()
