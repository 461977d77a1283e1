"""Streaming and incremental jobs: restarts, replays and equality with the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordtide.operators.posts import merge_post_versions
from wordtide.operators.topics import windowed_frequent_itemsets
from wordtide.sources.baskets import mining_baskets
from wordtide.sources.tables import POSTS_RAW_SCHEMA
from wordtide.streaming import jobs
from wordtide.streaming.incremental import PostsTable, WindowTopicsTable

T0 = dt.datetime(2020, 7, 20, 12, 0)


def _posts(spark, rows):
    full = [(pid, "u", None, 1, date, text, None, None, False, ts) for pid, date, text, ts in rows]
    return spark.createDataFrame(full, POSTS_RAW_SCHEMA)


def _write_file(df, path):
    """One Parquet file, as the stream source lists files (not folders) in its input folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    schema = pa.schema([("post_id", pa.int64()), ("user_name", pa.string()), ("user_location", pa.string()),
                        ("user_followers", pa.int64()), ("date", pa.string()), ("text", pa.string()),
                        ("hashtags", pa.string()), ("source", pa.string()), ("is_retweet", pa.bool_()),
                        ("ingest_ts", pa.timestamp("us", tz="UTC"))])
    rows = [r.asDict() for r in df.collect()]
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


def test_stream_clean_restart_takes_each_post_once(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    spark.createDataFrame([("the",)], "word STRING").write.parquet(os.path.join(folder, "stop_words.parquet"))
    first = [(1, "2020-07-20 12:00:00", "mask wear", T0), (2, "2020-07-21", "new cases", T0),
             (3, "junk", "dropped", T0)]
    later = [(1, "2020-07-20 12:00:00", "mask wear", T0 + dt.timedelta(hours=3)),  # a re-delivery
             (4, "2020-07-22", "school reopen", T0 + dt.timedelta(hours=4)),
             (4, "2020-07-22", "school reopen", T0 + dt.timedelta(hours=4))]  # an exact copy
    _write_file(_posts(spark, first), os.path.join(folder, "posts_raw_0.parquet"))
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    jobs.stream_clean_posts(spark, folder, out, ckpt)
    _write_file(_posts(spark, later), os.path.join(folder, "posts_raw_1.parquet"))
    jobs.stream_clean_posts(spark, folder, out, ckpt)
    found = jobs.stream_clean_posts(spark, folder, out, ckpt)  # a restart with nothing new
    got = sorted((r.post_id, r.tokens, r.ingest_ts) for r in found.collect())
    assert got == [(1, ["mask", "wear"], T0), (2, ["cases", "new"], T0), (4, ["reopen", "school"], T0 + dt.timedelta(hours=4))]


def test_incremental_windows_equal_full_recompute_and_replay_is_noop(spark, small_dir):
    stored = spark.read.parquet(os.path.join(small_dir, "stored_baskets.parquet"))
    table = WindowTopicsTable(spark, tempfile.mkdtemp(prefix="inc-test-"))
    day = F.col("date")
    batches = [stored.where(day < "2020-07-28"), stored.where(day >= "2020-07-28")]
    for i, b in enumerate(batches):
        table.apply(i, b)
    table.apply(0, batches[0])  # replay of a committed batch
    full = windowed_frequent_itemsets(mining_baskets(stored))
    def key(r):
        return (r.window_start, tuple(r.items), r.freq)
    got = sorted(key(r) for r in table.result().withColumn("window_start", F.col("window_start").cast("date")).collect())
    assert got == sorted(key(r) for r in full.collect())


def test_post_upsert_any_split_and_repeat(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "posts_raw.parquet"))
    table = PostsTable(spark, tempfile.mkdtemp(prefix="upsert-test-"))
    late_first = raw.where(F.col("ingest_ts") >= "2020-08-10")
    table.merge(late_first)
    table.merge(raw.where(F.col("ingest_ts") < "2020-08-10"))
    table.merge(late_first)
    cols = ["post_id", "date", "first_ingest_ts", "last_ingest_ts", "n_deliveries"]
    assert sorted(table.posts().select(cols).collect()) == sorted(merge_post_versions(raw).select(cols).collect())


STREAMS = {
    jobs.stream_clean_posts: ("post_id", "day", "tokens", "ingest_ts"),
    jobs.stream_ingest_funnel: ("ingest_day", "n_total", "n_complete", "n_three_part", "n_in_period", "n_baskets"),
    jobs.stream_daily_word_counts: ("day", "word", "n_posts"),
    jobs.stream_late_posts: ("day", "n_late"),
    jobs.stream_hourly_post_volume: ("hour_start", "n_posts", "n_users", "n_retweets"),
    jobs.stream_window_topics: ("window_start", "items", "freq", "support"),
    jobs.stream_topic_onsets: ("topic", "window_start", "freq"),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_part_files_in_any_order_and_resumed_equal_one_file(spark, small_dir, job):
    """A stream stopped in the middle of hours and windows and resumed gives all values of an unbroken run.

    The part that is read first holds the later deliveries, so hours and windows that were closed get posts again.
    """
    folder, work = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-test-")
    for name in ("stop_words", "watch_topics"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    raw = spark.read.parquet(os.path.join(small_dir, "posts_raw.parquet")).cache()
    table = os.path.join(folder, "posts_raw.parquet")
    arguments = (f"{work}/out", f"{work}/checkpoint") if job is jobs.stream_clean_posts else (work,)
    for part in ("ingest_ts >= '2020-08-05 12:30:00'", "ingest_ts < '2020-08-05 12:30:00'"):
        raw.where(part).coalesce(1).write.mode("append").parquet(table)
        resumed = job(spark, folder, *arguments)
    rows = lambda df: sorted(map(tuple, df.select(*STREAMS[job]).collect()), key=str)
    assert rows(resumed) == rows(job(spark, small_dir))


@pytest.mark.parametrize("job", [jobs.stream_clean_posts, jobs.stream_daily_word_counts, jobs.stream_hourly_post_volume, jobs.stream_late_posts,
                                 jobs.stream_ingest_funnel, jobs.stream_window_topics, jobs.stream_topic_onsets], ids=lambda job: job.__name__)
def test_many_small_files_are_read_together(spark, small_dir, job):
    """Part files that came together are one micro-batch, not one for each file."""
    folder, work = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-test-")
    for name in ("stop_words", "watch_topics"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    posts = _posts(spark, [(i, "2020-07-20 12:00:00", "mask wear", T0) for i in range(6)])
    posts.repartitionByRange(3, "post_id").write.parquet(os.path.join(folder, "posts_raw.parquet"))
    job(spark, folder, *((f"{work}/out", f"{work}/checkpoint") if job is jobs.stream_clean_posts else (work,)))
    assert [name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()] == ["0"]
