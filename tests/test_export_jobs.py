"""Jobs over CSV exports: typed values, malformed records, and the written reports."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from wordtide.operators.topics import topic_series
from wordtide.plans import common, export_jobs, topic_jobs

# Made-up export lines: values that fit and ones that don't, and a record with a field too many.
LINES = ["date,text,hashtags,is_retweet,user_followers",
         "2020-07-25 10:00:00,one,\"['Mask', 'b']\",TRUE,12",
         "2020-07-32,two,[],no,-3",
         "2020-7-5,three,\"[Mask]\",False,99999999999999999999",
         ",,,,",
         "2020-07-25 25:00:00,five,['a'],,１２",
         "a,b,c,d,e,f"]


def test_typed_posts_and_malformed_records(spark, tmp_path):
    spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string") \
        .write.parquet(f"{tmp_path}/export_lines.parquet")
    posts = export_jobs.load_exported_posts(spark, str(tmp_path), f"{tmp_path}/out").orderBy("record_no").collect()
    micros = lambda *t: int(dt.datetime(*t, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    times = [r[0] for r in spark.read.parquet(f"{tmp_path}/out/posts").orderBy("record_no").select(F.unix_micros("posted_at")).collect()]
    assert times == [micros(2020, 7, 25, 10), None, micros(2020, 7, 5), None, None]
    assert [(r.hashtags, r.is_retweet, r.user_followers, r.bad_columns) for r in posts] == [
        (["Mask", "b"], True, 12, []), ([], None, None, ["date", "is_retweet", "user_followers"]),
        (None, False, None, ["hashtags", "user_followers"]), (None, None, None, []), (["a"], None, None, ["date", "user_followers"])]
    assert [(r.file_name, r.line_no, r.n_fields) for r in spark.read.parquet(f"{tmp_path}/out/malformed").collect()] == [("a.csv", 7, 6)]


def test_reports_from_exports(spark, small_dir, tmp_path):
    found = export_jobs.exports_to_topic_reports(spark, small_dir, str(tmp_path), 0.03, 0.03).collect()
    baskets = spark.read.parquet(f"{tmp_path}/baskets")
    whole = {tuple(r["items"]): r.freq for r in topic_jobs.corpus_topics(baskets, 0.03).collect()}
    assert whole and {tuple(r["items"]): r.global_freq for r in found if r.global_freq} == whole
    persistent = topic_jobs.persistent_of(baskets, 0.03).collect()
    assert {(tuple(r["items"]), r.n_windows) for r in found if r.kind != "global_only"} == {(tuple(r["items"]), r.n_windows) for r in persistent}
    lines = lambda name: [r[0] for r in spark.read.text(f"{tmp_path}/{name}").collect()]
    assert len(lines("global")) >= len(whole) and len(lines("persistent")) >= len(persistent)
    calendar, windowed = topic_jobs.windows_of(baskets, 0.03)
    series = defaultdict(list)
    for r in topic_series(windowed, calendar, common.watch_topics(spark, small_dir)).orderBy("window_start").collect():
        series[r.topic].append(str(r.freq))
    assert sorted(lines("series")) == sorted(",".join([topic, *values]) for topic, values in series.items())
