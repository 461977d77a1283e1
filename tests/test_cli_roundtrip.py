"""Writers and readers: stored baskets and reports survive a write and a read back."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wordtide import cli
from wordtide.plans import topic_jobs as J
from wordtide.sources.baskets import read_baskets_csv


def test_clean_then_mine_from_written_files(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-test-")
    cli.main(["clean", "--posts", f"{small_dir}/posts_raw.parquet", "--stop-words",
              f"{small_dir}/stop_words.parquet", "--out", out])
    back = read_baskets_csv(spark, f"{out}/baskets")
    want = J.clean_posts(spark, small_dir)
    got = sorted((r.post_id, r.day, tuple(sorted(r.tokens))) for r in
                 back.select(F.col("post_id").cast("long").alias("post_id"), "day", "tokens").collect())
    assert got == sorted((r.post_id, r.day, tuple(r.tokens)) for r in want.collect())

    cli.main(["baseline", "--baskets", f"{out}/baskets", "--out", f"{out}/global", "--min-support", "0.02"])
    report = spark.read.option("header", True).csv(f"{out}/global")
    expected = J.corpus_topics(J.common.cleaned_posts(spark, small_dir), 0.02)
    as_text = expected.select(F.col("rank").cast("string").alias("rank"),
                              F.concat(F.lit("['"), F.array_join("items", "', '"), F.lit("']")).alias("items"),
                              F.col("freq").cast("string").alias("freq"))
    assert sorted(report.collect()) == sorted(as_text.collect())

    cli.main(["mine", "--baskets", f"{small_dir}/stored_baskets.parquet", "--out", f"{out}/mined",
              "--watch-topics", f"{small_dir}/watch_topics.parquet"])
    lines = spark.read.text(f"{out}/mined/series").collect()
    n_windows = J.window_calendar(spark, small_dir).count()
    assert len(lines) == spark.read.parquet(f"{small_dir}/watch_topics.parquet").count()
    assert all(len(r.value.split(",")) == n_windows + 1 for r in lines)
    assert os.path.isdir(f"{out}/mined/persistent")
