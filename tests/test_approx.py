"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordtide.plans import report_jobs as R
from wordtide.plans import topic_jobs as J


def test_count_min_is_one_sided_and_bounded(spark, sf_dir):
    exact = {r.word: r.n_baskets for r in R.word_counts(spark, sf_dir).collect()}
    n = spark.read.parquet(f"{sf_dir}/stored_baskets.parquet").count()
    est = {r.word: r.n_estimate for r in R.approx_word_counts(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    assert all(exact[w] <= est[w] <= exact[w] + 0.001 * n for w in exact)


def test_distinct_words_per_window_within_five_percent(spark, sf_dir):
    baskets = spark.read.parquet(f"{sf_dir}/stored_baskets.parquet")
    est = {r.window_start: r.n_words_estimate for r in R.approx_distinct_words_per_window(spark, sf_dir).collect()}
    words = R.top_words_per_window(spark, sf_dir, k=10**9)
    exact = {r.window_start: r.n for r in words.groupBy("window_start").agg(F.count("*").alias("n")).collect()}
    assert baskets.count() > 0 and set(est) >= set(exact)
    for w, n in exact.items():
        assert abs(est[w] - n) <= 0.05 * n
    assert all(v == 0 for w, v in est.items() if w not in exact)


def test_sampled_topics_bounds(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/stored_baskets.parquet").count()
    truth = {tuple(r.items): r.freq / n for r in J.frequent_itemsets(spark, sf_dir, 0.004).collect() if len(r.items) >= 2}
    got = {tuple(r.items): r.support_estimate for r in R.approx_global_topics_sampled(spark, sf_dir).collect()}
    assert all(k in got for k, s in truth.items() if s >= 0.007)
    assert all(truth.get(k, 0.0) >= 0.005 and abs(truth[k] - s) <= 0.001 for k, s in got.items())
