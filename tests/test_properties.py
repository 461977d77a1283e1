"""Properties: word order and partitioning never change results; the stated laws hold."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtide.operators.mining import mine_itemsets
from wordtide.plans import report_jobs as R
from wordtide.plans import topic_jobs as J

WORDS = st.sampled_from(["a", "b", "c", "d", "e", "ß", "ю"])
BASKETS = st.lists(st.lists(WORDS, max_size=5), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=BASKETS, min_count=st.integers(1, 4), seed=st.integers(0, 10**6))
def test_order_and_partitioning_do_not_matter(spark, rows, min_count, seed):
    rnd = random.Random(seed)
    shuffled = [rnd.sample(r, len(r)) for r in rows]
    rnd.shuffle(shuffled)
    a = spark.createDataFrame([(r,) for r in rows], "tokens ARRAY<STRING>")
    b = spark.createDataFrame([(r,) for r in shuffled], "tokens ARRAY<STRING>").repartition(3)
    def got(df):
        return sorted((tuple(r.items), r.freq) for r in mine_itemsets(df, min_count=min_count).collect())
    assert got(a) == got(b)


def test_subsets_are_at_least_as_frequent(spark, small_dir):
    sets = {tuple(r.items): r.freq for r in J.frequent_itemsets(spark, small_dir, 0.02).collect()}
    for items, freq in sets.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert sets[sub] >= freq


def test_windowed_subsets_and_series_law(spark, small_dir):
    windowed = {(r.window_start, tuple(r.items)): r.freq
                for r in J.windowed_frequent_itemsets(spark, small_dir).collect()}
    for (w, items), freq in windowed.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if len(sub) >= 2:
                assert windowed[(w, sub)] >= freq
    series = R.persistent_topic_series(spark, small_dir)
    nonzero = series.where(F.col("freq") > 0).groupBy("items").count()
    ranked = J.persistent_topics(spark, small_dir)
    assert sorted((tuple(r.items), r["count"]) for r in nonzero.collect()) == \
        sorted((tuple(r.items), r.n_windows) for r in ranked.collect())


def test_class_and_count_laws(spark, small_dir):
    classes = {tuple(r.items) for r in R.topic_persistence_classes(spark, small_dir).where("class = 'persistent'").collect()}
    assert classes == {tuple(r.items) for r in J.persistent_topics(spark, small_dir).collect()}
    f = J.extraction_funnel(spark, small_dir).first()
    assert f.n_total >= f.n_complete >= f.n_three_part >= f.n_in_period >= f.n_baskets
    assert J.clean_posts(spark, small_dir).count() + J.quarantine_bad_posts(spark, small_dir).count() == f.n_total
