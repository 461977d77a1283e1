"""Each job against its independent DuckDB statement, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wordtide.plans import expected_sql as X
from wordtide.plans import report_jobs as R
from wordtide.plans import topic_jobs as J
from wordtide.streaming import jobs as S

CASES = [
    ("clean_posts", J.clean_posts, X.CLEAN_POSTS_SQL),
    ("extraction_funnel", J.extraction_funnel, X.EXTRACTION_FUNNEL_SQL),
    ("quarantine_bad_posts", J.quarantine_bad_posts, X.QUARANTINE_BAD_POSTS_SQL),
    ("read_baskets_csv", J.read_baskets_csv, X.READ_BASKETS_CSV_SQL),
    ("global_topics", J.global_topics, X.GLOBAL_TOPICS_SQL),
    ("frequent_itemsets", J.frequent_itemsets, X.FREQUENT_ITEMSETS_SQL),
    ("top_global_topics_preview", J.top_global_topics_preview, X.TOP_GLOBAL_TOPICS_PREVIEW_SQL),
    ("watched_global_topics", J.watched_global_topics, X.WATCHED_GLOBAL_TOPICS_SQL),
    ("raw_to_global_topics", J.raw_to_global_topics, X.RAW_TO_GLOBAL_TOPICS_SQL),
    ("day_bounds", J.day_bounds, X.DAY_BOUNDS_SQL),
    ("window_calendar", J.window_calendar, X.WINDOW_CALENDAR_SQL),
    ("windowed_frequent_itemsets", J.windowed_frequent_itemsets, X.WINDOWED_FREQUENT_ITEMSETS_SQL),
    ("itemset_window_counts", J.itemset_window_counts, X.ITEMSET_WINDOW_COUNTS_SQL),
    ("persistent_topics", J.persistent_topics, X.PERSISTENT_TOPICS_SQL),
    ("track_topics", J.track_topics, X.TRACK_TOPICS_SQL),
    ("topics_in_date_range", J.topics_in_date_range, X.TOPICS_IN_DATE_RANGE_SQL),
    ("raw_to_persistent_topics", J.raw_to_persistent_topics, X.RAW_TO_PERSISTENT_TOPICS_SQL),
    ("word_counts", R.word_counts, X.WORD_COUNTS_SQL),
    ("daily_word_counts", R.daily_word_counts, X.DAILY_WORD_COUNTS_SQL),
    ("new_words_per_day", R.new_words_per_day, X.NEW_WORDS_PER_DAY_SQL),
    ("bursty_words", R.bursty_words, X.BURSTY_WORDS_SQL),
    ("repeated_baskets", R.repeated_baskets, X.REPEATED_BASKETS_SQL),
    ("basket_size_distribution", R.basket_size_distribution, X.BASKET_SIZE_DISTRIBUTION_SQL),
    ("word_pair_counts", R.word_pair_counts, X.WORD_PAIR_COUNTS_SQL),
    ("top_words_per_window", R.top_words_per_window, X.TOP_WORDS_PER_WINDOW_SQL),
    ("topic_persistence_classes", R.topic_persistence_classes, X.TOPIC_PERSISTENCE_CLASSES_SQL),
    ("topic_window_runs", R.topic_window_runs, X.TOPIC_WINDOW_RUNS_SQL),
    ("window_topic_drift", R.window_topic_drift, X.WINDOW_TOPIC_DRIFT_SQL),
    ("window_top_topics", R.window_top_topics, X.WINDOW_TOP_TOPICS_SQL),
    ("window_itemset_size_profile", R.window_itemset_size_profile, X.WINDOW_ITEMSET_SIZE_PROFILE_SQL),
    ("persistent_topic_series", R.persistent_topic_series, X.PERSISTENT_TOPIC_SERIES_SQL),
    ("post_topic_assignment", R.post_topic_assignment, X.POST_TOPIC_ASSIGNMENT_SQL),
    ("baseline_comparison", R.baseline_comparison, X.BASELINE_COMPARISON_SQL),
    ("watch_topic_daily_counts", R.watch_topic_daily_counts, X.WATCH_TOPIC_DAILY_COUNTS_SQL),
    ("watch_topic_window_counts", R.watch_topic_window_counts, X.WATCH_TOPIC_WINDOW_COUNTS_SQL),
    ("closed_frequent_itemsets", R.closed_frequent_itemsets, X.CLOSED_FREQUENT_ITEMSETS_SQL),
    ("maximal_frequent_itemsets", R.maximal_frequent_itemsets, X.MAXIMAL_FREQUENT_ITEMSETS_SQL),
    ("association_rules", R.association_rules, X.ASSOCIATION_RULES_SQL),
    ("rule_predictions", R.rule_predictions, X.RULE_PREDICTIONS_SQL),
    ("daily_global_topic_counts", R.daily_global_topic_counts, X.DAILY_GLOBAL_TOPIC_COUNTS_SQL),
    ("user_activity", R.user_activity, X.USER_ACTIVITY_SQL),
    ("hashtag_counts", R.hashtag_counts, X.HASHTAG_COUNTS_SQL),
    ("arrival_lag_profile", R.arrival_lag_profile, X.ARRIVAL_LAG_PROFILE_SQL),
    ("merge_post_versions", S.merge_post_versions, X.MERGE_POST_VERSIONS_SQL),
    ("stream_clean_posts", S.stream_clean_posts, X.STREAM_CLEAN_POSTS_SQL),
    ("stream_ingest_funnel", S.stream_ingest_funnel, X.STREAM_INGEST_FUNNEL_SQL),
    ("stream_daily_word_counts", S.stream_daily_word_counts, X.STREAM_DAILY_WORD_COUNTS_SQL),
    ("stream_hourly_post_volume", S.stream_hourly_post_volume, X.STREAM_HOURLY_POST_VOLUME_SQL),
    ("stream_window_topics", S.stream_window_topics, X.STREAM_WINDOW_TOPICS_SQL),
    ("stream_topic_onsets", S.stream_topic_onsets, X.STREAM_TOPIC_ONSETS_SQL),
    ("incremental_window_topics", S.incremental_window_topics, X.INCREMENTAL_WINDOW_TOPICS_SQL),
    ("stream_late_posts", S.stream_late_posts, X.STREAM_LATE_POSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
