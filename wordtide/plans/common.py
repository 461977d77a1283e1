"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.cleaning import clean_posts

from wordtide.sources.baskets import mining_baskets, parse_baskets
from wordtide.sources.tables import (
    load_stop_list, read_export_lines, read_posts_raw, read_stop_words, read_stored_baskets,
    read_watch_topics, table_path,
)


def posts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts_raw(spark, table_path(data_dir, "posts_raw"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(data_dir, "export_lines"))


def stop_list(spark: SparkSession, data_dir: str) -> list[str]:
    return load_stop_list(read_stop_words(spark, table_path(data_dir, "stop_words")))


def watch_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_watch_topics(spark, table_path(data_dir, "watch_topics"))


def stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baskets as row_index, tokens (stored order), day."""
    return parse_baskets(read_stored_baskets(spark, table_path(data_dir, "stored_baskets")))


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored baskets table as stored: row_index, tokens text, date text."""
    return read_stored_baskets(spark, table_path(data_dir, "stored_baskets"))


def baskets_for_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored baskets as row_index, distinct sorted tokens, day."""
    return mining_baskets(read_stored_baskets(spark, table_path(data_dir, "stored_baskets")))


def cleaned_posts(spark: SparkSession, data_dir: str, keep=("post_id",)) -> DataFrame:
    """Raw posts through the cleaning job: keep columns, day, tokens."""
    return clean_posts(posts_raw(spark, data_dir), stop_list(spark, data_dir), keep=keep)
