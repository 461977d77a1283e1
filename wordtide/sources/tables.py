"""Readers of the project's tables, each with a declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T



POSTS_RAW_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("user_followers", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STORED_BASKETS_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("tokens", T.StringType()),
    T.StructField("date", T.StringType()),
])

WATCH_TOPICS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("exact", T.BooleanType()),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_posts_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTS_RAW_SCHEMA).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)


def read_stored_baskets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_BASKETS_SCHEMA).parquet(path)


def read_watch_topics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WATCH_TOPICS_SCHEMA).parquet(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(path)


def load_stop_list(stop_words: DataFrame) -> list[str]:
    """The stop words as a Python list: a language's function words, whatever the data."""
    return sorted(r.word for r in stop_words.select("word").where("word IS NOT NULL").distinct().collect())
