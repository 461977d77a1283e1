"""Incremental batch jobs: upserting post deliveries and keeping windowed topics current.

Both keep their state as tables in a folder the caller names (on a cluster, one under the
shared checkpoint folder), so a job can stop after any batch and go on later.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.dates import parse_basket_day
from wordtide.operators.posts import merge_post_versions
from wordtide.operators.topics import windowed_frequent_itemsets
from wordtide.operators.windows import calendar_from_daily
from wordtide.session import keep
from wordtide.sources.baskets import mining_baskets
from wordtide.sources.tables import POSTS_RAW_SCHEMA, STORED_BASKETS_SCHEMA

_BATCH = "_batch"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class PostsTable:
    """A posts table keyed by post_id, fed by batches of raw deliveries.

    The table stores each distinct delivery (post_id, ingest_ts) once; merging a batch appends
    only deliveries not stored yet, so merging the same batch twice, or batches in another order
    or split, gives the same table. ``posts()`` is one row per post from its first delivery.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/deliveries"

    def merge(self, batch: DataFrame) -> None:
        fresh = batch.select(*POSTS_RAW_SCHEMA.fieldNames()).dropDuplicates(["post_id", "ingest_ts"])
        stored = _read_or_none(self.spark, self.path)
        if stored is not None:
            fresh = fresh.join(stored.select("post_id", "ingest_ts"), ["post_id", "ingest_ts"], "left_anti")
        fresh.write.mode("append").parquet(self.path)

    def deliveries(self) -> DataFrame:
        stored = _read_or_none(self.spark, self.path)
        return stored if stored is not None else self.spark.createDataFrame([], POSTS_RAW_SCHEMA)

    def posts(self) -> DataFrame:
        return merge_post_versions(self.deliveries())


class WindowTopicsTable:
    """Per-window frequent word sets kept current as stored baskets arrive in batches.

    ``apply(batch_id, rows)`` stores the batch's rows partitioned by day, then recomputes only
    the windows whose days received rows and the windows the batch added to the calendar (a
    batch extending the span adds windows), reading only those windows' days; every other
    window's result is untouched. The calendar comes from per-day counts. Results are
    partitioned by window, and a recomputed window replaces its partition. A batch id already committed is
    skipped, so after a stop the caller simply replays its batches.
    """

    def __init__(self, spark: SparkSession, folder: str, min_support: float = 0.004, days: int = 4):
        self.spark, self.min_support, self.days = spark, min_support, days
        self.rows_path, self.result_path = f"{folder}/rows", f"{folder}/result"
        self.commit_path = f"{folder}/commits"

    def committed(self) -> DataFrame:
        """The ids of the batches applied so far."""
        log = _read_or_none(self.spark, self.commit_path)
        return self.spark.createDataFrame([], f"{_BATCH} INT") if log is None else log.select(_BATCH).distinct()

    def _rows(self, batches: DataFrame) -> DataFrame:
        """Received rows of the given batches: row_index, tokens, date, day (the partition)."""
        rows = _read_or_none(self.spark, self.rows_path)
        if rows is None:
            return self.spark.createDataFrame([], STORED_BASKETS_SCHEMA).withColumn("day", F.lit(None).cast("date"))
        return rows.join(batches, _BATCH, "left_semi").drop(_BATCH).withColumn("day", F.col("day").cast("date"))

    def _calendar(self, batches: DataFrame) -> DataFrame:
        # Per-day counts read only the day partition values of the received rows.
        daily = (self._rows(batches).where(F.col("day").isNotNull())
                 .groupBy("day").agg(F.count(F.lit(1)).alias("n")))
        return calendar_from_daily(daily, self.days, min_support=self.min_support)

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        done = self.committed()
        if not done.where(F.col(_BATCH) == batch_id).isEmpty():
            return
        this = self.spark.createDataFrame([(int(batch_id),)], f"{_BATCH} INT")
        received = done.unionByName(this)
        parsed = rows.select(*STORED_BASKETS_SCHEMA.fieldNames()).withColumn("day", parse_basket_day("date"))
        (parsed.withColumn(_BATCH, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_BATCH, "day")
         .parquet(self.rows_path))
        cal_after = keep(self._calendar(received))
        cal_before = self._calendar(done).select("window_start")
        new_days = self._rows(this).where(F.col("day").isNotNull()).select("day").distinct()
        touched = (new_days.select(F.explode(F.sequence(F.date_sub("day", self.days - 1), F.col("day")))
                                   .alias("window_start")))
        added = cal_after.select("window_start").join(cal_before, "window_start", "left_anti")
        affected = keep(cal_after.select("window_start")
                        .join(touched.unionByName(added).distinct(), "window_start", "left_semi"))
        # Only the days of the affected windows are read again (rows are partitioned by day).
        lo = affected.select(F.min("window_start")).scalar()
        hi = affected.select(F.date_add(F.max("window_start"), self.days - 1)).scalar()
        window_rows = mining_baskets(self._rows(received).where(F.col("day").between(lo, hi))
                                     .select(*STORED_BASKETS_SCHEMA.fieldNames()))
        sets = windowed_frequent_itemsets(window_rows, self.min_support, self.days,
                                          calendar=cal_after.join(affected, "window_start", "left_semi"))
        # A recomputed window with no frequent set still replaces its partition, by an empty marker row.
        marker = affected.select("window_start", F.lit(None).cast("array<string>").alias("items"),
                                 F.lit(None).cast("long").alias("freq"), F.lit(None).cast("double").alias("support"))
        (sets.unionByName(marker).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_start").parquet(self.result_path))
        this.write.mode("append").parquet(self.commit_path)

    def result(self) -> DataFrame:
        res = _read_or_none(self.spark, self.result_path)
        if res is None:
            return self.spark.createDataFrame([], "window_start DATE, items ARRAY<STRING>, freq BIGINT, support DOUBLE")
        return res.where(F.col("items").isNotNull()).select("window_start", "items", "freq", "support")
