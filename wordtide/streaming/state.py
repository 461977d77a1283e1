"""Building blocks for restartable streaming jobs.

``BatchTable`` is an append-only table written
from ``foreachBatch``: each micro-batch writes its own partition, keyed by the batch id, with
dynamic partition overwrite, so a batch replayed after a failure replaces its earlier partial
output instead of adding to it. ``FirstDeliveries`` keeps the earliest delivery of every post id in such a
table; an earlier delivery that is read later comes as a correction. Results that later input can still change
are written anew, and ``pending`` tells which.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.operators.posts import first_deliveries
from wordtide.sources.tables import POSTS_RAW_SCHEMA

BATCH_COL = "_batch"
# Bytes of files in a micro-batch: enough to keep a cluster busy, so that a batch's fixed costs stay small beside its work.
BATCH_BYTES = 512 << 20


def newly_on_time(limit: Column) -> Column:
    """Whether a first delivery before ``limit`` is one that counts now and did not count before."""
    return (F.col("ingest_ts") < limit) & (F.col("replaced_ts").isNull() | (F.col("replaced_ts") >= limit))


def posts_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw posts read as a stream of the Parquet files that ``path`` names, so many bytes of files at a time.

    It may name a file, a folder of part files, or several of either by a pattern.
    """
    return spark.readStream.schema(POSTS_RAW_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(path)


class BatchTable:
    """An output table written one micro-batch at a time, idempotently per batch id."""

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int, by: tuple[str, ...] = ()) -> None:
        """Write one batch; ``by`` adds partition columns (for example the day) below the batch."""
        if by:
            # Rows of a day come together first, or every task would write a small file for each day.
            df = df.hint("rebalance", *map(F.col, by))
        (df.withColumn(BATCH_COL, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL, *by).parquet(self.path))

    def read(self, spark: SparkSession, schema: T.StructType, upto: int | None = None, batch: bool = False) -> DataFrame:
        """All committed rows, or those of batches up to ``upto``; with the batch column only if asked for."""
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException:
            df = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_COL, T.IntegerType())]))
        if upto is not None:
            df = df.where(F.col(BATCH_COL) <= upto)
        return df if batch else df.drop(BATCH_COL)


class FirstDeliveries:
    """The earliest delivery of each post id, whatever order the files are read in.

    ``take`` gives a micro-batch's deliveries that are earlier than all seen before. A post comes once, with a null
    ``replaced_ts``. If an earlier delivery of it is read afterwards, that one comes too, and ``replaced_ts`` is the
    time of the delivery that it replaces. ``columns`` are the posts' columns to keep; ``derive`` turns
    them into what is stored, and must keep ``post_id`` and ``ingest_ts``.
    """

    def __init__(self, path: str, columns: tuple[str, ...], derive: Callable[[DataFrame], DataFrame] = lambda df: df):
        self.table, self.columns, self.derive = BatchTable(path), columns, derive

    def take(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's new first deliveries. Of the batches before, only ids and times are read."""
        seen = (self.table.read(spark, _TIMES_SCHEMA, batch_id - 1).groupBy("post_id")
                .agg(F.min("ingest_ts").alias("replaced_ts")))
        firsts = (first_deliveries(batch, self.columns).join(seen, "post_id", "left")
                  .where(F.col("replaced_ts").isNull() | (F.col("ingest_ts") < F.col("replaced_ts"))))
        found = self.derive(firsts)
        self.table.write(found, batch_id)
        return (self.table.read(spark, found.schema, batch_id, batch=True)
                .where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL))


_TIMES_SCHEMA = T.StructType([POSTS_RAW_SCHEMA["post_id"], POSTS_RAW_SCHEMA["ingest_ts"]])


def pending(seen: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """The keys that got input (``seen``) in a later batch than their last result (``done``), or have none."""
    newest = lambda df, name: df.groupBy(key).agg(F.max(BATCH_COL).alias(name))
    return (newest(seen, "_seen").join(newest(done, "_done"), key, "left")
            .where(F.col("_done").isNull() | (F.col("_seen") > F.col("_done"))).select(key))


def latest(results: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Each key's rows from the last batch that wrote a result for it."""
    last = done.groupBy(key).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return results.join(last, [key, BATCH_COL], "left_semi").drop(BATCH_COL)


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable from ``checkpoint``)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
