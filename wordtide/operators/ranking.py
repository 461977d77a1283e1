"""Ranked reports: a global 0-based rank without moving all rows into one task, and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.session import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                     start: int = 0) -> DataFrame:
    """Add ``name``: the row's position under ``order`` (which must be a total order), from ``start``.

    The rows are range-partitioned and sorted by a distributed sort and then checkpointed, so
    partition contents and order are fixed. Each row's position is its partition's offset (a
    running sum over one count per partition) plus its position inside the partition.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright("_rid", _POS_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    pos = F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + pos + F.lit(start)).cast("long"))
            .drop("_part", "_offset", "_rid"))


def rank_itemsets(df: DataFrame, by: str = "freq", items_col: str = "items",
                  limit: int | None = None, name: str = "rank") -> DataFrame:
    """Rank sets by ``by`` descending, then ``items`` ascending (element by element, prefix first)."""
    order = [F.col(by).desc(), F.col(items_col).asc()]
    ranked = with_global_rank(df, order, name)
    if limit is not None:
        ranked = ranked.where(F.col(name) < limit)
    return ranked


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked from 1.

    The ``row_number() <= k`` filter lets Spark insert a group limit before the shuffle, so a
    hot group only ships its local top k from each task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)
