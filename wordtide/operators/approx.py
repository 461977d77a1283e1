"""Approximate answers whose cost does not grow with the vocabulary or the corpus.

- ``count_min_word_counts``: a Count-Min sketch (Cormode and Muthukrishnan, 2005) of word
  occurrences, built by one grouped count over (row, bucket) cells; each word's estimate is the
  smallest of its cells, never below the true count.
- ``distinct_words_per_window``: HyperLogLog++ distinct counts per window.
- ``sampled_frequent_itemsets``: frequent sets mined from a Bernoulli sample whose size is set
  by the wanted error on support, not by the table size.
- ``near_duplicate_groups``: MinHash signatures and LSH bands (Broder 1997; Indyk and Motwani
  1998), whose links are checked by exact similarity and grouped by connected components.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.graph import connected_components
from wordtide.operators.mining import mine_itemsets, support_threshold
from wordtide.session import Scratch, keep


def count_min_word_counts(baskets: DataFrame, error: float = 0.001, depth: int = 10,
                          slack: float = 20.0) -> DataFrame:
    """Per distinct word: an estimate never below the rows containing it.

    The sketch has ``depth`` rows of ``w`` cells, with ``w = slack * L1 / (error * n)`` (L1 the
    word occurrences, n the rows), so one row overshoots by more than ``error * n`` with
    probability at most ``1 / slack`` and all ``depth`` rows together with ``slack ** -depth``.
    ``L1 / n`` is the mean words per row, so the sketch size does not grow with the data.
    """
    words = baskets.select(F.explode(F.array_distinct("tokens")).alias("word"))
    n, l1 = baskets.agg(F.count(F.lit(1)), F.sum(F.size(F.array_distinct("tokens")))).first()
    if not n:
        return words.select("word", F.lit(0).cast("long").alias("n_estimate")).where(F.lit(False))
    width = max(1, math.ceil(slack * (l1 or 0) / (error * n)))

    def cells(df: DataFrame) -> DataFrame:
        return df.select("word", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")).withColumn(
            "_cell", F.pmod(F.xxhash64(F.col("_row"), F.col("word")), F.lit(width)))

    sketch = keep(cells(words).groupBy("_row", "_cell").agg(F.count(F.lit(1)).alias("_n")))
    return (cells(words.distinct()).join(sketch, ["_row", "_cell"])
            .groupBy("word").agg(F.min("_n").alias("n_estimate")))


def distinct_words_per_window(assigned: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar window: estimated distinct words (HyperLogLog++), exactly 0 when empty."""
    est = (assigned.select("window_start", F.explode("tokens").alias("word"))
           .groupBy("window_start").agg(F.approx_count_distinct("word", rsd).alias("_est")))
    return (calendar.select("window_start").join(est, "window_start", "left")
            .select("window_start", F.coalesce("_est", F.lit(0)).cast("double").alias("n_words_estimate")))


def sample_size(error: float, z: float = 5.0) -> int:
    """Rows that bound a support estimate's error by ``error`` at ``z`` standard deviations.

    A support p estimated from m sampled rows has standard deviation sqrt(p(1-p)/m) <= 0.5/sqrt(m).
    """
    return math.ceil((z * 0.5 / error) ** 2)


def sampled_frequent_itemsets(baskets: DataFrame, min_support: float = 0.006, error: float = 0.001,
                              seed: int = 17, min_size: int = 2) -> DataFrame:
    """Sets whose support in a sample reaches ``min_support``: items, support_estimate.

    Of ``n`` rows the share ``m / (n + m)`` is drawn, with ``m = sample_size(error)``. Drawing without
    replacement shrinks the spread by the rows not drawn, so the bound holds at every table size.
    """
    n, m = baskets.count(), sample_size(error)
    part = baskets.sample(fraction=m / (n + m), seed=seed)
    part = keep(part.select("tokens"))
    n_part = part.count()
    if n_part == 0:
        return part.select(F.col("tokens").alias("items"), F.lit(0.0).alias("support_estimate")).where(F.lit(False))
    min_count = int(part.sparkSession.range(1).select(support_threshold(min_support, F.lit(n_part))).first()[0])
    sets = mine_itemsets(part, (), min_count=min_count, min_size=min_size)
    return sets.select("items", (F.col("freq") / F.lit(float(n_part))).alias("support_estimate"))


def _seeded_hash(seed: int):
    return lambda w: F.xxhash64(F.lit(seed), w)


def near_duplicate_groups(posts: DataFrame, key: str = "post_id", min_jaccard: float = 0.7,
                          n_bands: int = 8, rows_per_band: int = 4) -> DataFrame:
    """Groups of posts whose word sets are nearly equal.

    Posts with equal word sets are merged first. Each distinct set gets a MinHash signature of
    ``n_bands * rows_per_band`` values and one bucket per band. Within a bucket every set is compared
    with the first and with the preceding one, so a bucket holding a third of all sets costs two
    comparisons per set, and is linked where the exact Jaccard similarity reaches ``min_jaccard``. The
    groups are the connected components of these links. Returns ``(key, group, group_posts,
    group_sets)`` for posts in groups of two or more different posts; deliveries of one post count once.
    """
    worded = posts.where(F.size("tokens") > 0).select(key, F.array_sort(F.array_distinct("tokens")).alias("tokens")).distinct()
    sets = Scratch(worded.groupBy("tokens").agg(F.min(key).alias("_first"))
                   .select("tokens", F.xxhash64("_first", "tokens").alias("_node")), "word-sets").table
    sig = F.array(*[F.array_min(F.transform("tokens", _seeded_hash(i))) for i in range(n_bands * rows_per_band)])
    buckets = (sets.withColumn("_sig", sig)
               .select("_node", "tokens", F.posexplode(F.array(*[
                   F.xxhash64(F.slice("_sig", b * rows_per_band + 1, rows_per_band)) for b in range(n_bands)]))
                   .alias("_band", "_bucket")))
    order = Window.partitionBy("_band", "_bucket").orderBy("_node")
    member = F.struct("_node", "tokens")
    pairs = (buckets.select("_node", "tokens", F.lag(member).over(order).alias("_previous"),
                            F.first(member).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_lead"))
             .where("_previous is not null")
             .select("_node", "tokens", F.explode(F.array("_previous", "_lead")).alias("_other")))
    common = F.size(F.array_intersect("tokens", "_other.tokens"))
    links = pairs.where(common >= min_jaccard * (F.size("tokens") + F.size("_other.tokens") - common))
    labels = connected_components(links.select(F.col("_node").alias("src"), F.col("_other._node").alias("dst")))
    grouped = (sets.join(labels, sets["_node"] == labels["node"], "left")
               .select("tokens", F.coalesce("component", "_node").alias("group")))
    member_of = worded.join(grouped, "tokens")
    sizes = member_of.groupBy("group").agg(F.count_distinct(key).alias("group_posts"),
                                           F.count_distinct("tokens").alias("group_sets"))
    return (member_of.select(key, "group").distinct().join(sizes.where("group_posts > 1"), "group")
            .select(key, "group", "group_posts", "group_sets"))
