"""Frequent word-set mining as a level-wise DataFrame plan, with one threshold per group.

A group is whatever the caller mines separately: one sliding window, one chosen day range, or
the whole corpus. Groups may overlap: baskets are then counted once for each day, and the counts are
added up for each window. Every group has its own ``min_count``, which no single ``FPGrowth`` fit can
apply, and all groups are mined together in the same jobs.

The plan grows sets by prefix extension over sorted baskets (the projected-database idea of
Pei et al., "PrefixSpan", ICDE 2001) and prunes with downward closure (Agrawal and Srikant,
"Fast Algorithms for Mining Association Rules", VLDB 1994):

1. identical baskets of a group are merged into one row with a weight, so a bot template that
   fills a third of the table costs one row, not millions;
2. words are counted per group; each basket keeps only its group's frequent words, and baskets
   that become identical after that are merged again;
3. each round holds rows ``(group, prefix, rest, weight)``; ``posexplode(rest)`` appends one
   later word to the prefix, the new prefixes are counted per group (partial aggregation
   before the shuffle, so hot prefixes are combined map-side), and a semi join keeps only the
   rows whose prefix reached the group's ``min_count``;
4. the surviving rows are written to the shared checkpoint folder, the round before is removed, and the
   next round starts, until no prefix survives.

The rounds number at most the longest frequent set. Work per round is proportional to the
occurrences of frequent sets in baskets, which is the output-sensitive minimum for exact
counting. Adaptive execution broadcasts a round's frequent sets if they are measured small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.cleaning import computed_once
from wordtide.session import Scratch

_W = "_weight"
_MIN = "min_count"


def support_threshold(min_support: float, n: Column | str) -> Column:
    """``ceil(min_support * n)`` in double arithmetic, as a BIGINT; NULL when n is 0."""
    n_col = F.col(n) if isinstance(n, str) else n
    thr = F.ceil(F.lit(float(min_support)).cast("double") * n_col.cast("double")).cast("long")
    return F.when(n_col > 0, thr)


class _Groups:
    """Which groups count a basket, and how often a set must occur in each.

    Baskets carry the ``own`` columns. Without ``members`` these name the group itself; with it, one basket belongs to
    several groups, and counts are added up for each of them after the baskets have been counted once.
    """

    def __init__(self, names: list[str], thresholds: DataFrame | None, min_count: int | None, members: DataFrame | None):
        self.names, self.min_count = names, max(min_count or 1, 1)
        self.thresholds = self.members = None
        if thresholds is not None:
            self.thresholds = Scratch(thresholds.select(*names, _MIN).where(F.col(_MIN).isNotNull()), "thresholds").table
        self.own = names
        if members is not None:
            self.own = [c for c in members.columns if c not in names]
            self.members = Scratch(members.distinct(), "members").table

    def mined(self, baskets: DataFrame) -> DataFrame:
        """Only the baskets that some group counts."""
        groups = self.thresholds
        if groups is not None and self.members is not None:
            groups = self.members.join(groups, self.names, "left_semi")
        return baskets if groups is None else baskets.join(groups.select(*self.own), self.own, "left_semi")

    def frequent(self, counts: DataFrame, key: str) -> DataFrame:
        """The counted sets that reach their group's threshold, written out once."""
        if self.members is not None:
            counts = counts.join(self.members, self.own).groupBy(*self.names, key).agg(F.sum("freq").alias("freq"))
        if self.thresholds is None:
            kept = counts.where(F.col("freq") >= F.lit(self.min_count))
        else:
            kept = counts.join(self.thresholds, self.names).where(F.col("freq") >= F.col(_MIN)).drop(_MIN)
        return Scratch(kept, "frequent-sets").table

    def still_counted(self, frequent: DataFrame, key: str) -> DataFrame:
        """For which baskets a frequent set still matters: those of any group in which it is frequent."""
        if self.members is None:
            return frequent.select(*self.own, key)
        return frequent.select(*self.names, key).join(self.members, self.names).select(*self.own, key).distinct()


def mine_itemsets(baskets: DataFrame, group_cols: Sequence[str] = (), *,
                  thresholds: DataFrame | None = None, min_count: int | None = None,
                  items_col: str = "tokens", weight_col: str | None = None,
                  min_size: int = 1, max_size: int | None = None, members: DataFrame | None = None) -> DataFrame:
    """Every word set contained in at least ``min_count`` baskets of its group.

    ``baskets`` holds ``group_cols`` and ``items_col`` (distinct words; order does not matter)
    and optionally a ``weight_col`` that says how many baskets a row stands for, where the caller has
    merged equal ones. Either ``thresholds`` gives
    ``(group_cols..., min_count)`` per group (groups missing from it, or with a NULL count,
    yield nothing), or a single ``min_count`` applies to all.

    Where groups overlap, as sliding windows do, ``members`` says which groups count a basket: it pairs the
    baskets' own columns (such as the day) with ``group_cols``, and the baskets need not be copied. Returns
    ``(group_cols..., items, freq)`` with ``items`` sorted by code point and sizes from
    ``min_size`` to ``max_size`` (no upper bound by default).
    """
    g = list(group_cols)
    if (thresholds is None) == (min_count is None):
        raise ValueError("give exactly one of thresholds and min_count")
    groups = _Groups(g, thresholds, min_count, members)
    own = groups.own
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")

    # 1. Merge identical baskets of a group and give each merged basket a compact id, so the
    #    shuffles below carry (group, id, word) rather than whole word arrays.
    merged = computed_once(baskets.select(*own, F.array_sort(F.array_distinct(F.col(items_col))).alias("_basket"),
                                          weight.alias(_W))).where(F.size("_basket") > 0)
    if not weight_col:
        merged = merged.groupBy(*own, "_basket").agg(F.sum(_W).alias(_W))
    with_id = Scratch(groups.mined(merged).withColumn("_bid", F.monotonically_increasing_id()), "baskets")
    words = with_id.table.select(*own, "_bid", _W, F.explode("_basket").alias("_word"))

    # 2. Frequent words per group; keep only those in each basket and merge again.
    singles = words.groupBy(*own, "_word").agg(F.sum(_W).alias("freq"))
    singles = groups.frequent(singles, "_word")
    results = [singles.select(*g, F.array("_word").alias("items"), "freq").where(F.lit(min_size <= 1))]
    if singles.isEmpty() or (max_size is not None and max_size <= 1):
        with_id.drop()
        return _union(results)
    kept = words.join(groups.still_counted(singles, "_word"), own + ["_word"], "left_semi")
    pruned = (kept.groupBy(*own, "_bid")
              .agg(F.array_sort(F.collect_list("_word")).alias("_rest"), F.max(_W).alias(_W))
              .where(F.size("_rest") >= 2)
              .groupBy(*own, "_rest").agg(F.sum(_W).alias(_W)))
    state = with_id.replace(
        pruned.select(*own, _W, F.posexplode("_rest").alias("_pos", "_word"), "_rest")
        .select(*own, _W, F.array("_word").alias("_prefix"),
                F.slice("_rest", F.col("_pos") + 2, F.size("_rest") - F.col("_pos") - 1).alias("_rest"))
        .where(F.size("_rest") > 0))

    # 3-4. One round per set size.
    size = 1
    while max_size is None or size < max_size:
        size += 1
        cand = (state.table.select(*own, _W, "_prefix", F.posexplode("_rest").alias("_pos", "_word"), "_rest")
                .select(*own, _W, F.concat("_prefix", F.array("_word")).alias("_prefix"),
                        F.slice("_rest", F.col("_pos") + 2, F.size("_rest") - F.col("_pos") - 1).alias("_rest")))
        frequent = groups.frequent(cand.groupBy(*own, "_prefix").agg(F.sum(_W).alias("freq")), "_prefix")
        if frequent.isEmpty():
            break
        if size >= min_size:
            results.append(frequent.select(*g, F.col("_prefix").alias("items"), "freq"))
        state = state.replace(cand.where(F.size("_rest") > 0)
                              .join(groups.still_counted(frequent, "_prefix"), own + ["_prefix"], "left_semi"))
    state.drop()
    return _union(results)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.006, items_col: str = "tokens",
                      min_size: int = 1, max_size: int | None = None) -> DataFrame:
    """Whole-corpus frequent sets: ``freq >= ceil(min_support * n)`` over all ``n`` baskets.

    Every row counts, including those whose words are empty (they raise ``n`` only).
    """
    n = baskets.count()
    if n == 0:
        min_count = 1
    else:
        min_count = int(baskets.sparkSession.range(1).select(
            support_threshold(min_support, F.lit(n))).first()[0])
    return mine_itemsets(baskets, (), min_count=min_count, items_col=items_col,
                         min_size=min_size, max_size=max_size)


def match_itemsets(itemsets: DataFrame, watchlist: DataFrame, items_col: str = "items") -> DataFrame:
    """Pair each watched topic with the sets that match it.

    ``exact`` topics match a set equal to their terms (as a set): an equi-join on the sorted
    terms. Other topics match every set containing all their terms: sets are joined on their
    words to the topic's smallest term, then checked for containment. The watch list is
    small, and adaptive execution may broadcast it.
    """
    wl = watchlist.select("topic", F.array_sort(F.array_distinct("terms")).alias("_terms"), "exact")
    exact = wl.where("exact").select("topic", F.col("_terms").alias(items_col))
    by_equal = itemsets.join(exact, items_col, "inner")
    sup = wl.where(~F.col("exact")).select("topic", "_terms", F.array_min("_terms").alias("_anchor"))
    by_superset = (itemsets.withColumn("_anchor", F.explode(items_col))
                   .join(sup, "_anchor", "inner")
                   .where(F.size(F.array_except("_terms", items_col)) == 0)
                   .drop("_anchor", "_terms"))
    return by_equal.unionByName(by_superset)
