"""Which baskets contain which word sets, as an equi-join on each set's rarest word.

A basket that contains a set holds the set's rarest word, so each set is joined to the baskets on that
word alone, and the rest of the set is checked in place. A basket meets few sets that it does not
contain, nothing is grouped, and no pairs of baskets or pairs of sets are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import keep


def contained_sets(baskets: DataFrame, basket_cols: Sequence[str], sets: DataFrame,
                   set_cols: Sequence[str], words_col: str = "tokens",
                   items_col: str = "items", deal_by: str | None = None) -> DataFrame:
    """One row per (basket, set) where the basket's words include all of the set's items.

    Returns ``basket_cols + set_cols``; any columns of either side may be carried along. Sets with
    no items match nothing. With ``deal_by``, a basket column, the baskets are first partitioned by it; where the sets
    are few, the result still is, and can be grouped by that column without another shuffle.
    """
    wanted = (sets.select(*set_cols, F.array_distinct(items_col).alias("_items")).where(F.size("_items") > 0)
              .withColumn("_word", F.explode("_items")))
    uses = (baskets.select(F.explode(F.array_distinct(words_col)).alias("_word"))
            .join(wanted.select("_word").distinct(), "_word", "left_semi")
            .groupBy("_word").agg(F.count(F.lit(1)).alias("_uses")))
    # A set with a word that no basket has matches nothing, and may take that word.
    rarest = F.min_by("_word", F.struct(F.coalesce("_uses", F.lit(0)), "_word"))
    # Computed first: where the sets are known to be few, the baskets stay where they are.
    anchored = keep(wanted.join(uses, "_word", "left").groupBy(*set_cols, "_items").agg(rarest.alias("_word")))
    dealt = baskets.repartition(deal_by) if deal_by else baskets
    return (dealt.select(*basket_cols, F.col(words_col).alias("_words"),
                           F.explode(F.array_distinct(words_col)).alias("_word"))
            .join(anchored, "_word").where(F.size(F.array_except("_items", "_words")) == 0)
            .select(*basket_cols, *set_cols))
