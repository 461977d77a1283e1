"""Association rules and condensed representations of frequent word sets.

All inputs are frequent-set tables ``(items, freq)`` with every size present (single words
included), which are bounded by the support threshold. Rules, closed sets and maximal sets
follow from joins of that table with itself on derived array keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.containment import contained_sets


def _one_word_removed(sets: DataFrame) -> DataFrame:
    """Each set of two or more words once per word: (items, freq, word, rest = items minus word)."""
    return (sets.where(F.size("items") >= 2)
            .select("items", "freq", F.explode("items").alias("word"))
            .withColumn("rest", F.array_except("items", F.array("word"))))


def association_rules(sets: DataFrame, n: int, min_confidence: float = 0.005) -> DataFrame:
    """Rules 'antecedent implies consequent' from a complete frequent-set table over ``n`` baskets.

    For every frequent set S of two or more words and y in S: antecedent S - {y}, confidence
    freq(S) / freq(antecedent), lift confidence / (freq({y}) / n), support freq(S) / n.
    """
    parts = _one_word_removed(sets)
    ante = sets.select(F.col("items").alias("rest"), F.col("freq").alias("_ante"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"),
                                                     F.col("freq").alias("_single"))
    conf = F.col("freq") / F.col("_ante")
    return (parts.join(ante, "rest").join(single, "word")
            .select(F.col("rest").alias("antecedent"), F.col("word").alias("consequent"),
                    conf.alias("confidence"),
                    (conf / (F.col("_single") / F.lit(float(n)))).alias("lift"),
                    (F.col("freq") / F.lit(float(n))).alias("support"))
            .where(F.col("confidence") >= min_confidence))


def rule_predictions(baskets: DataFrame, rules: DataFrame, key: str = "row_index") -> DataFrame:
    """Per basket: distinct consequents of rules whose antecedent it contains, minus its own words.

    Baskets are partitioned by key once. Finding their antecedents, gathering what these imply and putting it beside
    the basket's words all keep to that, so the baskets themselves are all that is shuffled.
    """
    # Rows without a key have no prediction. Apart from the others, they leave both sides of the join the same shuffle.
    baskets = baskets.select(key, "tokens")
    keyed, others = baskets.where(F.col(key).isNotNull()), baskets.where(F.col(key).isNull())
    none = F.array().cast("array<string>")
    implied = rules.groupBy(F.col("antecedent").alias("items")).agg(F.collect_set("consequent").alias("consequents"))
    consequents = (contained_sets(keyed, [key], implied, ["consequents"], deal_by=key)
                   .groupBy(key).agg(F.array_distinct(F.flatten(F.collect_set("consequents"))).alias("_pred")))
    return (keyed.repartition(key).join(consequents, key, "left")
            .select(key, F.array_sort(F.array_except(F.coalesce("_pred", none), F.col("tokens"))).alias("prediction"))
            .unionByName(others.select(key, none.alias("prediction"))))


def closed_itemsets(sets: DataFrame, min_size: int = 2) -> DataFrame:
    """Sets with no proper superset of equal freq.

    If some superset has the same freq, so does a superset with one more word, so checking the
    sets one word larger is enough.
    """
    covered = (_one_word_removed(sets)
               .select(F.col("rest").alias("items"), F.col("freq").alias("_sup_freq")))
    same = (sets.join(covered, "items").where(F.col("freq") == F.col("_sup_freq"))
            .select("items").distinct())
    return (sets.where(F.size("items") >= min_size).join(same, "items", "left_anti")
            .select("items", "freq"))


def maximal_itemsets(sets: DataFrame, min_size: int = 2) -> DataFrame:
    """Sets with no frequent proper superset (checking supersets one word larger suffices)."""
    covered = _one_word_removed(sets).select(F.col("rest").alias("items")).distinct()
    return (sets.where(F.size("items") >= min_size).join(covered, "items", "left_anti")
            .select("items", "freq"))
