"""Reports over the stored baskets, the windowed topics and the raw posts.

Each job reads the table folder it is given and returns a DataFrame; the parameters default to
the project's settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import posts as post_ops
from wordtide.operators import influence, rules, topics, vocabulary
from wordtide.operators.cleaning import clean_posts
from wordtide.operators.containment import contained_sets
from wordtide.operators.graph import connected_components
from wordtide.operators.mining import frequent_itemsets as mine_corpus
from wordtide.operators.mining import mine_itemsets
from wordtide.operators.ranking import top_k_per_group
from wordtide.operators.windows import assign_windows, window_calendar
from wordtide.plans import common
from wordtide.plans.topic_jobs import (
    GLOBAL_SUPPORT, MAX_WINDOWS, MIN_WINDOWS, WINDOW_SUPPORT, corpus_topics, persistent_of, ranked_band, stored_windows,
)
from wordtide.session import keep, materialize


def _baskets(spark, data_dir):
    return common.baskets_for_mining(spark, data_dir)


# ---------------------------------------------------------------- windowed topics

def topic_persistence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every windowed topic as 'burst', 'persistent' or 'evergreen' by its window count."""
    _, windowed = stored_windows(spark, data_dir)
    counts = windowed.groupBy("items").agg(F.count(F.lit(1)).alias("n_windows"))
    return counts.select("items", "n_windows",
                         topics.persistence_class("n_windows", MIN_WINDOWS, MAX_WINDOWS).alias("class"))


def topic_window_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per windowed topic: windows, runs of consecutive windows, longest run, first and last."""
    _, windowed = stored_windows(spark, data_dir)
    return topics.window_runs(windowed)


def window_topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the set of frequent topics changes from each window to the next."""
    cal, windowed = stored_windows(spark, data_dir)
    return topics.window_drift(windowed, cal)


def window_top_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent topics of each window."""
    _, windowed = stored_windows(spark, data_dir)
    ranked = top_k_per_group(windowed, ["window_start"], [F.col("freq").desc(), F.col("items").asc()], k)
    return ranked.select("window_start", "rank", "items", "freq", "support")


def window_itemset_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets per window and size, with the largest freq of each."""
    _, windowed = stored_windows(spark, data_dir)
    return (windowed.groupBy("window_start", F.size("items").cast("long").alias("size"))
            .agg(F.count(F.lit(1)).alias("n_sets"), F.max("freq").alias("max_freq")))


def compare_topics(whole_corpus: DataFrame, windowed: DataFrame, min_windows: int = MIN_WINDOWS,
                   max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Whole-corpus topics (items, freq) against those of windowed mining: which are in both, or one only."""
    glob = whole_corpus.select("items", F.col("freq").alias("global_freq"))
    counts = windowed.groupBy("items").agg(F.count(F.lit(1)).alias("n_windows"))
    persistent = topics.filter_persistence_band(counts, min_windows, max_windows).select("items", F.lit(True).alias("_p"))
    both = glob.join(persistent, "items", "full_outer").join(counts, "items", "left")
    kind = (F.when(F.col("global_freq").isNotNull() & F.col("_p").isNotNull(), F.lit("both"))
            .when(F.col("global_freq").isNotNull(), F.lit("global_only"))
            .otherwise(F.lit("persistent_only")))
    return both.select("items", "global_freq", F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
                       kind.alias("kind"))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-corpus topics against persistent windowed topics of the stored posts."""
    return compare_topics(corpus_topics(_baskets(spark, data_dir)), stored_windows(spark, data_dir)[1])


def persistent_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every persistent topic's freq in every window, 0 where it is not frequent."""
    cal, windowed = stored_windows(spark, data_dir)
    counts = windowed.groupBy("items").agg(F.count(F.lit(1)).alias("n_windows"))
    persistent = topics.filter_persistence_band(counts, MIN_WINDOWS, MAX_WINDOWS)
    return topics.topic_frequency_series(persistent, windowed, cal)


def post_topic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post with a valid day, linked to every persistent topic it contains."""
    baskets = _baskets(spark, data_dir)
    persistent = ranked_band(stored_windows(spark, data_dir)[1]).select("items")
    dated = baskets.where(F.col("day").isNotNull())
    return contained_sets(dated, ["row_index", "day"], persistent, ["items"])


def _term_hits_per_day(baskets: DataFrame, watch: DataFrame) -> DataFrame:
    """Per topic and day: baskets containing all the topic's terms (days with hits only)."""
    hits = contained_sets(baskets, ["day"], watch.select("topic", F.col("terms").alias("items")), ["topic"])
    return (hits.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_with_terms")))


def watch_topic_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched topic and day (first to last basket day): baskets, and those with all terms."""
    dated = _baskets(spark, data_dir).where(F.col("day").isNotNull())
    watch = common.watch_topics(spark, data_dir)
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_baskets"))
    first = dated.select(F.min("day")).scalar()
    last = dated.select(F.max("day")).scalar()
    grid = watch.select("topic", F.explode(F.when(first.isNotNull(), F.sequence(first, last))).alias("day"))
    z = F.lit(0).cast("long")
    return (grid.join(per_day, "day", "left").join(_term_hits_per_day(dated, watch), ["topic", "day"], "left")
            .select("topic", "day", F.coalesce("n_baskets", z).alias("n_baskets"),
                    F.coalesce("n_with_terms", z).alias("n_with_terms")))


def watch_topic_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched topic and window: baskets, baskets with all terms, and the tracked freq."""
    baskets = _baskets(spark, data_dir)
    watch = common.watch_topics(spark, data_dir)
    cal, windowed = stored_windows(spark, data_dir)
    tracked = topics.topic_series(windowed, cal, watch).withColumnRenamed("freq", "tracked_freq")
    daily = _term_hits_per_day(baskets.where(F.col("day").isNotNull()), watch)
    per_window = (daily.select("topic", "n_with_terms",
                               F.explode(F.sequence(F.date_sub("day", 3), F.col("day"))).alias("window_start"))
                  .groupBy("topic", "window_start").agg(F.sum("n_with_terms").alias("n_with_terms")))
    return (tracked.join(cal.select("window_start", "n_baskets"), "window_start")
            .join(per_window, ["topic", "window_start"], "left")
            .select("topic", "window_start", "n_baskets",
                    F.coalesce("n_with_terms", F.lit(0)).cast("long").alias("n_with_terms"), "tracked_freq"))


# ---------------------------------------------------------------- whole-corpus sets

def _all_sets(baskets: DataFrame, min_support: float = GLOBAL_SUPPORT) -> DataFrame:
    return keep(mine_corpus(baskets.select("tokens"), min_support))


def closed_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-corpus topics reduced to closed sets (no superset with the same freq)."""
    return rules.closed_itemsets(_all_sets(_baskets(spark, data_dir)))


def maximal_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-corpus topics reduced to maximal sets (no frequent superset)."""
    return rules.maximal_itemsets(_all_sets(_baskets(spark, data_dir)))


def association_rules(spark: SparkSession, data_dir: str, min_confidence: float = 0.005) -> DataFrame:
    """Rules 'these words imply that word' from the whole-corpus frequent sets."""
    baskets = _baskets(spark, data_dir)
    return rules.association_rules(_all_sets(baskets), baskets.count(), min_confidence)


def rule_predictions(spark: SparkSession, data_dir: str, min_confidence: float = 0.005) -> DataFrame:
    """Per stored post, the words the mined rules predict it goes with."""
    baskets = _baskets(spark, data_dir)
    found = keep(rules.association_rules(_all_sets(baskets), baskets.count(), min_confidence))
    return rules.rule_predictions(baskets, found)


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words linked by frequent word pairs, grouped into connected families."""
    pairs = mine_corpus(_baskets(spark, data_dir).select("tokens"), GLOBAL_SUPPORT, min_size=2, max_size=2)
    labels = connected_components(pairs.select(F.col("items")[0].alias("src"), F.col("items")[1].alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("word"), F.col("component").alias("family"), "family_size"))


def daily_global_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each whole-corpus topic's baskets on every day from the first to the last basket day."""
    baskets = _baskets(spark, data_dir)
    sets = keep(corpus_topics(baskets).select("items"))
    dated = baskets.where(F.col("day").isNotNull())
    per_day = (contained_sets(dated, ["day"], sets, ["items"])
               .groupBy("items", "day").agg(F.count(F.lit(1)).alias("_n")))
    first = dated.select(F.min("day")).scalar()
    last = dated.select(F.max("day")).scalar()
    grid = sets.select("items", F.explode(F.when(first.isNotNull(), F.sequence(first, last))).alias("day"))
    return (grid.join(per_day, ["items", "day"], "left")
            .select("items", "day", F.coalesce("_n", F.lit(0)).cast("long").alias("n_baskets")))


# ---------------------------------------------------------------- vocabulary

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: stored posts and days it appears in, first and last day."""
    return vocabulary.word_profile(_baskets(spark, data_dir))


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and word: posts using it and their share of the day."""
    return vocabulary.daily_word_counts(_baskets(spark, data_dir))


def new_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: posts, distinct words and words first seen that day."""
    return vocabulary.new_words_per_day(_baskets(spark, data_dir))


def bursty_words(spark: SparkSession, data_dir: str, ratio: float = 5.0, min_count: int = 20) -> DataFrame:
    """Word-days far above the word's usual daily level."""
    return vocabulary.bursty_words(_baskets(spark, data_dir), ratio, min_count)


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most used words of each four-day window."""
    baskets = _baskets(spark, data_dir)
    cal = keep(window_calendar(baskets, min_support=WINDOW_SUPPORT))
    return vocabulary.top_words_per_window(assign_windows(baskets, cal), k)


def word_pair_counts(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Pairs of words sharing at least ``min_count`` stored posts, with their lift."""
    baskets = _baskets(spark, data_dir)
    n = baskets.count()
    sets = keep(mine_itemsets(baskets.select("tokens"), min_count=min_count, max_size=2))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("w"), F.col("freq").alias("n"))
    pairs = sets.where(F.size("items") == 2).select(F.col("items")[0].alias("word_a"),
                                                    F.col("items")[1].alias("word_b"), F.col("freq").alias("n_both"))
    out = (pairs.join(singles.withColumnRenamed("w", "word_a").withColumnRenamed("n", "n_a"), "word_a")
           .join(singles.withColumnRenamed("w", "word_b").withColumnRenamed("n", "n_b"), "word_b"))
    lift = F.col("n_both") * F.lit(float(n)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.select("word_a", "word_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def repeated_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word sets posted again and again: rows and days holding each."""
    return vocabulary.repeated_baskets(_baskets(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and basket size: the number of stored posts."""
    return vocabulary.basket_size_distribution(_baskets(spark, data_dir))


# ---------------------------------------------------------------- raw posts

def merge_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id, from its first delivery, with delivery counts."""
    return post_ops.merge_post_versions(common.posts_raw(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: posts, rows, shares, first/last ingest and share of all posts."""
    return post_ops.user_activity(common.posts_raw(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: how often and by how many it is shared, and its score by who shares it."""
    return influence.account_influence(influence.share_counts(common.posts_raw(spark, data_dir)))


def topic_example_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each persistent topic of the raw posts, the three posts that hold it among the fewest other words."""
    raw, stop = common.posts_raw(spark, data_dir), common.stop_list(spark, data_dir)
    found = materialize(persistent_of(common.cleaned_posts(spark, data_dir)).select("items"))
    posts = materialize(post_ops.first_deliveries(raw, ("user_name", "date", "text")))
    examples = topics.example_posts(clean_posts(posts, stop), found)
    return (examples.join(posts.select("post_id", "user_name", "text"), "post_id")
            .select("items", "position", "post_id", "day", "user_name", "text"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and hashtag: distinct posts and users."""
    return post_ops.hashtag_counts(common.posts_raw(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late first deliveries reach the collector, by lag bucket."""
    return post_ops.arrival_lag_profile(common.posts_raw(spark, data_dir))


def _user_baskets(spark, data_dir):
    cleaned = common.cleaned_posts(spark, data_dir, keep=("post_id", "user_name"))
    return materialize(cleaned.withColumn("_row", F.monotonically_increasing_id()))


def topic_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole-corpus topic of the raw posts: distinct users and the top poster."""
    baskets = _user_baskets(spark, data_dir)
    sets = keep(mine_corpus(baskets.select("tokens"), GLOBAL_SUPPORT, min_size=2))
    return post_ops.topic_user_spread(baskets, sets)


def approx_topic_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole-corpus topic of the raw posts: an estimate of its distinct users."""
    baskets = _user_baskets(spark, data_dir)
    sets = keep(mine_corpus(baskets.select("tokens"), GLOBAL_SUPPORT, min_size=2))
    return post_ops.topic_user_spread(baskets, sets, exact=False)



# ---------------------------------------------------------------- approximate and model-based

def approx_word_counts(spark: SparkSession, data_dir: str, error: float = 0.001) -> DataFrame:
    """Per word: a Count-Min estimate of its stored posts, never below the true count."""
    from wordtide.operators.approx import count_min_word_counts
    return count_min_word_counts(_baskets(spark, data_dir), error)


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per four-day window: the estimated vocabulary size."""
    from wordtide.operators.approx import distinct_words_per_window
    baskets = _baskets(spark, data_dir)
    cal = keep(window_calendar(baskets, min_support=WINDOW_SUPPORT))
    return distinct_words_per_window(assign_windows(baskets, cal), cal)


def approx_global_topics_sampled(spark: SparkSession, data_dir: str, error: float = 0.001) -> DataFrame:
    """Whole-corpus topics estimated from a sample sized for the given error on support."""
    from wordtide.operators.approx import sampled_frequent_itemsets
    return sampled_frequent_itemsets(_baskets(spark, data_dir), GLOBAL_SUPPORT, error)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of cleaned raw posts with nearly equal word sets (MinHash LSH, no pairwise step)."""
    from wordtide.operators.approx import near_duplicate_groups as groups
    return groups(common.cleaned_posts(spark, data_dir))


def lda_topic_model(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per stored post: its main LDA topic, that topic's weight and the whole topic mixture."""
    from wordtide.operators.topic_model import fit_topic_model
    per_doc, _ = fit_topic_model(_baskets(spark, data_dir), k=k)
    return per_doc


def lda_topic_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each LDA topic's ten heaviest words, to read what the topics of the model are about."""
    from wordtide.operators.topic_model import fit_topic_model
    _, terms = fit_topic_model(_baskets(spark, data_dir), k=k)
    return terms
