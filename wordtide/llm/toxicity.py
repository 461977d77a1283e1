"""Find toxic passages in texts and score how surely they are not there by chance.

Every word that labelled toxic texts use far more than labelled clean ones gets its log-odds as a
score, smoothed by a Dirichlet prior; all other words share one small negative score. One linear scan
finds the text's maximal scoring segments. For such log-odds, segments of score S turn up in n clean
words about ``K n exp(-S)`` times (the extreme-value law of random segment scores), which says how
surely each passage is no chance. ``K``, and the probability of the label given a text's evidence,
are measured on labelled texts that took no part in learning the words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.session import Scratch

_WORD = re.compile(r"\w+")
# A passage counts as significant if clean text of the same length has fewer such passages than this.
SIGNIFICANT = 0.3
# What the Dirichlet prior adds to a word's count in each class.
PRIOR = 0.5
# Of five labelled texts, one measures how the others' words do.
PARTS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the telling words, the score of any other word, K of the extreme-value law, and
    the line that turns a text's evidence into the log-odds of its label."""

    log_odds: dict[str, float]
    other: float = -1.0
    k: float = 1.0
    base: float = -3.0
    slope: float = 1.0

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """The maximal scoring segments (first word, last word, score), in text order.

        Linear time (Ruzzo and Tompa): telling words enter one by one, and a segment is joined to
        an earlier one when the text between does not cost more than the earlier one brought.
        """
        log_odds = self.log_odds
        hits = [(i, log_odds[w]) for i, w in enumerate(words) if w in log_odds]
        # Each open segment: first word, last word, total before it, total after it, the open
        # segment that it would join.
        found: list[tuple[int, int, float, float, int]] = []
        gained = 0.0
        for n, (i, score) in enumerate(hits):
            before = gained + self.other * (i - n)
            gained += score
            first, after = i, before + score
            j = len(found) - 1
            while True:
                while j >= 0 and found[j][2] >= before:
                    j = found[j][4]
                if j < 0 or found[j][3] >= after:
                    found.append((first, i, before, after, j))
                    break
                first, before, up = found[j][0], found[j][2], found[j][4]
                del found[j:]
                j = up
        return [(first, last, after - before) for first, last, before, after, _ in found]

    def evidence(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """How surely the text's significant passages are no chance, as a sum of logarithms, and the passages."""
        total, kept = 0.0, []
        for first, last, score in self.passages(words):
            expected = self.k * len(words) * math.exp(-score)
            if expected < SIGNIFICANT:
                total -= math.log(-math.expm1(-max(expected, 1e-12)))
                kept.append((first, last, score))
        return total, kept

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that the text is labelled toxic, and its significant passages."""
        evidence, passages = self.evidence(_WORD.findall(text.lower()))
        return 1 / (1 + math.exp(-min(self.base + self.slope * evidence, 500.0))), passages


@F.arrow_udf(T.ArrayType(T.StringType()))
def _words(texts: pa.Array) -> pa.Array:
    # A few texts at a time: as Python objects their words take ten times the room.
    parts = [texts.slice(at, 500) for at in range(0, max(len(texts), 1), 500)]
    return pa.concat_arrays([pa.array([_WORD.findall(t.as_py().lower()) for t in part], pa.list_(pa.string())) for part in parts])


def _one_per_family(texts: DataFrame, salt: int) -> DataFrame:
    """One text of those whose word triples have the same smallest hash: near copies, mostly."""
    triples = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))),
                          lambda i: F.xxhash64(F.lit(salt), F.slice("words", i, 3)))
    return (texts.groupBy(F.array_min(triples).alias("family"))
            .agg(F.min_by(F.struct("toxic", "words"), F.struct(F.size("words"), F.xxhash64("words"))).alias("one"))
            .select("one.*"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_texts: int = 20_000, min_z: float = 2.9) -> ToxicityModel:
    """Learn the telling words from labelled texts.

    At most ``max_texts`` labelled rows take part, those with the smallest key hashes, and of near
    copies only one, so that a text posted a thousand times teaches no more than once. A word counts
    once per text. Kept are words whose log-odds are ``min_z`` standard deviations above zero. Rows with a null key or label are passed over. Without texts of both
    classes the model knows no words and gives every text the same low score.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(key, F.col(label).cast("int").alias("toxic")).orderBy(F.xxhash64(key), key).limit(max_texts))
    texts = (docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key)
             .select("toxic", _words("text").alias("words")).where(F.size("words") > 0))
    # Written, not kept in memory: whole texts as words would fill the executors.
    held = Scratch(_one_per_family(_one_per_family(texts, 1), 2), "labelled-texts")
    texts = held.table
    try:
        learning = F.pmod(F.xxhash64("words"), F.lit(PARTS)) > 0
        uses = texts.where(learning).select("toxic", F.explode(F.array_distinct("words")).alias("word"))
        totals = dict(uses.groupBy("toxic").count().collect())
        n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
        if not n_toxic or not n_clean:
            return ToxicityModel({})
        t, c = F.col("t") + PRIOR, F.col("c") + PRIOR
        odds = F.log(t / n_toxic) - F.log(c / n_clean)
        telling = (uses.groupBy("word").agg(F.sum("toxic").alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
                   .where("t > 0").select("word", odds.alias("odds"), (t / n_toxic).alias("share"),
                                          (odds / F.sqrt(1 / t + 1 / c)).alias("z"))
                   .where(F.col("z") >= min_z).orderBy(F.desc("z"), "word").collect())
        if not telling:
            return ToxicityModel({})
        share = min(sum(r["share"] for r in telling), 0.5)
        model = ToxicityModel({r["word"]: r["odds"] for r in telling}, math.log1p(-share))
        return _calibrated(model, texts.where(~learning))
    finally:
        held.drop()


def _calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """The model with K and the line of the label's log-odds, from texts that it has not seen."""
    least = min(model.log_odds.values())

    def measured(with_model: ToxicityModel, of) -> DataFrame:
        @F.arrow_udf("double")
        def value(lists: pa.Array) -> pa.Array:
            return pa.array([of(with_model, words.as_py()) for words in lists], pa.float64())

        return texts.select("toxic", F.size("words").alias("n"), value("words").alias("value"))

    best = lambda m, words: max((score for _, _, score in m.passages(words)), default=0.0)
    reached, n_words = (measured(model, best).where("toxic = 0")
                        .agg(F.count_if(F.col("value") >= least), F.coalesce(F.sum("n"), F.lit(1))).first())
    model = replace(model, k=(1 + reached) * math.exp(least) / n_words)
    # One pair of numbers for each text of a sample whose size the caller has bounded.
    rows = measured(model, lambda m, words: m.evidence(words)[0]).select("value", "toxic").collect()
    base, slope = _fit_line([r["value"] for r in rows], [r["toxic"] for r in rows])
    return replace(model, base=base, slope=slope)


def _fit_line(evidence: list[float], toxic: list[int], steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, held near the default line if rows are few."""
    x = np.column_stack([np.ones(len(evidence)), np.array(evidence, float)])
    y, start = np.array(toxic, float), np.array([ToxicityModel.base, ToxicityModel.slope])
    loss = lambda line: np.logaddexp(0, x @ line).sum() - y @ (x @ line) + ((line - start) ** 2).sum() / 2
    line = start
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - y) + line - start)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
    return float(line[0]), max(float(line[1]), 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1), predicted (1 from ``threshold`` on) and toxic_passages to each row.

    A passage gives its first and last word, counted from 0, and its log-odds. Null and empty texts
    have no passage and the score of a text without evidence. Existing columns of these names are replaced.
    """

    @F.arrow_udf("struct<score: double, passages: array<struct<first_word: int, last_word: int, log_odds: double>>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("log_odds", pa.float64())])
        for texts in batches:
            found = [model.score(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([score for score, _ in found], pa.float64()),
                 pa.array([[dict(zip(("first_word", "last_word", "log_odds"), p)) for p in passages]
                           for _, passages in found], pa.list_(passage))], ["score", "passages"])

    # Not deterministic as far as the optimizer is concerned: a later filter on the score must not
    # run the scan a second time.
    found = docs.withColumn("_found", scored.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))
    return (found.withColumns({"score": F.col("_found.score"), "toxic_passages": F.col("_found.passages")})
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("_found"))
