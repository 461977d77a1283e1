"""Language scores, whitening and periodic runs against plain versions, on small built tables."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordtide.llm import language_model
from wordtide.llm.language_model import score_texts
from wordtide.llm.periodic_runs import find_periodic_runs, text_runs
from wordtide.llm.whitening import count_above, leading_components, whiten


def _plain_scores(train: list[str], texts: list[str], depth: int) -> list[float]:
    """Context-tree weighting by its definition, one context and bit at a time."""
    body = lambda text: b"\0" * depth + b" ".join(text.encode().lower().split()) + b"\n"
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for data in map(body, train):
        for i in range(depth, len(data)):
            for bit in range(8):
                decision = 1 << bit | data[i] >> (8 - bit)
                for d in range(depth + 1):
                    counts[data[i - d:i], decision][data[i] >> (7 - bit) & 1] += 1
                    if d:
                        children[data[i - d + 1:i], decision].add((data[i - d:i], decision))

    def alone(node) -> float:
        a, b = counts[node]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)

    known = {}

    def weighted(node) -> float:
        if node not in known:
            known[node] = alone(node) if len(node[0]) == depth else math.log(.5) + np.logaddexp(
                alone(node), sum(map(weighted, children[node])))
        return known[node]

    def chance(context: bytes, d: int, decision: int, bit: int) -> float:
        node = context[depth - d:], decision
        here = (counts[node][bit] + .5) / (sum(counts[node]) + 1) if node in counts else .5
        deeper = context[depth - d - 1:], decision
        if d == depth or deeper not in counts:
            return here
        stop = math.exp(math.log(.5) + alone(node) - weighted(node))
        return stop * here + (1 - stop) * chance(context, d + 1, decision, bit)

    return [sum(math.log10(chance(data[i - depth:i], 0, 1 << bit | data[i] >> (8 - bit), data[i] >> (7 - bit) & 1))
                for i in range(depth, len(data)) for bit in range(8)) for data in map(body, texts)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_scores_equal_context_tree_weighting(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    texts = ["Anna saw  a Banana", None, "", " \n", "naïve naïve €", "banana band", "unseen zebra", "a" * 300, "Anna saw a banana"]
    texts += [" ".join(rng.choices(["an", "ban", "and", "saw", "a"], k=12)) for _ in range(12)]
    train = [i % 3 != 0 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, x, 1.0) for i, (t, x) in enumerate(zip(texts, train))],
                                 "doc_id long, text string, train boolean, score double").coalesce(1)
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = Counter(w for t, x in zip(tokens, train) if x for w in t)
    total = sum(counts.values())
    base = [sum(math.log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in t) for t in tokens]
    for depth in (2, 5):
        rows = score_texts(docs, F.col("train"), depth=depth).orderBy("doc_id").collect()
        plain = _plain_scores([t or "" for t, x in zip(texts, train) if x], [t or "" for t in texts], depth)
        assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [
            (i, len(t), sum(w in counts for w in t), total) for i, t in enumerate(tokens)]
        assert [r.base_score for r in rows] == pytest.approx(base)
        assert [r.score for r in rows] == pytest.approx(plain, rel=1e-5)


def test_scores_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert {(r.doc_id, r.n_known, r.train_tokens, round(r.bits_per_byte, 6)) for r in rows} == {(1, 0, 0, 8.0), (None, 0, 0, 8.0)}
    assert score_texts(docs.where("doc_id > 5"), F.lit(True)).count() == 0


def test_more_blocks_than_pairs_of_bytes(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a" * i) for i in range(1, 25)], "doc_id long, text string").coalesce(1)
    whole = score_texts(docs, F.col("doc_id") > 3).orderBy("doc_id").toPandas()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1)
    parted = score_texts(docs, F.col("doc_id") > 3).orderBy("doc_id").toPandas()
    assert np.allclose(whole, parted, rtol=1e-5)


def test_equal_runs_of_many_blocks_take_little_memory():
    runs = np.arange(1 << 14, dtype=np.uint64) << np.uint64(8)
    asked = pa.table({"runs": pa.array([runs.tobytes()] * 300, pa.binary()),
                      "counts": pa.array([np.ones(len(runs), np.uint32).tobytes()] * 300, pa.binary()),
                      "words": pa.array([[b"a"]] * 300, pa.list_(pa.binary())),
                      "word_counts": pa.array([[1]] * 300, pa.list_(pa.int64()))})
    tracemalloc.start()
    shard = language_model.Shard(asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (shard.runs == runs).all() and (shard.counts == 300).all() and shard.word_counts.tolist() == [300]
    assert peak < 2 * asked.nbytes


def test_eigenvalues_are_counted_and_found():
    rng = np.random.default_rng(4)
    for _ in range(100):
        a = rng.integers(-2, 3, (rng.integers(1, 9),) * 2).astype(float)
        bound = rng.uniform(-3, 3)
        assert count_above(a + a.T, bound) == (np.linalg.eigvalsh(a + a.T) > bound).sum()
    for values in (10.0 ** -np.linspace(0, 8, 40), np.r_[np.ones(20), np.full(20, .5)], np.r_[3.0, 2.0, np.zeros(10)], [0.7]):
        q = np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]
        matrix = q * values @ q.T
        found, vectors = leading_components((matrix + matrix.T) / 2, 16)
        assert np.allclose(found, values[:len(found)], rtol=1e-12) and len(found) == min(16, np.count_nonzero(values))
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((80, 6)) * [9, 7, 5, 3, 2, 1] * 50).astype(int) + 1_000_000
    x = np.concatenate([x, x[:30]])  # repeats count once
    rows = [(i % 100, v.tolist(), "x") for i, v in enumerate(x)] + [(200, None, "x"), (201, [1, None, 1, 1, 1, 1], "x"), (202, [], "x"), (203, [5], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string")
    got = whiten(table, components=4).toPandas()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 4 * len(x) and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    expected = Counter(int(d) for d in ((n * x - sums) ** 2).sum(1))
    assert Counter(int(d) for d in got.loc[got["component"] == 1, "deviation"]) == expected
    for k in range(4):
        part = got[got["component"] == k + 1]
        plain = np.sort(np.abs((x - sums / n) @ vectors[:, k]) / np.sqrt(values[k]))
        assert np.allclose(np.sort(part["whitened"].abs()), plain, atol=1e-8)
        assert np.allclose(part["explained"], values[k] / values.sum())
    assert whiten(table.where("vec_id > 400")).count() == 0
    assert whiten(table.where("vec_id = 50")).count() == 0


def _plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = max(i + 1, j)
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(6)
    for _ in range(120):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = []
            for _ in range(rng.randint(0, 8)):
                part = [rng.randint(1, 3) for _ in range(rng.choice([1, 2, 3, 8, 9, 15, 17, 33, 40]))]
                words += (part * rng.randint(1, 5))[:len(part) * 5 - rng.randrange(len(part))]
            texts.append(words)
        found = [[] for _ in texts]
        lengths = np.array([len(t) for t in texts])
        for text, *run in zip(*(c.tolist() for c in text_runs(np.array(sum(texts, []), np.int64), lengths, 24))):
            found[text].append(tuple(run))
        assert found == [_plain_runs(t, 24) for t in texts]


def test_runs_of_texts(spark):
    texts = [None, "", "a b " * 20 + "c", "one two three", "start " + "x\ty z  " * 9, "na " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([(0, 40, 2)], "a b c"), 3: ([], "one two three"),
                   4: ([(1, 27, 3)], "start x y z"), 5: ([(0, 5000, 1)], "na")}
    assert find_periodic_runs(docs.where("doc_id > 9")).count() == 0
