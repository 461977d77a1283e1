"""Find documents that hold passages of a benchmark, verbatim or reworded.

Documents are cut into overlapping passages, described by TF-IDF weights of the benchmark's own words.
A randomized singular value decomposition, summed over all passages in two passes, gives a latent space
in which passages and benchmark items, whole and cut into passages, are compared by cosine. Every candidate is then checked word by
word: enough of the item, and enough of its answer (the item's last sentence), must occur in the same
order in the document around the passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import Scratch

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"(?<=[.!?\n])\s+")
# Passages start every half length. Benchmark items are searched for in blocks of a set size.
PASSAGE_WORDS, ITEM_BLOCK = 24, 20_000
# Word occurrences and passages handled at once: few enough for their vectors to stay in a processor's cache.
_WORDS_AT_ONCE, _PASSAGES_AT_ONCE = 4_000, 4_096
_DOCUMENTS_AT_ONCE = 500


@dataclass(frozen=True)
class Item:
    """A benchmark item as word numbers, and how many of them belong to the answer at its end."""

    item_id: int
    words: tuple[int, ...]
    answer: int


def read_items(rows: list, vocabulary: dict[str, int]) -> list[Item]:
    """Number the words of all items from 1 on, adding new ones to the vocabulary."""
    items = []
    for row in rows:
        sentences = [_WORD.findall(s) for s in _SENTENCE.split((row["text"] or "").lower())]
        sentences = [s for s in sentences if s]
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for s in sentences for w in s]
        if words:
            items.append(Item(row["item_id"], tuple(words), len(sentences[-1])))
    return items


def item_parts(items: list[Item]) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """What is searched for, and the item of each: whole items, and overlapping passages of the longer ones.

    A document's passage is like a long item only in part, but like one of the item's passages in full.
    """
    parts, owner = [], []
    for i, item in enumerate(items):
        last = len(item.words) - PASSAGE_WORDS
        starts = sorted({*range(0, last, PASSAGE_WORDS // 2), last}) if last > 0 else []
        parts += [item.words, *(item.words[s:s + PASSAGE_WORDS] for s in starts)]
        owner += [i] * (1 + len(starts))
    return parts, np.array(owner)


def common_words(item: tuple[int, ...], words: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each of the item's words."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = left = (1 << len(item)) - 1
    for w in words:
        if mask := masks.get(w):
            matched = left & mask
            left = (left + matched | left - matched) & full
    return len(item) - left.bit_count()


@dataclass(frozen=True)
class Halves:
    """Known words of some documents by half passages: a passage is a half and the one after it.

    Every word belongs to one half, so its vector is added once, though passages overlap.
    """

    half: np.ndarray  # of each known word, ascending
    term: np.ndarray
    document: np.ndarray  # of each half
    start: np.ndarray  # of each half, in words
    joined: np.ndarray  # whether the next half belongs to the same document

    def passages(self, basis: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """A stretch at a time: its first passage, the sums of the passages' basis rows, and its words' halves and terms.

        Halves are counted from the stretch's first; the last one only completes the passage before it. The last half of
        a longer document begins no passage: its row is zero.
        """
        first, whole = 0, self.joined | (self.start == 0)
        while first < len(self.document):
            at = np.searchsorted(self.half, first)
            stop = min(first + _PASSAGES_AT_ONCE, len(self.document))
            if at + _WORDS_AT_ONCE < len(self.half):
                stop = max(first + 1, min(stop, int(self.half[at + _WORDS_AT_ONCE])))
            end = np.searchsorted(self.half, stop + int(self.joined[stop - 1]))
            if end > at:
                half, term = self.half[at:end] - first, self.term[at:end]
                sums = _embed(stop - first + 1, half, term, basis)
                yield first, (sums[:-1] + sums[1:] * self.joined[first:stop, None]) * whole[first:stop, None], half, term
            first = stop


def cut_halves(documents: list[np.ndarray], weights: np.ndarray) -> Halves:
    """The half passages of documents given as word numbers; words without weight are left out."""
    step = PASSAGE_WORDS // 2
    lengths = np.array([len(d) for d in documents], np.int64)
    counts = np.maximum(-(-lengths // step), 1)
    first = np.cumsum(counts) - counts
    words = np.concatenate(documents) if documents else np.empty(0, np.int64)
    inside = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    half = np.repeat(first, lengths) + inside // step
    known = weights[words] > 0
    owner = np.repeat(np.arange(len(documents)), counts)
    return Halves(half[known], words[known], owner, (np.arange(len(owner)) - first[owner]) * step,
                  np.r_[owner[1:] == owner[:-1], False][:len(owner)])


def _sum_runs(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of runs of equal ones, and the sum of each run's rows."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(values, first, axis=0)


def _embed(rows: int, passage: np.ndarray, term: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum of the (weighted) basis rows of every passage's words."""
    out = np.zeros((rows, basis.shape[1]), np.float32)
    found, sums = _sum_runs(basis[term], passage)
    out[found] = sums
    return out


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The documents of (key, words) rows, few at a time: their arrays take many times the room of the words."""
    for batch in batches:
        for part in (batch.slice(at, _DOCUMENTS_AT_ONCE) for at in range(0, len(batch), _DOCUMENTS_AT_ONCE)):
            yield part, [np.frombuffer(b.as_py(), "<i4") for b in part.column(len(part.columns) - 1)]


def _summed(encoded: DataFrame, of: Callable[[list[np.ndarray]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum a matrix of fixed size over all documents: within tasks, then by blocks of its rows."""
    block = max(1, 65_536 // shape[1])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, documents in _numbers(batches):
            total += of(documents)
        used = [r for r in range(0, shape[0], block) if total[r:r + block].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([total[r:r + block].astype(np.float32).tobytes() for r in used],
                                                  pa.binary())], ["row", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), np.float32).astype(float) for p in parts["part"])
        return pa.table({"row": parts["row"][:1].cast(pa.int32()), "part": pa.array([total.tobytes()], pa.binary())})

    whole = np.zeros(shape)
    for row in (encoded.select("words").mapInArrow(partial, "row int, part binary")
                .groupBy("row").applyInArrow(add, "row int, part binary").collect()):
        found = np.frombuffer(row["part"]).reshape(-1, shape[1])
        whole[row["row"]:row["row"] + len(found)] = found
    return whole


def latent_basis(encoded: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, one row per word.

    Each is divided by its singular value, so that what many passages share does not drown the rest.
    """
    extra = min(rank + 8, len(weights))

    def spread(basis: np.ndarray) -> np.ndarray:
        weighted = (basis * weights[:, None]).astype(np.float32)

        def of(documents: list[np.ndarray]) -> np.ndarray:
            total, cut = np.zeros(basis.shape), cut_halves(documents, weights)
            for first, passages, half, term in cut.passages(weighted):
                # A half's words count in the passage that it begins and in the one that it ends.
                both = np.zeros((len(passages) + 1, passages.shape[1]), np.float32)
                both[:-1] = passages
                both[1:] += passages * cut.joined[first:first + len(passages), None]
                order = np.argsort(term, kind="stable")
                found, sums = _sum_runs(both[half[order]], term[order])
                total[found] += sums
            return total

        return _summed(encoded, of, basis.shape) * weights[:, None]

    range_of = np.linalg.qr(spread(np.random.default_rng(5).standard_normal((len(weights), extra))))[0]
    values, vectors = np.linalg.eigh(range_of.T @ spread(range_of))
    order = np.argsort(-values)[:rank]
    order = order[values[order] > 1e-9 * max(values.max(), 1e-9)]
    return range_of @ vectors[:, order] / np.sqrt(values[order])


def _weights(encoded: DataFrame, n_words: int, items: list[Item]) -> np.ndarray:
    """Inverse document frequencies; common words get none, but every item keeps its eight rarest."""
    counts = _summed(encoded, lambda documents: np.bincount(
        np.concatenate([np.unique(d) for d in documents] or [np.empty(0, int)]), minlength=n_words)[:, None], (n_words, 1))[:, 0]
    n = encoded.count()
    kept = counts <= n / 10
    for item in items:
        kept[sorted(set(item.words), key=lambda w: (counts[w], w))[:8]] = True
    kept[0] = False
    return np.where(kept, np.log((2 + n) / (1 + counts)), 0.0)


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                       rank: int = 128, min_cosine: float = 0.55, min_item: float = 0.7,
                       min_answer: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: key, item_id, item_share, answer_share.

    The shares say how much of the item, and of its last sentence, occurs in order around the best
    passage; both must reach their minimum. ``benchmark`` holds item_id and text. Items without words match
    nothing, nor do null and empty texts. One row per document and item; repeated input rows repeat.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = None
    wanted = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    n_blocks = max(1, -(-wanted.count() // ITEM_BLOCK))
    for block in range(n_blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        vocabulary: dict[str, int] = {}
        items = read_items(rows, vocabulary)
        if items:
            part = _find(keyed, items, vocabulary, rank, min_cosine, min_item, min_answer)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "doc_id long, item_id long, item_share double, answer_share double")
    return found.withColumnRenamed("doc_id", key)


def _find(docs: DataFrame, items: list[Item], vocabulary: dict[str, int], rank: int, min_cosine: float,
          min_item: float, min_answer: float) -> DataFrame:
    @F.arrow_udf("binary")
    def numbered(texts: pa.Array) -> pa.Array:
        number = vocabulary.get
        return pa.array([np.array([number(w, 0) for w in _WORD.findall(t.as_py().lower())], "<i4").tobytes()
                         for t in texts], pa.binary())

    # The words as numbers serve all passes; 0 stands for any word that no item has.
    encoded = Scratch(docs.select("doc_id", numbered("text").alias("words")), "numbered-words").table
    weights = _weights(encoded, len(vocabulary) + 1, items)
    basis = (latent_basis(encoded, weights, rank) * weights[:, None]).astype(np.float32)
    parts, owner = item_parts(items)
    targets = np.stack([basis[list(part)].sum(0) for part in parts])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-12)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents in _numbers(batches):
            best, cut = {}, cut_halves(documents, weights)
            for first, latent, _, _ in cut.passages(basis):
                latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
                near = set()
                for at in range(0, len(targets), 2_048):
                    row, part = np.nonzero(latent @ targets[at:at + 2_048].T >= min_cosine)
                    near.update(zip(row.tolist(), owner[at + part].tolist()))
                for row, i in near:
                    document, item = int(cut.document[first + row]), items[i]
                    start, size = int(cut.start[first + row]), len(item.words)
                    around = documents[document][max(0, start - size):start + PASSAGE_WORDS + size].tolist()
                    shares = (common_words(item.words, around) / size,
                              common_words(item.words[size - item.answer:], around) / item.answer)
                    if shares[0] >= min_item and shares[1] >= min_answer:
                        best[document, i] = max(shares, best.get((document, i), shares))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([d for d, _ in best], pa.int64())),
                 pa.array([items[i].item_id for _, i in best], pa.int64()),
                 pa.array([s[0] for s in best.values()], pa.float64()),
                 pa.array([s[1] for s in best.values()], pa.float64())],
                ["doc_id", "item_id", "item_share", "answer_share"])

    return encoded.mapInArrow(checked, "doc_id long, item_id long, item_share double, answer_share double")
