"""Score texts by a language model of bytes that context-tree weighting learns from the training texts.

A text is its words, lower-cased and joined by single spaces, and an end sign. Every byte is eight yes-or-no
decisions, one for each bit. For each decision there is a tree over the bytes before: its nodes are the last 0,
1, 2 ... bytes, and each holds how often either answer followed there. A node's Krichevsky-Trofimov estimate is
mixed with what its deeper nodes say, by weights that the training texts settle: how well either would have
foretold them. So rare contexts fall back on short ones and frequent ones are told apart, without a tuned rule.

The tree grows with the corpus and is never held in one place. Texts are packed into blocks. A block asks for
each distinct run of bytes once, and the runs are dealt by their last two context bytes, so that all deeper
nodes meet in one task; answers go back to the block. Only the nodes of one byte and of none, 65,280 at most,
pass through the driver. Words are counted on the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wordtide.session import Scratch

# Bytes of text in a block, and positions handled at once: what bounds a task's memory.
BLOCK_BYTES, _POSITIONS_AT_ONCE = 16 << 20, 1 << 20
_HALF = np.log(0.5)
_ROWS = "shard int, block long, runs binary, counts binary, words array<binary>, word_counts array<long>"


# ---------------------------------------------------------------- the model

def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    n = np.arange(1, size)
    return np.r_[0.0, np.cumsum(np.log(n - 0.5))], np.r_[0.0, np.cumsum(np.log(n))]


# log(gamma(n + 1/2) / gamma(1/2)) and log(n!) for small n.
_HALVES, _FACTORIALS = _tables(1 << 14)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, exact to double precision for the large arguments it is used for."""
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a run of so many zeros and ones."""

    def look_up(table: np.ndarray, n: np.ndarray, shift: float, less: float) -> np.ndarray:
        found = table[np.minimum(n, len(table) - 1)]
        large = np.flatnonzero(n >= len(table))
        found[large] = _log_gamma(n[large] + shift) - less
        return found

    half = 0.5 * np.log(np.pi)
    return (look_up(_HALVES, zeros, 0.5, half) + look_up(_HALVES, ones, 0.5, half)
            - look_up(_FACTORIALS, zeros + ones, 1.0, 0.0))


def byte_runs(data: np.ndarray, depth: int) -> np.ndarray:
    """For every byte from ``depth`` on, a number made of the bytes before it, the last one first, and the byte."""
    end = len(data)
    runs = data[depth - 1:end - 1].astype(np.uint64)
    for back in range(2, depth + 1):
        runs <<= np.uint64(8)
        runs |= data[depth - back:end - back]
    runs <<= np.uint64(8)
    runs |= data[depth:]
    return runs


def weigh(runs: np.ndarray, counts: np.ndarray, depth: int) -> Iterator[tuple]:
    """Grow the trees over contexts of 2 to ``depth`` bytes from distinct sorted runs and their counts.

    Yields for each bit: each run's mixed estimate of its own bit, whether any context of two bytes or more
    was seen there, and the two-byte nodes as (last byte and decision, zeros, ones, log weighted probability).
    """
    if not len(runs):  # a shard may hold words only
        return
    # Level by level: the distinct (context, byte) pairs, their counts, and where each pair of the level below went.
    levels, down, low = [(runs, counts, None)], runs, np.uint64(255)
    for d in range(depth - 1, 1, -1):
        shorter, up = np.unique((down >> np.uint64(16)) << np.uint64(8) | down & low, return_inverse=True)
        levels.append((shorter, np.bincount(up, levels[-1][1], len(shorter)).astype(np.int64), up))
        down = shorter
    for bit in range(8):
        place = mixed = seen = below = None
        for pairs, total, up in levels:
            nodes = pairs >> np.uint64(8 - bit)
            new = np.r_[True, nodes[1:] != nodes[:-1]]
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            chosen = (pairs >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
            ones = np.add.reduceat(total * chosen, first)
            zeros = np.add.reduceat(total, first) - ones
            alone = log_estimate(zeros, ones)
            n0, n1 = zeros[node], ones[node]
            here = (np.where(chosen == 1, n1, n0) + 0.5) / (n0 + n1 + 1)
            if up is None:
                weighted, mixed, seen, place = alone, here, n0 + n1 > 0, None
            else:
                deeper = np.bincount(node[up[below[0]]], below[1], len(first))
                weighted = _HALF + np.logaddexp(alone, deeper)
                place = up if place is None else up[place]
                stop = np.exp(_HALF + alone - weighted)[node][place]
                here = here[place]
                mixed = np.where(seen, stop * here + (1 - stop) * mixed, here)
                seen = (n0 + n1 > 0)[place]
            below = first, weighted
        last = (pairs[first] >> np.uint64(16)).astype(np.int64)
        decision = (1 << bit) | ((pairs[first] & low) >> np.uint64(8 - bit)).astype(np.int64)
        yield mixed, seen, (last << 8 | decision, zeros, ones, weighted)


class Top:
    """The nodes of one context byte and of none: their estimates of a one, and their weights against deeper nodes."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray):
        alone = log_estimate(zeros, ones)
        weighted = _HALF + np.logaddexp(alone, deeper)
        self.one, self.stop, self.seen = np.full(1 << 16, 0.5), np.ones(1 << 16), np.zeros(1 << 16, bool)
        self.one[node], self.stop[node] = (ones + 0.5) / (zeros + ones + 1), np.exp(_HALF + alone - weighted)
        self.seen[node] = zeros + ones > 0
        decision = node & 255
        zeros, ones, deeper = (np.bincount(decision, v, 256) for v in (zeros, ones, weighted))
        alone = log_estimate(zeros.astype(np.int64), ones.astype(np.int64))
        self.root_one = (ones + 0.5) / (zeros + ones + 1)
        self.root_stop = np.exp(alone - np.logaddexp(alone, deeper))

    def mix(self, bit: int, runs: np.ndarray, depth: int, mixed: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Each run's final estimate of its own bit, given what the deeper nodes say."""
        byte = (runs & np.uint64(255)).astype(np.int64)
        decision, one = 1 << bit | byte >> (8 - bit), (byte >> (7 - bit) & 1).astype(bool)
        node = (runs >> np.uint64(8 * depth)).astype(np.int64) << 8 | decision
        for p, stop, known in ((self.one[node], self.stop[node], self.seen[node]),
                               (self.root_one[decision], self.root_stop[decision], None)):
            here = np.where(one, p, 1 - p)
            mixed, seen = np.where(seen, stop * here + (1 - stop) * mixed, here), known
        return mixed


def log_probabilities(runs: np.ndarray, counts: np.ndarray, depth: int, top: Top) -> np.ndarray:
    """Log10 probability of each run's byte after the bytes before it."""
    total = np.zeros(len(runs))
    for bit, (mixed, seen, _) in enumerate(weigh(runs, counts, depth)):
        total += np.log10(top.mix(bit, runs, depth, mixed, seen))
    return total


# ---------------------------------------------------------------- blocks of texts

def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, training, text) as blocks of texts in one compressed value."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        keys, training, words, texts = zip(*held)
        columns = [pa.array([number]), pa.array([keys], pa.list_(pa.int64())), pa.array([training], pa.list_(pa.bool_())),
                   pa.array([words], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                   pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["block", "keys", "training", "n_words", "n_bytes", "texts"])

    for batch in batches:
        for key, training, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = text.as_py().encode().lower().split()
            held.append((key, training, len(words), b" ".join(words) + b"\n"))
            size += len(held[-1][3])
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


class Block:
    """A block's texts in bytes, with what they ask of the model: distinct runs of bytes and distinct words."""

    def __init__(self, row: dict, depth: int, shards: int):
        self.depth, self.shards = depth, shards
        self.training, self.n_words = np.array(row["training"]), np.array(row["n_words"])
        self.lengths = np.array(row["n_bytes"])
        self.text = pa.decompress(row["texts"], int(self.lengths.sum()), "zstd", asbytes=True)

    def runs(self) -> Iterator[tuple[np.ndarray, int]]:
        """A stretch at a time: every byte's run and, in the lowest 16 bits, its text's number after the first one's."""
        ends = np.cumsum(self.lengths)
        starts, text, at = ends - self.lengths, np.frombuffer(self.text, np.uint8), 0
        while at < len(text):
            first = int(np.searchsorted(ends, at, "right"))
            stop = min(at + _POSITIONS_AT_ONCE, int(ends[min(first + 65_535, len(ends) - 1)]))
            last = int(np.searchsorted(ends, stop - 1, "right"))
            before = np.r_[np.zeros(max(self.depth - at, 0), np.uint8), text[max(at - self.depth, 0):stop]]
            runs = byte_runs(before, self.depth)
            # A text's first bytes see nothing of the text before.
            for seen in range(self.depth):
                own = starts[first:last + 1] + seen
                own = own[(own >= at) & (own < np.minimum(ends[first:last + 1], stop))] - at
                runs[own] &= np.uint64((1 << 8 * (self.depth + 1)) - (1 << 8 * (self.depth - seen + 1)) | 255)
            owner = np.repeat(np.arange(last - first + 1, dtype=np.uint64), np.diff(np.r_[at, ends[first:last], stop]))
            yield runs << np.uint64(16) | owner, first
            at = stop

    def distinct_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's distinct runs in order, and how often each occurs in training texts."""
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for found, first in self.runs():
                trained = self.training[first + (found & np.uint64(65_535)).astype(np.int64)]
                marked, n = np.unique(found >> np.uint64(16) << np.uint64(1) | trained, return_counts=True)
                yield marked >> np.uint64(1), n * (marked & np.uint64(1)).astype(np.int64)

        return _merged(parts())

    def words(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words, the place of every word among them, and the text of every word."""
        words = pc.split_pattern(pa.array([self.text.replace(b"\n", b" ")], pa.large_binary()), " ").values
        words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
        return words.dictionary, words.indices.to_numpy(), np.repeat(np.arange(len(self.n_words)), self.n_words)

    def shards_of(self, runs: np.ndarray, words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each shard with the places of its runs and of its words."""
        pairs = (runs >> np.uint64(8 * (self.depth - 1))) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
        of_runs = (pairs * np.uint64(self.shards) >> np.uint64(32)).astype(np.int32)
        of_words = (_word_hashes(words) % np.uint64(self.shards)).astype(np.int32)
        order, word_order = np.argsort(of_runs, kind="stable"), np.argsort(of_words, kind="stable")
        shards = np.union1d(of_runs, of_words)
        borders, word_borders = (np.r_[np.searchsorted(of[o], shards), len(o)]
                                 for of, o in ((of_runs, order), (of_words, word_order)))
        for k, shard in enumerate(shards.tolist()):
            yield shard, order[borders[k]:borders[k + 1]], word_order[word_borders[k]:word_borders[k + 1]]


def _merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted runs of several parts with their counts summed; parts that repeat each other take no more room."""

    def merge() -> tuple[np.ndarray, np.ndarray]:
        found, counts = map(np.concatenate, zip(*held))
        order = np.argsort(found, kind="stable")
        found, counts = found[order], counts[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        return found[first], np.add.reduceat(counts, first) if len(first) else counts

    held, waiting = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
    for part in parts:
        held.append(part)
        waiting += len(part[0])
        if waiting > max(_POSITIONS_AT_ONCE, len(held[0][0])):
            held, waiting = [merge()], 0
    return merge()


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A number for each word, made of its bytes alone."""
    if not len(words):
        return np.empty(0, np.uint64)
    lengths = pc.binary_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(words.buffers()[2], np.uint8)[:lengths.sum()].astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    mixed = (letters + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return np.add.reduceat(mixed ^ mixed >> np.uint64(29), starts) >> np.uint64(20)


def _asked(depth: int, shards: int, with_words: bool):
    """What each block asks of each shard, with the counts that its training texts add."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
            block = Block(row, depth, shards)
            runs, counts = block.distinct_runs()
            words, place, owner = block.words() if with_words else (pa.array([], pa.binary()), *np.empty((2, 0), int))
            word_counts = np.bincount(place, block.training[owner], len(words)).astype(np.int64)
            parts = [(shard, runs[r].tobytes(), counts[r].astype(np.uint32).tobytes(), words.take(pa.array(w)), word_counts[w])
                     for shard, r, w in block.shards_of(runs, words)]
            shard, runs, counts, words, word_counts = zip(*parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array([row["block"]] * len(parts)), pa.array(runs, pa.binary()),
                 pa.array(counts, pa.binary()), _lists(words, pa.binary()), _lists(word_counts, pa.int64())],
                ["shard", "block", "runs", "counts", "words", "word_counts"])

    return rows


def _lists(parts: list, of: pa.DataType) -> pa.Array:
    """A column of lists from one array for each row."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()),
                                    pa.concat_arrays([pa.array(p, of) if isinstance(p, np.ndarray) else p for p in parts]))


class Shard:
    """All blocks' runs and words of one shard."""

    def __init__(self, rows: pa.Table):
        self.asked = [np.frombuffer(r.as_buffer(), np.uint64) for r in rows["runs"]]
        self.runs, self.counts = _merged(zip(self.asked, (np.frombuffer(c.as_buffer(), np.uint32) for c in rows["counts"])))
        words = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
        self.word_place = words.indices.to_numpy()
        self.word_counts = np.bincount(self.word_place, pc.list_flatten(rows["word_counts"]).to_numpy(),
                                       len(words.dictionary)).astype(np.int64)


def _top_nodes(depth: int):
    """A shard's part of the nodes of one context byte."""

    def rows(of_shard: pa.Table) -> pa.Table:
        shard = Shard(of_shard)
        none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        node, zeros, ones, deeper = (np.concatenate(c) for c in zip(
            none, *(nodes for _, _, nodes in weigh(shard.runs, shard.counts, depth))))
        found, place = np.unique(node, return_inverse=True)
        sums = [np.bincount(place, v, len(found)) for v in (zeros, ones, deeper)]
        return pa.table({"node": pa.array(found, pa.int32()), "zeros": sums[0].astype(np.int64),
                         "ones": sums[1].astype(np.int64), "deeper": sums[2]})

    return rows


def _answers(depth: int, top: Top):
    """For each block, what its runs and words were found to be worth; the first row counts the shard's training words."""

    def rows(of_shard: pa.Table) -> pa.Table:
        shard = Shard(of_shard)
        values = log_probabilities(shard.runs, shard.counts, depth, top).astype(np.float32)
        return pa.table({
            "block": of_shard["block"], "shard": of_shard["shard"],
            "values": pa.array([values[np.searchsorted(shard.runs, r)].tobytes() for r in shard.asked], pa.binary()),
            "word_counts": _lists(np.split(shard.word_counts[shard.word_place], np.cumsum(
                pc.list_value_length(of_shard["words"]).to_numpy())[:-1]), pa.int64()),
            "distinct": np.r_[(shard.word_counts > 0).sum(), np.zeros(len(of_shard) - 1, np.int64)]})

    return rows


def _scores(depth: int, shards: int, train_texts: int, train_tokens: int, distinct: int):
    """Every text's scores, from its block and the answers to it."""

    def rows(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row, depth, shards)
        runs, _ = block.distinct_runs()
        words, place, owner = block.words()
        value, count = np.zeros(len(runs), np.float32), np.zeros(len(words), np.int64)
        answer = {s: k for k, s in enumerate(answers["shard"].to_pylist())}
        for shard, of_runs, of_words in block.shards_of(runs, words):
            value[of_runs] = np.frombuffer(answers["values"][answer[shard]].as_py(), np.float32)
            count[of_words] = answers["word_counts"][answer[shard]].values.to_numpy()
        n = len(block.lengths)
        score = np.zeros(n)
        for found, first in block.runs():
            found.sort()
            of, found = (found & np.uint64(65_535)).astype(np.int64), found >> np.uint64(16)
            new = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            values = np.repeat(value[np.searchsorted(runs, found[new])], np.diff(np.r_[new, len(found)]))
            sums = np.bincount(of, values)
            score[first:first + len(sums)] += sums
        # Every text ends with one end sign, which counts as a token.
        tokens = block.n_words + 1
        known = np.bincount(owner, count[place] > 0, n).astype(np.int64) + (train_texts > 0)
        base = (np.bincount(owner, np.log10(count + 0.1)[place], n) + np.log10(train_texts + 0.1)
                - tokens * np.log10(train_tokens + 0.1 * (distinct + 1)))
        return pa.table({"key": pa.array(row["keys"], pa.int64()), "n_tokens": tokens, "n_known": known,
                         "train_tokens": np.full(n, train_tokens), "base_score": base, "score": score,
                         "bits_per_byte": -score / np.log10(2) / block.lengths})

    return rows


def score_texts(docs: DataFrame, training: Column, *, key: str = "doc_id", text: str = "text",
                depth: int = 5) -> DataFrame:
    """How likely each text is: key, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    ``training`` says which rows the model learns from. ``score`` is the log10 probability of the text by context
    trees of up to ``depth`` (2 to 5) bytes, and ``bits_per_byte`` the code length it gives. ``base_score`` takes every
    word by itself: log10((count + 0.1) / (all + 0.1 * (distinct + 1))), counted over the words and end signs of the
    training texts; ``n_known`` of the text's ``n_tokens`` occur there.

    One row comes back for every row, those with equal or null keys too. Null texts count as empty: one end sign. A null
    in ``training`` counts as false. Without training texts every decision has probability 1/2.
    """
    if not 2 <= depth <= 5:
        raise ValueError("depth must be 2 to 5")
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = Scratch(rows.mapInArrow(_packed, "block long, keys array<long>, training array<boolean>, n_words array<long>, "
                                              "n_bytes array<long>, texts binary"), "text-blocks").table
    trained = F.arrays_zip("training", "n_words")
    n_blocks, train_texts, train_words = blocks.select(
        F.count(F.lit(1)), F.coalesce(F.sum(F.size(F.filter("training", lambda t: t))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate(trained, F.lit(0).cast("long"), lambda a, t: a + F.when(t.training, t.n_words).otherwise(0))),
                   F.lit(0))).first()
    shards = max(1, min(n_blocks, 1 << 16))

    def asked(with_words: bool) -> GroupedData:
        return blocks.mapInArrow(_asked(depth, shards, with_words), _ROWS).groupBy("shard")

    nodes = (asked(False).applyInArrow(_top_nodes(depth), "node int, zeros long, ones long, deeper double")
             .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("deeper")).toPandas())
    top = Top(*(nodes[c].to_numpy() for c in nodes.columns))
    answers = Scratch(asked(True).applyInArrow(
        _answers(depth, top), "block long, shard int, values binary, word_counts array<long>, distinct long"), "answers").table
    distinct = answers.agg(F.sum("distinct")).first()[0] or 0
    scores = _scores(depth, shards, train_texts, train_words + train_texts, distinct + (train_texts > 0))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(scores, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
                                  "bits_per_byte double").withColumnRenamed("key", key))
