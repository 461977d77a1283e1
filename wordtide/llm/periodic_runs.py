"""Find stretches of a text that repeat the same words over and over, such as looping output or spam.

A run is a stretch of words with one period: words that far apart are equal, for at least three periods. Texts are
cut into blocks of 8, 16, 32 ... words. A run of a period between one and two block lengths holds a whole block
that occurs again one period later. A suffix array gives all occurrences of a block as one range, and a wavelet
tree over it finds those in the block's neighbourhood without going through the rest. Neighbouring occurrences of
one block are an arithmetic progression, so a few of them give all candidate periods; each is extended to the
longest stretch that keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words handled at once, but for a single longer text: what bounds a task's memory.
_WORDS_AT_ONCE = 1 << 20


class Wavelet:
    """A wavelet tree over a list of different numbers below its length; answers many questions at once."""

    def __init__(self, values: np.ndarray):
        self.zeros = []
        self.bits = range(max(len(values) - 1, 1).bit_length() - 1, -1, -1)
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.r_[0, np.cumsum(~one)].astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number from ``least`` on among those at places ``low`` to ``high``; -1 where there is none."""
        a, b, smaller = low.copy(), high.copy(), np.zeros_like(low)
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = (least >> bit & 1).astype(bool)
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = smaller < high - low
        a, b, rank, value = low[found], high[found], smaller[found], np.zeros(found.sum(), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = np.where(one, rank - (zb - za), rank)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        out = np.full(len(low), -1)
        out[found] = value
        return out


class Ranks:
    """Numbers for the stretches of 1, 2, 4 ... words from every place: equal stretches have equal numbers.

    ``order`` sorts the places by the longest of these stretches. Stretches that reach beyond the end equal no other.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.levels, self.order = [np.r_[words, 0].astype(np.int64)], np.argsort(words, kind="stable")
        while 1 << (len(self.levels) - 1) < longest:
            self._double(1 << (len(self.levels) - 1))

    def _double(self, step: int) -> None:
        first = self.levels[-1][:-1]
        n = len(first)
        second = np.r_[first[step:], np.zeros(min(step, n), np.int64)]
        bits = (max(int(first.max()), n) + 1).bit_length()
        if 3 * bits <= 63:
            # Sorting one number that ends in the place is much faster than sorting places.
            pairs = np.sort((first << bits | second) << bits | np.arange(n))
            self.order, pairs = pairs & ((1 << bits) - 1), pairs >> bits
            new = pairs[1:] != pairs[:-1]
        else:
            self.order = np.lexsort((second, first))
            first, second = first[self.order], second[self.order]
            new = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        ranks = np.zeros(n + 1, np.int64)
        ranks[self.order] = np.cumsum(np.r_[1, new])
        self.levels.append(ranks)

    def same(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from places ``a`` and ``b`` on (or before them) are equal."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            ranks, step = self.levels[level], 1 << level
            going = np.arange(len(a))
            while len(going):
                x, y = ((a + length)[going], (b + length)[going]) if forward else ((a - length)[going] - step, (b - length)[going] - step)
                inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(ranks))
                going = going[inside]
                going = going[ranks[x[inside]] == ranks[y[inside]]]
                length[going] += step
                if level < len(self.levels) - 1:
                    break
        return length


def _candidates(ranks: Ranks, level: int, tree: Wavelet, close: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks of ``2 ** level`` words, and periods that their occurrences nearby suggest."""
    size, rank = 1 << level, ranks.levels[level]
    start = np.arange(0, len(ranks.order), size)
    in_order = rank[ranks.order]
    low, high = np.searchsorted(in_order, rank[start], "left"), np.searchsorted(in_order, rank[start], "right")
    again = high - low > 1
    start, low, high = start[again], low[again], high[again]
    places, periods = [], []

    def suggest(place: np.ndarray, period: np.ndarray) -> None:
        places.append(place)
        periods.append(period)

    if close:
        # Occurrences that overlap the block lie in one run with it, so the first gives the period.
        first = tree.successor(low, high, start + 1)
        near = (first > 0) & (first <= start + size)
        suggest(start[near], (first - start)[near])
    found, least = [], start + size
    for _ in range(3):
        place = tree.successor(low, high, np.minimum(least, len(in_order) - 1))
        inside = (place >= least) & (place < start + 2 * size)
        start, low, high, place = start[inside], low[inside], high[inside], place[inside]
        found = [f[inside] for f in found] + [place]
        least = place + 1
        if len(found) < 3:
            suggest(start, place - start)
    if len(start):
        # Three or more: the block itself repeats some words, in a run that ends before the next such run begins.
        # A longer period must carry the one run's end, or its beginning, to the other's.
        step = found[1] - found[0]
        for forward in (True, False):
            here, there = (ranks.same(p, p + step, forward) for p in (start, found[0]))
            suggest(start, found[0] - start + (there - here if forward else here - there))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a list of word numbers, from 1 on.

    The list may hold several texts of up to ``longest`` words, parted by words that occur once. A run has three
    periods and ``min_words`` words at least, and the words beside it break its period.
    """
    base = (min_words // 3).bit_length() - 1
    top = max(base, (longest // 3).bit_length() - 1)
    ranks = Ranks(words, 1 << top)
    tree = Wavelet(ranks.order)
    place, period = (np.concatenate(c) for c in zip(*(
        _candidates(ranks, level, tree, level == base) for level in range(base, top + 1))))
    good = (period > 0) & (place + period < len(words))
    place, period = place[good], period[good]
    start = place - ranks.same(place, place + period, False)
    end = place + period + ranks.same(place, place + period, True)
    long = end - start >= np.maximum(min_words, 3 * period)
    start, end, period = start[long], end[long], period[long]
    # A multiple of a run's period gives the same stretch.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    return start[new], (end - start)[new], period[new]


def _parted(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other, each followed by a number of its own, and where each begins."""
    starts = np.cumsum(lengths + 1) - lengths - 1
    out = np.arange(len(words) + len(lengths)) + (int(words.max(initial=0)) + 1)
    out[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = words
    return np.unique(out, return_inverse=True)[1] + 1 if int(out.max()) > 2 * len(out) else out, starts


def text_runs(words: np.ndarray, lengths: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs of texts given as word numbers, one text after the other."""
    # Texts in which no block of the smallest size occurs twice have no runs.
    joined, starts = _parted(words, lengths)
    ranks, text = Ranks(joined, 1 << ((min_words // 3).bit_length() - 1)), np.repeat(np.arange(len(lengths)), lengths + 1)
    same = np.diff(ranks.levels[-1][ranks.order]) == 0
    owner = text[ranks.order]
    repeats = np.unique(owner[1:][same & (owner[1:] == owner[:-1])])
    found = []
    # Texts of like length together: blocks grow up to a third of the longest.
    sizes = np.frexp(lengths[repeats])[1]
    for size in np.unique(sizes):
        some = repeats[sizes == size]
        part = np.concatenate([joined[starts[t]:starts[t] + lengths[t]] for t in some])
        part, begins = _parted(np.unique(part, return_inverse=True)[1] + 1, lengths[some])
        start, length, period = find_runs(part, int(lengths[some].max()), min_words)
        of = np.searchsorted(begins, start, "right") - 1
        found.append((some[of], start - begins[of], length, period))
    if not found:
        return tuple(np.empty((4, 0), np.int64))
    text, start, length, period = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _texts_at_once(lengths: np.ndarray) -> Iterator[slice]:
    """Stretches of texts that have few enough words together."""
    first = total = 0
    for k, n in enumerate(lengths.tolist()):
        if total and total + n > _WORDS_AT_ONCE:
            yield slice(first, k)
            first, total = k, 0
        total += n + 1
    if total:
        yield slice(first, len(lengths))


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def find_periodic_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = 24) -> DataFrame:
    """The periodic runs of every text: key, runs, collapsed.

    ``runs`` holds start (a word's number, from 0), length and smallest period, by start and then period. A run repeats
    at least three times and has at least ``min_words`` (24 or more) words; words are what ASCII white space parts.
    ``collapsed`` is the text's words joined by single spaces, each run cut down to its first period. Null and empty
    texts have no runs and collapse to an empty text. One row comes back for every row.
    """
    if min_words < 24:
        raise ValueError("min_words must be at least 24")

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def runs(texts: pa.Array) -> pa.Array:
        return _collapsed(texts, min_words)

    return docs.select(F.col(key), runs(F.coalesce(F.col(text), F.lit(""))).alias("found")).select(key, "found.*")


def _collapsed(texts: pa.Array, min_words: int) -> pa.Array:
    """Each text's runs, and its words without the repeats."""
    split = [t.encode().split() for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    runs, collapsed = [[] for _ in split], [None] * len(split)
    for part in _texts_at_once(lengths):
        words = pa.array([w for t in split[part] for w in t], pa.binary()).dictionary_encode().indices.to_numpy() + 1
        found = text_runs(words.astype(np.int64), lengths[part], min_words)
        for t, start, length, period in zip(*(c.tolist() for c in found)):
            runs[part.start + t].append({"start": start, "length": length, "period": period})
    for k, words in enumerate(split):
        if runs[k]:
            kept = np.ones(len(words), bool)
            for run in runs[k]:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [w for w, keep in zip(words, kept.tolist()) if keep]
        collapsed[k] = b" ".join(words).decode()
    return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(collapsed, pa.string())], ["runs", "collapsed"])
