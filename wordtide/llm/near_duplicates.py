"""Near-duplicate texts by SimHash fingerprints, linked exactly with vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word shingles.
Two texts are linked if their fingerprints differ in few bits. If at most 4 bits differ, one of five blocks
of bits is equal in both: so every distinct fingerprint is dealt to five shards, by the value of each block,
and no pair is missed. A shard is searched like a vantage-point tree: fingerprints are parted by their distance
to one of them, and by the triangle inequality only parts whose distances overlap can hold partners. A shard
reports a spanning forest of its links, never all pairs, and the connected components of the forests are the groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.graph import connected_components
from wordtide.session import Scratch

HASH_SEED = 42
# Fingerprints that a shard is planned for.
SHARD_ROWS = 4_000
# Pairs compared at once: what bounds a task's memory.
BLOCK_PAIRS = 1 << 21
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """The text's SimHash as an unsigned number; 0 without words.

    A-Z are lower-cased and words are what ASCII white space separates. A text with fewer words than
    a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[at:at + _HASHES_AT_ONCE], ends[at:at + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes())


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """How many bits differ."""
    return np.bitwise_count(a ^ b)


class Forest:
    """Which of a task's fingerprints are connected so far."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.parent[at]
        while (up := self.parent[found]).tobytes() != found.tobytes():
            found = up
        self.parent[at] = found
        return found

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_close(prints: np.ndarray, a: np.ndarray, b: np.ndarray, within: int, forest: Forest) -> None:
    """Unite every pair of a position in ``a`` and one in ``b`` that differs in at most ``within`` bits.

    Large inputs are cut into shells by distance to a vantage point; only shells at most ``within``
    apart can hold partners. Positions already connected to all of the other side are passed over.
    """
    waiting = [(a, b, 0)]
    while waiting:
        a, b, turn = waiting.pop()
        if not len(a) or not len(b):
            continue
        root_a, root_b = forest.roots(a), forest.roots(b)
        if (root_b == root_b[0]).all():
            a = a[root_a != root_b[0]]
        elif (root_a == root_a[0]).all():
            b = b[root_b != root_a[0]]
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) <= BLOCK_PAIRS:
            i, j = np.nonzero(distance(prints[a][:, None], prints[b]) <= within)
            forest.unite(a[i], b[j])
            continue
        # The first vantage point links a dense group at once; the turn varies the choice below.
        point = a[(turn * 7919) % len(a)]
        from_a, from_b = distance(prints[a], prints[point]).astype(int), distance(prints[b], prints[point]).astype(int)
        near = np.concatenate([a[from_a <= within], b[from_b <= within]])
        forest.unite(near, np.full(len(near), point))
        shells = [(a[from_a == d], b[np.abs(from_b - d) <= within]) for d in np.unique(from_a)]
        if max(len(x) * len(y) for x, y in shells) > 0.9 * len(a) * len(b):
            # Equal distances to this point: halve the larger side instead.
            cut = max(len(a), len(b)) // 2
            shells = [(a[:cut], b), (a[cut:], b)] if len(a) >= len(b) else [(a, b[:cut]), (a, b[cut:])]
        waiting.extend((x, y, turn + 1) for x, y in shells)


def _shard_forest(within: int):
    def links(shard: pa.Table) -> pa.Table:
        prints, first = shard["fingerprint"].to_numpy().view(np.uint64), shard["first"].to_numpy()
        everyone, forest = np.arange(len(prints)), Forest(len(prints))
        link_close(prints, everyone, everyone, within, forest)
        roots = forest.roots(everyone)
        linked = np.flatnonzero(roots != everyone)
        return pa.table({"src": first[linked], "dst": first[roots[linked]]})

    return links


def shard_values(n: int, within: int) -> list[Column]:
    """For each shard of a ``fingerprint`` column, the bits that decide on it: close fingerprints share one shard at least.

    If up to ``within`` bits differ, one of ``within`` + 1 blocks is equal, and two of ``within`` + 2. Tables too large for
    the values of one block are dealt by two. Only as many bits of a block count as the table's size asks for.
    """
    needed = max(0, -(-n // SHARD_ROWS) - 1).bit_length()
    agree = 1 if needed <= 64 // (within + 1) else 2
    width = 64 // (within + agree)
    taken = min(-(-needed // agree), width)
    block = lambda i: F.shiftrightunsigned("fingerprint", 64 - i * width - taken).bitwiseAND(F.lit((1 << taken) - 1))
    return [F.struct(F.lit(k).alias("blocks"), sum((block(i) * (1 << taken * place) for place, i in enumerate(chosen)), F.lit(0).cast("long")).alias("value"))
            for k, chosen in enumerate(combinations(range(within + agree), agree))]


def link_fingerprints(prints: DataFrame, within: int) -> DataFrame:
    """Links between rows ``(fingerprint, first)`` of distinct fingerprints, enough to connect all groups."""
    return (prints.select("fingerprint", "first", F.explode(F.array(*shard_values(prints.count(), within))).alias("shard"))
            .groupBy("shard").applyInArrow(_shard_forest(within), "src long, dst long"))


def group_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 4,
                          within: int = 4) -> DataFrame:
    """Each document's fingerprint and group: key, fingerprint (16 hex digits), component_id.

    Documents belong together if a chain of fingerprints, each at most ``within`` bits from the next,
    connects them; ``component_id`` is the smallest key of the group, the document's own included. Null,
    empty and blank texts have fingerprint 0, which is linked like any other. Rows with a null key get
    a fingerprint and the group of their fingerprint, if any keyed document has one.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    printed = Scratch(docs.select(F.col(key).cast("long").alias("_key"),
                                  fingerprints(F.coalesce(F.col(text), F.lit(""))).alias("fingerprint")),
                      "fingerprints").table
    distinct = Scratch(printed.where("_key is not null").groupBy("fingerprint").agg(F.min("_key").alias("first")),
                       "distinct-fingerprints").table
    groups = connected_components(link_fingerprints(distinct, within))
    grouped = (distinct.join(groups, distinct["first"] == groups["node"], "left")
               .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (printed.join(grouped, "fingerprint", "left")
            .select(F.col("_key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
