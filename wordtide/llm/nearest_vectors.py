"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample of vectors is cut into parts of equal size that keep neighbours
together. A small classifier learns which parts a vector's neighbours lie in. Every vector is stored in
its most probable part; a query visits its few most probable ones, where exact distances rank all
vectors (after Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020). How many
parts a query visits is set by the recall measured on the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a part, and in the block of a part that one task holds.
PART_ROWS, BLOCK_ROWS = 4_000, 8_000


@dataclass(frozen=True)
class Router:
    """A linear classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray  # one row per dimension and a last one for the constants
    visits: int

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Log-odds of every part for every vector, not normalized."""
        return vectors @ self.weights[:-1] + self.weights[-1]


def neighbour_graph(vectors: np.ndarray, k: int, block: int = 128) -> np.ndarray:
    """The k nearest other rows of each row."""
    squares, found = (vectors ** 2).sum(1), []
    for at in range(0, len(vectors), block):
        rows = vectors[at:at + block]
        far = squares - 2 * rows @ vectors.T
        far[np.arange(len(rows)), at + np.arange(len(rows))] = np.inf
        found.append(np.argpartition(far, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few edges between them.

    The start halves the rows again and again along their direction of most spread. Then rows move
    to the part that holds most of their neighbours, strongest wish first, as far as there is room.
    """
    part = np.zeros(len(vectors), int)
    waiting, made = [(np.arange(len(vectors)), parts)], 0
    while waiting:
        rows, wanted = waiting.pop()
        if wanted == 1:
            part[rows], made = made, made + 1
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        along = centred @ np.linalg.svd(centred.T @ centred)[0][:, 0]
        order, cut = np.argsort(along, kind="stable"), len(rows) * (wanted // 2) // wanted
        waiting += [(rows[order[:cut]], wanted // 2), (rows[order[cut:]], wanted - wanted // 2)]
    room = int(1.05 * len(vectors) / parts) + 1
    everyone = np.arange(len(vectors))
    for _ in range(rounds):
        near = np.zeros((len(vectors), parts), np.int32)
        np.add.at(near, (np.repeat(everyone, graph.shape[1]), part[graph].ravel()), 1)
        best = near.argmax(1)
        gain = near[everyone, best] - near[everyone, part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row], moved = best[row], moved + 1
        if moved < len(vectors) / 1000:
            break
    return part


def fit_router(sample: np.ndarray, parts: int, *, k: int = 10, recall: float = 0.95, steps: int = 300) -> Router:
    """Learn parts and their classifier from sample vectors.

    ``recall`` is the share of the sample's own nearest neighbours that the visited parts must hold.
    """
    if parts < 2 or len(sample) <= k:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(sample, k)
    part = balanced_parts(sample, graph, parts)
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), k), part[graph].ravel()), 1 / k)
    scale = sample.std() or 1.0
    x = np.column_stack([sample / scale, np.ones(len(sample))])
    weights, mean, square = np.zeros((x.shape[1], parts)), 0.0, 0.0
    for step in range(1, steps + 1):  # Adam
        odds = x @ weights
        guess = np.exp(odds - odds.max(1, keepdims=True))
        slope = x.T @ (guess / guess.sum(1, keepdims=True) - wanted) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    weights[:-1] /= scale
    router = Router(weights, parts)
    order = np.argsort(-router.chances(sample), axis=1)
    home = order[:, 0]
    # After how many visits each neighbour's part has been seen.
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(parts)[None, :], 1)
    seen_at = np.take_along_axis(rank, home[graph], 1)
    visits = next(m for m in range(1, parts + 1) if (seen_at < m).mean() >= recall)
    return Router(weights, visits)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _nearest_in_block(k: int, at_once: int = 1 << 22):
    """The k nearest vectors of a block for every query that visits it."""

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(block):
            ids, vectors = block["vec_id"].to_numpy(), _matrix(block["vector"])
            rows = max(1, at_once // vectors.shape[1])
            for query, vector in zip(queries["query_id"].to_pylist(), _matrix(queries["vector"])):
                far = np.concatenate([np.sqrt(((vectors[i:i + rows] - vector) ** 2).sum(1))
                                      for i in range(0, len(vectors), rows)])
                far[ids == query] = np.inf
                # All rows as near as the k-th, so that ties go to the smaller id.
                limit = np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1]
                near = np.flatnonzero((far <= limit) & (far < np.inf))
                near = near[np.lexsort((ids[near], far[near]))][:k]
                out["query_id"].append(np.full(len(near), query))
                out["vec_id"].append(ids[near])
                out["score"].append(far[near])
        types = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, types[c]), *v]) for c, v in out.items()})

    return search


def search_nearest(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding",
                   k: int = 10, sample_rows: int = 5_000, recall: float = 0.95) -> DataFrame:
    """The k nearest other vectors of every query row: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; rows are ranked by it from 1, ties by the
    smaller id. ``is_query`` picks the rows to search for among the vectors. At most ``sample_rows``
    vectors train the partitions; all are indexed. A table of up to 4,000 vectors has one part, so its
    result is exact. Null vectors, zero vectors, vectors holding null or non-finite components, and
    vectors of another length than most take no part, nor do rows without a key.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    n, length = (lengths["count"], lengths["length"]) if lengths else (0, 1)
    rows = rows.where(F.size("vector") == length)
    sample = [r["vector"] for r in rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(sample_rows).collect()]
    parts = min(-(-n // PART_ROWS), max(1, len(sample) // 50))
    router = fit_router(np.array(sample, float).reshape(-1, length), parts, recall=recall)

    @F.arrow_udf("array<int>")
    def likely_parts(batch: pa.Array) -> pa.Array:
        return pa.array(np.argsort(-router.chances(_matrix(batch)), axis=1, kind="stable").astype(np.int32).tolist())

    stored = rows.withColumn("part", likely_parts("vector")[0])
    # One number per part. They say into how many blocks a part is dealt, and let a query go on to
    # further parts if its own hold fewer than k others.
    sizes = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    blocks = {p: -(-size // BLOCK_ROWS) for p, size in sizes.items()}

    @F.arrow_udf("array<struct<part: int, block: int>>")
    def visited(batch: pa.Array) -> pa.Array:
        found = []
        for order in np.argsort(-router.chances(_matrix(batch)), axis=1, kind="stable").tolist():
            held, parts = 0, []
            for i, part in enumerate(order):
                if i >= router.visits and held > k:
                    break
                held += sizes.get(part, 0)
                parts += [{"part": part, "block": b} for b in range(blocks.get(part, 0))]
            found.append(parts)
        return pa.array(found, pa.list_(pa.struct([("part", pa.int32()), ("block", pa.int32())])))

    n_blocks = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]).cast("map<int, int>")
    dealt = stored.select("vec_id", "vector", "part",
                          F.pmod(F.xxhash64("vec_id"), F.coalesce(n_blocks[F.col("part")], F.lit(1))).cast("int")
                          .alias("block"))
    queries = (rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector",
                                             F.explode(visited("vector")).alias("to"))
               .select("query_id", "vector", "to.part", "to.block"))
    near = (queries.groupBy("part", "block").cogroup(dealt.groupBy("part", "block"))
            .applyInArrow(_nearest_in_block(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
