"""Approximate nearest neighbours by cosine, by counting collisions of single projections.

Vectors are scaled to length one and projected on many random lines; each line's values are
kept sorted. A query opens a window around its own value on every line and widens all windows
together, step by step. A vector that has come into enough windows is a candidate, and its
exact cosine is taken. The search stops once the nearest found so far are nearer than
vectors outside the windows are likely to be.

Vectors and queries are dealt into blocks; every block of vectors has its own sorted lines and
meets every block of queries, and the results of the blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

LINES = 64
THRESHOLD = 0.62  # share of the lines on which a vector must come into the window
FIRST_WINDOW, GROWTH = 0.25, 1.4  # half the first window, in standard deviations of a line's values
REACH = 1.0  # half a window, in standard deviations, that is wide enough to end a search
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1_024


class SortedLines:
    """The index of one block: for each line, its vectors in order of their projection."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        self.lines = lines / np.linalg.norm(lines, axis=0)
        values = np.ascontiguousarray((self.unit @ self.lines).T)
        self.order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)
        self.spread = 1 / np.sqrt(vectors.shape[1])

    def nearest(self, query: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest vectors found, leaving out the one at ``own``."""
        unit = query / np.linalg.norm(query)
        at = unit @ self.lines
        low = [int(line.searchsorted(x)) for line, x in zip(self.values, at)]
        high = low.copy()
        met = np.zeros(len(self.unit), np.int64)
        cosine = np.full(len(self.unit), -np.inf)
        half, needed = FIRST_WINDOW * self.spread, int(THRESHOLD * LINES)
        while True:
            new = []
            for i in range(LINES):
                a, b = self.values[i].searchsorted((at[i] - half, at[i] + half)).tolist()
                new += [self.order[i, a : low[i]], self.order[i, high[i] : b]]
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            met += np.bincount(np.concatenate(new), minlength=len(met))
            found = np.flatnonzero((met >= needed) & (cosine == -np.inf))
            cosine[found] = self.unit[found] @ unit
            if own >= 0:
                cosine[own] = -2.0
            best = np.partition(cosine, -k)[-k] if len(cosine) > k else cosine.min()
            # Vectors at distance d lie within d / sqrt(dimensions) standard deviations on a line.
            # REACH of them is the half width that holds most vectors at d on enough lines.
            if best > -1 and np.sqrt(2 - 2 * best) * self.spread * REACH <= half or min(high) == len(met) and max(low) == 0:
                break
            half *= GROWTH
        keep = np.flatnonzero(cosine >= max(best - 1e-9, -1.5))
        return keep, cosine[keep]


def _exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, to the last digit the same for equal vectors."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score,
    the cosine in double precision; ties go to the smaller vec_id. A vector is not its own
    neighbour. Vectors that are null, of length zero, or hold a null or a number that is not
    finite take no part. Vectors of different lengths are not compared.
    """
    value = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).where(
        F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    )
    usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    usable = stored(usable.withColumn("length", F.size("vector")), "vectors")
    count = usable.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = -(-count[0] // VECTOR_BLOCK) or 1, -(-count[1] // QUERY_BLOCK) or 1

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    indexed = usable.select("vec_id", "vector", "length", block(blocks).alias("block")).withColumn("query_block", each(query_blocks))
    queries = usable.where("query").select("vec_id", "vector", "length", block(query_blocks).alias("query_block")).withColumn("block", each(blocks))

    def search(these: pd.DataFrame, those: pd.DataFrame) -> pd.DataFrame:
        if these.empty or those.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index, ids = SortedLines(np.stack(these["vector"].to_numpy())), these["vec_id"].to_numpy()
        place = {v: i for i, v in enumerate(ids)}
        out = []
        for query_id, query in zip(those["vec_id"], those["vector"]):
            found, _ = index.nearest(query, k, place.get(query_id, -1))
            found = found[ids[found] != query_id]
            score = _exact(index.vectors[found], query)
            first = np.lexsort((ids[found], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][first], "score": score[first]}))
        return pd.concat(out)

    keys = ("block", "query_block", "length")
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score")
    )
