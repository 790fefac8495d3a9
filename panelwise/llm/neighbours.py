"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree turns a vector into a long string of bits, each telling on which side of
a random plane it lies, and keeps the strings sorted. A query descends in each tree
to the vectors that share its longest prefix; then all trees go up together, one bit
at a time, until enough candidates share the prefix. Candidates are ranked by their
exact distance.

Vectors stay where they are: each task builds the forest over the blocks of vectors
that it reads and answers all queries, which reach it in blocks of bounded size; only
the best of each task are merged. How many candidates are enough is a share of the
block. Where distances hardly differ, as between random directions, prefixes tell
little and the share must be large for a high recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
TREES = 24
BITS = 32
VISIT = 1.0
LEAST_CANDIDATES = 500
QUERY_BLOCK = 10_000


@dataclass
class Queries:
    """Query vectors and the planes of every tree."""

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def of(cls, ids: list[int], vectors: list, seed: int = 3) -> Queries:
        stacked = np.array(vectors, dtype=np.float64)
        planes = np.random.default_rng(seed).normal(size=(TREES, stacked.shape[1], BITS))
        return cls(np.array(ids, dtype=np.int64), stacked, stacked.mean(axis=0), planes)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string per tree and vector, first bit highest."""
        bits = np.einsum("nd,tdb->tnb", vectors - self.centre, self.planes, optimize=True) > 0
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def search_block(ids: np.ndarray, vectors: np.ndarray, queries: Queries, count: int, visit: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its nearest candidates among these vectors: (query number, ids, distances)."""
    strings = queries.strings(vectors)
    order = np.argsort(strings, axis=1, kind="stable")
    forest = np.take_along_axis(strings, order, axis=1)
    asked = queries.strings(queries.vectors)
    enough = max(visit * len(ids), LEAST_CANDIDATES)
    low = np.zeros(asked.shape, dtype=np.int64)
    high = np.full(asked.shape, len(ids))
    open_ = np.ones(asked.shape[1], dtype=bool)
    for shared in range(BITS, 0, -1):
        cut = BITS - shared
        for tree in range(TREES):
            first = (asked[tree, open_] >> cut) << cut
            low[tree, open_] = np.searchsorted(forest[tree], first)
            high[tree, open_] = np.searchsorted(forest[tree], first + (1 << cut))
        open_ &= (high - low).sum(axis=0) < enough
        if not open_.any():
            break
    low[:, open_], high[:, open_] = 0, len(ids)
    for q in range(asked.shape[1]):
        seen = np.zeros(len(ids), dtype=bool)
        for tree in range(TREES):
            seen[order[tree, low[tree, q] : high[tree, q]]] = True
        found = np.flatnonzero(seen & (ids != queries.ids[q]))
        away = np.sqrt(((vectors[found] - queries.vectors[q]) ** 2).sum(axis=1))
        yield q, *nearest(ids[found], away, count)


def nearest(ids: np.ndarray, away: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` smallest distances in order, ties to the smaller id."""
    if len(away) > count:
        close = away <= np.partition(away, count - 1)[count - 1]
        ids, away = ids[close], away[close]
    best = np.lexsort((ids, away))[:count]
    return ids[best], away[best]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = NEIGHBOURS,
    visit: float = VISIT,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Rows (query_id, rank, id, score): for each query the nearest other vectors found, by Euclidean distance.

    Vectors that are null or zero, or hold null or non-finite components, take no part; nor do those
    whose length is not the queries' most common one. With fewer candidates than ``count`` all are
    returned. Ids should be unique; other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.filter(F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))

    asked, schema = usable(queries), "query_id bigint, id bigint, score double"
    length = asked.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    rows, asked = (frame.filter(F.size("vector") == length["size"]) for frame in (usable(vectors), asked))

    def search(block: Queries) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                if batch.num_rows:
                    ids = batch.column(0).to_numpy()
                    held = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
                    for q, found, away in search_block(ids, held, shared.value, count, visit):
                        before = best.get(q, (found[:0], away[:0]))
                        best[q] = nearest(np.append(before[0], found), np.append(before[1], away), count)
            for q, (found, away) in best.items():
                asker = np.full(len(found), shared.value.ids[q])
                yield pa.RecordBatch.from_arrays([pa.array(asker), pa.array(found), pa.array(away)], ["query_id", "id", "score"])

        return rows.mapInArrow(run, schema)

    found, ids, held = None, [], []
    for row in asked.toLocalIterator():
        ids.append(row["id"])
        held.append(row["vector"])
        if len(ids) == query_block:
            found = search(Queries.of(ids, held)) if found is None else found.union(search(Queries.of(ids, held)))
            ids, held = [], []
    if ids:
        found = search(Queries.of(ids, held)) if found is None else found.union(search(Queries.of(ids, held)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth embedding among all of them."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
