"""Exact nearest neighbours by cosine, as a block join of int8 tiles with error bounds.

Queries and candidates are dealt into blocks, and each pair of blocks is one task group. Within it, unit vectors rounded
to int8 are multiplied tile by tile. The rounding error of each vector is known, so each product comes with bounds on the
true cosine. A candidate whose upper bound lies below a query's k-th best lower bound is out. The others are computed
again from the original vectors in double precision, kept in a heap of k per query, and merged over the blocks.

Vectors that are null, zero, or hold null or non-finite components take no part, as queries or candidates. Repeated ids
count once, with the smallest of their vectors. All vectors must have the same length. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 8192
TILE = 1024


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 codes with a scale each, and the length of what rounding has left out."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    codes = np.rint(units / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale, axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the first division keeps squares of very large or small components finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """``(query id, id, cosine)`` of the k nearest rows for each query, itself left out."""
    queries, vectors = unit_rows(queries), unit_rows(vectors)
    query_codes, query_scales, query_errors = quantise(queries)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for begin in range(0, len(ids), TILE):
        tile, tile_ids = vectors[begin:begin + TILE], ids[begin:begin + TILE]
        codes, scales, errors = quantise(tile)
        # Products of int8 codes are whole numbers that floats hold exactly, and floats multiply fastest.
        kind = np.float32 if codes.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
        products = (query_codes.astype(kind) @ codes.T.astype(kind)).astype(float) * query_scales * scales.T
        # |q.c - q'.c'| <= |q - q'| |c| + |q'| |c - c'|, and |q'| <= 1 + |q - q'|; the last term covers float rounding.
        bound = query_errors[:, None] + (1 + query_errors[:, None]) * errors[None, :] + 1e-9
        products[query_ids[:, None] == tile_ids[None, :]] = -np.inf
        lower = products - bound
        floor = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        if lower.shape[1] >= k:
            floor = np.maximum(floor, np.partition(lower, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((products + bound >= floor[:, None]) & (products > -np.inf))
        scores = np.einsum("ij,ij->i", queries[rows], tile[columns])
        for row, score, found in zip(rows.tolist(), scores.tolist(), tile_ids[columns].tolist()):
            entry = (score, -found)
            if len(heaps[row]) < k:
                heapq.heappush(heaps[row], entry)
            elif entry > heaps[row][0]:
                heapq.heapreplace(heaps[row], entry)
    return [(query, -found, score) for query, heap in zip(query_ids.tolist(), heaps) for score, found in heap]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the k nearest rows of ``vectors (vec_id, embedding)`` for each query."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = max(1, -(-n_rows // block)), max(1, -(-n_queries // block))

    # Every query meets every row in exactly one pair of blocks.
    def block_of(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every_block(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = rows.select("*", block_of(row_blocks).alias("row_block"), every_block(query_blocks).alias("query_block"))
    queries = rows.where(is_query).select(
        "*", block_of(query_blocks).alias("query_block"), every_block(row_blocks).alias("row_block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = nearest_in_block(left["vec_id"].to_numpy(), np.stack(left["embedding"]).astype(float),
                                     right["vec_id"].to_numpy(), np.stack(right["embedding"]).astype(float), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["query_block", "row_block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
