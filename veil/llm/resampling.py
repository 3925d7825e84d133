"""Importance resampling: draw the documents that look most like a target text collection, with the right share of chance.

Words and word pairs are hashed into buckets. The logarithm of how much more frequent a bucket is in the target than in the
documents is its gain, and a document's weight is the mean gain of its features, read from one array. Gumbel noise that
follows from the document's id is added, so taking the highest scores draws without replacement in proportion to the
weights, and every run draws the same documents.

The last score to be drawn is found without sorting all scores. A quantile sketch brackets it. The rows above the
bracket are counted exactly; if the wanted place does not lie inside, the bracket is widened. Only the rows in the bracket
are sorted. The drawn documents are then put in order, which the ranks need.

Null texts and texts without words have no features and weight 0; they are not drawn while ``least_words`` is above 0. Null
ids share one noise value and come first among equal scores. Repeated rows are drawn one by one. Other columns are not
read. An empty table gives an empty result, and an empty target leaves only the frequencies of the documents to decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.ngrams import plain_words
from veil.session import shared_dir

BUCKETS = 10_000
N_WORDS = 2
LEAST_WORDS = 20
SHARE = 0.25
SEED = 7
SKETCH_ERROR = 0.01


def feature_buckets(words: list[bytes], n: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``n`` words, joined by spaces."""
    hashes = [list(map(crc32, words))]
    for length in range(1, n):
        hashes.append(list(map(crc32, words[length:], map(crc32, repeat(b" "), hashes[-1]))))
    return np.fromiter(chain.from_iterable(hashes), np.int64) % buckets


def bucket_counts(texts: DataFrame, n: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += np.bincount(feature_buckets(plain_words(text), n, buckets), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths of a natural logarithm, with one count added to every bucket."""
    n_source, n_target, size = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (n_source + size) / ((s + 1.0) * (n_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def scored(docs: DataFrame, gains: np.ndarray, n: int, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        gains = shared.value
        for texts, draws in batches:
            rows = []
            for text, draw in zip(texts, draws):
                words = plain_words(text)
                found = feature_buckets(words, n, len(gains))
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
                rows.append((len(words), len(found), weight, weight + noise))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    values = F.pandas_udf(run, "n_words long, n_features long, weight long, score long").asNondeterministic()("text", draw)
    return docs.select("doc_id", values.alias("found")).select("doc_id", "found.*")


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` in the given order, from 1. Each partition is numbered by itself; only their sizes are collected."""
    path = shared_dir(rows.sparkSession, "in-order")
    rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)
    part = F.shiftright("_place", 33)
    sizes = sorted((row["part"], row["count"]) for row in placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [size for _, size in sizes]).tolist()
    offsets = placed.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "_part long, _before long")
    ranked = placed.join(F.broadcast(offsets), part == F.col("_part"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit(2 ** 33 - 1)) + 1
    return ranked.select(*rows.columns, rank.alias("rank"))


def bracket(rows: DataFrame, n_rows: int, wanted: int, error: float) -> tuple[int, int, int]:
    """``(low, high, above)``: scores between which the ``wanted``-th highest lies, and how many rows score above them."""
    while True:
        place = 1 - wanted / n_rows
        low, high = rows.approxQuantile("score", [max(place - 2 * error, 0.0), min(place + 2 * error, 1.0)], error)
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + within:
            return int(low), int(high), above
        error = min(4 * error, 0.5)


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS, n: int = N_WORDS,
             buckets: int = BUCKETS, seed: int = SEED, error: float = SKETCH_ERROR) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs (doc_id, text)``.

    ``rank`` is set for the ``share`` of the documents of ``least_words`` or more that is drawn towards ``target (text)``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs, n, buckets), bucket_counts(target, n, buckets))
    path = shared_dir(spark, "weights")
    # The row number tells repeated rows apart.
    scored(docs, gains, n, seed).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    eligible = rows.where(F.col("n_words") >= least_words)
    n_rows = eligible.count()
    wanted = math.floor(round(share * n_rows, 6))
    if not wanted:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))

    order = [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("row")]
    low, high, above = bracket(eligible, n_rows, wanted, error)
    inside = numbered(eligible.where(F.col("score").between(low, high)).select("score", "doc_id", "row"), order)
    last = inside.where(F.col("rank") == wanted - above).first()
    after_id = (F.col("doc_id") > last["doc_id"]) if last["doc_id"] is not None else F.col("doc_id").isNotNull()
    same_id = F.col("doc_id").eqNullSafe(F.lit(last["doc_id"]))
    behind = (F.col("score") < last["score"]) | (
        (F.col("score") == last["score"]) & (F.coalesce(after_id, F.lit(False)) | (same_id & (F.col("row") > last["row"]))))
    drawn = (F.col("n_words") >= least_words) & ~behind
    ranked = numbered(rows.where(drawn), order)
    return ranked.select(*columns, "rank").union(rows.where(~drawn).select(*columns, F.lit(None).cast("long")))


def draw_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter that is drawn."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
