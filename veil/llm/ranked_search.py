"""The best documents for each query text by a whole-number BM25, with the Best Position Algorithm.

A first pass counts the documents and words of the corpus, and the documents that hold each query term. In the second one
every task turns its documents into blocks of impact lists: for each query term the documents that hold it, highest impact
first. A query reads its lists from the top, all to the same depth. Each document that turns up is looked up in the
query's other lists, which marks its places there as seen. The best position of a list is the end of the seen places that
follow one another from its top; no unseen document can have more impact than is found there. The search stops when these
impacts add up to less than the last of the wanted scores, strictly, since ties are decided by the smaller id. Every task
returns its best documents for each query, and the best of these are the result.

Null texts and texts without words match nothing. Repeated documents are ranked one after the other; null ids come first
among equal scores. Query rows with the same id, null included, make up one query of all their words. Without documents or
queries the result is empty. Queries are sent to the tasks in blocks of about ``QUERY_BYTES`` of text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.llm.ngrams import plain_words

BEST = 50
BLOCK_WORDS = 2_000_000
QUERY_BYTES = 1 << 26
FOUND = "query int, doc_id long, score long"


def term_counts(docs: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """The number of documents with words, the number of words, and how many documents hold each ``wanted`` term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        n_docs = n_words = 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = plain_words(text)
                n_docs += bool(words)
                n_words += len(words)
                holding.update(wanted.intersection(words))
        terms = [None, *holding]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.binary()), "docs": pa.array([n_docs, *holding.values()], pa.int64()),
                                          "words": pa.array([n_words] + [0] * len(holding), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term binary, docs long, words long")
    rows = counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect()
    totals = next(((row["docs"], row["words"]) for row in rows if row["term"] is None), (0, 0))
    return *totals, {bytes(row["term"]): row["docs"] for row in rows if row["term"] is not None}


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, ``sizes`` of them each, one range after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ImpactLists:
    """The impact lists of one block of documents, and the places of every document in them."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.term, self.impact = doc[order], term[order], impact[order]
        self.begins = np.searchsorted(self.term, np.arange(n_terms + 1))
        self.by_doc = np.argsort(self.doc, kind="stable")
        self.doc_begins = np.searchsorted(self.doc[self.by_doc], np.arange(n_docs + 1))
        self.seen = np.zeros(len(doc), bool)
        self.scored = np.zeros(n_docs, bool)
        self.asked = np.zeros(n_terms, bool)

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """``(docs, scores)`` holding all documents that may be among the ``k`` best with a score of ``floor`` or more."""
        terms = terms[self.begins[terms + 1] > self.begins[terms]]
        begins, sizes = self.begins[terms], self.begins[terms + 1] - self.begins[terms]
        best = np.zeros(len(terms), np.int64)
        docs, scores, places = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        self.asked[terms] = True
        depth, step = 0, k
        while (best < sizes).any():
            # Sorted access: the next part of every list.
            read = self.doc[ranges(begins + np.minimum(depth, sizes), np.clip(sizes - depth, 0, step))]
            new = np.unique(read[~self.scored[read]])
            self.scored[new] = True
            # Direct access: the new documents in all lists of the query.
            held = self.doc_begins[new + 1] - self.doc_begins[new]
            place = self.by_doc[ranges(self.doc_begins[new], held)]
            owner = np.repeat(np.arange(len(new)), held)
            asked = self.asked[self.term[place]]
            place, owner = place[asked], owner[asked]
            self.seen[place] = True
            places.append(place)
            # Whole numbers far below 2^53: exact in double precision.
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, np.bincount(owner, self.impact[place], len(new)).astype(np.int64)])
            for i, (begin, size) in enumerate(zip(begins.tolist(), sizes.tolist())):
                rest = self.seen[begin + best[i]:begin + size]
                if len(rest):
                    gap = int(rest.argmin())
                    best[i] += len(rest) if rest[gap] else gap
            bound = self.impact[(begins + best - 1)[best < sizes]].sum()
            last = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            if bound < max(last, floor):
                break
            depth, step = depth + step, step * 2
        self.asked[terms] = False
        self.scored[docs] = False
        for place in places:
            self.seen[place] = False
        if len(scores) > k:
            wanted = scores >= np.partition(scores, -k)[-k]
            docs, scores = docs[wanted], scores[wanted]
        return docs[scores > 0], scores[scores > 0]


def best_in_tasks(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """``(query, doc_id, score)``: the ``k`` best documents of each task for each query, by its place in ``queries``."""
    n_docs, n_words, holding = term_counts(docs, frozenset(term for terms in queries for term in terms))
    numbers = {term: i for i, term in enumerate(holding)}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.values()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(
        (numbers, weights, [np.array(sorted(numbers[t] for t in terms if t in numbers), np.int64) for terms in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights, queries = shared.value
        best: list[list[tuple]] = [[] for _ in queries]  # (-score, null id first, id)
        ids: list[int | None] = []
        keys: list[np.ndarray] = []
        lengths: list[int] = []

        def finish_block() -> None:
            key, times = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
            doc, term = np.divmod(key, max(len(weights), 1))
            norm = np.array([100 - 50 + 50 * n * n_docs // n_words for n in lengths], np.int64)[doc]
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))
            lists = ImpactLists(doc, term, impact, len(ids), len(weights))
            for i, terms in enumerate(queries):
                found, scores = lists.best(terms, k, -best[i][-1][0] if len(best[i]) == k else 0)
                new = [(-score, ids[d] is not None, ids[d] or 0) for d, score in zip(found.tolist(), scores.tolist())]
                best[i] = sorted(best[i] + new)[:k]
            ids.clear(), keys.clear(), lengths.clear()

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = plain_words(text)
                if words:
                    known = [numbers[word] for word in words if word in numbers]
                    keys.append(np.array(known, np.int64) + len(ids) * len(weights))
                    ids.append(doc_id)
                    lengths.append(len(words))
                    waiting += len(words)
                if waiting >= BLOCK_WORDS:
                    finish_block()
                    waiting = 0
        finish_block()
        rows = [(i, doc_id if has_id else None, -score) for i, found in enumerate(best) for score, has_id, doc_id in found]
        query, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                         ["query", "doc_id", "score"])

    return docs.mapInArrow(search, FOUND)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs (doc_id, text)`` for each of ``queries (item_id, text)``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // query_bytes) or 1
    ranked = None
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).select("item_id", "text").collect()
        terms: dict = {}
        for row in rows:
            terms.setdefault(row["item_id"], set()).update(plain_words(row["text"]))
        found = best_in_tasks(docs, [sorted(words) for words in terms.values()], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = docs.sparkSession.createDataFrame(
            list(enumerate(terms)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        ranked = found if ranked is None else ranked.union(found)
    return ranked


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the text of each benchmark item."""
    return ranked_search(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
