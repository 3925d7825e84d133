"""How usual a document's wording is: stupid-backoff scores against the n-grams of all other documents.

A word scores count(n-gram) / count(its context) for the longest n-gram that another document has too. Each step to a
shorter one costs a factor of 0.4, and a word that no other document has counts as one occurrence after a further step. A
document's own n-grams never speak for it. Its score is the sum of the logarithms.

The tables are joined in packed form. Documents are dealt into blocks of about ``BLOCK_CHARS`` characters. A block sends
each of its distinct n-grams once, with its count, to the table partition that the n-gram's hash names. There the counts
of all blocks are added up and joined to what each block has sent, and the sums return to the block. So an n-gram that
every document holds costs one number per block, not one per document. Keys travel in ascending order as differences, and
all numbers compressed by byte position, since their high bytes are mostly zero. Keys are as long as the size of the
corpus asks: an n-gram is taken for any other with a chance of at most one in a million (``SPARE_BITS``).

Null, empty and wordless texts have 0 words and score 0. Repeated rows count as documents of their own. Null ids are kept.
Other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import text_slices
from veil.llm.ngrams import n_gram_hashes, remembered_hashes, word_hashes

ORDER = 3
BACKOFF = 0.4
BLOCK_CHARS = 4_000_000
BLOCKS_PER_BUCKET = 4
SPARE_BITS = 20


def key_bits(chars: int, order: int) -> int:
    """How many bits tell the n-grams of ``chars`` characters apart: a word takes two characters at least."""
    return min(64, max(48, math.ceil(math.log2(order * chars / 2 + 1)) + SPARE_BITS))


def packed(numbers: np.ndarray) -> bytes:
    """The numbers without loss: all their first bytes, then all second bytes and so on, compressed."""
    return zstandard.compress(numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The numbers that ``packed`` was given, of type ``kind``."""
    places = np.frombuffer(zstandard.decompress(data), "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


class Block:
    """The n-grams of a list of texts, as keys of ``bits`` bits: the one that ends with each word, for each order."""

    def __init__(self, texts: list[str | None], order: int, bits: int = 64):
        known = remembered_hashes()
        words = [found for part in text_slices(texts) for found in word_hashes(part, known)]
        self.sizes = np.array([len(found) for found in words], np.int64)
        self.document = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.document)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        flat = np.concatenate([np.empty(0, "<u8"), *words])
        # whole[n][i]: whether the n-gram that ends with word i lies within one document. The empty n-gram comes once per
        # word, so its count is the number of all words.
        self.whole = [self.place >= n - 1 for n in range(order + 1)]
        self.present = np.concatenate([np.zeros(len(flat), "<u8"), *(
            n_gram_hashes(flat, n)[self.whole[n][n - 1:]] >> np.uint64(64 - bits) for n in range(1, order + 1))])

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in ascending order, and how often each occurs."""
        return np.unique(self.present, return_counts=True)

    def scores(self, totals: np.ndarray) -> np.ndarray:
        """The sum of log scores of each document; ``totals``: the count of each distinct key in all blocks."""
        places = np.unique(self.present, return_inverse=True)[1]
        keys = np.split(places, np.cumsum([whole.sum() for whole in self.whole])[:-1])
        # The empty n-gram has the smallest key. No words, no keys.
        others = [totals[:1].sum() - self.sizes[self.document]]
        for key, whole in zip(keys[1:], self.whole[1:]):
            # What occurs once in all blocks occurs in no other document.
            again = totals[key] > 1
            key, where = key[again], np.flatnonzero(whole)[again]
            _, place, own = np.unique(self.document[where] * len(totals) + key, return_inverse=True, return_counts=True)
            left = np.zeros(len(whole))
            left[where] = totals[key] - own[place]
            others.append(left)
        highest = np.minimum(self.place + 1, len(self.whole) - 1)
        score = BACKOFF ** highest / np.maximum(others[0], 1)
        for n in range(1, len(self.whole)):
            context = others[0] if n == 1 else np.concatenate([[0.0], others[n - 1][:-1]])
            # No n-gram is more frequent than its context, unless its key is also that of another.
            seen = self.whole[n] & (others[n] > 0) & (others[n] <= context)
            score[seen] = BACKOFF ** (highest[seen] - n) * others[n][seen] / context[seen]
        return np.bincount(self.document, np.log(score), len(self.sizes)).astype(float)


def backoff_scores(docs: DataFrame, order: int = ORDER, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, n_words, log_score)`` for every row of ``docs (doc_id, text)``."""
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars) or 1
    buckets = math.ceil(blocks / BLOCKS_PER_BUCKET)
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    bits = key_bits(chars, order)
    edges = np.array([2 ** bits * bucket // buckets for bucket in range(1, buckets)], "<u8")

    def count(group: pa.Table) -> pa.Table:
        keys, counts = Block(group["text"].to_pylist(), order, bits).counted()
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        full = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
        return pa.table({
            "bucket": pa.array(full, pa.int64()), "block": pa.array([group["block"][0].as_py()] * len(full), pa.int64()),
            "keys": pa.array([packed(np.diff(keys[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
            "counts": pa.array([packed(counts[cuts[i]:cuts[i + 1]].astype("<u4")) for i in full], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(part.as_py(), "<u8"), dtype="<u8") for part in group["keys"]]
        counts = np.concatenate([unpacked(part.as_py(), "<u4") for part in group["counts"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts)[place].astype("<i8")
        parts = np.split(totals, np.cumsum([len(part) for part in keys])[:-1])
        return pa.table({"bucket": group["bucket"], "block": group["block"],
                         "totals": pa.array([packed(part) for part in parts], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts["text"].to_pylist(), order, bits)
        answers = answers.sort_by("bucket")
        totals = np.concatenate([np.empty(0, "<i8"), *(unpacked(part.as_py(), "<i8") for part in answers["totals"])])
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(block.sizes), "log_score": pa.array(block.scores(totals))})

    sent = placed.groupBy("block").applyInArrow(count, "bucket long, block long, keys binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(add, "bucket long, block long, totals binary")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, its log score, and the mean per word (0 without words)."""
    scored = backoff_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.withColumn("per_word", F.col("log_score") / F.greatest("n_words", F.lit(1)))
