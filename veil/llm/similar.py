"""Documents that share most of their word n-grams: a Jaccard join by MinHash bands, verified on the full n-gram sets.

Each document is reduced to the set of its n-grams (five words by default). Documents with equal sets are copies and go on
as one. The band and row counts follow from the similarity and the recall asked for. Sets that agree in all rows of a
band meet in a bucket, where every pair is checked on the full sets. A large bucket is dealt out as pairs of blocks. No
pair leaves its task: what comes out is the number of links of each set and one edge per set towards its group, so the
rows grow with the documents and not with the pairs. The pair checks of one bucket are matrix products; their number
grows with the square of the different texts in it.

A text of fewer words than an n-gram counts as one n-gram; a text without words counts as one n-gram of its characters.
So null and empty texts are copies of each other, and of nothing else. Repeated rows are copies. Null ids are kept as
they are. Other columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import text_slices
from veil.llm.ngrams import extended, n_gram_hashes, remembered_hashes, word_hashes
from veil.operators.joins import bounded_broadcast
from veil.operators.linking import link_components
from veil.session import ensure_checkpoint_dir

N_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
BLOCK = 2048
COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """``(bands, rows)`` that find a pair of just this similarity with probability ``recall``.

    More rows per band mean fewer pairs to check in vain, so this takes as many as ``most_hashes`` allows. Where even bands
    of one row need more hashes than that, they get them.
    """
    for rows in range(most_hashes, 1, -1):
        miss = math.log1p(-similarity ** rows)
        bands = math.ceil(math.log(1 - recall) / miss) if miss else most_hashes
        if bands * rows <= most_hashes:
            return bands, rows
    return math.ceil(math.log(1 - recall) / math.log1p(-similarity)), 1


def n_gram_sets(texts: list[str], known, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, one at least."""
    sets = []
    for text, words in zip(texts, word_hashes(texts, known)):
        if not len(words):
            words = np.array([xxhash.xxh64_intdigest(text)], "<u8")
        sets.append(np.unique(n_gram_hashes(words, min(n, len(words)))))
    return sets


def band_values(grams: np.ndarray, factors: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band over the smallest hashes of an n-gram set."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(grams), 1024):
        np.minimum(lowest, (grams[begin:begin + 1024, None] * factors + offsets).min(axis=0), out=lowest)
    values = np.arange(bands, dtype=np.uint64)
    for row in lowest.reshape(bands, -1).T:
        values = extended(values, row)
    return values.view(np.int64)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, text_hash, set_id, bands)``: the identity of each row's n-gram set and its band values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered_hashes()
        random = np.random.default_rng(5)
        factors = random.integers(0, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        offsets = random.integers(0, 2 ** 63, bands * rows, np.uint64)
        for batch in batches:
            sets = [grams for part in text_slices(batch.column("text").to_pylist()) for grams in n_gram_sets(part, known, n)]
            names = [hashlib.blake2b(grams.tobytes(), digest_size=16).hexdigest() for grams in sets]
            values = [band_values(grams, factors, offsets, bands) for grams in sets]
            listed = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(np.concatenate([[], *values]).astype(np.int64)
                                                                               if not values else np.concatenate(values)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(names, pa.string()), listed],
                ["doc_id", "text_hash", "set_id", "bands"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(sign, "doc_id long, text_hash long, set_id string, bands array<long>")


def shared_counts(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """How many n-grams each set in ``left`` has in common with each in ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(grams) for grams in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one set has is in no intersection (but for that of a set with itself, which nobody asks for).
    common = times > 1
    number = np.cumsum(common) - 1
    owner, column = owner[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(range(*left.indices(len(sets)))), len(range(*right.indices(len(sets))))), np.float32)
    for begin in range(0, int(common.sum()), COLUMNS):
        first, last = np.searchsorted(column, [begin, begin + COLUMNS])
        holds = np.zeros((len(sets), min(COLUMNS, int(common.sum()) - begin)), np.float32)
        holds[owner[first:last], column[first:last] - begin] = 1
        total += holds[left] @ holds[right].T
    return total


def group_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` members the first one that it is connected to."""
    root = np.arange(count)
    while True:
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], count).min(axis=1))
        root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], count).min(axis=0))
        if np.array_equal(root, before):
            return root


def links_in_cell(rows: dict[str, list], band: int, halves: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """``(links, root)`` of the members of one bucket, or of two of its blocks against each other.

    A pair that meets in several buckets counts in that of its first common band.
    """
    sets = [np.frombuffer(grams, "<u8") for grams in rows["grams"]]
    count = len(sets)
    middle = int(np.sum(rows["first"])) if halves else count
    left = slice(0, middle)
    right = slice(middle, count) if halves else left
    sizes = np.array([len(grams) for grams in sets])
    shared = shared_counts(sets, left, right)
    linked = shared / (sizes[left, None] + sizes[None, right] - shared) >= similarity
    if not halves:
        np.fill_diagonal(linked, False)
    root = group_roots(linked, np.arange(count)[left], np.arange(count)[right], count) if linked.size else np.arange(count)
    values = np.array(rows["bands"])
    counted = linked.copy()
    for earlier in range(band):
        counted &= values[left, earlier, None] != values[None, right, earlier]
    copies = np.array(rows["copies"], float)
    links = np.zeros(count)
    links[left] += counted @ copies[right]
    if halves:
        links[right] += copies[left] @ counted
    return links.astype(np.int64), root


def verified_links(members: DataFrame, similarity: float) -> DataFrame:
    """``(set_id, links, root)`` from rows sorted by ``(bucket, low, high)``, the cells of ``links_in_cell``."""
    names = ["set_id", "copies", "bands", "grams", "first"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, {name: [] for name in names}

        def result() -> pa.RecordBatch:
            order = np.argsort(~np.array(rows["first"]), kind="stable")
            ordered = {name: [values[i] for i in order] for name, values in rows.items()}
            links, root = links_in_cell(ordered, key[3], key[1] != key[2], similarity)
            ids = ordered["set_id"]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(links), pa.array([ids[i] for i in root], pa.string())],
                ["set_id", "links", "root"])

        for batch in batches:
            cells = list(zip(*(batch.column(name).to_pylist() for name in ("bucket", "low", "high", "band"))))
            columns = {name: batch.column(name).to_pylist() for name in names}
            begin = 0
            while begin < len(cells):
                end = begin + 1
                while end < len(cells) and cells[end] == cells[begin]:
                    end += 1
                if key != cells[begin]:
                    if key is not None:
                        yield result()
                    key, rows = cells[begin], {name: [] for name in names}
                for name in names:
                    rows[name] += columns[name][begin:end]
                begin = end
        if key is not None:
            yield result()

    return members.mapInArrow(check, "set_id string, links long, root string")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, n: int = N_WORDS, recall: float = RECALL,
                      block: int = BLOCK) -> DataFrame:
    """``(doc_id, text_hash, class_id, class_hash, n_links)`` for every row of ``docs (doc_id, text)``.

    ``class_id`` is the smallest id that links lead to and ``class_hash`` the hash of its text; ``n_links`` counts the
    other rows whose n-grams are at least this similar.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    signed = signatures(docs, n, bands, rows).checkpoint()
    sets = signed.groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("low"), F.first("bands").alias("bands"))

    # Buckets of two sets or more. Those with the same members in several bands are checked once, in the first of them.
    members = sets.select("set_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y"))
    buckets = buckets.where("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct("band", "bucket")).alias("at"))
    places = members.join(buckets.select("at.*", "size"), ["band", "bucket"]).checkpoint()

    # The full n-gram sets of those that have met another one.
    met = sets.join(places.select("set_id").distinct(), "set_id").select(
        "set_id", "copies", "bands", F.col("low.doc_id").alias("low_id"), F.col("low.text_hash").alias("low_hash"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = met.join(texts, F.col("low_id").eqNullSafe(F.col("doc_id")) & (F.col("low_hash") == F.xxhash64("text")))
    texts = texts.select("set_id", "copies", "bands", "text").dropDuplicates(["set_id"])

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered_hashes()
        for batch in batches:
            grams = [g.tobytes() for part in text_slices(batch.column("text").to_pylist()) for g in n_gram_sets(part, known, n)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("set_id", "copies", "bands")), pa.array(grams, pa.binary())],
                ["set_id", "copies", "bands", "grams"])

    grams = texts.mapInArrow(with_grams, "set_id string, copies long, bands array<long>, grams binary")

    # Every two blocks of a bucket meet in one cell.
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("set_id", F.lit(2)), blocks)
    cells = places.select("set_id", "band", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cells = cells.select("set_id", "band", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         (F.col("own") <= F.col("other")).alias("first"))
    order = ["bucket", "low", "high", "band"]
    found = verified_links(cells.join(grams, "set_id").repartition(*order).sortWithinPartitions(*order), similarity)
    found = found.where("links > 0 OR root != set_id").checkpoint()

    groups = link_components(found, "set_id", "root").withColumnRenamed("node", "set_id")
    counts = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = sets.join(groups, "set_id").join(counts, "set_id", "left")
    lowest = linked.groupBy("component").agg(F.min("low").alias("class"))
    linked = linked.join(lowest, "component").select("set_id", "links", "class")
    classes = sets.select("set_id", "copies", "low").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("class", "low").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_hash", "set_id").join(classes, "set_id").select(
        "doc_id", "text_hash", F.col("class.doc_id").alias("class_id"), F.col("class.text_hash").alias("class_hash"), "n_links")


def keep_one_of_similar(docs: DataFrame, similarity: float = SIMILARITY, n: int = N_WORDS) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest id. Columns are unchanged.

    The texts stay where they are as long as the list of removed rows is short enough to be sent to all tasks.
    """
    found = similar_documents(docs, similarity, n).groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("rows"), F.first(F.expr("doc_id <=> class_id AND text_hash = class_hash")).alias("kept")).checkpoint()
    mark = "_row"
    while mark in docs.columns:
        mark += "_"
    marked = docs.withColumn(mark, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")))

    def listed(condition: str) -> DataFrame:
        return bounded_broadcast(found.where(condition).select(F.struct("doc_id", "text_hash").alias("_listed")))

    single = marked.join(listed("NOT kept OR rows > 1"), F.col(mark) == F.col("_listed"), "left_anti")
    # Of rows that are repeated as a whole, one stays.
    repeated = marked.join(listed("kept AND rows > 1"), F.col(mark) == F.col("_listed"), "left_semi").dropDuplicates([mark])
    return single.union(repeated).drop(mark)


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and its number of links to documents at least 80 % alike."""
    found = similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "class_id", "n_links")
