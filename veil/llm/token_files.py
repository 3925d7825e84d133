"""Token-id files: every document compressed on its own with one shared zstandard dictionary.

A short document alone gives a compressor little to work with. A dictionary trained on the serialized ids of other short
documents makes up for that, and each document still opens without its neighbours.

Files lie in two Parquet folders, which any storage that Spark writes to can hold:

- ``dictionary``: ``(hash, content)``, one row; empty content where there was too little text to train on.
- ``blocks``: ``part, block, start`` (ids before the block within its part), ``first_id, last_id``, ``n_tokens``,
  ``dictionary`` (the hash a reader must match), ``width`` (bytes per id), and the offset index ``doc_ids, counts, ends``
  over ``payload``, the compressed documents one after another.

Parts hold ascending ranges of doc_id, each in order. Null ids come first; equal ids are ordered by their text's hash. Null texts count as
empty. Repeated rows are written one by one. An empty table gives no blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import (Remembered, id_bytes, joined_values, load_tokenizer, piece_text, text_slices,
                               tokenizer_path)
from veil.session import shared_dir

BLOCK_SCHEMA = ("part int, block int, start long, first_id long, last_id long, n_tokens long, dictionary string, "
                "width int, doc_ids array<long>, counts array<int>, ends array<int>, payload binary")
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 8192, 65_536


def id_type(path: str) -> np.dtype:
    """Two bytes per id where the vocabulary allows, else four."""
    return np.dtype("<u2" if load_tokenizer(path).get_vocab_size() <= 65_536 else "<u4")


def train_dictionary(docs: DataFrame, path: str, end_id: int) -> bytes:
    """A dictionary for short documents, from at most ``SAMPLE_DOCS`` of up to ``SAMPLE_CHARS`` characters."""
    # About four times as many are drawn as are kept, so that what reaches the driver does not grow with the table.
    share = max(1, docs.count() // (4 * SAMPLE_DOCS))
    drawn = docs.withColumn("order", F.xxhash64("doc_id", "text")).where(F.pmod("order", F.lit(share)) == 0)
    short = drawn.where(F.length("text").between(1, SAMPLE_CHARS))
    texts = [row["text"] for row in short.orderBy("order", "text").limit(SAMPLE_DOCS).collect()]
    dtype = id_type(path)
    end = np.array([end_id], dtype).tobytes()
    samples = [ids + end for ids in id_bytes(load_tokenizer(path), texts, dtype)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: documents are compressed without a dictionary
        return b""


def write_token_files(docs: DataFrame, out_path: str, path: str, end_id: int = 0, level: int = 3,
                      block_bytes: int = 4 << 20) -> None:
    """Encode ``docs (doc_id, text)`` with the tokenizer at ``path`` and write them in ascending doc_id order."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    content = train_dictionary(docs, path, end_id)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content)], "hash string, content binary").write.parquet(f"{out_path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dtype = load_tokenizer(path), id_type(path)
        end = np.array([end_id], dtype).tobytes()
        known = Remembered(lambda keys: id_bytes(tokenizer, list(map(piece_text, keys)), dtype))
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content))
        part, block, start = TaskContext.get().partitionId(), 0, 0
        rows: list[tuple] = []

        def block_row() -> pa.RecordBatch:
            nonlocal block, start
            doc_ids, counts, frames = map(list, zip(*rows))
            present = [i for i in doc_ids if i is not None]
            row = {"part": part, "block": block, "start": start, "first_id": min(present, default=None),
                   "last_id": max(present, default=None), "n_tokens": sum(counts), "dictionary": name,
                   "width": dtype.itemsize, "doc_ids": doc_ids, "counts": counts,
                   "ends": np.cumsum([len(f) for f in frames]).tolist(), "payload": b"".join(frames)}
            block, start = block + 1, start + row["n_tokens"]
            rows.clear()
            return pa.RecordBatch.from_pylist([row], block_arrow_schema())

        size = 0
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in text_slices(batch.column("text").to_pylist()):
                for ids in joined_values(texts, known):
                    frame = compressor.compress(ids + end)
                    rows.append((next(doc_ids), len(ids) // dtype.itemsize + 1, frame))
                    size += len(frame)
                    if size >= block_bytes:
                        yield block_row()
                        size = 0
        if rows:
            yield block_row()

    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    # The ids are compressed already.
    ranged.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{out_path}/blocks")


def block_arrow_schema() -> pa.Schema:
    """The Arrow form of ``BLOCK_SCHEMA``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in BLOCK_SCHEMA.split(", "))])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: each document's ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it. With ``doc_ids``, only blocks whose id range holds one of them
    are read, and only the asked documents are decompressed.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    name, content = dictionary["hash"], bytes(dictionary["content"])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else set(doc_ids)
    # One small row per written part.
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = dict(zip((row["part"] for row in sizes), np.cumsum([0, *(row["n"] for row in sizes)]).tolist()))
    if wanted is not None:
        hit = F.lit(False)
        for doc_id in sorted(wanted):
            hit |= F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.where(hit)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"block {row['part']}/{row['block']} needs dictionary {row['dictionary']}")
                start, begin, found = before[row["part"]] + row["start"], 0, []
                for doc_id, count, end in zip(row["doc_ids"], row["counts"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        ids = decompressor.decompress(row["payload"][begin:end])
                        found.append((doc_id, start, count, np.frombuffer(ids, f"<u{row['width']}").astype("<u4").tobytes()))
                    start, begin = start + count, end
                for i in range(0, len(found), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found[i:i + 1000]), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def write_and_read_documents(spark: SparkSession, data_dir: str, path: str | None = None,
                             out_path: str | None = None) -> DataFrame:
    """Write every document's ids to token files and return position, count and checksum of what the files hold."""
    out_path = out_path or shared_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), out_path,
                      path or tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, out_path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
