"""Byte-level BPE through a minimal acyclic transducer of frequent words, and the way back from ids to text.

Words (with the white space before them) are counted over the whole corpus. The most frequent ones are compiled into an
automaton whose states with equal endings are shared. Each transition carries a number; the numbers along a word's path
add up to its place in the sorted lexicon, where its token ids lie. The automaton is one array file that every worker
process maps into memory. A task walks all its new words through it at once, one byte position at a time. Words outside
the lexicon are merged by the tokenizer itself, so every result is exact whatever the lexicon holds.

Null texts encode to no ids, and no ids decode to an empty text. Repeated rows are encoded alike. An empty table gives
an empty lexicon.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import (Remembered, byte_characters, id_bytes, joined_values, load_tokenizer, piece_keys,
                               piece_text, text_slices, tokenizer_path)
from veil.session import shared_dir

LEXICON_SIZE = 65_536


def count_pieces(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(piece, n)``: how often each word, with the white space before it, occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pydict(
                {"piece": pa.array(map(piece_text, counts), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return found

        for batch in batches:
            for part in text_slices(batch.column(0).to_pylist()):
                for text in part:
                    counts.update(piece_keys(text))
                if len(counts) > 500_000:
                    yield rows()
        yield rows()

    return docs.select(text_col).mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The minimal automaton of ``entries`` (word -> token ids) as one array of integers.

    States are registered once per (final, outgoing transitions), children first, so equal endings share their states.
    """
    register: dict[tuple, int] = {}
    path: list[tuple[list, list]] = [([False], [])]  # the open states of the last word: final flag, transitions
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            (final,), edges = path.pop()
            state = register.setdefault((final, tuple(edges)), len(register))
            path[-1][1].append((last[len(path) - 1], state))

    ordered = sorted(entries)
    for word in ordered:
        shared = len(os.path.commonprefix([word, last]))
        close(shared)
        path.extend(([False], []) for _ in word[shared:])
        path[-1][0][0] = True
        last = word
    close(0)
    register[("root", *path[0][1])] = len(register)

    endings, keys, targets, skips, finals = [], [], [], [], []
    for state, (final, *edges) in enumerate(register):
        is_root = final == "root"
        final, edges = (path[0][0][0], edges) if is_root else (final, edges[0])
        before = int(final)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(before)
            before += endings[target]
        endings.append(before)
        finals.append(int(final))
    ids = [entries[word] for word in ordered]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [np.array(p, "<i8") for p in (keys, targets, skips, finals, starts, [i for word in ids for i in word])]
    return np.concatenate([np.array([len(p) for p in parts], "<i8"), *parts])


class Lexicon:
    """Look up many words in a compiled lexicon at once."""

    def __init__(self, packed: np.ndarray):
        ends = 6 + np.cumsum(packed[:6])
        parts = [packed[end - size:end] for end, size in zip(ends, packed[:6])]
        self.keys, self.targets, self.skips, self.finals, self.starts, self.ids = parts

    def places(self, found: list[bytes]) -> np.ndarray:
        """Each word's place in the sorted lexicon, -1 for words outside it."""
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        if not len(self.keys):
            return np.where((lengths == 0) & bool(self.finals[-1]), 0, -1)
        data = np.frombuffer(b"".join(found), np.uint8)
        first = np.cumsum(lengths) - lengths
        state = np.full(len(found), len(self.finals) - 1)
        place = np.zeros(len(found), np.int64)
        alive = np.arange(len(found))
        position = 0
        while len(alive := alive[lengths[alive] > position]):
            wanted = state[alive] * 256 + data[first[alive] + position]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[edge] == wanted
            state[alive[~known]] = -1
            alive, edge = alive[known], edge[known]
            state[alive] = self.targets[edge]
            place[alive] += self.skips[edge]
            position += 1
        return np.where((state >= 0) & (self.finals[state] == 1), place, -1)

    def ids_at(self, place: int) -> bytes:
        return self.ids[self.starts[place]:self.starts[place + 1]].astype("<u4").tobytes()


@lru_cache(maxsize=2)
def open_lexicon(name: str) -> Lexicon:
    """The lexicon file that Spark has sent to this executor, mapped into memory."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def frequent_pieces(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The most frequent words of ``docs``, at most ``size`` and about as many."""
    path = shared_dir(docs.sparkSession, "word-counts")
    count_pieces(docs, text_col).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    # Words per step of about one percent in their count: a few thousand numbers at any size.
    step = F.floor(F.log2("n") * 64)
    room, least = size, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return [row["piece"] for row in counts.where(step >= F.lit(least)).orderBy("piece").select("piece").collect()]


def build_lexicon(docs: DataFrame, path: str, text_col: str = "text", size: int = LEXICON_SIZE) -> str:
    """Compile the most frequent words of ``docs``, at most ``size``, and send the file to the executors; returns its name."""
    top = frequent_pieces(docs, text_col, size)
    encoded = load_tokenizer(path).encode_batch_fast(top, add_special_tokens=False)
    packed = compile_lexicon({piece.encode(): e.ids for piece, e in zip(top, encoded)})
    # Inside Spark's own folder for files, which goes when the session ends.
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(os.path.join(folder, name), packed)
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


def remembered_ids(path: str, lexicon: str) -> Remembered:
    """A memory of the token ids of pieces for one task: from the lexicon, or merged by the tokenizer."""
    tokenizer, words = load_tokenizer(path), open_lexicon(lexicon)

    def ids_of_new(keys: list) -> list[bytes]:
        pieces = list(map(piece_text, keys))
        places = words.places([piece.encode() for piece in pieces]).tolist()
        merged = iter(id_bytes(tokenizer, [piece for piece, place in zip(pieces, places) if place < 0]))
        return [next(merged) if place < 0 else words.ids_at(place) for place in places]

    return Remembered(ids_of_new)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Token ids, given as bytes for each text, as one array of lists."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(text: Column | str, path: str, lexicon: str) -> Column:
    """Token ids of a text column, equal to the tokenizer's without added special tokens."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = remembered_ids(path, lexicon)
        for texts in batches:
            yield id_lists([ids for part in text_slices(texts.to_pylist()) for ids in joined_values(part, known)])

    # Not repeated by the optimizer where several results use it.
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes each id stands for, and an empty entry behind the last for ids outside the vocabulary."""
    value = {character: b for b, character in enumerate(byte_characters())}
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values()) + 2)
    for token, index in vocabulary.items():
        table[index] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return pa.array(table, pa.binary())


def decoded_texts(rows: pa.ListArray, table: pa.Array) -> list[str]:
    """The text of each list of token ids; ``table`` is that of ``token_bytes``."""
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    flat = np.where((flat >= 0) & (flat < len(table) - 1), flat, len(table) - 1)
    taken = table.take(pa.array(flat))
    ends = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1, taken.offset * 4)
    data = memoryview(taken.buffers()[2] or b"")
    counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    cuts = ends[np.cumsum([0, *counts])].tolist()
    return [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def decode(ids: Column | str, path: str) -> Column:
    """The text of a column of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(decoded_texts(rows, token_bytes(path)), pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(text: Column | str, path: str, lexicon: str) -> Column:
    """``struct<n_tokens long, ids_sha256 string, decoded_sha256 string>``: digests of a text's ids and of what they decode to.

    One worker does both, a slice of texts at a time, so that neither ids nor decoded texts of a whole batch are held.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, table = remembered_ids(path, lexicon), token_bytes(path)
        for texts in batches:
            found: list[tuple] = []
            for part in text_slices(texts.to_pylist()):
                encoded = joined_values(part, known)
                for ids, decoded in zip(encoded, decoded_texts(id_lists(encoded), table)):
                    written = ",".join(map(str, np.frombuffer(ids, "<i4").tolist()))
                    found.append((len(ids) // 4, sha256(written.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
            columns = zip(*found) if found else ((), (), ())
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string").asNondeterministic()(text)


def encode_and_decode_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    path = path or tokenizer_path("byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", encode_and_decode("text", path, build_lexicon(documents, path)).alias("found"))
    return found.select("doc_id", "found.*")
