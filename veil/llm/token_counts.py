"""Token counts of whole documents, huge ones by overlapping chunks that are spliced where both encodings agree.

A document longer than a chunk is encoded piece by piece, so memory follows the chunk and not the document. Two
neighbouring chunks overlap. A position in the overlap where both encodings start a unit, and then hold the same
complete unit, is a boundary of the whole text's encoding as well: the left chunk reaches it with everything before it
in view, and the patterns never look back, so the right chunk goes on as the whole text would. Where the overlap holds
no such position (a run of letters without a break), it is doubled until it does or the text ends.

Null texts count as empty and have 0 tokens. Repeated rows are counted one by one; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Encoding, Tokenizer

from veil.llm.encoding import Remembered, load_tokenizer, piece_ids, text_slices, tokenizer_path, words

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def unit_starts(encoding: Encoding) -> dict[int, int]:
    """Character offset -> number of tokens before it, for each position where the pattern starts a unit."""
    starts, last = {}, object()
    for index, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            starts.setdefault(begin, index)
        last = word
    return starts


def common_boundary(left: dict[int, int], right: dict[int, int], shift: int) -> int | None:
    """The first offset of the right chunk where both chunks start a unit that is followed by a shared start.

    ``shift`` is the right chunk's offset in the left one. The right chunk's own first unit never counts, as it may
    be the rest of a longer one.
    """
    shared = [p for p in sorted(right) if p > 0 and p + shift in left]
    rights = sorted(right)
    following = dict(zip(rights, rights[1:]))
    lefts = sorted(left)
    left_following = dict(zip(lefts, lefts[1:]))
    for p in shared:
        if p in following and left_following.get(p + shift) == following[p] + shift:
            return p
    return None


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, never encoding much more than ``chunk`` characters at once."""
    total, begin, skipped = 0, 0, 0  # skipped: tokens of the current chunk that the one before has counted
    end = min(len(text), chunk + overlap)
    current = tokenizer.encode(text[:end], add_special_tokens=False)
    while end < len(text):
        width = overlap
        while True:
            after = end - width
            next_end = min(len(text), after + chunk + width)
            following = tokenizer.encode(text[after:next_end], add_special_tokens=False)
            left, right = unit_starts(current), unit_starts(following)
            cut = common_boundary(left, right, after - begin)
            if cut is not None and left[cut + after - begin] >= skipped:
                break
            # No agreement: let the left chunk see more of the text and overlap by all of that.
            width *= 2
            end = min(len(text), end + width)
            current = tokenizer.encode(text[begin:end], add_special_tokens=False)
            if end == len(text):
                return total + len(current) - skipped
        total += left[cut + after - begin] - skipped
        begin, end, current, skipped = after, next_end, following, right[cut]
    return total + len(current) - skipped


def token_count(text: Column | str, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """The number of tokens of a text column with the tokenizer at ``path``, without added special tokens."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(path)
        known = Remembered(lambda new: list(map(len, piece_ids(tokenizer, new))))
        for texts in batches:
            counts = []
            for part in text_slices(texts.tolist()):
                # A document of one chunk has nothing to splice; its words encode alone, each distinct one once.
                split = [words(text) if len(text) <= chunk else [] for text in part]
                known.learn(split)
                counts += [
                    sum(map(known.__getitem__, found)) if len(text) <= chunk
                    else count_spliced(tokenizer, text, chunk, overlap)
                    for text, found in zip(part, split)
                ]
            yield pd.Series(counts, dtype="int64")

    # Not repeated by the optimizer where both a filter and the result use it.
    return F.pandas_udf(count, LongType()).asNondeterministic()(text)


def count_document_tokens(spark: SparkSession, data_dir: str, path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", path or tokenizer_path("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
