"""Pack documents into training sequences of several permitted lengths, best fit first.

Documents longer than the longest sequence are cut into full sequences and a rest. All lengths are packed longest first.
Each goes into the open bin that it fills best. Where none has room, a new bin opens in the permitted length that costs
least per token, counting what the lengths still waiting could add to it. At the end every bin shrinks to the shortest
permitted length that holds its contents.

Packing runs in groups of about ``group_size`` documents dealt out evenly, so no task holds more than one group of
(document, length) pairs, whatever the table's size or any key's share of it.

Documents of length null or 0 get no sequence and no row. Repeated rows are packed one by one. Ties go to the bin opened first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import tokenizer_path
from veil.llm.token_counts import token_count

LENGTHS = (512, 1024, 2048, 4096)


def pack_lengths(sizes: list[int], lengths: tuple[int, ...] = LENGTHS,
                 costs: tuple[float, ...] | None = None) -> tuple[list[tuple[int, int]], list[int]]:
    """Place each size (1 to the longest length): its ``(bin, offset)``, and the final length of each bin.

    ``costs`` gives the cost of a sequence of each length, by default the length itself.
    """
    cost = dict(zip(lengths, costs or lengths))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    waiting = sorted(sizes)  # the last one is the next to be placed
    room: list[tuple[int, int]] = []  # (free tokens, -bin) of open bins, sorted
    filled: list[int] = []
    opened: list[int] = []
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for i in order:
        size = sizes[i]
        waiting.pop()
        at = bisect_left(room, (size, -len(opened)))
        if at < len(room):
            free, number = room[at][0], -room[at][1]
            # Of equally full bins the first one opened stands last.
            at = bisect_right(room, (free, 0)) - 1
            number = -room.pop(at)[1]
        else:
            def cost_per_token(length: int) -> float:
                gap = length - size
                fits = bisect_right(waiting, gap)
                return cost[length] / (size + (waiting[fits - 1] if fits else 0))

            free = min((length for length in lengths if length >= size), key=cost_per_token)
            number = len(opened)
            opened.append(free)
            filled.append(0)
        places[i] = (number, filled[number])
        filled[number] += size
        if free > size:
            insort(room, (free - size, -number))
    return places, [min(length for length in lengths if length >= used) for used in filled]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, costs: tuple[float, ...] | None = None,
                   group_size: int = 50_000) -> DataFrame:
    """``(doc_id, piece, n_tokens, sequence, offset, sequence_length)`` from ``docs (doc_id, n_tokens)``.

    ``piece`` numbers the parts of a document in order; ``sequence`` names a bin and is unique in the result.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    sized = docs.select("doc_id", "n_tokens").where("n_tokens > 0")
    rows = sized.withColumn("row", F.monotonically_increasing_id())
    groups = max(1, -(-docs.count() // group_size))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        pieces = [(doc_id, piece, min(longest, n - piece * longest))
                  for doc_id, n in zip(group["doc_id"].astype(object).where(group["doc_id"].notna(), None), group["n_tokens"])
                  for piece in range(-(-n // longest))]
        places, final = pack_lengths([size for *_, size in pieces], lengths, costs)
        return pd.DataFrame(
            [(doc_id, piece, size, f"{key[0]}-{number}", offset, final[number])
             for (doc_id, piece, size), (number, offset) in zip(pieces, places)],
            columns=["doc_id", "piece", "n_tokens", "sequence", "offset", "sequence_length"])

    return rows.groupBy((F.col("row") % groups).alias("group")).applyInPandas(
        pack, "doc_id long, piece int, n_tokens int, sequence string, offset int, sequence_length int")


def with_lengths(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)`` of ``docs``, with one more token for the end of each document that has any."""
    # Only texts beyond a million characters need chunks: below that, remembered words are cheaper.
    count = token_count("text", path or tokenizer_path("word_bpe_49k.json"), chunk=1 << 20)
    counted = docs.select("doc_id", count.alias("n"))
    return counted.select("doc_id", F.when(F.col("n") > 0, F.col("n") + 1).otherwise(0).alias("n_tokens"))


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 4096 tokens."""
    return pack_documents(with_lengths(spark.read.parquet(f"{data_dir}/documents.parquet")))
