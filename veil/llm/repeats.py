"""Remove every long byte string that occurs more than once, found by sorting suffixes.

A string of ``length`` bytes (400 by default) is repeated if it also starts anywhere else, in another document or in the
same one. Every byte that a repeated string covers is removed.

Suffixes are sorted only where a repeat is possible. Each window of ``length`` bytes chooses the ``CORE`` bytes in it with the
smallest hash, so equal windows choose equal cores at the same place. A core that occurs once rules its windows out. Where
all occurrences of a core have the same surroundings, all its windows repeat. The other occurrences are ordered by the
text behind the core and by the text before it: multikey quicksort to a shallow depth, then blind tries for those that still
agree. Neighbours in the two orders give the common lengths on both sides, and so the repeated bytes. A core with very
many different surroundings is split: its windows are halved by their place around the core, and each half has a longer
core of its own, until the groups are small.

Null texts count as empty. Texts shorter than ``length`` keep all their bytes. Repeated rows are copies of each other, and
null ids are kept. Other columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.session import shared_dir

LENGTH = 400
CORE = 100
GROUP = 16_384  # different surroundings of one core that a task puts in order at once
SHALLOW = 16
UNIT = 4
WINDOWS = 1 << 18  # windows looked at together
PLACE = np.uint64(2 ** 24 - 1)


@lru_cache(maxsize=1)
def hash_factors(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, the powers of an odd factor, and those of its inverse (modulo 2^64)."""
    factor = 0x9E3779B97F4A7C15
    powers = np.full((2, size + 1), [[factor], [pow(factor, -1, 2 ** 64)]], np.uint64)
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    return np.random.default_rng(11).integers(0, 2 ** 64, 256, np.uint64), *powers


def chosen_cores(data: bytes, length: int, core: int) -> list[int]:
    """Where the cores lie that the windows of ``data`` choose, in order. Of equal hashes the first one counts."""
    values, powers, inverse = hash_factors(WINDOWS + length)
    width = length - core + 1
    found: list[int] = []
    for begin in range(0, len(data) - length + 1, WINDOWS):
        part = np.frombuffer(data, np.uint8, min(WINDOWS + length - 1, len(data) - begin), begin)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[part] * powers[:len(part)])])
        hashes = (sums[core:] - sums[:-core]) * inverse[:len(part) - core + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        marked = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        # The minimum of every window from running minima within blocks, forwards and backwards.
        blocks = np.full(-(-len(marked) // width) * width, np.iinfo(np.uint64).max)
        blocks[:len(marked)] = marked
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        places = (np.minimum(behind[:len(marked) - width + 1], ahead[width - 1:len(marked)]) & PLACE).astype(np.int64)
        new = (places[np.concatenate([[True], places[1:] != places[:-1]])] + begin).tolist()
        found += new[1:] if found and found[-1] == new[0] else new
    return found


def document_cores(docs: DataFrame, length: int, core: int) -> DataFrame:
    """``(doc_id, text_hash, n_bytes, sha256, cores)``; a core has its place, its hash and that of it with its surroundings."""
    margin = length - core

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data in batch.column("data").to_pylist():
                view = memoryview(data)
                rows.append((len(data), hashlib.sha256(data).hexdigest(), [
                    (at, xxhash.xxh3_64_intdigest(view[at:at + core]) - 2 ** 63,
                     xxhash.xxh3_64_intdigest(view[max(0, at - margin):at + length], min(at, margin)) - 2 ** 63)
                    for at in chosen_cores(data, length, core)]))
            sizes, digests, cores = zip(*rows) if rows else ((), (), ())
            places, names, wholes = np.array(list(chain(*cores)), np.int64).reshape(-1, 3).T
            items = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(names), pa.array(wholes)],
                                               ["at", "core", "whole"])
            listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, cores)]), pa.int32()), items)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                 listed], ["doc_id", "text_hash", "n_bytes", "sha256", "cores"])

    return docs.select("doc_id", "text_hash", "data").mapInArrow(
        read, "doc_id long, text_hash long, n_bytes long, sha256 string, cores array<struct<at:int,core:long,whole:long>>")


def common_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their beginnings."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def blind_trie_order(suffixes: list[bytes], members: list[int]) -> list[int]:
    """``members`` in the order of their suffixes, by a trie that stores only the places where suffixes part.

    A new suffix first follows the branches that fit without looking at the text between them, is then compared with the
    suffix it arrives at, and is put in where the two part.
    """
    root: list = [members[0]]  # a leaf: equal suffixes; an inner node: (depth, branches)
    for new in members[1:]:
        suffix, node = suffixes[new], root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(suffix[depth:depth + 1]) or next(iter(branches.values()))
        other = suffixes[node[0]]
        if suffix == other:
            node.append(new)
            continue
        common, above, node = common_length(suffix, other), None, root
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][suffix[node[0]:node[0] + 1]]
        if isinstance(node, tuple) and node[0] == common:
            node[1][suffix[common:common + 1]] = [new]
            continue
        parted = (common, {suffix[common:common + 1]: [new], other[common:common + 1]: node})
        if above is None:
            root = parted
        else:
            above[1][suffix[above[0]:above[0] + 1]] = parted
    ordered, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, tuple):
            open_nodes += [node[1][key] for key in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return ordered


def suffix_order(suffixes: list[bytes]) -> list[int]:
    """The indexes of ``suffixes`` in their order: multikey quicksort to ``SHALLOW`` bytes, blind tries from there."""
    ordered, waiting = [], [(list(range(len(suffixes))), 0)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) < 2:
            ordered += members
        elif depth >= SHALLOW:
            ordered += blind_trie_order(suffixes, members)
        else:
            keys = [suffixes[i][depth:depth + UNIT] for i in members]
            pivot = keys[len(keys) // 2]
            waiting.append(([i for i, key in zip(members, keys) if key > pivot], depth))
            waiting.append(([i for i, key in zip(members, keys) if key == pivot], depth + UNIT if len(pivot) == UNIT else SHALLOW))
            waiting.append(([i for i, key in zip(members, keys) if key < pivot], depth))
    return ordered


def repeated_around(before: list[bytes], behind: list[bytes], times: list[int], width: int) -> list[tuple[int, int]]:
    """How many bytes before and behind their common core the repeated strings of each member reach; -1 for none.

    ``width`` is how many bytes a window has outside the core. ``before`` runs backwards. A member found several times
    is repeated as a whole.

    Members are joined into clusters, those that agree furthest behind the core first. When two clusters meet, only
    neighbours in the order of the text before the core need a look: anyone further away agrees less on both sides. So the
    work grows with the members and the logarithm of their number, not with the pairs.
    """
    reach = [(len(a), len(b)) if n > 1 else (-1, -1) for a, b, n in zip(before, behind, times)]
    order, by_left = suffix_order(behind), suffix_order(before)
    rank = [0] * len(order)
    for place, member in enumerate(by_left):
        rank[member] = place
    cluster = {member: [rank[member]] for member in order}  # the places of the members in ``by_left``, in order
    meetings = [(common_length(behind[a], behind[b]), a, b) for a, b in zip(order, order[1:])]
    for right, a, b in sorted(meetings, key=lambda m: -m[0]):
        small, large = sorted((cluster[a], cluster[b]), key=len)
        for place in small:
            at, member = bisect(large, place), by_left[place]
            for neighbour in large[max(at - 1, 0):at + 1]:
                other = by_left[neighbour]
                left = common_length(before[member], before[other])
                if left + right >= width:
                    for i in (member, other):
                        reach[i] = max(reach[i][0], left), max(reach[i][1], right)
        for place in small:
            insort(large, place)
            cluster[by_left[place]] = large
    return reach


def repeats_in_groups(members: DataFrame) -> DataFrame:
    """``(group_id, context, left, right)`` of ``repeated_around`` for rows sorted by ``group_id``."""
    names = ["group_id", "width", "context", "times", "before", "behind"]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names)))
        out: list[tuple] = []

        def found() -> pa.RecordBatch:
            columns = np.array(out, np.int64).reshape(-1, 4).T
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group_id", "context", "left", "right"])

        for (group, width), group_rows in groupby(rows, key=lambda row: row[:2]):
            _, _, contexts, times, before, behind = zip(*group_rows)
            reach = repeated_around([part[::-1] for part in before], list(behind), list(times), width)
            out += [(group, context, left, right) for context, (left, right) in zip(contexts, reach) if left >= 0]
            if len(out) > 10_000:
                yield found()
        yield found()

    return members.select(names).mapInArrow(sort, "group_id long, context long, left long, right long")


def halves(rows: DataFrame) -> DataFrame:
    """The windows around each core in two halves: those that reach further behind it, and those that reach further before.

    All windows of a half share a longer core, which takes in bytes from behind or from before the old one.
    """
    half = F.floor(F.col("width") / 2).cast("int")
    rest = (F.col("width") - half).cast("int")

    def last(part: Column, size: Column) -> Column:
        return part.substr(F.greatest(F.length(part) - size, F.lit(0)) + 1, size)

    before, behind = F.col("before"), F.col("behind")
    upper = (F.length(before) - half - 1).cast("int")
    sides = F.array(
        F.struct(F.xxhash64("group_id", F.lit(0), behind.substr(F.lit(1), rest)).alias("group_id"), half.alias("width"),
                 last(before, half).alias("before"), behind.substr(rest + 1, half).alias("behind"),
                 F.col("core_before").alias("core_before"), (F.col("core_behind") + rest).alias("core_behind"),
                 (F.length(behind) >= rest).alias("exists")),
        F.struct(F.xxhash64("group_id", F.lit(1), last(before, half + 1)).alias("group_id"), (rest - 1).alias("width"),
                 last(before.substr(F.lit(1), F.greatest(upper, F.lit(0))), rest - 1).alias("before"),
                 behind.substr(F.lit(1), rest - 1).alias("behind"),
                 (F.col("core_before") + half + 1).alias("core_before"), F.col("core_behind").alias("core_behind"),
                 (upper >= 0).alias("exists")))
    split = rows.select("core", "whole", "times", F.explode(sides).alias("side")).select("core", "whole", "times", "side.*")
    split = split.where(F.col("exists") & (F.length("before") + F.length("behind") >= F.col("width"))).drop("exists")
    return split.withColumn("context", F.xxhash64(F.length("before"), "before", "behind"))


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a table in the shared folder. Joins with it can deal out a very frequent key anew."""
    path = shared_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeats_around_cores(rows: DataFrame, group: int) -> DataFrame:
    """``(core, whole, before, behind)``: how far repeated strings reach from the beginning of a core, to both sides.

    ``rows`` has one row per core and surroundings, with the number of ``times`` they occur and the bytes on both sides.
    """
    found = []
    own = ["core", "whole", "width", "before", "behind", "core_before", "core_behind"]
    while True:
        rows = written(rows, "repeats-around")
        # Equal surroundings go on as one.
        members = rows.groupBy("group_id", "context").agg(
            F.sum("times").alias("times"), F.first(F.struct(*own)).alias("own")).select("group_id", "context", "times", "own.*"
                                                                                        ) if found else rows
        sizes = members.groupBy("group_id").agg(F.count("*").alias("members"))
        large = written(sizes.where(F.col("members") > group).select("group_id"), "large-groups")
        small = members.join(large, "group_id", "left_anti")
        split = members.join(large, "group_id")
        reached = repeats_in_groups(small.repartition("group_id").sortWithinPartitions("group_id", "width")).union(
            split.where("times > 1").select("group_id", "context", F.length("before").cast("long"), F.length("behind").cast("long")))
        found.append(rows.select("core", "whole", "group_id", "context", "core_before", "core_behind").join(
            reached, ["group_id", "context"]).select(
            "core", "whole", (F.col("core_before") + F.col("left")).alias("before"),
            (F.col("core_behind") + F.col("right")).alias("behind")))
        if large.isEmpty():
            break
        rows = halves(split)
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return written(every.groupBy("core", "whole").agg(F.max("before").alias("before"), F.max("behind").alias("behind")), "reach")


def without_spans(data: Column | str, spans: Column | str) -> Column:
    """``struct<kept binary, n_spans long>``: ``data`` without the bytes in ``spans``, and how many runs they form."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            kept, runs = [], []
            for text, spans in zip(texts.to_pylist(), found.to_pylist()):
                parts, end = [], -1
                for span in sorted(spans, key=lambda s: s["begin"]):
                    if span["begin"] > end:
                        parts.append(text[max(end, 0):span["begin"]])
                    end = max(end, span["end"])
                kept.append(b"".join([*parts, text[max(end, 0):]]))
                runs.append(len(parts))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])

    return F.arrow_udf(cut, "kept binary, n_spans long").asNondeterministic()(data, spans)


def remove_repeats(docs: DataFrame, length: int = LENGTH, core: int = CORE, group: int = GROUP) -> DataFrame:
    """``(doc_id, n_bytes, sha256, kept, n_spans)`` for every row of ``docs (doc_id, text)``.

    ``kept`` holds the bytes that remain and is null where nothing is removed; ``sha256`` is that of the whole text.
    """
    margin = length - core
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), data.alias("data"))
    summary = written(document_cores(docs, length, core), "document-cores")

    # Cores that occur more than once, and whether their surroundings differ.
    key = ["doc_id", "text_hash"]
    cores = summary.select(*key, F.inline("cores"))
    repeated = cores.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("varied"))
    found = cores.join(written(repeated.where("n > 1").drop("n"), "repeated-cores"), "core")
    found = found.groupBy(*key).agg(F.collect_set(F.struct("at", "core", "whole", "varied")).alias("found"))
    same_row = [F.col(f"d.{name}").eqNullSafe(F.col(f"f.{name}")) for name in key]
    copies = written(docs.alias("d").join(found.alias("f"), same_row).select("d.*", "found"), "documents-with-repeats")

    at = F.col("place.at")
    varied = copies.select("data", F.explode("found").alias("place")).where("place.varied").select(
        "place.core", "place.whole",
        F.col("data").substr(F.greatest(at - margin, F.lit(0)) + 1, F.least(at, F.lit(margin))).alias("before"),
        F.col("data").substr(at + core + 1, F.lit(margin)).alias("behind"))
    varied = varied.groupBy("core", "whole").agg(
        F.count("*").alias("times"), F.first("before").alias("before"), F.first("behind").alias("behind"))
    reach = repeats_around_cores(varied.select(
        "*", F.col("core").alias("group_id"), F.col("whole").alias("context"), F.lit(margin).alias("width"),
        F.lit(0).alias("core_before"), F.lit(core).alias("core_behind")), group)

    places = copies.select(*key, F.length("data").alias("size"), F.inline("found"))
    all_around = places.where("NOT varied").select(
        *key, F.greatest(F.col("at") - margin, F.lit(0)).alias("begin"), F.least(F.col("at") + length, "size").alias("end"))
    partly = places.where("varied").join(reach, ["core", "whole"]).select(
        *key, (F.col("at") - F.col("before")).alias("begin"), (F.col("at") + F.col("behind")).alias("end"))
    spans = all_around.union(partly).groupBy(*key).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    same_row = [F.col(f"d.{name}").eqNullSafe(F.col(f"s.{name}")) for name in key]
    cut = copies.dropDuplicates(key).alias("d").join(spans.alias("s"), same_row).select(
        *(F.col(f"d.{name}").alias(f"cut_{name}") for name in key), without_spans("data", "spans").alias("cut"))
    same_row = [F.col(name).eqNullSafe(F.col(f"cut_{name}")) for name in key]
    return summary.join(cut, same_row, "left").select(
        "doc_id", "n_bytes", "sha256", "cut.kept", F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once: sizes, runs and digest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce(F.length("kept"), "n_bytes")).cast("long").alias("n_removed"), "n_spans",
        F.coalesce(F.sha2("kept", 256), "sha256").alias("kept_sha256"))
