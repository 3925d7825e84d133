"""Array expressions that locate regex matches by code-point offset, inside one row and without a shuffle.

Spark returns the matches of a pattern that covers the text (``regexp_extract_all``) from left to right, so offsets are a
prefix sum of their lengths. ``length`` and ``substring`` count code points, so the offsets are code points too.

The helpers add columns stage by stage. An array that a lambda reads element by element must be a column of its own
(or be passed in with ``zip_with``); an expression written inside a lambda is evaluated again for every element.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start_pos:int,end_pos:int,label:string,span_text:string>>"
REGION_TYPE = "array<struct<start_pos:int,end_pos:int>>"
PIECE_TYPE = "array<struct<start_pos:int,end_pos:int,piece:string>>"

_ids = itertools.count()


def powers_of_two() -> Column:
    """Shifts of the doubling scan: 1, 2, 4, ..., 2^30."""
    return F.array(*[F.lit(1 << k) for k in range(31)])


def _tmp(prefix: str) -> str:
    return f"__{prefix}_{next(_ids)}"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once per row however many elements' lambdas read it.

    The optimizer may move a column's expression into the lambdas that read the column. A lambda variable stays put.
    """
    return F.get(F.transform(F.array(value), use), 0)


def prefix_sum(values: Column) -> Column:
    """Inclusive running sum of an integer array column, in O(n log n) work per row.

    A doubling scan: pass ``s`` (1, 2, 4, ...) adds the element ``s`` places back. ``values`` should be a column
    reference. Growing an accumulator array element by element would copy it on every step and cost O(n^2).
    """
    n = F.size(values)
    steps = F.slice(powers_of_two(), 1, F.ceil(F.log2(F.greatest(n, F.lit(1)))).cast("int"))
    return F.aggregate(
        steps,
        values,
        lambda acc, s: F.transform(acc, lambda x, i: x + F.when(i >= s, F.get(acc, i - s)).otherwise(F.lit(0))),
    )


def with_pieces(df: DataFrame, text: Column, pattern: str, out: str, offset: Column | None = None) -> DataFrame:
    """Add ``out``: consecutive matches of a covering ``pattern`` with code-point offsets (plus ``offset``).

    Returns ``array<struct<start_pos, end_pos, piece>>``; empty matches (only possible at the end) are dropped.
    """
    p, e = _tmp("p"), _tmp("e")
    base = offset if offset is not None else F.lit(0)
    df = df.withColumn(p, F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x) > 0))
    df = df.withColumn(e, with_value(F.transform(F.col(p), lambda x: F.length(x)), prefix_sum))
    pieces = F.zip_with(
        F.col(p), F.col(e),
        lambda x, end: F.struct(
            (end - F.length(x) + base).cast("int").alias("start_pos"),
            (end + base).cast("int").alias("end_pos"),
            x.alias("piece"),
        ),
    )
    return df.withColumn(out, pieces).drop(p, e)


def literal_word_pattern(value: Column) -> Column:
    """A case-insensitive whole-word pattern for a literal per-row value; null for null or empty values."""
    quoted = F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    # The value is looked for first, since few places of a text hold it; then comes what stands before and after.
    pattern = F.concat(
        F.lit("(?iu)(?="), quoted, F.lit(")(?<![\\p{L}\\p{M}\\p{N}])"), quoted, F.lit("(?![\\p{L}\\p{M}\\p{N}])")
    )
    return F.when(value.isNull() | (F.length(value) == 0), F.lit(None).cast("string")).otherwise(pattern)


def merge_regions(spans: Column, merge_touching: bool = False) -> Column:
    """Union overlapping spans into regions ``array<struct<start_pos, end_pos>>`` sorted by start.

    Spans that overlap (share a code point) merge; spans that only touch stay separate regions unless
    ``merge_touching`` (used when only the set of covered code points matters).
    """
    bounds = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start_pos"].alias("start_pos"), s["end_pos"].alias("end_pos")))
    )
    empty = F.array().cast(REGION_TYPE)

    def step(acc: Column, s: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        grown = F.concat(
            F.slice(acc, 1, F.size(acc) - 1),
            F.array(F.struct(last["start_pos"].alias("start_pos"),
                             F.greatest(last["end_pos"], s["end_pos"]).alias("end_pos"))),
        )
        joins = (s["start_pos"] <= last["end_pos"]) if merge_touching else (s["start_pos"] < last["end_pos"])
        return F.when((F.size(acc) > 0) & joins, grown).otherwise(
            F.concat(acc, F.array(s))
        )

    return F.aggregate(F.filter(bounds, lambda s: s["end_pos"] > s["start_pos"]), empty, step)


def with_replaced(df: DataFrame, text: Column, regions_col: str, out: str, replacement: Callable[[Column], Column]) -> DataFrame:
    """Add ``out``: ``text`` with each region replaced by ``replacement(region)``, all other characters unchanged.

    Regions must be sorted and disjoint (see ``merge_regions``). Null text stays null.
    """
    regions = F.col(regions_col)
    prev_ends = F.slice(
        F.concat(F.array(F.lit(0)), F.transform(regions, lambda r: r["end_pos"])), 1, F.size(regions)
    )
    pieces = F.zip_with(
        regions, prev_ends,
        lambda r, prev: F.concat(text.substr(prev + 1, r["start_pos"] - prev), replacement(r)),
    )
    tail_from = F.coalesce(F.get(regions, F.size(regions) - 1)["end_pos"], F.lit(0)) + 1
    tail = text.substr(tail_from, F.greatest(F.length(text) - tail_from + 1, F.lit(0)))
    return df.withColumn(
        out, F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.array_join(pieces, ""), tail))
    )


def with_masked(df: DataFrame, text: Column, regions_col: str, out: str, char: str = "*",
                length: int | None = 4) -> DataFrame:
    """Add ``out``: ``text`` with each region replaced by a mask, all other characters unchanged.

    With ``length`` the mask is ``char`` repeated that many times; with ``length=None`` it is as long as the region.
    """

    def mask_for(r: Column) -> Column:
        if length is None:
            return F.repeat(F.lit(char), r["end_pos"] - r["start_pos"])
        return F.lit(char * length)

    return with_replaced(df, text, regions_col, out, mask_for)
