"""Find the names of a long list in texts, by joining word pairs instead of running one pattern per name.

Each list entry is known by its first two words. The texts' successive words are hashed in pairs, and the few pairs that
begin an entry are compared with the whole entry in the text's own row. So the work follows the length of the texts and
not that of the list.

A name is found as whole words, in any case, with any run of white space for a space. Every occurrence counts, overlapping
ones too. Punctuation at the edges of an entry is not part of it; entries without a word are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions.arrays import SPAN_TYPE, with_value
from veil.functions.patterns import WORD_CHAR, WS
from veil.operators.joins import bounded_broadcast

# Words and what lies between them, in turn.
PIECE = rf"{WORD_CHAR}+|[^\p{{L}}\p{{M}}\p{{N}}]+"


def _plain(piece: Column) -> Column:
    return F.lower(F.regexp_replace(piece, f"{WS}+", " "))


def list_entries(entries: DataFrame) -> DataFrame:
    """``(pair, name, n_pieces, label)`` from ``entries (entry, label)``: the plain form of each distinct entry."""
    edges = rf"^[^\p{{L}}\p{{M}}\p{{N}}]+|[^\p{{L}}\p{{M}}\p{{N}}]+$"
    pieces = F.transform(F.regexp_extract_all(F.regexp_replace("entry", edges, ""), F.lit(PIECE), F.lit(0)), _plain)
    known = entries.select("label", pieces.alias("pieces")).where(F.size("pieces") > 0)
    return known.select(
        F.xxhash64(F.get("pieces", 0), F.get("pieces", 2)).alias("pair"), F.array_join("pieces", "").alias("name"),
        F.size("pieces").alias("n_pieces"), "label").groupBy("pair", "name", "n_pieces").agg(F.min("label").alias("label"))


def with_listed_spans(df: DataFrame, key: list[str], text_col: str, entries: DataFrame, out: str = "listed") -> DataFrame:
    """Add ``out``: the spans of all ``entries (entry, label)`` in ``text_col``, whose rows are unique by ``key``."""
    names = list_entries(entries)
    plain = df.select(*key, F.transform(F.regexp_extract_all(text_col, F.lit(PIECE), F.lit(0)), _plain).alias("plain"))
    # An entry of one word is known by that word alone.
    words = plain.select(*key, F.posexplode(F.zip_with(
        "plain", F.slice("plain", 3, F.greatest(F.size("plain"), F.lit(1))),
        lambda a, b: F.array(F.xxhash64(a, b), F.xxhash64(a)))).alias("at", "pairs"))
    words = words.select(*key, "at", F.explode(F.array_distinct("pairs")).alias("pair"))
    begun = words.join(bounded_broadcast(names.select("pair").distinct()), "pair", "left_semi")
    found = begun.join(names, "pair").groupBy(*key).agg(F.collect_list(F.struct("at", "name", "n_pieces", "label")).alias("begun"))

    pieces = F.regexp_extract_all(text_col, F.lit(PIECE), F.lit(0))
    rows = df.join(found, key, "left").withColumn("__pieces", F.when(F.col("begun").isNotNull(), pieces))

    def spans_in(pieces: Column) -> Column:
        def part(b: Column) -> Column:
            return F.slice(pieces, b["at"] + 1, b["n_pieces"])

        def span(b: Column) -> Column:
            start, text = F.length(F.array_join(F.slice(pieces, 1, b["at"]), "")), F.array_join(part(b), "")
            return F.struct(start.alias("start_pos"), (start + F.length(text)).alias("end_pos"), b["label"].alias("label"),
                            text.alias("span_text"))

        return F.transform(F.filter("begun", lambda b: F.array_join(F.transform(part(b), _plain), "") == b["name"]), span)

    spans = with_value(F.col("__pieces"), spans_in)
    return rows.withColumn(out, F.coalesce(F.array_distinct(spans), F.array().cast(SPAN_TYPE))).drop("begun", "__pieces")


def person_entries(first: Column, last: Column) -> Column:
    """The two ways a person's name is written; null parts give no entry."""
    first, last = F.trim(first), F.trim(last)
    both = (F.length(first) > 0) & (F.length(last) > 0)
    return F.when(both, F.array(F.concat(first, F.lit(" "), last), F.concat(last, F.lit(", "), first)))


def all_known_names(patients: DataFrame, encounters: DataFrame, notes: DataFrame) -> DataFrame:
    """``(entry, label)`` for all patients, doctors, authors and facilities; names in other layouts are left out."""

    def parts(column: str, pattern: str, first: int, last: int) -> Column:
        return person_entries(F.regexp_extract(column, pattern, first), F.regexp_extract(column, pattern, last))

    people = [patients.select(person_entries(F.col("first_name"), F.col("last_name")).alias("names")),
              encounters.select(parts("attending", r"^\s*Dr\.\s+(\S+)\s+(\S+)\s*$", 1, 2).alias("names")),
              notes.select(parts("author", r"^\s*([^\s,]+),\s*(\S+)\s+MD\s*$", 2, 1).alias("names"))]
    listed = [table.distinct().select(F.explode("names").alias("entry"), F.lit("NAME").alias("label")) for table in people]
    places = encounters.select(F.col("facility").alias("entry"), F.lit("LOCATION").alias("label")).where("entry IS NOT NULL")
    return listed[0].union(listed[1]).union(listed[2]).union(places.distinct())
