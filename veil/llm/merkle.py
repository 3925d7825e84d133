"""Document fingerprints as Merkle trees over sections, paragraphs and sentences, in DataFrame functions alone.

Blank lines separate sections, line feeds separate paragraphs, and sentences are the leaves. Each node's digest covers
the digests below it, so equal roots mean equal texts, and where roots differ, only the branches that differ need to be
looked at. Two documents are as alike as the leaves they share.

A tree is a nested array of leaf hashes (sections > paragraphs > sentences). A fingerprint is text: the root digest, a
space, and the leaves in hexadecimal, with ``.`` between sentences, ``,`` between paragraphs and ``;`` between sections.
Null counts as empty, and the empty text has one empty leaf.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 100_000


def merkle_tree(text: Column | str) -> Column:
    """The tree of a text column: ``array<array<array<bigint>>>``."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def paragraph(lines: Column) -> Column:
        return F.transform(F.split(lines, r"(?<=[.!?]) "), lambda sentence: F.xxhash64(sentence))

    def section(lines: Column) -> Column:
        return F.transform(F.split(lines, "\n"), paragraph)

    return F.transform(F.split(text, "\n\n"), section)


def paragraph_digest(leaves: Column) -> Column:
    return F.sha2(F.array_join(F.transform(leaves, F.hex), "."), 256)


def section_digest(paragraphs: Column) -> Column:
    return F.sha2(F.array_join(F.transform(paragraphs, paragraph_digest), ","), 256)


def root_digest(tree: Column | str) -> Column:
    """The digest that is equal exactly where texts are."""
    return F.sha2(F.array_join(F.transform(tree, section_digest), ";"), 256)


def fingerprint(tree: Column | str) -> Column:
    """Root digest and leaves as text."""
    def joined(paragraphs: Column) -> Column:
        return F.array_join(F.transform(paragraphs, lambda leaves: F.array_join(F.transform(leaves, F.hex), ".")), ",")

    return F.concat_ws(" ", root_digest(tree), F.array_join(F.transform(tree, joined), ";"))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Shared leaves among all leaves of two trees, 0 to 1."""
    a, b = F.flatten(F.flatten(left)), F.flatten(F.flatten(right))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def changed_paragraphs(left: Column | str, right: Column | str) -> Column:
    """``array<struct<section, paragraph>>``: the paragraphs of ``left`` (from 0) that ``right`` does not have.

    Sections that ``right`` has as a whole are not opened.
    """
    known_sections = F.transform(right, section_digest)
    known = F.transform(F.flatten(right), paragraph_digest)

    def opened(paragraphs: Column, number: Column) -> Column:
        found = F.filter(
            F.transform(paragraphs, lambda leaves, i: F.when(
                ~F.array_contains(known, paragraph_digest(leaves)),
                F.struct(number.alias("section"), i.alias("paragraph")))),
            lambda place: place.isNotNull())
        return F.when(F.array_contains(known_sections, section_digest(paragraphs)), F.slice(found, 1, 0)).otherwise(found)

    return F.flatten(F.transform(left, opened))


def in_buckets(docs: DataFrame, rows_per_bucket: int) -> DataFrame:
    """``docs`` with ``_bucket``: a number that never falls with doc_id, for about ``rows_per_bucket`` rows each.

    The edges are approximate quantiles, so ids may be spread in any way. Null ids are in the first bucket, equal ids in one.
    """
    buckets = min(MAX_BUCKETS, -(-docs.count() // rows_per_bucket) or 1)
    shares = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(docs.approxQuantile("doc_id", shares, 0.25 / buckets))) if shares else []
    if not edges:
        return docs.withColumn("_bucket", F.lit(0).cast("long"))
    split = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_place", outputCol="_bucket")
    placed = docs.withColumn("_place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)))
    return split.transform(placed).withColumn("_bucket", F.col("_bucket").cast("long")).drop("_place")


def with_next(docs: DataFrame, columns: list[str], rows_per_bucket: int = 4000) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the next row in ascending doc_id, and of the first after the last.

    Null ids come first, equal ids in the order of their text's hash. Rows are dealt into buckets of neighbouring ids,
    each of which also gets a copy of the first row of the bucket after it. So no task needs the whole order.
    """
    keyed = in_buckets(docs, rows_per_bucket).withColumn("_hash", F.xxhash64("text"))
    first = keyed.groupBy("_bucket").agg(F.min(F.struct(F.col("doc_id"), F.col("_hash"))).alias("first"))
    # One row per bucket: MAX_BUCKETS at most. The bucket before the first one is the last.
    order = Window.orderBy("_bucket")
    before = F.coalesce(F.lag("_bucket").over(order), F.max("_bucket").over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    copies = first.select(F.col("first.doc_id").alias("_id"), F.col("first._hash").alias("_first"), before.alias("_before"))
    marked = keyed.join(F.broadcast(copies), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_first")),
                        "left")
    places = F.array_compact(F.array(
        F.struct(F.lit(False).alias("copied"), F.col("_bucket").alias("bucket")),
        F.when(F.col("_before").isNotNull(), F.struct(F.lit(True).alias("copied"), F.col("_before").alias("bucket")))))
    placed = marked.select(*docs.columns, "_hash", F.inline(places))
    order = Window.partitionBy("bucket").orderBy("copied", "doc_id", "_hash")
    found = placed.withColumns({f"next_{name}": F.lead(name).over(order) for name in columns})
    return found.where(~F.col("copied")).drop("copied", "bucket", "_hash")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter comes from the next document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(documents.withColumn("tree", merkle_tree("text")), ["text", "tree"])
    sized = pairs.withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = sized.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter)))
    trees = edited.withColumn("edited_tree", merkle_tree("edited"))
    return trees.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("tree").alias("fingerprint"), fingerprint("edited_tree").alias("edited_fingerprint"),
        likeness("tree", "edited_tree").alias("near_edited"), likeness("tree", "next_tree").alias("near_next"))
