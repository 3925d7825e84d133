"""Risk and quality analytics over notes, annotations and the registry, plus web-document masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.functions.arrays import merge_regions
from veil.functions.patterns import DOCUMENT_PATTERN
from veil.operators import entities as E
from veil.operators.linking import connected_components
from veil.plans import notes as N
from veil.sources import read_table

KEY = ["note_id", "revision"]


def normalized_note_type(c: str = "note_type"):
    """Trimmed, lower-cased first word of a note type; null gives 'unknown'."""
    return F.coalesce(F.split(F.lower(F.trim(F.col(c))), r"\s+").getItem(0), F.lit("unknown"))


def quasi_identifier_classes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Patients grouped by birth year, sex and 3-digit zip; classes smaller than ``k`` are at risk."""
    p = read_table(spark, data_dir, "patients")
    g = p.groupBy(
        F.year("birth_date").alias("birth_year"), F.upper(F.trim("sex")).alias("sex"),
        F.substring("zip", 1, 3).alias("zip3"),
    ).agg(F.count(F.lit(1)).alias("n_patients"))
    return g.withColumn("at_risk", F.col("n_patients") < k)


def entity_counts_by_note_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier spans per normalised note type and label, with the number of revisions holding them."""
    df = N.notes_with_spans(spark, data_dir).filter(F.length("text") > 0)
    spans = df.select(*KEY, normalized_note_type().alias("note_type"), F.explode_outer("spans").alias("s")).filter(
        F.col("s").isNotNull()).select(*KEY, "note_type", "s.start_pos", "s.end_pos", "s.label").distinct()
    return spans.groupBy("note_type", "label").agg(
        F.count(F.lit(1)).alias("n_spans"), F.count_distinct("note_id", "revision").alias("n_notes"))


def approx_distinct_identifiers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identifier strings per label (HyperLogLog++, partial aggregation, no distinct shuffle)."""
    spans = N.entity_spans(spark, data_dir)
    return spans.groupBy("label").agg(F.approx_count_distinct("span_text", rsd).cast("bigint")
                                      .alias("n_distinct_approx"))


def approx_note_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per note type: exact revision count and approximate median, 90th and 99th percentile length."""
    notes = N.distinct_notes(spark, data_dir, KEY + ["note_type", "text"]).filter(F.col("text").isNotNull())
    q = notes.groupBy(normalized_note_type().alias("note_type")).agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("note_type", "n_notes", *[F.col("q")[i].cast("int").alias(n)
                                              for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_unmasked_capitalized(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The capitalised words that most often survive masking (candidates for missed names), top ``top``."""
    masked = N.masked_notes(spark, data_dir).select("masked_text")
    words = masked.select(F.explode_outer(F.regexp_extract_all("masked_text", F.lit(r"\p{L}+"), F.lit(0)))
                          .alias("word"))
    words = words.filter(F.col("word").rlike(r"^\p{Lu}\p{Ll}{2,}$"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_approx"))
    return counts.orderBy(F.desc("n_approx"), "word").limit(top)


def detection_vs_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the rules per gold label and precision per rule label, on the first annotator's spans."""
    gold = N.gold_spans(read_table(spark, data_dir, "note_annotations").distinct())
    notes = N.distinct_notes(spark, data_dir).join(gold.select(*KEY), KEY, "left_semi")
    patients = read_table(spark, data_dir, "patients")
    with_spans = N.spans_of(E.with_registry(notes, patients)).select(*KEY, "spans")
    j = with_spans.join(gold, KEY).withColumn("covered", merge_regions(F.col("spans"), merge_touching=True))
    g = j.select(F.explode_outer("gold").alias("g"), "covered").filter(F.col("g").isNotNull()).select(
        F.col("g.label").alias("label"),
        F.exists("covered", lambda r: (r["start_pos"] <= F.col("g.start_pos")) & (F.col("g.end_pos") <= r["end_pos"]))
        .alias("hit"),
    )
    r = j.select(F.explode_outer("spans").alias("s"), "gold").filter(F.col("s").isNotNull()).select(
        F.col("s.label").alias("label"),
        F.exists("gold", lambda x: (x["start_pos"] < F.col("s.end_pos")) & (F.col("s.start_pos") < x["end_pos"]))
        .alias("hit"),
    )

    def score(df: DataFrame, kind: str) -> DataFrame:
        return df.groupBy("label").agg(F.count(F.lit(1)).alias("n_spans"), F.count_if("hit").alias("n_hit")) \
            .select(F.lit(kind).alias("kind"), "label", "n_spans", "n_hit",
                    (F.col("n_hit") / F.col("n_spans")).alias("rate"))

    return score(g, "gold").unionByName(score(r, "rule"))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span-level agreement (exact matches and F1) of the first two annotators on doubly annotated revisions."""
    ann = read_table(spark, data_dir, "note_annotations").distinct()
    w = Window.partitionBy(*KEY)
    ranked = ann.withColumn("rank", F.dense_rank().over(w.orderBy("annotator"))).filter(F.col("rank") <= 2) \
        .withColumn("n_ann", F.max("rank").over(w)).filter(F.col("n_ann") == 2)
    first = ranked.filter(F.col("rank") == 1)
    second = ranked.filter(F.col("rank") == 2)
    span = KEY + ["start_pos", "end_pos", "label"]
    exact = first.select(*span).join(second.select(*span), span).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_exact"))
    per_label = ranked.groupBy("label").agg(
        F.count_distinct("note_id", "revision").alias("n_revisions"),
        F.count_if(F.col("rank") == 1).alias("n_first"),
        F.count_if(F.col("rank") == 2).alias("n_second"),
    )
    out = per_label.join(exact, "label", "left").withColumn("n_exact", F.coalesce("n_exact", F.lit(0)))
    return out.select("label", "n_revisions", "n_first", "n_second", F.col("n_exact").cast("bigint"),
                      (2 * F.col("n_exact") / (F.col("n_first") + F.col("n_second"))).alias("f1"))


def patient_record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry records linked (transitively) by a shared normalised MRN, email or phone; cluster per record."""
    p = read_table(spark, data_dir, "patients")
    mrn = F.regexp_replace(F.regexp_replace("mrn", r"\s", ""), "^0+", "")
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    values = p.select(
        F.col("patient_id").alias("node"),
        F.array(F.concat(F.lit("mrn:"), mrn), F.concat(F.lit("email:"), email),
                F.concat(F.lit("phone:"), phone)).alias("vals"),
        F.array(mrn, email, phone).alias("raw"),
    )
    edges = values.select("node", F.explode(F.arrays_zip("vals", "raw")).alias("z")).filter(
        F.col("z.raw").isNotNull() & (F.length("z.raw") > 0)).select("node", F.col("z.vals").alias("value"))
    # Every record links to itself, so records without any identifier still get a cluster.
    edges = edges.unionByName(p.select(F.col("patient_id").alias("node"),
                                       F.concat(F.lit("self:"), F.col("patient_id").cast("string")).alias("value")))
    comps = connected_components(edges)
    sizes = comps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "cluster_id").select(F.col("node").alias("patient_id"), "cluster_id", "cluster_size")


def mask_documents_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask e-mail addresses, phone numbers, IP addresses and card numbers in web documents with '****'."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The text between the matches gives both results from one scan.
    parts = docs.select("doc_id", F.split("text", F.lit(DOCUMENT_PATTERN), -1).alias("parts"))
    return parts.select(
        "doc_id",
        F.array_join("parts", "****").alias("masked_text"),
        F.when(F.col("parts").isNull(), 0).otherwise(F.size("parts") - 1).cast("int").alias("n_entities"),
    )
