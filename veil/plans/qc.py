"""Vendor QC jobs: verify a de-identified encounters delivery against the source and the latest dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import dicom as M
from veil.operators import qc as Q
from veil.plans.dictionary import latest_field_rules
from veil.session import shared_dir
from veil.sources import read_table, write_table

DELIVERED_TABLES = ["encounters", "patients", "notes"]
ID_COL = "row_source_id"
SHIFTED = ["admit_ts", "discharge_ts"]
SURROGATE_FIELDS = [("encounter_id", "encounter_ref"), ("patient_id", "patient_ref")]


def encounter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor encounter rows paired with their one distinct source row by row_source_id."""
    src = read_table(spark, data_dir, "encounters")
    ven = read_table(spark, data_dir, "deid_encounters")
    return Q.paired_rows(src, ven, ID_COL, src.columns, ven.columns)


def check_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounters rule: how many paired rows were checked and how many break the declared action."""
    rules = [r.asDict() for r in latest_field_rules(spark, data_dir, "encounters").collect()]
    vendor_cols = read_table(spark, data_dir, "deid_encounters").columns
    rows = Q.transformation_checks(encounter_pairs(spark, data_dir), rules, vendor_cols)
    return spark.createDataFrame(rows, "element STRING, action STRING, n_checked BIGINT, n_violations BIGINT")


def validation_fields(spark: SparkSession, data_dir: str) -> list[str]:
    """Encounters fields the latest dictionary flags as validation ids and the delivery also carries."""
    vendor_cols = read_table(spark, data_dir, "deid_encounters").columns
    rules = latest_field_rules(spark, data_dir, "encounters").filter(F.col("is_validation_id")).collect()
    return [r["field_name"] for r in rules if r["field_name"] in vendor_cols]


def reconcile_validation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation-id values the vendor lost or added (row counts differ)."""
    src = read_table(spark, data_dir, "encounters")
    ven = read_table(spark, data_dir, "deid_encounters")
    parts = [Q.reconcile(src, ven, f) for f in validation_fields(spark, data_dir)]
    if not parts:
        return spark.createDataFrame([], "field STRING, value BIGINT, source_count BIGINT, vendor_count BIGINT, "
                                         "status STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRIMARY (non-null and unique) and REFERENCE (value present in the referenced column) checks."""
    rules = latest_field_rules(spark, data_dir).filter(F.col("table_name").isin(DELIVERED_TABLES)).collect()
    tables = {t: read_table(spark, data_dir, t) for t in DELIVERED_TABLES}
    results = []
    for r in rules:
        t, f = r["table_name"], r["field_name"]
        if f not in tables[t].columns:
            continue
        df = tables[t].select(F.col(f).alias("v"))
        if r["is_primary"]:
            counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
            agg = counts.agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(F.col("v").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("bad"),
            ).first()
            results.append((t, f, "PRIMARY", int(agg["rows"] or 0), int(agg["bad"] or 0)))
        rt, rf = r["ref_table"], r["ref_field"]
        if rt in tables and rf in tables[rt].columns:
            ref = tables[rt].select(F.col(rf).alias("v")).filter(F.col("v").isNotNull()).distinct()
            present = df.filter(F.col("v").isNotNull())
            n_checked = present.count()
            n_bad = present.join(ref, "v", "left_anti").count()
            results.append((t, f, "REFERENCE", n_checked, n_bad))
    return spark.createDataFrame(
        results, "table_name STRING, field_name STRING, check STRING, n_checked BIGINT, n_violations BIGINT")


def date_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: are the vendor's date shifts one constant, whole, non-zero day count within a year?"""
    return Q.shift_audit(encounter_pairs(spark, data_dir), SHIFTED, "patient_id")


def surrogate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor surrogates shared by several source ids, and ids given several surrogates."""
    pairs = encounter_pairs(spark, data_dir)
    out = None
    for id_col, ref_col in SURROGATE_FIELDS:
        part = Q.surrogate_pairs(pairs, id_col, ref_col, id_col)
        out = part if out is None else out.unionByName(part)
    return out


def qc_vendor_encounters(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The vendor QC report: counts per check, and one accept/reject verdict for the delivery; written once."""
    pairs = encounter_pairs(spark, data_dir).cache()
    try:
        rules = [r.asDict() for r in latest_field_rules(spark, data_dir, "encounters").collect()]
        vendor_cols = read_table(spark, data_dir, "deid_encounters").columns
        rows = [("TRANSFORM", e, n, v) for e, _, n, v in Q.transformation_checks(pairs, rules, vendor_cols)]
        src = read_table(spark, data_dir, "encounters")
        ven = read_table(spark, data_dir, "deid_encounters")
        ids = src.select(ID_COL).unionByName(ven.select(ID_COL)).filter(F.col(ID_COL).isNotNull()).distinct()
        rows.append(("RECONCILE", ID_COL, ids.count(), Q.reconcile(src, ven, ID_COL).count()))
        audit = Q.shift_audit(pairs, SHIFTED, "patient_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(~F.col("ok")).alias("bad")).first()
        rows.append(("SHIFT_CONSTANT", "patient_id", audit["n"], audit["bad"]))
        for id_col, ref_col in SURROGATE_FIELDS:
            n_ids = pairs.filter(F.col(f"s_{id_col}").isNotNull()).select(f"s_{id_col}").distinct().count()
            bad = Q.surrogate_pairs(pairs, id_col, ref_col, id_col).count()
            rows.append(("ONE_TO_ONE", id_col, n_ids, bad))
    finally:
        pairs.unpersist()
    accepted = all(r[3] == 0 for r in rows)
    report = spark.createDataFrame(
        [(c, e, int(n), int(v), accepted) for c, e, n, v in rows],
        "check STRING, element STRING, n_checked BIGINT, n_violations BIGINT, accepted BOOLEAN",
    )
    out_path = out_path or shared_dir(spark, "qc_report")
    write_table(report, out_path)
    return spark.read.parquet(out_path)


def dicom_series_qc(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Accept or reject every image series for gaps, repeats, mixed content and bad dates; write the report."""
    out_path = out_path or shared_dir(spark, "series_qc")
    write_table(M.series_report(M.latest_elements(read_table(spark, data_dir, "dicom_tags"))), out_path)
    return spark.read.parquet(out_path)


def visit_profiles(visits: DataFrame, person: str) -> DataFrame:
    """``(person, profile)``: the distinct visits of each person by what a date shift leaves as it is."""
    stay = F.unix_micros("discharge_ts") - F.unix_micros("admit_ts")
    profile = F.to_json(F.struct("facility", "event_type_code", "diagnosis_code", stay.alias("stay")))
    return visits.where(F.col(person).isNotNull()).select(F.col(person).alias("person"), profile.alias("profile")).distinct()


def recognisable_people(source: DataFrame, released: DataFrame) -> DataFrame:
    """``(person, n_profiles, n_candidates)``: how many source people have all the profiles of each released one.

    Candidates are those who share a person's rarest profile, so profiles that many people have make no pairs.
    """
    n_people = source.groupBy("profile").agg(F.count("*").alias("n"))
    known = released.join(n_people, "profile", "left").select("person", "profile", F.coalesce("n", F.lit(0)).alias("n"))
    people = known.groupBy("person").agg(F.count("*").alias("n_profiles"), F.min(F.struct("n", "profile")).alias("rarest"))
    candidates = people.where("rarest.n > 0").join(
        source.withColumnRenamed("person", "candidate"), F.col("rarest.profile") == F.col("profile")).select(
        "person", "candidate", "n_profiles")
    shared = candidates.join(released, "person").join(source.withColumnRenamed("person", "candidate"), ["candidate", "profile"])
    fitting = shared.groupBy("person", "candidate", "n_profiles").agg(F.count("*").alias("n")).where("n = n_profiles")
    counts = fitting.groupBy("person").agg(F.count("*").alias("n_candidates"))
    return people.join(counts, "person", "left").select("person", "n_profiles", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"))


def vendor_reidentification_risk(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Which patients of the vendor's delivery can be told by their visits alone; written without source ids."""
    found = recognisable_people(visit_profiles(read_table(spark, data_dir, "encounters"), "patient_id"),
                                visit_profiles(read_table(spark, data_dir, "deid_encounters"), "patient_ref"))
    out_path = out_path or shared_dir(spark, "reidentification_risk")
    write_table(found.select(F.col("person").alias("patient_ref"), "n_profiles", "n_candidates",
                             (F.col("n_candidates") == 1).alias("at_risk")), out_path)
    return spark.read.parquet(out_path)
