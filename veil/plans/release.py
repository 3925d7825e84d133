"""One release of all de-identified tables, driven by the dictionaries: everything is published together or not at all.

Each table is written once and checked (see ``operators.checked``). Only when all tables pass does a manifest appear, in one write, and readers open a release through its manifest alone. So a failed
or interrupted run publishes nothing, and a repeated one finds the manifest and publishes nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arrays import literal_word_pattern
from veil.functions.keyed import TEST_KEY
from veil.functions.rules import FIELD_ACTIONS, TEXT_FIELD_ACTIONS, normalize_tag
from veil.operators import structured as S
from veil.operators.checked import SURROGATE, write_checked, write_deidentified
from veil.operators.dicom import normalize
from veil.operators.masking import mask_column
from veil.plans.dictionary import DELIVERED_TABLES, latest_field_rules, latest_tag_rules
from veil.plans.structured import dicom_deid
from veil.session import path_exists, shared_dir
from veil.sources import read_table, write_table

REPORT_SCHEMA = "container STRING, element STRING, action STRING, released BOOLEAN, n_rows BIGINT, n_changed BIGINT"


def release_table(spark: SparkSession, data_dir: str, table: str, key: str, path: str) -> list[tuple]:
    """Write one de-identified table and return its report rows; raises if a rule is broken."""
    words = TEXT_FIELD_ACTIONS if table == "notes" else FIELD_ACTIONS
    actions = S.table_rules(latest_field_rules(spark, data_dir, table, words), table)
    source = read_table(spark, data_dir, table)
    # Source values wait in a struct of their own while masks take the place of the text.
    rows = source.withColumn("source", F.struct(*source.columns))
    masked = [c for c in source.columns if actions.get(c, {}).get("action") == "MASK"]
    for column in masked:
        rows = mask_column(rows, column, patients=read_table(spark, data_dir, "patients"))
    rules = actions | {c: actions[c] | {"action": "KEEP"} for c in masked}
    released = S.released_columns(rows, rules, "patient_id", key)
    seen = write_deidentified(rows, released, {c: actions[c]["action"] for c in released}, path)
    return [(table, c, actions[c]["action"] if c in actions else None, c in released, seen["n"] if c in released else 0,
             seen[f"changed_{c}"] if c in released else 0) for c in source.columns]


def release_dicom(spark: SparkSession, data_dir: str, key: str, path: str) -> list[tuple]:
    """Write the de-identified DICOM metadata and return one report row per delivered tag; raises if a rule is broken."""
    rules = {r["tag"]: r["action"] for r in latest_tag_rules(spark, data_dir).collect()}
    present = [r["tag"] for r in read_table(spark, data_dir, "dicom_tags").select(normalize_tag(F.col("tag")).alias("tag")).distinct().collect()]
    rows = dicom_deid(spark, data_dir, key, safe_harbor=False)
    kept = [tag for tag in present if rules.get(tag, "DROP") != "DROP"]
    changed = ~F.col("source_vals").eqNullSafe(F.col("vals"))
    surrogates = F.forall(F.arrays_zip("source_vals", "vals"), lambda v: F.coalesce(
        v["vals"].rlike(SURROGATE), v["source_vals"].isNull()))
    fault = ((F.col("action") == "KEEP") & changed) | ((F.col("action") == "SURROGATE") & ~surrogates) | (
        F.size("source_vals") != F.size("vals"))
    metrics = {"broken": F.count_if(fault)}
    for tag in kept:
        metrics[f"rows_{tag}"] = F.count_if(F.col("tag") == tag)
        metrics[f"changed_{tag}"] = F.count_if((F.col("tag") == tag) & changed)
    columns = ["instance_id", "subject_ref", "tag", "vr", "vals"]
    seen = write_checked(rows, {c: F.col(c) for c in columns}, metrics, path)
    if seen["broken"]:
        raise ValueError(f"tag rules are broken in {seen['broken']} rows")
    return [("dicom", tag, rules.get(tag), tag in kept, seen.get(f"rows_{tag}", 0), seen.get(f"changed_{tag}", 0)) for tag in present]


def published_release(spark: SparkSession, store: str, release_id: str) -> dict[str, DataFrame] | None:
    """The tables of a release and its ``report``; None if it has not been published."""
    manifest = f"{store}/published/{release_id}"
    if not path_exists(spark, f"{manifest}/_SUCCESS"):
        return None
    folder = spark.read.parquet(manifest).first()["folder"]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in (*DELIVERED_TABLES, "dicom", "report")}


def release_deidentified_tables(spark: SparkSession, data_dir: str, key: str = TEST_KEY, store: str | None = None,
                                release_id: str | None = None) -> DataFrame:
    """De-identify, check and publish encounters, patients, notes and DICOM metadata as one release; returns its report.

    A release that ``store`` already holds is not made again. By default it is named after the two dictionary versions, so
    pass a ``release_id`` for every new delivery of data.
    """
    store = store or shared_dir(spark, "releases")
    versions = [read_table(spark, data_dir, name).agg(F.max("dict_version")).first()[0] for name in ("field_dictionary", "tag_dictionary")]
    release_id = release_id or "fields-{}-tags-{}".format(*versions)
    known = published_release(spark, store, release_id)
    if known is None:
        folder = shared_dir(spark, "release")
        report = [row for table in DELIVERED_TABLES for row in release_table(spark, data_dir, table, key, f"{folder}/{table}")]
        report += release_dicom(spark, data_dir, key, f"{folder}/dicom")
        write_table(spark.createDataFrame(report, REPORT_SCHEMA), f"{folder}/report")
        manifest = spark.createDataFrame([(release_id, *versions, folder)], "release_id STRING, fields INT, tags INT, folder STRING")
        write_table(manifest.withColumn("published_at", F.current_timestamp()).coalesce(1), f"{store}/published/{release_id}",
                    mode="errorifexists")
        known = published_release(spark, store, release_id)
    return known["report"]


REGISTRY_FIELDS = {"first_name": "first_name", "last_name": "last_name", "mrn": "mrn", "zip": "substring(zip, 1, 5)", "city": "city",
                   "phone": "phone", "email": "email", "birth_date": "date_format(birth_date, 'yyyyMMdd')"}


def identifier_hits(rows: DataFrame, elements: list[Column], patients: DataFrame) -> DataFrame:
    """``(element, registry_field, n_rows, n_hits)`` of rows ``(patient_id, ...)`` whose ``elements`` are ``(element, vals)`` structs.

    A row is joined with its own patient only; elements and fields are then paired inside the row.
    """
    fields = F.array(*(F.struct(F.lit(name).alias("name"), F.expr(value).alias("value")) for name, value in REGISTRY_FIELDS.items()))
    own = patients.select("patient_id", F.transform(F.filter(fields, lambda f: F.length(f["value"]) >= 3), lambda f: F.struct(
        f["name"].alias("name"), literal_word_pattern(f["value"]).alias("pattern"))).alias("own"))
    found = rows.select("patient_id", F.explode(F.array(*elements)).alias("e")).where(F.exists("e.vals", lambda v: v.isNotNull()))
    found = found.join(own, "patient_id")
    hits = F.transform(F.filter("own", lambda f: F.exists("e.vals", lambda v: F.coalesce(F.regexp_like(v, f["pattern"]), F.lit(False)))),
                       lambda f: f["name"])
    counts = found.select("e.element", hits.alias("hits")).groupBy("element").agg(F.count("*").alias("n_rows"), *(
        F.count_if(F.array_contains("hits", name)).alias(name) for name in REGISTRY_FIELDS))
    return counts.select("element", "n_rows", F.explode(F.array(*(
        F.struct(F.lit(name).alias("registry_field"), F.col(name).alias("n_hits")) for name in REGISTRY_FIELDS))).alias("h")).select(
        "element", "h.registry_field", "n_rows", "h.n_hits").where("n_hits > 0")


def discover_identifying_elements(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every column and DICOM tag that carries its own patient's registry identifiers, with the action that now applies to it."""
    patients, findings = read_table(spark, data_dir, "patients"), None
    actions = latest_tag_rules(spark, data_dir).select(F.lit("dicom").alias("container"), F.col("tag").alias("element"), "action")
    for table in ("encounters", "notes"):
        rows = read_table(spark, data_dir, table)
        texts = [name for name, kind in rows.dtypes if kind == "string"]
        found = identifier_hits(rows, [F.struct(F.lit(c).alias("element"), F.array(c).alias("vals")) for c in texts], patients)
        found = found.select(F.lit(table).alias("container"), "*")
        findings = found if findings is None else findings.union(found)
        rules = latest_field_rules(spark, data_dir, table, TEXT_FIELD_ACTIONS if table == "notes" else FIELD_ACTIONS)
        actions = actions.union(rules.select("table_name", "field_name", "action"))
    tags = normalize(read_table(spark, data_dir, "dicom_tags")).withColumnRenamed("subject_id", "patient_id")
    found = identifier_hits(tags, [F.struct(F.col("tag").alias("element"), F.col("vals").alias("vals"))], patients)
    findings = findings.union(found.select(F.lit("dicom").alias("container"), "*"))
    out_path = out_path or shared_dir(spark, "identifying_elements")
    write_table(findings.join(actions, ["container", "element"], "left").select(
        "container", "element", "registry_field", "n_rows", "n_hits", "action"), out_path)
    return spark.read.parquet(out_path)
