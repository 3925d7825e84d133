"""Dictionary jobs: load and type snapshots, validate, unify, diff, build and publish the rule history, coverage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.rules import FIELD_ACTIONS, TEXT_FIELD_ACTIONS, normalize_tag
from veil.operators import dictionary as D
from veil.session import path_exists, shared_dir
from veil.sources import read_table, write_table
from veil.sources.tables import SCHEMAS, read_pipe_snapshots

DELIVERED_TABLES = ["encounters", "patients", "notes"]
IMPACT_SCHEMA = ("source STRING, to_version INT, element STRING, old_treatment STRING, new_treatment STRING, "
                 "n_rows BIGINT, n_patients BIGINT")


def raw_field_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_dictionary")


def raw_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_dictionary")


def typed_field_rules(spark: SparkSession, data_dir: str, actions: dict[str, str] = FIELD_ACTIONS) -> DataFrame:
    """All versions of the field dictionary as typed rules, repeated keys left out."""
    return D.field_rules(raw_field_dictionary(spark, data_dir), actions)


def typed_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the tag dictionary as typed rules, repeated tags left out."""
    return D.tag_rules(raw_tag_dictionary(spark, data_dir))


def latest(df: DataFrame) -> DataFrame:
    """Rows of the highest ``dict_version`` (a scalar subquery: one small aggregate, then a filter)."""
    top = df.agg(F.max("dict_version").alias("top"))
    return df.join(F.broadcast(top), F.col("dict_version") == F.col("top")).drop("top")


def latest_field_rules(spark: SparkSession, data_dir: str, table: str | None = None,
                       actions: dict[str, str] = FIELD_ACTIONS) -> DataFrame:
    """Typed rules of the latest field-dictionary version, optionally for one table."""
    rules = latest(typed_field_rules(spark, data_dir, actions))
    return rules.filter(F.col("table_name") == table) if table else rules


def latest_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rules of the latest tag-dictionary version."""
    return latest(typed_tag_rules(spark, data_dir))


def file_columns(table: str) -> list[str]:
    """The fields of a dictionary's pipe-delimited files, in order."""
    return [field.split(" ")[0] for field in SCHEMAS[table].split(", ")[1:]]


def load_dictionary(spark: SparkSession, files_path: str, table: str, typed: Callable[[DataFrame], DataFrame],
                    out_path: str) -> DataFrame:
    """Read the snapshots of ``table`` from pipe-delimited files, type them and write the rules partitioned by version.

    Lines that are cut short go to ``malformed`` and keys that a version repeats to ``quarantine``, beside the ``rules``.
    """
    raw, malformed = read_pipe_snapshots(spark, files_path, file_columns(table))
    rows = typed(raw)
    write_table(malformed, f"{out_path}/malformed")
    write_table(rows.filter(F.col("n_key_rows") > 1), f"{out_path}/quarantine")
    write_table(rows.filter(F.col("n_key_rows") == 1), f"{out_path}/rules", partition_by=["dict_version"])
    return spark.read.schema(rows.schema).parquet(f"{out_path}/rules")


def load_field_dictionary(spark: SparkSession, files_path: str, out_path: str | None = None) -> DataFrame:
    """Load the field dictionary's snapshots (see ``load_dictionary``); returns the written rules."""
    rules = load_dictionary(spark, files_path, "field_dictionary", D.typed_field_rows, out_path or shared_dir(spark, "field_rules"))
    return rules.select(
        "dict_version", "table_name", "field_name", "data_type", "type_length", "action",
        "included", "visible", "is_primary", "is_validation_id", "ref_table", "ref_field", "reviewed_on",
    )


def load_tag_dictionary(spark: SparkSession, files_path: str, out_path: str | None = None) -> DataFrame:
    """Load the DICOM tag dictionary's snapshots (see ``load_dictionary``); returns the written rules."""
    rules = load_dictionary(spark, files_path, "tag_dictionary", D.typed_tag_rows, out_path or shared_dir(spark, "tag_rules"))
    return rules.select(
        "dict_version", "tag", "keyword", "vr", "vm_min", "vm_max", "action", "safe_harbor",
        "present_in_data", "reviewed_on",
    )


def dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem in both dictionaries' snapshots, one row per (source, version, element, problem)."""
    return D.validation_problems(raw_field_dictionary(spark, data_dir), raw_tag_dictionary(spark, data_dir))


def build_unified_dictionary(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One rule schema over the latest field and tag rules; the build is rejected if a key repeats."""
    unified = D.unify_rules(typed_field_rules(spark, data_dir), typed_tag_rules(spark, data_dir))
    dupes = D.repeated_keys(unified, ["modality", "container", "element"])
    if dupes.limit(1).count() > 0:
        raise ValueError("unified dictionary rejected: a (modality, container, element) key repeats")
    out_path = out_path or shared_dir(spark, "unified_dictionary")
    write_table(unified, out_path)
    return spark.read.parquet(out_path)


def all_rules_and_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed rules of both sources in one schema, and each source's ordered snapshot versions."""
    rules = D.common_rules(typed_field_rules(spark, data_dir), typed_tag_rules(spark, data_dir))
    versions = raw_field_dictionary(spark, data_dir).select(F.lit("field").alias("source"), "dict_version") \
        .unionByName(raw_tag_dictionary(spark, data_dir).select(F.lit("tag").alias("source"), "dict_version"))
    return rules, D.source_versions(versions)


def dictionary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dictionary version added, removed or changed against the version before it."""
    rules, versions = all_rules_and_versions(spark, data_dir)
    return D.diff_rules(rules, versions)


def dictionary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of every rule across all snapshots."""
    rules, versions = all_rules_and_versions(spark, data_dir)
    return D.rule_history(rules, versions)


def rules_as_of_version(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The rules in force at ``version`` (for both sources), recovered from the history."""
    return D.rules_as_of(dictionary_history(spark, data_dir), version)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, version: int) -> DataFrame:
    """Apply one snapshot to a history: close changed or missing rules at ``version``, open new ones.

    ``history`` and ``snapshot`` hold one source; ``snapshot`` has ``element`` and the history attributes.
    """
    attrs = D.HISTORY_ATTRS
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    snap = snapshot.select("source", "element", *[F.col(c).alias(f"new_{c}") for c in attrs])
    j = open_rows.join(snap, ["source", "element"], "full")
    in_old = F.col("valid_from").isNotNull()
    in_new = F.col("new_action").isNotNull()
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    kept = j.filter(in_old & in_new & same).select(history.columns)
    closing = j.filter(in_old & ~(in_new & same)).select(
        "source", "element", "valid_from", F.lit(version).cast("int").alias("valid_to"), *attrs)
    opening = j.filter(in_new & ~(in_old & same)).select(
        "source", "element", F.lit(version).cast("int").alias("valid_from"), F.lit(None).cast("int")
        .alias("valid_to"), *[F.col(f"new_{c}").alias(c) for c in attrs])
    return closed.unionByName(kept).unionByName(closing).unionByName(opening)


HISTORY_SCHEMA = (
    "source STRING, element STRING, valid_from INT, valid_to INT, action STRING, included BOOLEAN, "
    "visible BOOLEAN, is_validation_id BOOLEAN, safe_harbor BOOLEAN"
)


def publish_version(spark: SparkSession, store: str, source: str, version: int, snapshot: DataFrame) -> bool:
    """Merge ``snapshot`` (typed rules of ``version``) into the stored history of ``source``.

    The store keeps one history folder per applied version (copy on write) and a record of applied versions.
    A version at or below the last applied one changes nothing; returns whether it was applied.
    """
    applied_path = f"{store}/applied"
    last = None
    if path_exists(spark, applied_path):
        applied = spark.read.parquet(applied_path).filter(F.col("source") == source)
        last = applied.agg(F.max("dict_version")).first()[0]
    if last is not None and version <= last:
        return False
    if last is None:
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    else:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{store}/history/{source}/v{last}")
    merged = merge_snapshot(history, snapshot, version)
    write_table(merged, f"{store}/history/{source}/v{version}")
    record = spark.createDataFrame([(source, version)], "source STRING, dict_version INT").withColumn(
        "applied_at", F.current_timestamp())
    write_table(record, applied_path, mode="append")
    return True


def current_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored history after the last applied version of each source."""
    applied = spark.read.parquet(f"{store}/applied").groupBy("source").agg(F.max("dict_version").alias("v"))
    parts = [spark.read.schema(HISTORY_SCHEMA).parquet(f"{store}/history/{r['source']}/v{r['v']}")
             for r in applied.collect()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_dictionary_version(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish every snapshot of both dictionaries, in version order, into a stored history; return the history.

    Each version is applied once: the versions list is re-applied at the end and must change nothing.
    """
    store = store or shared_dir(spark, "dictionary_store")
    rules = D.common_rules(typed_field_rules(spark, data_dir), typed_tag_rules(spark, data_dir))
    versions = {
        "field": sorted(r[0] for r in raw_field_dictionary(spark, data_dir).select("dict_version").distinct()
                        .collect()),
        "tag": sorted(r[0] for r in raw_tag_dictionary(spark, data_dir).select("dict_version").distinct().collect()),
    }
    for replay in (False, True):
        for source, vs in versions.items():
            for v in vs:
                snap = rules.filter((F.col("source") == source) & (F.col("dict_version") == v))
                applied = publish_version(spark, store, source, v, snap)
                if replay and applied:
                    raise RuntimeError("a re-applied dictionary version changed the history")
    return current_history(spark, store)


def delivered_columns(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    """(table_name, field_name) for every column of the delivered tables, from their schemas."""
    rows = [(t, c) for t in tables for c in read_table(spark, data_dir, t).columns]
    return spark.createDataFrame(rows, "table_name STRING, field_name STRING")


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered columns without a rule (NO_RULE), rules naming no column (NO_DATA), and COVERED pairs."""
    rules = latest_field_rules(spark, data_dir).filter(F.col("table_name").isin(DELIVERED_TABLES)) \
        .select("table_name", "field_name", "action")
    cols = delivered_columns(spark, data_dir, DELIVERED_TABLES).withColumn("present", F.lit(True))
    j = rules.withColumn("ruled", F.lit(True)).join(cols, ["table_name", "field_name"], "full")
    status = F.when(F.col("ruled").isNull(), "NO_RULE").when(F.col("present").isNull(), "NO_DATA") \
        .otherwise("COVERED")
    return j.select("table_name", "field_name", status.alias("status"), "action")


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed DICOM tags against the latest tag rules: NO_RULE, NO_DATA or COVERED, with row counts."""
    tags = read_table(spark, data_dir, "dicom_tags")
    observed = tags.select(normalize_tag(F.col("tag")).alias("tag"), "instance_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("instance_id").alias("n_instances"))
    rules = latest_tag_rules(spark, data_dir).select("tag", F.lit(True).alias("ruled"))
    j = observed.join(rules, "tag", "full")
    status = F.when(F.col("ruled").isNull(), "NO_RULE").when(F.col("n_rows").isNull(), "NO_DATA") \
        .otherwise("COVERED")
    return j.select(
        "tag", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_instances", F.lit(0)).cast("bigint").alias("n_instances"), status.alias("status"),
    )


def treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, dict_version, element, treatment)`` of every rule: its action, or WITHHELD if the data is not to be released."""
    fields = typed_field_rules(spark, data_dir).where("table_name != 'notes'").union(
        typed_field_rules(spark, data_dir, TEXT_FIELD_ACTIONS).where("table_name = 'notes'"))
    rules = D.common_rules(fields, typed_tag_rules(spark, data_dir))
    withheld = (F.col("action") == "DROP") | ~F.col("included") | ~F.col("visible")
    return rules.select("source", "dict_version", "element", F.when(withheld, "WITHHELD").otherwise(F.col("action")).alias("treatment"))


def treatment_changes(elements: DataFrame, rules: DataFrame, versions: DataFrame) -> DataFrame:
    """``(source, to_version, element, old_treatment, new_treatment)`` where a version treats one of ``elements`` differently.

    An element without a rule in a version is withheld there. ``versions`` is that of ``source_versions``.
    """
    steps = versions.where(F.col("next_version").isNotNull()).select(
        "source", F.col("dict_version").alias("from_version"), F.col("next_version").alias("to_version"))
    rows = elements.join(steps, "source")
    for side in ("old", "new"):
        version = "from_version" if side == "old" else "to_version"
        rows = rows.join(rules.select("source", F.col("dict_version").alias(version), "element", F.col("treatment").alias(side)),
                         ["source", version, "element"], "left")
    old, new = (F.coalesce(side, F.lit("WITHHELD")) for side in ("old", "new"))
    return rows.where(old != new).select("source", F.col("to_version").cast("int").alias("to_version"), "element",
                                         old.alias("old_treatment"), new.alias("new_treatment"))


def rows_and_patients(filled: DataFrame, elements: list[str]) -> DataFrame:
    """``(element, n_rows, n_patients)`` from ``filled (patient, <element>...)``, where each element is 1 if it has a value.

    Rows are added up per patient first, which needs no distinct count per element.
    """
    per_patient = filled.groupBy("patient").agg(*(F.sum(f"`{e}`").alias(e) for e in elements))
    per_element = per_patient.select("patient", F.explode(F.array(*(
        F.struct(F.lit(e).alias("element"), F.col(f"`{e}`").alias("n")) for e in elements))).alias("e"))
    return per_element.groupBy("e.element").agg(
        F.sum("e.n").cast("long").alias("n_rows"),
        F.count_if(F.col("patient").isNotNull() & (F.col("e.n") > 0)).cast("long").alias("n_patients"))


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dictionary version treats differently in the delivered data, and how many rows and patients that concerns.

    Only the changed columns are read, each table once for all versions.
    """
    rules = treatments(spark, data_dir)
    _, versions = all_rules_and_versions(spark, data_dir)
    columns = delivered_columns(spark, data_dir, DELIVERED_TABLES).select(
        F.lit("field").alias("source"), F.concat_ws(".", "table_name", "field_name").alias("element"))
    tags = rules.where("source = 'tag'").select("source", "element").distinct()
    # At most one row per element and version of the dictionaries, so this fits on the driver.
    changes = treatment_changes(columns.union(tags), rules, versions).collect()
    if not changes:
        return spark.createDataFrame([], IMPACT_SCHEMA)
    counts = None
    for table in DELIVERED_TABLES:
        changed = sorted({c["element"] for c in changes if c["element"].split(".")[0] == table})
        if changed:
            filled = read_table(spark, data_dir, table).select(F.col("patient_id").alias("patient"), *(
                F.col(e.split(".", 1)[1]).isNotNull().cast("int").alias(e) for e in changed))
            found = rows_and_patients(filled, changed)
            counts = found if counts is None else counts.union(found)
    changed = [c["element"] for c in changes if c["source"] == "tag"]
    if changed:
        data = read_table(spark, data_dir, "dicom_tags").select(
            normalize_tag(F.col("tag")).alias("element"), "subject_id", F.exists("vals", lambda v: v.isNotNull()).cast("int").alias("n"))
        per_subject = data.where(F.col("element").isin(changed)).groupBy("element", "subject_id").agg(F.sum("n").alias("n"))
        found = per_subject.groupBy("element").agg(F.sum("n").cast("long").alias("n_rows"), F.count_if(
            F.col("subject_id").isNotNull() & (F.col("n") > 0)).cast("long").alias("n_patients"))
        counts = found if counts is None else counts.union(found)
    changes = spark.createDataFrame(changes, IMPACT_SCHEMA.rsplit(", ", 2)[0])
    # A column of an empty table counts no rows; a tag that no delivery has isn't part of the data.
    found = changes.join(counts, "element", "left").where("source = 'field' OR n_rows IS NOT NULL")
    return found.select("source", "to_version", "element", "old_treatment", "new_treatment",
                        *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_rows", "n_patients")))
