"""Table and DICOM de-identification jobs driven by the latest dictionary rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.keyed import TEST_KEY, day_offset, shift_timestamp, surrogate
from veil.functions.rules import TEXT_FIELD_ACTIONS, normalize_tag
from veil.operators import dicom as M
from veil.operators import structured as S
from veil.operators.checked import write_deidentified
from veil.operators.joins import bounded_broadcast
from veil.operators.masking import mask_column
from veil.plans.dictionary import latest_field_rules, latest_tag_rules
from veil.session import shared_dir
from veil.sources import read_table, write_table


def deidentify_encounters(spark: SparkSession, data_dir: str, key: str = TEST_KEY,
                          out_path: str | None = None) -> DataFrame:
    """Apply the latest encounters rules to every encounter row, write the de-identified table and check it."""
    rules = S.table_rules(latest_field_rules(spark, data_dir, "encounters"), "encounters")
    source = read_table(spark, data_dir, "encounters")
    released = S.released_columns(source, rules, "patient_id", key)
    # The id that links a row to its source comes first, as in vendor deliveries.
    released = {c: released[c] for c in sorted(released, key=lambda name: name != "row_source_id")}
    out_path = out_path or shared_dir(spark, "deid_encounters")
    write_deidentified(source.withColumn("source", F.struct(*source.columns)), released,
                       {c: rules[c]["action"] for c in released}, out_path)
    return spark.read.parquet(out_path)


def deidentify_patients(spark: SparkSession, data_dir: str, key: str = TEST_KEY,
                        out_path: str | None = None) -> DataFrame:
    """Apply the latest patients rules to the registry and write the de-identified registry."""
    rules = S.table_rules(latest_field_rules(spark, data_dir, "patients"), "patients")
    df = S.deidentify_table(read_table(spark, data_dir, "patients"), rules, "patient_id", key)
    out_path = out_path or shared_dir(spark, "deid_patients")
    write_table(df, out_path)
    return spark.read.parquet(out_path)


def notes_rules(spark: SparkSession, data_dir: str) -> dict[str, dict]:
    """The latest rules of the notes table, whose text may be masked."""
    return S.table_rules(latest_field_rules(spark, data_dir, "notes", TEXT_FIELD_ACTIONS), "notes")


def deidentified_notes(notes: DataFrame, patients: DataFrame, rules: dict[str, dict], key: str) -> DataFrame:
    """Apply ``rules`` to every notes row; columns to be masked hold the masked text before anything else is done."""
    to_mask = [c for c, rule in rules.items() if c in notes.columns and rule["action"] == "MASK"]
    for column in to_mask:
        notes = mask_column(notes, column, patients=patients)
    rules = rules | {column: rules[column] | {"action": "KEEP"} for column in to_mask}
    return S.deidentify_table(notes, rules, "patient_id", key)


def deidentify_notes_table(spark: SparkSession, data_dir: str, key: str = TEST_KEY,
                           out_path: str | None = None) -> DataFrame:
    """Apply the latest notes rules to every delivered note, masking its text, and write the de-identified table."""
    notes, patients = read_table(spark, data_dir, "notes"), read_table(spark, data_dir, "patients")
    df = deidentified_notes(notes, patients, notes_rules(spark, data_dir), key)
    out_path = out_path or shared_dir(spark, "deid_notes")
    write_table(df, out_path)
    return spark.read.parquet(out_path)


def mask_dicom_comments(spark: SparkSession, data_dir: str, char: str = "*", length: int | None = 4,
                        out_path: str | None = None) -> DataFrame:
    """Mask the free-text elements (VR LT, ST or UT) of the latest DICOM metadata, value by value, and write them."""
    comments = M.latest_elements(read_table(spark, data_dir, "dicom_tags")).where(F.col("vr").isin("LT", "ST", "UT"))
    values = comments.select("instance_id", "tag", "subject_id", F.posexplode("vals").alias("pos", "value"))
    df = mask_column(values, "value", "masked_text", read_table(spark, data_dir, "patients"), "subject_id", char, length,
                     "n_entities")
    out_path = out_path or shared_dir(spark, "masked_comments")
    write_table(df.select("instance_id", "tag", F.col("pos").cast("int").alias("pos"), "masked_text", "n_entities"), out_path)
    return spark.read.parquet(out_path)


def end_user_encounter_extract(spark: SparkSession, data_dir: str, end_user: bool = True) -> DataFrame:
    """The included encounters columns, withholding those not visible to end users; values unchanged."""
    rules = S.table_rules(latest_field_rules(spark, data_dir, "encounters"), "encounters")
    return S.extract_fields(read_table(spark, data_dir, "encounters"), rules, end_user)


def shift_encounter_dates(spark: SparkSession, data_dir: str, key: str = TEST_KEY) -> DataFrame:
    """Per distinct encounter, the patient's day offset and the shifted admit and discharge times."""
    enc = read_table(spark, data_dir, "encounters").dropDuplicates(["encounter_id"])
    offset = day_offset(key, F.col("patient_id"))
    return enc.select(
        "encounter_id", "patient_id", offset.alias("offset_days"),
        shift_timestamp(F.col("admit_ts"), offset).alias("admit_shifted"),
        shift_timestamp(F.col("discharge_ts"), offset).alias("discharge_shifted"),
    )


def surrogate_patient_ids(spark: SparkSession, data_dir: str, key: str = TEST_KEY) -> DataFrame:
    """One keyed surrogate per patient id seen in any table, the same in every table."""
    sources = [("patients", "patient_id"), ("notes", "patient_id"), ("encounters", "patient_id"),
               ("dicom_tags", "subject_id")]
    ids = None
    for table, col in sources:
        part = read_table(spark, data_dir, table).select(F.col(col).alias("patient_id")) \
            .filter(F.col("patient_id").isNotNull()).distinct().withColumn("source", F.lit(table))
        ids = part if ids is None else ids.unionByName(part)
    agg = ids.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tables"),
        F.max(F.col("source") == "patients").alias("in_registry"),
    )
    return agg.select("patient_id", surrogate(key, F.col("patient_id")).alias("surrogate"), "in_registry",
                      "n_tables")


def normalize_dicom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tag ids and VRs of every DICOM element row."""
    return M.normalize(read_table(spark, data_dir, "dicom_tags")).select(
        "instance_id", "subject_id", "tag", "is_private", "vr", "n_vals", "received_at")


def tag_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tag rules, broadcast behind a size check."""
    return bounded_broadcast(latest_tag_rules(spark, data_dir).select("tag", "action", "safe_harbor", "vm_min",
                                                                      "vm_max"))


def dicom_deid(spark: SparkSession, data_dir: str, key: str, safe_harbor: bool) -> DataFrame:
    elements = M.latest_elements(read_table(spark, data_dir, "dicom_tags"))
    rules = tag_rule_table(spark, data_dir)
    out = M.apply_tag_actions(elements, rules, key, safe_harbor=safe_harbor)
    # The rule table is small. Only where it holds an unknown action is the data searched for such tags.
    if rules.filter(F.col("action") == "UNKNOWN").limit(1).count() > 0 and out.filter(
            (F.col("action") == "UNKNOWN") & ~F.col("redacted")).limit(1).count() > 0:
        raise ValueError("unknown de-identification action for a DICOM tag present in the data")
    return out


def deidentify_dicom_metadata(spark: SparkSession, data_dir: str, key: str = TEST_KEY,
                              out_path: str | None = None) -> DataFrame:
    """Apply each tag's latest rule to the latest row of every DICOM element and write the result."""
    out = dicom_deid(spark, data_dir, key, safe_harbor=False).select(
        "instance_id", "subject_ref", "tag", "vr", "vals")
    out_path = out_path or shared_dir(spark, "deid_dicom")
    write_table(out, out_path)
    return spark.read.parquet(out_path)


def safe_harbor_dicom_metadata(spark: SparkSession, data_dir: str, key: str = TEST_KEY,
                               out_path: str | None = None) -> DataFrame:
    """As ``deidentify_dicom_metadata``, but tags flagged for safe harbor (or left blank) keep null values."""
    out = dicom_deid(spark, data_dir, key, safe_harbor=True).select(
        "instance_id", "subject_ref", "tag", "vr", "vals")
    out_path = out_path or shared_dir(spark, "safe_harbor_dicom")
    write_table(out, out_path)
    return spark.read.parquet(out_path)


def shift_dicom_dates(spark: SparkSession, data_dir: str, key: str = TEST_KEY) -> DataFrame:
    """Every DA element of the latest rows, with its value moved by the subject's offset."""
    e = M.latest_elements(read_table(spark, data_dir, "dicom_tags")).filter(F.col("vr") == "DA")
    x = e.select("instance_id", "tag", "subject_id", F.posexplode("vals").alias("pos", "value"))
    return x.select(
        "instance_id", "tag", F.col("pos").cast("int"), "subject_id", "value",
        M.shift_da_value(F.col("value"), day_offset(key, F.col("subject_id"))).alias("shifted"),
    )


def dicom_value_multiplicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements whose number of values breaks the tag's declared value multiplicity."""
    n = M.normalize(read_table(spark, data_dir, "dicom_tags")).select("instance_id", "tag", "n_vals")
    j = n.join(tag_rule_table(spark, data_dir), "tag")
    bad = j.filter((F.col("n_vals") < F.col("vm_min")) |
                   (F.col("vm_max").isNotNull() & (F.col("n_vals") > F.col("vm_max"))))
    return bad.groupBy("instance_id", "tag").agg(
        F.min("n_vals").cast("int").alias("n_vals"), F.first("vm_min").alias("vm_min"),
        F.first("vm_max").alias("vm_max"))


def dicom_date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """DA elements that are null, empty, not 8 digits, or not a real calendar date."""
    return M.date_problems(read_table(spark, data_dir, "dicom_tags"))


def private_tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private (odd-group) tags: rows, distinct instances and distinct subjects."""
    n = M.normalize(read_table(spark, data_dir, "dicom_tags")).filter(F.col("is_private"))
    return n.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("instance_id").alias("n_instances"),
        F.countDistinct("subject_id").alias("n_subjects"))


def residual_dicom_identifiers(spark: SparkSession, data_dir: str, key: str = TEST_KEY) -> DataFrame:
    """Kept DICOM values that still contain the subject's own first name, last name or MRN as a whole word."""
    kept = dicom_deid(spark, data_dir, key, safe_harbor=False).filter(F.col("action") == "KEEP")
    pats = read_table(spark, data_dir, "patients").select(
        F.col("patient_id").alias("subject_id"),
        F.array(
            F.struct(F.lit("first_name").alias("field"), F.col("first_name").alias("value")),
            F.struct(F.lit("last_name").alias("field"), F.col("last_name").alias("value")),
            F.struct(F.lit("mrn").alias("field"), F.col("mrn").alias("value")),
        ).alias("ids"),
    )
    j = kept.join(pats, "subject_id").select("instance_id", "tag", "vals", F.explode("ids").alias("id"))
    j = j.filter(F.col("id.value").isNotNull() & (F.length("id.value") >= 3))
    pattern = F.concat(
        F.lit("(?iu)(?<![\\p{L}\\p{M}\\p{N}])\\Q"), F.replace(F.col("id.value"), F.lit("\\E"),
                                                               F.lit("\\E\\\\E\\Q")),
        F.lit("\\E(?![\\p{L}\\p{M}\\p{N}])"))
    hit = F.exists("vals", lambda v: F.coalesce(F.regexp_like(v, pattern), F.lit(False)))
    return j.filter(hit).select("instance_id", "tag", F.col("id.field").alias("matched_field")).distinct()


def approx_tag_value_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per tag: exact row count and an estimate (HyperLogLog++) of distinct non-null values, in one pass."""
    tags = read_table(spark, data_dir, "dicom_tags")
    x = tags.select(normalize_tag(F.col("tag")).alias("tag"), F.posexplode_outer("vals").alias("pos", "v"))
    return x.groupBy("tag").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("v", rsd).cast("bigint").alias("n_distinct_approx"),
    )
