"""Releases for research: a registry in which nobody stands out, and one timeline per patient across all kinds of data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.functions.keyed import TEST_KEY, day_offset, surrogate, utc_date
from veil.functions.rules import dicom_date
from veil.operators import dicom as M
from veil.session import shared_dir
from veil.sources import read_table, write_table

# What each level of detail keeps of a patient, finest first.
LEVELS = [("birth_year", "sex", "zip3"), ("decade", "sex", "zip1"), ("decade", "sex"), ("decade",)]


def release_levels(classes: DataFrame, k: int) -> DataFrame:
    """Add ``level`` to ``classes`` (one row per finest combination, with ``n`` patients): the first at which ``k`` share a group.

    Patients released at one level no longer count at the next. A class that never gets there has a null level.
    """
    level = F.lit(None).cast("int")
    classes = classes.withColumn("level", level)
    for i, columns in enumerate(LEVELS, 1):
        open_patients = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*columns))
        classes = classes.withColumn("open", open_patients).withColumn(
            "level", F.when(F.col("level").isNull() & (F.col("open") >= k), i).otherwise(F.col("level"))).drop("open")
    return classes


def k_anonymous_registry(spark: SparkSession, data_dir: str, k: int = 5, key: str = TEST_KEY,
                         out_path: str | None = None) -> DataFrame:
    """Release each patient's birth year, sex and zip as finely as at least ``k`` patients share them; others are withheld.

    Levels are chosen on counts per combination, which are few. The written registry is checked, and ``report`` beside it
    holds the number of patients per level (null: withheld).
    """
    year = F.year("birth_date")
    people = read_table(spark, data_dir, "patients").select(
        surrogate(key, F.col("patient_id")).alias("patient_ref"), year.alias("birth_year"),
        (F.floor(year / 10) * 10).cast("int").alias("decade"), F.upper(F.trim("sex")).alias("sex"),
        F.substring("zip", 1, 3).alias("zip3"), F.substring("zip", 1, 1).alias("zip1"))
    finest = ["birth_year", "decade", "sex", "zip3", "zip1"]
    classes = release_levels(people.groupBy(*finest).agg(F.count("*").alias("n")), k)
    same = [people[c].eqNullSafe(classes[c]) for c in finest]
    placed = people.join(classes, same).select(people["*"], "level")
    out_path = out_path or shared_dir(spark, "k_anonymous_registry")
    write_table(placed.where("level IS NOT NULL").select(
        "patient_ref", "level", F.when(F.col("level") == 1, F.col("birth_year")).otherwise(F.col("decade")).alias("birth_from"),
        F.when(F.col("level") <= 3, F.col("sex")).alias("sex"),
        F.when(F.col("level") == 1, F.col("zip3")).when(F.col("level") == 2, F.col("zip1")).alias("zip_prefix")), f"{out_path}/registry")
    write_table(classes.groupBy("level").agg(F.sum("n").alias("n_patients")), f"{out_path}/report")
    released = spark.read.parquet(f"{out_path}/registry")
    small = released.groupBy("level", "birth_from", "sex", "zip_prefix").count().where(F.col("count") < k)
    if not small.isEmpty():
        raise RuntimeError(f"the written registry has combinations on fewer than {k} rows")
    return released


def dated_events(encounters: DataFrame, notes: DataFrame, tags: DataFrame) -> DataFrame:
    """``(patient, kind, event, on)``: every encounter, note and imaging study with the UTC day it belongs to."""
    visits = encounters.groupBy("encounter_id").agg(F.min(F.struct("patient_id", "admit_ts")).alias("e")).select(
        F.col("e.patient_id").alias("patient"), F.lit("encounter").alias("kind"), F.col("encounter_id").cast("string").alias("event"),
        utc_date(F.col("e.admit_ts")).alias("on"))
    written = notes.groupBy("note_id").agg(F.max(F.struct("revision", "patient_id", "written_at")).alias("n")).select(
        F.col("n.patient_id").alias("patient"), F.lit("note").alias("kind"), F.col("note_id").cast("string").alias("event"),
        utc_date(F.col("n.written_at")).alias("on"))
    value = M.first_value(F.col("vals"))
    images = M.normalize(tags).where(F.col("tag").isin(M.SHARED_TAGS["study"], "00080020"))
    is_study = (F.col("tag") == M.SHARED_TAGS["study"]) & value.isNotNull()
    images = images.groupBy("instance_id").agg(
        F.collect_set(F.when(is_study, F.struct("subject_id", value.alias("study")))).alias("studies"),
        F.min(F.when(F.col("tag") == "00080020", dicom_date(value))).alias("on"))
    studies = images.select(F.explode("studies").alias("s"), "on").groupBy("s.subject_id", "s.study").agg(F.min("on").alias("on"))
    return visits.union(written).union(studies.select("subject_id", F.lit("study"), "study", "on")).where("patient IS NOT NULL")


def deidentified_patient_timeline(spark: SparkSession, data_dir: str, key: str = TEST_KEY,
                                  out_path: str | None = None) -> DataFrame:
    """One row per encounter, note and imaging study, with surrogates for ids, moved dates and days since the first event."""
    events = dated_events(*(read_table(spark, data_dir, name) for name in ("encounters", "notes", "dicom_tags")))
    # Added up per patient and joined, so that a patient with very many events is not ordered in one task.
    first = events.groupBy("patient").agg(F.min("on").alias("first"))

    def moved(day: str) -> Column:
        return F.date_add(day, day_offset(key, F.col("patient")))

    out_path = out_path or shared_dir(spark, "patient_timeline")
    write_table(events.join(first, "patient").select(
        surrogate(key, F.col("patient")).alias("patient_ref"), "kind", surrogate(key, F.col("event")).alias("event_ref"),
        moved("on").alias("event_date"), F.date_diff("on", "first").alias("day")), out_path)
    return spark.read.parquet(out_path)
