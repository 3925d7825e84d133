"""Declared schemas of the raw inputs, and the readers and writers the jobs use.

Reading with a declared schema keeps a job from silently accepting a renamed or retyped column, and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# DDL of every table a job reads, in file column order.
SCHEMAS: dict[str, str] = {
    "patients": (
        "patient_id BIGINT, mrn STRING, first_name STRING, last_name STRING, birth_date DATE, sex STRING, "
        "zip STRING, city STRING, phone STRING, email STRING, updated_at TIMESTAMP"
    ),
    "notes": (
        "note_id BIGINT, revision INT, patient_id BIGINT, encounter_id BIGINT, note_type STRING, author STRING, "
        "written_at TIMESTAMP, loaded_at TIMESTAMP, text STRING"
    ),
    "note_annotations": (
        "note_id BIGINT, revision INT, start_pos INT, end_pos INT, label STRING, annotator STRING"
    ),
    "encounters": (
        "encounter_id BIGINT, row_source_id BIGINT, patient_id BIGINT, mrn STRING, admit_ts TIMESTAMP, "
        "discharge_ts TIMESTAMP, event_type_code STRING, facility STRING, attending STRING, diagnosis_code STRING, "
        "zip STRING, total_charge DOUBLE, loaded_at TIMESTAMP"
    ),
    "deid_encounters": (
        "row_source_id BIGINT, encounter_ref STRING, patient_ref STRING, admit_ts TIMESTAMP, discharge_ts TIMESTAMP, "
        "event_type_code STRING, facility STRING, diagnosis_code STRING, total_charge DOUBLE"
    ),
    "field_dictionary": "dict_version INT, " + ", ".join(
        f"{c} STRING"
        for c in (
            "table_name field_name field_type description example include tags transformation target_deployment "
            "group_name flag ref_table ref_field is_primary is_unique risk_status risk_type transformation1 "
            "change_notes visible reviewed_on reviewed_by question extra_1 extra_2 extra_3"
        ).split()
    ),
    "tag_dictionary": "dict_version INT, " + ", ".join(
        f"{c} STRING"
        for c in (
            "tag name keyword requirement vr vm iii_flag present_in_data basic_profile transformation question "
            "risk_type risk_status transformation1 reviewed_on reviewed_by discussion safe_harbor"
        ).split()
    ),
    "dicom_tags": (
        "instance_id BIGINT, subject_id BIGINT, tag STRING, vr STRING, vals ARRAY<STRING>, received_at TIMESTAMP"
    ),
    "frames": (
        "video_id BIGINT, frame_idx INT, ts_ms BIGINT, width INT, height INT, channels INT, pixels BINARY"
    ),
    "detections": (
        "detection_id BIGINT, video_id BIGINT, kind STRING, start_ms BIGINT, end_ms BIGINT, x0 INT, y0 INT, "
        "x1 INT, y1 INT, confidence DOUBLE, detected_text STRING"
    ),
    "word_vectors": "token STRING, vector ARRAY<FLOAT>",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# Most tasks for each core that read a folder of text files.
TASKS_PER_CORE = 8


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (one ``<name>.parquet`` per table) with its declared schema."""
    reader = spark.read.format(fmt).options(**options)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(f"{data_dir.rstrip('/')}/{name}.{fmt}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files by line: ``(file_name, line_no, line)``.

    Lines are split at line feeds; a carriage return before the feed belongs to the break. ``line_no`` is 1-based
    within its file. Each file is read whole by one task (``wholetext``) so line numbers stay exact; the per-file
    split then runs as a generator inside that task, with no shuffle. Many small files share a task: a few tasks for each
    core read them all, so neither the tasks nor the files written from them grow with the number of files.
    """
    raw = spark.read.text(path, wholetext=True).coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.col("value"),
    )
    # A trailing line feed ends the last line; it does not open an empty one. It goes before the split, so that nothing has to
    # be found out from the whole text for each of its lines.
    whole = F.regexp_replace("value", r"\r?\n\z", "")
    lines = raw.select("file_name", F.posexplode(F.split(whole, "\r?\n", -1)).alias("pos", "line"))
    return lines.select(
        F.col("file_name"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_pipe_snapshots(spark: SparkSession, path: str, columns: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Pipe-delimited dictionary snapshots in ``path/dict_version=<n>/``: ``(rows, malformed)``.

    Fields are taken by position, every one as text, so a renamed header cannot shift a field; the first line of a file is
    its header. Blank fields come back as empty strings. Lines with another number of fields are not guessed at: they come
    back as ``malformed (dict_version, file_name, line_no, line, n_fields)``.
    """
    columns = list(columns)
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=False).select(
        F.col("dict_version").cast("int"), F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.posexplode(F.split("value", "\r?\n", -1)).alias("pos", "line"))
    fields = F.split("line", "[|]", -1)
    lines = files.where("pos > 0 AND line != ''").select(
        "dict_version", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", fields.alias("fields"))
    whole = F.size("fields") == len(columns)
    rows = lines.where(whole).select("dict_version", *(F.get("fields", i).alias(c) for i, c in enumerate(columns)))
    return rows, lines.where(~whole).select("dict_version", "file_name", "line_no", "line", F.size("fields").alias("n_fields"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Iterable[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` in ``fmt``, partitioned by ``partition_by``."""
    writer = df.write.format(fmt).mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)
