"""Streaming DICOM de-identification with upsert by (instance_id, tag).

Each micro-batch is de-identified and merged into a stored table that keeps, per (instance_id, tag), the row with the latest
``received_at``. Re-sent instances therefore replace earlier rows, exact repeats and replayed batches change nothing, and
late arrivals with older timestamps never overwrite newer rows. A merge rewrites only the parts of the table it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import dicom as M
from veil.operators.merged_table import merge_batch, read_merged
from veil.sources.tables import SCHEMAS
from veil.streaming.sinks import run_available

TABLE_SCHEMA = "instance_id BIGINT, subject_ref STRING, tag STRING, vr STRING, vals ARRAY<STRING>, received_at TIMESTAMP"


def tag_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    return spark.readStream.schema(SCHEMAS["dicom_tags"]).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing)


def stream_deidentify_dicom(spark: SparkSession, landing: str, rules: DataFrame, key: str, table: str,
                            checkpoint: str) -> None:
    """De-identify DICOM elements as they land (rules static) and merge them into ``table``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        unknown = rules.filter(F.col("action") == "UNKNOWN")
        if M.normalize(batch).join(unknown, "tag", "left_semi").limit(1).count() > 0:
            raise ValueError("unknown de-identification action for a DICOM tag present in the data")
        out = M.apply_tag_actions(M.latest_elements(batch), rules, key)
        merge_batch(table, out, ["instance_id", "tag"], F.col("received_at"), TABLE_SCHEMA)

    run_available(tag_stream(spark, landing), process, checkpoint)


def current_view(spark: SparkSession, table: str) -> DataFrame:
    """One row per (instance_id, tag), from its latest delivery."""
    return read_merged(spark, table, TABLE_SCHEMA).drop("received_at")
