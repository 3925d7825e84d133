"""Streaming note jobs: masking, daily identifier counts and late-note routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import entities as E
from veil.plans import notes as N
from veil.sources.tables import SCHEMAS
from veil.streaming.sinks import read_batches, run_available, write_batch

KEY = ["note_id", "revision"]
MASKED_SCHEMA = (
    "note_id BIGINT, revision INT, patient_id BIGINT, note_type STRING, masked_text STRING, n_entities INT, "
    "loaded_at TIMESTAMP"
)
ROUTED_SCHEMA = "note_id BIGINT, revision INT, loaded_at TIMESTAMP, lateness_days DOUBLE, route STRING"
COUNTS_SCHEMA = "day DATE, label STRING, n_spans BIGINT"


def note_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """Notes arriving as Parquet files in ``landing``, a few files per micro-batch."""
    return spark.readStream.schema(SCHEMAS["notes"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def new_revisions(spark: SparkSession, landing: str) -> DataFrame:
    """The stream of notes without repeats of a revision, however long ago it came.

    The keys seen so far are kept in the stream's state beside its checkpoint, so a batch costs the same however much has
    been delivered before, and a restart goes on with the same keys.
    """
    return note_stream(spark, landing).dropDuplicates(KEY)


def mask_batch(batch: DataFrame, patients: DataFrame) -> DataFrame:
    """Masked rows of one batch of notes (distinct revisions), with loaded_at."""
    df = N.masked(N.spans_of(E.registered_revisions(batch.select(*N.NOTE_COLS, "loaded_at"), patients)))
    return df.select("note_id", "revision", "patient_id", "note_type", "masked_text",
                     F.size("regions").cast("int").alias("n_entities"), "loaded_at")


def stream_mask_notes(spark: SparkSession, landing: str, patients: DataFrame, sink: str, checkpoint: str) -> None:
    """Mask notes as they land; a revision seen before is dropped by the stream's own state, and never masked again."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(mask_batch(batch, patients), sink, batch_id)

    run_available(new_revisions(spark, landing), process, checkpoint)


def read_masked_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, MASKED_SCHEMA).drop("batch_id")


def stream_late_note_quarantine(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                max_days: float = 14.0) -> None:
    """Route each new revision by its own timestamps: 'late' (loaded > ``max_days`` after writing) to a review
    table, the rest to the main table. Revisions already routed in an earlier batch are skipped."""
    def process(batch: DataFrame, batch_id: int) -> None:
        lateness = (F.unix_micros("loaded_at") - F.unix_micros("written_at")) / F.lit(86_400_000_000.0)
        routed = batch.select(*KEY, "loaded_at", lateness.alias("lateness_days")).withColumn(
            "route", F.when(F.col("lateness_days") > max_days, "late").otherwise("on_time")).cache()
        write_batch(routed.filter(F.col("route") == "late"), f"{sink}/review", batch_id)
        write_batch(routed.filter(F.col("route") == "on_time"), f"{sink}/main", batch_id)
        routed.unpersist()

    run_available(new_revisions(spark, landing), process, checkpoint)


def read_routed(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, f"{sink}/main", ROUTED_SCHEMA).unionByName(
        read_batches(spark, f"{sink}/review", ROUTED_SCHEMA)).drop("batch_id")


def stream_entity_counts(spark: SparkSession, landing: str, patients: DataFrame, table: str,
                         checkpoint: str) -> None:
    """Keep daily identifier counts by label current as notes land, late notes included.

    Repeated deliveries are dropped by the stream's own de-duplication state (kept in the checkpoint). Each batch
    adds its counts to the previous table version and writes a new version, so a replayed batch rewrites the same
    version from the same inputs.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        notes = batch.select(*N.NOTE_COLS, "written_at").filter(F.length("text") > 0)
        spans = E.explode_spans(N.spans_of(E.registered_revisions(notes, patients)).withColumn(
            "day", F.to_date("written_at")), key=KEY + ["day"]).dropDuplicates(
            KEY + ["start_pos", "end_pos", "label"])
        delta = spans.groupBy("day", "label").agg(F.count(F.lit(1)).alias("n_spans"))
        previous = latest_counts(spark, table, before=batch_id)
        merged = previous.unionByName(delta).groupBy("day", "label").agg(F.sum("n_spans").alias("n_spans"))
        write_batch(merged, table, batch_id)

    run_available(new_revisions(spark, landing), process, checkpoint)


def latest_counts(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest committed version of the counts table (optionally the newest before ``before``)."""
    versions = read_batches(spark, table, COUNTS_SCHEMA, before=before)
    top = versions.agg(F.max("batch_id").alias("top")).first()["top"]
    if top is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return versions.filter(F.col("batch_id") == top).drop("batch_id")
