"""Video jobs: boxes per frame, redacted frames, detection hygiene and redaction coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators import video as V
from veil.session import shared_dir
from veil.sources import read_table, write_table

QUARANTINED = ["NULL_KIND", "UNKNOWN_KIND", "EMPTY_TIME"]


def frame_keys(frames: DataFrame) -> DataFrame:
    return frames.select("video_id", "frame_idx", "ts_ms", "width", "height")


def frame_detection_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every frame, the sorted distinct person, face and text boxes to hide (empty when none)."""
    frames = read_table(spark, data_dir, "frames")
    keys = frame_keys(frames)
    boxes = V.frame_boxes(keys, V.usable_detections(read_table(spark, data_dir, "detections")))
    j = keys.join(boxes, ["video_id", "frame_idx"], "left")
    return j.select("video_id", "frame_idx", "ts_ms",
                    F.coalesce("boxes", F.array().cast(V.BOX_TYPE)).alias("boxes"))


def redacted_frames(spark: SparkSession, data_dir: str, detections: DataFrame | None = None) -> DataFrame:
    frames = read_table(spark, data_dir, "frames")
    det = V.usable_detections(detections if detections is not None else read_table(spark, data_dir, "detections"))
    return V.redact(frames, V.frame_boxes(frame_keys(frames), det))


def redact_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame with its detected boxes blanked, and the number of pixels blanked."""
    return redacted_frames(spark, data_dir).select("video_id", "frame_idx", "pixels", "n_zeroed_pixels")


def detection_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every detection: bad kinds, empty time ranges, inverted or out-of-frame boxes, repeats."""
    return V.hygiene(read_table(spark, data_dir, "detections"), read_table(spark, data_dir, "frames"))


def redact_video_frames(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The video job: quarantine unusable detections, redact every frame, write frames partitioned by video."""
    out_path = out_path or shared_dir(spark, "redacted_video")
    detections = read_table(spark, data_dir, "detections")
    frames = read_table(spark, data_dir, "frames")
    bad = V.hygiene(detections, frames).filter(F.col("problem").isin(QUARANTINED)).select("detection_id").distinct()
    write_table(detections.join(bad, "detection_id", "left_semi"), f"{out_path}/quarantine")
    usable = detections.join(bad, "detection_id", "left_anti")
    out = redacted_frames(spark, data_dir, usable).select(
        "video_id", "frame_idx", "ts_ms", "width", "height", "channels", "pixels", "n_zeroed_pixels")
    write_table(out, f"{out_path}/frames", partition_by=["video_id"])
    back = spark.read.parquet(f"{out_path}/frames")
    return back.select(F.col("video_id").cast("bigint"), "frame_idx", "ts_ms", "width", "height", "channels",
                       "pixels", "n_zeroed_pixels")


def video_redaction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: frames, frames redacted, share of pixels blanked and detections used."""
    frames = read_table(spark, data_dir, "frames")
    keys = frame_keys(frames)
    boxes = V.frame_boxes(keys, V.usable_detections(read_table(spark, data_dir, "detections")))
    red = keys.join(boxes, ["video_id", "frame_idx"], "left").select(
        "video_id", "width", "height", F.when(F.col("boxes").isNull(), 0).otherwise(V.covered_pixels(
            "width", "height", F.coalesce("boxes", F.array().cast(V.BOX_TYPE)))).alias("n_zeroed_pixels"))
    per_video = red.groupBy("video_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_frames"),
        F.count_if(F.col("n_zeroed_pixels") > 0).cast("int").alias("n_frames_redacted"),
        (F.sum("n_zeroed_pixels") / F.sum(F.col("width") * F.col("height"))).alias("zeroed_share"),
    )
    used = boxes.select("video_id", F.explode("detection_ids").alias("d")).groupBy("video_id").agg(
        F.countDistinct("d").cast("int").alias("n_detections"))
    return per_video.join(used, "video_id", "left").select(
        "video_id", "n_frames", "n_frames_redacted", "zeroed_share",
        F.coalesce("n_detections", F.lit(0)).alias("n_detections"))
