"""Video redaction on decoded frames: match detections to frames by time, then blank their boxes.

Matching runs on frame keys only (no pixels): an interval join made an equi-join by cutting time into buckets, wider
ones for longer detections, so no video is compared against all of its detections in one task and a detection costs the
same however long it lasts. Pixels meet their boxes in one final join, and the
byte work runs in Arrow batches with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from veil.operators.joins import bounded_broadcast
from veil.session import ensure_checkpoint_dir

KINDS = ["person", "face", "text"]
BOX_TYPE = "array<struct<x0:int,y0:int,x1:int,y1:int>>"
# Width of the narrowest time buckets for the interval join, in milliseconds. Each next level doubles it.
BUCKET_MS = 2000
TOP_LEVEL = 51  # the widest bucket that a 64-bit number of milliseconds holds


def usable_detections(detections: DataFrame) -> DataFrame:
    """Distinct detections of a known kind (trimmed, lower-cased) with a non-empty time range."""
    d = detections.distinct().withColumn("kind", F.lower(F.trim("kind")))
    return d.filter(F.col("kind").isin(KINDS) & (F.col("end_ms") > F.col("start_ms")))


def frame_boxes(frame_keys: DataFrame, detections: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For frames ``(video_id, frame_idx, ts_ms, width, height)``: the distinct clipped boxes covering each.

    Returns one row per frame with at least one box: ``boxes`` (sorted by x0, y0, x1, y1) and ``detection_ids``.
    A detection's level is that of the narrowest buckets at least as wide as it is long, so it touches two of them at
    most. Frames are looked up on every level that occurs, by (video_id, level, bucket) plus the exact range predicate.
    """
    length = F.col("end_ms").cast("double") - F.col("start_ms")
    level = F.least(F.greatest(F.ceil(F.log2(length / bucket_ms)), F.lit(0)), F.lit(TOP_LEVEL)).cast("int")

    def bucket(ms: Column) -> Column:
        return F.floor(ms / (bucket_ms * F.pow(F.lit(2.0), "level")))

    det = detections.select(
        "video_id", "detection_id", "start_ms", "end_ms",
        F.least("x0", "x1").alias("bx0"), F.least("y0", "y1").alias("by0"),
        F.greatest("x0", "x1").alias("bx1"), F.greatest("y0", "y1").alias("by1"),
        level.alias("level"),
    )
    levels = [row["level"] for row in det.select("level").distinct().collect()]
    det = det.withColumn("bucket", F.explode(F.sequence(bucket(F.col("start_ms")), bucket(F.col("end_ms") - 1))))
    fk = frame_keys.withColumn("level", F.explode(F.lit(levels).cast("array<int>"))).withColumn("bucket", bucket(F.col("ts_ms")))
    j = fk.join(det, ["video_id", "level", "bucket"]).filter(
        (F.col("start_ms") <= F.col("ts_ms")) & (F.col("ts_ms") < F.col("end_ms")))
    box = F.struct(
        F.greatest("bx0", F.lit(0)).cast("int").alias("x0"), F.greatest("by0", F.lit(0)).cast("int").alias("y0"),
        F.least("bx1", "width").cast("int").alias("x1"), F.least("by1", "height").cast("int").alias("y1"),
    )
    j = j.withColumn("box", box).filter((F.col("box.x1") > F.col("box.x0")) & (F.col("box.y1") > F.col("box.y0")))
    return j.groupBy("video_id", "frame_idx").agg(
        F.array_sort(F.collect_set("box")).alias("boxes"),
        F.collect_set("detection_id").alias("detection_ids"),
    )


@pandas_udf(StructType([StructField("pixels", BinaryType()), StructField("n_zeroed_pixels", IntegerType())]))
def blank_boxes(pixels: pd.Series, width: pd.Series, height: pd.Series, channels: pd.Series,
                boxes: pd.Series) -> pd.DataFrame:
    """Zero every channel byte inside the boxes of each frame; count the pixels covered (each once)."""
    out_pixels = []
    out_counts = []
    for px, w, h, c, bx in zip(pixels, width, height, channels, boxes):
        if bx is None or len(bx) == 0:
            out_pixels.append(px)
            out_counts.append(0)
            continue
        img = np.frombuffer(px, dtype=np.uint8).reshape(int(h), int(w), int(c)).copy()
        mask = np.zeros((int(h), int(w)), dtype=bool)
        for b in bx:
            mask[b["y0"]:b["y1"], b["x0"]:b["x1"]] = True
        img[mask] = 0
        out_pixels.append(img.tobytes())
        out_counts.append(int(mask.sum()))
    return pd.DataFrame({"pixels": out_pixels, "n_zeroed_pixels": out_counts})


@pandas_udf(IntegerType())
def covered_pixels(width: pd.Series, height: pd.Series, boxes: pd.Series) -> pd.Series:
    """How many pixels of a frame lie inside its boxes, each counted once."""
    counts = []
    for w, h, found in zip(width, height, boxes):
        mask = np.zeros((int(h), int(w)), dtype=bool)
        for b in found:
            mask[b["y0"]:b["y1"], b["x0"]:b["x1"]] = True
        counts.append(int(mask.sum()))
    return pd.Series(counts, dtype="int32")


def redact(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Frames with their boxes blanked; frames without boxes pass through byte for byte.

    The pixels stay where they are and the boxes go to them, unless the boxes are too many to be sent to all tasks.
    """
    ensure_checkpoint_dir(frames.sparkSession)
    found = bounded_broadcast(boxes.select("video_id", "frame_idx", "boxes").checkpoint())
    j = frames.join(found, ["video_id", "frame_idx"], "left")
    j = j.withColumn("boxes", F.coalesce("boxes", F.array().cast(BOX_TYPE)))
    r = blank_boxes(F.col("pixels"), F.col("width"), F.col("height"), F.col("channels"), F.col("boxes"))
    cols = [c for c in frames.columns if c != "pixels"]
    return j.select(*cols, r.alias("r")).select(*cols, "r.pixels", "r.n_zeroed_pixels")


def hygiene(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Every problem of every detection: kinds, time ranges, boxes, missing videos and repeats."""
    size = frames.groupBy("video_id").agg(F.first("width").alias("w"), F.first("height").alias("h"))
    d = detections.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("detection_id")))
    d = d.join(size, "video_id", "left")
    k = F.lower(F.trim("kind"))
    corners_x = [F.col("x0"), F.col("x1")]
    corners_y = [F.col("y0"), F.col("y1")]
    outside = F.lit(False)
    for c in corners_x:
        outside = outside | (c < 0) | (c > F.col("w"))
    for c in corners_y:
        outside = outside | (c < 0) | (c > F.col("h"))
    problems = F.array_compact(F.array(
        F.when(F.col("kind").isNull(), F.lit("NULL_KIND")),
        F.when(F.col("kind").isNotNull() & ~k.isin(KINDS), F.lit("UNKNOWN_KIND")),
        F.when(F.col("end_ms") <= F.col("start_ms"), F.lit("EMPTY_TIME")),
        F.when((F.col("x1") < F.col("x0")) | (F.col("y1") < F.col("y0")), F.lit("INVERTED_BOX")),
        F.when(F.col("w").isNotNull() & F.coalesce(outside, F.lit(False)), F.lit("OUTSIDE_FRAME")),
        F.when(F.col("w").isNull(), F.lit("NO_FRAMES")),
        F.when(F.col("n_rows") > 1, F.lit("REPEATED")),
    ))
    return d.select("detection_id", "n_rows", F.explode(problems).alias("problem")).groupBy(
        "detection_id", "problem").agg(F.max("n_rows").cast("int").alias("n_rows"))
