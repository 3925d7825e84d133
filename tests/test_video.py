"""Frame redaction against NumPy per frame, and detection matching rules."""

import numpy as np
from pyspark.sql import functions as F

from veil.operators import video as O
from veil.plans import video as V


def test_redaction_matches_numpy(spark, small_dir):
    boxes = {(r.video_id, r.frame_idx): r.boxes for r in V.frame_detection_boxes(spark, small_dir).collect()}
    frames = {(r.video_id, r.frame_idx): r for r in spark.read.parquet(f"{small_dir}/frames.parquet").collect()}
    red = V.redact_frames(spark, small_dir).collect()
    assert len(red) == len(frames)
    for r in red:
        f = frames[(r.video_id, r.frame_idx)]
        img = np.frombuffer(f.pixels, dtype=np.uint8).reshape(f.height, f.width, f.channels).copy()
        mask = np.zeros((f.height, f.width), dtype=bool)
        for b in boxes[(r.video_id, r.frame_idx)]:
            mask[b.y0:b.y1, b.x0:b.x1] = True
        img[mask] = 0
        assert r.pixels == img.tobytes()
        assert r.n_zeroed_pixels == int(mask.sum())


def test_boxes_against_python(spark, small_dir):
    det = spark.read.parquet(f"{small_dir}/detections.parquet").distinct().collect()
    frames = spark.read.parquet(f"{small_dir}/frames.parquet").select(
        "video_id", "frame_idx", "ts_ms", "width", "height").collect()
    got = {(r.video_id, r.frame_idx): [tuple(b) for b in r.boxes]
           for r in V.frame_detection_boxes(spark, small_dir).collect()}
    for f in frames:
        want = set()
        for d in det:
            if d.video_id != f.video_id or d.kind is None or d.kind.strip().lower() not in ("person", "face", "text"):
                continue
            if not (d.start_ms <= f.ts_ms < d.end_ms):
                continue
            x0, x1 = sorted((d.x0, d.x1))
            y0, y1 = sorted((d.y0, d.y1))
            x0, y0, x1, y1 = max(x0, 0), max(y0, 0), min(x1, f.width), min(y1, f.height)
            if x1 > x0 and y1 > y0:
                want.add((x0, y0, x1, y1))
        assert got[(f.video_id, f.frame_idx)] == sorted(want)


def test_hygiene_flags_repeats(spark, small_dir):
    h = V.detection_hygiene(spark, small_dir)
    det = spark.read.parquet(f"{small_dir}/detections.parquet")
    repeated = det.groupBy("detection_id").count().filter(F.col("count") > 1).count()
    assert h.filter(F.col("problem") == "REPEATED").count() == repeated


def test_coverage_counts_the_blanked_pixels(spark, small_dir):
    blanked = V.redact_frames(spark, small_dir).groupBy("video_id").agg(F.sum("n_zeroed_pixels").alias("n")).collect()
    sizes = {r["video_id"]: r["n"] for r in spark.read.parquet(f"{small_dir}/frames.parquet").groupBy("video_id").agg(
        F.sum(F.col("width") * F.col("height")).alias("n")).collect()}
    found = {r["video_id"]: r["zeroed_share"] for r in V.video_redaction_coverage(spark, small_dir).collect()}
    assert found == {r["video_id"]: r["n"] / sizes[r["video_id"]] for r in blanked}


def test_a_detection_costs_the_same_however_long_it_lasts(spark):
    frames = spark.createDataFrame([(1, i, t, 8, 8) for i, t in enumerate((0, 3000, 90_000, 4 * 10 ** 15))],
                                   "video_id BIGINT, frame_idx INT, ts_ms BIGINT, width INT, height INT")
    ranges = [(1, 0, 3001), (2, 2500, 9 * 10 ** 12), (3, -(2 ** 62), 2 ** 62), (4, 3001, 90_000), (5, 90_000, 90_001)]
    detections = spark.createDataFrame([(i, 1, a, b, 0, 0, i, i) for i, a, b in ranges],
                                       "detection_id BIGINT, video_id BIGINT, start_ms BIGINT, end_ms BIGINT, "
                                       "x0 INT, y0 INT, x1 INT, y1 INT")
    found = {r.frame_idx: sorted(r.detection_ids) for r in O.frame_boxes(frames, detections).collect()}
    assert found == {r.frame_idx: sorted(i for i, a, b in ranges if a <= r.ts_ms < b) for r in frames.collect()}


def test_pixels_are_not_shuffled(spark, small_dir):
    plan = V.redact_frames(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_broadcasts_are_bounded_in_rows_and_bytes(spark):
    from veil.operators.joins import bounded_broadcast

    table = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))

    def hinted(df):
        return "hint" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(table)) and hinted(bounded_broadcast(table.limit(0)))
    assert not hinted(bounded_broadcast(table, max_rows=99)) and not hinted(bounded_broadcast(table, max_bytes=99_000))
    assert hinted(bounded_broadcast(table.select("id"), max_bytes=800))
