"""Tables that are kept current: merges touch only their parts, streams survive restarts and repeat nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from plain_masking import masked, regions, rule_spans
from veil.operators.merged_table import latest_version, merge_batch, read_merged
from veil.plans import notes as N
from veil.plans import structured as S
from veil.streaming import dicom, notes

SCHEMA = "id BIGINT, version INT, value STRING"


def test_merges_keep_the_newest_row_and_leave_other_parts_alone(spark, tmp_path):
    target = str(tmp_path / "table")

    def merge(rows):
        return merge_batch(target, spark.createDataFrame(rows, SCHEMA), ["id"], F.col("version"), SCHEMA, parts=16)

    merge([(i, 1, "a") for i in range(200)] + [(None, 1, None)])
    before = latest_version(spark, target)[1]
    assert merge([(7, 2, "b"), (7, 3, "c"), (7, 3, "c"), (8, 0, "old"), (500, 1, "new")]) <= 3
    after = latest_version(spark, target)[1]
    assert sum(before.get(p) != f for p, f in after.items()) <= 3
    want = {(i, 1, "a") for i in range(200) if i != 7} | {(7, 3, "c"), (500, 1, "new"), (None, 1, None)}
    for _ in range(2):
        found = [tuple(r) for r in read_merged(spark, target, SCHEMA).collect()]
        assert set(found) == want and len(found) == len(want)
        merge([(7, 3, "other"), (7, 2, "b")])
    assert merge([]) == 0


def latest_notes(spark, folder):
    known = {r.patient_id: r.asDict() for r in spark.read.parquet(f"{folder}/patients.parquet").collect()}
    every = {(r.note_id, r.revision): r for r in spark.read.parquet(f"{folder}/notes.parquet").collect()}
    return every, {key: regions(rule_spans(r.text, known.get(r.patient_id))) for key, r in every.items()}


def test_masked_notes_stay_current(spark, small_dir, tmp_path):
    every, hidden = latest_notes(spark, small_dir)
    top = {}
    for note_id, revision in sorted(every):
        top[note_id] = (note_id, revision)
    want = {(*key, every[key].patient_id, masked(every[key].text, hidden[key]), len(hidden[key]) if every[key].text else 0)
            for key in top.values()}
    found = N.upsert_masked_notes(spark, small_dir, str(tmp_path / "target")).collect()
    assert {tuple(r)[:5] for r in found} == want and len(found) == len(want)


def test_note_streams_survive_restarts_and_repeats(spark, small_dir, tmp_path):
    every, hidden = latest_notes(spark, small_dir)
    patients = spark.read.parquet(f"{small_dir}/patients.parquet")
    landing = str(tmp_path / "landing")
    table = spark.read.parquet(f"{small_dir}/notes.parquet")
    jobs = [lambda: notes.stream_mask_notes(spark, landing, patients, str(tmp_path / "masked"), str(tmp_path / "c1")),
            lambda: notes.stream_late_note_quarantine(spark, landing, str(tmp_path / "routed"), str(tmp_path / "c2")),
            lambda: notes.stream_entity_counts(spark, landing, patients, str(tmp_path / "counts"), str(tmp_path / "c3"))]
    # Two deliveries; the second repeats part of the first.
    for delivery in ("revision = 1 OR note_id % 2 = 0", "revision > 1 OR note_id % 3 = 0"):
        table.where(delivery).write.mode("append").parquet(landing)
        for job in jobs:
            job()
    found = notes.read_masked_sink(spark, str(tmp_path / "masked")).collect()
    assert len(found) == len(every)
    for r in found:
        assert r.masked_text == masked(every[r.note_id, r.revision].text, hidden[r.note_id, r.revision])
    routed = {(r.note_id, r.revision): r.route for r in notes.read_routed(spark, str(tmp_path / "routed")).collect()}
    assert routed == {k: "late" if r.loaded_at - r.written_at > dt.timedelta(days=14) else "on_time" for k, r in every.items()}
    assert set(routed.values()) == {"late", "on_time"}
    counts = {}
    patient = {r.patient_id: r.asDict() for r in patients.collect()}
    for r in every.values():
        for _, _, label in rule_spans(r.text, patient.get(r.patient_id)):
            day = r.written_at.astimezone(dt.timezone.utc).date()
            counts[day, label] = counts.get((day, label), 0) + 1
    assert {(r.day, r.label): r.n_spans for r in notes.latest_counts(spark, str(tmp_path / "counts")).collect()} == counts


def test_dicom_stream_equals_the_batch_job(spark, small_dir, tmp_path):
    tags, landing = spark.read.parquet(f"{small_dir}/dicom_tags.parquet"), str(tmp_path / "landing")
    for delivery in ("instance_id % 2 = 0", "instance_id % 3 < 2", "instance_id % 2 = 1"):
        tags.where(delivery).coalesce(2).write.mode("append").parquet(landing)
        dicom.stream_deidentify_dicom(spark, landing, S.tag_rule_table(spark, small_dir), "k", str(tmp_path / "table"), str(tmp_path / "c"))
    found, other = dicom.current_view(spark, str(tmp_path / "table")), S.deidentify_dicom_metadata(spark, small_dir, "k")
    assert found.exceptAll(other.select(found.columns)).isEmpty() and found.count() == other.count()
    assert len(os.listdir(str(tmp_path / "table" / "versions"))) >= 3
