"""Keyed offsets and surrogates, dictionary-driven table and DICOM de-identification."""

import hashlib

from pyspark.sql import functions as F

from veil.plans import structured as S

KEY = "test-key"


def py_offset(subject):
    h = int(hashlib.sha256(f"{KEY}|{subject}".encode()).hexdigest()[:8], 16)
    r = h % 730
    return r - 365 if r < 365 else r - 364


def test_shift_encounter_dates(spark, small_dir):
    rows = S.shift_encounter_dates(spark, small_dir, KEY).collect()
    assert rows
    per_patient = {}
    for r in rows:
        if r.patient_id is None:
            assert r.offset_days is None and r.admit_shifted is None
            continue
        assert r.offset_days == py_offset(r.patient_id) and r.offset_days != 0 and abs(r.offset_days) <= 365
        per_patient.setdefault(r.patient_id, set()).add(r.offset_days)
    assert all(len(v) == 1 for v in per_patient.values())
    enc = {r.encounter_id: r for r in spark.read.parquet(f"{small_dir}/encounters.parquet").collect()}
    for r in rows:
        src = enc[r.encounter_id]
        if r.discharge_shifted is not None and r.admit_shifted is not None:
            assert r.discharge_shifted - r.admit_shifted == src.discharge_ts - src.admit_ts


def test_surrogates_match_python_and_are_distinct(spark, small_dir):
    rows = S.surrogate_patient_ids(spark, small_dir, KEY).collect()
    for r in rows:
        assert r.surrogate == hashlib.sha256(f"{KEY}|id|{r.patient_id}".encode()).hexdigest()
    assert len({r.surrogate for r in rows}) == len(rows)


def test_deidentify_encounters_columns(spark, small_dir, tmp_path):
    df = S.deidentify_encounters(spark, small_dir, KEY, out_path=str(tmp_path / "enc"))
    assert df.columns == ["row_source_id", "encounter_id", "patient_id", "admit_ts", "discharge_ts",
                          "event_type_code", "facility", "diagnosis_code", "total_charge"]
    src = spark.read.parquet(f"{small_dir}/encounters.parquet")
    assert df.count() == src.count()
    pats = S.deidentify_patients(spark, small_dir, KEY, out_path=str(tmp_path / "pat"))
    assert pats.columns == ["patient_id", "birth_date", "sex"]
    # surrogates agree across tables
    assert df.select("patient_id").join(pats.select("patient_id"), "patient_id").limit(1).count() == 1


def test_unknown_action_fails(spark):
    import pytest

    from veil.operators.structured import deidentify_table

    df = spark.createDataFrame([(1, "x")], "id BIGINT, v STRING")
    rules = {"id": {"action": "KEEP", "included": True, "visible": True},
             "v": {"action": "UNKNOWN", "included": True, "visible": True}}
    with pytest.raises(ValueError):
        deidentify_table(df, rules, "id", KEY)


def test_deidentify_dicom_latest_and_actions(spark, small_dir, tmp_path):
    out = S.deidentify_dicom_metadata(spark, small_dir, KEY, out_path=str(tmp_path / "dicom"))
    assert out.count() == out.select("instance_id", "tag").distinct().count()
    tags = {r.tag for r in out.select("tag").distinct().collect()}
    assert "00100010" not in tags  # patient name is removed by the shipped rules
    safe = S.safe_harbor_dicom_metadata(spark, small_dir, KEY, out_path=str(tmp_path / "safe"))
    flagged = safe.filter(F.col("tag") == "00100010")
    assert flagged.count() > 0 and flagged.filter(F.col("vals").isNotNull()).count() == 0


def test_encounters_are_checked_when_written(spark, small_dir, monkeypatch):
    """Dates that are not moved fail the job."""
    import pytest

    from veil.operators import structured as O

    monkeypatch.setattr(O, "shift_timestamp", lambda ts, days: ts)
    with pytest.raises(ValueError, match="broken"):
        S.deidentify_encounters(spark, small_dir, KEY)
