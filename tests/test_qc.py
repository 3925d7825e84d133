"""QC checks must catch planted faults; an all-zero report proves nothing."""

from datetime import datetime, timedelta

from veil.operators import qc as Q

SRC = "row_source_id BIGINT, encounter_id BIGINT, patient_id BIGINT, admit_ts TIMESTAMP, facility STRING"
VEN = "row_source_id BIGINT, encounter_ref STRING, patient_ref STRING, admit_ts TIMESTAMP, facility STRING"


def test_planted_faults_are_found(spark):
    t0 = datetime(2021, 3, 9, 10, 0, 0)
    # Made-up source and vendor rows for the test, with one fault of each kind.
    src = spark.createDataFrame([
        (1, 10, 100, t0, "A"), (2, 11, 100, t0, "B"), (3, 12, 101, t0, "C"), (4, 13, 102, t0, "D"),
        (5, 14, 103, t0, "E"),
    ], SRC)
    ven = spark.createDataFrame([
        (1, "r10", "p100", t0 + timedelta(days=5), "A"),
        (2, "r11", "p100", t0 + timedelta(days=6), "B"),        # inconsistent shift for patient 100
        (3, "r12", "p101", t0, "C"),                             # unshifted
        (4, "13", "p102", t0 + timedelta(days=1, hours=2), "X"),  # ref equals id, fractional shift, changed value
        (4, "13", "p102", t0 + timedelta(days=1, hours=2), "X"),  # vendor repeat
        (6, "r99", "p101", t0 + timedelta(days=3), "F"),         # added record; patient ref shared with another id
    ], VEN)
    pairs = Q.paired_rows(src, ven, "row_source_id", src.columns, ven.columns)
    rules = [
        {"field_name": "admit_ts", "action": "DATE_SHIFT", "included": True},
        {"field_name": "encounter_id", "action": "SURROGATE", "included": True},
        {"field_name": "facility", "action": "KEEP", "included": True},
        {"field_name": "mrn", "action": "DROP", "included": False},
    ]
    checks = {r[0]: r for r in Q.transformation_checks(pairs, rules, ven.columns)}
    assert checks["admit_ts"][2:] == (5, 3)
    assert checks["encounter_id"][2:] == (5, 2)
    assert checks["facility"][2:] == (5, 2)
    assert checks["mrn"][2:] == (1, 0)
    rec = {(r.value, r.status) for r in Q.reconcile(src, ven, "row_source_id").collect()}
    assert rec == {(4, "ADDED"), (5, "LOST"), (6, "ADDED")}
    audit = {r.patient_id: r for r in Q.shift_audit(pairs, ["admit_ts"]).collect()}
    assert not audit[100].ok and audit[100].n_shifts == 2
    assert not audit[101].ok and not audit[102].ok
    coll = {(r.kind, r.value) for r in Q.surrogate_pairs(pairs, "patient_id", "patient_ref", "patient_id").collect()}
    assert coll == set()  # row 6 is unpaired, so its shared ref is not seen among pairs
