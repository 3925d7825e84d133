"""Masking of any table's text, with name lists, in DICOM comments and under the notes' own rules, against plain Python."""

import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from plain_masking import WORD, masked, regions, rule_spans
from veil.operators.entities import registered_revisions
from veil.operators.masking import IdentifierMasker, mask_column
from veil.operators.name_lists import all_known_names, with_listed_spans
from veil.plans import notes as N
from veil.plans import structured as S

# People, places and notes made up for these tests.
PATIENTS = [(1, "0012345678", "Ann", "Müller", "12345-6789", "Bad Ems"), (2, "99", None, "Lee", None, None),
            (3, "7777777777", "Bo", "Ek", "54321", "Oslo")]
TEXTS = [
    None, "", " \n", "ANN MÜLLER of bad ems, 12345, seen 3/9/2021 by Dr. Zoë Ström. Age 7, MRN: 0012345678.",
    "Lee's sister Bo  Ek called (555) 123-4567; Ek, Bo again. Bo\tEk Bo Ekman. 45 years old, page 12, AGE 9",
    "Transfer to north (east) clinic / St. Mary's  Hospital on 2021-02-30; a.b@c.org 😀 Carl May May Carl", "Müller, Ann-Müller, Ann",
]


@pytest.fixture(scope="module")
def patients(spark):
    return spark.createDataFrame(PATIENTS, "patient_id BIGINT, mrn STRING, first_name STRING, last_name STRING, zip STRING, city STRING")


def registry():
    return {r[0]: dict(zip(("mrn", "first_name", "last_name", "zip", "city"), r[1:])) for r in PATIENTS}


def test_any_column_is_masked_in_one_call(spark, patients, tmp_path):
    rows = [(i, subject, text) for i, text in enumerate(TEXTS) for subject in (1, 2, 3, 4, None)]
    # Columns named like those of the registry must not disturb anything.
    df = spark.createDataFrame(rows, "city BIGINT, who BIGINT, spans STRING")
    found = mask_column(df, "spans", None, patients, "who", "#", None, "n")
    assert found.columns == ["city", "who", "spans", "n"]
    assert "note" not in mask_column(df.withColumn("note", F.lit("")), "note", "out").columns
    want = []
    for i, who, text in rows:
        hidden = regions(rule_spans(text, registry().get(who)))
        want.append((i, who, masked(text, hidden, "#", None), len(hidden)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)

    patients.withColumns({c: F.lit(None).cast(t) for c, t in (("birth_date", "date"), ("sex", "string"), ("phone", "string"),
                                                              ("email", "string"), ("updated_at", "timestamp"))}
                         ).write.parquet(str(tmp_path / "patients"))
    stage = IdentifierMasker(textCol="spans", countCol="n", subjectCol="who", registryPath=str(tmp_path / "patients"), maskChar="#",
                             maskLength=0)
    stage.save(str(tmp_path / "stage"))
    again = IdentifierMasker.load(str(tmp_path / "stage")).transform(df)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want, key=str)


def listed(text, names):
    spans = set()
    for name in names:
        pattern = r"\s+".join(regex.escape(part) for part in name.split())
        spans |= {m.span() for m in regex.finditer(rf"(?i)(?<!{WORD}){pattern}(?!{WORD})", text or "", overlapped=True)}
    return spans


def test_listed_names_equal_one_pattern_per_name(spark):
    names = ["Bo Ek", "Ek, Bo", "St. Mary's Hospital", "North (East) Clinic", "Carl May", "May Carl", "Oslo", "  ", "?", "Müller, Ann", "May May"]
    entries = spark.createDataFrame([(n, "NAME") for n in names + names[:2]], "entry STRING, label STRING")
    texts = TEXTS + ["oslo Oslo osloer OSLO", "Carl May Carl May May Carl"]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING").repartition(3)
    for row in with_listed_spans(df, ["id"], "text", entries).collect():
        assert {(s.start_pos, s.end_pos) for s in row.listed} == listed(row.text, [n for n in names if regex.search(WORD, n)])
        assert all(row.text[s.start_pos:s.end_pos] == s.span_text for s in row.listed)


def test_name_list_layouts(spark, patients):
    encounters = spark.createDataFrame([("Dr. Eva Holm", "Oak Clinic"), ("Eva Holm", None), (None, "Oak Clinic")],
                                       "attending STRING, facility STRING")
    notes = spark.createDataFrame([("Falk, Ida MD",), ("Ida Falk",), (None,)], "author STRING")
    assert {tuple(r) for r in all_known_names(patients, encounters, notes).collect()} == {
        (n, "NAME") for n in ("Ann Müller", "Müller, Ann", "Bo Ek", "Ek, Bo", "Eva Holm", "Holm, Eva", "Ida Falk", "Falk, Ida")
    } | {("Oak Clinic", "LOCATION")}


def distinct_notes(spark, small_dir):
    notes = {(r.note_id, r.revision): r for r in spark.read.parquet(f"{small_dir}/notes.parquet").collect()}
    known = {r.patient_id: r.asDict() for r in spark.read.parquet(f"{small_dir}/patients.parquet").collect()}
    return notes, known


def test_notes_masked_with_name_lists(spark, small_dir):
    notes, known = distinct_notes(spark, small_dir)
    people = {(p["first_name"], p["last_name"]) for p in known.values() if p["first_name"]}
    encounters = spark.read.parquet(f"{small_dir}/encounters.parquet").collect()
    people |= {tuple(r.attending.split()[1:]) for r in encounters if r.attending}
    people |= {(r.author.split()[1], r.author.split(",")[0]) for r in notes.values() if r.author}
    names = {f"{a} {b}" for a, b in people} | {f"{b}, {a}" for a, b in people} | {r.facility for r in encounters}
    by_start = {}
    for name in names:
        by_start.setdefault(regex.match(rf"{WORD}+", name).group().lower(), []).append(name)
    added = 0
    for r in N.mask_notes_with_name_lists(spark, small_dir).collect():
        note = notes.pop((r.note_id, r.revision))
        own = rule_spans(note.text, known.get(note.patient_id))
        words = {w.lower() for w in regex.findall(rf"{WORD}+", note.text or "")}
        found = regions(own | listed(note.text, [n for w in words for n in by_start.get(w, [])]))
        assert r.masked_text == masked(note.text, found) and r.n_entities == len(found)
        assert r.n_added == sum(not any(a < end and start < b for a, b, _ in own) for start, end in found)
        added += r.n_added
    assert not notes and added > 0


def test_comments_of_dicom_metadata(spark, small_dir):
    _, known = distinct_notes(spark, small_dir)
    latest = {}
    for r in spark.read.parquet(f"{small_dir}/dicom_tags.parquet").collect():
        key = (r.instance_id, regex.sub("[^0-9A-F]", "", r.tag.upper()))
        if key not in latest or latest[key].received_at < r.received_at:
            latest[key] = r
    want = set()
    for (instance, tag), r in latest.items():
        if (r.vr or "").strip().upper() in ("LT", "ST", "UT"):
            for pos, value in enumerate(r.vals):
                found = regions(rule_spans(value, known.get(r.subject_id)))
                want.add((instance, tag, pos, masked(value, found), len(found)))
    assert {tuple(r) for r in S.mask_dicom_comments(spark, small_dir).collect()} == want and want


def test_notes_table_follows_its_rules(spark, small_dir):
    found = S.deidentify_notes_table(spark, small_dir)
    assert found.columns == ["note_id", "patient_id", "written_at", "text"]
    source = spark.read.parquet(f"{small_dir}/notes.parquet").collect()
    _, known = distinct_notes(spark, small_dir)
    want = sorted((r.note_id, hashlib.sha256(f"test-key|id|{r.patient_id}".encode()).hexdigest(),
                   str(masked(r.text, regions(rule_spans(r.text, known.get(r.patient_id)))))) for r in source)
    assert sorted((r.note_id, r.patient_id, str(r.text)) for r in found.collect()) == want
    rules = S.notes_rules(spark, small_dir)
    rules["text"]["action"] = "UNKNOWN"
    with pytest.raises(ValueError):
        S.deidentified_notes(N.read_table(spark, small_dir, "notes"), N.read_table(spark, small_dir, "patients"), rules, "k")


def test_notes_of_one_patient_are_dealt_to_many_tasks(spark, patients):
    notes = spark.createDataFrame([(i, 1, 1, "Ann") for i in range(200)], "note_id BIGINT, revision INT, patient_id BIGINT, text STRING")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = registered_revisions(notes, patients).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 200 and {r.last_name for r in rows} == {"Müller"} and len({r.task for r in rows}) > 1
