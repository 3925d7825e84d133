"""Research releases, series and risk checks, obfuscation and dictionary changes, against plain Python."""

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import pytest

from plain_masking import regions, rule_spans
from veil.plans import dictionary as D
from veil.plans import notes as N
from veil.plans import qc, research

KEY = "test-key"
UTC = dt.timezone.utc


def ref(value):
    return None if value is None else hashlib.sha256(f"{KEY}|id|{value}".encode()).hexdigest()


def offset(subject):
    r = int(hashlib.sha256(f"{KEY}|{subject}".encode()).hexdigest()[:8], 16) % 730
    return dt.timedelta(days=r - 365 if r < 365 else r - 364)


def rows_of(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def real_date(text, *layouts):
    for layout in layouts:
        try:
            return dt.datetime.strptime(text, layout).date()
        except ValueError:
            continue
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    import os
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_obfuscated_notes(spark, small_dir):
    known = {r.patient_id: r.asDict() for r in rows_of(spark, small_dir, "patients")}
    notes = {(r.note_id, r.revision): r for r in rows_of(spark, small_dir, "notes")}
    shifted = 0
    for r in N.obfuscate_notes(spark, small_dir).collect():
        note = notes.pop((r.note_id, r.revision))
        spans = rule_spans(note.text, known.get(note.patient_id))
        parts, at, n = [], 0, 0
        for start, end in regions(spans):
            text = note.text[start:end]
            day = real_date(text, "%m/%d/%Y", "%Y-%m-%d", "%B %d, %Y") if (start, end, "DATE") in spans else None
            label = min((s, -e, name) for s, e, name in spans if start <= s and e <= end)[2]
            parts += [note.text[at:start], str(day + offset(note.patient_id)) if day else f"[{label}-{ref(text.lower())[:8]}]"]
            n, at = n + bool(day), end
        expected = None if note.text is None else "".join(parts) + note.text[at:]
        assert (r.obfuscated_text, r.patient_ref, r.n_shifted, r.n_replaced) == (
            expected, ref(note.patient_id), n, len(parts) // 2 - n)
        shifted += n
    assert not notes and shifted > 0


def latest_tags(rows):
    latest = {}
    for r in rows:
        key = (r.instance_id, re.sub("[^0-9A-F]", "", r.tag.upper()))
        if key not in latest or latest[key].received_at < r.received_at:
            latest[key] = r
    return latest


def expected_series(rows):
    images = defaultdict(dict)
    for (instance, tag), r in latest_tags(rows).items():
        images[instance][tag] = r
    series = defaultdict(list)

    def value(image, tag):
        return ((image[tag].vals or [None])[0] or "").strip(" ") or None if tag in image else None

    for image in images.values():
        series[value(image, "0020000E")].append(image)
    out = []
    for uid, members in series.items():
        raw = [value(i, "00200013") for i in members]
        numbers = Counter(int(n) for n in raw if n and re.fullmatch("[0-9]+", n) and int(n) > 0)
        mixed = int(len({r.subject_id for i in members for r in i.values()}) > 1) + sum(
            len({value(i, t) for i in members} - {None}) > 1 for t in ("0020000D", "00080060", "00280010", "00280011"))
        bad = sum(1 for i in members for r in i.values() if (r.vr or "").strip().upper() == "DA" for v in r.vals
                  if v and not (re.fullmatch("[0-9]{8}", v) and real_date(v, "%Y%m%d")))
        counts = (len(members) - numbers.total(), max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                  sum(n > 1 for n in numbers.values()), mixed, bad)
        out.append((uid, len(members), *counts, uid is not None and not any(counts)))
    return sorted(out, key=str)


def test_series_report(spark, folder):
    found = qc.dicom_series_qc(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == expected_series(rows_of(spark, folder, "dicom_tags"))


def test_recognisable_patients(spark, folder):
    def profiles(rows, person):
        found = defaultdict(set)
        for r in rows:
            if r[person] is not None:
                stay = r.discharge_ts - r.admit_ts if r.discharge_ts and r.admit_ts else None
                found[r[person]].add((r.facility, r.event_type_code, r.diagnosis_code, stay))
        return found

    source = profiles(rows_of(spark, folder, "encounters"), "patient_id")
    having = defaultdict(set)
    for person, own in source.items():
        for profile in own:
            having[profile].add(person)
    want = set()
    for person, own in profiles(rows_of(spark, folder, "deid_encounters"), "patient_ref").items():
        n = len(set.intersection(*(having[p] for p in own)))
        want.add((person, len(own), n, n == 1))
    assert {tuple(r) for r in qc.vendor_reidentification_risk(spark, folder).collect()} == want


def test_registry_in_which_nobody_stands_out(spark, folder):
    left, want = rows_of(spark, folder, "patients"), set()
    levels = [lambda y, s, z: (y, s, z and z[:3]), lambda y, s, z: (y and y // 10 * 10, s, z and z[:1]),
              lambda y, s, z: (y and y // 10 * 10, s, None), lambda y, s, z: (y and y // 10 * 10, None, None)]
    for level, form in enumerate(levels, 1):
        groups = defaultdict(list)
        for p in left:
            groups[form(p.birth_date and p.birth_date.year, p.sex and p.sex.strip(" ").upper(), p.zip)].append(p)
        want |= {(ref(p.patient_id), level, *values) for values, members in groups.items() if len(members) >= 5 for p in members}
        left = [p for members in groups.values() if len(members) < 5 for p in members]
    assert {tuple(r) for r in research.k_anonymous_registry(spark, folder).collect()} == want


def test_timeline(spark, folder):
    events = {}
    for r in rows_of(spark, folder, "encounters"):
        events["encounter", r.encounter_id] = (r.patient_id, r.admit_ts.astimezone(UTC).date())
    last = {}
    for r in rows_of(spark, folder, "notes"):
        if last.get(r.note_id, (0,))[0] <= r.revision:
            last[r.note_id] = (r.revision, r.patient_id, r.written_at.astimezone(UTC).date())
    found = [("encounter", e, *v) for (_, e), v in events.items()] + [("note", n, *v[1:]) for n, v in last.items()]
    dates, studies = defaultdict(list), defaultdict(set)
    for r in rows_of(spark, folder, "dicom_tags"):
        tag, value = re.sub("[^0-9A-F]", "", r.tag.upper()), ((r.vals or [None])[0] or "").strip(" ")
        if tag == "0020000D" and value:
            studies[r.subject_id, value].add(r.instance_id)
        if tag == "00080020" and re.fullmatch("[0-9]{8}", value) and real_date(value, "%Y%m%d"):
            dates[r.instance_id].append(real_date(value, "%Y%m%d"))
    found += [("study", s, p, min((d for i in images for d in dates[i]), default=None)) for (p, s), images in studies.items()]
    first = {}
    for _, _, patient, day in found:
        if day:
            first[patient] = min(day, first.get(patient, day))
    want = {(ref(p), kind, ref(e), day and day + offset(p), day and (day - first[p]).days) for kind, e, p, day in found if p is not None}
    assert {tuple(r) for r in research.deidentified_patient_timeline(spark, folder).collect()} == want


def test_impact_of_dictionary_changes(spark, folder):
    def rules(actions, table):
        return {(r.dict_version, f"{r.table_name}.{r.field_name}"): r for r in D.typed_field_rules(spark, folder, actions).collect()
                if (r.table_name == "notes") == table}

    every = rules(D.FIELD_ACTIONS, False) | rules(D.TEXT_FIELD_ACTIONS, True)
    fields = {k: "WITHHELD" if r.action == "DROP" or not (r.included and r.visible) else r.action for k, r in every.items()}
    tags = {(r.dict_version, r.tag): "WITHHELD" if r.action == "DROP" else r.action for r in D.typed_tag_rules(spark, folder).collect()}
    values = defaultdict(list)
    for table in ("encounters", "patients", "notes"):
        frame = spark.read.parquet(f"{folder}/{table}.parquet")
        rows = frame.collect()
        for c in frame.columns:
            values["field", f"{table}.{c}"] = [r.patient_id for r in rows if r[c] is not None]
    for r in rows_of(spark, folder, "dicom_tags"):
        values["tag", re.sub("[^0-9A-F]", "", r.tag.upper())] += [r.subject_id] * any(v is not None for v in r.vals)
    want = set()
    for source, known, table in (("field", fields, "field_dictionary"), ("tag", tags, "tag_dictionary")):
        versions = sorted({r.dict_version for r in rows_of(spark, folder, table)})
        for (kind, element), people in values.items():
            for before, after in zip(versions, versions[1:]):
                old, new = (known.get((v, element), "WITHHELD") for v in (before, after))
                if kind == source and old != new:
                    want.add((source, after, element, old, new, len(people), len(set(people) - {None})))
    assert {tuple(r) for r in D.dictionary_change_impact(spark, folder).collect()} == want and want
