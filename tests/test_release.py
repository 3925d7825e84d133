"""The common release of all tables: its report, planted faults and repeated runs; and where identifiers are found."""

import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from plain_masking import whole_words
from veil.functions.rules import FIELD_ACTIONS, TEXT_FIELD_ACTIONS
from veil.operators import structured as S
from veil.plans import release
from veil.plans import structured as P
from veil.plans.dictionary import latest_field_rules, latest_tag_rules

KEY = "k1"


def actions_of(spark, folder):
    found = {("dicom", r.tag): r.action for r in latest_tag_rules(spark, folder).collect()}
    for table in ("encounters", "patients", "notes"):
        rules = latest_field_rules(spark, folder, table, TEXT_FIELD_ACTIONS if table == "notes" else FIELD_ACTIONS)
        found |= {(table, r.field_name): r.action for r in rules.collect()}
    return found


def test_release_is_published_once_and_reported(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    report = {(r.container, r.element): r for r in release.release_deidentified_tables(spark, small_dir, KEY, store, "first").collect()}
    tables = release.published_release(spark, store, "first")
    alone = {"encounters": P.deidentify_encounters, "patients": P.deidentify_patients, "notes": P.deidentify_notes_table,
             "dicom": P.deidentify_dicom_metadata}
    for name, job in alone.items():
        other = job(spark, small_dir, KEY)
        same = tables[name].select(other.columns)
        assert same.exceptAll(other).isEmpty() and other.exceptAll(same).isEmpty()

    actions = actions_of(spark, small_dir)
    assert all(r.action == actions.get(element) for element, r in report.items())
    for table in ("encounters", "patients", "notes"):
        source = spark.read.parquet(f"{small_dir}/{table}.parquet")
        assert {e for c, e in report if c == table} == set(source.columns)
        for c in source.columns:
            r = report[table, c]
            assert r.released == (c in tables[table].columns) and r.n_rows == (source.count() if r.released else 0)
            if r.action == "KEEP" or not r.released:
                assert r.n_changed == 0
            elif r.action in ("SURROGATE", "DATE_SHIFT"):
                usable = F.col(c).isNotNull() & F.col("patient_id").isNotNull()
                lost = F.col(c).isNotNull() & F.col("patient_id").isNull()
                assert r.n_changed == source.where(usable | lost).count()
    rows = Counter(r.tag for r in tables["dicom"].collect())
    present = {re.sub("[^0-9A-F]", "", r.tag.upper()) for r in spark.read.parquet(f"{small_dir}/dicom_tags.parquet").collect()}
    assert {e for c, e in report if c == "dicom"} == present
    assert all(report["dicom", tag].n_rows == rows[tag] and report["dicom", tag].released == (tag in rows) for tag in present)

    manifest = spark.read.parquet(f"{store}/published/first").first()
    release.release_deidentified_tables(spark, small_dir, KEY, store, "first")
    assert spark.read.parquet(f"{store}/published/first").first() == manifest


def test_a_broken_rule_publishes_nothing(spark, small_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    monkeypatch.setattr(S, "surrogate", lambda key, value: value.cast("string"))
    with pytest.raises(ValueError, match="broken"):
        release.release_deidentified_tables(spark, small_dir, KEY, store, "faulty")
    assert release.published_release(spark, store, "faulty") is None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_identifying_elements(spark, data_root, name):
    folder = f"{data_root}/{name}"
    actions = actions_of(spark, folder)
    patterns = {}
    for p in spark.read.parquet(f"{folder}/patients.parquet").collect():
        own = p.asDict() | {"zip": p.zip and p.zip[:5], "birth_date": p.birth_date and p.birth_date.strftime("%Y%m%d")}
        patterns[p.patient_id] = [(f, regex.compile(whole_words(own[f]))) for f in release.REGISTRY_FIELDS if len(own[f] or "") >= 3]
    rows, hits = Counter(), Counter()

    def look(element, patient, values):
        values = [v for v in values if v is not None]
        if patient in patterns and values:
            rows[element] += 1
            for field, pattern in patterns[patient]:
                hits[element, field] += any(pattern.search(v) for v in values)

    for table in ("encounters", "notes"):
        frame = spark.read.parquet(f"{folder}/{table}.parquet")
        for r in frame.collect():
            for c, kind in frame.dtypes:
                if kind == "string":
                    look((table, c), r.patient_id, [r[c]])
    for r in spark.read.parquet(f"{folder}/dicom_tags.parquet").collect():
        look(("dicom", re.sub("[^0-9A-F]", "", r.tag.upper())), r.subject_id, r.vals)
    want = {(*e, f, rows[e], n, actions.get(e)) for (e, f), n in hits.items() if n}
    assert {tuple(r) for r in release.discover_identifying_elements(spark, folder).collect()} == want
