"""Dictionary typing, history, as-of recovery and publishing."""

import pytest
from pyspark.sql import functions as F

from veil.operators import dictionary as D
from veil.plans import dictionary as Dj
from veil.sources import SCHEMAS


def test_field_typing_on_made_up_rows(spark):
    cols = "dict_version INT, " + ", ".join(
        f"{c} STRING" for c in SCHEMAS["field_dictionary"].split(", ")[1:]
        for c in [c.split()[0]])
    names = [c.split()[0] for c in cols.split(", ")]
    base = {n: "" for n in names}

    def row(**kw):
        r = dict(base, dict_version=1, table_name="t", field_name="f")
        r.update(kw)
        return tuple(r[n] for n in names)

    # Made-up dictionary rows for the test, including dirty values.
    rows = [
        row(field_name=" a ", field_type="varchar(50)", include=" yes", transformation1="No change ",
            visible="YES", reviewed_on="2023-02-30"),
        row(field_name="b", field_type="BIGINT 8", include="NO", transformation="Random shift", flag="VALIDATION_ID_FIELD",
            reviewed_on="2023-05-10", ref_table=" patients ", ref_field=""),
        row(field_name="c", transformation1="Hash"),
        row(field_name="c", transformation1="Surrogate"),
    ]
    raw = spark.createDataFrame(rows, cols)
    typed = {r.field_name: r for r in D.field_rules(raw).collect()}
    assert set(typed) == {"a", "b"}
    a, b = typed["a"], typed["b"]
    assert (a.data_type, a.type_length, a.action, a.included, a.visible, a.reviewed_on) == \
        ("VARCHAR", 50, "KEEP", True, True, None)
    assert (b.data_type, b.type_length, b.action, b.included, b.is_validation_id, b.ref_table, b.ref_field) == \
        ("BIGINT", 8, "DATE_SHIFT", False, True, "patients", None)
    problems = {(r.element, r.problem) for r in D.validation_problems(raw, raw.limit(0).select(
        F.lit(1).alias("dict_version"), *[F.lit("").alias(c) for c in
                                          SCHEMAS["tag_dictionary"].split(", ")[1:]
                                          for c in [c.split()[0]]])).collect()}
    assert ("t.c", "DUPLICATE_KEY") in problems and ("t.c", "UNKNOWN_ACTION") in problems
    assert ("t.a", "BAD_DATE") in problems


def test_history_equals_published_and_as_of(spark, small_dir):
    history = Dj.dictionary_history(spark, small_dir)
    published = Dj.publish_dictionary_version(spark, small_dir)
    assert history.exceptAll(published).count() == 0 and published.exceptAll(history).count() == 0
    rules, _ = Dj.all_rules_and_versions(spark, small_dir)
    for v in (1, 2, 3):
        as_of = D.rules_as_of(history, v)
        snap = rules.filter(F.col("dict_version") == v).select("source", "element", *D.HISTORY_ATTRS)
        assert as_of.exceptAll(snap).count() == 0 and snap.exceptAll(as_of).count() == 0


def test_diff_against_python(spark, small_dir):
    rules, _ = Dj.all_rules_and_versions(spark, small_dir)
    rows = rules.collect()
    snap = {}
    for r in rows:
        snap.setdefault((r.source, r.dict_version), {})[r.element] = tuple(r[c] for c in D.DIFF_ATTRS)
    want = set()
    for source in ("field", "tag"):
        versions = sorted(v for s, v in snap if s == source)
        for old_v, new_v in zip(versions, versions[1:]):
            old, new = snap[(source, old_v)], snap[(source, new_v)]
            for k in set(old) | set(new):
                if k not in old:
                    want.add((source, new_v, k, "ADDED"))
                elif k not in new:
                    want.add((source, new_v, k, "REMOVED"))
                elif old[k] != new[k]:
                    want.add((source, new_v, k, "CHANGED"))
    got = {(r.source, r.to_version, r.element, r.change) for r in Dj.dictionary_diff(spark, small_dir).collect()}
    assert got == want


def test_unified_has_unique_keys(spark, small_dir):
    u = Dj.build_unified_dictionary(spark, small_dir)
    assert u.count() == u.select("modality", "container", "element").distinct().count()
    assert {r.modality for r in u.select("modality").distinct().collect()} == {"table", "dicom"}


def test_tag_normalisation(spark):
    from veil.functions.rules import normalize_tag

    # Made-up tag spellings for the test.
    df = spark.createDataFrame([("00100010",), ("(0010, 0010)",), ("0010,0010",), ("(0008,103e)",), ("bad",)], "t STRING")
    assert [r[0] for r in df.select(normalize_tag(F.col("t"))).collect()] == \
        ["00100010", "00100010", "00100010", "0008103E", None]


@pytest.mark.parametrize("text,expected", [("20210230", None), ("20200229", "2020-02-29"), ("2021.03.09", None)])
def test_dicom_dates(spark, text, expected):
    from veil.functions.rules import dicom_date

    got = spark.createDataFrame([(text,)], "t STRING").select(dicom_date(F.col("t")).cast("string")).first()[0]
    assert got == expected


def test_malformed_lines_of_dictionary_files_are_put_aside(spark, tmp_path):
    folder = tmp_path / "files" / "dict_version=3"
    folder.mkdir(parents=True)
    good = ["encounters", "zip", "VARCHAR(5)", "", "", "Yes", "", " no CHANGE "] + [""] * 11 + ["yes"] + [""] * 6
    lines = ["any|header", "|".join(good), "encounters|short", "|".join(good) + "|one too many", ""]
    (folder / "a.txt").write_bytes("\r\n".join(lines).encode())
    rules = Dj.load_field_dictionary(spark, str(tmp_path / "files"), str(tmp_path / "out")).collect()
    assert [(r.dict_version, r.table_name, r.field_name, r.type_length, r.action, r.included, r.visible) for r in rules] == [
        (3, "encounters", "zip", 5, "KEEP", True, True)]
    aside = spark.read.parquet(str(tmp_path / "out" / "malformed")).orderBy("line_no").collect()
    assert [(r.dict_version, r.file_name, r.line_no, r.n_fields) for r in aside] == [(3, "a.txt", 3, 2), (3, "a.txt", 4, 27)]
