"""Reports, extracts and annotation layers against plain Python, on clean tables and on odd ones with nulls and repeats."""

import datetime as dt
import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from plain_masking import masked, regions, rule_spans
from veil.plans import analytics, qc, structured, video
from veil.plans import dictionary as D
from veil.plans import notes as N

COARSE = {"PATIENT": "NAME", "DOCTOR": "NAME", "HOSPITAL": "LOCATION", "CITY": "LOCATION", "ZIP": "LOCATION", "MRN": "ID",
          "PHONE": "CONTACT", "EMAIL": "CONTACT", "DATE": "DATE", "AGE": "AGE"}


class Tables:
    """The tables of one folder as Python rows, and what the rules find in the notes."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.known = spark, folder, {}
        people = {r.patient_id: r.asDict() for r in self["patients"]}
        self.notes = {(r.note_id, r.revision): r for r in self["notes"]}
        self.spans = {key: rule_spans(r.text, people.get(r.patient_id)) for key, r in self.notes.items()}

    def __getitem__(self, name):
        if name not in self.known:
            self.known[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet").collect()
        return self.known[name]

    def first_gold(self):
        """Per annotated revision, the name that sorts first and that annotator's spans."""
        found = defaultdict(set)
        for r in self["note_annotations"]:
            found[r.note_id, r.revision].add((r.annotator, r.start_pos, r.end_pos, r.label))
        return {key: (min(rows)[0], {row[1:] for row in rows if row[0] == min(rows)[0]}) for key, rows in found.items() if key in self.notes}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return Tables(spark, folder)


def rows(job, tables, **options):
    return sorted(map(tuple, job(tables.spark, tables.folder, **options).collect()), key=str)


def tag_of(row):
    return re.sub("[^0-9A-F]", "", row.tag.upper())


def kind_of(note_type):
    return "unknown" if note_type is None else note_type.strip(" ").lower().split()[0]


def test_documents_and_masks(tables):
    want = [(*k, 0, len(r.text), r.text, "document") for k, r in tables.notes.items() if r.text is not None]
    assert rows(N.note_documents, tables) == sorted(want, key=str)
    want = [(*k, masked(r.text, regions(tables.spans[k]), "#", 6)) for k, r in tables.notes.items()]
    assert rows(N.mask_with_char, tables) == sorted(want, key=str)


def test_entity_lists(tables):
    want = []
    for key, r in tables.notes.items():
        if r.text is not None:
            spans = sorted(tables.spans[key])
            want.append((*key, [r.text[a:b] for a, b, _ in spans], [label for *_, label in spans]))
    assert rows(N.entity_texts, tables) == sorted(want, key=str)
    first = [(*w[:2], (w[2] or [None])[0], (w[3] or [None])[0]) for w in want]
    assert rows(N.first_entity_per_note, tables) == sorted(first, key=str)


def test_gold_annotations(tables):
    want = {(*r[:6], COARSE.get(r.label)) for r in tables["note_annotations"]}
    assert rows(N.coarse_entity_labels, tables) == sorted(want, key=str)
    want = []
    for key, (name, spans) in tables.first_gold().items():
        text = tables.notes[key].text
        found = regions([(a, min(b, len(text or "")), c) for a, b, c in spans])
        want.append((*key, name, masked(text, found), len(found)))
    assert rows(N.mask_with_gold_spans, tables) == sorted(want, key=str)


def test_identifiers_that_masking_left(tables):
    want = set()
    for r in tables["note_annotations"]:
        key = r.note_id, r.revision
        if key in tables.notes and tables.notes[key].text is not None:
            covered = sum(max(0, min(b, r.end_pos) - max(a, r.start_pos)) for a, b in regions(tables.spans[key]))
            if covered < r.end_pos - r.start_pos:
                want.add((*key, r.start_pos, r.end_pos, r.label, r.end_pos - r.start_pos, covered))
    assert rows(N.residual_identifier_scan, tables) == sorted(want, key=str)


def test_latest_revisions(tables):
    revisions = defaultdict(set)
    for note_id, revision in tables.notes:
        revisions[note_id].add(revision)
    want = [(*tables.notes[i, max(found)], len(found)) for i, found in revisions.items()]
    assert rows(N.latest_note_revisions, tables) == sorted(want, key=str)


def test_token_vectors(tables):
    vectors = {r.token: r.vector for r in tables["word_vectors"]}
    found = N.token_vectors(tables.spark, tables.folder).collect()
    assert len(found) == N.note_tokens(tables.spark, tables.folder).count()
    for r in found:
        assert (r.vector, r.known) == (vectors.get(r.token.lower(), [0.0] * 32), r.token.lower() in vectors)


def test_note_counts(tables):
    spans, notes, texts = Counter(), Counter(), defaultdict(set)
    for key, found in tables.spans.items():
        kind = kind_of(tables.notes[key].note_type)
        for a, b, label in found:
            spans[kind, label] += 1
            texts[label].add(tables.notes[key].text[a:b])
        notes.update((kind, label) for label in {label for *_, label in found})
    assert rows(analytics.entity_counts_by_note_type, tables) == sorted(((*k, n, notes[k]) for k, n in spans.items()), key=str)
    about = dict(rows(analytics.approx_distinct_identifiers, tables))
    assert about.keys() == texts.keys() and all(abs(n - len(texts[k])) <= 0.05 * len(texts[k]) for k, n in about.items())

    lengths = defaultdict(list)
    for r in tables.notes.values():
        if r.text is not None:
            lengths[kind_of(r.note_type)].append(len(r.text))
    found = analytics.approx_note_length_quantiles(tables.spark, tables.folder).collect()
    assert {r.note_type: r.n_notes for r in found} == {k: len(v) for k, v in lengths.items()}
    for r in found:
        ordered = sorted(lengths[r.note_type])
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(n < value for n in ordered), sum(n <= value for n in ordered)
            assert below - 1 <= share * len(ordered) <= upto + 1 and value in ordered


def test_words_that_survive_masking(tables):
    words = Counter(w for key, r in tables.notes.items() for w in regex.findall(r"\p{L}+", masked(r.text, regions(tables.spans[key])) or "")
                    if regex.fullmatch(r"\p{Lu}\p{Ll}{2,}", w))
    want = sorted(words.items(), key=lambda w: (-w[1], w[0]))[:100]
    assert rows(analytics.frequent_unmasked_capitalized, tables) == sorted(want, key=str)


def test_rules_against_gold(tables):
    total, hit = Counter(), Counter()
    for key, (_, gold) in tables.first_gold().items():
        found = tables.spans[key]
        covered = {i for a, b, _ in found for i in range(a, b)}
        for a, b, label in gold:
            total["gold", label] += 1
            hit["gold", label] += covered.issuperset(range(a, b))
        for a, b, label in found:
            total["rule", label] += 1
            hit["rule", label] += any(a < d and c < b for c, d, _ in gold)
    want = [(*k, n, hit[k], hit[k] / n) for k, n in total.items()]
    assert rows(analytics.detection_vs_gold, tables) == sorted(want, key=str)


def test_agreement_of_annotators(tables):
    found = defaultdict(lambda: defaultdict(set))
    for r in tables["note_annotations"]:
        found[r.note_id, r.revision][r.annotator].add((r.start_pos, r.end_pos, r.label))
    count = defaultdict(lambda: [0, 0, 0, 0])
    for by_name in found.values():
        if len(by_name) > 1:
            first, second = (by_name[name] for name in sorted(by_name)[:2])
            for label in {s[2] for s in first | second}:
                own = [{s for s in spans if s[2] == label} for spans in (first, second)]
                for i, n in enumerate((1, len(own[0]), len(own[1]), len(own[0] & own[1]))):
                    count[label][i] += n
    want = [(label, *n, 2 * n[3] / (n[1] + n[2])) for label, n in count.items()]
    assert rows(analytics.annotator_agreement, tables) == sorted(want, key=str) and want


def test_registry_classes_and_links(tables):
    classes = Counter((p.birth_date and p.birth_date.year, p.sex and p.sex.strip(" ").upper(), p.zip and p.zip[:3]) for p in tables["patients"])
    assert rows(analytics.quasi_identifier_classes, tables) == sorted(((*k, n, n < 5) for k, n in classes.items()), key=str)
    group = {p.patient_id: {p.patient_id} for p in tables["patients"]}
    shared = defaultdict(list)
    for p in tables["patients"]:
        digits = re.sub("[^0-9]", "", p.phone or "")
        for kind, value in (("mrn", re.sub(r"\s", "", p.mrn or "").lstrip("0")), ("email", (p.email or "").strip(" ").lower()),
                            ("phone", digits[1:] if len(digits) == 11 and digits[0] == "1" else digits)):
            if value:
                shared[kind, value].append(p.patient_id)
    for members in shared.values():
        for other in members[1:]:
            if group[other] is not group[members[0]]:
                group[members[0]] |= group[other]
                for member in group[other]:
                    group[member] = group[members[0]]
    assert rows(analytics.patient_record_links, tables) == sorted(((i, min(g), len(g)) for i, g in group.items()), key=str)


def test_documents_masked_by_patterns(tables):
    kinds = (r"[A-Za-z0-9._+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}|(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9]{16}")
    want = [(r.doc_id, *(re.subn(kinds, "****", r.text) if r.text is not None else (None, 0))) for r in tables["documents"]]
    assert rows(analytics.mask_documents_patterns, tables) == sorted(want, key=str)


def test_coverage_of_the_dictionaries(tables):
    rules = {(r.table_name, r.field_name): r.action for r in D.latest_field_rules(tables.spark, tables.folder).collect()
             if r.table_name in ("encounters", "patients", "notes")}
    columns = {(t, c) for t in ("encounters", "patients", "notes") for c in tables[t][0].asDict()}
    want = [(*k, "NO_RULE" if k not in rules else "COVERED" if k in columns else "NO_DATA", rules.get(k)) for k in rules.keys() | columns]
    assert rows(D.field_coverage, tables) == sorted(want, key=str)
    seen, instances, subjects, values = Counter(), defaultdict(set), defaultdict(set), defaultdict(set)
    for r in tables["dicom_tags"]:
        seen[tag_of(r)] += 1
        instances[tag_of(r)].add(r.instance_id)
        subjects[tag_of(r)].add(r.subject_id)
        values[tag_of(r)].update(v for v in r.vals if v is not None)
    known = {r.tag for r in D.latest_tag_rules(tables.spark, tables.folder).collect()}
    want = [(t, seen[t], len(instances[t]), "NO_RULE" if t not in known else "COVERED" if seen[t] else "NO_DATA") for t in known | set(seen)]
    assert rows(D.tag_coverage, tables) == sorted(want, key=str)
    want = [(t, n, len(instances[t]), len(subjects[t])) for t, n in seen.items() if int(t[:4], 16) % 2]
    assert rows(structured.private_tag_inventory, tables) == sorted(want, key=str) and want
    for tag, n, about in rows(structured.approx_tag_value_cardinality, tables):
        assert n == seen.pop(tag) and abs(about - len(values[tag])) <= 0.05 * len(values[tag])
    assert not seen


def test_moved_dicom_dates(tables):
    latest = {}
    for r in tables["dicom_tags"]:
        if (r.instance_id, tag_of(r)) not in latest or latest[r.instance_id, tag_of(r)].received_at < r.received_at:
            latest[r.instance_id, tag_of(r)] = r

    def moved(value, subject):
        try:
            day = dt.datetime.strptime(value if re.fullmatch("[0-9]{8}", value or "") else "", "%Y%m%d")
        except ValueError:
            return None
        r = int(hashlib.sha256(f"test-key|{subject}".encode()).hexdigest()[:8], 16) % 730
        return (day + dt.timedelta(days=r - 365 if r < 365 else r - 364)).strftime("%Y%m%d")

    want = [(*k, pos, r.subject_id, v, moved(v, r.subject_id)) for k, r in latest.items() if (r.vr or "").strip().upper() == "DA"
            for pos, v in enumerate(r.vals)]
    assert rows(structured.shift_dicom_dates, tables) == sorted(want, key=str)


def test_extract_for_end_users(tables):
    for end_user in (True, False):
        found = structured.end_user_encounter_extract(tables.spark, tables.folder, end_user)
        assert ("attending" in found.columns) != end_user and "mrn" not in found.columns
        assert rows(structured.end_user_encounter_extract, tables, end_user=end_user) == sorted(
            (tuple(r[c] for c in found.columns) for r in tables["encounters"]), key=str)


def test_declared_keys(tables):
    want = []
    for r in D.latest_field_rules(tables.spark, tables.folder).collect():
        if r.table_name in ("encounters", "patients", "notes"):
            values = [row[r.field_name] for row in tables[r.table_name]]
            if r.is_primary:
                times = Counter(values)
                want.append((r.table_name, r.field_name, "PRIMARY", len(values), sum(v is None or times[v] > 1 for v in values)))
            if r.ref_field and r.ref_table in ("encounters", "patients", "notes"):
                known = {row[r.ref_field] for row in tables[r.ref_table]}
                filled = [v for v in values if v is not None]
                want.append((r.table_name, r.field_name, "REFERENCE", len(filled), sum(v not in known for v in filled)))
    assert rows(qc.check_declared_keys, tables) == sorted(want, key=str) and want


def test_vendor_report(tables):
    source = defaultdict(set)
    for r in tables["encounters"]:
        source[r.row_source_id].add(r)
    pairs = [(next(iter(source[v.row_source_id])), v) for v in tables["deid_encounters"] if len(source.get(v.row_source_id, ())) == 1]
    shared, ids = [], {}
    for field in ("encounter", "patient"):
        by_id, by_ref = defaultdict(set), defaultdict(set)
        for s, v in pairs:
            if s[f"{field}_id"] is not None and v[f"{field}_ref"] is not None:
                by_id[s[f"{field}_id"]].add(v[f"{field}_ref"])
                by_ref[v[f"{field}_ref"]].add(s[f"{field}_id"])
        shared += [(f"{field}_id", "ID_SPLIT", str(k), len(v)) for k, v in by_id.items() if len(v) > 1]
        shared += [(f"{field}_id", "REF_SHARED", k, len(v)) for k, v in by_ref.items() if len(v) > 1]
        ids[f"{field}_id"] = len({s[f"{field}_id"] for s, _ in pairs} - {None})
    assert [r[1:] for r in rows(qc.surrogate_collisions, tables)] == [r[1:] for r in sorted(shared, key=str)]
    report = {(r.check, r.element): r for r in qc.qc_vendor_encounters(tables.spark, tables.folder).collect()}
    for name, n in ids.items():
        found = report["ONE_TO_ONE", name]
        assert (found.n_checked, found.n_violations) == (n, sum(r[0] == name for r in shared))
    both = {r.row_source_id for t in ("encounters", "deid_encounters") for r in tables[t]} - {None}
    assert report["RECONCILE", "row_source_id"].n_checked == len(both)
    faults = sum(r.n_violations for r in report.values())
    assert faults > 0 and not any(r.accepted for r in report.values())


def test_video_job_equals_the_redaction_of_usable_detections(tables):
    found = video.redact_video_frames(tables.spark, tables.folder)
    other = video.redact_frames(tables.spark, tables.folder)
    same = found.select(other.columns)
    assert same.exceptAll(other).isEmpty() and found.count() == len(tables["frames"])
    kept = {(r.video_id, r.frame_idx): tuple(r)[2:6] for r in found.select(
        "video_id", "frame_idx", "ts_ms", "width", "height", "channels").collect()}
    assert kept == {(r.video_id, r.frame_idx): (r.ts_ms, r.width, r.height, r.channels) for r in tables["frames"]}
    assert found.agg(F.sum("n_zeroed_pixels")).first()[0] > 0
