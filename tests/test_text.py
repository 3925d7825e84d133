"""Text layers and rule spans, checked against brute-force Python over small rows and the smallest tables."""

import time

import regex

from pyspark.sql import functions as F

from veil.functions.patterns import NOTE_RULES, SENTENCE
from veil.operators import entities as E
from veil.operators import text as T
from veil.plans import notes as N
from veil.sources import tables
from veil.sources.tables import read_lines

# Made-up notes for the tests, with odd rows: null, empty, blank, CRLF, emoji, accents, abbreviations.
ODD_NOTES = [
    (1, 1, "Seen by Dr. Ann Lee on 3/9/2021. Patient Bo Ek is a 56 year old!  MRN: 1234567\nNext line 2.5 mg."),
    (2, 1, None),
    (3, 1, ""),
    (4, 1, "   "),
    (5, 1, "Ms. Zoë Ørsted 😀 called (555) 123-4567 or 555.123.4567; email zoë.ørsted@exämple.org.\r\nAge 42."),
    (6, 1, "\n\nDr.\nSmith met Mr. Brown on March 9, 2021 and 2021-03-09? Yes. follow-up 3/9/2021"),
]
SCHEMA = "note_id BIGINT, revision INT, text STRING"


def py_pattern(java_pattern: str) -> str:
    """Java spells code points \\x{hhhh} and the end of input \\z; the regex module wants \\uhhhh and \\Z."""
    out = regex.sub(r"\\x\{([0-9A-Fa-f]{4})\}", lambda m: "\\u" + m.group(1), java_pattern)
    return out.replace(r"\z", r"\Z")


def test_sentences_cover_text(spark):
    df = spark.createDataFrame(ODD_NOTES, SCHEMA)
    rows = T.split_sentences(df).collect()
    by_note = {}
    for r in sorted(rows, key=lambda r: (r.note_id, r.sentence_idx)):
        by_note.setdefault(r.note_id, []).append(r)
    texts = {n: t for n, _, t in ODD_NOTES}
    for note_id, sents in by_note.items():
        text = texts[note_id]
        assert "".join(s.sentence for s in sents) == text
        pos = 0
        for s in sents:
            assert s.start_pos == pos and s.end_pos > s.start_pos
            assert text[s.start_pos:s.end_pos] == s.sentence
            pos = s.end_pos
    assert set(by_note) == {1, 4, 5, 6}
    first = [s.sentence for s in by_note[1]]
    assert first[0] == "Seen by Dr. Ann Lee on 3/9/2021. "
    assert first[1] == "Patient Bo Ek is a 56 year old!  "
    assert first[2] == "MRN: 1234567\n"
    assert by_note[6][0].sentence == "\n\n" and by_note[6][1].sentence == "Dr.\n"


def test_sentence_pattern_matches_python(spark):
    df = spark.createDataFrame(ODD_NOTES, SCHEMA)
    rows = T.split_sentences(df).collect()
    got = sorted((r.note_id, r.start_pos, r.end_pos) for r in rows)
    pat = regex.compile(py_pattern(SENTENCE))
    want = []
    for note_id, _, text in ODD_NOTES:
        if not text:
            continue
        for m in pat.finditer(text):
            if m.end() > m.start():
                want.append((note_id, m.start(), m.end()))
    assert got == sorted(want)


def test_tokens_offsets_and_coverage(spark):
    df = spark.createDataFrame(ODD_NOTES, SCHEMA)
    toks = T.tokenize(T.split_sentences(df)).collect()
    texts = {n: t for n, _, t in ODD_NOTES}
    for t in toks:
        assert texts[t.note_id][t.start_pos:t.end_pos] == t.token
        assert not t.token.isspace()
    words = [t.token for t in toks if t.note_id == 6]
    assert "follow-up" in words and "3/9/2021" in words and "2021-03-09" in words
    # tokens plus whitespace rebuild each text
    for note_id, _, text in ODD_NOTES:
        if not text:
            continue
        mine = sorted((t.start_pos, t.end_pos) for t in toks if t.note_id == note_id)
        rest = "".join(c for i, c in enumerate(text) if not any(s <= i < e for s, e in mine))
        assert rest.strip() == ""


def brute_spans(text, registry):
    out = set()
    for label, p in NOTE_RULES.items():
        for m in regex.finditer(p, text):
            out.add((m.start(), m.end(), label, m.group()))
    for value, label in registry:
        if not value:
            continue
        p = r"(?<![\p{L}\p{M}\p{N}])" + regex.escape(value) + r"(?![\p{L}\p{M}\p{N}])"
        for m in regex.finditer(p, text, flags=regex.IGNORECASE):
            out.add((m.start(), m.end(), label, m.group()))
    return out


def test_entity_spans_match_brute_force(spark, small_dir):
    got = {(r.note_id, r.revision, r.start_pos, r.end_pos, r.label, r.span_text)
           for r in N.entity_spans(spark, small_dir).collect()}
    notes = N.distinct_notes(spark, small_dir).filter(F.length("text") > 0)
    reg = E.registry_values(spark.read.parquet(f"{small_dir}/patients.parquet"))
    rows = notes.join(reg, "patient_id", "left").collect()
    want = set()
    for r in rows:
        registry = [(r.first_name, "NAME"), (r.last_name, "NAME"), (r.mrn, "ID"), (r.city, "LOCATION"),
                    (r.zip5, "LOCATION")]
        for s, e, label, txt in brute_spans(r.text, registry):
            want.add((r.note_id, r.revision, s, e, label, txt))
    assert got == want
    assert len(got) > 100


def py_mask(text, spans, mask="****"):
    spans = sorted((s, e) for s, e in spans if e > s)
    regions = []
    for s, e in spans:
        if regions and s < regions[-1][1]:
            regions[-1][1] = max(regions[-1][1], e)
        else:
            regions.append([s, e])
    out, pos = [], 0
    for s, e in regions:
        out.append(text[pos:s])
        out.append(mask if mask is not None else "*" * (e - s))
        pos = e
    out.append(text[pos:])
    return "".join(out), len(regions)


def test_masking_matches_brute_force(spark, small_dir):
    spans = {}
    for r in N.entity_spans(spark, small_dir).collect():
        spans.setdefault((r.note_id, r.revision), []).append((r.start_pos, r.end_pos))
    masked = {(r.note_id, r.revision): r for r in N.masked_notes(spark, small_dir).collect()}
    assert len(masked) == N.distinct_notes(spark, small_dir).count()
    for k, r in masked.items():
        if r.text is None:
            assert r.masked_text is None and r.n_entities == 0
            continue
        text, n = py_mask(r.text, spans.get(k, []))
        assert r.masked_text == text
        assert r.n_entities == n
    same = {(r.note_id, r.revision): r for r in N.mask_same_length(spark, small_dir).collect()}
    for k, r in same.items():
        if masked[k].text is not None:
            assert len(r.masked_text) == len(masked[k].text)


def test_touching_spans_stay_separate(spark):
    from veil.functions.arrays import merge_regions, with_masked

    df = spark.createDataFrame([("abcdefghij",)], "text STRING").withColumn(
        "spans", F.array(*[F.struct(F.lit(s).alias("start_pos"), F.lit(e).alias("end_pos")) for s, e in
                           [(0, 2), (2, 4), (5, 8), (6, 7), (7, 9)]]))
    df = with_masked(df.withColumn("regions", merge_regions(F.col("spans"))), F.col("text"), "regions", "m")
    row = df.first()
    assert [(r.start_pos, r.end_pos) for r in row.regions] == [(0, 2), (2, 4), (5, 9)]
    assert row.m == "********e****j"


def test_token_tags_and_chunks(spark, small_dir):
    tags = N.token_entity_tags(spark, small_dir)
    assert tags.count() == N.note_tokens(spark, small_dir).count()
    assert {r.tag[:2] for r in tags.select("tag").distinct().collect()} <= {"O", "B-", "I-"}
    chunks = N.entity_chunks(spark, small_dir).collect()
    texts = {(r.note_id, r.revision): r.text for r in N.distinct_notes(spark, small_dir).collect()}
    for c in chunks:
        assert texts[(c.note_id, c.revision)][c.start_pos:c.end_pos] == c.chunk_text


def test_lines_roundtrip(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    # Made-up note files for the test.
    (folder / "1-1.txt").write_text("  first line \r\n\r\n\tthird\nlast", encoding="utf-8")
    (folder / "2-1.txt").write_text("\n \n", encoding="utf-8")
    rows = N.clean_note_lines(spark, str(folder)).collect()
    got = sorted((r.file_name, r.line_no, r.line) for r in rows)
    assert got == [("1-1.txt", 1, "first line"), ("1-1.txt", 3, "third"), ("1-1.txt", 4, "last")]


def test_long_joined_token(spark):
    """A token of very many joined parts is still one token."""
    text = "-".join(["a"] * 50_000)
    tokens = T.tokenize(T.split_sentences(spark.createDataFrame([(1, 1, text)], SCHEMA))).collect()
    assert [r["token"] for r in tokens] == [text]


def test_address_patterns_read_long_runs_once(spark):
    """A million characters without a space take seconds, and addresses that touch are found as by the plain patterns."""
    import re
    import time

    from veil.functions.patterns import DOCUMENT_PATTERN

    touching = ["a@b.co1x@c.de y", "@x.org", "a.b+c@d-e.fr@g.hi", "1.2.3.4a@b.cd", "é.ü@x.yz ..@..", "a@b a@b.c a@b.cd"]
    rows = spark.createDataFrame([(t,) for t in touching], "text STRING")
    plain = {NOTE_RULES["EMAIL"]: r"[^\W_.]*(?:[^\W_]|[._+-])+@(?:[^\W_]|[.-])+\.[^\W\d_]{2,}",
             DOCUMENT_PATTERN: r"[A-Za-z0-9._+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|(?:[0-9]{1,3}\.){3}[0-9]{1,3}"}
    for pattern, slow in plain.items():
        found = rows.select("text", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("m")).collect()
        assert [r.m for r in found] == [[m.group() for m in re.finditer(slow, r.text)] for r in found]
    long = spark.range(1).select(F.concat(F.repeat(F.lit("ab1"), 333_333), F.lit(" x@y.org")).alias("text"))
    begin = time.time()
    for pattern in plain:
        assert long.select(F.size(F.split("text", F.lit(pattern)))).first()[0] == 2
    assert time.time() - begin < 20


def test_long_blanks_inside_a_line_take_no_longer_than_words(spark):
    # Made up for this test: one line with a very long run of blanks between two words.
    inner = "a" + " \t" * 150_000 + "b"
    begun = time.monotonic()
    rows = T.clean_lines(spark.createDataFrame([(f" \x0b{inner}\f\r ",), (" \t ",), (None,), ("\u00a0x ",)], "line STRING")).collect()
    assert [r.line for r in rows] == [inner, "\u00a0x"] and time.monotonic() - begun < 10


def test_files_of_many_lines_are_read_in_one_pass(spark, tmp_path):
    (tmp_path / "long.txt").write_bytes(b"a\r\n\n" * 20_000)
    (tmp_path / "open.txt").write_bytes(b"\nb")
    begun = time.monotonic()
    found = sorted(map(tuple, read_lines(spark, str(tmp_path)).collect()))
    assert found == [("long.txt", i + 1, "" if i % 2 else "a") for i in range(40_000)] + [("open.txt", 1, ""), ("open.txt", 2, "b")]
    assert time.monotonic() - begun < 20


def test_many_small_files_share_tasks(spark, tmp_path):
    most = tables.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for i in range(most + 8):
        (tmp_path / f"{i}.txt").write_text(f"first {i}\nlast {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        lines = read_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() == most
        found = {tuple(row) for row in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(f"{i}.txt", n, f"{word} {i}") for i in range(most + 8) for n, word in ((1, "first"), (2, "last"))}
