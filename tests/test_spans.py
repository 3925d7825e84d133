"""The search for identifiers in texts: every rule and value in one pass, against one pattern for each."""

import random
import time

import regex
from pyspark.sql import functions as F

from plain_masking import RULES
from veil.functions.arrays import literal_word_pattern
from veil.functions.patterns import NOTE_CUES, NOTE_RULES
from veil.functions.spans import ZEROS, finder, found_spans, with_characters

# Made up for these tests: addresses that touch, cues without their match, other cases and scripts.
TEXTS = [
    None, "", "a@b.co1x@c.de é.ü@x.yz ..@.. @x.org a.b+c@d-e.fr@g.hi", "MRN  12345 MRN: 123456 MRN #1234 MRN : 55555 MRN12345 XMRN:12345",
    "1234 years old, Age 1234, page 12, AGE 9, 7 year old", "12/12/20201 112/3/2020 MMay 3, 20201 +1 555 123 4567 1555-123-4567",
    "Dr. Éa Cd Dr. Mr. Patient X Y Z Ms. 😀A", "STRASSE straße STRAẞE İda ida ıda Kim Kim KIMB anna annanna anna", "ΟΔΟΣ οδος οδοσ 😀ΟΔΟΣ",
]
VALUES = ["straße", "İda", "kim", "anna", "οδος", "", None]


def test_spans_equal_one_search_for_each_rule_and_value(spark):
    df = spark.createDataFrame([(text, value) for text in TEXTS for value in VALUES], "text STRING, value STRING")
    one_by_one = F.regexp_extract_all("text", literal_word_pattern(F.col("value")), F.lit(0))
    for text, value, words, spans in df.select("*", one_by_one, found_spans(F.col("text"), NOTE_RULES, [(F.col("value"), "OWN")])).collect():
        own = [s for s in spans if s.label == "OWN"]
        assert [s.span_text for s in own] == (words or []), (text, value)
        assert all(text[s.start_pos:s.end_pos] == s.span_text for s in spans)
        want = {(*m.span(), label) for label, p in RULES.items() for m in regex.finditer(p, text or "")}
        found = [(s.start_pos, s.end_pos, s.label) for s in spans if s.label != "OWN"]
        assert len(found) == len(want) and set(found) == want, text


def test_all_rules_take_no_longer_than_a_few_plain_searches(spark):
    text = F.concat(F.repeat(F.lit("Seen by Dr. Holm on 3/9/2021, all well; no new complaints today. "), 30), F.col("id").cast("string"))
    texts = spark.range(0, 20_000, 1, 4).select(text.alias("text"), F.lit("Holm").alias("value")).cache()
    texts.count()

    def seconds(column):
        begun = time.monotonic()
        texts.select(column).write.format("noop").mode("overwrite").save()
        return time.monotonic() - begun

    spans = found_spans(F.col("text"), NOTE_RULES, [(F.col("value"), "NAME")] * 5)
    one = F.regexp_count("text", F.lit(r"(?=[0-9JFMASOND])(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|(?:March|May) [0-9]{1,2})"))
    seconds(spans), seconds(one)
    taken = seconds(spans), seconds(one)
    texts.unpersist()
    assert taken[0] < 12 * taken[1] + 1


# Made up for this test: parts of identifiers and cues, joined at random.
PARTS = ["MRN", ": ", " :", "#", "12345", "4", "2021", "/", "-", ", ", "March ", "May", "3", "12/", "-555-", "4567", ".", "(555)", " 555-1234", "+1 555 ",
         "555 1234", "Age ", "AGE ", "page ", " year old", " years old", "67", "Dr. ", "Ms. ", "Patient ", "Ab", "C", " ", "É", "a@b.co", "@",
         "September 30, 2020", "2021-03-04", "555-123-4567"]


def zeroed(text):
    return text.encode().translate(ZEROS).decode()


def test_cues_miss_no_match():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(2, 14))) for _ in range(20_000)]
    for label, pattern in NOTE_RULES.items():
        matches, plain = finder(with_characters(pattern), NOTE_CUES.get(label)), regex.compile(RULES[label])
        for text in texts:
            assert [m.span() for m in matches(text, zeroed(text))] == [m.span() for m in plain.finditer(text)], (label, text)


def test_notes_full_of_digits_are_searched_only_at_cues():
    text = "Vital signs stable, BP 150/55, HR 84. Continue 20 mg daily. Maximum dose 40 mg. " * 2000
    shape = zeroed(text)

    def seconds(cued):
        searches = [finder(with_characters(NOTE_RULES[label]), cues if cued else None) for label, cues in NOTE_CUES.items()]
        begun = time.process_time()
        assert not any(list(matches(text, shape)) for matches in searches)
        return time.process_time() - begun

    assert min(seconds(True) for _ in range(3)) < 0.5 * min(seconds(False) for _ in range(3))
