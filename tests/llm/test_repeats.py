"""Removal of repeated strings against brute force, on small tables made up for these tests."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from veil.llm import repeats

rng = np.random.default_rng(4)


def prose(n: int) -> str:
    return "".join(rng.choice(list("abcdefgé "), n))


PASSAGE, LONG = prose(70), prose(200)
TEXTS = [None, "", "short", PASSAGE, PASSAGE, prose(300), "a" * 500, "xy" * 90, LONG, LONG, LONG[:100] + prose(100), prose(3000) + LONG[50:120],
         *(prose(int(rng.integers(0, 60))) + PASSAGE[int(rng.integers(0, 20)):] + prose(int(rng.integers(0, 60))) for _ in range(40)),
         PASSAGE[:39] + prose(50), prose(30) + PASSAGE[-45:], PASSAGE + "-" + PASSAGE, "é" * 60]
ROWS = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(8, LONG, "y"), (None, PASSAGE, None), (None, None, None), (5, TEXTS[5], "z")]
SCHEMA = "doc_id long, text string, kept string"


def expected(rows, length):
    data = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    out = []
    for (doc_id, _, _), d in zip(rows, data):
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - length + 1):
            if counts[d[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((doc_id, len(d), kept, int((np.diff(np.concatenate([[0], gone[:-1].astype(int)])) == 1).sum())))
    return sorted(out, key=str)


@pytest.mark.parametrize("group", [1024, 2])
def test_removal_equals_brute_force(spark, group):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = repeats.remove_repeats(docs, length=40, core=12, group=group).collect()
    texts = {hashlib.sha256((t or "").encode()).hexdigest(): (t or "").encode() for _, t, _ in ROWS}
    got = sorted(((r.doc_id, r.n_bytes, texts[r.sha256] if r.kept is None else bytes(r.kept), r.n_spans) for r in found), key=str)
    assert got == expected(ROWS, 40)


def test_tables_without_rows_or_repeats(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = repeats.remove_repeats(spark.createDataFrame([(1, prose(900), "")], SCHEMA)).collect()
    assert [(r.kept, r.n_spans) for r in alone] == [(None, 0)]


def test_suffix_order_equals_sorting():
    strings = [prose(int(rng.integers(0, 40))).encode() for _ in range(300)]
    strings += [strings[i][:20] + b"z" * int(rng.integers(0, 9)) for i in range(100)] + [b"", b"a" * 30, b"a" * 31]
    assert [strings[i] for i in repeats.suffix_order(strings)] == sorted(strings)


def test_cores_do_not_depend_on_how_a_text_is_read(monkeypatch):
    data = (prose(5000) + "a" * 300 + prose(100)).encode()
    whole = repeats.chosen_cores(data, 40, 12)
    monkeypatch.setattr(repeats, "WINDOWS", 97)
    assert repeats.chosen_cores(data, 40, 12) == whole


def test_reach_equals_comparing_all_pairs():
    for width in (6, 10):
        sides = [["".join(rng.choice(list("ab"), int(rng.integers(0, width + 1)))).encode() for _ in range(120)] for _ in range(2)]
        pairs = sorted({*zip(*sides)})
        before, behind = map(list, zip(*pairs))
        times = [1 + int(rng.random() < 0.1) for _ in pairs]
        want = []
        for i, (a, b) in enumerate(pairs):
            found = [(len(a), len(b))] if times[i] > 1 else []
            for j, (c, d) in enumerate(pairs):
                common = repeats.common_length(a, c), repeats.common_length(b, d)
                if i != j and sum(common) >= width:
                    found.append(common)
            want.append((max((f[0] for f in found), default=-1), max((f[1] for f in found), default=-1)))
        assert repeats.repeated_around(before, behind, times, width) == want
