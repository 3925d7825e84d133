"""Ranked search and importance resampling against plain Python, on small tables made up for these tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from veil.llm import ranked_search, resampling

rng = np.random.default_rng(6)
WORDS = ["the", "of", "Ab", "x1", "été", "zu", *("".join(rng.choice(list("abcdef"), 3)) for _ in range(60))]
CHANCE = 1 / np.arange(1, len(WORDS) + 1)


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS, n, p=CHANCE / CHANCE.sum())) + "."


TEXTS = [None, "", "?! \n", "the", "THE", "ÉTÉ été", prose(5000), *(prose(int(rng.integers(1, 60))) for _ in range(300))]
ROWS = [(i, text, 1) for i, text in enumerate(TEXTS)] + [(20, TEXTS[20], 2), (21, TEXTS[21], 1), (None, TEXTS[22], None), (None, None, None)]
ITEMS = [(0, prose(12), "a"), (1, "the of", "a"), (2, None, "b"), (3, "nowhere", "b"), (0, "zu", None), (None, prose(40), "c"), (5, prose(30), "")]
DOCS, QUERIES = "doc_id long, text string, score int", "item_id long, text string, rank string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3).persist()


def expected_ranking(k):
    split = [(doc_id, Counter(words(text))) for doc_id, text, _ in ROWS]
    n = sum(bool(c) for _, c in split)
    total = sum(sum(c.values()) for _, c in split)
    df = Counter(term for _, c in split for term in c)
    queries = {}
    for item, text, _ in ITEMS:
        queries.setdefault(item, set()).update(words(text))
    out = []
    for item, terms in queries.items():
        found = []
        for doc_id, c in split:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0))
        out += [(item, i + 1, d if has else None, -s) for i, (s, has, d) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, block", [(5, 2_000_000), (50, 300), (1000, 2_000_000)])
def test_search_equals_scoring_everything(spark, docs, k, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block)
    queries = spark.createDataFrame(ITEMS, QUERIES)
    found = ranked_search.ranked_search(docs, queries, k, query_bytes=200).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected_ranking(k)


def test_search_stops_early_and_is_still_exact():
    n_docs, n_terms = 20_000, 4
    doc, term = np.divmod(np.arange(n_docs * n_terms), n_terms)
    impact = (rng.pareto(1.0, len(doc)) * 1000).astype(np.int64) + 1
    lists = ranked_search.ImpactLists(doc, term, impact, n_docs, n_terms)
    for terms in ([0, 1, 2, 3], [2], [1, 3]):
        total = impact.reshape(n_docs, n_terms)[:, terms].sum(axis=1)
        found, scores = lists.best(np.array(terms), 10, 0)
        assert sorted(scores.tolist()) == sorted(total.tolist())[-10:] and (total[found] == scores).all()
        assert not lists.seen.any() and not lists.scored.any() and not lists.asked.any()


def expected_draw(rows, target, share, least):
    def features(text):
        w = words(text)
        return len(w), [crc32(f.encode()) % 10000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    found = [(i, d, *features(text)) for i, (d, text, _) in enumerate(rows)]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    scores = []
    for i, d, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        scores.append((i, d, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((x for x in scores if x[2] >= least), key=lambda x: (-x[5], x[1] is not None, x[1] or 0, x[0]))
    rank = {x[0]: i + 1 for i, x in enumerate(order[:int(share * len(order))])}
    return Counter((d, n, size, weight, score, rank.get(i)) for i, d, n, size, weight, score in scores)


@pytest.mark.parametrize("share, least, error", [(0.25, 20, 0.01), (1.0, 0, 0.01), (0.5, 1, 0.0001), (0.0, 20, 0.01)])
def test_draw_equals_sorting_everything(spark, docs, share, least, error):
    target = spark.createDataFrame(ITEMS, QUERIES)
    found = resampling.resample(docs, target, share, least, error=error).collect()
    assert Counter(tuple(r) for r in found) == expected_draw(ROWS, [t for _, t, _ in ITEMS], share, least)


def test_selection_from_empty_tables(spark, docs):
    no_docs, no_queries = spark.createDataFrame([], DOCS), spark.createDataFrame([], QUERIES)
    queries = spark.createDataFrame(ITEMS, QUERIES)
    assert ranked_search.ranked_search(no_docs, queries).collect() == []
    assert ranked_search.ranked_search(docs, no_queries).collect() == []
    assert resampling.resample(no_docs, queries).collect() == []
    assert Counter(tuple(r) for r in resampling.resample(docs, no_queries).collect()) == expected_draw(ROWS, [], 0.25, 20)
