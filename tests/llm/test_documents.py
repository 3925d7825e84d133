"""The training-data operators on small tables made up for these tests, against brute force, round trips and known labels.

The tables hold null, empty, blank and very long texts, repeated rows, null ids and further columns.
"""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veil.llm import backoff, language, merkle, nearest, packing, similar, token_counts, token_files, toxicity, transducer
from veil.llm.encoding import Remembered, tokenizer_path

rng = np.random.default_rng(3)
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "si", "to", "vé", "zu"]
VOCABULARY = ["".join(rng.choice(SYLLABLES, n)) for n in (1, 2, 2, 3, 3, 4) for _ in range(40)]


def prose(n: int) -> list[str]:
    return rng.choice(VOCABULARY, n).tolist()


BASE = prose(60)
ONE_CHANGED = BASE[:30] + ["other"] + BASE[31:]
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join(BASE).upper() + "!", " ".join(ONE_CHANGED), " ".join(BASE[:20] + prose(40)),
    None, "", "  \n", "?!", "one", "one two", "  <|endoftext|> it's 3.14\r\n\n\tUnd  weiter… 😀 \x1c x", " ".join(prose(9000)),
    "a" * 50_000, *(" ".join(prose(30)) + ".\n\n" + " ".join(prose(20)) for _ in range(20)),
]
ROWS = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "one two three", None), (None, None, None)]
SCHEMA = "doc_id long, text string, start string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows, *names):
    """Sorted tuples, nulls first."""
    return sorted((tuple(r[n] for n in names) for r in rows), key=lambda t: (t[0] is not None, *map(str, t)))


def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""}


def test_similar_documents(docs, empty):
    sets = [shingles(text) for _, text, _ in ROWS]
    links, group = [0] * len(ROWS), list(range(len(ROWS)))
    for a, b in combinations(range(len(ROWS)), 2):
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
            group = [group[a] if g == group[b] else g for g in group]
    low = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g), key=lambda d: -1 if d is None else d) for g in group}
    expected = [{"doc_id": r[0], "class_id": low[group[i]], "n_links": links[i]} for i, r in enumerate(ROWS)]
    found = similar.similar_documents(docs).collect()
    names = ["doc_id", "class_id", "n_links"]
    assert by_id(found, *names) == by_id(expected, *names)
    # Small blocks: every bucket is checked as pairs of blocks.
    assert by_id(similar.similar_documents(docs, block=1).collect(), *names) == by_id(expected, *names)
    kept = similar.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    assert similar.similar_documents(empty).count() == similar.keep_one_of_similar(empty).count() == 0


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.9999), (0.5, 0.99), (0.95, 0.999)):
        bands, rows = similar.choose_bands(similarity, recall)
        assert bands * rows <= 128 and 1 - (1 - similarity ** rows) ** bands >= recall


def test_backoff_scores_are_the_same_in_any_blocks(docs, empty):
    names = ["doc_id", "n_words"]
    one = backoff.backoff_scores(docs, order=3).collect()
    many = backoff.backoff_scores(docs, order=3, block_chars=5000).collect()
    assert by_id(one, *names) == by_id(many, *names)
    assert np.allclose(sorted(r["log_score"] for r in one), sorted(r["log_score"] for r in many))
    assert backoff.backoff_scores(empty).count() == 0


@pytest.mark.parametrize("similarity", [0.02, 0.07, 0.3, 0.8, 0.95])
def test_bands_reach_the_recall_asked_for(similarity):
    bands, rows = similar.choose_bands(similarity, 0.9999)
    assert 1 - (1 - similarity ** rows) ** bands >= 0.9999 - 1e-12


def plain_backoff_score(text: str | None, others: list[str | None]) -> float:
    """The sum of log scores of a text's words against all other texts, counted n-gram by n-gram."""
    def grams(text, n):
        words = re.findall(r"\w+", (text or "").lower())
        return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]

    counts = Counter(gram for other in others for n in (1, 2, 3) for gram in grams(other, n))
    total = sum(len(grams(other, 1)) for other in others)
    words, score = [word for word, in grams(text, 1)], 0.0
    for i in range(len(words)):
        history = tuple(words[max(0, i - 2):i])
        factor = 1.0
        while history and not counts[*history, words[i]]:
            history, factor = history[1:], factor * 0.4
        if history:
            score += np.log(factor * counts[*history, words[i]] / counts[history])
        elif counts[words[i],]:
            score += np.log(factor * counts[words[i],] / total)
        else:
            score += np.log(factor * 0.4 / max(total, 1))
    return score


def test_backoff_scores_equal_plain_counts(docs):
    texts = [text for _, text, _ in ROWS]
    expected = sorted(plain_backoff_score(text, texts[:i] + texts[i + 1:]) for i, text in enumerate(texts))
    for block_chars in (5000, 4_000_000):
        found = sorted(r["log_score"] for r in backoff.backoff_scores(docs, order=3, block_chars=block_chars).collect())
        assert np.allclose(found, expected)


def test_backoff_keys_grow_with_the_corpus():
    assert [backoff.key_bits(chars, 3) for chars in (0, 10 ** 9, 3 * 10 ** 10, 10 ** 14)] == [48, 51, 56, 64]


def test_backoff_score_by_hand(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b d a"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["log_score"] for r in backoff.backoff_scores(docs, order=2).collect()}
    # Document 1 against "a b d a": a has 2 of 4 words, "a b" follows 1 of 2 a, and c is new.
    assert np.isclose(found[1], np.log(2 / 4) + np.log(1 / 2) + np.log(0.4 * 0.4 / 4))
    assert found[3] == 0


def test_backoff_scores_read_two_words_of_context(spark, tmp_path):
    texts = [(1, "a b c"), (2, "a b c x b d x b d")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["log_score"] for r in backoff.score_documents(spark, str(tmp_path)).collect()}
    # In document 2, c always follows "a b", but only one b of three.
    assert np.isclose(found[1], np.log(1 / 9) + np.log(1 / 1) + np.log(1 / 1))


def test_token_counts(docs, empty):
    tokenizer = library("word_bpe_49k.json")
    path = tokenizer_path("word_bpe_49k.json")
    expected = by_id([{"d": d, "n": len(tokenizer.encode(t or "", add_special_tokens=False))} for d, t, _ in ROWS], "d", "n")
    for chunk, overlap in ((32_768, 256), (300, 4)):
        found = docs.select("doc_id", token_counts.token_count("text", path, chunk, overlap).alias("n"))
        assert by_id(found.collect(), "doc_id", "n") == expected
    assert empty.select(token_counts.token_count("text", path)).count() == 0


def test_encoding_round_trip(docs, empty):
    tokenizer, path = library("byte_bpe_50k.json"), tokenizer_path("byte_bpe_50k.json")
    for size in (10, 65_536):
        ids = docs.select("doc_id", transducer.encode("text", path, transducer.build_lexicon(docs, path, size=size)).alias("ids"))
        found = ids.select("doc_id", "ids", transducer.decode("ids", path).alias("text")).collect()
        expected = [{"doc_id": d, "ids": tokenizer.encode(t or "", add_special_tokens=False).ids} for d, t, _ in ROWS]
        for row in expected:
            row["text"] = tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert by_id(found, "doc_id", "ids", "text") == by_id(expected, "doc_id", "ids", "text")
    assert empty.select(transducer.encode("text", path, transducer.build_lexicon(empty, path))).count() == 0


def test_encoding_digests(spark, docs, tmp_path):
    tokenizer, path = library("byte_bpe_50k.json"), tokenizer_path("byte_bpe_50k.json")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, _ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    found = transducer.encode_and_decode_documents(spark, str(tmp_path), path).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_token_files(spark, docs, empty, tmp_path):
    tokenizer, path = library("byte_bpe_50k.json"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), path, block_bytes=2000)
    found = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda d: -1 if d is None else d)
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    expected = [{"d": d, "c": zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes())}
                for d, t, _ in ROWS]
    assert by_id([{"d": r["doc_id"], "c": zlib.crc32(r["ids"])} for r in found], "d", "c") == by_id(expected, "d", "c")
    assert {r["doc_id"] for r in token_files.read_token_files(spark, str(tmp_path / "a"), [2, 12]).collect()} == {2, 12}
    token_files.write_token_files(empty, str(tmp_path / "b"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_merkle_trees(spark, docs, empty):
    found = docs.select("text", merkle.fingerprint(merkle.merkle_tree("text")).alias("f")).collect()
    assert len({r["f"] for r in found}) == len({r["text"] or "" for r in found})
    pair = spark.createDataFrame([("a. b\nc\n\nd\ne", "a. b\nc\n\nd\nx")], "l string, r string").select(
        merkle.merkle_tree("l").alias("l"), merkle.merkle_tree("r").alias("r"))
    row = pair.select(merkle.changed_paragraphs("l", "r").alias("c"), merkle.likeness("l", "r").alias("n")).first()
    assert [tuple(c) for c in row["c"]] == [(1, 1)] and row["n"] == 4 / 6
    # Every row gets the next one in order, and the last the first, however the rows are dealt out.
    numbered = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    for rows_per_bucket in (3, 1000):
        following = {r["doc_id"]: r["next_text"] for r in merkle.with_next(numbered, ["text"], rows_per_bucket).collect()}
        assert following == {i: TEXTS[(i + 1) % len(TEXTS)] for i in range(len(TEXTS))}
    assert merkle.with_next(docs, ["text"], 3).count() == len(ROWS)
    assert merkle.with_next(empty, ["text"]).count() == 0


def test_buckets_of_neighbours_stay_small_beside_an_outlying_id(spark):
    ids = spark.range(1000).union(spark.range(10 ** 15, 10 ** 15 + 1))
    table = ids.select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    sizes = [r["count"] for r in merkle.in_buckets(table, 100).groupBy("_bucket").count().collect()]
    assert sum(sizes) == 1001 and max(sizes) <= 200
    following = {r["doc_id"]: r["next_text"] for r in merkle.with_next(table, ["text"], 100).collect()}
    assert following == {i: str(i + 1) for i in range(999)} | {999: str(10 ** 15), 10 ** 15: "0"}


def test_packing_keeps_every_token(spark):
    sizes = [(i, int(n)) for i, n in enumerate(rng.integers(0, 3000, 400))] + [(400, 100_000), (None, 70), (None, None), (5, 9)]
    docs = spark.createDataFrame(sizes, "doc_id long, n_tokens long")
    rows = packing.pack_documents(docs, group_size=100).collect()
    assert sum(r["n_tokens"] for r in rows) == sum(n or 0 for _, n in sizes)
    bins = {}
    for r in rows:
        bins.setdefault((r["sequence"], r["sequence_length"]), []).append((r["offset"], r["n_tokens"]))
    for (_, length), parts in bins.items():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert length == min(x for x in packing.LENGTHS if x >= sum(n for _, n in parts))
    assert sum(n or 0 for _, n in sizes) / sum(length for _, length in bins) > 0.9
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_nearest_neighbours(spark):
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] + [1.0] * 7), (303, [None] + [1.0] * 7), (None, [1.0] * 8), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for block in (64, 8192):
        found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, block=block).collect()
        for q in range(0, 300, 50):
            score = units @ units[q]
            score[q] = -2
            best = np.lexsort((np.arange(300), -score.round(12)))[:5]
            assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best.tolist()
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_languages_held_out(spark):
    words = {"aa": ["the", "house", "strong"], "bb": ["das", "haus", "schwer"]}
    texts = [(i, " ".join(rng.choice(words[lang], 12)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    train = spark.createDataFrame(texts + [(90, None, "aa"), (91, "the", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(train)
    rows = spark.createDataFrame([("strongest housing",), ("häuser schwerer",), ("12 !",), (None,), ("",)], "text string")
    assert [r["l"] for r in rows.select(language.language_of("text", model)["lang"].alias("l")).collect()] == ["aa", "bb", "und", "und", "und"]
    assert language.keep_known_languages(rows, model).count() == 2
    unseen = spark.createDataFrame([("привет мир",), ("привет house",)], "text string")
    for accepted in (None, ["aa"]):
        assert [r["text"] for r in language.keep_known_languages(unseen, model, accepted).collect()] == ["привет house"]
    nothing = language.fit_language_model(train.limit(0))
    assert {r["l"] for r in rows.select(language.language_of("text", nothing)["lang"].alias("l")).collect()} == {"und"}


def test_numerals_are_no_letters():
    assert language.letter_runs("½ ² ① 7 _") == []
    assert language.letter_runs("Été x²y Ⅷ3b") == ["été", "x", "y", "b"]


def test_language_sample_does_not_depend_on_the_layout(spark):
    table = spark.range(4000).selectExpr("id AS doc_id", "concat('w', id) AS text", "if(id % 3 = 0, 'aa', 'bb') AS lang")
    one, other = (language.word_counts(table.repartition(n), per_language=500) for n in (1, 7))
    assert one.equals(other) and one["lang"].tolist() == ["aa", "bb"] and one["n"].between(400, 600).all()


def test_toxicity_held_out():
    # Made-up insults among ordinary words; the classifier sees other texts than it is tested on.
    insults = ["grobnik", "schmuzzle", "vorpalent"]
    ordinary = [" ".join(prose(40)) for _ in range(600)]
    toxic = [" ".join(prose(38) + rng.choice(insults, 2).tolist()) for _ in range(300)]
    model = toxicity.ToxicityModel(toxic[:200], ordinary[:400])
    known = Remembered(model.gains)
    bad, good = (np.array(model.score(texts, known)) for texts in (toxic[200:], ordinary[400:]))
    assert (bad >= 0.5).mean() > 0.9 and (good >= 0.5).mean() < 0.05
    assert model.score([""], known)[0] < 0.5
    assert toxicity.ToxicityModel([], ordinary).score(["x", ""], known) == [0.0, 0.0]


def test_toxicity_of_weak_evidence_follows_the_share_of_all_labels(spark):
    # Made-up insult in every other toxic text; one text of ten is toxic, but the samples of both classes are equally large.
    texts = [(i, " ".join(prose(20) + ["grobnik"] * (i % 20 == 0)), int(i % 10 == 0)) for i in range(2000)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class=150).value
    assert model.score([" ".join(prose(20))], Remembered(model.gains))[0] < 0.12


def test_toxicity_counts_distinct_words():
    # Made-up insults.
    model = toxicity.ToxicityModel([" ".join(prose(20) + ["grobnik", "vorpalent"]) for _ in range(200)],
                                   [" ".join(prose(20)) for _ in range(200)])
    known = Remembered(model.gains)

    def evidence(text: str) -> int:
        known.learn([text.split()])
        return toxicity.evidence(text.split(), known)

    assert evidence("Grobnik grobnik, (grobnik)") == evidence("grobnik") > 0
    assert evidence("grobnik,vorpalent") == evidence("grobnik vorpalent") > evidence("grobnik")


def test_pipeline_stages(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.7 * docs.count(), name
