"""Language identification by known words first, and by ever shorter character n-grams for the others.

Training counts words per language. Words are kept with their log frequency in each language, and the character n-grams of
all words with theirs. A known word speaks for itself. An unknown one is covered by the
longest of its n-grams that are known, from five characters down to one. The evidence of a document's words is summed.

Training reads a random share of the labelled documents, about ``per_language`` of each language; texts and labels that
are null are left out. A text that is null or has no letter is ``und`` with score 0. Ties go to the language that comes
first in the alphabet, as do letters that training never saw; a text of such letters alone is marked as not ``known``.
Without any training row every text is ``und``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import Remembered, text_slices

UNDETERMINED = "und"
LONGEST = 5
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text, in lower case. Other numerals than digits, such as one half, are no letters."""
    found = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return [run for word in found for run in "".join(c if c.isalpha() else " " for c in word).split()]


def n_grams(word: str, n: int) -> list[str]:
    """The character n-grams of a word between its boundary marks; single characters come without marks."""
    marked = word if n == 1 else f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log frequency of each row's entry per language, shifted so that the most likely language has 0."""
    if not counts.size:
        return counts.astype("<f4")
    logs = np.log((counts + 0.1) / (counts + 0.1).sum(axis=0))
    return (logs - logs.max(axis=1, keepdims=True)).astype("<f4")


class LanguageModel:
    """Log frequencies of words and character n-grams per language: row numbers by text, and one matrix for each."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: ``(word, lang, n)``."""
        words, names = pd.factorize(counts["word"])
        languages, self.languages = pd.factorize(counts["lang"], sort=True)
        self.languages = list(self.languages)
        by_word = np.zeros((len(names), len(self.languages)))
        np.add.at(by_word, (words, languages), counts["n"].to_numpy(float))
        self.words = dict(zip(names, range(len(names))))
        self.grams: dict[str, int] = {}
        gram_rows, word_rows = array("i"), array("i")
        for word, row in self.words.items():
            found = [self.grams.setdefault(gram, len(self.grams)) for n in range(1, LONGEST + 1) for gram in n_grams(word, n)]
            gram_rows.extend(found)
            word_rows.extend([row] * len(found))
        by_gram = np.zeros((len(self.grams), len(self.languages)))
        np.add.at(by_gram, np.array(gram_rows, int), by_word[np.array(word_rows, int)])
        # Words first, then n-grams, then a row of zeros for letters that training never saw.
        self.logs = np.concatenate(
            [log_shares(by_word), log_shares(by_gram), np.zeros((1, len(self.languages)), "<f4")])

    def evidence_rows(self, word: str) -> list[int]:
        """The rows of ``logs`` that speak for a lower-case word."""
        if word in self.words:
            return [self.words[word]]
        for n in range(LONGEST, 0, -1):
            known = [self.grams[gram] for gram in n_grams(word, n) if gram in self.grams]
            if known:
                return [len(self.words) + row for row in known]
        return [len(self.logs) - 1]

    def token_values(self, tokens: list[str]) -> list[bytes]:
        """For each run without white space: its number of words, how many of them have evidence, and its sum per language."""
        found = [letter_runs(token) for token in tokens]
        rows = [self.evidence_rows(word) for words in found for word in words]
        values = np.zeros((len(tokens), len(self.languages) + 2), "<f4")
        if rows:
            sizes = np.fromiter(map(len, rows), int, len(rows))
            sums = np.add.reduceat(self.logs[[row for group in rows for row in group]], np.cumsum(sizes) - sizes)
            token = np.repeat(np.arange(len(tokens)), [len(words) for words in found])
            known = [group[0] < len(self.logs) - 1 for group in rows]
            np.add.at(values, token, np.column_stack([np.ones(len(rows)), known, sums / sizes[:, None]]).astype("<f4"))
        return [row.tobytes() for row in values]

    def classify(self, texts: list[str], known: Remembered) -> list[tuple[str, float, bool]]:
        """For each text, the likeliest language, its probability, and whether any word or n-gram was known."""
        split = [text.split() for text in texts]
        known.learn(split)
        results = []
        for tokens in split:
            rows = np.frombuffer(b"".join(map(known.__getitem__, tokens)), "<f4").reshape(-1, len(self.languages) + 2)
            count, n_known, *total = rows.sum(axis=0, dtype=float)
            if not count or not self.languages:
                results.append((UNDETERMINED, 0.0, False))
                continue
            best = int(np.argmax(total))
            results.append((self.languages[best], float(1 / np.exp(np.array(total) - total[best]).sum()), n_known > 0))
        return results


def word_counts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 250,
                seed: int = 17) -> pd.DataFrame:
    """Counts per language of all words in about ``per_language`` texts of each language.

    A hash of the whole row decides whether it is drawn, so the sample doesn't depend on how the table is laid out.
    """
    draw = F.pmod(F.xxhash64(*labelled.columns, F.lit(seed)), F.lit(2 ** 32)) / 2 ** 32
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), draw.alias("draw")).dropna()
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(F.col("draw") < per_language / F.col("size"))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    return words.where("word != ''").groupBy("word", "lang").agg(F.count("*").alias("n")).orderBy("word", "lang").toPandas()


def fit_language_model(labelled: DataFrame, **sample: int | str) -> Broadcast:
    """A model for ``language_of``, learned from the texts and labels of ``labelled`` (see ``word_counts``)."""
    return labelled.sparkSession.sparkContext.broadcast(LanguageModel(word_counts(labelled, **sample)))


def language_of(text: Column | str, model: Broadcast) -> Column:
    """``struct<lang string, score double, known boolean>`` of a text column (see ``LanguageModel.classify``)."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Remembered(model.value.token_values)
        for texts in batches:
            found = [pair for part in text_slices(texts.tolist()) for pair in model.value.classify(part, known)]
            yield pd.DataFrame(found, columns=["lang", "score", "known"])

    # Not repeated by the optimizer where both a filter and the result use it.
    return F.pandas_udf(run, "lang string, score double, known boolean").asNondeterministic()(text)


def held_out_rows(remainder: int, folds: int) -> Column:
    """Whether a document belongs to the fold that training never reads."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == remainder, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = held_out_rows(2, 4)
    model = fit_language_model(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_known_languages(docs: DataFrame, model: Broadcast, accepted: list[str] | None = None) -> DataFrame:
    """The documents in one of the ``accepted`` languages (default: any language of the model), columns unchanged.

    Texts without any known word or n-gram have no language.
    """
    found = "_found_language"
    while found in docs.columns:
        found += "_"
    judged = docs.withColumn(found, language_of("text", model))
    lang = F.when(F.col(found)["known"], F.col(found)["lang"]).otherwise(UNDETERMINED)
    wanted = lang != UNDETERMINED if accepted is None else lang.isin(accepted)
    return judged.where(wanted).drop(found)
