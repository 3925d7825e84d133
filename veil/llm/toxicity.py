"""Toxicity by compression distance: text that a dictionary of toxic text shortens more than one of ordinary text.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. Each window of a text (a word between
two copies of a fixed carrier phrase) is compressed with both. Its gain is the length with the ordinary dictionary less the
length with the toxic one, less again what the toxic one leaves unexplained: the bytes above its shortest window. Otherwise long
rare words that begin like a toxic one would gain more than short toxic words. The sum of the two largest gains among a document's distinct lower-case words becomes a probability by
calibration on labelled texts that the dictionaries have not seen; the threshold for "toxic" is where that passes one half.

Most of a toxic text is ordinary. So a dictionary holds the word beginnings typical of its class, each behind the
carrier: for toxic text those in at least ``MIN_SHARE`` of the toxic documents and there significantly more often than in
others, for ordinary text the most frequent ones. The carrier keeps so short an input from being stored uncompressed,
and lets carrier and word match as one sequence, so that a gain counts the characters that only toxic text explains.

The classifier is fitted on a sample: at most ``PER_CLASS`` labelled documents of each class, none over
``SAMPLE_CHARS`` characters. How common toxic texts are is counted over all labels, so probabilities don't depend on the
size of the table. Scoring reads whole texts of any length. Null and empty texts get the score of the smallest
gain. Repeated label rows count once, and a document labelled both ways counts as toxic. Without labels of both classes
all scores are 0.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.llm.encoding import Remembered, text_slices
from veil.llm.language import held_out_rows

PER_CLASS = 4000
SAMPLE_CHARS = 16_384
MIN_SHARE = 0.02
CARRIER = "~0123456789~ "
_WORDS = re.compile(r"\w+")


def beginnings(words: list[str]) -> set[str]:
    """The beginnings of four characters or more of the distinct words, shorter words as a whole."""
    return {word[:n] for word in set(words) for n in range(min(4, len(word)), len(word) + 1)}


def train_dictionary(found: Counter, chosen: list[str], size: int = 131_072) -> bytes:
    """Dictionary content of the ``chosen`` beginnings, most frequent last, without those that nearly always go on."""
    longer = Counter()
    for text in chosen:
        longer[text[:-1]] = max(longer[text[:-1]], found[text])
    kept = sorted((t for t in chosen if longer[t] < 0.8 * found[t]), key=lambda t: (found[t], t))
    return (CARRIER + "".join(text + CARRIER for text in kept)).encode()[-size:]


def window(word: str) -> bytes:
    """What is compressed for a word."""
    return f"{CARRIER}{word}{CARRIER}".encode()


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Settings for windows of a few bytes: a search for the longest match, and no header field that varies."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2, min_match=4, search_log=7, window_log=18, hash_log=14, chain_log=16,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def evidence(tokens: list[str], known: Remembered) -> int:
    """The two largest gains among the distinct words in ``tokens``, added up."""
    found = set(chain.from_iterable(map(known.__getitem__, set(tokens))))
    return sum(gain for gain, _ in heapq.nlargest(2, found))


class ToxicityModel:
    """Both dictionaries and the probability that belongs to each sum of gains."""

    def __init__(self, toxic: list[str], ordinary: list[str], prior: float | None = None):
        """Fit on texts of both classes: two thirds for the dictionaries, the rest for calibration.

        ``prior``: the share of toxic texts where the samples come from, by default their share in the samples.
        """
        self.scores = np.zeros(1)
        toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
        if not toxic or not ordinary:
            return
        texts = [[_WORDS.findall(text.lower()) for text in group] for group in (toxic, ordinary)]
        fit = [[words for i, words in enumerate(group) if i % 3 or len(group) < 3] for group in texts]
        rest = [[words for i, words in enumerate(group) if not i % 3] for group in texts]
        found = [Counter(text for words in group for text in beginnings(words)) for group in fit]
        n_toxic, n_ordinary = map(len, fit)

        def significance(text: str) -> float:
            share = (found[0][text] + found[1][text]) / (n_toxic + n_ordinary)
            spread = math.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_ordinary)) or 1
            return (found[0][text] / n_toxic - found[1][text] / n_ordinary) / spread

        typical = [t for t, n in found[0].items() if n >= max(2, MIN_SHARE * n_toxic) and significance(t) > 5]
        toxic_texts = set(typical)
        usual = [t for t, n in found[1].most_common(4000) if t not in toxic_texts]
        self.dictionaries = [train_dictionary(counts, texts) for counts, texts in zip(found, (typical, usual))]
        toxic_lengths = compressor(self.dictionaries[0])
        self.shortest = min((len(toxic_lengths.compress(window(text))) for text in typical), default=0)
        self.calibrate(*rest, len(toxic) / (len(toxic) + len(ordinary)) if prior is None else prior)

    def calibrate(self, toxic: list[list[str]], ordinary: list[list[str]], prior: float) -> None:
        """Set ``scores[g]``: the share of toxic texts among those whose gains add up to g, made never to fall with g."""
        known = Remembered(self.gains)
        sums = []
        for group in (toxic, ordinary):
            known.learn(group)
            sums.append([evidence(words, known) for words in group])
        top = max(map(max, sums))
        counts = [np.bincount(gains, minlength=top + 1) / len(gains) for gains in sums]
        # Pool neighbouring gains until the toxic share rises from pool to pool.
        pools: list[list[float]] = []
        for share_toxic, share_ordinary in zip(*counts):
            pools.append([share_toxic + 1e-4, share_ordinary + 1e-4, 1])
            while len(pools) > 1 and pools[-1][0] * pools[-2][1] <= pools[-2][0] * pools[-1][1]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        self.scores = np.concatenate([
            np.full(int(width), prior * t / (prior * t + (1 - prior) * o)) for t, o, width in pools])

    def gains(self, tokens: list[str]) -> list[tuple[tuple[int, str], ...]]:
        """For each run without white space, ``(gain, word)`` of the two distinct words that gain most, if above 0."""
        toxic, ordinary = map(compressor, self.dictionaries)
        found = [set(_WORDS.findall(token.lower())) for token in tokens]
        gains = {}
        for word in set().union(*found):
            length = len(toxic.compress(window(word)))
            gain = len(ordinary.compress(window(word))) - length - (length - self.shortest)
            if gain > 0:
                gains[word] = gain
        return [tuple(heapq.nlargest(2, ((gains[word], word) for word in words if word in gains))) for words in found]

    def score(self, texts: list[str], known: Remembered) -> list[float]:
        """The probability that each text is toxic."""
        if len(self.scores) == 1:
            return [float(self.scores[0])] * len(texts)
        split = [text.split() for text in texts]
        known.learn(split)
        return [float(self.scores[min(evidence(tokens, known), len(self.scores) - 1)]) for tokens in split]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Broadcast:
    """A model for ``toxicity_of`` from ``labels (doc_id, toxic)`` and the texts of ``docs``."""
    labelled = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text")
    prior = labelled.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    groups = []
    for value in (1, 0):
        # A few thousand ids, so the documents stay where they are.
        chosen = labelled.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text")
        groups.append(rows.toPandas().sort_values(["doc_id", "text"])["text"].tolist())
    return docs.sparkSession.sparkContext.broadcast(ToxicityModel(*groups, prior))


def toxicity_of(text: Column | str, model: Broadcast) -> Column:
    """The probability that a text column is toxic."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Remembered(model.value.gains)
        for texts in batches:
            yield pd.Series([s for part in text_slices(texts.tolist()) for s in model.value.score(part, known)],
                            dtype="float64")

    # Not repeated by the optimizer where both a filter and the result use it.
    return F.pandas_udf(run, "double").asNondeterministic()(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = held_out_rows(0, 5)
    model = fit_toxicity_model(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_harmless(docs: DataFrame, model: Broadcast, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity stays below ``threshold``, columns unchanged."""
    return docs.where(toxicity_of("text", model) < threshold)
