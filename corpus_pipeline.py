"""From raw documents to packed training sequences: language, toxicity, near copies, packing.

Each stage is a function of ``(spark, docs, sf_dir)``; ``sf_dir`` is the folder with the tables ``documents`` and
``labels``, which the classifiers learn from. The next stage reads what the one before has written. The first three
return rows of ``docs`` with all their columns, the last one the place of every document in its sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.llm import language, packing, similar, toxicity
from veil.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: no text, no letter in it, or only letters that no known language has."""
    return language.keep_known_languages(docs, language.fit_language_model(spark.read.parquet(f"{sf_dir}/documents.parquet")))


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity.keep_harmless(docs, toxicity.fit_toxicity_model(documents, labels))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return similar.keep_one_of_similar(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(packing.with_lengths(docs))


STAGES = [
    ("language", known_language),
    ("toxicity", harmless),
    ("near copies", one_of_similar),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
