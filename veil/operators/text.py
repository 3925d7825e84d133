"""Text layers of a note: whole document, sentences and tokens, each with code-point offsets into the note.

Everything here is row-local (arrays and ``posexplode`` inside one row), so no layer adds a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions.arrays import with_pieces
from veil.functions.patterns import SENTENCE
from veil.functions.tokens import sentence_tokens

KEY = ["note_id", "revision"]


def distinct_revisions(notes: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per (note_id, revision): rows equal on the key are copies, so the first of each is kept."""
    return notes.dropDuplicates(key or KEY)


def assemble_documents(df: DataFrame, text_col: str = "text", key: list[str] | None = None) -> DataFrame:
    """Wrap each non-null text as one whole-document annotation ``(begin_pos, end_pos, result, label)``."""
    key = key or KEY
    return df.filter(F.col(text_col).isNotNull()).select(
        *key,
        F.lit(0).alias("begin_pos"),
        F.length(text_col).cast("int").alias("end_pos"),
        F.col(text_col).alias("result"),
        F.lit("document").alias("label"),
    )


def with_sentences(df: DataFrame, text_col: str = "text", out: str = "sentences") -> DataFrame:
    """Add ``out``: the sentences of a text as ``array<struct<start_pos, end_pos, piece>>``.

    They concatenate back to the text. A sentence ends after '.', '!' or '?' followed by whitespace (not after the
    period of a whole-word Dr., Mr. or Ms.), or after a line feed, and takes the whole following whitespace run.
    """
    return with_pieces(df, F.col(text_col), SENTENCE, out)


def split_sentences(df: DataFrame, text_col: str = "text", key: list[str] | None = None) -> DataFrame:
    """One row per sentence of each non-empty text: ``sentence_idx, start_pos, end_pos, sentence``."""
    key = key or KEY
    df = with_sentences(df.filter(F.length(text_col) > 0).select(*key, text_col), text_col)
    rows = df.select(*key, F.posexplode_outer("sentences").alias("sentence_idx", "s"))
    return rows.filter(F.col("s").isNotNull()).select(
        *key,
        F.col("sentence_idx").cast("int"),
        F.col("s.start_pos"),
        F.col("s.end_pos"),
        F.col("s.piece").alias("sentence"),
    )


def tokenize(sentences: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per token of each sentence: ``token_idx, start_pos, end_pos, token`` with note offsets.

    A token is a run of letters, marks and digits (single '/' or '-' may join runs) or one other non-space
    character.
    """
    key = key or KEY
    tokens = sentence_tokens(F.array(F.struct("start_pos", F.col("sentence").alias("piece"))))
    rows = sentences.select(*key, "sentence_idx", F.posexplode_outer(tokens).alias("token_idx", "t"))
    return rows.filter(F.col("t").isNotNull()).select(
        *key,
        "sentence_idx",
        F.col("token_idx").cast("int"),
        F.col("t.start_pos"),
        F.col("t.end_pos"),
        F.col("t.piece").alias("token"),
    )


def clean_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Trim spaces, tabs, carriage returns, form feeds and vertical tabs at both ends; drop lines left empty."""
    return df.withColumn(col, F.btrim(F.col(col), F.lit(" \t\r\f\x0B"))).filter(F.length(col) > 0)
