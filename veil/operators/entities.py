"""Identifier detection in notes: pattern, cue and registry rules; token tags; chunks; label mapping.

Spans are computed as an array column in the note's own row, so masking needs no join back to the text. The only
shuffles are the join to the registry on patient_id and, after it, the de-duplication of deliveries. That deals the notes
evenly again before the rules run, however many of them belong to one patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions.patterns import NOTE_RULES, REGISTRY_RULES
from veil.functions.spans import found_spans
from veil.operators.text import distinct_revisions

REGISTRY_COLS = ["first_name", "last_name", "mrn", "city", "zip5"]

# Fine gold labels and the coarse identifier class each belongs to.
COARSE_LABELS = {
    "PATIENT": "NAME",
    "DOCTOR": "NAME",
    "HOSPITAL": "LOCATION",
    "CITY": "LOCATION",
    "ZIP": "LOCATION",
    "MRN": "ID",
    "PHONE": "CONTACT",
    "EMAIL": "CONTACT",
    "DATE": "DATE",
    "AGE": "AGE",
}


def registry_values(patients: DataFrame) -> DataFrame:
    """The per-patient values the registry rules look for: names, mrn, city and the zip's first five characters."""
    return patients.select(
        "patient_id", "first_name", "last_name", "mrn", "city", F.substring("zip", 1, 5).alias("zip5")
    )


def with_registry(notes: DataFrame, patients: DataFrame) -> DataFrame:
    """Attach each note's patient registry values (left join on patient_id; unknown patients get nulls)."""
    return notes.join(registry_values(patients), "patient_id", "left")


def registered_revisions(notes: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct revisions of ``notes`` with their registry values, dealt by revision and not by patient."""
    return distinct_revisions(with_registry(notes, patients))


def with_rule_spans(df: DataFrame, text_col: str = "text", out: str = "spans",
                    registry: bool | Column = True, rules: dict[str, str] | None = None) -> DataFrame:
    """Add ``out``: all spans of the fixed rules (and, with ``registry``, the row's registry values) as one array.

    The registry values are columns of the row, or fields of the struct column given as ``registry``.

    Each rule contributes its own non-overlapping left-to-right matches; spans of different rules may overlap.
    """
    own = [] if registry is False else [(F.col(c) if registry is True else registry[c], label) for c, label in REGISTRY_RULES]
    return df.withColumn(out, found_spans(F.col(text_col), NOTE_RULES if rules is None else rules, own))


def explode_spans(df: DataFrame, spans_col: str = "spans", key: list[str] | None = None) -> DataFrame:
    """One row per distinct span: ``start_pos, end_pos, label, span_text``."""
    key = key or ["note_id", "revision"]
    rows = df.select(*key, F.explode_outer(spans_col).alias("s")).filter(F.col("s").isNotNull())
    return rows.select(
        *key, "s.start_pos", "s.end_pos", "s.label", "s.span_text"
    )


def tag_label(tag: Column) -> Column:
    """The label of a 'B-x' / 'I-x' tag; null for 'O'."""
    return F.when(tag == "O", F.lit(None).cast("string")).otherwise(F.substring(tag, 3, 1 << 20))


def chunks_from_tags(tokens: Column, tags: Column, sentence: Column, sentence_start: Column) -> Column:
    """Merge tagged tokens of one sentence into token-aligned chunks.

    A chunk opens at 'B-x', at an 'I-x' after 'O' or another label, or at an 'I-x' opening the sentence; it extends
    over the directly following 'I-x' of the same label. Returns ``array<struct<start_pos, end_pos, label,
    chunk_text>>`` in order. Starts and ends are found in one pass each and paired in order, so this is linear.
    """
    n = F.size(tags)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))

    def opens(i: Column) -> Column:
        t = F.get(tags, i)
        prev = F.get(tags, i - 1)
        return (t != "O") & (
            t.startswith("B-") | (i == 0) | (prev == "O") | (tag_label(prev) != tag_label(t))
        )

    def continues(i: Column) -> Column:
        t = F.get(tags, i)
        return F.coalesce((t != "O") & ~opens(i), F.lit(False))

    starts = F.filter(idx, lambda i: F.coalesce(opens(i), F.lit(False)))
    ends = F.filter(
        idx, lambda i: F.coalesce((F.get(tags, i) != "O") & ((i == n - 1) | ~continues(i + 1)), F.lit(False))
    )
    pairs = F.arrays_zip(starts.alias("a"), ends.alias("b"))
    return F.when(n == 0, F.array().cast(
        "array<struct<start_pos:int,end_pos:int,label:string,chunk_text:string>>")).otherwise(
        F.transform(
            pairs,
            lambda p: F.struct(
                F.get(tokens, p["a"])["start_pos"].alias("start_pos"),
                F.get(tokens, p["b"])["end_pos"].alias("end_pos"),
                tag_label(F.get(tags, p["a"])).alias("label"),
                sentence.substr(
                    F.get(tokens, p["a"])["start_pos"] - sentence_start + 1,
                    F.get(tokens, p["b"])["end_pos"] - F.get(tokens, p["a"])["start_pos"],
                ).alias("chunk_text"),
            ),
        )
    )


def coarse_label(label: Column) -> Column:
    """Map a fine gold label (exact case) to its coarse class; unknown labels give null."""
    mapping = F.create_map(*[F.lit(x) for kv in COARSE_LABELS.items() for x in kv])
    return F.when(label.isNull(), F.lit(None).cast("string")).otherwise(F.try_element_at(mapping, label))
