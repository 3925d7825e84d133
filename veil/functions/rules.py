"""Parsing of the text fields in data-dictionary snapshots into typed rule values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column) -> Column:
    """Lower-case, edge-trimmed text; null stays null."""
    return F.lower(F.trim(c))


def blank(c: Column) -> Column:
    """True for null or all-space text."""
    return c.isNull() | (F.trim(c) == "")


def yes_no(c: Column) -> Column:
    """'yes' -> true; 'no', blank or anything else -> false (fail closed)."""
    return F.coalesce(norm(c) == "yes", F.lit(False))


def true_false_blank(c: Column) -> Column:
    """'true' -> true, 'false' -> false, blank or other -> null."""
    v = norm(c)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def chosen_action(primary: Column, fallback: Column) -> Column:
    """The action text: ``primary``, or ``fallback`` when ``primary`` is blank."""
    return F.when(blank(primary), fallback).otherwise(primary)


# Action words of the field dictionary, lower-cased, and the action each names.
FIELD_ACTIONS = {
    "no change": "KEEP",
    "not provided to end user": "DROP",
    "random shift": "DATE_SHIFT",
    "surrogate": "SURROGATE",
}

# Tables with free text may also have columns masked.
TEXT_FIELD_ACTIONS = FIELD_ACTIONS | {"mask": "MASK"}

# Action words of the DICOM tag dictionary, lower-cased, and the action each names.
TAG_ACTIONS = {
    "no change": "KEEP",
    "relative_date": "DATE_SHIFT",
    "random shift": "DATE_SHIFT",
    "remove": "DROP",
    "not provided to end user": "DROP",
    "replace": "SURROGATE",
    "surrogate": "SURROGATE",
}


def action_of(text: Column, table: dict[str, str]) -> Column:
    """Map action text (case and edge spaces ignored) to KEEP, DROP, DATE_SHIFT, SURROGATE or UNKNOWN."""
    v = norm(text)
    expr = F.lit("UNKNOWN")
    for word, action in reversed(list(table.items())):
        expr = F.when(v == word, F.lit(action)).otherwise(expr)
    return expr


def strict_date(text: Column, layout: str, shape: str) -> Column:
    """Parse ``text`` with ``layout`` only when it has the regex ``shape``; impossible dates give null."""
    t = F.trim(text)
    return F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(layout)).cast("date")).otherwise(
        F.lit(None).cast("date")
    )


def iso_date(text: Column) -> Column:
    """yyyy-MM-dd, null when blank or not a real date."""
    return strict_date(text, "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def us_date(text: Column) -> Column:
    """M/d/yyyy, null when blank or not a real date."""
    return strict_date(text, "M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def normalize_tag(tag: Column) -> Column:
    """DICOM tag id as 8 upper-case hex digits from '00100010', '(0010, 0010)', '0010,0010' (any case).

    Anything else gives null.
    """
    t = F.upper(F.trim(tag))
    m = F.regexp_extract(t, r"^\(?\s*([0-9A-F]{4})\s*,?\s*([0-9A-F]{4})\s*\)?$", 1)
    n = F.regexp_extract(t, r"^\(?\s*([0-9A-F]{4})\s*,?\s*([0-9A-F]{4})\s*\)?$", 2)
    return F.when(m != "", F.concat(m, n)).otherwise(F.lit(None).cast("string"))


def dicom_date(text: Column) -> Column:
    """A DICOM DA value (exactly 8 digits, yyyyMMdd) as a date; other layouts and impossible days give null."""
    return F.when(
        text.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    ).otherwise(F.lit(None).cast("date"))
