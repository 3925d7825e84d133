"""Dictionary-driven de-identification of tables: one ``select`` built from the rules, no shuffle.

Rules are tiny, so they are collected to the driver and turned into one projection; the data itself is never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from veil.functions.keyed import day_offset, shift_date, shift_timestamp, surrogate

APPLIED_ACTIONS = ("KEEP", "DATE_SHIFT", "SURROGATE")


def table_rules(rules: DataFrame, table: str) -> dict[str, dict]:
    """The rules of one table as ``{field_name: rule}`` (collected: a dictionary has a handful of rows per table)."""
    rows = rules.filter(F.col("table_name") == table).collect()
    return {r["field_name"]: r.asDict() for r in rows}


def shift_expr(df: DataFrame, col: str, offset: Column) -> Column:
    """``col`` moved by ``offset`` whole days (timestamps keep their time of day)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, TimestampType):
        return shift_timestamp(F.col(col), offset)
    if isinstance(dtype, DateType):
        return shift_date(F.col(col), offset)
    raise TypeError(f"cannot shift column {col} of type {dtype.simpleString()}")


def released_columns(df: DataFrame, rules: dict[str, dict], subject_col: str, key: str) -> dict[str, Column]:
    """Each released column with its declared action applied: the included, visible KEEP / DATE_SHIFT / SURROGATE ones.

    Every expression reads the original values. Columns without a rule are dropped (fail closed); an UNKNOWN action
    on a delivered column raises before any data is read.
    """
    unknown = [c for c in df.columns if c in rules and rules[c]["action"] == "UNKNOWN"]
    if unknown:
        raise ValueError(f"unknown de-identification action for columns: {unknown}")
    offset = day_offset(key, F.col(subject_col))
    out = {}
    for c in df.columns:
        rule = rules.get(c)
        if not rule or not rule["included"] or not rule["visible"] or rule["action"] not in APPLIED_ACTIONS:
            continue
        if rule["action"] == "KEEP":
            out[c] = F.col(c)
        elif rule["action"] == "SURROGATE":
            out[c] = surrogate(key, F.col(c))
        else:
            out[c] = shift_expr(df, c, offset)
    return out


def deidentify_table(df: DataFrame, rules: dict[str, dict], subject_col: str, key: str) -> DataFrame:
    """``df`` with the ``released_columns`` only."""
    return df.select(*(value.alias(c) for c, value in released_columns(df, rules, subject_col, key).items()))


def extract_fields(df: DataFrame, rules: dict[str, dict], end_user: bool = True) -> DataFrame:
    """Keep the included columns (and, for end users, only visible ones), values unchanged."""
    keep = [
        c for c in df.columns
        if c in rules and rules[c]["included"] and (rules[c]["visible"] or not end_user)
    ]
    return df.select(*keep)
