"""Write a de-identified table and check it against its rules, reading the source once.

While a table is written, Spark's observed metrics count rows, changes and broken rules per column, and add up a hash of
every released row. The written table is then read back and must give the same sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from veil.functions.keyed import MAX_SHIFT_DAYS
from veil.sources import write_table

SURROGATE = "^[0-9a-f]{64}$"


def broken(action: str, source: Column, released: Column) -> Column:
    """Whether a released value breaks the promise of its action."""
    if action == "KEEP":
        fault = ~released.eqNullSafe(source)
    elif action == "SURROGATE":
        fault = (source.isNull() != released.isNull()) | ~released.rlike(SURROGATE)
    elif action == "DATE_SHIFT":
        days = (F.unix_micros(released.cast("timestamp")) - F.unix_micros(source.cast("timestamp"))) / 86_400_000_000
        fault = (days == 0) | (days != F.floor(days)) | (F.abs(days) > MAX_SHIFT_DAYS) | (source.isNull() & released.isNotNull())
    else:  # masked text
        fault = source.isNull() != released.isNull()
    return F.coalesce(fault, F.lit(False))


def row_sum(columns: list[Column]) -> Column:
    """The sum of a 64-bit hash of every row: equal for equal rows in any order."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0)).alias("row_sum")


def write_checked(rows: DataFrame, released: dict[str, Column], metrics: dict[str, Column], path: str) -> dict[str, int]:
    """Write the ``released`` columns of ``rows`` to ``path`` and return ``metrics`` over the rows, the row count as ``n``.

    Metrics may use the columns of ``rows`` and, by ``out.<name>``, the released ones. Raises if the table read back differs.
    """
    seen = Observation()
    values = F.struct(*(value.alias(name) for name, value in released.items()))
    rows = rows.withColumn("out", values).observe(
        seen, F.count(F.lit(1)).alias("n"), row_sum([F.col(f"out.{name}") for name in released]),
        *(value.alias(name) for name, value in metrics.items()))
    write_table(rows.select("out.*"), path)
    stored = rows.sparkSession.read.parquet(path)
    if stored.columns != list(released):
        raise RuntimeError(f"{path} holds other columns than those to be released")
    found = stored.agg(F.count(F.lit(1)), row_sum([F.col(name) for name in released])).first()
    if tuple(found) != (seen.get["n"], seen.get["row_sum"]):
        raise RuntimeError(f"{path} does not hold the rows that were checked")
    return seen.get


def write_deidentified(rows: DataFrame, released: dict[str, Column], actions: dict[str, str], path: str) -> dict[str, int]:
    """Write the ``released`` columns of ``rows``, whose column ``source`` holds the source values as a struct.

    Returns the row count ``n`` and ``changed_<column>``; raises if a column breaks the promise of its action.
    """
    metrics = {}
    for c in released:
        before, after = F.col(f"source.{c}"), F.col(f"out.{c}")
        metrics[f"changed_{c}"] = F.count_if(~before.cast("string").eqNullSafe(after.cast("string")))
        metrics[f"broken_{c}"] = F.count_if(broken(actions[c], before, after))
    seen = write_checked(rows, released, metrics, path)
    faults = {c: seen[f"broken_{c}"] for c in released if seen[f"broken_{c}"]}
    if faults:
        raise ValueError(f"{path}: rules are broken, in so many rows: {faults}")
    return seen
