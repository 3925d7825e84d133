"""Quality control of a de-identified delivery against its source and dictionary. Reports are counts only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def vendor_column(name: str, vendor_cols: list[str]) -> str | None:
    """The vendor column for a source column: the same name, or the name with '_id' read as '_ref'."""
    if name in vendor_cols:
        return name
    if name.endswith("_id") and name[:-3] + "_ref" in vendor_cols:
        return name[:-3] + "_ref"
    return None


def paired_rows(source: DataFrame, vendor: DataFrame, id_col: str, source_cols: list[str],
                vendor_cols: list[str]) -> DataFrame:
    """Vendor rows joined to the one distinct source row carrying their ``id_col``.

    Source copies are collapsed first; ids on two or more distinct source rows are left unpaired. Vendor repeats
    each pair again. Columns are prefixed ``s_`` (source) and ``v_`` (vendor).
    """
    distinct_src = source.distinct()
    unique_ids = distinct_src.groupBy(id_col).count().filter(F.col("count") == 1).select(id_col)
    src = distinct_src.join(unique_ids, id_col, "left_semi").select(
        *[F.col(c).alias(f"s_{c}") for c in source_cols])
    ven = vendor.select(*[F.col(c).alias(f"v_{c}") for c in vendor_cols])
    return ven.join(src, F.col(f"v_{id_col}") == F.col(f"s_{id_col}"))


def shift_days(vendor_ts: Column, source_ts: Column) -> Column:
    """Vendor minus source in (possibly fractional) days."""
    return (F.unix_micros(vendor_ts) - F.unix_micros(source_ts)) / F.lit(float(DAY_MICROS))


def whole_day_shift_ok(vendor_ts: Column, source_ts: Column) -> Column:
    """True when the shift is a whole, non-zero number of days within a year either way."""
    diff = F.unix_micros(vendor_ts) - F.unix_micros(source_ts)
    days = diff / F.lit(DAY_MICROS)
    return (diff % F.lit(DAY_MICROS) == 0) & (F.abs(days) >= 1) & (F.abs(days) <= 365)


def exactly_one_null(a: Column, b: Column) -> Column:
    return a.isNull() != b.isNull()


def transformation_checks(pairs: DataFrame, rules: list[dict], vendor_cols: list[str]) -> DataFrame:
    """One row per rule: ``(element, action, n_checked, n_violations)``, from one aggregation over the pairs."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    plan = []
    for i, r in enumerate(rules):
        name, action = r["field_name"], r["action"]
        vcol = vendor_column(name, vendor_cols)
        if action == "DROP" or not r["included"]:
            plan.append((name, action, "static", 1 if vcol else 0))
            continue
        s = F.col(f"s_{name}")
        v = F.col(f"v_{vcol}") if vcol else None
        if v is None:
            bad = F.lit(True)
        elif action == "KEEP":
            bad = ~s.eqNullSafe(v)
        elif action == "DATE_SHIFT":
            bad = exactly_one_null(s, v) | (s.isNotNull() & v.isNotNull() & ~whole_day_shift_ok(v, s))
        elif action == "SURROGATE":
            bad = exactly_one_null(s, v) | (s.isNotNull() & v.isNotNull() & (v == s.cast("string")))
        else:
            bad = F.lit(True)
        aggs.append(F.count_if(bad).alias(f"__v{i}"))
        plan.append((name, action, "agg", i))
    row = pairs.agg(*aggs).first()
    out = []
    for name, action, kind, val in plan:
        if kind == "static":
            out.append((name, action, 1, val))
        else:
            out.append((name, action, row["__n"], row[f"__v{val}"]))
    return out


def reconcile(source: DataFrame, vendor: DataFrame, field: str) -> DataFrame:
    """Values of a validation-id field whose row counts differ between source and vendor (LOST or ADDED)."""
    s = source.filter(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("source_count"))
    v = vendor.filter(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("vendor_count"))
    j = s.join(v, field, "full").select(
        F.lit(field).alias("field"), F.col(field).cast("bigint").alias("value"),
        F.coalesce("source_count", F.lit(0)).alias("source_count"),
        F.coalesce("vendor_count", F.lit(0)).alias("vendor_count"),
    )
    status = F.when(F.col("vendor_count") < F.col("source_count"), "LOST").otherwise("ADDED")
    return j.filter(F.col("source_count") != F.col("vendor_count")).withColumn("status", status)


def shift_audit(pairs: DataFrame, ts_cols: list[str], subject: str = "patient_id") -> DataFrame:
    """Per source subject: paired rows, distinct shifts (days), their range, and whether they are one valid shift.

    Shifts are made distinct per subject before the per-subject aggregate, so a subject with many rows (or many
    inconsistent shifts) is reduced by partial aggregation and never gathered into one list.
    """
    p = pairs.filter(F.col(f"s_{subject}").isNotNull())
    shifts = F.array_compact(F.array(*[
        F.when(F.col(f"s_{c}").isNotNull() & F.col(f"v_{c}").isNotNull(),
               F.struct(shift_days(F.col(f"v_{c}"), F.col(f"s_{c}")).alias("d"),
                        whole_day_shift_ok(F.col(f"v_{c}"), F.col(f"s_{c}")).alias("ok")))
        for c in ts_cols
    ]))
    rows = p.groupBy(F.col(f"s_{subject}").alias(subject)).agg(F.count(F.lit(1)).alias("n_rows"))
    distinct_shifts = p.select(F.col(f"s_{subject}").alias(subject), F.explode(shifts).alias("s")).select(
        subject, "s.d", "s.ok").distinct()
    per_subject = distinct_shifts.groupBy(subject).agg(
        F.count(F.lit(1)).alias("n_shifts"), F.min("d").alias("min_shift_days"), F.max("d").alias("max_shift_days"),
        F.bool_and("ok").alias("all_ok"),
    )
    return per_subject.join(rows, subject).select(
        subject, "n_rows", "n_shifts", "min_shift_days", "max_shift_days",
        ((F.col("n_shifts") == 1) & F.col("all_ok")).alias("ok"),
    )


def surrogate_pairs(pairs: DataFrame, id_col: str, ref_col: str, field: str) -> DataFrame:
    """Refs linked to 2+ distinct ids (REF_SHARED) and ids linked to 2+ distinct refs (ID_SPLIT)."""
    p = pairs.select(F.col(f"s_{id_col}").cast("string").alias("id"), F.col(f"v_{ref_col}").alias("ref")) \
        .filter(F.col("id").isNotNull() & F.col("ref").isNotNull()).distinct()
    shared = p.groupBy("ref").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        F.lit(field).alias("field"), F.lit("REF_SHARED").alias("kind"), F.col("ref").alias("value"),
        F.col("n").alias("n_counterparts"))
    split = p.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        F.lit(field).alias("field"), F.lit("ID_SPLIT").alias("kind"), F.col("id").alias("value"),
        F.col("n").alias("n_counterparts"))
    return shared.unionByName(split)
