"""Data dictionaries: typing raw snapshot rows into rules, validation, unification, diffs and version history.

Dictionaries are small (one row per field or tag per version), so their windows and joins are cheap; what matters is
that every rule is typed the same way wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veil.functions import rules as R

FIELD_KEY = ["dict_version", "table_name", "field_name"]
TAG_KEY = ["dict_version", "tag"]
# Attributes whose change opens a new validity range of a rule.
HISTORY_ATTRS = ["action", "included", "visible", "is_validation_id", "safe_harbor"]
# Attributes whose change makes a rule CHANGED between versions.
DIFF_ATTRS = HISTORY_ATTRS + ["data_type", "type_length"]


def _blank_to_null(c):
    return F.when(R.blank(c), F.lit(None).cast("string")).otherwise(F.trim(c))


def typed_field_rows(raw: DataFrame, actions: dict[str, str] = R.FIELD_ACTIONS) -> DataFrame:
    """Type every field-dictionary row (repeated keys still present, with ``n_key_rows``)."""
    ftype = F.trim(F.col("field_type"))
    length_txt = F.regexp_extract(ftype, r"^[^ (]+[ (]+([0-9]+)", 1)
    typed = raw.select(
        F.col("dict_version").cast("int").alias("dict_version"),
        F.trim("table_name").alias("table_name"),
        F.trim("field_name").alias("field_name"),
        F.upper(F.regexp_extract(ftype, r"^([^ (]*)", 1)).alias("data_type"),
        F.when(length_txt != "", length_txt.cast("int")).alias("type_length"),
        R.action_of(R.chosen_action(F.col("transformation"), F.col("transformation1")), actions)
        .alias("action"),
        R.yes_no(F.col("include")).alias("included"),
        R.yes_no(F.col("visible")).alias("visible"),
        R.yes_no(F.col("is_primary")).alias("is_primary"),
        F.coalesce(F.trim("flag") == "VALIDATION_ID_FIELD", F.lit(False)).alias("is_validation_id"),
        _blank_to_null(F.col("ref_table")).alias("ref_table"),
        _blank_to_null(F.col("ref_field")).alias("ref_field"),
        R.iso_date(F.col("reviewed_on")).alias("reviewed_on"),
        F.col("include").alias("raw_include"),
        F.col("visible").alias("raw_visible"),
        F.col("reviewed_on").alias("raw_reviewed_on"),
    )
    return typed.withColumn("n_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*FIELD_KEY)))


def field_rules(raw: DataFrame, actions: dict[str, str] = R.FIELD_ACTIONS) -> DataFrame:
    """Typed field rules, one per (dict_version, table_name, field_name) occurring exactly once in its version."""
    return typed_field_rows(raw, actions).filter(F.col("n_key_rows") == 1).select(
        "dict_version", "table_name", "field_name", "data_type", "type_length", "action", "included", "visible",
        "is_primary", "is_validation_id", "ref_table", "ref_field", "reviewed_on",
    )


def _vm_bound(text, which: int):
    t = F.trim(text)
    part = F.when(t.contains("-"), F.split(t, "-").getItem(which)).otherwise(t)
    part = F.trim(part)
    return F.when(part.rlike("^[0-9]+$"), part.cast("int")).otherwise(F.lit(None).cast("int"))


def typed_tag_rows(raw: DataFrame) -> DataFrame:
    """Type every tag-dictionary row (repeated tags still present, with ``n_key_rows``)."""
    typed = raw.select(
        F.col("dict_version").cast("int").alias("dict_version"),
        R.normalize_tag(F.col("tag")).alias("tag"),
        F.col("keyword"),
        F.upper(F.trim("vr")).alias("vr"),
        _vm_bound(F.col("vm"), 0).alias("vm_min"),
        _vm_bound(F.col("vm"), 1).alias("vm_max"),
        R.action_of(R.chosen_action(F.col("transformation"), F.col("transformation1")), R.TAG_ACTIONS)
        .alias("action"),
        R.true_false_blank(F.col("safe_harbor")).alias("safe_harbor"),
        R.true_false_blank(F.col("present_in_data")).alias("present_in_data"),
        R.us_date(F.col("reviewed_on")).alias("reviewed_on"),
        F.col("safe_harbor").alias("raw_safe_harbor"),
        F.col("reviewed_on").alias("raw_reviewed_on"),
    )
    return typed.withColumn("n_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*TAG_KEY)))


def tag_rules(raw: DataFrame) -> DataFrame:
    """Typed tag rules, one per (dict_version, tag) whose normalised tag occurs once in its version."""
    return typed_tag_rows(raw).filter(F.col("n_key_rows") == 1).select(
        "dict_version", "tag", "keyword", "vr", "vm_min", "vm_max", "action", "safe_harbor", "present_in_data",
        "reviewed_on",
    )


def common_rules(fields: DataFrame, tags: DataFrame) -> DataFrame:
    """Both rule sets in one schema: ``source, dict_version, element`` plus the compared attributes."""
    f = fields.select(
        F.lit("field").alias("source"), "dict_version",
        F.concat_ws(".", "table_name", "field_name").alias("element"),
        "action", "included", "visible", "is_validation_id", F.lit(None).cast("boolean").alias("safe_harbor"),
        "data_type", "type_length",
    )
    t = tags.select(
        F.lit("tag").alias("source"), "dict_version", F.col("tag").alias("element"),
        "action", F.lit(True).alias("included"), F.lit(True).alias("visible"),
        F.lit(False).alias("is_validation_id"), "safe_harbor", F.col("vr").alias("data_type"),
        F.lit(None).cast("int").alias("type_length"),
    )
    return f.unionByName(t)


def validation_problems(field_raw: DataFrame, tag_raw: DataFrame) -> DataFrame:
    """Every problem in both dictionaries: DUPLICATE_KEY, UNKNOWN_ACTION, BAD_FLAG and BAD_DATE with row counts."""
    ok_flag = ["yes", "no", "true", "false", ""]

    def bad_flag(c):
        return F.coalesce(~R.norm(c).isin(ok_flag), F.lit(False))

    f = typed_field_rows(field_raw).select(
        F.lit("field").alias("source"), "dict_version",
        F.concat_ws(".", "table_name", "field_name").alias("element"),
        F.array_compact(F.array(
            F.when(F.col("n_key_rows") > 1, F.lit("DUPLICATE_KEY")),
            F.when(F.col("action") == "UNKNOWN", F.lit("UNKNOWN_ACTION")),
            F.when(bad_flag(F.col("raw_include")) | bad_flag(F.col("raw_visible")), F.lit("BAD_FLAG")),
            F.when(~R.blank(F.col("raw_reviewed_on")) & F.col("reviewed_on").isNull(), F.lit("BAD_DATE")),
        )).alias("problems"),
    )
    t = typed_tag_rows(tag_raw).select(
        F.lit("tag").alias("source"), "dict_version", F.col("tag").alias("element"),
        F.array_compact(F.array(
            F.when(F.col("n_key_rows") > 1, F.lit("DUPLICATE_KEY")),
            F.when(F.col("action") == "UNKNOWN", F.lit("UNKNOWN_ACTION")),
            F.when(bad_flag(F.col("raw_safe_harbor")), F.lit("BAD_FLAG")),
            F.when(~R.blank(F.col("raw_reviewed_on")) & F.col("reviewed_on").isNull(), F.lit("BAD_DATE")),
        )).alias("problems"),
    )
    rows = f.unionByName(t).select("source", "dict_version", "element", F.explode("problems").alias("problem"))
    return rows.groupBy("source", "dict_version", "element", "problem").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows")
    )


def unify_rules(fields: DataFrame, tags: DataFrame) -> DataFrame:
    """The latest field and tag rules in one schema keyed by (modality, container, element)."""
    def latest(df: DataFrame) -> DataFrame:
        top = df.agg(F.max("dict_version").alias("__top"))
        return df.join(F.broadcast(top), F.col("dict_version") == F.col("__top")).drop("__top")

    lf, lt = latest(fields), latest(tags)
    f = lf.select(
        F.lit("table").alias("modality"), F.col("table_name").alias("container"), F.col("field_name").alias("element"),
        "data_type", "action", "included", "visible", F.lit(None).cast("boolean").alias("safe_harbor"),
        "is_validation_id", "reviewed_on", F.col("dict_version").alias("source_version"),
    )
    t = lt.select(
        F.lit("dicom").alias("modality"), F.lit("dicom").alias("container"), F.col("tag").alias("element"),
        F.col("vr").alias("data_type"), "action", F.lit(True).alias("included"), F.lit(True).alias("visible"),
        "safe_harbor", F.lit(False).alias("is_validation_id"), "reviewed_on",
        F.col("dict_version").alias("source_version"),
    )
    return f.unionByName(t)


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys that occur on more than one row."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def source_versions(raw_versions: DataFrame) -> DataFrame:
    """``(source, dict_version, idx, next_version, is_last)`` for each source's snapshot versions in order."""
    w = Window.partitionBy("source").orderBy("dict_version")
    v = raw_versions.distinct()
    return v.select(
        "source", "dict_version",
        F.row_number().over(w).alias("idx"),
        F.lead("dict_version").over(w).alias("next_version"),
    )


def diff_rules(rules: DataFrame, versions: DataFrame) -> DataFrame:
    """ADDED, REMOVED and CHANGED keys of each version against the version before it (per source)."""
    prev = versions.select("source", F.col("next_version").alias("to_version"),
                           F.col("dict_version").alias("from_version")).filter(F.col("to_version").isNotNull())
    old = rules.join(prev, (rules["source"] == prev["source"]) & (rules["dict_version"] == prev["from_version"])) \
        .select(rules["source"], "to_version", "from_version", "element",
                *[F.col(c).alias(f"old_{c}") for c in DIFF_ATTRS])
    new = rules.join(prev, (rules["source"] == prev["source"]) & (rules["dict_version"] == prev["to_version"])) \
        .select(rules["source"], "to_version", "from_version", "element",
                *[F.col(c).alias(f"new_{c}") for c in DIFF_ATTRS])
    j = old.join(new, ["source", "to_version", "from_version", "element"], "full")
    in_old = F.col("old_action").isNotNull()
    in_new = F.col("new_action").isNotNull()
    same = F.lit(True)
    for c in DIFF_ATTRS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(in_new & ~in_old, "ADDED").when(in_old & ~in_new, "REMOVED").when(~same, "CHANGED")
    return j.select(
        "source", F.col("from_version").cast("int"), F.col("to_version").cast("int"), "element",
        change.alias("change"), F.col("old_action"), F.col("new_action"),
    ).filter(F.col("change").isNotNull())


def rule_history(rules: DataFrame, versions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive versions in which a key is present with the same attributes.

    ``valid_to`` is the first version after the run (exclusive), or null when the run reaches the latest version.
    A key missing from a version ends its run; if it returns, a new run starts.
    """
    r = rules.join(versions.select("source", "dict_version", "idx", "next_version"), ["source", "dict_version"])
    w = Window.partitionBy("source", "element").orderBy("idx")
    prev_same = F.lit(True)
    for c in HISTORY_ATTRS:
        prev_same = prev_same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = F.when((F.lag("idx").over(w) == F.col("idx") - 1) & prev_same, 0).otherwise(1)
    r = r.withColumn("start", starts).withColumn(
        "run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = r.groupBy("source", "element", "run").agg(
        F.min("dict_version").alias("valid_from"),
        F.max_by("next_version", "idx").alias("valid_to"),
        *[F.first(c).alias(c) for c in HISTORY_ATTRS],
    )
    return runs.select(
        "source", "element", F.col("valid_from").cast("int"), F.col("valid_to").cast("int"), *HISTORY_ATTRS
    )


def rules_as_of(history: DataFrame, version: int) -> DataFrame:
    """The rules in force at ``version``: history rows with valid_from <= version < valid_to (or open)."""
    return history.filter(
        (F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.lit(version) < F.col("valid_to")))
    ).select("source", "element", *HISTORY_ATTRS)
