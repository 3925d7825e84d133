"""Masking of any table's text column in one call, and the same as a Spark ML stage that can be saved."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.functions.arrays import merge_regions, with_masked
from veil.operators.entities import REGISTRY_COLS, registry_values, with_rule_spans
from veil.sources.tables import SCHEMAS


def mask_column(df: DataFrame, text_col: str, out: str | None = None, patients: DataFrame | None = None,
                subject_col: str = "patient_id", char: str = "*", length: int | None = 4,
                count_col: str | None = None) -> DataFrame:
    """``df`` with the identifiers in ``text_col`` masked; the original text is not in the result.

    The masked text takes the place of the column, or goes to ``out``. With ``patients`` each row's text is also searched
    for the registry values of its own patient, named in ``subject_col``; a subject that is null or not registered gets
    the rules that need no registry. ``length=None`` makes masks as long as what they hide. ``count_col`` adds the number
    of masked regions. Null text stays null with 0 regions. Rows and all other columns stay as they are.
    """
    if len(char) != 1:
        raise ValueError("the mask character must be a single character")
    out = out or text_col
    kept = [name for name in df.columns if name not in (text_col, out, count_col)]
    # Everything goes into structs of its own, so no column of the table can clash with those needed here.
    rows = df.select(F.struct(*kept).alias("__row") if kept else F.lit(0).alias("__row"), F.col(text_col).alias("__text"),
                     (F.col(subject_col) if patients is not None else F.lit(None)).alias("__subject"))
    registry = False
    if patients is not None:
        values = registry_values(patients).select(F.col("patient_id").alias("__patient"), F.struct(*REGISTRY_COLS).alias("__own"))
        rows = rows.join(values, F.col("__subject") == F.col("__patient"), "left")
        registry = F.col("__own")
    rows = with_rule_spans(rows, "__text", "__spans", registry)
    rows = rows.withColumn("__regions", merge_regions(F.col("__spans")))
    rows = with_masked(rows, F.col("__text"), "__regions", "__masked", char, length)
    results = {name: F.col("__row")[name] for name in kept} | {out: F.col("__masked")}
    if count_col:
        results[count_col] = F.when(F.col("__text").isNull(), 0).otherwise(F.size("__regions")).cast("int")
    order = [name for name in df.columns if name in results]
    return rows.select(*(results[name].alias(name) for name in order + [name for name in results if name not in order]))


class IdentifierMasker(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """``mask_column`` as a stage: save it once, load it anywhere and apply it to any table.

    ``registryPath`` names the stored patient registry; without it only the fixed rules apply. ``maskLength=0`` makes
    masks as long as what they hide.
    """

    textCol = Param(Params._dummy(), "textCol", "text column to mask", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "column of the masked text; empty for the same", TypeConverters.toString)
    countCol = Param(Params._dummy(), "countCol", "column of the number of regions; empty for none", TypeConverters.toString)
    subjectCol = Param(Params._dummy(), "subjectCol", "column with the patient's id", TypeConverters.toString)
    registryPath = Param(Params._dummy(), "registryPath", "Parquet path of the patient registry", TypeConverters.toString)
    maskChar = Param(Params._dummy(), "maskChar", "mask character", TypeConverters.toString)
    maskLength = Param(Params._dummy(), "maskLength", "mask length", TypeConverters.toInt)

    @keyword_only
    def __init__(self, textCol: str = "text", outputCol: str = "", countCol: str = "", subjectCol: str = "patient_id",
                 registryPath: str = "", maskChar: str = "*", maskLength: int = 4) -> None:
        super().__init__()
        self._setDefault(textCol="text", outputCol="", countCol="", subjectCol="patient_id", registryPath="", maskChar="*",
                         maskLength=4)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        value = {param.name: self.getOrDefault(param) for param in self.params}
        path = value["registryPath"]
        patients = df.sparkSession.read.schema(SCHEMAS["patients"]).parquet(path) if path else None
        return mask_column(df, value["textCol"], value["outputCol"] or None, patients, value["subjectCol"], value["maskChar"],
                           value["maskLength"] or None, value["countCol"] or None)
