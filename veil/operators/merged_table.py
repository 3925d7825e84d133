"""A stored table that batches are merged into by key, rewriting only the parts that a batch touches.

Rows are dealt into parts by a hash of their key. A merge reads the touched parts, keeps for every key the row that comes
first in the given order, and writes those parts anew. Then one small version table names the files of every part, old and
new. Readers follow the latest version, so they see a merge as a whole or not at all, and an interrupted merge changes
nothing. Merging the same batch again changes no row. Files of earlier versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.session import path_exists, shared_dir

PARTS = 64


def latest_version(spark: SparkSession, target: str) -> tuple[int, dict[int, str]]:
    """``(version, folder of each part)``; version 0 has no parts."""
    if not path_exists(spark, f"{target}/versions"):
        return 0, {}
    versions = spark.read.schema("part INT, folder STRING, version INT").parquet(f"{target}/versions")
    top = versions.agg(F.max("version")).first()[0]
    # One row per part at most.
    return top or 0, {row["part"]: row["folder"] for row in versions.where(F.col("version") == top).collect()}


def stored_parts(spark: SparkSession, folders: dict[int, str], schema: str) -> DataFrame:
    """The rows of the given parts."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(f"{folder}/part={part}" for part, folder in folders.items()))


def read_merged(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The table as of the latest merge."""
    return stored_parts(spark, latest_version(spark, target)[1], schema)


def merge_batch(target: str, batch: DataFrame, key: list[str], newest: Column, schema: str, parts: int = PARTS) -> int:
    """Merge ``batch`` into the table at ``target``: per ``key`` the row with the largest ``newest`` stays.

    A stored row stays if a new one is equally new. Returns the number of parts written. ``parts`` counts for a new table
    and must stay the same for its lifetime.
    """
    spark = batch.sparkSession
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")
    columns = [field.strip().split(" ")[0] for field in schema.split(", ")]
    # The batch is read twice, so it is written once.
    waiting = shared_dir(spark, "merge-batch")
    batch.select(*columns).write.parquet(waiting)
    batch = spark.read.schema(schema).parquet(waiting)
    touched = {row["part"] for row in batch.select(part.alias("part")).distinct().collect()}
    version, folders = latest_version(spark, target)
    if not touched:
        return 0
    stored = stored_parts(spark, {p: f for p, f in folders.items() if p in touched}, schema)
    both = stored.withColumn("_stored", F.lit(1)).union(batch.withColumn("_stored", F.lit(0)))
    # Rows of one key are in one part, so dealing the rows by part serves the choice and the writing alike.
    best = both.withColumn("part", part).repartition("part").groupBy("part", *key).agg(
        F.max_by(F.struct(*columns), F.struct(newest, "_stored")).alias("row")).select("part", "row.*")
    folder = shared_dir(spark, "merged-parts")
    best.write.partitionBy("part").parquet(folder)
    folders |= dict.fromkeys(touched, folder)
    manifest = spark.createDataFrame(sorted(folders.items()), "part INT, folder STRING").coalesce(1)
    manifest.write.mode("errorifexists").parquet(f"{target}/versions/version={version + 1}")
    return len(touched)
