"""Idempotent micro-batch sinks and a runner that processes everything available and stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.session import path_exists


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process all input available now through ``batch_fn`` (foreachBatch), then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(
        availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to ``sink/batch_id=<id>``, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batches of a sink (optionally only those before ``before``); empty when none exist."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    df = spark.read.schema(schema + ", batch_id BIGINT").parquet(sink)
    return df if before is None else df.filter(F.col("batch_id") < before)
