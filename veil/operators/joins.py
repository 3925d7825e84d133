"""Join helpers that broadcast a side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes, that a job broadcasts on purpose (dictionaries, vocabularies, boxes). Anything larger is
# left to the planner, which may still broadcast it at run time when adaptive execution measures it as small.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20

# Types that take eight bytes or less in a row. The size of others depends on their values.
NARROW = {"bigint", "int", "smallint", "tinyint", "boolean", "double", "float", "date", "timestamp"}


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes; otherwise return it as is.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap. Texts and arrays count as long as they are written out.
    """
    wide = [name for name, kind in df.dtypes if kind not in NARROW]
    written = F.octet_length(F.to_json(F.struct(*(F.col(f"`{name}`") for name in wide)))) if wide else F.lit(0)
    rows = df.limit(max_rows + 1).agg(F.count("*").alias("n"), F.sum(written + 8 * len(df.columns)).alias("size")).first()
    return F.broadcast(df) if rows["n"] <= max_rows and (rows["size"] or 0) <= max_bytes else df
