"""Session helpers: a configured local session for scripts and tests, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution with skew splitting, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The non-empty filter Spark infers for explode gets pushed below the projections that build annotation arrays,
    # copying those arrays into per-element lambdas (quadratic work). Exploding an empty array yields no rows anyway.
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "veil",
                  memory: str = "8g") -> SparkSession:
    """A local session configured like the cluster jobs expect (used by scripts and tests)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's checkpoint directory.

    The checkpoint directory is read from ``spark.checkpoint.dir`` (a shared file system on a cluster). When the
    setting is absent in a local session, a folder under the system temporary directory is set as the default. On a
    cluster that is an error, since executors would each write to a disk of their own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"veil-checkpoints-{uuid.uuid4().hex[:8]}")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system. A failing file system raises an error instead of answering no."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory, reusing ``spark.checkpoint.dir`` when set."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        shared_dir(spark, "init")
        base = spark.conf.get("spark.checkpoint.dir")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base
