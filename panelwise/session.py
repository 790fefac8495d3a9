"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelwise") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    cluster this must name shared storage. Only a local session without the
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelwise-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def numbered_rows(rows: DataFrame, name: str) -> DataFrame:
    """The rows, stored under the work folder, with ``_row``: a number of their own that every later read repeats."""
    path = scratch_path(rows.sparkSession, name)
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return rows.sparkSession.read.schema(numbered.schema).parquet(path)


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder does not exist or holds no data files yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
