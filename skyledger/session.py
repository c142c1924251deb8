"""Session helpers: a configured local session and shared working folders."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "skyledger") -> SparkSession:
    """A local session set up the way the library expects: UTC, AQE, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a local session without that setting gets a folder of its own; a
    cluster session without it is an error, since executors need a shared path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="skyledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_load_id() -> str:
    """A unique, time-ordered name for one load or run."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/skyledger/{purpose}-{new_load_id()}"
