"""Session settings and the shared folder the warehouse writes to."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# The run date the published jobs use unless a caller passes another one.
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)

# Session settings the warehouse jobs are written for.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "starforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a fresh folder of its own,
    because there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder of the warehouse tables.

    ``spark.starforge.warehouse.dir`` wins when set; otherwise the tables go
    under the folder in ``spark.checkpoint.dir`` itself, not in the session's
    own part of it, so a later session finds them again. Each source folder gets its own warehouse so
    that stateful jobs (high-water marks, stream checkpoints) never mix
    deliveries from different sources.
    """
    base = spark.conf.get("spark.starforge.warehouse.dir", None)
    if not base:
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        base = shared.rstrip("/") + "/warehouse"
    if source_dir is None:
        return base
    norm = os.path.normpath(source_dir)
    tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
    label = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(norm))
    return f"{base}/{label}-{tag}"
