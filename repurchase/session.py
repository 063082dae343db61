"""Session helpers: a local session for command-line runs and the shared folder
that jobs write their tables, checkpoints and snapshots to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "repurchase", cores: int | str = "*") -> SparkSession:
    """A local session with adaptive execution on, for command-line runs and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (a remote session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``, else from the folder already given
    to ``SparkContext.setCheckpointDir``. Jobs write checkpoints and result
    tables below it, so every executor can read what another wrote and a lost
    executor loses nothing. A local session without either gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not shared.
    """
    sc = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc is not None:
        base = sc.getCheckpointDir()
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="repurchase-")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so later steps neither repeat nor rewrite its plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/repurchase/{job}/{uuid.uuid4().hex}"
