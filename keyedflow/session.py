"""Session helpers: time zone and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so epoch arithmetic is repeatable."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and streaming checkpoints go below it, so every executor
    and a restarted driver can see them.  The folder must be set on the
    session; nothing falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyedflow-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one job run below the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/keyedflow/{name}/{run_id}"
