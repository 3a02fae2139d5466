"""Session helpers: the UTC session zone and the shared working folder.

Jobs that write (stream checkpoints, KPI stores, landed tables) put their files
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage every executor can reach.  Only a local-mode session without
that setting gets a fresh private folder, so tests and laptop runs work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render and parse zone-less timestamps as UTC, the shop's clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (a start-up setting).  When it is
    unset and the master is local, a private folder is created once per
    application; on a cluster an unset value is an error rather than a
    silent machine-local path.  ``DataFrame.checkpoint`` is pointed at a
    subfolder when the context has no checkpoint folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="clickpulse-")
        _LOCAL_ROOTS[sc.applicationId] = root
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/clickpulse/{job}/{uuid.uuid4().hex}"
