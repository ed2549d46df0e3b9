"""Session settings and working folders shared by every job."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Capture ids and dates are UTC; JSON bodies may repeat an object key, which
    the feed's own decoder resolves as "last one wins".
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, staging tables and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when the session names none (a local test
    session) is a fresh scratch folder made and registered as the session's
    checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="oddsforge-")
        log.warning("spark.checkpoint.dir is unset; using local scratch folder %s", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, under :func:`work_root`."""
    return f"{work_root(spark)}/oddsforge/{job}/{uuid.uuid4().hex}"
