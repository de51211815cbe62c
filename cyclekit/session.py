"""Where jobs keep the tables and state they write.

Jobs that write a table, a model or streaming progress put it under the
shared folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be reachable from every executor (HDFS, S3, a shared mount); a
machine-local folder would lose data when an executor goes away.

Only a local-mode session without that setting gets a fresh temporary
folder, so unit tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    On a local master without the setting, a new temporary folder is made
    and registered as the checkpoint folder of the context (the setting
    itself cannot change in a running session).  On a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "cyclekit writes tables and streaming progress there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cyclekit-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, for one table written by ``name``."""
    return f"{shared_dir(spark)}/cyclekit/{name}/{uuid.uuid4().hex}"
