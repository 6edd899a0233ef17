"""Where jobs keep the tables and stream checkpoints they write.

Jobs write under the cluster's shared checkpoint folder, the session
setting ``spark.checkpoint.dir``, so that any executor and a restarted
driver see the same files.  A session in local mode without that setting
gets a fresh folder under the system temp directory; on a cluster the
setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When unset and Spark runs in local mode, a new folder is made and set
    as the checkpoint directory; otherwise this raises.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    A given ``run_id`` names a stable folder, so a job restarted with the
    same id resumes from its checkpoint; without one a new folder is made.
    """
    run = run_id or uuid.uuid4().hex
    return os.path.join(shared_dir(spark), "churnlens", job, run)
