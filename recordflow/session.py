"""Where jobs keep the tables they write.

Jobs that stage lines, log errors or append to targets write Parquet tables under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Each job run gets
its own sub-folder so runs never collide; a caller that wants to keep loading into
the same tables passes that folder explicitly.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables (``spark.checkpoint.dir``).

    Only a local session (one machine, ``local[...]`` master) without the setting
    gets a checkpoint folder of its own; on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/recordflow/{job}-{uuid.uuid4().hex[:12]}"
