"""Where a job may write, and the clock of a load.

Jobs that materialise tables or cut lineage write under the shared folder
the cluster names in ``spark.checkpoint.dir``; a machine-local folder would
vanish with the executor that wrote it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when none is configured, because any fallback would be local to
    one machine.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def load_time() -> dt.datetime:
    """The instant a load starts; every row the load stamps gets this value."""
    return dt.datetime.now(dt.timezone.utc)
