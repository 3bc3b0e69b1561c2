"""Session-level helpers: where jobs may write intermediate and output data.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; every
checkpoint, stream checkpoint and job output made by this library lives under
it.  Only when the setting is absent in a local session is a fresh local folder
created and registered; on a cluster that is an error, as executors don't share it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only if unset."""
    sc = spark.sparkContext
    path = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"set {_CONF_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
