"""Locations a job needs from its Spark session.

Lineage is cut with reliable ``checkpoint()`` in the folder the cluster names
in ``spark.checkpoint.dir``; stored tables go under the session warehouse
(``spark.sql.warehouse.dir``).  Both are shared, cluster-wide locations.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs store tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for a job's stored output, keyed by its input paths.

    Rerunning a job on the same inputs reuses the folder, which is what lets
    streaming jobs resume and storing jobs replace their earlier output.
    """
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/lootaudit/{job}/{key}"


def run_id() -> str:
    """A fresh identifier for one run's private scratch output."""
    return uuid.uuid4().hex[:12]
