"""Where jobs put tables, checkpoints and intermediate results.

All of it goes under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return location.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/roadpulse/{label}-{uuid.uuid4().hex[:16]}"


def table_path(data_dir: str, table: str) -> str:
    """Location of a named table in a dataset folder of ``<table>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
