"""Folders for tables and files that a job writes on its way."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, below the session's checkpoint folder, which all executors see."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return f"{shared}/{name}-{uuid.uuid4()}"
