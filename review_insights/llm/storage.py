"""Intermediate tables in the folder that driver and executors share.

Results that several later steps read are written as Parquet under ``spark.checkpoint.dir``: they
survive the loss of an executor, cut the lineage, and are read back column by column.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session without one (a local run) gets a temporary one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, once per session."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    if f"{package.name}.zip" not in context._python_includes:
        archive = f"{tempfile.mkdtemp(prefix='package-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))


class Workspace:
    """A folder of its own in the shared folder for the tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        ship_package(spark)
        self.spark = spark
        self.path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return the stored rows."""
        self._tables += 1
        path = f"{self.path}/{self._tables}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
