"""Session-level helpers: the shared checkpoint folder and tables computed once."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that the session names in ``spark.checkpoint.dir``.

    On a cluster it must be set, to a folder that all executors share. A local session without one
    gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors; "
                               "jobs write intermediate tables there")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="wordtide-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes for itself."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wordtide-{name}-{uuid.uuid4().hex}"


class Scratch:
    """A table written to the shared checkpoint folder: computed once, its lineage cut.

    A lost executor never forces the steps before it to be computed again. (A reliable
    ``checkpoint()`` would compute the rows twice, once to count and once to write.)
    """

    def __init__(self, df: DataFrame, name: str = "stage"):
        self.spark, self.name = df.sparkSession, name
        self._path = scratch_path(self.spark, name)
        df.write.parquet(self._path)
        self.table = self.spark.read.schema(df.schema).parquet(self._path)

    def replace(self, df: DataFrame) -> Scratch:
        """Write ``df``, which may read this table, and then remove this table."""
        new = Scratch(df, self.name)
        self.drop()
        return new

    def drop(self) -> None:
        """Remove the table's folder, which this object made. Nothing may read the table afterwards."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder (see ``Scratch``)."""
    return Scratch(df).table


def keep(df: DataFrame) -> DataFrame:
    """Persist a small derived table (memory, then disk) and compute it once.

    For tables whose lineage is already short, such as one aggregation over a table written by
    ``materialize``: losing a block costs one cheap recomputation, not a rescan of the input.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
