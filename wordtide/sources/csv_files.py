"""Post exports read straight from CSV files with Spark's CSV reader.

The default dialect sets only the header option: every physical line is a record, so a quoted
line break cuts a post short and leaves a junk row. With
``multiline`` the reader honours quoted line breaks and doubled quotes (RFC 4180), at the cost
of reading each file in one task. Malformed rows are kept (permissive mode); all columns are
strings, named by each file's own header, with no type inference.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, those with the same header line together."""
    found = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                          F.monotonically_increasing_id().alias("row"))
             .where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "row").alias("header")))
    files = defaultdict(list)
    for row in found.orderBy("file_path").collect():
        files[row["header"]].append(row["file_path"])
    return list(files.values())


def read_posts_csv_files(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All files under ``path``, each read by its own header; columns that a file lacks are null."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    found = None
    for files in _files_by_header(spark, path):
        part = reader.csv(files)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return found if found is not None else reader.csv(path)
