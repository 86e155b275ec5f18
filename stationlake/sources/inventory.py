"""Listing published files with their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVENTORY = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType())]
)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it.

    The checksummed local file system hides its checksum files, so the plain one is used.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (files.getRaw() if files.getUri().getScheme() == "file" else files), path


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix``, recursively, with its byte length.

    Bookkeeping files (success marks, checksums) count too, so the sizes add up
    to the folder's total.  Folders are not rows, and an absent or empty prefix
    yields no rows rather than an error.  Only file metadata is read.
    """
    files, path = file_system(spark, prefix)
    found = []
    if files.exists(path):
        listing = files.listFiles(path, True)
        while listing.hasNext():
            file = listing.next()
            found.append((file.getPath().toString(), file.getLen()))
    return spark.createDataFrame(found, INVENTORY)
