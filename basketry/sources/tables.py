"""Table access and file-system checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` (local, HDFS, S3 or any Hadoop URI)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    return bool(file_system(spark, path).exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)))


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Fail when the output folder already exists; results are never overwritten."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def without_escapes(name: Column) -> Column:
    """Signs written as % and two digits restored. A name with other uses of % stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def source_file() -> Column:
    """The path of the file that a row was read from, as it is named on its file system."""
    return without_escapes(F.col("_metadata.file_path"))
