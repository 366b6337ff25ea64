"""Locate, read and register the Parquet tables of a data folder.

A data folder holds one ``<table>.parquet`` (file or directory) per table.
Tables are read lazily: nothing is scanned until an action runs, and Spark
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.schemas import BUSINESS_SCHEMAS

SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}{SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               declared: bool = False) -> DataFrame:
    """Read one table; ``declared=True`` applies its declared schema instead of the footer's."""
    reader = spark.read
    if declared and name in BUSINESS_SCHEMAS:
        reader = reader.schema(BUSINESS_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the tables in a data folder (file names without the suffix).

    Lists through the Hadoop file system of the path, so object stores and
    HDFS work like local folders.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in files]
    return sorted(n[: -len(SUFFIX)] for n in names if n.endswith(SUFFIX))


def register_tables(spark: SparkSession, data_dir: str,
                    names: list[str] | None = None) -> list[str]:
    """Register every table of ``data_dir`` as a temp view named after its file.

    Views belong to the session and are replaced on every call, so two calls
    with different folders never read each other's tables.
    """
    names = names if names is not None else table_names(spark, data_dir)
    # Opening a table reads its Parquet footer on the driver; open them
    # concurrently, then register the views in order.
    with ThreadPoolExecutor(max_workers=min(16, max(1, len(names)))) as pool:
        frames = list(pool.map(lambda name: read_table(spark, data_dir, name), names))
    for name, frame in zip(names, frames):
        frame.createOrReplaceTempView(name)
    return names
