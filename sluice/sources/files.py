"""File and lake-table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def matching(folder: str, pattern: str) -> str:
    """The path of all tables in ``folder`` whose name matches ``pattern``, each stored as one file or as a folder of files.

    The braces make a pattern of a plain name too: the streaming file source
    takes a single file only by a pattern, and a folder either way.
    """
    return f"{folder.rstrip('/')}/{{{pattern}}}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that gives fewer splits than the cluster can run at once.

    A table stored as a few large files (or row groups) is read by a few
    tasks; CPU-heavy decoding after such a scan would then run on a few
    cores.  When the scan has fewer than ``min_partitions`` (default: the
    default parallelism) partitions it is repartitioned round-robin;
    otherwise it is returned unchanged, so a large, well-split lake table
    pays no extra shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the types are declared; without it they are inferred,
    which costs an extra pass over the files and should be kept to ad-hoc use.
    """
    reader = spark.read.option("header", header)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset (local, HDFS or S3-compatible URI)."""
    return spark.read.parquet(path)


def scan_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a lake table in format ``fmt`` (parquet, delta, ...)."""
    return spark.read.format(fmt).load(path)
