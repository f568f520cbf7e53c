"""Reading the input tables of a job from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same dataset read as a stream of arriving files.

    The source path is a one-character glob on the dataset name, which the
    file stream source accepts both for a single file and for a folder of
    part files landing over time.
    """
    schema = read_table(spark, tables_dir, name).schema
    path = _glob_escape(table_path(tables_dir, name))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _glob_escape(path: str) -> str:
    """Escape the characters Hadoop path globs treat specially."""
    return "".join("\\" + ch if ch in "\\*?[]{}" else ch for ch in path)
