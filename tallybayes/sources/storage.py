"""Small file-system helpers over the Hadoop FileSystem API of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, spelled as Spark spells the paths of the files it lists."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def replace_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Put the content of ``staged``, a folder written in this run, in the place of everything at ``target``.

    For formats that have no overwrite mode of their own: Spark's overwrite
    mode leaves an empty table at the target, and the staged entries are then
    renamed into it.
    """
    nothing = spark.createDataFrame([], "value string, part int")
    nothing.write.mode("overwrite").partitionBy("part").text(target)
    fs, source = _fs_and_path(spark, staged)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in child_names(spark, staged):
        if name != "_SUCCESS" and not fs.rename(hadoop_path(source, name), hadoop_path(target, name)):
            raise OSError(f"could not move {name} from {staged} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]

