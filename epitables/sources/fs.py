"""File-system steps through Hadoop's FileSystem API, so the same code works on
HDFS, object stores and local disks: existence checks, atomic renames and
listing. Nothing here deletes data."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` committed (its `_SUCCESS` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename `src` to `dst`; False when `dst` exists or the rename fails."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def create_new(spark: SparkSession, path: str) -> bool:
    """Create the empty file `path`; False when it exists.  Of several callers at the same
    moment, on whatever machines, exactly one gets True."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(p.getParent())
    try:
        if fs.getScheme() == "file":
            # Hadoop's local file system looks and creates in two steps.
            jvm.java.nio.file.Files.createFile(jvm.java.io.File(p.toUri().getPath()).toPath(), spark.sparkContext._gateway.new_array(jvm.java.nio.file.attribute.FileAttribute, 0))
        else:
            fs.create(p, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])
