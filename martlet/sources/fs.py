"""Small file-system queries: does a path exist, which folders does it hold.

They run on the Spark driver and only list names.  In a classic session they
use Hadoop's FileSystem API with the session's configuration, so they see
every file system Spark is configured for (local, HDFS, object stores); in
a session without a JVM gateway (Spark Connect) they use PyArrow's file
systems instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect) raise here
        return None
    jvm = getattr(sc, "_jvm", None) if sc is not None else None
    if jvm is None:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def _arrow(path: str):
    from pyarrow import fs as pafs

    if "://" not in path and path.startswith("file:"):
        path = path[len("file:"):]
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    hadoop = _hadoop(spark, path)
    if hadoop is not None:
        fs, hpath = hadoop
        return bool(fs.exists(hpath))
    from pyarrow import fs as pafs

    filesystem, local = _arrow(path)
    return filesystem.get_file_info(local).type != pafs.FileType.NotFound


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is missing)."""
    hadoop = _hadoop(spark, path)
    if hadoop is not None:
        fs, hpath = hadoop
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
    from pyarrow import fs as pafs

    filesystem, local = _arrow(path)
    if filesystem.get_file_info(local).type == pafs.FileType.NotFound:
        return []
    infos = filesystem.get_file_info(pafs.FileSelector(local, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)
