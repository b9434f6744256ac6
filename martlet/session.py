"""Spark session helpers and the shared folder that jobs write to.

Jobs that store tables, checkpoints or stream state need a folder that every
executor can reach.  On a cluster that folder is the one configured as
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local session without that setting gets a private folder, created on
first use, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHARED_KEY = "spark.checkpoint.dir"
_WAREHOUSE_KEY = "spark.martlet.warehouse"

# Parquet packs call records into a twentieth of their size in memory.
_SCAN_BYTES = "4m"
_SHUFFLE_PARTITIONS = 400


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "martlet") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    The value is taken from the session.  When it is unset and the session is
    local, a private folder is created and registered as the checkpoint
    folder; a non-local session without the setting is a configuration error.
    """
    configured = spark.conf.get(_SHARED_KEY, None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="martlet-")
    spark.conf.set(_SHARED_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/martlet/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """The folder of the tables, logs and reports that jobs store for the tables in ``root``.

    It is the session setting ``spark.martlet.warehouse`` if that is set, and
    otherwise a folder of its own for each ``root`` under the shared folder.
    Both outlast the session, so a scheduled run replaces the tables of the
    last one and appends to its logs.
    """
    configured = spark.conf.get(_WAREHOUSE_KEY, None)
    if configured:
        return configured.rstrip("/")
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/martlet/warehouse-{name}"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Actions in this block read and shuffle in small parts, so a task that holds its rows needs little memory.

    Larger tables then get more tasks, not larger ones.
    """
    shuffle = "spark.sql.shuffle.partitions"
    settings = {
        "spark.sql.files.maxPartitionBytes": _SCAN_BYTES,
        shuffle: str(max(_SHUFFLE_PARTITIONS, int(spark.conf.get(shuffle, "200")))),
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
