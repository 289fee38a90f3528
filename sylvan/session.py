"""Session-level helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger("sylvan")

_CONF_KEY = "spark.checkpoint.dir"
_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
#: The JVM leaves methods with more bytecode than this uncompiled.
LONGEST_COMPILED_METHOD = 8000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The cluster names its shared folder in ``spark.checkpoint.dir``. Only when
    that setting is absent (a local session, as in tests) is a private folder
    created, so ``DataFrame.checkpoint`` always has somewhere reliable to write.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current is not None:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="sylvan-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.conf.set(_CONF_KEY, local)
    sc.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sylvan-work/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark runs steps over many columns as several short methods if one would be too long for the JVM to compile."""
    before = spark.conf.get(_METHOD_LIMIT_KEY)
    spark.conf.set(_METHOD_LIMIT_KEY, str(LONGEST_COMPILED_METHOD))
    try:
        yield
    finally:
        spark.conf.set(_METHOD_LIMIT_KEY, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be tested with ``os.path``."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_writes(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that hold a completed write, in order."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created with ``work_path`` in the same run.

    Only for such folders: never call it on a path from an argument, a setting
    or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def ensure_exists(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


__all__ = [
    "checkpoint_dir",
    "work_path",
    "default_parallelism",
    "shuffle_partitions",
    "compiled_methods",
    "local_path",
    "path_exists",
    "finished_writes",
    "remove_own_folder",
    "ensure_exists",
]
