"""Where jobs write: the cluster's shared folder and versioned table publishing.

Published tables are written to a fresh version folder and only become
visible once the write has finished (Spark's ``_SUCCESS`` marker), so a
reader never sees a half-written table and an interrupted job leaves the
previous version in place.
"""

from __future__ import annotations

import gc
import posixpath
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="
# The folder behind each frame that materialise() returned.
_steps: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: intermediate tables must live on storage every
    executor can reach, never on a machine-local disk.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder once."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` in the shared folder."""
    return posixpath.join(shared_dir(spark), "tillroll", name, uuid.uuid4().hex)


def materialise(df: DataFrame, name: str, free_shuffles: bool = True) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and every later use sees the same rows in the same ranges.
    Spark deletes shuffle files when the driver's references to them are
    collected; asking for that here keeps a long job from holding the shuffles
    of all its finished steps on disk. Steps with small shuffles save that time
    with ``free_shuffles=False``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    if free_shuffles:
        gc.collect()
        spark.sparkContext._jvm.System.gc()
    step = spark.read.schema(df.schema).parquet(path)
    _steps[step] = path
    return step


def discard(*steps: DataFrame) -> None:
    """Delete the files of steps that :func:`materialise` returned and that nothing will read again.

    Frames built on a step read its files too, so they must have been written before.
    Frames that didn't come from :func:`materialise` are left alone.
    """
    for step in steps:
        path = _steps.pop(step, None)
        if path is not None:
            fs, hpath = _fs(step.sparkSession, path)
            fs.delete(hpath, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a file (not a folder)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _complete_versions(spark: SparkSession, base: str) -> list[int]:
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = posixpath.join(base, name, "_SUCCESS")
            if path_exists(spark, marker):
                versions.append(int(name[len(_VERSION_PREFIX) :]))
    return sorted(versions)


def publish_table(df: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``base``; return its path.

    The new version is visible to :func:`read_published` only when complete.
    """
    spark = df.sparkSession
    versions = _complete_versions(spark, base)
    target = posixpath.join(base, f"{_VERSION_PREFIX}{(versions[-1] + 1) if versions else 1:08d}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    versions = _complete_versions(spark, base)
    if not versions:
        return None
    return posixpath.join(base, f"{_VERSION_PREFIX}{versions[-1]:08d}")


def read_published(spark: SparkSession, base: str) -> DataFrame:
    """Read the latest complete version of a table written by :func:`publish_table`."""
    path = latest_version_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version under {base}")
    return spark.read.parquet(path)
