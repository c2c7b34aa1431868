"""Helpers shared by the streaming jobs: file streams, batch-idempotent writes."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import is_file, path_exists

BATCH = "batch_id"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path to hand to a file stream.

    A folder is used as is. A single file is turned into a one-file glob
    (the file stream source watches folders or globs, not plain files).
    """
    if not is_file(spark, path):
        return path
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f"[{name[0]}]{name[1:]}")


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def run_available(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is kept in ``checkpoint``: a restarted run resumes after the last
    committed batch, and a batch that failed midway is replayed with the same
    id, which the batch writers below make idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``.

    Dynamic partition overwrite replaces only this batch's partitions, so a
    replayed batch rewrites its own output instead of adding to it.
    """
    if extra_partitions:
        # One task per partition value: a few files per batch instead of one per task and value.
        df = df.repartition(*extra_partitions)
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *extra_partitions)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """Rows of all batches written under ``path`` (optionally only those before ``before``).

    Returns an empty frame of ``schema`` (which must include ``batch_id``)
    while nothing has been written yet.
    """
    if not path_exists(spark, path) or not _has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _has_data_files(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in list_names(spark, path))
