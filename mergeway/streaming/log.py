"""Batch-numbered table logs on shared storage.

A streaming job writes each micro-batch's output to ``<folder>/batch=<id>``.
Writing is an overwrite of that one folder, so a replayed micro-batch (same
id after a restart) replaces its own output and nothing else: the writes are
idempotent by batch id.  A folder counts once its ``_SUCCESS`` marker is
there.  Readers union the committed batches and, for keyed tables, keep the
latest version of each key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id:012d}"


def _folders(spark: SparkSession, folder: str, kind: str, before: int | None) -> list[int]:
    """Numbers of the folders ``<kind>=<number>`` below ``before``, committed or not."""
    _, path, fs = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    ids = sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{kind}="))
    return [i for i in ids if before is None or i < before]


def _committed(spark: SparkSession, written: str) -> bool:
    _, path, fs = _fs(spark, f"{written}/_SUCCESS")
    return fs.exists(path)


def committed_batches(spark: SparkSession, folder: str, before: int | None = None, after: int | None = None) -> list[int]:
    """Ids of the committed batches under ``folder`` below ``before`` and above ``after``; no other folder is opened."""
    return [i for i in _folders(spark, folder, "batch", before)
            if (after is None or i > after) and _committed(spark, batch_folder(folder, i))]


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's output, replacing any earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(folder, batch_id))


def complete_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Where each complete version of the table under ``folder`` lies, by its number; half-written ones don't count."""
    jvm, path, fs = _fs(spark, folder)
    found = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    return {int(p.getName()[len("version="):].split("-")[0]): p.toString() for p in sorted(found, key=lambda p: p.getName())
            if p.getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))}


def write_version(df: DataFrame, folder: str, number: int) -> DataFrame:
    """Write ``df`` as a version of the table under ``folder`` and return it as read back.

    Every attempt has a folder of its own, so nothing is overwritten and a
    half-written attempt stays without effect.
    """
    target = f"{folder}/version={number:012d}-{uuid.uuid4().hex}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_newest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of the table under ``folder``, or None."""
    done = complete_versions(spark, folder)
    return spark.read.parquet(done[max(done)]) if done else None


def snapshot_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/snapshot={batch_id:012d}"


def committed_snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the committed snapshots under ``folder``; snapshot ``s`` holds batches up to and including ``s``."""
    return [i for i in _folders(spark, folder, "snapshot", None) if _committed(spark, snapshot_folder(folder, i))]


def newest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The newest committed snapshot below ``before``; older ones are not opened."""
    newest_first = reversed(_folders(spark, folder, "snapshot", before))
    return next((i for i in newest_first if _committed(spark, snapshot_folder(folder, i))), None)


def has_history(spark: SparkSession, folder: str, before: int | None = None) -> bool:
    """Whether any batch or snapshot below ``before`` is committed."""
    snapshot = newest_snapshot(spark, folder, before)
    return snapshot is not None or bool(committed_batches(spark, folder, before))


def write_snapshot(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write the compacted state of all batches up to ``batch_id``; readers then skip those batches."""
    df.write.mode("overwrite").parquet(snapshot_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None,
                 only: list[int] | None = None) -> DataFrame:
    """Union of the committed batches (all, those below ``before``, or the ids in ``only``).

    Without ``only``, the newest committed snapshot at or below the range
    stands in for the batches it covers, so the read does not grow with the
    number of batches once snapshots are written.
    """
    columns = spark.createDataFrame([], schema).columns
    snapshot = None
    if only is not None:
        ids = [i for i in sorted(only) if _committed(spark, batch_folder(folder, i))]
    else:
        snapshot = newest_snapshot(spark, folder, before)
        ids = committed_batches(spark, folder, before, after=snapshot)
    parts = []
    if snapshot is not None:
        parts.append(spark.read.schema(schema).parquet(snapshot_folder(folder, snapshot)).select(*columns))
    if ids:
        paths = [batch_folder(folder, i) for i in ids]
        parts.append(spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*columns))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
