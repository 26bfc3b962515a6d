"""File-system helpers over Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualify(spark: SparkSession, path: str) -> str:
    """``path`` as the file system writes it in listings (scheme and authority included)."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names (not paths) of the entries directly under ``path``; empty if absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file in one piece."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it.  Only a local
    session without the setting gets a fresh temporary folder of its own;
    a cluster session without it is an error, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="wikitally-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def materialize(df):
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the shared folder.

    Used for small derived sets that several branches of one job read (the ranked
    targets, the labelling targets), so the scans behind them run once, and a lost
    executor re-reads the checkpoint instead of recomputing the ranking.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_position(rows, *order):
    """The rows with their place (from 0) in the order of some columns, as ``position``.

    A distributed sort; only the number of rows of each partition reaches the driver.
    """
    placed = materialize(rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id()))
    part = F.shiftright("position", 33)
    sizes = {r.part: r.n for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for number in sorted(sizes):
        starts += [F.lit(number), F.lit(total)]
        total += sizes[number]
    within = F.col("position").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("position", within + (F.element_at(F.create_map(*starts), part) if starts else 0))


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/wikitally/{name}-{uuid.uuid4().hex[:12]}"


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly under ``path`` ending in ``suffix``, sorted."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def file_size(spark: SparkSession, path: str) -> int:
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getFileStatus(jpath).getLen())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, creating the parent folder of ``dst``."""
    fs, jsrc = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def concat_files(spark: SparkSession, parts: list[str], dst: str) -> None:
    """Write the bytes of ``parts`` one after another into ``dst``."""
    fs, jdst = _fs_and_path(spark, dst)
    jvm = spark.sparkContext._jvm
    out = fs.create(jdst, True)
    try:
        for part in parts:
            pfs, jpart = _fs_and_path(spark, part)
            stream = pfs.open(jpart)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 16, False)
            finally:
                stream.close()
    finally:
        out.close()
