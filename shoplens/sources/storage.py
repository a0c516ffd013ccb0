"""Where jobs keep their output, and small file-system helpers.

Job output goes to folders the caller names. When a caller doesn't name one,
it goes under the shared folder the cluster names in `spark.checkpoint.dir`,
in a new sub-folder per run, so nothing of an earlier run is ever touched.
File moves use the Hadoop file system of the path, so they work the same on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise ValueError("spark.checkpoint.dir is not set: name a shared folder for job output")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/shoplens/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def move_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file into place, replacing a file already at `dst`.

    Uses the file context's rename with overwrite, so an earlier file is
    replaced by the rename itself rather than removed first.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context.rename(s, d, options)
    # A local checksum file of our part file moves along; it is ours to remove.
    fs, _ = _fs(spark, dst)
    crc = jvm.org.apache.hadoop.fs.Path(d.getParent(), f".{d.getName()}.crc")
    if fs.exists(crc):
        fs.delete(crc, False)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, p = _fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def read_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """The first n bytes of a file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        buf = bytearray()
        while len(buf) < n:
            b = stream.read()
            if b < 0:
                break
            buf.append(b)
        return bytes(buf)
    finally:
        stream.close()
