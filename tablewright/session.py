"""Where jobs keep their files, and small file-system helpers.

Every job writes below one shared root.  On a cluster that is the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS or
an object store), so that executors and a restarted driver see the same
files.  Only when the session names no checkpoint folder (a local test
session) does the library pick one under the session's warehouse folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables, run logs and stream checkpoints."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/tablewright/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class FileSystem:
    """Thin access to the Hadoop file system that backs ``path``.

    Used for the few things DataFrame writers do not do: atomic small marker
    files (write then rename), listing and removing folders this process
    wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_names(self, path: str) -> list[str]:
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(p))

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)

    def write_text_atomic(self, path: str, text: str) -> None:
        """Write ``text`` to a hidden temporary file, then rename it into place."""
        target = self._p(path)
        tmp = self._p(f"{target.getParent().toString()}/.{target.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, target):
            self._fs.delete(tmp, False)
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
            return "\n".join(lines)
        finally:
            stream.close()
