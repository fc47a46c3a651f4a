"""Published versions of stored tables.

Each version of a table lies in a folder of its own, and a small pointer file
names the current one. A job stopped half-way leaves the earlier version in
place, and replacing a table removes nothing that readers may still use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


POINTERS = "_pointers"


def _pointer_names(fs, folder) -> list[str]:
    """Published pointer files, oldest first (hidden in-progress files skipped)."""
    if not fs.exists(folder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` except hidden ones."""
    _, fs, folder = _hadoop_fs(spark, path)
    if not fs.exists(folder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()]
    return [n for n in names if not n.startswith(("_", "."))]


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The text of the newest published pointer, or None if nothing was published."""
    jvm, fs, folder = _hadoop_fs(spark, f"{table_root}/{POINTERS}")
    names = _pointer_names(fs, folder)
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, names[-1]))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return "\n".join(iter(reader.readLine, None))
    finally:
        stream.close()


def publish_version(spark: SparkSession, table_root: str, version: str) -> None:
    """Publish a pointer to ``version`` that sorts after every earlier one.

    Pointers are append-only: each publish writes a hidden file and renames
    it to the next sequence number, so readers see either the old or the new
    version and no earlier pointer is ever removed or overwritten.
    """
    jvm, fs, folder = _hadoop_fs(spark, f"{table_root}/{POINTERS}")
    names = _pointer_names(fs, folder)
    seq = int(names[-1].split("-", 1)[0]) + 1 if names else 1
    token = uuid.uuid4().hex
    tmp = jvm.org.apache.hadoop.fs.Path(folder, f"_tmp-{token}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(folder, f"{seq:020d}-{token}")):
        raise RuntimeError(f"could not publish version {version} under {table_root}")
