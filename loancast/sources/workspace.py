"""Where jobs keep the tables and models they write.

Work goes under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session with no such setting gets a fresh folder of its own,
which is also registered as the checkpoint folder. Paths go through Hadoop's
FileSystem API, so HDFS, S3 or any other cluster store works the same way.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; on a cluster it must name a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loancast-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/loancast/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new work folder and read back: nothing upstream runs again."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a metadata record) atomically enough for markers."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is missing)."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def stream_path(path: str) -> str:
    """A path a file stream source accepts.

    File streams watch a folder or a glob; a single file is addressed through a
    one-file glob on its name.
    """
    if path.endswith((".parquet", ".csv", ".json")) and "*" not in path and "[" not in path:
        head, _, name = path.rpartition("/")
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def new_attempt(path: str) -> str:
    """A fresh folder under ``path`` for one writer's copy of a saved result."""
    return f"{path}/attempt-{uuid.uuid4().hex[:12]}"


def complete_attempt(spark: SparkSession, path: str, marker: str) -> str | None:
    """The first attempt under ``path`` whose ``marker`` file exists, or None.

    Writers each save into their own attempt and write the marker last, so a
    crashed or concurrent save is never read half-written, and every reader
    picks the same complete attempt.
    """
    for name in list_names(spark, path):
        if name.startswith("attempt-") and exists(spark, f"{path}/{name}/{marker}"):
            return f"{path}/{name}"
    return None
