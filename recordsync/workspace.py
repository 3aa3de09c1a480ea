"""Where jobs write their tables.

Jobs that must persist results (ledgers, exports, restartable extracts) write
under the shared folder the cluster names in ``spark.checkpoint.dir``; that is
the same folder ``DataFrame.checkpoint()`` uses, so it is reachable from every
executor.  Where that setting is missing they write under the session's
warehouse folder, which executors share as well.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write under.

    That is ``spark.checkpoint.dir``, or a folder in ``spark.sql.warehouse.dir``
    where no checkpoint folder is set; the session's checkpoints then go there
    too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared root.

    A fresh ``run_id`` gives a fresh folder; pass the same id to resume a run.
    """
    return f"{shared_root(spark)}/recordsync/{job}/{run_id or uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` as Parquet and read back with the same schema."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` in the folder of :func:`shared_root`."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically enough for a commit flag.

    The file is written under a temporary name and renamed into place, so a
    reader never sees half a marker.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        # The temporary file was made by this call, so it is removed here.
        fs.delete(tmp, False)
        raise RuntimeError(f"could not commit marker {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by :func:`write_text`, or ``None`` if absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark ships them.

    Code that runs on executors (pandas UDFs, ``mapInArrow`` and
    ``applyInArrow`` functions) would otherwise be pickled as a reference to
    its module, which executors can import only when the package is installed
    there.  By value, the code travels with the task.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
