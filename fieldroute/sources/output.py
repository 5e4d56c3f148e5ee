"""Where jobs write, and how a set of outputs is published as one version.

Outputs go to a new version folder; a small pointer file naming the current
version is replaced only after every output of the version is written, so readers
never see a half-written version and a failed run leaves the previous one current.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldroute.session import checkpoint_root

CURRENT_POINTER = "_CURRENT.json"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{dt.datetime.now(dt.UTC).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once to a scratch folder of ``job`` and returns a frame reading it back.

    For frames that a loop carries on. A checkpoint keeps the size that Spark guessed for its plan, and each join multiplies
    guesses, so after some turns the number alone fills the driver's memory. Files have a size of their own.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_dir(root: str) -> str:
    """A new, unused version folder under ``root``."""
    return f"{root.rstrip('/')}/v={dt.datetime.now(dt.UTC).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file through the cluster file system (atomic rename of a temp file)."""
    fs, target = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One step replaces the old file, so a reader or a stop in between always finds a whole one.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(tmp, target, how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def mark_current(spark: SparkSession, root: str, version_dir: str, meta: dict | None = None) -> None:
    """Points readers of ``root`` at ``version_dir``; call only after all its writes succeeded."""
    write_text(spark, f"{root.rstrip('/')}/{CURRENT_POINTER}",
               json.dumps({"version": version_dir, **(meta or {})}, default=str))


def current_version(spark: SparkSession, root: str) -> str | None:
    text = read_text(spark, f"{root.rstrip('/')}/{CURRENT_POINTER}")
    return json.loads(text)["version"] if text else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _hadoop_fs(spark, path)
    return bool(fs.exists(target))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
