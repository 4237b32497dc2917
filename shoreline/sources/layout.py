"""Where the lakehouse keeps its tables.

A :class:`Lakehouse` is a root folder with one sub-folder per layer (bronze,
silver, gold), plus stream checkpoints and stored schemas. The root must be a
folder every executor can reach: by default a ``shoreline`` folder under the
session's checkpoint directory (``spark.checkpoint.dir``), or the value of the
session setting ``shoreline.lakehouse.root`` when that is given, or else the
session's warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

ROOT_SETTING = "shoreline.lakehouse.root"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lakehouse tables, read from the session."""
    explicit = spark.conf.get(ROOT_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/") + "/shoreline"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError(f"no shared folder: set the session's checkpoint directory or {ROOT_SETTING}")
    return warehouse.rstrip("/") + "/shoreline"


def lasting_root(spark: SparkSession) -> str:
    """A shared folder that later sessions with the same settings find again.

    Spark gives every session a folder of its own below the checkpoint directory it is told; this is
    the one above it. Otherwise it is the same as :func:`shared_root`.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir and not spark.conf.get(ROOT_SETTING, None):
        return checkpoint_dir.rstrip("/").rsplit("/", 1)[0] + "/shoreline"
    return shared_root(spark)


def path_exists(spark: SparkSession, path: str, child: str | None = None) -> bool:
    """Whether ``path`` (or ``path/child``) exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if child:
        p = jvm.org.apache.hadoop.fs.Path(p, child)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> bool:
    """Write a small text file whole or not at all. Returns False if one is there that mustn't be replaced."""
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    hadoop, conf = jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target, draft = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    stream = target.getFileSystem(conf).create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    modes = getattr(hadoop, "Options$Rename")
    mode = context._gateway.new_array(modes, 1)
    mode[0] = modes.OVERWRITE if replace else modes.NONE
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, mode)
        return True
    except Py4JJavaError as error:
        target.getFileSystem(conf).delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise


@dataclass(frozen=True)
class Lakehouse:
    spark: SparkSession
    root: str
    database: str = "default"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str | None = None) -> "Lakehouse":
        """A new, empty lakehouse under the shared root (one per end-to-end run)."""
        return cls(spark, f"{shared_root(spark)}/{name or uuid.uuid4().hex}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database}.{layer}_{name}"

    def write(self, df: DataFrame, layer: str, name: str, register: bool = False) -> DataFrame:
        from shoreline.sources.io import write_table
        return write_table(df, self.path(layer, name), table=self.table_name(layer, name) if register else None)

    def keep(self, df: DataFrame) -> DataFrame:
        """Store an intermediate table under a name of its own and read it back."""
        return self.write(df, "_work", uuid.uuid4().hex)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def stored(self, layer: str, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """The table that was stored first at ``layer/name``; if there is none, ``compute()`` is stored now.

        Runs that compute at the same time all get the table of the first to finish.
        """
        chosen = f"{self.path(layer, name)}/_chosen"
        if not path_exists(self.spark, chosen):
            own = uuid.uuid4().hex
            self.write(compute(), layer, f"{name}/{own}")
            write_text(self.spark, chosen, own, replace=False)
        return self.read(layer, f"{name}/{read_text(self.spark, chosen)}")
