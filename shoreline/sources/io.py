"""Batch readers and writers.

Writes always replace the data and schema at their path (overwrite), so a rerun
never doubles content. Each writer returns a DataFrame over what was written,
which also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that keep every value as written: no whitespace trimming, empty
# unquoted fields are null, quoted empty fields are empty strings.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def read_raw(spark: SparkSession, path: str, fmt: str = "csv", infer: bool = False,
             options: Mapping[str, str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a raw feed. CSV is read with its header; all columns are text unless ``infer`` or a ``schema`` says otherwise."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_TEXT_OPTIONS).option("inferSchema", str(bool(infer)).lower())
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table(spark: SparkSession, ref: str, fmt: str = "parquet") -> DataFrame:
    """A stored table by path, by catalog name (``db.table``) or by a SQL query."""
    if ref.lstrip().lower().startswith("select "):
        return spark.sql(ref)
    if "/" in ref or ":" in ref:
        return spark.read.format(fmt).load(ref)
    return spark.table(ref)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", table: str | None = None,
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the data and schema at ``path``; optionally register it by name.

    Returns a DataFrame reading the written table back.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def register_table(spark: SparkSession, path: str, table: str) -> None:
    """Make the Parquet files at ``path`` readable by name, folders added since the last call included.

    The catalog entry only points at the files. One that points elsewhere is replaced; its files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string (names unchanged)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def stamp_audit(df: DataFrame, at=None, columns: Sequence[str] = ("created_at",)) -> DataFrame:
    """Add audit stamp columns set to ``at`` (default: the current timestamp)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({c: value for c in columns})


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an input that would keep at most half of the cluster's cores busy
    (a single small file, say), so row-local cleaning runs in parallel. Other inputs
    are left untouched: moving all rows takes longer than a few idle cores cost."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= want:
        return df.repartition(want)
    return df
