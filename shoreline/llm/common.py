"""What several corpus operators share: intermediate tables, free column names, word patterns."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors both reach.

    A session on one machine that names none gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shoreline-"))
    return context.getCheckpointDir()


def stored(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage, outlives lost executors, and lets the planner see the table's true
    size, so that it broadcasts the table in joins only if it is small.
    """
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row for each value of a column without nulls. Only rows whose value repeats are compared.

    The input is read several times.
    """
    repeated = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, key, "left_anti").unionByName(rows.join(repeated, key, "left_semi").dropDuplicates([key]))


def free_names(table: DataFrame, *wanted: str) -> list[str]:
    """Column names that the table doesn't have yet, made from the wanted ones."""
    taken = {c.lower() for c in table.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def whole_text(column: str) -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def sheltered(docs: DataFrame, **roles: str) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """Rename all columns out of the way of those that an operator adds.

    ``roles`` maps an operator's parameters to input columns. Returns the renamed table, the same
    parameters with the new names, and the columns that restore the input's own.
    """
    names = [f"input_{i}" for i in range(len(docs.columns))]
    places = {c.lower(): n for c, n in zip(docs.columns, names)}
    own = [F.col(n).alias(c) for c, n in zip(docs.columns, names)]
    return docs.toDF(*names), {k: places[c.lower()] for k, c in roles.items()}, own
