"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

``run(spark, folder)`` applies the stages in order to the folder's ``documents``. Each stage's
result is written to the shared folder and read again as the next one's input, so a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm import exact_dedup, mixing, piece_encoding, quality, queries, simhash
from shoreline.llm.common import sheltered, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    renamed, roles, own = sheltered(docs, text_col="text")
    scored = quality.with_quality(renamed, model, roles["text_col"])
    return scored.where(F.col("score") >= queries.GOOD_FROM).select(own)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of every group of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of every group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that the sources have their target weights."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into piece ids, packed as little-endian 32-bit integers."""
    encoded = piece_encoding.with_pieces(docs, queries.piece_model())
    return encoded.select("doc_id", "source", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"), "piece_ids")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
