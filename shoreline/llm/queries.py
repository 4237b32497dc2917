"""One function per corpus job: job(spark, folder) -> DataFrame.

The folder holds the tables as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source,
n_chars), ``pages`` (page_id, url, html) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm import (
    edited_texts,
    exact_dedup,
    language_model,
    main_text,
    mixing,
    piece_encoding,
    quality,
    secrets,
    simhash,
    source_audit,
    spelling_variants,
    substring_dedup,
    warc,
    weighted_sampling,
)
from shoreline.llm.common import shared_folder, stored, whole_text

#: Weights that the sources of a mix take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_FROM = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model() -> str:
    """The merge model's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of identical texts it belongs to and the digest of its text."""
    docs = documents(spark, folder).select("doc_id", "text", F.sha2(whole_text("text"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the places of all."""
    found = secrets.with_secrets(documents(spark, folder).select("doc_id", "text")).drop("text")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return found.select(
        "doc_id",
        *map(number, secrets.KINDS),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and report every page's record."""
    path = f"{shared_folder(spark)}/warc/{uuid.uuid4().hex}"
    warc.write_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    kind = F.element_at("fields", "warc-type")
    stated = F.substring_index(F.element_at("fields", "warc-payload-digest"), ":", -1)
    return warc.read_pages(spark, path).select(
        F.element_at("fields", "page-id").cast("long").alias("page_id"),
        "payload_bytes",
        F.when(kind == "revisit", stated).otherwise(F.sha1("payload")).alias("payload_digest"),
        kind.alias("record_type"),
        F.element_at("fields", "refers-to-page-id").cast("long").alias("refers_to"),
        "complete",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    mixed = mixing.repetitions(documents(spark, folder).select("doc_id", "text", "source"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document: their number, their digest and that of the decoded text."""
    encoded = piece_encoding.with_pieces(documents(spark, folder).select("doc_id", "text"), piece_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document that it is linked to."""
    printed = stored(simhash.with_fingerprint(documents(spark, folder).select("doc_id", "text")).drop("text"))
    groups = simhash.fingerprint_groups(printed)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = quality.fit(docs.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    model = language_model.fit(docs.where(~F.col("held_out")))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = main_text.with_main_text(pages.select("page_id", "url", "html")).drop("html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sampled_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how much it resembles an edited copy and the next document."""
    found = edited_texts.edited_fingerprints(documents(spark, folder).select("doc_id", "text"))
    written = {c: weighted_sampling.as_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(written)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also stand elsewhere."""
    cut = substring_dedup.without_repeats(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.source_divergence(documents(spark, folder).select("text", "lang", "source"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every common word with its usual spelling. Typing errors are put into some words first, to have variants to find."""
    words = spelling_variants.word_counts(documents(spark, folder).select("doc_id", "text"))
    return spelling_variants.spelling_variants(words)
