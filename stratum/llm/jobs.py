"""The corpus operators applied to the tables of a folder.

Every job takes (spark, folder), reads whole tables and returns digests that
are small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_parquet_table
from . import (
    byte_bpe,
    embedding_links,
    lexical_search,
    link_trust,
    near_duplicates,
    packing,
    page_text,
    quality_grades,
    quality_rules,
    repeated_passages,
    sanitise,
    toxicity,
)
from .common import bounded_batches

#: Rules for page addresses, host and path prefix to verdict.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
COSINE = 0.93
TOXIC_FROM = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    bounded_batches(spark)
    return read_parquet_table(spark, folder, "documents")


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_documents(spark, folder), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids; a digest of each piece."""
    docs = _documents(spark, folder)
    pieces = packing.pack(packing.tokenize_words(docs, _tokenizer("word_bpe_49k.json")))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and whether it is kept."""
    docs = _documents(spark, folder)
    model = quality_grades.fit_from_labels(docs, read_parquet_table(spark, folder, "labels"))
    return quality_grades.grade_documents(docs, model, wanted=1)


def filter_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those within their group's limits."""
    measured = quality_rules.measure(_documents(spark, folder))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.judge(measured, failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page address."""
    return link_trust.judge_urls(read_parquet_table(spark, folder, "pages"), URL_RULES)


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return embedding_links.embedding_links(read_parquet_table(spark, folder, "embeddings"), COSINE)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, and the terms that disclose it."""
    found = sanitise.find_personal_data(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in sanitise.KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "terms")).alias("spans"),
    )


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = _documents(spark, folder)
    labels = read_parquet_table(spark, folder, "labels")
    model = toxicity.fit_from_labels(docs, labels, usable=~_held_out(F.col("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "sentences",
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds; a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages.remove_repeats(_documents(spark, folder)).select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return lexical_search.search(_documents(spark, folder), read_parquet_table(spark, folder, "benchmark"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.main_text(read_parquet_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
