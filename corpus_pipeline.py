"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its
result is written and read again before the next stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import near_duplicates, packing, repeated_passages, sanitise, toxicity
from stratum.llm.common import bounded_batches
from stratum.llm.jobs import TOXIC_FROM
from stratum.session import shared_dir
from stratum.sources.tables import read_parquet_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches 0.7; the model is fitted on the
    labelled ones among ``docs``."""
    bounded_batches(spark)
    labels = read_parquet_table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.fit_from_labels(docs, labels))
    toxic = scored.where(F.col("score") >= TOXIC_FROM).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each class."""
    bounded_batches(spark)
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds. Documents of which nothing
    is left go; a character that is cut in two goes whole."""
    bounded_batches(spark)
    cut = repeated_passages.remove_repeats(docs, as_text=True).where(F.size("removed") > 0)
    cut = cut.select("doc_id", F.col("kept").alias("_kept")).dropDuplicates(["doc_id"])
    joined = docs.join(cut, "doc_id", "left").withColumn("text", F.coalesce("_kept", "text"))
    joined = joined.where(F.col("_kept").isNull() | (F.trim("_kept") != ""))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_kept").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        joined = joined.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and what discloses it by its kind."""
    bounded_batches(spark)
    clean = sanitise.sanitise(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 ids."""
    bounded_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize_words(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", generalise_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of ``folder``."""
    docs = read_parquet_table(spark, folder, "documents")
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{root}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
