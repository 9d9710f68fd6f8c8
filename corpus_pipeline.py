"""Prepare a corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read back for the next one. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_text, packing, quality_rules, secrets
from tillroll.llm.staging import staged

#: Percentage of shared shingles from which documents count as near duplicates.
NEAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rules = quality_rules.learn_from(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_rules.verdict(F.col("text"), rules)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also of rows that are repeated or share an id."""
    numbered = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("doc_id")), "numbered")
    groups = near_text.near_duplicates(numbered.select("doc_id", "doc.text"), percent=NEAR_PERCENT)
    return numbered.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    models = secrets.train(secrets.labelled_samples(docs))
    text = secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text"), models))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mixing.mixed_docs(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their token ids in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
