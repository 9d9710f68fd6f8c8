"""The text operators over a folder of tables.

Each job is a function of (spark, folder) that applies one operator to its whole
table and returns one row per document, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    backoff_scores,
    contamination,
    line_quality,
    mixing,
    near_text,
    near_vectors,
    packing,
    quality_rules,
    secrets,
    sharding,
    token_files,
)
from tillroll.sources.workspace import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = _table(spark, folder, "documents")
    models = secrets.train(secrets.labelled_samples(docs))
    spans = docs.select("doc_id", secrets.secret_spans(F.col("text"), models).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")

    base = F.filter("found", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return spans.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_from(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", quality_rules.verdict(F.col("text"), rules).alias("verdict")).select(
        "doc_id",
        *(f"verdict.statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "verdict.base_failed",
        "verdict.kept",
        "verdict.failed_rule",
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return packing.pack_documents(_table(spark, folder, "documents"), _word_tokenizer())


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids, read it back, and return each document's place and checksum."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, _word_tokenizer())
    return token_files.read_tokens(spark, path, checksums=True)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that a quarter of the ids never train."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = line_quality.train_from(docs, _table(spark, folder, "labels").where(~held_out))
    return line_quality.quality_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= line_quality.CUT).cast("int").alias("predicted"),
    )


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model of the whole corpus predicts every document."""
    return backoff_scores.backoff_scores(_table(spark, folder, "documents"))


def group_near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_text.near_duplicates(_table(spark, folder, "documents"))


def assign_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one row at most."""
    return sharding.assign_shards(_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the tokens of two vocabularies for every document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned, width = alignment.align(_table(spark, folder, "documents"), first, second)
    return alignment.link_scores(aligned, width).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages of benchmark items, and of which."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "items",
    )
