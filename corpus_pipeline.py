"""From raw documents to packed training sequences.

Four stages, each over everything the one before kept: reject junk and abuse, keep one of each
group of near-duplicates, mask secrets, and pack the token ids into sequences of 2048.

Every stage takes (spark, documents, data folder) and returns a table. All but the last return the
columns of the documents. No column but ``text`` is needed to be non-null or unique, and further
columns are carried along. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm import packing, quality, secrets, text_dedup
from motionlake.llm.common import if_small, read_table, stored, tokenizer_dir, whole_texts


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are rejected."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.reject_probability("text", model) < quality.REJECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group: five-word shingles, similarity 0.8 or more.

    Rows are told apart by their place, so repeated or null ids do no harm.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    placed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "placed-documents", compression="zstd")
    texts = placed.select(F.col(row).alias("doc_id"), "text")
    copies = text_dedup.near_duplicates(texts).where("not kept").select(F.col("doc_id").alias(row))
    return placed.join(if_small(stored(copies, "copies")), row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mask in the place of every secret; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", secrets.redacted("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): token ids and their places."""
    vocabulary = os.path.join(tokenizer_dir(), packing.VOCABULARY)
    return packing.pack(packing.cut_pieces(whole_texts(docs), vocabulary))


STAGES = [
    ("quality", reject_junk),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
