"""Raw documents to packed training sequences, in five stages.

Every stage takes what the one before kept; its result is written before the next
stage starts.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm import near_duplicates, packing, quality, secret_scan, toxicity
from strayline.llm.tables import stored


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules find more likely poor than good."""
    judged = quality.verdicts(stored(quality.measures(docs), "measured"))
    return judged.where("quality >= 0.5").select("row.*")


def civil_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learning from all labels."""
    model = toxicity.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return toxicity.toxicity_scores(rows, model).where("toxicity < 0.5").select("row.*")


def unique_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the least id.

    Rows are told apart by id and text, as ids may repeat or be null; null ids come last.
    """
    digits = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0")
    row_key = F.concat_ws(" ", digits, F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key.alias("row_key"), "text")
    groups = stored(near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")), "duplicates")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("row_key")).count().where("count > 1").select("row_key")
    left = rows.drop("text").join(copies, "row_key", "left_anti")
    once = left.join(repeated, "row_key", "left_anti")
    return once.union(left.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def masked_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in a text by a mark; n_chars follows."""
    found = secret_scan.secret_spans(stored(secret_scan.scanned(docs), "scanned"))
    return secret_scan.masked(found)


def packed_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(stored(pieces, "pieces"))


STAGES = [
    ("quality rules", good_texts),
    ("toxicity", civil_texts),
    ("near duplicates", unique_texts),
    ("secrets", masked_texts),
    ("packing", packed_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of Parquet tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
