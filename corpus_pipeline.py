"""From raw documents to packed training sequences.

The stages identify languages, apply quality rules, keep one of each group of
near duplicates, remove passages that occur earlier, and pack what is left.
Every stage is written as Parquet and read again by the next, so a job that
loses machines repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.llm import language_id, packing, quality_rules, repeats, simhash
from tablequality.llm.queries import tokenizer_file
from tablequality.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, which have no language, and give the others the language they are written in.

    The given languages only serve to learn from; where none is given at all,
    every document stays as it is.
    """
    prototypes = language_id.train_prototypes(docs)
    if not prototypes:
        return docs.select(*COLUMNS)
    named = language_id.identify_languages(docs, prototypes)
    known = named.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out from their language and source."""
    return quality_rules.judge_quality(docs).where("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    groups = simhash.near_duplicate_components(docs, words_per_shingle=3)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(F.col("doc_id").alias("first_id"))
    first = first.agg((F.count(F.lit(1)) > 1).alias("repeated")).checkpoint()
    same_id = docs["doc_id"].eqNullSafe(first["first_id"])
    # Only rows whose id repeats are compared, so the other texts are not shuffled.
    once = docs.join(first.where("not repeated"), same_id, "left_semi").select(*COLUMNS)
    repeated = docs.join(first.where("repeated"), same_id, "left_semi").select(*COLUMNS)
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
