"""Jobs that apply the operators of this package to whole tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns one row per document, piece or match with the
counts and digests that make a result comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.llm import (
    language_id,
    language_model,
    packing,
    phrases,
    quality_rules,
    repeats,
    shards,
    simhash,
    subwords,
    vector_search,
)
from tablequality.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by a model learnt from those outside the held-out fold."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 7, 2))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the rules of its language and source."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"), keep_columns=["doc_id"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector, against all others."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return subwords.encode_pieces(read_table(spark, data_dir, "documents"), model, with_ids=False)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    prototypes = language_id.train_prototypes(docs.where(~held_out))
    named = language_id.identify_languages(docs.select("doc_id", "text"), prototypes)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near duplicates."""
    found = simhash.near_duplicate_components(read_table(spark, data_dir, "documents"), words_per_shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier, and a digest of what is left."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words attract each other most."""
    return phrases.find_collocations(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 16 equal ones, its place there, and its shard among 17."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shards.number_slots(shards.assign_shards(rows, [1.0] * 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, dealt by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
