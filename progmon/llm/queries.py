"""Ready jobs of the training-data operators over a folder of tables.

Each takes a session and the folder and works on a whole table. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progmon.llm import (
    byte_pairs, decontaminate, embedding_groups, license_scan, line_chunks, manifest, quality, sentencepiece_bpe, simhash, token_alignment, token_archive,
)
from progmon.plans.storage import new_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_groups.similar_embeddings(_table(spark, folder, "embeddings"), threshold=0.9)


def sentencepiece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = sentencepiece_bpe.decode(sentencepiece_bpe.encode(_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that stand in earlier documents."""
    return line_chunks.remove_repeated_chunks(_table(spark, folder, "documents")).select("doc_id", "text", "n_removed")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make it contaminated."""
    hits = decontaminate.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return decontaminate.contamination(hits).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document and whether it is accepted."""
    scored = quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "content", "metadata", "quality", "accepted")


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a new archive and index them from what it holds."""
    tokenizer, archive = tokenizer_file("byte_bpe_50k.json"), new_folder(spark, "token-archive")
    token_archive.write_archive(_table(spark, folder, "documents"), tokenizer, archive)
    return token_archive.archive_index(spark, archive, tokenizer)


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and of the bytes they decode to."""
    decoded = byte_pairs.round_trip(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, tried on a copy that has lost the line breaks of half of them."""
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    proved = manifest.prove(_table(spark, folder, "documents"), manifest.leaf_digest("doc_id", "source", "lang", "n_chars", damaged))
    siblings = F.aggregate("proof", F.lit(""), lambda all, step: F.concat(all, step["before"], step["after"]))
    return (proved.withColumn("folded_root", manifest.fold("claim", "proof"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    files, stored = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model")), new_folder(spark, "token-links")
    aligned = token_alignment.align(_table(spark, folder, "documents"), *files, then=token_alignment.summary, schema=token_alignment.SUMMARY)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    summaries = spark.read.parquet(stored)
    scored = token_alignment.score_links(summaries, token_alignment.link_counts(summaries))
    # No token is empty, so just one token of each tokenizer ends where a group does.
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
