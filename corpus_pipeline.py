"""From raw documents to token ids: each stage decides on all that the stage before it kept.

``run(session, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the folder and
returns the token ids of what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progmon.llm import decontaminate, line_chunks, quality, sentencepiece_bpe, simhash
from progmon.llm.queries import tokenizer_file
from progmon.plans.storage import new_folder

DOCUMENTS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.score_documents(docs, labels).where("accepted").select(*DOCUMENTS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in earlier documents; drop documents of which nothing is left."""
    cut = line_chunks.remove_repeated_chunks(docs)
    return (cut.where(F.coalesce(F.trim("text") != "", F.lit(False)) | (F.col("n_removed") == 0))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*DOCUMENTS))


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that it stays the same; ids may repeat or be missing."""
    stored = new_folder(spark, "numbered")
    docs.select(*DOCUMENTS, F.monotonically_increasing_id().alias("row")).write.parquet(stored)
    return spark.read.parquet(stored)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(rows.select("row"), "row", "left_anti").select(*DOCUMENTS)


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("row").alias("doc_id"), "text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id."""
    docs = numbered(spark, docs)
    groups = simhash.simhash_groups(_by_row(docs), shingle_words=3, max_bits=2).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    members = docs.select("doc_id", "row").join(groups, "row")
    first = members.groupBy("component_id").agg(F.min(order)["row"].alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return _without(docs, groups.join(first, "component_id").where("row != first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = numbered(spark, docs)
    judged = decontaminate.contamination(decontaminate.benchmark_hits(_by_row(docs), benchmark))
    return _without(docs, judged.where("contaminated").select(F.col("doc_id").alias("row")))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    encoded = sentencepiece_bpe.encode(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("repeated passages", cut_repeats),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_contaminated),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stored = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
