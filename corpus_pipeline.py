"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.llm import decontaminate, line_dedup, ngram_join, packing, quality_rules
from meteolake.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality_rules.judge(docs, quality_rules.trusted_documents(spark, data_dir))
    return judged.where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table; each result is stored in the shared folder and read again."""
    result = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = run_folder(spark, "stage")
        stage(spark, result, data_dir).write.parquet(folder)
        result = spark.read.parquet(folder)
    return result
