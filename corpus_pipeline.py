"""Turn raw documents into packed training sequences, in stages that each write their result.

Every stage takes (spark, docs, folder), works on all documents that the one before kept, and returns
the columns of the documents table; the last returns the packed pieces. ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm.decontamination import decontaminate
from faultline.llm.ngram_join import one_of_each
from faultline.llm.packing import pack_documents
from faultline.llm.quality import accepted_documents, learn_quality
from faultline.llm.secrets import learn_secrets, redact_secrets
from faultline.session import scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the quality classifier scores as poor."""
    return accepted_documents(docs, learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    return redact_secrets(docs, learn_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
