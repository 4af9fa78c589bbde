"""Score the quality of whole texts with a byte-level convolutional network.

The network learns from a bounded sample of labelled documents and then reads every document
from end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.convnet import ByteNetwork
from faultline.llm.words import slices

#: Labelled documents to learn from, at most; each is read whole, as in scoring.
SAMPLE_DOCUMENTS = 4_000
#: Steps of learning, at least, and times that each document is learned from, at least.
STEPS, PASSES = 800, 8
#: Documents that score less are rejected.
ACCEPTED = 0.3


def fold(key: Column, folds: int) -> Column:
    """A number below ``folds`` that depends on the key's text alone; null: 0."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network for ``documents`` (doc_id, text) as ``labels`` (doc_id, quality) marks them.

    Rows with a null text or label are not used. Without any rows the network is untrained.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = (
        documents.where("text is not null").select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality").orderBy("doc_id", "text").toArrow()
    )
    rows = rows.take(pa.array(np.random.default_rng(3).permutation(len(rows)))).combine_chunks()
    network = ByteNetwork()
    if not len(rows):
        return network
    quality = rows["quality"].to_numpy()
    parts = list(slices(rows["text"].combine_chunks(), 50_000))
    return network.fit(parts, [quality[p.first : p.first + len(p)] for p in parts], max(PASSES, STEPS // len(parts)))


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row (doc_id, score) for each row of ``documents``; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.probabilities(part) for part in slices(batch["text"])]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": np.concatenate(scores) if scores else np.zeros(0)}
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def accepted_documents(documents: DataFrame, network: ByteNetwork, least: float = ACCEPTED) -> DataFrame:
    """``documents`` that score ``least`` or more; all columns stay as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                yield batch.slice(part.first, len(part)).filter(pa.array(network.probabilities(part) >= least))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, holding out a fifth of the labels to measure accuracy on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    return score_quality(documents, learn_quality(documents, labels)).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
