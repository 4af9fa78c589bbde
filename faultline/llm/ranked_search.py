"""Rank documents for search items by summed term impacts, skipping documents whose vectors are too short.

A document is a vector of impacts, one for each search term it holds, and an item is a vector of term
weights; a score is their inner product. Each task orders its vectors by length and deals them into
buckets. Once an item has enough documents, its lowest score rules out most others:

* the product of both lengths bounds every score of a bucket (Cauchy-Schwarz), so the first bucket whose
  longest vector stays below ends the search;
* inside a bucket, the item's heaviest coordinates are added up, and the rest is bounded by the lengths
  of what remains of both vectors;
* documents that pass are scored anew in 64-bit integers.

Bounds are a little loose against rounding, so no document is lost. A task passes on its best documents
for each item only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.words import ALPHANUMERIC, Slice, distinct, ranges, slices, split_words

#: Documents returned for each item.
BEST = 50
#: Terms of items searched in one pass over the documents; more items take more passes.
BLOCK_TERMS = 200_000
#: Vectors in a bucket, and impacts gathered before their vectors are ordered and searched.
BUCKET = 1024
GATHERED = 2_000_000
#: Parts in which the tasks' best documents of an item are reduced before they meet.
PARTS = 64

NO_ID = np.iinfo(np.int64).max


def search_terms(items: DataFrame) -> DataFrame:
    """item_id and term (a 64-bit hash), once each; rows that share an item_id form one item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                words = split_words(part, ALPHANUMERIC)
                item = batch["item_id"].take(pa.array(words.text_of() + part.first))
                yield pa.record_batch({"item_id": item, "term": words.hash.view(np.int64)})

    return items.select("item_id", "text").mapInArrow(read, "item_id long, term long").distinct()


def _found_terms(part: Slice, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; then text, place in the vocabulary and count of each search term in each text."""
    words = split_words(part, ALPHANUMERIC)
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    known = vocabulary[at] == words.hash
    pairs, count = distinct(words.text_of()[known] * len(vocabulary) + at[known])
    return np.diff(words.bounds), pairs // len(vocabulary), pairs % len(vocabulary), count


def _statistics(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch["text"]):
                words, _, term, _ = _found_terms(part, vocabulary)
                held += np.bincount(term, minlength=len(vocabulary))
                filled, total = filled + int((words > 0).sum()), total + int(words.sum())
        term = np.flatnonzero(held)
        yield pa.record_batch({
            "term": np.append(term, -1), "documents": np.append(held[term], filled),
            "words": np.append(np.zeros(len(term), np.int64), total),
        })

    tasks = documents.select("text").mapInArrow(count, "term long, documents long, words long")
    rows = tasks.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    held, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
    for row in rows:
        if row["term"] < 0:
            filled, total = row["documents"], row["words"]
        else:
            held[row["term"]] = row["documents"]
    return filled, total, held


class Item:
    """An item's terms by falling weight, and the best documents found for it so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        squares = np.append(np.cumsum((self.weights.astype(float) ** 2)[::-1])[::-1], 0)
        #: Length of what remains of the weights after the first 0, 1, ...
        self.rest = np.sqrt(squares)
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self, best: int) -> int:
        """The score that a document must reach."""
        return max(1, int(self.scores[-1])) if len(self.scores) == best else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, best: int) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:best]
        self.scores, self.ids = scores[order], ids[order]


class Bucket:
    """Vectors of about the same length, with their impacts listed by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, vector: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.ids, self.lengths = ids, lengths
        self.vector, self.term, self.impact = vector[order], term[order], impact[order]

    def search(self, item: Item, best: int) -> None:
        """Add the vectors that may be among the item's best, scored exactly."""
        least = item.least(best)
        first = np.searchsorted(self.term, item.terms, "left")
        size = np.searchsorted(self.term, item.terms, "right") - first
        # The heaviest coordinates, until the others can't make half of the score that is needed.
        heavy = int(np.argmax(item.rest * self.lengths[0] < least / 2)) or len(item.terms)
        places = ranges(first[:heavy], size[:heavy])
        vector, impact = self.vector[places], self.impact[places].astype(float)
        weight = np.repeat(item.weights[:heavy], size[:heavy])
        known = np.bincount(vector, weight * impact, len(self.ids))
        left = self.lengths**2 - np.bincount(vector, impact**2, len(self.ids))
        bound = known + item.rest[heavy] * np.sqrt(np.maximum(left, 0) + 1)
        passed = bound * (1 + 1e-9) + 1 >= least
        if not passed.any():
            return
        places = ranges(first, size)
        vector = self.vector[places]
        product = np.repeat(item.weights, size) * self.impact[places]
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, vector[passed[vector]], product[passed[vector]])
        found = np.flatnonzero(scores >= least)
        item.add(scores[found], self.ids[found], best)


def _search_vectors(items: list[Item], vectors: list[tuple[np.ndarray, ...]], best: int) -> None:
    """Search the gathered vectors, longest first."""
    base = np.cumsum([0] + [len(v[0]) for v in vectors])
    ids = np.concatenate([v[0] for v in vectors])
    vector = np.concatenate([v[1] + b for v, b in zip(vectors, base)])
    term, impact = (np.concatenate([v[k] for v in vectors]) for k in (2, 3))
    lengths = np.sqrt(np.bincount(vector, impact.astype(float) ** 2, len(ids)))
    order = np.argsort(-lengths, kind="stable")
    order = order[: np.count_nonzero(lengths)]
    begin = np.searchsorted(vector, order)  # impacts lie in the order of their vectors
    size = np.searchsorted(vector, order, "right") - begin
    open_items = [item for item in items if len(item.terms)]
    for at in range(0, len(order), BUCKET):
        longest = lengths[order[at]]
        open_items = [x for x in open_items if x.rest[0] * longest * (1 + 1e-9) + 1 >= x.least(best)]
        if not open_items:
            return
        own = slice(at, at + BUCKET)
        places = ranges(begin[own], size[own])
        inside = np.repeat(np.arange(len(order[own])), size[own])
        bucket = Bucket(ids[order[own]], lengths[order[own]], inside, term[places], impact[places])
        for item in open_items:
            bucket.search(item, best)


def _search_block(documents: DataFrame, pairs: pa.Table, best: int) -> DataFrame:
    """item_id, doc_id and score of each task's best documents for a block of items (item_id, term)."""
    names = pairs["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    vocabulary, term = np.unique(pairs["term"].to_numpy().view(np.uint64), return_inverse=True)
    number, ids = names.indices.to_numpy(), names.dictionary
    filled, total, held = _statistics(documents, vocabulary)
    weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * held + 1))).astype(np.int64)
    use = held[term] > 0
    order = np.argsort(number[use], kind="stable")
    terms = np.split(term[use][order], np.searchsorted(number[use][order], np.arange(1, len(ids))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [Item(t, weights[t]) for t in terms]
        vectors, gathered = [], 0
        for batch in batches:
            names = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for part in slices(batch["text"]):
                words, text, found, count = _found_terms(part, vocabulary)
                middle = 50 + (50 * words * filled) // max(total, 1)
                impact = (1_000_000_000 * count) // (1000 * count + 20 * middle[text])
                vectors.append((names[part.first : part.first + len(part)], text, found, impact))
                gathered += len(text) + len(part)
                if gathered >= GATHERED:
                    _search_vectors(items, vectors, best)
                    vectors, gathered = [], 0
        if vectors:
            _search_vectors(items, vectors, best)
        size = [len(item.ids) for item in items]
        found = np.concatenate([item.ids for item in items])
        yield pa.record_batch({
            "item_id": ids.take(pa.array(np.repeat(np.arange(len(items)), size))),
            "doc_id": pa.array(found, mask=found == NO_ID),
            "score": np.concatenate([item.scores for item in items]),
        })

    return documents.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of digits, letters and non-ASCII characters; only A-Z match a-z. Ranks run from 1 by
    falling score, then rising doc_id; scores of 0 are left out. An item or document without terms (null,
    empty, only punctuation) has no rows. Rows that share an item_id form one item; each row of the
    documents is ranked by itself, repeated ones too, and one without an id comes last among equal scores.
    Other columns are ignored.
    """
    terms = search_terms(items)
    blocks = -(-terms.count() // block_terms)
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        pairs = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        if pairs.num_rows:
            found = found.unionByName(_search_block(documents, pairs, best))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    within = found.withColumn("part", part)
    within = within.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
    within = within.where(F.col("rank") <= best)
    ranked = within.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each item of the benchmark, over the tables ``documents`` and ``benchmark``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return ranked_documents(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
